"""Inputs and the warehouse's storage: Parquet input tables, raw files, catalog tables."""
