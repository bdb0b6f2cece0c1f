"""The warehouse: staging, dimension and fact loads, rebuilds, merges, reports and audits."""
