"""Structured Streaming versions of the loads.

Inputs arrive as files in a landing folder (the log one file per delivery, the
accident reports in any batching).  Every query keeps its progress in a
checkpoint folder, so a restart resumes where it stopped.  Results are written
either by the exactly-once file sink or by ``foreachBatch`` steps that are
idempotent per micro-batch (a replayed batch rewrites the same partition or
merges members already stored), so a replay after a failure never double counts.
"""
