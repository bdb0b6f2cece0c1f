"""The weather log parsed continuously, with bad lines set aside.

Two queries read the same landing folder: one writes parsed observations, the
other rejected lines with their reason.  Each uses the exactly-once file sink
and its own checkpoint, so a stop at any point and a restart give the same rows
as one batch run: every line counts once, late lines in later files included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashcube.plans.staging import parse_weather, quarantine


def start_log_parse(lines: DataFrame, observations_dir: str, quarantine_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Start the parse and quarantine queries over a stream of log lines."""
    parsed = parse_weather(lines, keep=("file_name", "line_no"))
    rejected = quarantine(lines)
    queries = []
    for df, out, name in ((parsed, observations_dir, "observations"), (rejected, quarantine_dir, "quarantine")):
        writer = (df.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}").outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start())
    return queries
