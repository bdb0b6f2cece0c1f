"""The WeatherCondition dimension grown from a stream of log lines.

Each micro-batch merges its conditions into the stored table: only members not
yet stored are appended, with hash keys checked unique, so a member keeps its
key for good and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashcube.plans.increments import merge_conditions
from crashcube.plans.loads import Store


def start_condition_members(lines: DataFrame, store: Store, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_conditions(store, batch)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
