"""How many rows the exchanges of a query have written, once it has run."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled_rows(df: DataFrame) -> list[int]:
    """Run the query and return the rows written by each exchange; one that is read again counts once."""
    df.collect()
    waiting, found = [df._jdf.queryExecution().executedPlan()], []
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.finalPhysicalPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
        elif kind != "ReusedExchangeExec":
            if kind == "ShuffleExchangeExec":
                found.append(node.metrics().apply("shuffleRecordsWritten").value())
            waiting += [node.children().apply(k) for k in range(node.children().size())]
    return found
