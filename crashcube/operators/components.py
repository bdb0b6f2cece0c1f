"""Connected components of a graph given by its links, as Spark joins.

Links are rewired until every node points straight at the least node of its component.  Each
round first ties a node's greater neighbours to the least one it knows (large star), then its
smaller neighbours and itself (small star), so chains shorten by half or more per round and no
node ever gathers its whole component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcube.session import shared_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links (a, b) with a > b, rewired around every node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least")).select("hub", F.least("hub", "least").alias("least"))
    joined = both.join(least, F.col("a") == F.col("hub"))
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select(F.col("hub").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a > b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node in ``links``; a component is named by its least node.

    Nodes without links are not in the result, and a node linked to itself alone is no link.
    """
    shared_dir(links.sparkSession)
    high, low = F.greatest(a, b), F.least(a, b)
    links = links.select(high.alias("a"), low.alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = _star(_star(links, large=True), large=False).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
