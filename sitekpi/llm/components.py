"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitekpi.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that it can reach.

    Links are rewritten to point at ever smaller neighbours, first for the larger
    neighbours of each node and then for the smaller ones, until every node points at its
    root. The number of rewritings grows with the logarithm of the graph's size.
    """
    current = _ordered(links)
    before = None
    while True:
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("_of")).agg(F.min("low").alias("_least"))
        least = least.select("_of", F.least("_of", "_least").alias("_least"))
        raised = both.join(least, F.col("high") == F.col("_of")).where("low > high").select(F.col("low").alias("a"), F.col("_least").alias("b"))
        large = _ordered(raised)
        least = large.groupBy(F.col("high").alias("_of")).agg(F.min("low").alias("_least"))
        lowered = large.join(least, F.col("high") == F.col("_of")).select(
            F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("_least").alias("b")), F.struct(F.col("high").alias("a"), F.col("_least").alias("b")))).alias("_link")
        )
        current = _ordered(lowered.select("_link.*"))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links (high, low) between different nodes, written out."""
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct()
    return materialize(ordered, "component-links")
