"""Join helpers with the checks the report relies on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_key_guard(right: DataFrame, on: list[str], what: str, like: DataFrame) -> DataFrame:
    """Zero rows shaped like ``like``; evaluating it stops the job if ``right`` repeats a key.

    NULL keys are not compared (they never match in a join). The guard is an
    aggregation of the right side by key, so it checks every right-side key, matched
    or not, within the same lazy plan as the join it protects.
    """
    keyed = right
    for k in on:
        keyed = keyed.filter(F.col(k).isNotNull())
    dups = keyed.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    msg = F.concat(F.lit(f"{what}: key repeats: "), F.to_json(F.struct(*on)))
    first = like.schema.fields[0]
    # The raise is conditional on the count itself: the optimizer may copy predicates
    # on this column below the aggregate, and they must stay harmless there.
    cols = [F.when(F.col("_n") > 1, F.raise_error(msg)).cast(first.dataType).alias(first.name)]
    cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields[1:]]
    return dups.select(*cols)


def validated_left_join(left: DataFrame, right: DataFrame, on: list[str], what: str = "many-to-one join") -> DataFrame:
    """Left join that must be many-to-one: fails when the right side repeats a key."""
    joined = left.join(right, on, "left")
    return joined.unionByName(duplicate_key_guard(right, on, what, joined))
