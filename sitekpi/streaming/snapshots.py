"""Keyed result tables kept current by micro-batches, one snapshot per batch id.

A streaming job's ``foreachBatch`` handler turns batch ``n`` into snapshot ``n`` by
merging the batch into snapshot ``n - 1``. The snapshot of a batch depends only on
the previous snapshot and the batch's input, so when Spark replays a batch after a
failure the handler rewrites the very same snapshot: every input row counts exactly
once. Source progress lives in the query's checkpoint; readers take the newest
complete snapshot. Snapshots are small (one row per key), so rewriting one per batch
is cheap; the per-batch work on the input rows runs as ordinary distributed jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot="
SUCCESS_MARKER = "_SUCCESS"


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{batch_id:012d}"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def complete_snapshots(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """Batch ids of snapshots written completely (with a success marker), ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(SNAPSHOT_PREFIX)):
            continue
        bid = int(name[len(SNAPSHOT_PREFIX):])
        if before is not None and bid >= before:
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS_MARKER)):
            ids.append(bid)
    return sorted(ids)


def previous_snapshot(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """The newest complete snapshot older than ``batch_id`` (empty before the first)."""
    ids = complete_snapshots(spark, root, before=batch_id)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(root, ids[-1]))


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the snapshot of ``batch_id``; a replay of the batch replaces it whole."""
    df.write.mode("overwrite").parquet(snapshot_path(root, batch_id))


def latest_snapshot(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current result table: the newest complete snapshot."""
    ids = complete_snapshots(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(root, ids[-1]))
