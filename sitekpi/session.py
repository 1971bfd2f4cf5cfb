"""Session settings and shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings the jobs are written for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes), UTC timestamps and
# ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Spark broadcasts a join side by its size in bytes. At 64 MB the key lists of several
    # million customers or products still reach every fact row without a shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sitekpi") -> SparkSession:
    """A local session for development and tests (UI off, small shuffle fan-out)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts and intermediate tables there, never to a machine-local
    temporary folder. The setting must be present on the session.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/sitekpi/{label}-{uuid.uuid4().hex[:12]}"


def _recorded_dir(spark: SparkSession, label: str) -> str:
    path = new_work_dir(spark, label)
    for made in _recorded:
        made.append(path)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and continue from it.

    Used at small stage boundaries (payroll table, weekly goals, the weekly KPI panel)
    that later steps read several times: the lineage is cut, so a lost executor
    re-reads the table instead of recomputing the fact aggregation, and later plans
    stay small. (A reliable ``checkpoint()`` would evaluate its input twice.)
    """
    path = _recorded_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_by_key(df: DataFrame, label: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Like ``materialize``, but dealt out and sorted by ``key`` once and for all.

    The first DataFrame is joined by the key without another shuffle of its rows. The second
    reads the same files as any others; use it for unions, which Spark 4.1 sums up wrongly
    if their parts are dealt out by key. The catalog entry that tells Spark of the order is
    removed at once; the first DataFrame keeps what it said.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, name = _recorded_dir(spark, label), f"sitekpi_{uuid.uuid4().hex}"
    writer = df.repartition(parts, key).write.format("parquet").bucketBy(parts, key).sortBy(key)
    writer.option("path", path).saveAsTable(name)
    table = spark.table(name)
    plain = spark.read.schema(table.schema).parquet(path)
    spark.sql(f"DROP TABLE {name}")
    return table, plain


_recorded: list[list[str]] = []


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The paths of all tables that ``materialize`` writes inside the block, so that they can be removed later."""
    made: list[str] = []
    _recorded.append(made)
    try:
        yield made
    finally:
        _recorded[:] = [m for m in _recorded if m is not made]


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that ``recorded_tables`` listed in this run, through the file system that holds them."""
    for path in made:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    made.clear()
