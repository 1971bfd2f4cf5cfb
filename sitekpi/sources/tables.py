"""Access to the input tables of the report, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily reads ``<root>/<name>.parquet`` for each input table.

    Reads are plain Parquet scans: Catalyst prunes columns and pushes filters into
    them, so callers select and filter freely.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], root: str = "") -> Tables:
        """Tables backed by given DataFrames (e.g. built in memory); others read from ``root``."""
        t = cls(spark, root)
        t._cache.update(frames)
        return t

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._cache[name]

    fact_sales = property(lambda self: self("fact_sales"))
    dim_time = property(lambda self: self("dim_time"))
    dim_customers = property(lambda self: self("dim_customers"))
    dim_warehouses = property(lambda self: self("dim_warehouses"))
    dim_products = property(lambda self: self("dim_products"))
    dim_commodities = property(lambda self: self("dim_commodities"))
    fiscal_days = property(lambda self: self("fiscal_days"))
    product_master = property(lambda self: self("product_master"))
    xfer_header = property(lambda self: self("xfer_header"))
    xfer_detail = property(lambda self: self("xfer_detail"))
    inbox_files = property(lambda self: self("inbox_files"))
    timecard_lines = property(lambda self: self("timecard_lines"))
