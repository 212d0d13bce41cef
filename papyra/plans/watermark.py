"""A stored high-water mark: read, then advanced only after the work it guards succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.operators.monitor import changed_since
from papyra.session import scratch_path
from papyra.sources.layers import write_layer
from papyra.sources.tables import Tables
from papyra.streaming.store import VersionedTable

INITIAL_MARK = "2025-01-01 00:00:00"


class Watermark:
    def __init__(self, spark: SparkSession, path: str, initial: str = INITIAL_MARK):
        self.spark = spark
        self.table = VersionedTable(spark, path)
        self.initial = initial

    def value(self):
        latest = self.table.latest()
        if latest is None:
            return self.initial
        return latest.first()["mark"]

    def store(self, mark) -> None:
        versions = self.table.versions()
        df = self.spark.createDataFrame([(mark,)], "mark timestamp_ntz")
        self.table.write(df.coalesce(1), (versions[-1] + 1) if versions else 0)

    def advance(self, df: DataFrame, ts_col: str) -> None:
        """Store max(ts_col) of df if it is later than the current mark."""
        top = df.select(F.max(ts_col).alias("m")).first()["m"]
        if top is None:
            return
        cur = self.value()
        if isinstance(cur, str) or top > cur:
            self.store(top)


def incremental_extract(spark: SparkSession, logs: DataFrame, out_root: str, mark_path: str,
                        ts_col: str = "created_at", key: str = "id") -> DataFrame:
    """Write the rows changed since the stored mark, then advance the mark to their maximum."""
    wm = Watermark(spark, mark_path)
    mark = wm.value()
    rows = changed_since(logs, mark, ts_col, key)
    table = VersionedTable(spark, out_root)
    versions = table.versions()
    version = (versions[-1] + 1) if versions else 0
    n = write_layer(rows, table.path(version))
    written = spark.read.parquet(table.path(version))
    if n:
        wm.advance(written, ts_col)
    return written


def incremental_log_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """The first extract of the logs of ``root``, stored in a new folder beside its mark."""
    folder = scratch_path(spark, "log-extract")
    return incremental_extract(spark, Tables(spark, root).logs, f"{folder}/rows", f"{folder}/mark")
