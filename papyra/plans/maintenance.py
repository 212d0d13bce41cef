"""Log retention: rewrite each log table without rows older than the retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papyra.operators.monitor import purge_counts, purge_expired
from papyra.session import scratch_path
from papyra.sources.tables import Tables
from papyra.streaming.store import VersionedTable

RETENTION_AS_OF = "2025-08-01"


def purge_logs(spark: SparkSession, tables: dict, store_root: str, as_of, days: int = 210) -> DataFrame:
    """``tables`` maps name -> DataFrame (the current rows).  Writes the kept rows of each as the
    next version under ``store_root/name`` and returns (log_table, deleted, kept)."""
    counts = purge_counts(tables, as_of, days).persist()
    counts.count()
    for name, df in tables.items():
        table = VersionedTable(spark, f"{store_root}/{name}")
        versions = table.versions()
        table.write(purge_expired(df, as_of, days), (versions[-1] + 1) if versions else 0)
    return counts


def current(spark: SparkSession, store_root: str, name: str) -> DataFrame | None:
    return VersionedTable(spark, f"{store_root}/{name}").latest()


def log_retention_purge_job(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both log tables of ``root`` into a new folder without their expired rows; the counts."""
    t = Tables(spark, root)
    return purge_logs(spark, {"logs": t.logs, "stage_runs": t.stage_runs}, scratch_path(spark, "kept-logs"), RETENTION_AS_OF)
