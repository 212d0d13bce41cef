"""Hourly usage-report refresh: recompute every report and upsert each by its business key.

Report tables are versioned folders; a refresh merges the stored rows with the new ones by
key (new rows win, untouched keys stay) and writes the next version, so the same input run
twice leaves every table unchanged.  The log high-water mark advances only after all reports
are written.  Nothing is written when the file catalogue is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papyra.operators import usage as U
from papyra.plans.runlog import RunLog
from papyra.plans.watermark import Watermark
from papyra.streaming.store import VersionedTable

REPORT_KEYS = {
    "file_types": ["file_type"], "keywords": ["keyword"], "ai_keywords": ["keyword"], "outcomes": ["outcome"],
    "failed": ["keyword"], "file_info": ["file_id"], "previews": ["log_id"], "ai_results": ["user_id", "title"],
    "storage": ["kind"],
}


def reports(logs: DataFrame, files: DataFrame, storage_snapshot: DataFrame) -> dict:
    """Every usage report, recomputed in full (AI keyword counts kept apart from plain ones)."""
    return {
        "file_types": U.file_type_usage(files),
        "keywords": U.top_keywords(logs).drop("rank"),
        "ai_keywords": U.ai_query_counts(logs),
        "outcomes": U.search_outcomes(logs),
        "failed": U.failed_keywords(logs),
        "file_info": U.file_info(files),
        "previews": U.preview_actions(logs),
        "ai_results": U.ai_result_counts(logs),
        "storage": U.storage_usage(storage_snapshot),
    }


def upsert_by_key(stored: DataFrame | None, new: DataFrame, keys: list[str]) -> DataFrame:
    """New rows replace stored rows with the same key; other stored rows stay."""
    if stored is None:
        return new
    kept = stored.join(new.select(*keys), [stored[k].eqNullSafe(new[k]) for k in keys], "left_anti")
    return kept.unionByName(new)


def usage_report_refresh(spark: SparkSession, logs: DataFrame, files: DataFrame, storage_snapshot: DataFrame,
                         store_root: str, run_id: str = "usage-refresh") -> DataFrame:
    """(report, rows) for every report written; empty when the catalogue is empty."""
    log = RunLog(spark, f"{store_root}/run_log")
    if files.isEmpty():
        log.append(run_id, "usage_reports", 0, 0.0, "S", "spark", "file catalogue empty; reports skipped")
        return spark.createDataFrame([], "report string, rows bigint")
    out = []

    def refresh():
        for name, df in reports(logs, files, storage_snapshot).items():
            df = df.persist()
            table = VersionedTable(spark, f"{store_root}/{name}")
            versions = table.versions()
            merged = upsert_by_key(table.latest(), df, REPORT_KEYS[name])
            table.write(merged, (versions[-1] + 1) if versions else 0)
            out.append((name, df.count()))
            df.unpersist()
        Watermark(spark, f"{store_root}/log_mark").advance(logs, "created_at")
        return sum(n for _, n in out)

    log.run_stage(run_id, "usage_reports", refresh)
    return spark.createDataFrame(out, "report string, rows bigint")
