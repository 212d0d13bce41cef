"""Run-log reports: the latest run, health, history, status counts and stage trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papyra.sources.tables import Tables


def filter_runs(log: DataFrame, start=None, end=None, statuses=None) -> DataFrame:
    """Inclusive date range on created_at and a status set; absent bounds impose nothing."""
    day = F.to_date("created_at")
    if start is not None:
        log = log.where(day >= F.to_date(F.lit(str(start))))
    if end is not None:
        log = log.where(day <= F.to_date(F.lit(str(end))))
    if statuses is not None:
        log = log.where(F.col("status").isin(list(statuses)))
    return log


def latest_run_rows(log: DataFrame) -> DataFrame:
    """Rows of the run owning the newest row (ties to the greater id)."""
    latest = log.agg(F.max_by("run_id", F.struct("created_at", "id")).alias("_latest"))
    return log.join(F.broadcast(latest), F.col("run_id") == F.col("_latest"), "left_semi")


def latest_run_summary(log: DataFrame) -> DataFrame:
    rows = latest_run_rows(log)
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("stages"),
        F.sum("processed_records").cast("bigint").alias("total_records"),
        F.sum("duration_sec").cast("double").alias("total_duration"),
        F.count_if(F.col("status") == "S").alias("successes"))


def run_health(log: DataFrame) -> DataFrame:
    agg = log.agg(F.count(F.lit(1)).alias("_n"),
                  (F.lit(100.0) * F.count_if(F.col("status") == "S") / F.count(F.lit(1))).alias("success_pct"),
                  F.avg("duration_sec").alias("avg_duration"),
                  F.avg("processed_records").cast("double").alias("avg_records"))
    return agg.where(F.col("_n") > 0).drop("_n")


def run_history(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id").agg(
        F.min("created_at").alias("start_time"),
        F.sum("processed_records").cast("bigint").alias("total_records"),
        F.sum("duration_sec").cast("double").alias("total_duration"),
        F.array_join(F.array_sort(F.collect_set("status")), ",").alias("statuses"))


def status_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def latest_run_stages(log: DataFrame) -> DataFrame:
    rows = latest_run_rows(log)
    cols = ["id", "stage_name", "component", "processed_records", "duration_sec", "status", "created_at"]
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").desc())
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def stage_trend(log: DataFrame) -> DataFrame:
    return log.groupBy("stage_name", F.to_date("created_at").alias("day")).agg(
        F.sum("processed_records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "F").alias("failures"))


def purge_cutoff(as_of, days: int = 210):
    return F.to_timestamp_ntz(F.date_sub(F.to_date(F.lit(str(as_of))), days))


def purge_expired(log: DataFrame, as_of, days: int = 210, ts_col: str = "created_at") -> DataFrame:
    """Rows kept by the retention rule: at or after the cutoff, or with no time."""
    cutoff = purge_cutoff(as_of, days)
    return log.where(F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff))


def purge_counts(tables: dict, as_of, days: int = 210, ts_col: str = "created_at") -> DataFrame:
    """Per table: rows the rule deletes and keeps, counting stored repeats."""
    cutoff = purge_cutoff(as_of, days)
    parts = []
    for name, df in tables.items():
        old = F.col(ts_col).isNotNull() & (F.col(ts_col) < cutoff)
        parts.append(df.agg(F.lit(name).alias("log_table"), F.count_if(old).alias("deleted"),
                            F.count_if(~old | F.col(ts_col).isNull()).alias("kept")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_since(df: DataFrame, mark, ts_col: str = "created_at", key: str = "id") -> DataFrame:
    """Rows at or after the high-water mark, one per key; the filter reaches the Parquet scan."""
    return df.where(F.col(ts_col) >= F.to_timestamp_ntz(F.lit(str(mark)))).dropDuplicates([key])


# ---- jobs over a table folder -------------------------------------------------------------

def _runs(spark, root):
    return filter_runs(Tables(spark, root).stage_runs)


def latest_run_summary_job(spark, root: str) -> DataFrame:
    return latest_run_summary(_runs(spark, root))


def run_health_job(spark, root: str) -> DataFrame:
    return run_health(_runs(spark, root))


def run_history_job(spark, root: str) -> DataFrame:
    return run_history(_runs(spark, root))


def status_counts_job(spark, root: str) -> DataFrame:
    return status_counts(_runs(spark, root))


def latest_run_stages_job(spark, root: str) -> DataFrame:
    return latest_run_stages(_runs(spark, root))


def stage_trend_job(spark, root: str) -> DataFrame:
    return stage_trend(_runs(spark, root))


# ---- reference SQL (DuckDB) over the same tables, used by the tests -------------------------

_LATEST = "SELECT run_id FROM stage_runs ORDER BY created_at DESC, id DESC LIMIT 1"

LATEST_RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*)::BIGINT AS stages, sum(processed_records)::BIGINT AS total_records,
       sum(duration_sec)::DOUBLE AS total_duration, (count(*) FILTER (WHERE status = 'S'))::BIGINT AS successes
FROM stage_runs WHERE run_id IN ({_LATEST}) GROUP BY run_id
"""

RUN_HEALTH_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE status = 'S') / count(*) AS success_pct,
       avg(duration_sec)::DOUBLE AS avg_duration, avg(processed_records)::DOUBLE AS avg_records
FROM stage_runs HAVING count(*) > 0
"""

RUN_HISTORY_SQL = """
SELECT run_id, min(created_at) AS start_time, sum(processed_records)::BIGINT AS total_records,
       sum(duration_sec)::DOUBLE AS total_duration, string_agg(DISTINCT status, ',' ORDER BY status) AS statuses
FROM stage_runs GROUP BY run_id
"""

STATUS_COUNTS_SQL = "SELECT status, count(*)::BIGINT AS count FROM stage_runs GROUP BY status"

LATEST_RUN_STAGES_SQL = f"""
SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INTEGER AS rank, id, stage_name, component,
       processed_records, duration_sec, status, created_at
FROM stage_runs WHERE run_id IN ({_LATEST})
"""

STAGE_TREND_SQL = """
SELECT stage_name, created_at::DATE AS day, sum(processed_records)::BIGINT AS records, count(*)::BIGINT AS attempts,
       (count(*) FILTER (WHERE status = 'F'))::BIGINT AS failures
FROM stage_runs GROUP BY 1, 2
"""

LOG_RETENTION_PURGE_SQL = """
WITH c AS (SELECT (DATE '2025-08-01' - INTERVAL 210 DAY)::TIMESTAMP AS cutoff)
SELECT 'logs' AS log_table, (count(*) FILTER (WHERE created_at < cutoff))::BIGINT AS deleted,
       (count(*) FILTER (WHERE created_at IS NULL OR created_at >= cutoff))::BIGINT AS kept FROM logs, c
UNION ALL
SELECT 'stage_runs', (count(*) FILTER (WHERE created_at < cutoff))::BIGINT,
       (count(*) FILTER (WHERE created_at IS NULL OR created_at >= cutoff))::BIGINT FROM stage_runs, c
"""

INCREMENTAL_LOG_EXTRACT_SQL = """
SELECT DISTINCT ON (id) id, user_id, action, details, created_at, hash_id FROM logs
WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
"""
