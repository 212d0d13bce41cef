"""Usage reports over the activity log and the file catalogue.

Log rows repeated under the same id are copies, so every report first keeps one row per id.
JSON ``details`` is parsed once into a VARIANT; invalid text parses to null and drops out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papyra.functions import json as J
from papyra.functions.text import row_key
from papyra.operators.topk import top_n
from papyra.sources.tables import Tables

LOCAL_ORIGIN = "本地"  # label shown for files previewed from the raw (local) bucket
NUMERIC_KEYWORD = r"^(0|[1-9][0-9]{0,3})$"  # the decimal strings 0..9999 without leading zeros


def one_per_id(logs: DataFrame) -> DataFrame:
    """Keep one row per log id (repeated ids are identical copies)."""
    return logs.dropDuplicates(["id"])


def plain_searches(logs: DataFrame, action: str = "full_search") -> DataFrame:
    """Search rows whose details mention ``search_query`` and parse as JSON, one per id."""
    rows = (logs.where((F.col("action") == action) & F.col("details").contains("search_query"))
                .select("id", "user_id", "details"))
    return (one_per_id(rows).withColumn("_v", J.parse("details"))
                            .where(F.col("_v").isNotNull()))


def with_keyword(searches: DataFrame) -> DataFrame:
    """keyword = first element of an array ``search_query`` or the whole string."""
    return searches.withColumn("keyword", J.first_or_whole(F.col("_v"), "$.search_query"))


def top_keywords(logs: DataFrame, n: int = 10, action: str = "full_search") -> DataFrame:
    """Most searched keywords, ignoring the numbers 0..9999 written without leading zeros."""
    kw = with_keyword(plain_searches(logs, action)).where(F.col("keyword").isNotNull())
    kw = kw.where(~F.col("keyword").rlike(NUMERIC_KEYWORD))
    counts = kw.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))
    return top_n(counts, n, [F.col("count").desc(), F.col("keyword").asc()], ["keyword", "count"])


def with_outcome(searches: DataFrame) -> DataFrame:
    failed = J.get_str(F.col("_v"), "$.query_id") == F.lit("")
    return searches.withColumn("outcome", F.when(failed, "failed").otherwise("found"))


def search_outcomes(logs: DataFrame, action: str = "full_search") -> DataFrame:
    """Count searches that failed (``query_id`` is "") and that found something."""
    return (with_outcome(plain_searches(logs, action))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("count")))


def failed_keywords(logs: DataFrame, action: str = "full_search") -> DataFrame:
    """Distinct keywords of failed searches (no numeric filter)."""
    rows = with_keyword(with_outcome(plain_searches(logs, action)))
    return (rows.where((F.col("outcome") == "failed") & F.col("keyword").isNotNull())
                .select("keyword").distinct())


def ai_query_counts(logs: DataFrame, action: str = "full_search_ai") -> DataFrame:
    """How often each whole AI query was sent: strings as written, arrays as JSON text."""
    rows = one_per_id(logs.where(F.col("action") == action).select("id", "details"))
    kw = rows.select(J.get_str(J.parse("details"), "$.search_query").alias("keyword"))
    return kw.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))


def ai_result_counts(logs: DataFrame, action: str = "full_search_ai") -> DataFrame:
    """Per (user, AI-returned title): searches with a non-null query, and a SHA-256 row key."""
    rows = one_per_id(logs.where(F.col("action") == action).select("id", "user_id", "details"))
    v = J.parse("details")
    rows = rows.select("user_id", v.alias("_v"))
    ml = J.parse(J.get_str(F.col("_v"), "$.ml_response"))
    rows = rows.select("user_id", J.get_str(ml, "$.title").alias("title"),
                       J.get_variant(F.col("_v"), "$.search_query").alias("_q"))
    rows = rows.where(F.col("title").isNotNull() & F.col("user_id").isNotNull())
    has_query = F.col("_q").isNotNull() & ~F.is_variant_null(F.col("_q"))
    out = rows.groupBy("user_id", "title").agg(F.count_if(has_query).alias("result_count"))
    return out.withColumn("hash_id", F.sha2(F.concat_ws("_", "user_id", "title"), 256))


def file_type_usage(files: DataFrame) -> DataFrame:
    """Per file type: file count and total size in whole KB (floored after summing)."""
    return files.groupBy("file_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.expr("coalesce(sum(file_size), 0) div 1024").cast("bigint").alias("size_kb"))


def file_info(files: DataFrame) -> DataFrame:
    """One report row per catalogued file; the creation time as text, unshifted."""
    return files.select(F.col("id").cast("bigint").alias("file_id"), "file_type", "file_size",
                        F.col("title").alias("file_name"), F.lit(1).cast("int").alias("count"),
                        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"))


def preview_actions(logs: DataFrame) -> DataFrame:
    """File previews flattened into user actions; bucket ``raw`` shows as the local origin."""
    rows = one_per_id(logs.where(F.col("action") == "preview_file"))
    v = J.parse("details")
    bucket = J.get_str(v, "$.bucket")
    return rows.select(F.col("id").cast("bigint").alias("log_id"), F.col("user_id").cast("string"),
                       "action", J.get_str(v, "$.file_name").alias("file_name"),
                       J.get_str(v, "$.file_type").alias("file_type"),
                       F.when(bucket == "raw", F.lit(LOCAL_ORIGIN)).otherwise(bucket).alias("origin"),
                       "created_at")


def file_activity(files: DataFrame, logs: DataFrame) -> DataFrame:
    """Uploads, downloads, distinct users and last use of every catalogued file, ids as text.

    A log row names its file by a JSON integer or by the same digits in a string.
    """
    rows = one_per_id(logs.where(F.col("action").isin("download_file", "upload_file"))
                          .select("id", "action", "user_id", "details", "created_at"))
    v = J.parse("details")
    named = F.when(J.type_of(v, "$.file_id").isin("BIGINT", "STRING"), J.get_str(v, "$.file_id"))
    used = rows.select(named.alias("file_id"), "action", "user_id", "created_at").where(F.col("file_id").isNotNull())
    used = used.groupBy("file_id").agg(
        F.count_if(F.col("action") == "download_file").alias("downloads"), F.count_if(F.col("action") == "upload_file").alias("uploads"),
        F.count_distinct("user_id").alias("users"), F.max("created_at").alias("last_used"))
    ids = [F.col(c).cast("bigint").cast("string").alias(out) for c, out in (("id", "file_id"), ("owner_id", "owner_id"), ("life_circle_id", "life_circle_id"))]
    return (files.select(ids[0], "title", "file_type", *ids[1:]).join(used, "file_id", "left")
                 .na.fill(0, ["downloads", "uploads", "users"]))


def catalog_totals(files: DataFrame) -> DataFrame:
    """File count and bytes, scaled by powers of 1000 to a readable unit."""
    agg = files.agg(F.count(F.lit(1)).alias("files"),
                    F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("total_bytes"))
    b = F.col("total_bytes")
    return agg.select(
        "files", "total_bytes",
        F.when(b >= 1_000_000_000, b / F.lit(1e9)).when(b >= 1_000_000, b / F.lit(1e6))
         .otherwise(b.cast("double")).alias("total_size"),
        F.when(b >= 1_000_000_000, "GB").when(b >= 1_000_000, "MB").otherwise("B").alias("unit"))


def storage_usage(snapshot: DataFrame) -> DataFrame:
    """Unpivot a storage snapshot (``used_disk_gb``, ``free_disk_gb``) into two labelled rows."""
    return (snapshot.select(F.col("used_disk_gb").cast("double").alias("used"),
                            F.col("free_disk_gb").cast("double").alias("free"))
                    .unpivot([], ["used", "free"], "kind", "value"))


# ---- jobs over a table folder -------------------------------------------------------------

def top_search_keywords_job(spark, root: str) -> DataFrame:
    return top_keywords(Tables(spark, root).logs)


def search_outcomes_job(spark, root: str) -> DataFrame:
    return search_outcomes(Tables(spark, root).logs)


def failed_keywords_job(spark, root: str) -> DataFrame:
    return failed_keywords(Tables(spark, root).logs)


def ai_query_counts_job(spark, root: str) -> DataFrame:
    return ai_query_counts(Tables(spark, root).logs)


def ai_result_counts_job(spark, root: str) -> DataFrame:
    return ai_result_counts(Tables(spark, root).logs)


def file_type_usage_job(spark, root: str) -> DataFrame:
    return file_type_usage(Tables(spark, root).files)


def file_info_report_job(spark, root: str) -> DataFrame:
    return file_info(Tables(spark, root).files)


def preview_actions_job(spark, root: str) -> DataFrame:
    return preview_actions(Tables(spark, root).logs)


def file_activity_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return file_activity(t.files, t.logs)


def catalog_totals_job(spark, root: str) -> DataFrame:
    return catalog_totals(Tables(spark, root).files)


__all__ = ["row_key"]


# ---- reference SQL (DuckDB) over the same tables, used by the tests -------------------------

FILE_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT ON (id) action, user_id, created_at, TRY_CAST(details AS JSON) AS d FROM logs
           WHERE action IN ('download_file', 'upload_file')),
u AS (SELECT action, user_id, created_at, d ->> '$.file_id' AS file_id FROM l
      WHERE json_type(d, '$.file_id') IN ('BIGINT', 'UBIGINT', 'VARCHAR'))
SELECT f.id::BIGINT::VARCHAR AS file_id, f.title, f.file_type, f.owner_id::BIGINT::VARCHAR AS owner_id,
       f.life_circle_id::BIGINT::VARCHAR AS life_circle_id,
       count(*) FILTER (WHERE u.action = 'download_file') AS downloads, count(*) FILTER (WHERE u.action = 'upload_file') AS uploads,
       count(DISTINCT u.user_id) AS users, max(u.created_at) AS last_used
FROM files f LEFT JOIN u ON f.id::BIGINT::VARCHAR = u.file_id GROUP BY ALL
"""

_SEARCHES = """
SELECT DISTINCT ON (id) id, user_id, details FROM logs
WHERE action = '{action}' AND contains(details, 'search_query') AND json_valid(details)
"""

_KEYWORD = """CASE WHEN json_type(details, '$.search_query') = 'ARRAY' THEN json_extract_string(details, '$.search_query[0]')
     WHEN json_type(details, '$.search_query') = 'VARCHAR' THEN json_extract_string(details, '$.search_query') END"""

_OUTCOME = "CASE WHEN json_extract_string(details, '$.query_id') = '' THEN 'failed' ELSE 'found' END"

TOP_SEARCH_KEYWORDS_SQL = f"""
WITH s AS ({_SEARCHES.format(action='full_search')}),
k AS (SELECT {_KEYWORD} AS keyword FROM s),
c AS (SELECT keyword, count(*)::BIGINT AS count FROM k
      WHERE keyword IS NOT NULL AND NOT regexp_matches(keyword, '^(0|[1-9][0-9]{{0,3}})$') GROUP BY keyword)
SELECT (row_number() OVER (ORDER BY count DESC, keyword))::INTEGER AS rank, keyword, count
FROM c ORDER BY count DESC, keyword LIMIT 10
"""

SEARCH_OUTCOMES_SQL = f"""
WITH s AS ({_SEARCHES.format(action='full_search')})
SELECT {_OUTCOME} AS outcome, count(*)::BIGINT AS count FROM s GROUP BY 1
"""

FAILED_KEYWORDS_SQL = f"""
WITH s AS ({_SEARCHES.format(action='full_search')}),
k AS (SELECT {_KEYWORD} AS keyword, {_OUTCOME} AS outcome FROM s)
SELECT DISTINCT keyword FROM k WHERE outcome = 'failed' AND keyword IS NOT NULL
"""

AI_QUERY_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) id, details FROM logs WHERE action = 'full_search_ai'),
k AS (SELECT json_extract_string(details, '$.search_query') AS keyword FROM r WHERE json_valid(details))
SELECT keyword, count(*)::BIGINT AS count FROM k WHERE keyword IS NOT NULL GROUP BY keyword
"""

AI_RESULT_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) id, user_id, details FROM logs WHERE action = 'full_search_ai'),
p AS (SELECT user_id, details, json_extract_string(details, '$.ml_response') AS ml FROM r WHERE json_valid(details)),
q AS (SELECT user_id, CASE WHEN json_valid(ml) THEN json_extract_string(ml, '$.title') END AS title,
             json_type(details, '$.search_query') AS qt FROM p)
SELECT user_id, title, (count(*) FILTER (WHERE qt IS NOT NULL AND qt <> 'NULL'))::BIGINT AS result_count,
       sha256(user_id || '_' || title) AS hash_id
FROM q WHERE title IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, title
"""

FILE_TYPE_USAGE_SQL = """
SELECT file_type, count(*)::BIGINT AS count, (coalesce(sum(file_size), 0) // 1024)::BIGINT AS size_kb
FROM files GROUP BY file_type
"""

FILE_INFO_REPORT_SQL = """
SELECT id::BIGINT AS file_id, file_type, file_size, title AS file_name, 1::INTEGER AS count,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at FROM files
"""

PREVIEW_ACTIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM logs WHERE action = 'preview_file'),
p AS (SELECT id, user_id, action, created_at,
             CASE WHEN json_valid(details) THEN json_extract_string(details, '$.file_name') END AS file_name,
             CASE WHEN json_valid(details) THEN json_extract_string(details, '$.file_type') END AS file_type,
             CASE WHEN json_valid(details) THEN json_extract_string(details, '$.bucket') END AS bucket FROM r)
SELECT id::BIGINT AS log_id, user_id, action, file_name, file_type,
       CASE WHEN bucket = 'raw' THEN '本地' ELSE bucket END AS origin, created_at FROM p
"""

CATALOG_TOTALS_SQL = """
WITH a AS (SELECT count(*)::BIGINT AS files, coalesce(sum(file_size), 0)::BIGINT AS total_bytes FROM files)
SELECT files, total_bytes,
       CASE WHEN total_bytes >= 1000000000 THEN total_bytes / 1e9 WHEN total_bytes >= 1000000 THEN total_bytes / 1e6
            ELSE total_bytes::DOUBLE END AS total_size,
       CASE WHEN total_bytes >= 1000000000 THEN 'GB' WHEN total_bytes >= 1000000 THEN 'MB' ELSE 'B' END AS unit
FROM a
"""


def check_not_empty(tables: dict) -> DataFrame:
    """One row per table: (checked, rows, passed = rows > 0)."""
    parts = [df.agg(F.lit(name).alias("checked"), F.count(F.lit(1)).alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("rows") > 0)


def output_checks_job(spark, root: str) -> DataFrame:
    from papyra.operators.features import gold_from_tables
    return check_not_empty({"gold": gold_from_tables(spark, root), "files": Tables(spark, root).files})
