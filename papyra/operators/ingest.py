"""Daily file ingestion: the manifest of landed files, user sync and catalogue upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papyra.functions.files import ADMITTED_TYPES, file_title, object_class, object_path, split_name
from papyra.operators.merge import upsert
from papyra.operators.ranking import sequential_ids
from papyra.sources.tables import Tables

DEFAULT_SINCE = "2025-11-07 00:00:00"
CATALOG_KEY = ["title", "owner_id", "file_type"]


def first_post_per_image(posts: DataFrame) -> DataFrame:
    """The post with the smallest id for each image name (exact, case-sensitive)."""
    return posts.groupBy("image").agg(F.min_by(F.struct("id", "external_uid", "life_circle_id", "original_name"),
                                               F.col("id")).alias("_p")).select(
        F.col("image").alias("filename"), F.col("_p.external_uid").alias("external_uid"),
        F.col("_p.life_circle_id").alias("life_circle_id"), F.col("_p.original_name").alias("original_name"),
        F.lit(True).alias("_has_post"))


def ingest_manifest(listing: DataFrame, posts: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Per file landed at or after ``since``: status, type, class, title and owning forum user."""
    files = listing.where(F.col("mtime") >= F.to_timestamp_ntz(F.lit(since)))
    stem, ext = split_name("filename")
    files = files.select("filename", "size", "mtime", F.lower(stem).alias("stem"), F.lower(ext).alias("file_type"))
    joined = files.join(first_post_per_image(posts), "filename", "left")
    admitted_type = F.col("file_type").isin(*ADMITTED_TYPES)
    status = (F.when(~admitted_type, "skipped_type").when(F.col("_has_post").isNull(), "no_post")
               .when(F.col("external_uid").isNull(), "rejected").otherwise("admitted"))
    keep = admitted_type
    return joined.select(
        "filename", status.alias("status"), "file_type", "stem",
        F.when(keep, object_class("file_type")).alias("class"),
        F.when(keep, file_title("original_name", "stem")).alias("title"),
        F.when(keep, F.col("external_uid")).cast("bigint").alias("external_uid"),
        F.when(keep, F.col("life_circle_id")).cast("bigint").alias("life_circle_id"),
        F.col("size").cast("bigint").alias("size"), "mtime")


def new_files_only(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Admitted files the catalogue does not hold for the same title, forum user and type."""
    admitted = manifest.where(F.col("status") == "admitted")
    known = catalog.select("title", "external_uid", "file_type")
    return admitted.join(known, ["title", "external_uid", "file_type"], "left_anti").select(
        "filename", "title", "external_uid", "file_type")


def platform_users(catalog: DataFrame) -> DataFrame:
    """The platform's user ids as the catalogue records them: (id, external_uid)."""
    return catalog.groupBy("external_uid").agg(F.min("owner_id").alias("id"))


def upsert_users(users: DataFrame, source_users: DataFrame) -> DataFrame:
    """Insert unseen forum users as active; rename known ones whose name changed (null-safe).

    users: (id, external_uid, user_name, email, is_active); source_users: (external_uid,
    user_name, email).  Existing ids stay; new ids continue after the largest one.
    """
    src = source_users.dropDuplicates(["external_uid"])
    known = users.join(src.select("external_uid", F.col("user_name").alias("_new_name")), "external_uid", "left")
    renamed = known.select(
        "id", "external_uid",
        F.when(F.col("_new_name").isNotNull() & ~F.col("user_name").eqNullSafe(F.col("_new_name")),
               F.col("_new_name")).otherwise(F.col("user_name")).alias("user_name"),
        "email", "is_active")
    fresh = src.join(users.select("external_uid"), "external_uid", "left_anti")
    start = users.select(F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).scalar()
    fresh = sequential_ids(fresh, ["external_uid"], start).select(
        F.col("id").cast("bigint"), "external_uid", "user_name", "email", F.lit(True).alias("is_active"))
    return renamed.unionByName(fresh)


def owner_ids(admitted: DataFrame, catalog: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """(external_uid, owner_id): known users keep their id, unseen ones get new ids.

    ``users`` is the synced user table; without it the catalogue says who is known."""
    known = platform_users(catalog) if users is None else users.select("external_uid", "id")
    uids = admitted.select("external_uid").distinct()
    have = uids.join(known, "external_uid")
    fresh = uids.join(known, "external_uid", "left_anti")
    taken = catalog.select(F.col("owner_id").alias("id")).unionByName(known.select("id"))
    start = taken.select(F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).scalar()
    fresh = sequential_ids(fresh, ["external_uid"], start, out="id")
    return have.unionByName(fresh.select("external_uid", "id")).withColumnRenamed("id", "owner_id")


def catalog_rows(manifest: DataFrame, catalog: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Catalogue rows of the admitted files, one per (title, owner_id, file_type)."""
    admitted = manifest.where(F.col("status") == "admitted")
    owners = owner_ids(admitted, catalog, users)
    rows = admitted.join(owners, "external_uid")
    return rows.select(
        "title", F.col("owner_id").cast("bigint"), "file_type",
        object_path("class", "owner_id", "stem").alias("file_path"), F.col("size").alias("file_size"),
        F.lit(1).cast("int").alias("topic_id"), "external_uid", "life_circle_id", "mtime", "filename")


def newest_per_object(rows: DataFrame) -> DataFrame:
    """The landed file whose bytes belong under each object key: the latest, then the greatest name."""
    return rows.groupBy("file_path", "file_type").agg(F.max_by("filename", F.struct("mtime", "filename")).alias("filename"))


def upsert_catalog(catalog: DataFrame, rows: DataFrame, loaded_at=None) -> DataFrame:
    """The whole catalogue after the load: existing keys keep id, content and created_at and
    take the new path, size, topic and lifecycle id; new keys get new ids after the largest."""
    per_key = rows.groupBy(*CATALOG_KEY).agg(F.max_by(F.struct("file_path", "file_size", "topic_id", "external_uid",
                                                               "life_circle_id"),
                                                      F.struct("mtime", "filename")).alias("_r"))
    per_key = per_key.select(*CATALOG_KEY, "_r.*", F.lit(1).alias("_order"))
    existing = catalog.join(per_key.select(*CATALOG_KEY), CATALOG_KEY, "left_semi").select("id", *CATALOG_KEY)
    new_keys = per_key.join(catalog.select(*CATALOG_KEY), CATALOG_KEY, "left_anti").select(*CATALOG_KEY)
    start = catalog.select(F.coalesce(F.max("id"), F.lit(0)) + F.lit(1)).scalar()
    new_ids = sequential_ids(new_keys, CATALOG_KEY, start)
    ids = existing.unionByName(new_ids.select("id", *CATALOG_KEY))
    source = (per_key.join(ids, CATALOG_KEY)
                     .select(F.col("id").cast("bigint"), *CATALOG_KEY, "file_path", "file_size", "topic_id",
                             "external_uid", "life_circle_id", F.lit(None).cast("string").alias("content"),
                             F.to_timestamp_ntz(F.lit(loaded_at)).alias("created_at") if loaded_at is not None
                             else F.lit(None).cast("timestamp_ntz").alias("created_at"), "_order"))
    target = catalog.select("id", "title", "file_path", "file_type", "file_size", "topic_id", "owner_id",
                            "external_uid", "life_circle_id", "content", "created_at")
    return upsert(target, source, CATALOG_KEY, ["_order"],
                  update_cols=["file_path", "file_size", "topic_id", "life_circle_id"])


# ---- jobs over a table folder -------------------------------------------------------------

def ingest_manifest_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest_manifest(t.landed_files, t.source_posts).drop("mtime")


def new_files_only_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_files_only(ingest_manifest(t.landed_files, t.source_posts), t.files)


# ---- reference SQL (DuckDB) over the same tables, used by the tests -------------------------

_MANIFEST = r"""
WITH f AS (
  SELECT filename, size,
         lower(CASE WHEN regexp_matches(filename, '^.+\.[^.]*$') THEN regexp_extract(filename, '^(.+)\.[^.]*$', 1)
                    ELSE filename END) AS stem,
         lower(CASE WHEN regexp_matches(filename, '^.+\.[^.]*$') THEN regexp_extract(filename, '^.+\.([^.]*)$', 1)
                    ELSE '' END) AS file_type
  FROM landed_files WHERE mtime >= TIMESTAMP '2025-11-07 00:00:00'),
p AS (SELECT image, external_uid, life_circle_id, original_name
      FROM (SELECT *, row_number() OVER (PARTITION BY image ORDER BY id) AS rn FROM source_posts) WHERE rn = 1),
j AS (SELECT f.*, p.image IS NOT NULL AS has_post, p.external_uid, p.life_circle_id, p.original_name,
             f.file_type IN ('jpg', 'png', 'pdf', 'mp4', 'mp3', 'docx', 'txt', 'json', 'xml', 'csv', 'xlsx', 'xls', 'ndjson') AS ok
      FROM f LEFT JOIN p ON f.filename = p.image)
SELECT filename,
       CASE WHEN NOT ok THEN 'skipped_type' WHEN NOT has_post THEN 'no_post' WHEN external_uid IS NULL THEN 'rejected'
            ELSE 'admitted' END AS status,
       file_type, stem,
       CASE WHEN NOT ok THEN NULL WHEN file_type IN ('csv', 'xlsx', 'xls') THEN 'structured'
            WHEN file_type IN ('json', 'xml', 'ndjson') THEN 'semi-structured' ELSE 'unstructured' END AS class,
       CASE WHEN ok THEN split_part(coalesce(original_name, stem), '.', 1) END AS title,
       CASE WHEN ok THEN external_uid END::BIGINT AS external_uid,
       CASE WHEN ok THEN life_circle_id END::BIGINT AS life_circle_id, size::BIGINT AS size
FROM j
"""

INGEST_MANIFEST_SQL = _MANIFEST

NEW_FILES_ONLY_SQL = f"""
WITH m AS ({_MANIFEST})
SELECT filename, title, external_uid, file_type FROM m
WHERE status = 'admitted' AND NOT EXISTS (
  SELECT 1 FROM files c WHERE c.title = m.title AND c.external_uid = m.external_uid AND c.file_type = m.file_type)
"""
