"""Multi-stage jobs: resume gives the same tables, refreshes are idempotent, marks advance last."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from papyra.operators import ingest as IN
from papyra.operators import usage as U
from papyra.plans.ingestion import run_file_ingestion
from papyra.plans.maintenance import current, purge_logs
from papyra.plans.reports import usage_report_refresh
from papyra.plans.watermark import Watermark, incremental_extract
from papyra.sources.layers import read_layer
from papyra.sources.tables import Tables


def rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_usage_refresh_is_idempotent_and_skips_without_files(spark, sf0001):
    t = Tables(spark, sf0001)
    snap = spark.createDataFrame([(1.5, 8.5)], "used_disk_gb double, free_disk_gb double")
    store = tempfile.mkdtemp(prefix="papyra-rep-")
    first = {r.report: r.rows for r in usage_report_refresh(spark, t.logs, t.files, snap, store).collect()}
    assert first["storage"] == 2 and len(first) == 9
    from papyra.streaming.store import VersionedTable
    before = {n: rows(VersionedTable(spark, f"{store}/{n}").latest()) for n in first}
    usage_report_refresh(spark, t.logs, t.files, snap, store)
    after = {n: rows(VersionedTable(spark, f"{store}/{n}").latest()) for n in first}
    assert before == after
    assert all(len(before[n]) == first[n] for n in first)
    empty = usage_report_refresh(spark, t.logs, t.files.limit(0), snap, tempfile.mkdtemp(prefix="papyra-rep-"))
    assert empty.count() == 0


def test_purge_twice_deletes_nothing_more(spark, sf0001):
    t = Tables(spark, sf0001)
    store = tempfile.mkdtemp(prefix="papyra-purge-")
    first = {r.log_table: (r.deleted, r.kept) for r in purge_logs(spark, {"logs": t.logs, "stage_runs": t.stage_runs},
                                                                    store, "2025-08-01").collect()}
    assert first["logs"][0] + first["logs"][1] == t.logs.count()
    second = purge_logs(spark, {n: current(spark, store, n) for n in ("logs", "stage_runs")}, store, "2025-08-01")
    assert all(r.deleted == 0 for r in second.collect())


def test_purge_cutoff_edge(spark):
    from papyra.operators.monitor import purge_counts
    df = spark.createDataFrame([("2025-01-02 23:59:00",), ("2025-01-03 00:00:00",), (None,)], "t string") \
              .select(F.to_timestamp_ntz("t").alias("created_at"))
    r = purge_counts({"x": df}, "2025-08-01").first()
    assert (r.deleted, r.kept) == (1, 2)


def test_extract_advances_mark_after_write(spark, sf0001):
    logs = Tables(spark, sf0001).logs
    root = tempfile.mkdtemp(prefix="papyra-ext-")
    out = incremental_extract(spark, logs, f"{root}/extract", f"{root}/mark")
    assert out.count() == logs.where("created_at >= '2025-01-01'").select("id").distinct().count()
    mark = Watermark(spark, f"{root}/mark").value()
    assert mark == logs.agg(F.max("created_at")).first()[0]
    again = incremental_extract(spark, logs, f"{root}/extract", f"{root}/mark")
    assert again.count() == logs.where(F.col("created_at") >= F.lit(mark)).select("id").distinct().count()


def test_ingestion_copies_and_upserts(spark, sf001):
    t = Tables(spark, sf001)
    landing, objects, out = (tempfile.mkdtemp(prefix=f"papyra-{x}-") for x in ("land", "obj", "out"))
    manifest = IN.ingest_manifest(t.landed_files, t.source_posts).where("status = 'admitted'").collect()
    assert manifest
    skip = manifest[0].filename
    for r in manifest[1:]:
        with open(os.path.join(landing, r.filename), "wb") as f:
            f.write(b"x" * 10)
    after = run_file_ingestion(spark, t.landed_files, t.source_posts, t.files, landing, objects, out, IN.DEFAULT_SINCE)
    keys = after.groupBy("title", "owner_id", "file_type").count().where("count > 1").count()
    assert keys == 0
    copied = sum(len(fs) for _, _, fs in os.walk(objects))
    assert copied >= 1
    failures = read_layer(spark, f"{out}/copy_failures").collect()
    assert [r.filename for r in failures] == [skip]
    assert after.count() >= t.files.count()


def test_ingestion_copies_the_newest_of_names_that_share_a_key(spark, tmp_path):
    """Files and posts made up for the test."""
    for folder in ("land", "objects"):
        (tmp_path / folder).mkdir()
    listing, posts = [], []
    for i, (name, day) in enumerate((("a.pdf", "2026-01-02"), ("A.pdf", "2026-01-03"), ("A.PDF", "2026-01-01"))):
        (tmp_path / "land" / name).write_text(name)
        listing.append((name, f"{day} 00:00:00", 5))
        posts.append((i, name, 7, 1, f"title {i}.pdf"))
    listing = spark.createDataFrame(listing, "filename string, mtime string, size bigint").withColumn("mtime", F.to_timestamp_ntz("mtime"))
    posts = spark.createDataFrame(posts, "id bigint, image string, external_uid bigint, life_circle_id bigint, original_name string")
    catalog = spark.createDataFrame([], "id bigint, title string, file_path string, file_type string, file_size bigint, topic_id int, owner_id bigint, "
                                        "external_uid bigint, life_circle_id bigint, content string, created_at timestamp_ntz")
    after = run_file_ingestion(spark, listing, posts, catalog, str(tmp_path / "land"), str(tmp_path / "objects"), str(tmp_path / "out"), IN.DEFAULT_SINCE)
    assert sorted(r["title"] for r in after.collect()) == ["title 0", "title 1", "title 2"]
    copied = [p for p in (tmp_path / "objects").rglob("*") if p.is_file() and not p.name.startswith(".")]
    assert [p.read_text() for p in copied] == ["A.pdf"]


def test_ingestion_job_stores_users_rejects_and_its_run(spark, sf0001, monkeypatch, tmp_path):
    from papyra.plans import ingestion
    monkeypatch.setattr(ingestion, "scratch_path", lambda spark, name: str(tmp_path / name))
    t, out = Tables(spark, sf0001), tmp_path / "file-ingestion"
    after = ingestion.file_ingestion_run_job(spark, sf0001)
    want = IN.upsert_catalog(t.files, IN.catalog_rows(IN.ingest_manifest(t.landed_files, t.source_posts), t.files))
    assert rows(after.drop("id", "owner_id", "file_path")) == rows(want.drop("id", "owner_id", "file_path"))
    users = spark.read.parquet(str(out / "users"))
    owners = after.select("external_uid", F.col("owner_id").alias("id")).distinct()
    assert owners.join(users, ["external_uid", "id"], "left_anti").isEmpty()
    assert spark.read.parquet(str(out / "rejects")).where("status <> 'rejected'").isEmpty()
    assert [r.status for r in ingestion.RunLog(spark, str(out / "run_log")).rows().collect()] == ["S"]


def test_output_checks(spark, sf0001):
    r = {x.checked: (x.rows, x.passed) for x in U.output_checks_job(spark, sf0001).collect()}
    assert r["gold"][1] and r["files"][1]
    empty = U.check_not_empty({"gold": Tables(spark, sf0001).files.limit(0)}).first()
    assert (empty.rows, empty.passed) == (0, False)
