"""Numbered releases of the silver table, so that a consumer can stay on one and see what the next would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papyra.operators.bronze import feed_version_rows
from papyra.operators.clean import bronze_to_silver
from papyra.operators.compare import changed_rows
from papyra.plans.daily import PaperWarehouse, fill_bronze
from papyra.plans.runlog import new_run_id
from papyra.session import scratch_path
from papyra.sources.tables import Tables
from papyra.streaming.store import VersionedTable


def silver_releases(wh: PaperWarehouse) -> VersionedTable:
    return VersionedTable(wh.spark, f"{wh.root}/silver_releases")


def publish_silver(wh: PaperWarehouse) -> int:
    """Store silver over the newest bronze tables as a new release; its number.  Earlier releases stay as they are."""
    return silver_releases(wh).append_version(bronze_to_silver(*wh.bronze_latest()))


def load_pages(wh: PaperWarehouse, pages: DataFrame) -> int:
    """Load harvested records and then the entries of listing feeds, for which new papers count as known; the records."""
    records = fill_bronze(wh, pages, *wh.bronze_latest())
    papers, _, versions = wh.bronze_latest()
    wh.bronze["versions"].append_version(feed_version_rows(pages, papers, versions)[1])
    return records


def release_diff(wh: PaperWarehouse, old: int, new: int) -> DataFrame:
    """Every paper that differs between two releases of silver."""
    releases = silver_releases(wh)
    return changed_rows(releases.read(old), releases.read(new), "paper_id")


def silver_release_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver before and after loading all landed pages into a new warehouse, and compare the releases."""
    t, wh, run_id = Tables(spark, root), PaperWarehouse(spark, scratch_path(spark, "paper-warehouse")), new_run_id()
    wh.seed(t.papers, t.authors, t.versions)
    old = publish_silver(wh)
    wh.run_log.run_stage(run_id, "harvest", lambda: load_pages(wh, t.harvest_pages))
    return release_diff(wh, old, publish_silver(wh))
