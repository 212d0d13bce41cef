"""Catch up on missed daily harvests.

The run of a date loads the records that were updated on that date or the day before.  What a run does to a paper
depends only on that paper's records and on its stored row, so all runs are computed in one plan, each paper going
through its dates in order, instead of one job after the other.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papyra.operators.bronze import ARRIVAL, KEPT_ON_CONFLICT, UPDATED_ON_CONFLICT
from papyra.operators.merge import append_new, upsert
from papyra.plans.daily import PaperWarehouse
from papyra.session import checkpointed, scratch_path
from papyra.sources.harvest import harvest_authors, harvest_papers, harvest_versions
from papyra.sources.tables import Tables


def in_runs(rows: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Each row once for every ``run_date`` (of ``dates``, if given) that loads it; rows without ``updated`` never load."""
    rows = rows.where(F.col("updated").isNotNull()).withColumn("run_date", F.explode(F.array("updated", F.date_add("updated", 1))))
    return rows if dates is None else rows.where(F.col("run_date").isin(list(dates)))


def run_report(loaded: DataFrame, papers: DataFrame) -> DataFrame:
    """(run_date, records, new_papers, changed_papers) of runs in date order over the stored ``papers``.

    ``loaded`` holds harvested papers as ``in_runs`` returns them.  Records without an id count for nothing but the date."""
    row = F.struct(*UPDATED_ON_CONFLICT)
    after = loaded.groupBy("id", "run_date").agg(F.count("id").alias("records"), F.max_by(row, F.struct(*ARRIVAL)).alias("after"))
    after = after.join(papers.select("id", row.alias("stored")), "id", "left")
    runs = Window.partitionBy("id").orderBy("run_date")  # one row for each date at most
    before = F.coalesce(F.lag("after").over(runs), F.col("stored"))
    after = after.where(F.col("id").isNotNull()).withColumn("before", before).unionByName(after.where(F.col("id").isNull()), allowMissingColumns=True)
    differs = F.lit(False)
    for c in UPDATED_ON_CONFLICT:
        differs = differs | ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    known = F.col("before").isNotNull()
    return after.groupBy("run_date").agg(F.sum("records").alias("records"), F.count_if(F.col("id").isNotNull() & ~known).alias("new_papers"),
                                         F.count_if(known & differs).alias("changed_papers"))


def backfill(wh: PaperWarehouse, pages: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Run the bronze load of every date (all that have records, or those of ``dates``) and report each run.

    Bronze is stored once, as the last run leaves it; the run log gets a row for each date, with an equal share of the
    time, or one for the failure.  Loading a date again changes nothing."""
    start = time.time()
    try:
        papers, authors, versions = wh.bronze_latest()
        loaded = checkpointed(in_runs(harvest_papers(pages, keep_order=True), dates))
        report = checkpointed(run_report(loaded, papers))
        people = in_runs(harvest_authors(pages, dated=True), dates).dropna(subset=["paper_id", "name"])
        dated = in_runs(harvest_versions(pages, dated=True), dates).dropna(subset=["paper_id"])
        new = {"papers": upsert(papers, loaded, ["id"], ["run_date", *ARRIVAL], UPDATED_ON_CONFLICT, KEPT_ON_CONFLICT),
               "authors": authors.unionByName(append_new(authors, people, ["paper_id", "name"], by="run_date").drop("run_date"), allowMissingColumns=True),
               "versions": versions.unionByName(append_new(versions, dated, ["paper_id", "version", "created"], by="run_date").drop("run_date"))}
        for table, rows in new.items():
            wh.bronze[table].append_version(rows)
    except Exception as e:
        wh.run_log.append("backfill", "harvest", None, time.time() - start, "F", note=f"{type(e).__name__}: {e}")
        raise
    wh.run_log.append_runs(report.select(F.concat(F.lit("harvest-"), "run_date").alias("run_id"), "records"), "harvest", time.time() - start)
    return report


def harvest_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Every dated run over the landed pages, on the stored tables in a new warehouse."""
    t, wh = Tables(spark, root), PaperWarehouse(spark, scratch_path(spark, "paper-warehouse"))
    wh.seed(t.papers, t.authors, t.versions)
    return backfill(wh, t.harvest_pages)
