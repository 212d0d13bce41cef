"""Audit of landed harvest pages: flawed records go to a quarantine with the issues they have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.session import scratch_path
from papyra.sources.harvest import EPRINT, harvest_papers, harvest_versions, oai_records
from papyra.sources.layers import read_layer, write_layer
from papyra.sources.tables import Tables


def record_issues(pages: DataFrame) -> DataFrame:
    """``(page_id, position, paper_id, issues)`` of every harvested record that has an issue.

    Issues: ``no_metadata`` (then no other), ``missing_id``, ``missing_title``, ``missing_abstract``,
    ``bad_date``, and ``repeated`` for a paper id that arrived before.
    """
    def blank(name: str) -> F.Column:
        return F.col(name).isNull() | F.col(name).rlike(r"(?U)^\s*$")

    papers = harvest_papers(pages, keep_order=True).withColumn("arrival", F.struct("fetched_at", "page_id", "position"))
    first = papers.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("arrival").alias("first"))
    undated = (harvest_versions(pages).where(F.col("created").isNull())
               .select("page_id", "position", F.lit(True).alias("undated")).distinct())
    issues = {"missing_id": blank("id"), "missing_title": blank("title"), "missing_abstract": blank("abstract"),
              "bad_date": F.col("updated").isNull() | F.col("published").isNull() | F.col("undated").isNotNull(),
              "repeated": F.col("arrival") > F.col("first")}
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in issues.items()]))
    flawed = (papers.join(first, "id", "left").join(undated, ["page_id", "position"], "left")
                    .select("page_id", "position", F.col("id").alias("paper_id"), found.alias("issues")).where(F.size("issues") > 0))
    bare = oai_records(pages).where(~F.col("record").rlike(EPRINT)).select(
        F.col("page_id").cast("bigint"), "position", F.lit(None).cast("string").alias("paper_id"), F.array(F.lit("no_metadata")).alias("issues"))
    return flawed.unionByName(bare)


def quarantine_records(pages: DataFrame, folder: str) -> DataFrame:
    """Write each flawed record's XML with its issues to ``folder`` and list the issues one per row."""
    records = oai_records(pages).select(F.col("page_id").cast("bigint"), "position", "record")
    write_layer(records.join(record_issues(pages), ["page_id", "position"]), folder)
    return read_layer(pages.sparkSession, folder).select("page_id", "position", F.explode("issues").alias("issue"), "paper_id")


def harvest_record_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_records(Tables(spark, root).harvest_pages, scratch_path(spark, "harvest-quarantine"))
