"""The company search index: the directory with all changes applied, embedded, clustered and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.operators.cdc import company_images, decode, merge_fields
from papyra.operators.cluster import CLUSTERS, SEED, fit_kmeans, nearest_centroid
from papyra.operators.embed import embed_columns
from papyra.session import checkpointed, scratch_path
from papyra.sources.tables import Tables
from papyra.streaming.store import VersionedTable

FIELDS = [("name", "string"), ("category_all", "string"), ("capital", "bigint"), ("phone", "string")]


def company_documents(companies: DataFrame, encoder=None, clusters: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Companies with the ``vector`` of their name and categories and its k-means ``cluster``; without text both are null."""
    text = F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("category_all", F.lit("")))
    docs = checkpointed(embed_columns(companies.withColumn("text", text), {"text": "vector"}, encoder).drop("text"))
    points = docs.where(F.col("vector").isNotNull()).withColumn("point", F.col("vector").cast("array<double>"))
    blank = docs.where(F.col("vector").isNull()).withColumn("cluster", F.lit(None).cast("int"))
    if points.isEmpty():
        return blank
    centers, labels = fit_kmeans(points, clusters, seed, "point")
    return nearest_centroid(points, centers, labels, "point").drop("point", "distance").unionByName(blank)


def refresh_company_index(companies: DataFrame, changes: DataFrame, root: str, encoder=None) -> DataFrame:
    """Apply the change messages to the directory and publish all companies that remain as a new version of the index
    under ``root``; searches read the old version until the new one is complete."""
    rows = merge_fields(companies, company_images(decode(changes)), "company_id", FIELDS)
    index = VersionedTable(companies.sparkSession, f"{root}/company_docs", keep=2)
    index.append_version(company_documents(rows, encoder).select("company_id", *[f for f, _ in FIELDS], "cluster", "vector"))
    return index.latest()


def company_index_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The published company documents."""
    t = Tables(spark, root)
    return refresh_company_index(t.companies, t.changes, scratch_path(spark, "company-index"))
