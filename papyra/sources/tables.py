"""Access to the Parquet tables of one data folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papyra.session import ship_package

PROJECT_TABLES = (
    "papers", "authors", "versions", "harvest_pages", "paper_index", "companies",
    "landed_files", "source_posts", "files", "logs", "changes", "stage_runs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy, attribute-style access to the tables of one folder: ``Tables(spark, root).papers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
