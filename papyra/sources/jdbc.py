"""Parallel reads of relational tables over JDBC.

A plain ``spark.read.jdbc`` of a table is one task over one connection.  Given a numeric or
date column, the read is split into ``num_partitions`` ranges, each its own query and task;
the bounds come from one ``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, props: dict) -> tuple:
    """(min, max) of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props).first()
    return row["lo"], row["hi"]


def read_jdbc(spark: SparkSession, url: str, table: str, props: dict, partition_column: str | None = None,
              num_partitions: int = 50, fetch_size: int = 10_000) -> DataFrame:
    """One table, range-partitioned on ``partition_column`` when given."""
    options = dict(props)
    options.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=options)
    lo, hi = column_bounds(spark, url, table, partition_column, options)
    if lo is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi,
                           numPartitions=num_partitions, properties=options)


def read_jdbc_tables(spark: SparkSession, url: str, tables: dict[str, str | None], props: dict,
                     num_partitions: int = 50) -> dict[str, DataFrame]:
    """Several tables at once: ``{table: partition column or None}`` to ``{table: DataFrame}``."""
    return {t: read_jdbc(spark, url, t, props, col, num_partitions) for t, col in tables.items()}
