"""Differences between two states of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns) of every row that isn't the same in both tables, which have equal columns.

    ``change`` is ``added``, ``removed`` or ``changed``; only for the last are there changed columns, in table order.
    Two nulls are equal.  Both tables hold a key once at most and never null."""
    columns = [c for c in before.columns if c != key]
    row = lambda df, name: df.select(F.col(key), F.struct(*columns).alias(name))
    both = row(before, "old").join(row(after, "new"), key, "full")
    differ = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)), lambda c: c.isNotNull())
    return (both.withColumn("change", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", differ).otherwise(F.array().cast("array<string>")))
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).select(key, "change", "changed_columns"))
