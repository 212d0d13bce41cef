"""Skew-safe running ranks and sequential ids.

A window partitioned by a key sends every row of that key to one task, so a key holding a
third of all rows makes one task do a third of the work.  Here the rows are range-partitioned
on (key, order...) instead: a hot key spreads over many partitions.  Each partition ranks its
own rows in order (a pandas pass over sorted batches); a per-partition summary, one row per
partition, gives the offset each partition's first key carries over from earlier partitions.
That summary is bounded by the partition count, so broadcasting it is safe at any scale.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papyra.session import checkpointed

_PART = "_rank_part"
_LOCAL = "_rank_local"
_GKEY = "_rank_gkey"


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _local_ranks(df: DataFrame, key: str, order: list[str], num_partitions: int | None) -> DataFrame:
    n = _partition_count(df, num_partitions)
    ranged = (df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order])
                .sortWithinPartitions(key, *order)
                .withColumn(_PART, F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)])

    def rank_sorted(batches):
        last_key, last_count = None, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{_LOCAL: pd.Series([], dtype="int64")})
                continue
            local = pdf.groupby(key, sort=False, dropna=False).cumcount().to_numpy(dtype="int64") + 1
            keys = pdf[key]
            if last_count and keys.iloc[0] == last_key:
                carry = (keys == last_key).to_numpy()
                local[carry] += last_count
            last_key = keys.iloc[-1]
            last_count = int(local[-1])
            yield pdf.assign(**{_LOCAL: local})

    return ranged.mapInPandas(rank_sorted, schema)


def _offsets(ranked: DataFrame, key: str) -> DataFrame:
    stats = (ranked.groupBy(_PART)
             .agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"),
                  F.max_by(_LOCAL, F.struct(F.col(key), F.col(_LOCAL))).alias("last_count")))
    by_key = Window.partitionBy("last_key").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.orderBy(_PART)
    stats = stats.withColumn("through", F.sum("last_count").over(by_key))
    stats = (stats.withColumn("prev_last", F.lag("last_key").over(ordered))
                  .withColumn("prev_through", F.lag("through").over(ordered)))
    return stats.select(
        F.col(_PART).alias("_off_part"), F.col("first_key").alias("_off_key"),
        F.when(F.col("prev_last") == F.col("first_key"), F.col("prev_through"))
         .otherwise(F.lit(0)).cast("bigint").alias("_offset"))


def running_rank(df: DataFrame, key: str, order: list[str], out: str = "rank",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row among the rows of its ``key`` in ``order``.

    Equivalent to ``row_number() over (partition by key order by order...)`` with ``order``
    ending in a unique column, but without funnelling a hot key into one task.
    Rows with a null key are ranked together like any other key.
    """
    # Ranges are drawn from a sample, so a second pass over ``df`` could cut them elsewhere than the first.
    ranked = checkpointed(_local_ranks(df, key, order, num_partitions))
    offsets = _offsets(ranked, key)
    joined = ranked.join(F.broadcast(offsets),
                         (F.col(_PART) == F.col("_off_part")) & F.col(key).eqNullSafe(F.col("_off_key")),
                         "left")
    return (joined.withColumn(out, F.col(_LOCAL) + F.coalesce(F.col("_offset"), F.lit(0)))
                  .drop(_PART, _LOCAL, "_off_part", "_off_key", "_offset"))


def sequential_ids(df: DataFrame, order: list[str], start, out: str = "id",
                   num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` (ending in a unique column), in parallel."""
    keyed = df.withColumn(_GKEY, F.lit(0))
    ranked = running_rank(keyed, _GKEY, order, out="_seq", num_partitions=num_partitions)
    start_col = start if not isinstance(start, (int,)) else F.lit(start)
    return ranked.withColumn(out, (start_col + F.col("_seq") - 1).cast("bigint")).drop("_seq", _GKEY)
