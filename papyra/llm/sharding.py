"""Shards for stable record keys by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papyra.llm.common import read_table, stored


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins ``key``: each shard draws a number from the hash of key and shard, and the
    smallest draw for its weight wins.  Draws don't depend on other shards, so a new shard only takes
    records, a removed one only gives its own away, and a shard's share follows its weight.

    Keys count by their text, a null key as one more key; equal keys stay together.
    """
    key = F.coalesce(key.cast("string"), F.lit("\0"))
    draws = [F.struct((-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)) / weight).alias("draw"),
                      F.lit(shard).alias("shard")) for shard, weight in weights.items()]
    return F.array_min(F.array(*draws))["shard"]


def with_slots(assigned: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, wherever they lie.

    Each task sorts its own rows by shard and writes them with their positions; only the first position
    and count of a task's shards are then summed over tasks.  No shard is gathered anywhere.  Give it
    narrow rows, as they are written once.
    """
    placed = assigned.sortWithinPartitions(shard).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("_task", F.shiftright("_at", 33)), "slots")
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(shard, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).drop("_first", "_n"))
    return placed.join(starts, [shard, "_task"]).withColumn(slot, F.col("_at") + F.col("_offset")).select(*assigned.columns, slot)


def write_shards(df: DataFrame, key: str, weights: Mapping[int, float], path: str, rows_per_file: int = 1_000_000) -> None:
    """Write whole records as Parquet, one folder ``shard=N`` for each shard, in files of bounded length."""
    df = df.withColumn("shard", rendezvous_shard(F.col(key), weights))
    df.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def shard_documents_query(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, its size and checksum, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    equal = {shard: 1.0 for shard in range(shards)}
    return with_slots(read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), equal).alias("shard"), rendezvous_shard(F.col("doc_id"), equal | {shards: 1.0}).alias("grown_shard"),
    )).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
