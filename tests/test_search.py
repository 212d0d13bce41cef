"""Keyword search: analyser cases and a brute-force ranking over the Spark postings."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from papyra.operators.ranking import running_rank, sequential_ids


def test_running_rank_with_a_hot_key(spark):
    rows = [("hot" if i % 3 == 0 else f"k{i % 17}", i // 7, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, day int, id int").repartition(7)
    got = {r.id: r["rank"] for r in running_rank(df, "key", ["day", "id"], num_partitions=9).collect()}
    w = Window.partitionBy("key").orderBy("day", "id")
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want
    ids = sorted(r.id for r in sequential_ids(df.select("id"), ["id"], 100, out="seq").select("seq").withColumnRenamed("seq", "id").collect())
    assert ids == list(range(100, 3100))


def bm25(tf, length, df, docs, avg):
    return math.log(1 + (docs - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / avg))
