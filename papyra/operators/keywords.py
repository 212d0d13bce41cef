"""Characteristic terms of the clusters of the paper index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papyra.operators.features import english_stop_words, tokens
from papyra.operators.topk import top_k_per_group
from papyra.sources.tables import Tables


def cluster_keywords(index: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` terms of each cluster with the highest mean TF-IDF over the cluster's documents.

    Occurrences and documents are counted in one pass per (cluster, term), combined before the
    shuffle, so a cluster with most of the documents costs no more than its distinct terms.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
    docs = index.where(F.col("cluster").isNotNull()).select("cluster", tokens(text).alias("terms"))
    sizes = docs.groupBy("cluster").agg(F.count(F.lit(1)).alias("papers"))
    seen = F.concat(F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
                    F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df"))))
    counts = (docs.select("cluster", F.inline(seen)).where(~F.col("term").isin([w.lower() for w in english_stop_words()]))
                  .groupBy("cluster", "term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df")))
    spread = counts.groupBy("term").agg(F.sum("df").alias("df"))
    every = sizes.select(F.sum("papers")).scalar()
    weight = F.col("tf") / F.col("papers") * F.log((every + 1) / (F.col("df") + 1))
    rows = (counts.drop("df").join(spread, "term").join(sizes, "cluster")
                  .select("cluster", "term", F.round(weight, 6).alias("weight"), "papers"))
    return top_k_per_group(rows, ["cluster"], n, [F.col("weight").desc(), F.col("term").asc()]).select(
        "cluster", "rank", "term", "weight", "papers")


def cluster_keywords_job(spark, root: str) -> DataFrame:
    return cluster_keywords(Tables(spark, root).paper_index)
