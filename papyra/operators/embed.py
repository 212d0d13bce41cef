"""Text embeddings with a caller-chosen encoder, each distinct text encoded once.

An encoder maps a DataFrame of (text_key, text) to (text_key, vector).  Texts are stripped of
surrounding white space; null or empty texts get null vectors.  Rows meet their vectors by the
SHA-256 of the text, so only 32-byte keys are shuffled, never the texts themselves.

The default encoder is lexical, not semantic: lower-cased word tokens (each Han character on
its own) hashed into ``width`` buckets, counted and scaled to unit length, all in Spark
expressions.  ``PandasEncoder`` wraps any batch function (for example a model run with
onnxruntime) for use on the executors through Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papyra.functions.analyzers import CJK_PATTERN
from papyra.functions.text import strip_whitespace
from papyra.sources.tables import Tables

VECTOR = T.ArrayType(T.FloatType())


class HashedTermEncoder:
    """Lexical encoder: hashed term counts, unit length (characters if a text has no word)."""

    def __init__(self, width: int = 256, seed: int = 42):
        self.width = width
        self.seed = seed

    def __call__(self, texts: DataFrame) -> DataFrame:
        words = F.transform(F.regexp_extract_all("text", F.lit(CJK_PATTERN), 0), lambda w: F.lower(w))
        chars = F.filter(F.split("text", ""), lambda c: ~c.rlike(r"^[\s\p{Z}]$"))
        toks = texts.select("text_key", F.when(F.size(words) > 0, words).otherwise(chars).alias("_t"))
        exploded = toks.select("text_key", F.explode("_t").alias("tok"))
        buckets = exploded.select("text_key", F.pmod(F.xxhash64(F.lit(self.seed), "tok"), F.lit(self.width))
                                  .cast("int").alias("b"))
        counts = buckets.groupBy("text_key", "b").agg(F.count(F.lit(1)).cast("double").alias("n"))
        per_text = counts.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("b", "n"))).alias("m"),
                                                  F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
        dense = F.transform(F.sequence(F.lit(0), F.lit(self.width - 1)),
                            lambda i: (F.coalesce(F.col("m")[i], F.lit(0.0)) / F.col("norm")).cast("float"))
        return per_text.select("text_key", dense.alias("vector"))


class PandasEncoder:
    """Wrap ``fn(list[str]) -> np.ndarray`` (rows = texts) as an encoder run in Arrow batches.

    ``fn`` is built once per Python worker by ``factory`` so a model loads once, not per batch.
    """

    def __init__(self, factory, width: int):
        self.factory = factory
        self.width = width

    def __call__(self, texts: DataFrame) -> DataFrame:
        factory = self.factory
        state = {}
        schema = T.StructType([T.StructField("text_key", T.StringType()), T.StructField("vector", VECTOR)])

        def run(batches):
            fn = state.get("fn") or state.setdefault("fn", factory())
            for pdf in batches:
                if pdf.empty:
                    yield pd.DataFrame({"text_key": [], "vector": []})
                    continue
                m = np.asarray(fn(pdf["text"].tolist()), dtype="float64")
                m = m / np.linalg.norm(m, axis=1, keepdims=True)
                yield pd.DataFrame({"text_key": pdf["text_key"], "vector": list(m.astype("float32"))})

        return texts.select("text_key", "text").mapInPandas(run, schema)


def text_key(c) -> F.Column:
    return F.sha2(c, 256)


def embed_columns(df: DataFrame, cols: dict, encoder=None) -> DataFrame:
    """Add one vector column per text column: ``cols`` maps text column -> vector column."""
    encoder = encoder or HashedTermEncoder()
    stripped = {c: strip_whitespace(F.col(c)) for c in cols}
    keyed = df
    for c, out in cols.items():
        keyed = keyed.withColumn(f"_k_{out}", F.when(F.length(stripped[c]) > 0, text_key(stripped[c])))
    texts = None
    for c, out in cols.items():
        part = (keyed.where(F.col(f"_k_{out}").isNotNull())
                     .select(F.col(f"_k_{out}").alias("text_key"), stripped[c].alias("text")))
        texts = part if texts is None else texts.unionByName(part)
    distinct = texts.dropDuplicates(["text_key"])
    vectors = encoder(distinct)
    out_df = keyed
    for c, out in cols.items():
        v = vectors.select(F.col("text_key").alias(f"_k_{out}"), F.col("vector").alias(out))
        out_df = out_df.join(v, f"_k_{out}", "left").drop(f"_k_{out}")
    return out_df


def embed_texts(files: DataFrame, encoder=None) -> DataFrame:
    """(id, vector_title, vector_content) for every catalogued file."""
    out = embed_columns(files.select("id", "title", "content"),
                        {"title": "vector_title", "content": "vector_content"}, encoder)
    return out.select(F.col("id").cast("bigint"), "vector_title", "vector_content")


def embed_texts_job(spark, root: str) -> DataFrame:
    return embed_texts(Tables(spark, root).files)
