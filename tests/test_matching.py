"""The blocked search for the best documents of many keywords."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from papyra.operators.ranking import sequential_ids


def brute_force(keywords, parts, k):
    """parts: {(term, doc): part}; keywords: {keyword: (needed, more)}."""
    out = {}
    for keyword, (needed, more) in keywords.items():
        scores = {}
        for doc in {d for _, d in parts}:
            has = [t for t in needed + more if (t, doc) in parts]
            if has and set(needed) <= set(has):
                scores[doc] = sum(parts[t, doc] for t in has)
        if scores:
            best = sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:k]
            out[keyword] = (len(scores), [d for d, _ in best], [s for _, s in best])
    return out


def test_numbers_are_unique_after_a_shuffle(spark):
    words = spark.range(40000, numPartitions=16).select(F.sha1(F.col("id").cast("string")).alias("word")).repartition(16, "word")
    ids = sequential_ids(words, ["word"], 0, num_partitions=12).select("id")
    assert ids.distinct().count() == 40000
