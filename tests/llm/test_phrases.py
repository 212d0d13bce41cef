"""Phrases against a version that counts every run of words in plain Python."""

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from papyra.llm import phrases


def brute_force(rows, least, top, covered=50):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if a < least or len(words) == 1:
            continue
        if len(words) == 2 and any(b >= least and 100 * b >= covered * a for (l, *w), b in counts.items() if l == lang and len(w) == 3 and words in (w[:2], w[1:])):
            continue
        score, _, l, r = min((10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k, counts[lang, *words[:k]], counts[lang, *words[k:]])
                             for k in range(1, len(words)))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, all_ in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(all_)[:top], 1)}


@pytest.mark.parametrize("budget", [1_000_000, 40])
def test_phrases_match_brute_force(spark, budget):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "ÉA", "naïve", "x\x0by", "日本", "a.b", "-"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "! "]) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None, "und", ""]))
            for i in range(200)]
    rows += [(0, "new york city " * 3000, "en"), (0, None, "en"), (1, "", None), (2, " .\n, ", "xx"), (3, "one", "yy"), *rows[:20]]
    docs = spark.createDataFrame([(*r, 7, "n") for r in rows], "doc_id long, text string, lang string, n long, first string")
    got = phrases.find_phrases(docs, least=5, top=40, budget=budget).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == brute_force(rows, 5, 40)


def test_no_texts_give_no_phrases(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_memory_of_a_task_does_not_follow_the_size_of_its_batches():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(8000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["en"] * len(texts))], names=["text", "lang"])
    groups = SimpleNamespace(value=phrases._Groups(np.full(phrases.BUCKETS, 3), phrases.BUDGET))
    tracemalloc.start()
    try:
        made = sum(b.num_rows for b in phrases._suffixes(groups)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()
    assert made and peak < 200, f"{peak} MB"
