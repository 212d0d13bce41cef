"""Phrases whose words occur together more often than apart, from suffix trees built in parts.

Every word starts a suffix of up to three words.  First words are put together in groups whose suffixes fit a
memory budget; each group builds the trees of its words by itself and reads counts from the leaves below a
node.  A word with more suffixes than the budget has them dealt over several groups by the words that follow,
and the counts of its nodes are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papyra.llm.common import byte_slices, read_table, stored, text_blocks
from papyra.llm.shingles import mix, run_hashes

BUDGET = 1_000_000  # suffixes in a group
BATCH_WORDS = 1 << 20
BUCKETS = 1 << 20
NO_LANG = "und"
_KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: space, 2: end of a piece
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
TREES = "grp bigint, tops binary, top_sizes binary, seconds binary, second_sizes binary, thirds binary, counts binary"
TREES_ARROW = pa.schema([("grp", pa.int64())] + [(c, pa.binary()) for c in ("tops", "top_sizes", "seconds", "second_sizes", "thirds", "counts")])


def read_words(texts: Sequence[str | None], langs: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts: a 64-bit name for word and language, whether a word stands in one piece with the
    one before, the lower-cased bytes of the texts, each word's start and end there, and its text."""
    parts = [(t or "").encode("utf-8", "surrogatepass").translate(_LOWER) for t in texts]
    joined = b"\n".join(parts)
    raw = np.frombuffer(joined, np.uint8)
    kind = _KIND[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], kind == 0, [False]))))
    starts, ends = edges[::2], edges[1::2]
    breaks = np.cumsum(kind == 2)
    joins = np.zeros(len(starts), bool)
    joins[1:] = breaks[starts[1:]] == breaks[starts[:-1]]
    owner = np.searchsorted(np.cumsum([0, *(len(p) + 1 for p in parts)]), starts, "right") - 1
    salts = {lang: int.from_bytes(hashlib.blake2b((NO_LANG if lang is None else lang).encode(), digest_size=8).digest()) for lang in set(langs)}
    salt = np.array([salts[lang] for lang in langs], np.uint64)
    return mix(run_hashes(raw, starts, ends) ^ salt[owner]), joins, joined, starts, ends, owner


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in byte_slices(batches, "text"):
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for a, b in text_blocks([t or "" for t in texts]):
            names, _, raw, starts, ends, owner = read_words(texts[a:b], langs[a:b])
            names, first, counts = np.unique(names, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(names.view(np.int64)), pa.array([langs[a + o] for o in owner[first].tolist()], pa.string()).fill_null(NO_LANG),
                pa.array([raw[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())], pa.binary()).cast(pa.string()),
                pa.array(counts)], names=["name", "lang", "word", "n"])


def _tree(first: np.ndarray, second: np.ndarray, third: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The suffixes as a tree of depth three: the first words and how many second words each has, those second
    words and how many third words each has, those third words (0: the suffix ends) and how often each occurs."""
    tops, a = np.unique(first, return_inverse=True)
    words, b = np.unique(second, return_inverse=True)
    pairs, b = np.unique(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64), return_inverse=True)
    last, c = np.unique(third, return_inverse=True)
    leaves, c = np.unique(b.astype(np.uint64) << np.uint64(32) | c.astype(np.uint64), return_inverse=True)
    low, high = np.uint64(0xFFFFFFFF), np.uint64(32)
    return (tops, np.bincount((pairs >> high).astype(np.int64), minlength=len(tops)), words[(pairs & low).astype(np.int64)],
            np.bincount((leaves >> high).astype(np.int64), minlength=len(pairs)), last[(leaves & low).astype(np.int64)],
            np.bincount(c, counts, len(leaves)).astype(np.int64))


class _Groups:
    """The groups of first words: a bounded table of word buckets with each one's first group and number of groups."""

    def __init__(self, weights: np.ndarray, budget: int) -> None:
        heavy = weights > budget
        self.parts = np.where(heavy, -(-weights // budget), 1)
        light = np.where(heavy, 0, weights)
        shared = (np.cumsum(light) - light) // budget
        self.first = np.where(heavy, shared[-1] + 1 + np.cumsum(np.where(heavy, self.parts, 0)) - self.parts, shared)
        self.known = weights > 0

    def of(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        bucket = (first % np.uint64(BUCKETS)).astype(np.int64)
        parts = self.parts[bucket]
        return self.first[bucket] + np.where(parts > 1, (mix(mix(second) ^ third) % parts.astype(np.uint64)).astype(np.int64), 0)


def _suffixes(groups):
    """Trees of each batch's suffixes, one row for each group.  Words known to be rare end a suffix."""
    def pack(held: tuple[list, ...]) -> Iterator[pa.RecordBatch]:
        order, columns = None, []
        for part in held:  # one column after the other, so that few copies are held at once
            column = np.concatenate(part)
            part.clear()
            order = np.argsort(column, kind="stable") if order is None else order
            columns.append(column[order])
        owner, a, b, c = columns
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(owner)]):
            if i < j:
                row = (int(owner[i]), *_packed(_tree(a[i:j], b[i:j], c[i:j])))
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, TREES_ARROW)], schema=TREES_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = ([], [], [], []), 0
        for batch in byte_slices(batches, "text"):
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for i, j in text_blocks([t or "" for t in texts]):
                names, joins, *_ = read_words(texts[i:j], langs[i:j])
                known = groups.value.known[(names % np.uint64(BUCKETS)).astype(np.int64)]
                follows = np.append(joins[1:] & known[1:] & known[:-1], [False, False]) if len(names) else np.zeros(2, bool)
                at = np.flatnonzero(follows)
                second = names[at + 1]
                third = np.where(follows[at + 1], np.append(names, np.uint64(0))[at + 2], np.uint64(0))
                for part, values in zip(held, (groups.value.of(names[at], second, third), names[at], second, third)):
                    part.append(values)
                size += len(at)
                if size >= BATCH_WORDS:
                    yield from pack(held)
                    size = 0
        if size:
            yield from pack(held)
    return run


def _packed(tree: tuple[np.ndarray, ...]) -> list[bytes]:
    return [x.astype(t).tobytes() for x, t in zip(tree, (np.uint64, np.uint32, np.uint64, np.uint32, np.uint64, np.uint32))]


def _phrase_counts(groups, least: int):
    """The nodes of the trees of one group that occur at least ``least`` times; pairs of words dealt over several
    groups are returned whatever their count."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        whole = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind)
        seconds, thirds = whole("second_sizes", np.uint32), whole("thirds", np.uint64)
        first = np.repeat(np.repeat(whole("tops", np.uint64), whole("top_sizes", np.uint32)), seconds)
        tops, top_sizes, pairs, pair_sizes, thirds, counts = _tree(first, np.repeat(whole("seconds", np.uint64), seconds), thirds, whole("counts", np.uint32))
        starts = np.cumsum(pair_sizes) - pair_sizes
        sums = np.add.reduceat(counts, starts) if len(starts) else counts
        first = np.repeat(tops, top_sizes)
        part = groups.value.parts[(first % np.uint64(BUCKETS)).astype(np.int64)] > 1
        two, three = (sums >= least) | part, (counts >= least) & (thirds != 0)
        return pd.DataFrame({"first": np.concatenate((first[two], np.repeat(first, pair_sizes)[three])).view(np.int64),
                             "second": np.concatenate((pairs[two], np.repeat(pairs, pair_sizes)[three])).view(np.int64),
                             "third": np.concatenate((np.zeros(two.sum(), np.uint64), thirds[three])).view(np.int64),
                             "a": np.concatenate((sums[two], counts[three]))})
    return count


def count_phrases(docs: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """``(first, second, third, a)``: how often each phrase of two words (``third`` = 0) and three occurs, from ``least`` on."""
    buckets = (words.where(F.col("n") >= least).groupBy(F.expr(f"cast(name & {BUCKETS - 1} as int)").alias("bucket"))
               .agg(F.sum("n").alias("n")).toPandas())  # at most BUCKETS rows
    weights = np.zeros(BUCKETS, np.int64)
    weights[buckets["bucket"]] = buckets["n"]
    groups = docs.sparkSession.sparkContext.broadcast(_Groups(weights, budget))
    nodes = (docs.mapInArrow(_suffixes(groups), TREES).groupBy("grp")
             .applyInPandas(_phrase_counts(groups, least), "first bigint, second bigint, third bigint, a bigint"))
    return nodes.groupBy("first", "second", "third").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def find_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, top: int = 2000, covered: int = 50,
                 budget: int = BUDGET) -> DataFrame:
    """Each language's ``top`` phrases of two and three words: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are cut at ``.,;:!?`` and line ends into pieces and those at spaces and tabs into words, with A-Z as a-z.
    A phrase occurs ``a`` times (``least`` or more), its first part ``l`` and the rest ``r`` times, cut where the score
    floor(1,000,000 a a / (l r)) is lowest, at the earliest such place; ``n`` is the number of all words of the language.
    A phrase is left out if a longer one that holds it occurs at least ``covered`` percent as often.  Equal scores go by
    ``a`` and then by the phrase.  A null language is ``und``; null and empty texts add nothing, repeated rows count each time.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    words = stored(docs.mapInArrow(_word_counts, "name bigint, lang string, word string, n bigint")
                   .groupBy("name", "lang", "word").agg(F.sum("n").alias("n")), "words")
    if not words.groupBy("name").count().where("count > 1").isEmpty():
        raise ValueError("two words share a 64-bit name")
    found = stored(count_phrases(docs, words, least, budget), "phrases")

    pairs, triples = found.where("third = 0").drop("third"), found.where("third <> 0")
    head = pairs.select("first", "second", F.col("a").alias("head"))
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail"))
    longer = (triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
              .groupBy("first", "second").agg(F.max("a").alias("longer")))
    kept = pairs.join(longer, ["first", "second"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    phrases = (triples.join(head, ["first", "second"]).join(tail, ["second", "third"])
               .unionByName(kept.drop("longer"), allowMissingColumns=True))
    frequent = words.where(F.col("n") >= least)
    for place in ("first", "second", "third"):
        own = frequent.select(F.col("name").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"),
                              *(["lang"] if place == "first" else []))
        phrases = phrases.join(own, place, "left" if place == "third" else "inner")

    def cut(place: int, left: str, rest: str):
        score = F.expr(f"cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast({left} as decimal(18,0)) * {rest})")
        return F.struct(score.alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(rest).alias("r"))

    lowest = F.least(F.when(F.col("third_n").isNull(), cut(1, "first_n", "second_n")).otherwise(cut(1, "first_n", "tail")),
                     F.when(F.col("third_n").isNotNull(), cut(2, "head", "third_n")))
    scored = phrases.select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", lowest.alias("cut"),
                            F.spark_partition_id().alias("part")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "part")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    for group in (["lang", "part"], ["lang"]):  # each part's best first, so that no task sorts a whole language
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases_query(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in every language of the documents."""
    return find_phrases(read_table(spark, root, "documents"))
