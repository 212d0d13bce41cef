"""Document quality from a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.llm.common import read_table, text_blocks, unused, with_results
from papyra.llm.shingles import mix, words

FEATURES = ("log_bytes", "word_bytes", "upper", "digits", "marks", "symbols", "lines", "distinct_words", "same_as_before", "distinct_lines", "long_words")
_CLASS = np.zeros(256, np.int64)  # 0: letters and the rest of UTF-8
for _chars, _class in ((range(65, 91), 1), (range(48, 58), 2), (b".,;:'\"()-?", 3), (b"!#$%&*+/<=>@[\\]^_`{|}~", 4), ((32, 9, 11, 12, 13), 5), ((10,), 6)):
    _CLASS[list(_chars)] = _class


def text_features(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text: shares of kinds of bytes, and how much words and lines repeat."""
    texts = [t or "" for t in texts]
    return np.concatenate([_block_features(texts[a:b]) for a, b in text_blocks(texts)] or [np.empty((0, len(FEATURES)))])


def _distinct(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Distinct values of each owner."""
    keys = mix(value + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.bincount(owner[np.unique(keys, return_index=True)[1]], minlength=n)


def _block_features(texts: Sequence[str]) -> np.ndarray:
    n = len(texts)
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.array([len(p) for p in parts])
    kinds = np.bincount(np.repeat(np.arange(n) * 7, sizes) + _CLASS[np.frombuffer(b"".join(parts), np.uint8)], minlength=7 * n).reshape(n, 7)
    owner, value = words(texts)
    count = np.maximum(np.bincount(owner, minlength=n), 1)
    again = np.bincount(owner[1:][(value[1:] == value[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    lines = [t.split("\n") for t in texts]
    solid = np.maximum(sizes - kinds[:, 5] - kinds[:, 6], 1)
    return np.column_stack((
        np.log1p(sizes), solid / count, kinds[:, 1] / solid, kinds[:, 2] / solid, kinds[:, 3] / count, kinds[:, 4] / count, kinds[:, 6] / count,
        _distinct(owner, value, n) / np.sqrt(count), again / count, [len(set(x)) / len(x) for x in lines],
        [max(map(len, t.split()), default=0) for t in texts]))


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; a score is the sum of one cell of each table."""
    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    single: dict[int, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(self.edges)]) if self.edges else np.empty((0, len(rows)), int)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        bins = self.bins(rows)
        total = np.full(len(rows), self.base)
        for k, table in self.single.items():
            total += table[bins[k]]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """The best shallow tree over ordered bins: cut where the gain is largest until ``leaves`` remain;
    each bin gets its leaf's Newton step."""
    cuts = [0, len(gradient)]
    g, h = np.concatenate(([0], np.cumsum(gradient))), np.concatenate(([0], np.cumsum(weight)))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
    while len(cuts) <= leaves:
        options = [(gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)]
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    steps = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        steps[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return steps


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a two-feature grid into four parts, its gain, and the Newton step of each cell."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = lambda x: (x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1], x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1])
    gs, hs = parts(g), parts(h)
    gain = sum(a * a / (b + 1) for a, b in zip(gs, hs))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    low, right, left, high = (float(np.broadcast_to(a, gain.shape)[i, j] / (np.broadcast_to(b, gain.shape)[i, j] + 1)) for a, b in zip(gs, hs))
    step = np.full(gradient.shape, high)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1] = low, right, left
    return float(gain[i, j]), step


def boost(rows: np.ndarray, labels: np.ndarray, bins: int = 48, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Cyclic boosting: every round fits one shallow tree to each feature in turn and adds it to the
    feature's table; then the ``pairs`` feature pairs that explain most of the rest get tables likewise."""
    model = AdditiveModel()
    if not len(labels):
        return model
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.base = float(np.log(share / (1 - share)))
    model.edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    cells = model.bins(rows)
    total = np.full(len(labels), model.base)
    sizes = [len(e) + 1 for e in model.edges]
    model.single = {k: np.zeros(n) for k, n in enumerate(sizes)}

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for k, table in model.single.items():
            step = rate * _tree(*sums(cells[k], sizes[k]))
            table += step
            total += step[cells[k]]
    grid = lambda i, j: [x.reshape(sizes[i], sizes[j]) for x in sums(cells[i] * sizes[j] + cells[j], sizes[i] * sizes[j])]
    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda p: -_pair_tree(*grid(*p))[0])
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * _pair_tree(*grid(i, j))[1]
            table += step
            total += step[cells[i], cells[j]]
    return model


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", sample: int = 20_000) -> AdditiveModel:
    """Learn from ``labelled`` texts which get label 1; rows with a null label are left out.

    Training uses about ``sample`` rows, drawn at random, whatever the size of the table; only their
    features leave the executors.  Without labelled rows every text scores 0.5."""
    labelled = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"))
    some = labelled.sample(min(1.0, sample / max(labelled.count(), 1)), seed=5)
    rows = with_results(some, "text", lambda texts: [list(text_features(texts))], "features array<double>").toPandas()
    return boost(np.stack(rows["features"]) if len(rows) else np.empty((0, len(FEATURES))), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by ``score``, 0 to 1, higher where label 1 is likelier.

    Whole texts count; a null text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_results(docs.drop("score"), text, lambda texts: [sent.value.scores(text_features(texts))], "score double")


def good_documents(docs: DataFrame, model: AdditiveModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    score = unused(docs, "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_results(docs, text, lambda texts: [sent.value.scores(text_features(texts))], f"{score} double", keep=True)
    return scored.where(F.col(score) >= least).drop(score)


def with_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> DataFrame:
    """Texts of ``docs`` with their mark in ``labels``, each document once for each distinct mark.

    About ``sample`` marks are drawn by a hash of the document's key, so they can be sent to every task,
    no text moves, and the same tables always give the same marks."""
    marks = labels.select("doc_id", F.col(label).alias("_mark")).dropna().distinct()
    share = min(1.0, sample / max(marks.count(), 1))
    some = marks.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").withColumnRenamed("_mark", label)


def score_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(with_labels(docs.where(~held_out), read_table(spark, root, "labels")))
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
