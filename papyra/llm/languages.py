"""Language identification in two steps: the family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.llm.common import read_table, text_blocks, with_results

#: Families of common languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "is": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "gl": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "be": "slavic", "bg": "slavic", "cs": "slavic", "hr": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "sl": "slavic", "uk": "slavic",
}
WIDTH = 2048
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """The lower-case letter of every code up to 0xFFFF, and 0 for what isn't a letter."""
    if not _LETTERS:
        lower = (chr(c).lower() for c in range(0x10000))
        _LETTERS.append(np.array([ord(x[0]) if x[0].isalpha() else 0 for x in lower], np.uint32))
    return _LETTERS[0]


def letter_profiles(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """How often each letter triple occurs, hashed to ``WIDTH`` columns and scaled to length 1, and
    whether there is any letter.  Everything between words counts as one kind of gap."""
    texts = [t or "" for t in texts]
    rows, known = np.zeros((len(texts), WIDTH), np.float32), np.zeros(len(texts), bool)
    for a, b in text_blocks(texts):
        codes = np.frombuffer("".join(f"\0{t}\0" for t in texts[a:b]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _letters()[np.minimum(codes, 0xFFFF)]
        if len(high := np.flatnonzero(codes > 0xFFFF)):
            found, at = np.unique(codes[high], return_inverse=True)
            letters[high] = np.array([ord(chr(c).lower()) if chr(c).isalpha() else 0 for c in found.tolist()], np.uint32)[at]
        owner = np.repeat(np.arange(b - a), [len(t) + 2 for t in texts[a:b]])
        known[a:b] = np.bincount(owner, letters > 0, b - a) > 0
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0)  # one gap between words
        letters, owner = letters[keep], owner[keep]
        triples = ((letters[:-2] * np.uint32(31) + letters[1:-1]) * np.uint32(1009) + letters[2:]) * np.uint32(0x9E3779B1)
        column = (triples >> np.uint32(21)).astype(np.int64)
        rows[a:b] = np.bincount(owner[1:-1] * WIDTH + column, minlength=(b - a) * WIDTH).reshape(b - a, WIDTH)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9), known


@dataclass
class OneVersusOne:
    """Linear classifiers between every two of ``names``; the one with most votes wins."""
    names: list[str]
    weights: dict[tuple[int, int], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the winner in ``names``, and its confidence against the strongest rival."""
        votes, least = np.zeros((len(rows), len(self.names))), np.full((len(rows), len(self.names)), np.inf)
        for (i, j), (weight, offset) in self.weights.items():
            margin = rows @ weight + offset
            for k, own in ((i, -margin), (j, margin)):
                votes[:, k] += own > 0
                least[:, k] = np.minimum(least[:, k], own)
        best = np.argmax(votes + 0.5 / (1 + np.exp(-np.clip(least, -30, 30))), axis=1)
        return best, 1 / (1 + np.exp(-np.clip(2 * least[np.arange(len(rows)), best], -30, 30)))


@dataclass
class LanguageModel:
    families: OneVersusOne
    languages: list[OneVersusOne]

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.families.names or not len(texts):
            return names, scores.tolist()
        rows, known = letter_profiles(texts)
        family, sure = self.families.predict(rows)
        for k, model in enumerate(self.languages):
            own = np.flatnonzero(known & (family == k))
            if len(own):
                best, score = model.predict(rows[own])
                scores[own] = sure[own] * score
                for i, b in zip(own, best):
                    names[i] = model.names[b]
        return names, scores.tolist()


def _fit(profiles: DataFrame, names: list[str], label: str) -> OneVersusOne:
    model = OneVersusOne(names)
    for i, j in combinations(range(len(names)), 2):
        rows = profiles.where(F.col(label).isin(names[i], names[j])).select("features", (F.col(label) == names[j]).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows)
        model.weights[i, j] = fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept)
    return model


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", families: Mapping[str, str] = FAMILIES,
                  per_language: int = 500) -> LanguageModel:
    """Learn to tell the languages of ``labelled`` apart; rows with a null text or language are left out.

    It learns from about ``per_language`` texts of each language, drawn at random, whatever the size of
    the table.  Without labelled rows the model answers ``und``."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {name: min(1.0, per_language / n) for name, n in counts.items()}, seed=11)
    family = F.coalesce(*(F.when(F.col("lang") == name, families.get(name, name)) for name in counts)) if counts else F.lit(None)
    profiles = (with_results(sample, "text", lambda texts: [list(letter_profiles(texts)[0])], "profile array<float>")
                .select("lang", family.alias("family"), array_to_vector("profile").alias("features")).repartition(4).persist())  # sampled first, so that all tasks read the table
    groups: dict[str, list[str]] = {}
    for name in sorted(counts):
        groups.setdefault(families.get(name, name), []).append(name)
    model = LanguageModel(_fit(profiles, list(groups), "family"), [_fit(profiles, names, "lang") for names in groups.values()])
    profiles.unpersist()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by ``lang_pred`` and ``score`` (0 to 1).

    Whole texts count.  A null text or one without a letter is ``und`` with score 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_results(docs.drop("lang_pred", "score"), text, lambda texts: sent.value.predict(texts), "lang_pred string, score double")


def identify_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
