"""Allow or block URLs by a curator's rules and, where none fits, by logistic regression on hashed character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SIZES = (3, 4, 5)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z.
    Empty for null and where there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host has no ``://`` before it."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def with_grams(parts: DataFrame) -> DataFrame:
    """``parts`` with ``grams``, all runs of 3 to 5 characters of its ``host`` and ``path``.  Numbers count as one
    digit, so page numbers don't matter."""
    whole = F.regexp_replace(F.concat(F.lit("^"), "host", F.lower("path"), F.lit("$")), "[0-9]+", "0")
    letters = F.col("letters")  # a column of its own, so it is made once and not for every run

    def runs(size: int) -> Column:
        return F.transform(letters, lambda letter, i: F.concat(letter, *(F.get(letters, i + k) for k in range(1, size))))

    return (parts.withColumn("letters", F.split(whole, ""))
            .withColumn("grams", F.filter(F.flatten(F.array(*map(runs, SIZES))), lambda run: run.isNotNull())).drop("letters"))


def fit_url_model(labelled: DataFrame, url: str = "url", label: str = "blocked", share: float = 0.2, width: int = 1 << 18,
                  penalty: float = 1e-4) -> PipelineModel:
    """Learn from a small table of URLs which to block (``label`` 1) and which to allow (0).

    Rows are weighted as if ``share`` of all URLs were to be blocked, so a URL without known character runs is allowed.
    Rows with a null label are left out; a null URL counts as an empty one.  Both labels must occur."""
    rows = (labelled.where(F.col(label).isNotNull())
            .select(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(label).cast("double").alias("label")))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().limit(3).collect()}
    if set(counts) != {0.0, 1.0}:
        raise ValueError("the labelled URLs must hold both 0 and 1, and nothing else")
    weight = F.when(F.col("label") == 1, share / counts[1.0]).otherwise((1 - share) / counts[0.0]) * sum(counts.values())
    return Pipeline(stages=[HashingTF(numFeatures=width, binary=True, inputCol="grams", outputCol="hashed"),
                            Normalizer(inputCol="hashed", outputCol="features"),
                            LogisticRegression(regParam=penalty, standardization=False, weightCol="weight")]).fit(with_grams(rows.withColumn("weight", weight)).coalesce(1))


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """``(length, rule, verdict)`` of the longest rule that fits, null if none does.

    A rule is a verdict and a host with a path, such as ``("block", "example.com/de/")``.  It fits its host and
    all subdomains if the path starts with its own.  Of rules of one length the later in the alphabet counts;
    for the same rule with both verdicts that is ``block``."""
    found = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")] * 2
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*found)


def judge_urls(urls: DataFrame, model: PipelineModel, rules: Iterable[tuple[str, str]] = (), url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``score``, the model's
    probability that a URL is one to block.

    The longest of the ``rules`` (a short list, which becomes part of the plan) decides; without one, ``block``
    from a score of 0.5 on.  Rows stay as they are, repeated ones too; columns with the names of results are replaced.
    Null URLs and those without ``://`` have an empty host and path and are judged as such."""
    parts = urls.select(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                        F.struct(*(F.col(f"`{c}`") for c in urls.drop("host", "path", "rule", "verdict", "score").columns)).alias("row"))
    scored = model.transform(with_grams(parts))
    score, rule = vector_to_array("probability")[1], F.col("found")
    return (scored.select("row", "host", "path", score.alias("score"), fitting_rule(F.col("host"), F.col("path"), rules).alias("found"))
            .select("row.*", "host", "path", rule["rule"].alias("rule"),
                    F.coalesce(rule["verdict"], F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score"))
