"""Judging web addresses: site rules first, a learned filter for the rest.

A rule fits its host and all subdomains where the address's path starts with the
rule's; the longest rule wins. Addresses without a rule are judged by a logistic
regression on hashed character n-grams of host and path, trained on a small table
of labelled addresses.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 1 << 16
TRAINING_URLS = 10_000  # labelled addresses used at most, drawn by hash

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of an address; both empty
    where it is missing or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else null. ``rules`` is a list that
    people keep by hand, and becomes one expression."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):  # the longest is tried first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _grams_of(text: Column, mark: str, n: int) -> Column:
    last = F.greatest(F.length(text) - (n - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last),
                       lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))


def _grams(host: Column, path: Column) -> Column:
    """The character n-grams of host and path, marked by where they come from."""
    host, path = F.concat(F.lit("^"), host, F.lit("$")), F.concat(path, F.lit("$"))
    return F.concat(*[_grams_of(text, mark, n) for text, mark in ((host, "h"), (path, "p"))
                      for n in GRAM_LENGTHS])


def _with_features(addresses: DataFrame) -> DataFrame:
    """Add the vector of hashed n-grams of host and path."""
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=N_FEATURES, binary=True)
    grams = addresses.withColumn("_grams", _grams(F.col("host"), F.col("path")))
    return hashing.transform(grams).drop("_grams")


def train(labelled: DataFrame, training_urls: int = TRAINING_URLS):
    """Fit the filter to ``labelled`` (host, path, verdict), or return None where the table
    does not show both verdicts."""
    sample = labelled.dropna().distinct().orderBy(F.xxhash64("host", "path"), "verdict").limit(training_urls)
    rows = _with_features(sample).select(
        "_features", (F.col("verdict") == BLOCK).cast("double").alias("label")).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(featuresCol="_features", predictionCol="_blocked",
                                  probabilityCol="", rawPredictionCol="", maxIter=40,
                                  regParam=0.01).fit(rows)
    finally:
        rows.unpersist()


def judge(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule (null without one) and verdict to ``pages`` (url, ...).

    The filter learns from ``labelled`` (host, path, verdict), by default from the
    pages that a rule judges. Where there is nothing to learn from, an address
    without a rule is allowed. Missing addresses have an empty host and path and
    are judged like any other. All rows are kept; columns named like the new ones
    are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    rule, stated = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "verdict": stated})
    model = train(ruled.select("host", "path", "verdict") if labelled is None else labelled)
    if model is None:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))
    scored = model.transform(_with_features(ruled))
    learned = F.when(F.col("_blocked") == 1.0, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", learned)).drop("_features", "_blocked")
