"""URL filter: explicit host and path rules first, then a model that reads the letters of host and path.

The model is a logistic regression on hashed character n-grams, trained from a small table of labelled
URLs.  Everything runs as built-in functions and Spark's own ML transformers; no Python touches a row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.frames import packed, unpacked

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = (3, 4, 5)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else ''."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """``rule`` (its text) or ``verdict`` of the longest fitting rule, NULL if none fits; block wins a tie."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.lit(r.host + r.path if field == "rule" else r.verdict)).otherwise(found)
    return found


def _grams(part: Column, mark: str) -> Column:
    """Character n-grams of one part, with its ends marked, each prefixed by the part it comes from."""
    framed = F.concat(F.lit("^"), part, F.lit("$"))
    grams = [F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAM_SIZES]
    return F.transform(F.concat(*grams), lambda g: F.concat(F.lit(mark), g))


def url_grams(url: Column) -> Column:
    return F.concat(_grams(url_host(url), "host "), _grams(url_path(url), "path "))


def train_url_model(labelled: DataFrame, features: int = 1 << 16, penalty: float = 0.01) -> PipelineModel:
    """Fit the model on ``url`` and ``blocked`` (1 or 0); rows where either is NULL are not used.

    The table is meant to be small (thousands of rows): it is read once per step of the optimiser.
    """
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
    rows = rows.select(F.col("blocked").cast("double").alias("label"), url_grams(F.col("url")).alias("grams"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    fitted = LogisticRegression(regParam=penalty, maxIter=50).fit(hashing.transform(rows))
    return PipelineModel([hashing, fitted])


def judge_urls(
    pages: DataFrame, rules: list[Rule], model: PipelineModel, url: str = "url", threshold: float = 0.5
) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and block_score of every URL.

    A fitting rule decides; otherwise the URL is blocked where the model's probability reaches
    ``threshold``.  A NULL URL, or one without ``://``, has an empty host and path and gets the model's
    verdict on those.  Existing columns of these names are replaced.
    """
    found = packed(pages, url=F.col(url), host=url_host(F.col(url)), path=url_path(F.col(url)))
    scored = model.transform(found.withColumn("grams", url_grams(F.coalesce("url", F.lit("")))))
    score = vector_to_array("probability")[1]
    host, path = F.col("host"), F.col("path")
    own = F.when(score >= threshold, "block").otherwise("allow")
    return unpacked(
        scored, host=host, path=path, rule=fitting_rule(host, path, rules, "rule"),
        verdict=F.coalesce(fitting_rule(host, path, rules, "verdict"), own), block_score=score,
    )
