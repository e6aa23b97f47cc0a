"""Quality classifier without labels: overlapping heuristics vote, EM weighs them, a hashed scorer generalises.

Every heuristic calls a document good, bad or abstains.  How often each pattern of votes occurs is counted over
the whole corpus; expectation-maximisation on those counts estimates how far each heuristic can be trusted in
either direction, and from that the probability that a document with given votes is good.  Those posterior
labels train a logistic regression on hashed word and character n-grams, which then judges every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import read_corpus, with_text_columns
from stockwise.llm.measures import measure
from stockwise.llm.quality import TRAINING_ROWS, sample_features
from stockwise.llm.scorer import Scorer, sigmoid, train
from stockwise.llm.texts import Texts, span_sums

BAD, ABSTAIN, GOOD = 0, 1, 2
KEEP_FROM = 0.4

# What each heuristic measures, the value from which it calls a text bad, and the value up to which good.
HEURISTICS = (
    ("symbols_per_word", 0.3, 0.05),
    ("marks_per_word", 0.6, 0.35),
    ("share_of_capitals", 0.4, 0.15),
    ("share_of_repeated_words", 0.3, 0.05),
    ("share_of_doubled_words", 0.3, 0.05),
    ("share_of_commonest_word", 0.3, 0.15),
    ("repeated_lines_per_100_words", 5.0, 1.0),
)

# What a sensible heuristic does to bad and to good documents: (bad, abstain, good) votes.  It misses much of what
# is bad, as it looks for one fault only, but seldom blames what is good.  ``TRUST`` is the weight of this
# expectation in the estimates, as a part of the corpus; it keeps "good" and "bad" from drifting to other meanings.
EXPECTED = np.array([[0.4, 0.1, 0.5], [0.02, 0.03, 0.95]])
TRUST = 0.3


def _commonest_word(texts: Texts) -> np.ndarray:
    first = texts.first_word
    owner = np.repeat(np.arange(texts.n, dtype=np.uint64), np.diff(first))
    _, at, count = np.unique(texts.word_hash + owner * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_counts=True)
    most = np.zeros(texts.n, np.int64)
    np.maximum.at(most, owner[at].astype(np.int64), count)
    return most


def _doubled_words(texts: Texts) -> np.ndarray:
    """Words equal to the one before them."""
    same = np.concatenate(([0], texts.word_hash[1:] == texts.word_hash[:-1])) if len(texts.word_hash) else np.zeros(0)
    first = texts.first_word
    return span_sums(same.astype(np.int64), np.minimum(first[:-1] + 1, first[1:]), first[1:])


def votes(texts: Texts) -> np.ndarray:
    """One number per text: the votes of all heuristics as base-3 digits.  A text without words gets only bad votes."""
    counts, codes, first = measure(texts.find_words()), texts.codes, texts.first_word
    words = np.maximum(counts["n_words"], 1)
    capital = ((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE))
    small = ((codes >= 97) & (codes <= 122)) | ((codes >= 0xDF) & (codes < 0x250))
    marks = ((codes > 32) & (codes < 48)) | ((codes > 57) & (codes < 65)) | ((codes > 90) & (codes < 97)) | ((codes > 122) & (codes < 127))
    capitals = texts.totals(capital)
    several = np.maximum(words, 20)  # in a short text, one word may well be common
    values = (
        counts["n_symbols"] / words, texts.totals(marks) / words, capitals / np.maximum(capitals + texts.totals(small), 1),
        counts["n_repeat_words"] / words, _doubled_words(texts) / several, _commonest_word(texts) / several, 100 * counts["n_dup_lines"] / words,
    )
    out = np.zeros(texts.n, np.int64)
    for (_, bad, good), value in zip(HEURISTICS, values):
        vote = np.where(value >= bad, BAD, np.where(value <= good, GOOD, ABSTAIN))
        out = out * 3 + np.where(np.diff(first) == 0, BAD, vote)
    return out


def _digits(patterns: np.ndarray) -> np.ndarray:
    return np.stack([patterns // 3**k % 3 for k in range(len(HEURISTICS))][::-1], 1)


class VoteModel(NamedTuple):
    """``good``: share of good documents; ``chances[quality, heuristic, vote]``: how often each heuristic votes so."""

    good: float
    chances: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        seen = _digits(np.asarray(patterns, np.int64))
        weight = [np.log(self.chances[q, np.arange(seen.shape[1]), seen]).sum(1) for q in (0, 1)]
        return sigmoid(weight[1] - weight[0] + np.log(self.good / (1 - self.good)))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over the counted vote patterns, started from and held near ``EXPECTED``."""
    seen = _digits(patterns)
    model = VoteModel(0.8, np.repeat(EXPECTED[:, None], len(HEURISTICS), 1))
    for _ in range(rounds):
        good = model.posterior(patterns)
        votes_of = np.stack([(1 - good) * counts, good * counts])
        found = np.stack([[[w[seen[:, k] == v].sum() for v in range(3)] for k in range(seen.shape[1])] for w in votes_of])
        weight = votes_of.sum(1)[:, None, None] + 1
        chances = (found + TRUST * weight * EXPECTED[:, None])
        chances /= chances.sum(2, keepdims=True)
        model = VoteModel(float(np.clip(good @ counts / max(counts.sum(), 1), 1e-3, 1 - 1e-3)), chances)
    return model


def count_votes(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Every pattern of votes in the corpus and how many documents have it; there are at most 3^heuristics patterns."""
    voted = with_text_columns(docs.select(text), text, lambda t: {"votes": votes(t)}, {"votes": "long"}, keep_text=False)
    found = sorted((r.votes, r.n) for r in voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect())
    return np.array([v for v, _ in found], np.int64), np.array([n for _, n in found], np.float64)


def train_classifier(docs: DataFrame, rows: int = TRAINING_ROWS) -> Scorer:
    """Weigh the heuristics on all of ``docs``, then fit the scorer on the posteriors of at most ``rows`` of them."""
    model = fit_votes(*count_votes(docs))
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").dropDuplicates(["doc_id"])
    judged = with_text_columns(sample, "text", lambda t: {"target": model.posterior(votes(t))}, {"target": "double"})
    found = sample_features(judged)
    return train([f for f, _ in found], np.array([t for _, t in found]))


def classify_quality(
    docs: DataFrame, model: Scorer, keep_from: float = KEEP_FROM, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` with quality (probability of being good) and kept (whether it reaches ``keep_from``).

    A text without any word has quality 0.  Existing columns of these names are replaced.
    """

    def judge(texts: Texts) -> dict[str, np.ndarray]:
        quality = np.where(np.diff(texts.find_words().first_word) > 0, model.probability(texts), 0.0)
        return {"quality": quality, "kept": quality >= keep_from}

    return with_text_columns(docs, text, judge, {"quality": "double", "kept": "boolean"}, keep_text)


def classify_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and verdict for every document of the corpus, learnt without labels."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    return classify_quality(docs, train_classifier(docs), keep_text=False)
