"""A logistic regression on hashed word and character n-grams, small enough to travel to every task.

A text's features are the shares of its character 4-grams and of its words and word pairs, hashed into two
tables of ``BUCKETS`` weights.  Pairs of one word with itself share a feature, as repetition is a trait of its
own.  Shares of short texts are damped, so a few odd letters do not decide.  Scoring needs one pass over a block of texts and no per-text Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stockwise.llm.texts import Texts, span_sums

BUCKETS = 1 << 16
GRAM = 4
# Grams added to the count that a share is taken of.
DAMPING = 20
_MULTIPLIERS = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)


class Scorer(NamedTuple):
    """Weights of both tables, then slope and offset that turn the sum into a calibrated log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, texts: Texts) -> np.ndarray:
        raw = self.weights[-1] + sum(_shares(texts, self.weights))
        return sigmoid(self.slope * raw + self.offset)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _grams(texts: Texts):
    """For characters, words and word pairs: bucket of each gram, and the grams of each text as a span."""
    c, n = texts.codes, max(len(texts.codes) - GRAM + 1, 0)
    h = np.zeros(n, np.uint32)
    for k in range(GRAM):
        h = (h ^ c[k : k + n]) * _MULTIPLIERS[k]
    yield h >> np.uint32(16), texts.starts[:-1], texts.starts[1:] - GRAM + 1
    first = texts.first_word
    for size in (1, 2):
        h = texts.shingles(size)
        if size == 2:
            h = np.where(texts.word_hash[:-1] == texts.word_hash[1:], np.uint64(0), h) if len(h) else h
        yield (h >> np.uint64(48)).astype(np.uint32) + np.uint32(BUCKETS), first[:-1], first[1:] - size + 1


def _shares(texts: Texts, weights: np.ndarray):
    for bucket, start, end in _grams(texts):
        start = np.minimum(start, len(bucket))
        count = np.maximum(end - start, 0)
        yield span_sums(weights[bucket], start, end) / (count + DAMPING)


def features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, shares) of each text, for training."""
    out = [([], []) for _ in range(texts.n)]
    for bucket, start, end in _grams(texts):
        for i, (s, e) in enumerate(zip(start, end)):
            if e > s:
                found, count = np.unique(bucket[s:e], return_counts=True)
                out[i][0].append(found)
                out[i][1].append((count / (e - s + DAMPING)).astype(np.float32))
    none = np.zeros(0, np.uint32), np.zeros(0, np.float32)
    return [(np.concatenate(b), np.concatenate(v)) if b else none for b, v in out]


def train(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, steps: int = 80) -> Scorer:
    """Fit on texts' ``features`` and their probabilities of being good, then calibrate.

    Every fifth text is held back from the weights; on those, the slope and offset of the log-odds are
    fitted (Platt scaling), so the probabilities fit texts the weights have not seen.
    """
    if not len(rows):
        return Scorer(np.zeros(2 * BUCKETS + 1, np.float32), offset=10.0)
    size, held = np.array([len(b) for b, _ in rows]), np.arange(len(rows)) % 5 == 4
    bucket, share = np.concatenate([b for b, _ in rows]).astype(np.int64), np.concatenate([v for _, v in rows])
    start = np.cumsum(size) - size
    w, m, v = (np.zeros(2 * BUCKETS + 1, np.float32) for _ in range(3))
    good = target[~held].mean() if (~held).any() else 0.5
    balance = np.where(target >= 0.5, 0.5 / max(good, 1e-3), 0.5 / max(1 - good, 1e-3))

    def raw() -> np.ndarray:
        return span_sums(share * w[bucket], start, start + size) + w[-1]

    for step in range(1, steps + 1):
        error = (np.where(held, 0, (sigmoid(raw()) - target) * balance) / max((~held).sum(), 1)).astype(np.float32)
        g = np.append(np.bincount(bucket, share * np.repeat(error, size), 2 * BUCKETS), error.sum()) + 1e-7 * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = (w - 0.5 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    z, t = raw(), target
    part = held if held.any() else ~held
    z, t = z[part], t[part]
    scale, slope, offset = max(np.abs(z).max(), 1e-6), 1.0, 0.0
    for _ in range(500):
        error = sigmoid(slope * z / scale + offset) - t
        slope, offset = slope - 4 * ((error * z / scale).mean() + 1e-4 * slope), offset - 4 * error.mean()
    return Scorer(w, slope / scale, offset)
