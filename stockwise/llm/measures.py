"""Counts that describe how clean a text is, for whole blocks of texts at a time."""

from __future__ import annotations

import numpy as np

from stockwise.llm.texts import Texts, mix, span_sums

SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _is_one_of(codes: np.ndarray, characters: str) -> np.ndarray:
    table = np.zeros(129, bool)
    table[[ord(c) for c in characters]] = True
    return table[np.minimum(codes, 128)]


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines that hold a word and are equal to an earlier line of their text."""
    breaks = np.flatnonzero(texts.codes == 10)
    cuts = np.unique(np.concatenate((texts.starts, breaks + 1)))
    start, end = cuts[:-1], cuts[1:].copy()
    end -= texts.codes[end - 1] == 10
    worded = np.searchsorted(texts.word_starts, end) > np.searchsorted(texts.word_starts, start)
    start, end = start[worded], end[worded]
    owner = texts.owner(start)
    key = mix(texts.hash_spans(start, end) + owner.astype(np.uint64))
    later = np.ones(len(key), bool)
    later[np.unique(key, return_index=True)[1]] = False
    return np.bincount(owner[later], minlength=texts.n)


def repeated_words(texts: Texts) -> np.ndarray:
    """Words inside runs of ``WINDOW`` words that a text holds at least twice, the first one included."""
    first, n = texts.first_word, len(texts.word_hash)
    windows = texts.shingles(WINDOW)
    owner = np.repeat(np.arange(texts.n), np.diff(first))
    whole = owner[: len(windows)] == owner[WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
    key = np.where(whole, mix(windows + owner[: len(windows)].astype(np.uint64)), 0)
    ordered = np.sort(key[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(texts.n, np.int64)
    hit = np.flatnonzero((twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key) & whole)
    steps = np.bincount(hit, minlength=n + 1) - np.bincount(hit + WINDOW, minlength=n + 1)[: n + 1]
    return span_sums((np.cumsum(steps[:n]) > 0).astype(np.int64), first[:-1], first[1:])


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Counts per text; ``texts`` must have its words found."""
    letters = texts.word_ends - texts.word_starts
    first = texts.first_word
    return {
        "n_words": np.diff(first).astype(np.int64),
        "word_chars": span_sums(letters, first[:-1], first[1:]),
        "n_symbols": texts.totals(_is_one_of(texts.codes, SYMBOLS)),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(texts),
    }
