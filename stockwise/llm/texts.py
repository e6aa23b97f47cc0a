"""Whole texts of an Arrow batch as flat number arrays, for vectorised counting and hashing.

A batch is cut into blocks of whole texts of about ``BLOCK_CHARS`` characters, so working memory follows the
block (or the longest text, if that is longer), never the batch.  All hashes have 64 bits and depend on
content only, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_CHARS = 1 << 17
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(BLOCK_CHARS.bit_length(), int(n).bit_length()))[:n]


@lru_cache(maxsize=1)
def _plain_codes() -> np.ndarray:
    """Code point -> its lower case, and 0 for what is neither letter, digit, mark nor white space."""
    out = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x10000):
        c = chr(i)
        out[i] = ord(c.lower()) if c.isalnum() and len(c.lower()) == 1 else i if c.isalnum() or c in " \t\n\v\f\r" or 0x300 <= i < 0x370 else 0
    return out


class Texts:
    """``codes``: the code points of all texts in a row; text i is codes[starts[i]:starts[i + 1]]."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        self.codes, self.starts, self.n = codes, starts, len(starts) - 1

    def plain(self) -> Texts:
        """Lower case, without punctuation; word breaks stay."""
        codes = _plain_codes()[self.codes]
        kept = codes != 0
        before = np.concatenate(([0], np.cumsum(kept)))
        return Texts(codes[kept], before[self.starts])

    def find_words(self) -> Texts:
        """Sets word_starts, word_ends (runs without blanks), first_word of each text, and word_hash."""
        c = self.codes
        inside = ~((c == 32) | ((c >= 9) & (c <= 13)))
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = self.starts[:-1][np.diff(self.starts) > 0]
        opens[edges] = inside[edges]
        self.word_starts = np.flatnonzero(opens)
        closes = np.empty_like(inside)
        closes[:-1] = inside[:-1] & (~inside[1:] | opens[1:])
        closes[-1:] = inside[-1:]
        self.word_ends = np.flatnonzero(closes) + 1
        self.first_word = np.searchsorted(self.word_starts, self.starts)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(c.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(c)), dtype=np.uint64)))
        self.word_hash = self.hash_spans(self.word_starts, self.word_ends)
        return self

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(BASE_INVERSE, len(self.codes) + 1)[starts])

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; those that run over a text's end are meaningless."""
        return shingle_hashes(self.word_hash, size)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each code position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def totals(self, per_code: np.ndarray) -> np.ndarray:
        return span_sums(per_code, self.starts[:-1], self.starts[1:])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += words[k : k + n] * np.uint64(pow(BASE, k + 1, 1 << 64))
    return mix(out)


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of values[start:end] for each span; spans that end before they start count as empty."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[np.maximum(ends, starts)] - total[starts]


def blocks(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """(first row, row after the last, Texts) for consecutive parts of a string column; NULL counts as ''."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    sizes = np.concatenate(([0], np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64))))
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(sizes, sizes[first] + BLOCK_CHARS, "right")) - 1, first + 1)
        joined = "".join(column.slice(first, last - first).to_pylist())
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        yield first, last, Texts(codes, sizes[first : last + 1] - sizes[first])
        first = last
