"""MinHash signatures as paths in prefix tries, for whole blocks of sets at a time."""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np

from stockwise.llm.texts import mix

LONGEST_PREFIX = 10
SKETCHED = 64
SKETCH_LOSS = 1e-4


def prefix_length(similarity: float, trees: int, recall: float) -> int:
    """Longest prefix at which a pair of this similarity meets in some tree with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


@lru_cache
def _orders(count: int) -> tuple[np.ndarray, np.ndarray]:
    flip, multiply = np.random.default_rng(1).integers(0, 1 << 32, (2, count), dtype=np.uint32)
    return flip, multiply | np.uint32(1)


def trie_nodes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, trees: int, length: int) -> np.ndarray:
    """The node of every tree that holds the set values[start:end]: a hash of the tree and ``length`` minima.

    One row per set and one column per tree.  Values may repeat; the row of an empty set is meaningless.
    """
    return signatures(values, starts, ends, trees, length)[0]


def signatures(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, trees: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``trie_nodes``, and a sketch of each set: two bits of each of its first ``SKETCHED`` minima, in two numbers."""
    nodes = np.tile(np.arange(trees, dtype=np.uint64), (len(starts), 1))
    sketches = np.zeros((2, len(starts)), np.uint64)
    full = np.flatnonzero(ends > starts)
    if not len(full):
        return nodes, sketches
    edges = np.stack([starts[full], ends[full]], 1).ravel()
    x = np.append((values >> np.uint64(32)).astype(np.uint32), np.uint32(0))
    ordered = np.empty_like(x)
    for i, (flip, multiply) in enumerate(zip(*_orders(trees * length))):
        np.bitwise_xor(x, flip, out=ordered)
        np.multiply(ordered, multiply, out=ordered)
        least = np.minimum.reduceat(ordered, edges)[::2]
        nodes[full, i // length] = mix(nodes[full, i // length] + least)
        if i < SKETCHED:
            sketches[i // 32, full] |= (least.astype(np.uint64) >> np.uint64(8) & np.uint64(3)) << np.uint64(2 * (i % 32))
    return nodes, sketches


def most_differences(similarity: float, minima: int) -> int:
    """In how many minima the sketches of a pair of this similarity differ at most, but for one pair in 10,000."""
    n, p = min(minima, SKETCHED), 0.75 * (1 - similarity)
    beyond, most = 0.0, n
    while most > 0 and (beyond := beyond + comb(n, most) * p**most * (1 - p) ** (n - most)) <= SKETCH_LOSS:
        most -= 1
    return most


def differences(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many minima the sketches a[:, i] and b[:, i] differ."""
    apart = a ^ b
    apart |= apart >> np.uint64(1)
    apart &= np.uint64(0x5555555555555555)
    return np.bitwise_count(apart[0] | apart[1] << np.uint64(1))
