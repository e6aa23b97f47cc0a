"""Benchmark decontamination: find passages of documents that are nearly a benchmark item.

Both sides are read as words in lower case without punctuation.  A random walk (the CGK embedding) copies
words into a longer string and steps forward or stays by a coin that hangs on the word and the step; two
strings that differ by few edits fall into step again soon, so their walks differ in few places.  Edit distance
becomes Hamming distance, and sampling a few places of the walk gives keys that near-equal windows share.

Each item is cut into blocks of ``BLOCK_WORDS``; every window of a document of that length is walked
alike, so windows of any item's size are found by their blocks.  There are as many walks as it takes for an item
at the edit limit to share a key with probability ``TARGET_RECALL``, measured on random items.

Items under ``SHORT_WORDS`` leave a walk too few places to agree.  They are cut into one part more than they may
have edits, so one part stands unchanged in the document and is found by its hash, always.

Each hit is then checked exactly: the edit distance between the item and the stretch of the document around the
hit must be within the limit.

Items travel to the documents in groups of ``GROUP_ITEMS``, so the memory of a task is bounded however many
benchmarks there are; each group costs one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import packed, read_corpus, unpacked
from stockwise.llm.texts import BASE, Texts, blocks, mix, shingle_hashes
from stockwise.session import materialise

# Part of an item's words that may be edited.
EDITS = 0.1
BLOCK_WORDS = 12
SHORT_WORDS = 20
TARGET_RECALL = 0.99
# If even this many walks miss the target, all items are found by their parts.
MOST_WALKS = 12
TRIALS = 2000
SAMPLES = 3
PLACES = 8
GROUP_ITEMS = 20_000


class Items(NamedTuple):
    """A group of items: their words and edit limits, and the sorted keys of their blocks and parts with item and offset."""

    ids: np.ndarray
    words: list[np.ndarray]
    limits: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    filter: np.ndarray
    walks: int
    part_sizes: list[int]


@lru_cache
def _walk(walk: int) -> tuple[list[np.uint64], list[set[int]]]:
    """For each step, the bit of a word's hash that serves as its coin; for each sample, the steps it keeps."""
    rng, steps = np.random.default_rng(walk), 2 * BLOCK_WORDS - 1
    coins = [np.uint64(b) for b in rng.permutation(64)[:steps]]
    return coins, [set(rng.choice(steps * 2 // 3, PLACES, replace=False).tolist()) for _ in range(SAMPLES)]


def walk_keys(words: np.ndarray, starts: np.ndarray, walks: int) -> Iterator[np.ndarray]:
    """For each walk and sample, the key of the ``BLOCK_WORDS`` words from each start on.

    ``words`` must go on for ``BLOCK_WORDS`` values after the last start.  A walk that leaves its block reads
    a blank there, so a key depends on the block alone.
    """
    for walk in range(walks):
        coins, places = _walk(walk)
        at = starts.copy()
        keys = [np.full(len(starts), s + 1 + walk * SAMPLES, np.uint64) for s in range(SAMPLES)]
        for step in range(max(max(p) for p in places) + 1):
            word = words[at]
            if step >= BLOCK_WORDS:
                word = np.where(at - starts < BLOCK_WORDS, word, np.uint64(0))
            for s in range(SAMPLES):
                if step in places[s]:
                    keys[s] ^= word
                    keys[s] *= np.uint64(BASE)
            at += ((word >> coins[step]) & np.uint64(1)).astype(at.dtype)
        for key in keys:
            yield mix(key)


def _block_starts(size: int) -> np.ndarray:
    return np.unique(np.append(np.arange(0, size - BLOCK_WORDS + 1, BLOCK_WORDS), size - BLOCK_WORDS))


def _edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """The words after random changes, removals and insertions."""
    for _ in range(edits):
        at, (added, removed) = rng.integers(len(words)), ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        words = np.concatenate((words[:at], rng.integers(1, 1 << 63, added, dtype=np.uint64), words[at + removed :]))
    return words


@lru_cache
def walks_for(edits: float, recall: float = TARGET_RECALL) -> int:
    """Fewest walks by which random items at the edit limit are found with probability ``recall``; 0 if too many.

    The shorter an item for its number of edits, the harder it is to find, so the shortest lengths are tried.
    """
    rng, needed = np.random.default_rng(0), 1
    sizes = [n for n in range(SHORT_WORDS, 3 * SHORT_WORDS) if n == SHORT_WORDS or int(edits * n) > int(edits * (n - 1))]
    for size in sizes[:3]:
        limit = int(edits * size)
        width = size + limit + 2 * BLOCK_WORDS
        items, copies = rng.integers(1, 1 << 63, (2, TRIALS, width), dtype=np.uint64)
        for item, copy in zip(items, copies):
            edited = _edited(item[:size], limit, rng)
            copy[: len(edited)] = edited
        rows = np.arange(TRIALS)[:, None] * width
        wanted = walk_keys(items.ravel(), (rows + _block_starts(size)).ravel(), MOST_WALKS)
        given = walk_keys(copies.ravel(), (rows + np.arange(size + limit)).ravel(), MOST_WALKS)
        found = np.zeros(TRIALS, bool)
        for i, (a, b) in enumerate(zip(wanted, given)):
            found |= (a.reshape(TRIALS, -1, 1) == b.reshape(TRIALS, 1, -1)).any((1, 2))
            if found.mean() >= recall:
                needed = max(needed, i // SAMPLES + 1)
                break
        else:
            return 0
    return needed


def _bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(42)).astype(np.int64)


def prepare_items(rows: list[tuple[int, str]], edits: float = EDITS) -> Items:
    ids, words, limits, keys, item, offset, part_sizes = [], [], [], [], [], [], set()
    walks = walks_for(edits)
    for first, last, texts in blocks(pa.array([t for _, t in rows], pa.string())):
        texts = texts.plain().find_words()
        for i in range(last - first):
            w = texts.word_hash[texts.first_word[i] : texts.first_word[i + 1]]
            if not len(w):
                continue
            limit = int(edits * len(w))
            if len(w) < SHORT_WORDS or not walks:
                size = max(len(w) // (limit + 1), 1)
                starts = np.arange(0, len(w) - size + 1, size)
                found = [shingle_hashes(w, size)[starts]]
                part_sizes.add(size)
            else:
                starts = _block_starts(len(w))
                found = walk_keys(np.append(w, np.zeros(2 * BLOCK_WORDS, np.uint64)), starts, walks)
            for key in found:
                keys.append(key)
                item.append(np.full(len(starts), len(ids)))
                offset.append(starts)
            limits.append(limit)
            ids.append(rows[first + i][0])
            words.append(w)
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, item, offset)]
    order = np.argsort(joined[0].astype(np.uint64), kind="stable")
    keys = joined[0].astype(np.uint64)[order]
    seen = np.zeros(1 << 22, bool)
    seen[_bits(keys)] = True
    walked = any(len(w) >= SHORT_WORDS for w in words)
    return Items(np.array(ids), words, np.array(limits), keys, joined[1][order], joined[2][order], seen, walks * walked, sorted(part_sizes))


def closest_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn the item into a stretch of the text, and where that stretch starts and ends."""
    cost, origin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    span = np.arange(len(text) + 1)
    for i, word in enumerate(item):
        changed = cost[:-1] + (text != word)
        best, start = np.append(i + 1, np.minimum(changed, cost[1:] + 1)), np.append(0, np.where(changed <= cost[1:] + 1, origin[:-1], origin[1:]))
        # Insertions: the cheapest earlier cell plus the distance to it.
        packed = (best - span) * (len(text) + 1) + span
        source = np.minimum.accumulate(packed) % (len(text) + 1)
        cost, origin = best[source] + span - source, start[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(origin[end]), end


def _matches(texts: Texts, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first word, words, edits) of every stretch found, one per text and item."""
    words, first = texts.word_hash, texts.first_word
    if not len(words) or not len(items.keys):
        return []
    owners = np.repeat(np.arange(texts.n), np.diff(first))
    # Blanks between the texts, so that no window reads on into the next one.
    starts = np.arange(len(words)) + owners * BLOCK_WORDS
    spaced = np.zeros(starts[-1] + 1 + 2 * BLOCK_WORDS + max(items.part_sizes, default=0), np.uint64)
    spaced[starts] = words
    parts = (shingle_hashes(spaced, size)[starts] for size in items.part_sizes)
    hits = [np.zeros((3, 0), np.int64)]
    for key in chain(walk_keys(spaced, starts, items.walks), parts):
        near = np.flatnonzero(items.filter[_bits(key)])
        left, right = (np.searchsorted(items.keys, key[near], side) for side in ("left", "right"))
        count = right - left
        entry = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(near, count)
        hits.append(np.stack([owners[at], items.item[entry], at - items.offset[entry]]))
    hits = np.unique(np.concatenate(hits, 1), axis=1)
    # Of an item that allows no edits, the first hit in a text says it all.
    again = np.append(False, (hits[:2, 1:] == hits[:2, :-1]).all(0))[: hits.shape[1]]
    hits = hits[:, ~(again & (items.limits[hits[1]] == 0))]
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for owner, k, begin in hits.T.tolist():
        item, limit = items.words[k], int(items.limits[k])
        low, high = max(begin - limit, int(first[owner])), min(begin + len(item) + limit, int(first[owner + 1]))
        if high <= low or (owner, k) in found and found[owner, k][0] == 0:
            continue
        cost, start, end = closest_stretch(item, words[low:high])
        if cost <= limit:
            best = (cost, low + start - int(first[owner]), end - start)
            found[owner, k] = min(found.get((owner, k), best), best)
    return [(owner, k, start, length, cost) for (owner, k), (cost, start, length) in found.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """doc_id, item_id, first_word, n_words and edits of the closest stretch per document and item.

    Only documents that hold an item appear.  Word places count from 0 in the text without punctuation.
    NULL and empty texts and items match nothing; items of equal text are all reported; documents repeated
    under one id give one row each.
    """
    numbered = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    total = numbered.count()
    groups = max(-(-total // GROUP_ITEMS), 1)
    schema = "doc_id long, item_id long, first_word int, n_words int, edits int"
    out = None
    for group in range(groups):
        part = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        items = docs.sparkSession.sparkContext.broadcast(prepare_items(sorted((r.item_id, r.text) for r in part.collect()), edits))

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, texts in blocks(batch["text"]):
                    found = _matches(texts.plain().find_words(), items.value)
                    ids = batch["doc_id"].take(pa.array([first + f[0] for f in found], pa.int64()))
                    yield pa.record_batch([
                        ids, pa.array([int(items.value.ids[f[1]]) for f in found], pa.int64()),
                        *(pa.array([f[i] for f in found], pa.int32()) for i in (2, 3, 4)),
                    ], ["doc_id", "item_id", "first_word", "n_words", "edits"])

        found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
        out = found if out is None else out.unionByName(found)
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    key = F.xxhash64(doc_id, text)
    found = find_leaks(docs.select(key.alias("doc_id"), F.col(text).alias("text")), benchmark, edits)
    leaking = materialise(found.select(F.col("doc_id").alias("key")).distinct(), "leaking-documents")
    return unpacked(packed(docs, key=key).join(leaking, "key", "left_anti"))


def find_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus, with its place."""
    return find_leaks(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
