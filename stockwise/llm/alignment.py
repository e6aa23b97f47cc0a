"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes, and how usual each such pair is.

Both token sequences of a text end at ascending byte offsets.  Merging the two lists of ends gives every pair of
overlapping tokens once, and the offsets where both end cut the text into groups.  The merge is divided by
merge-path: a binary search on each of many diagonals finds where the merge stands after a given number of steps,
so all pieces have equal work and run side by side.  A group that crosses pieces is closed by the piece that
holds its end.

Tokens are counted in blocks of whole texts.  A block sends each distinct pair once, with its number of links, to
the corpus-wide count, and takes back the counts of its own pairs only.  So a pair that stands in every text costs
one row per block, and neither links nor counts pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.frames import read_corpus
from stockwise.llm.vocabulary import byte_level, pieces, vocabulary_path
from stockwise.session import materialise

# Characters of whole texts that are merged and counted together; a longer text is a block of its own.
BLOCK_CHARS = 1 << 20
# Ends that each piece of a merge takes.
PIECE = 256


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(token of a, token of b) of every overlap in order, then the last tokens of a and b in every group.

    ``a`` and ``b`` are the ascending ends of tokens that cover the same bytes.
    """
    if not len(a):
        return (np.zeros(0, np.int64),) * 4
    steps = len(a) + len(b)
    diagonal = np.arange(0, steps, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        taken = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(taken | (low >= high), high, middle)
    i, j = low, diagonal - low
    # One closing end beyond all others keeps the comparisons inside the arrays.
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    at = np.empty((2, piece, len(diagonal)), np.int64)
    from_a = np.empty((piece, len(diagonal)), bool)
    for step in range(piece):
        at[0, step], at[1, step] = i, j
        from_a[step] = first = a[i] <= b[j]
        i, j = np.minimum(i + first, len(a) - 1), np.minimum(j + ~first, len(b) - 1)
    i, j, from_a = at[0].T.ravel()[:steps], at[1].T.ravel()[:steps], from_a.T.ravel()[:steps]
    closes = ~from_a & (i > 0) & (a[i - 1] == b[j])
    return i[~closes], j[~closes], i[closes] - 1, j[closes]


@lru_cache(maxsize=4)
def _written(size: int) -> np.ndarray:
    """Every id in decimal, followed by a comma, then by a bar, then by a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, size: int) -> np.ndarray:
    """Ids of both sides in the order of groups, each with the mark after it: ``a,a|b;a|b,b;``."""
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = 1, 2
    group_a, group_b = np.cumsum(mark_a > 0) - (mark_a > 0), np.cumsum(mark_b > 0) - (mark_b > 0)
    out = np.empty(len(a) + len(b), np.int64)
    out[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + size * mark_a
    out[np.arange(len(b)) + last_a[group_b] + 1] = b + size * mark_b
    return _written(size)[out]


def _block(texts: list[str | None], a_path: str, b_path: str, digest: bool) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Columns of each text, then the distinct pairs of all of them and how many links hold each."""
    left, right = byte_level(a_path), pieces(b_path)
    size = max(len(left.token_bytes), len(right.token_bytes))
    ids: tuple[list, list] = [], []
    for text, b in zip(texts, right.encode([t or "" for t in texts])):
        whole = f" {text}".encode()
        a = left.encode(f" {text}", special=False) if text else []
        equal = a and all(b"".join([v.token_bytes[i] for i in found]) == whole for v, found in ((left, a), (right, b)))
        ids[0].append(a if equal else [])
        ids[1].append(b if equal else [])
    token, ends, first = [], [], []
    for side, v in zip(ids, (left, right)):
        token.append(np.array([i for t in side for i in t], np.int64))
        ends.append(np.cumsum(np.array([len(x) for x in v.token_bytes])[token[-1]]) if len(token[-1]) else np.zeros(0, np.int64))
        first.append(np.concatenate(([0], np.cumsum([len(t) for t in side]))))
    (a, b), (first_a, first_b) = token, first
    link_a, link_b, last_a, last_b = merge_ends(*ends)
    words = written_groups(a, b, last_a, last_b, size)
    groups = ["".join(words[s:e].tolist())[:-1] for s, e in zip((first_a + first_b)[:-1], (first_a + first_b)[1:])]
    if digest:
        groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
    first_link = np.searchsorted(link_a, first_a)
    known, place = np.unique((b[link_b] << 32) | a[link_a], return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(first_link))
    held, times = np.unique(owner * max(len(known), 1) + place, return_counts=True)
    cuts = np.searchsorted(held, np.arange(len(texts) + 1) * max(len(known), 1))
    place = (held % max(len(known), 1)).astype(np.int32)
    columns = {
        "n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(np.searchsorted(last_a, first_a)), "n_links": np.diff(first_link),
        "groups": groups, "places": [place[s:e].tobytes() for s, e in zip(cuts[:-1], cuts[1:])],
        "times": [times[s:e].astype(np.int32).tobytes() for s, e in zip(cuts[:-1], cuts[1:])],
    }
    return columns, known, np.bincount(place, times, len(known)).astype(np.int64)


def align_vocabularies(
    docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, digest: bool = False, doc_id: str = "doc_id", text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``doc_id``, n_a, n_b, n_groups, n_links, n_best, count_sum and groups of every document.

    A is the byte-level vocabulary, which reads the text after one blank, B the piece vocabulary, which adds that
    blank itself.  Links are overlapping tokens; the count of an id pair is its number of links in all documents.
    n_best counts the links whose pair is the most frequent of its B id, ties included; count_sum adds up the
    counts of all links.  ``groups`` holds the ids as ``a,a|b;a|b,b``, or with ``digest`` the SHA-256 of that.
    NULL and empty texts, and those that a vocabulary doesn't give back byte by byte, have zeros and ''.  Rows
    with equal ids are documents of their own.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    counted = ("n_a", "n_b", "n_groups", "n_links")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].to_pylist()
            until = np.cumsum([len(t or "") for t in texts])
            start = 0
            while start < len(texts):
                stop = max(int(np.searchsorted(until, (until[start - 1] if start else 0) + block_chars, "right")), start + 1)
                found, known, links = _block(texts[start:stop], byte_vocabulary, piece_vocabulary, digest)
                rows = stop - start
                none = pa.array([None] * rows, pa.list_(pa.int64()))
                columns = [batch["id"][start:stop], *(pa.array(v) for v in found.values()), none, none]
                yield pa.record_batch([pa.array([block] * rows, pa.int64()), *columns], names)
                blank = [pa.nulls(1, c.type) for c in columns[:-2]]
                yield pa.record_batch([pa.array([block]), *blank, *(pa.array([v], pa.list_(pa.int64())) for v in (known, links))], names)
                block, start = block + 1, stop

    names = ["block", "id", *counted, "groups", "places", "times", "pairs", "links"]
    types = f"block long, id {id_type}, {', '.join(f'{c} long' for c in counted)}, groups string, places binary, times binary, pairs array<long>, links array<long>"
    named = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    stored = materialise(named.mapInArrow(align, types), "alignments")

    pairs = stored.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "links")).alias("place", "of"))
    pairs = pairs.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.links").alias("links"))
    total = pairs.groupBy("pair").agg(F.sum("links").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    known = pairs.select("block", "place", "pair").join(total.withColumn("best", F.col("count") == highest), "pair")

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        place = counts["place"].to_numpy()
        count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
        held = [(np.frombuffer(p, np.int32), np.frombuffer(t, np.int32)) for p, t in zip(texts["places"].to_pylist(), texts["times"].to_pylist())]
        sums = {"n_best": [int(best[p] @ t) for p, t in held], "count_sum": [int(count[p] @ t) for p, t in held]}
        return pa.table([*(texts[c] for c in ("id", *counted)), *(pa.array(v, pa.int64()) for v in sums.values()), texts["groups"]], result)

    result = ["id", *counted, "n_best", "count_sum", "groups"]
    texts = stored.where("pairs IS NULL").drop("pairs", "links")
    scored = texts.groupBy("block").cogroup(known.select(F.col("block").alias("of"), "place", "count", "best").groupBy("of")).applyInArrow(
        score, f"id {id_type}, {', '.join(f'{c} long' for c in result[1:-1])}, groups string"
    )
    return scored.withColumnRenamed("id", doc_id)


def align_vocabularies_job(
    spark: SparkSession, tables_dir: str, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None
) -> DataFrame:
    """How two vocabularies line up in every document of the corpus, with a digest of the groups."""
    found = align_vocabularies(
        read_corpus(spark, tables_dir), byte_vocabulary or vocabulary_path("byte_bpe_50k.json"),
        piece_vocabulary or vocabulary_path("piece_bpe_32k.model"), digest=True,
    )
    return found.withColumnRenamed("groups", "groups_sha256")
