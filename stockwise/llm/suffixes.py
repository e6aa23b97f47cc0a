"""Removal of long repeated passages, found by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else in the corpus.  Sorting
all suffixes of a large corpus would move far more than the corpus itself, so only suffixes that can repeat are
sorted.  Every string of ``LENGTH`` bytes holds an anchor: the ``GRAM`` bytes with the smallest hash in it.
Equal strings have equal anchors at the same place, so strings whose anchor occurs once cannot repeat.

Occurrences of an anchor with equal surroundings repeat each other in full, which counting shows.  Only where
surroundings differ is it open how far a repeat reaches; there, the suffixes from the anchor on, and the text before
it read backwards, are sorted by deep-shallow sorting: multikey quicksort, eight bytes at a time, down to ``SHALLOW``
bytes, then blind tries for the groups that are still equal, which skip to the first byte that tells members apart.
How much neighbours in both orders share tells every string around the anchor that repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.llm.frames import read_corpus
from stockwise.llm.texts import BASE, BASE_INVERSE, mix, powers
from stockwise.session import materialise

LENGTH = 200
GRAM = 100
REACH = LENGTH - GRAM
SHALLOW = 24
BLOCK_BYTES = 1 << 17
# Occurrences of one anchor that are sorted together; more are cut into blocks and sorted by pairs of blocks.
BLOCK = 4096
# Occurrences whose suffixes are sorted in one call, to bound memory.
CHUNK = 2048
EVERYTHING = 1 << 62


@lru_cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, starts) for parts of a binary column; NULL counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1, first + 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` values in a row."""
    n = len(x) - width + 1
    whole = np.append(x, np.full(-len(x) % width, x[-1], x.dtype)).reshape(-1, width)
    ahead, behind = best.accumulate(whole, 1).ravel(), best.accumulate(whole[:, ::-1], 1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in it, anchor hash, hash of the surroundings) of all anchors of a block of texts."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * powers(BASE, len(data)), dtype=np.uint64)))
    back = powers(BASE_INVERSE, len(data) + 1)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[: len(data) - GRAM + 1]) | np.uint64(1)
    least = _sliding(np.minimum, grams, REACH + 1)
    ends = np.repeat(starts[1:], np.diff(starts))
    least[np.arange(len(least)) + LENGTH > ends[: len(least)]] = 0
    edge = np.zeros(REACH, np.uint64)
    most = _sliding(np.maximum, np.concatenate((edge, least, edge)), REACH + 1)
    at = np.flatnonzero(most == grams)
    text = np.searchsorted(starts, at, "right") - 1
    left, right = np.maximum(at - REACH, starts[text]), np.minimum(at + LENGTH, starts[text + 1])
    around = mix((sums[right] - sums[left]) * back[left] + (at - left).astype(np.uint64) * np.uint64(1 << 20) + (right - at).astype(np.uint64))
    return text, at - starts[text], grams[at], around


def _split(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by group and key, and the refined group of each place in that order."""
    order = np.lexsort((key, group))
    changed = (np.diff(group[order]) != 0) | (key[order][1:] != key[order][:-1])
    return order, np.concatenate(([0], np.cumsum(changed)))[: len(order)]


def _first_difference(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Where each row of bytes first differs from the other one, or the width of the rows."""
    unequal = some != others
    return np.where(unequal.any(1), unequal.argmax(1), some.shape[1])


def sorted_suffixes(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by group and bytes, and how many first bytes each shares with the row before it.

    The first row of a group shares -1.
    """
    order = np.argsort(group, kind="stable")
    at, tied = np.arange(len(order)), group[order]  # Places in the order whose rows are not told apart yet.

    def refine(at: np.ndarray, tied: np.ndarray, depth: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.zeros(len(at), np.uint64)
        for k in range(8):
            key = (key << np.uint64(8)) | rows[order[at], np.minimum(depth + k, rows.shape[1] - 1)]
        by, refined = _split(tied, key)
        order[at] = order[at][by]
        several = np.bincount(refined)[refined] > 1 if len(at) else np.zeros(0, bool)
        return at[several], refined[several]

    for depth in range(0, SHALLOW, 8):
        at, tied = refine(at, tied, depth)
    while len(at):
        _, first, tied = np.unique(tied, return_index=True, return_inverse=True)
        differs = _first_difference(rows[order[at]], rows[order[at[first]]][tied])
        branch = np.minimum.reduceat(differs, first)[tied]
        parted = branch < rows.shape[1]
        at, tied, branch = at[parted], tied[parted], branch[parted]
        at, tied = refine(at, tied, branch)
    shared = np.full(len(order), -1)
    shared[1:] = np.where(np.diff(group[order]) == 0, _first_difference(rows[order[1:]], rows[order[:-1]]), -1)
    return order, shared


def _classes(rows: np.ndarray, group: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each of ``lengths``, a number per row that only rows of its group with the same first bytes have."""
    order, shared = sorted_suffixes(rows, group)
    out = np.empty((len(lengths), len(rows)), np.int64)
    out[:, order] = np.cumsum(shared < lengths[:, None], axis=1)
    return out


def repeated_starts(rows: np.ndarray, group: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Which starts (row, start) begin ``LENGTH`` bytes that another row of the group has at the same start.

    All rows have their anchor at ``REACH``; only starts that are ``inside`` a row's text count.  A string reaches from
    its start to the anchor and from there to its end, so two sorts, one to either side, decide about all starts.
    """
    starts = np.arange(REACH + 1)
    ahead = _classes(rows[:, REACH:], group, GRAM + starts)
    behind = _classes(rows[:, :REACH][:, ::-1], group, REACH - starts)
    key = np.where(inside.T, ahead * (len(rows) + 1) + behind, -1 - np.arange(len(rows)))
    order = np.argsort(key, axis=1)
    ordered = np.take_along_axis(key, order, 1)
    same = np.zeros((REACH + 1, len(rows) + 1), bool)
    same[:, 1:-1] = ordered[:, 1:] == ordered[:, :-1]
    found = np.empty(key.shape, bool)
    np.put_along_axis(found, order, same[:, 1:] | same[:, :-1], 1)
    return found.T


def _open_ends(table: pa.Table, groups: np.ndarray) -> list[tuple[int, int, int]]:
    """(text_key, start, end) of what repeats around occurrences whose surroundings differ."""
    text, place = table["text_key"].to_numpy(), table["place"].to_numpy()
    order = np.lexsort((place, text, groups))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(groups[order]) != 0) | (np.diff(place[order]) != 0) | (text[order][1:] != text[order][:-1])
    order = order[fresh]
    text, place, groups = text[order], place[order], groups[order]
    left = np.minimum(place, REACH)
    around = table["around"].take(pa.array(order))
    size = REACH - left + pc.binary_length(around).to_numpy()
    rows, column = np.zeros((len(order), REACH + LENGTH), np.uint8), np.arange(REACH + LENGTH)
    rows[(column >= (REACH - left)[:, None]) & (column < size[:, None])] = np.frombuffer(b"".join(around.to_pylist()), np.uint8)
    starts = np.arange(REACH + 1)
    inside = (starts >= (REACH - left)[:, None]) & (starts + LENGTH <= size[:, None])
    row, start = np.nonzero(repeated_starts(rows, groups, inside))
    if not len(row):
        return []
    begins = np.concatenate(([True], (np.diff(row) != 0) | (np.diff(start) != 1)))
    lasts = np.append(begins[1:], True)
    first, last, owner = start[begins], start[lasts], row[begins]
    at = place[owner] - REACH
    return list(zip(text[owner].tolist(), (at + first).tolist(), (at + last + LENGTH).tolist()))


def _occurrences(docs: DataFrame) -> DataFrame:
    """Anchors that occur more than once: ``full`` if equal surroundings exist elsewhere, ``open`` if others differ.

    One occurrence stands for all with equal surroundings, so ``members`` counts the different surroundings of an anchor.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, starts in byte_blocks(batch["text"]):
                text, place, gram, around = anchors(data, starts)
                yield pa.record_batch([
                    pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), batch["text_key"].take(pa.array(first + text)), pa.array(place),
                ], ["anchor", "surroundings", "text_key", "place"])

    found = docs.select("text_key", "text").mapInArrow(find, "anchor long, surroundings long, text_key long, place long")
    found = found.withColumn("id", F.xxhash64("text_key", "place")).repartition("anchor")  # Serves both windows.
    same, every = Window.partitionBy("anchor", "surroundings"), Window.partitionBy("anchor")
    found = found.withColumns({"first": F.min("id").over(same), "last": F.max("id").over(same)})
    found = found.withColumns({"low": F.min("surroundings").over(every), "high": F.max("surroundings").over(every), "members": F.count_if(F.col("id") == F.col("first")).over(every)})
    full, mixed = F.col("first") != F.col("last"), F.col("low") != F.col("high")
    return found.select("anchor", "text_key", "place", "members", full.alias("full"), (mixed & (F.col("id") == F.col("first"))).alias("open")).where("full OR open")


def _surroundings(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """The bytes around every open occurrence."""
    wanted = occurrences.where("open").groupBy("text_key").agg(F.collect_set(F.struct("place", "anchor", "members")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [])
            for key, text, places in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist()):
                for p in places:
                    row = p["anchor"], p["members"], key, p["place"], text[max(p["place"] - REACH, 0) : p["place"] + LENGTH]
                    for column, value in zip(out, row):
                        column.append(value)
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in out[:4]), pa.array(out[4], pa.binary())], ["anchor", "members", "text_key", "place", "around"])

    schema = "anchor long, members long, text_key long, place long, around binary"
    return docs.join(wanted, "text_key").mapInArrow(cut, schema)


def _open_spans(surroundings: DataFrame) -> DataFrame:
    """text_key, start and end of the repeats that sorting finds."""
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = surroundings.withColumn("parts", parts).withColumn("block", F.pmod(F.xxhash64("text_key", "place"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    group = ["anchor", "low", "high"]
    placed = placed.select("anchor", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_key", "place", "around")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(table: pa.Table, groups: np.ndarray) -> pa.RecordBatch:
            found = _open_ends(table, groups) if len(table) else []
            return pa.record_batch([pa.array([r[i] for r in found], pa.int64()) for i in range(3)], ["text_key", "start", "end"])

        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            groups = _numbered(table, group)
            edges = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups))
            at = 0
            while at < edges[-2]:
                nxt = int(edges[max(np.searchsorted(edges, at + CHUNK, "right") - 1, np.searchsorted(edges, at, "right"))])
                nxt = min(nxt, int(edges[-2]))
                yield answer(table.slice(at, nxt - at), groups[at:nxt] - groups[at])
                at = nxt
            rest = table.slice(at)
        if rest is not None:
            yield answer(rest, _numbered(rest, group))

    return placed.repartition(*group).sortWithinPartitions(*group).mapInArrow(sort, "text_key long, start long, end long")


def _numbered(table: pa.Table, columns: list[str]) -> np.ndarray:
    key = np.stack([table[c].to_numpy().astype(np.int64) for c in columns])
    return np.concatenate(([0], np.cumsum((key[:, 1:] != key[:, :-1]).any(0)))) if len(table) else np.zeros(0, np.int64)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, kept (remaining bytes), n_bytes, n_removed and spans (start, end of each removed run) of every document.

    Texts are UTF-8 bytes, a NULL text is empty, and matches never cross documents.  Every copy of a text that
    occurs twice is removed whole, if it has ``LENGTH`` bytes at least: repeats are judged on the input.
    """
    keyed = docs.select(F.xxhash64(text).alias("text_key"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    occurrences = materialise(_occurrences(keyed), "repeated-anchors")
    known = occurrences.where("full").select("text_key", (F.col("place") - REACH).alias("start"), (F.col("place") + LENGTH).alias("end"))
    copies = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    spans = known.unionByName(copies.select("text_key", F.lit(0).cast("long").alias("start"), F.lit(EVERYTHING).alias("end")))
    spans = spans.unionByName(_open_spans(_surroundings(keyed, occurrences)))
    spans = spans.groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    joined = keyed.join(spans, "text_key", "left").select(F.struct("doc_id").alias("row"), "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, runs = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                merged: list[list[int]] = []
                for span in spans or () if len(text) >= LENGTH else ():
                    start, end = max(span["start"], 0), min(span["end"], len(text))
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(e for run in merged for e in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                runs.append([{"start": a, "end": b} for a, b in merged])
            size = pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64())
            removed = pa.array([sum(r["end"] - r["start"] for r in run) for run in runs], pa.int64())
            yield pa.record_batch([batch["row"], size, removed, pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "spans", "kept"])

    schema = f"row {joined.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, spans array<struct<start:bigint,end:bigint>>, kept binary"
    return joined.mapInArrow(cut, schema).select("row.doc_id", "n_bytes", "n_removed", "spans", "kept")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document of the corpus without its long repeated passages."""
    found = remove_repeats(read_corpus(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
