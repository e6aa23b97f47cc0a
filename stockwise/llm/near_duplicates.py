"""N-gram Jaccard join: all documents whose sets of five-word shingles are similar, by an LSH forest.

Every distinct shingle set gets ``TREES`` MinHash signatures, each a path in a prefix trie.  Two sets meet in a
tree if they share a prefix of it.  All trees are cut at one depth, computed beforehand: the longest prefix at which
a pair at the similarity threshold still meets in some tree with the target probability.  Whoever meets is compared
exactly, by the sizes of intersection and union.

Copies (equal shingle sets) are one member with a count.  A trie node with many members is cut into blocks,
and pairs of blocks are compared in tasks of their own; a pair is compared only in the first tree where it
meets.  What leaves a task is a count and one link per member, never the pairs, so a group of thousands of near
copies costs rows in proportion to its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import packed, read_corpus, unpacked
from stockwise.llm.minhash import prefix_length, trie_nodes
from stockwise.llm.texts import Texts, blocks, mix
from stockwise.operators.components import link_components
from stockwise.session import materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
TARGET_RECALL = 0.999
# Members of a trie node that are compared with each other in one piece.
BLOCK = 256
PAIR_OF_BLOCKS = ["node", "low", "high"]
# So many sets are compared pair by pair; more are compared by a matrix product.
FEW = 8


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    texts.find_words()
    grams, first = texts.shingles(size), texts.first_word
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        else:
            out.append(mix(np.array([np.sum(texts.word_hash[a:b] * np.arange(1, b - a + 1, dtype=np.uint64))], np.uint64)) if b > a else grams[:0])
    return out


def _paths(texts: Texts, length: int) -> np.ndarray:
    """Trie nodes of each text's shingles; ``texts`` must have its words found."""
    first, grams = texts.first_word, texts.shingles(SHINGLE_WORDS)
    nodes = trie_nodes(grams, np.minimum(first[:-1], len(grams)), np.minimum(first[1:] - SHINGLE_WORDS + 1, len(grams)), TREES, length)
    for i in np.flatnonzero(np.diff(first) < SHINGLE_WORDS):
        nodes[i] = mix(texts.word_hash[first[i] : first[i + 1]].sum(dtype=np.uint64) + np.arange(TREES, dtype=np.uint64))
    return nodes


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """``row_key`` and doc_id of every document with words, with its ``set_key`` and its trie nodes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in blocks(batch["text"]):
                sets = shingle_sets(texts)
                keys = [int(mix(np.array([mix(s).sum(dtype=np.uint64)]))[0]) if len(s) else None for s in sets]
                nodes = pa.FixedSizeListArray.from_arrays(pa.array(_paths(texts, length).view(np.int64).ravel()), TREES)
                yield pa.record_batch([
                    batch["row_key"][first:last], batch["doc_id"][first:last],
                    pa.array([None if k is None else k - (1 << 64) * (k >> 63) for k in keys], pa.int64()), nodes.cast(pa.list_(pa.int64())),
                ], ["row_key", "doc_id", "set_key", "nodes"])

    return docs.mapInArrow(sign, "row_key long, doc_id long, set_key long, nodes array<long>")


def trie_meetings(sets: DataFrame) -> DataFrame:
    """set_key and node of all members of the trie nodes to compare: those with company, equal member lists once."""
    visits = sets.select("set_key", F.posexplode("nodes").alias("tree", "node"))
    company = visits.groupBy("node").agg(
        F.count(F.lit(1)).alias("members"), F.min("tree").alias("tree"),
        F.bit_xor(F.xxhash64("set_key")).alias("who"), F.bit_xor(F.xxhash64("set_key", F.lit(1))).alias("whom"),
    ).where("members > 1")
    first = company.groupBy("members", "who", "whom").agg(F.min_by("node", "tree").alias("node"), F.min("tree").alias("tree"))
    return visits.select("set_key", "node").join(first.select("node", "tree", "members"), "node")


def _shingles(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Set_key, copies, trie paths and shingles (64-bit values as bytes) of the documents whose row_key is wanted."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in blocks(batch["text"]):
                sets = shingle_sets(texts)
                yield pa.record_batch([
                    batch["set_key"][first:last], batch["copies"][first:last], pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([p.tobytes() for p in _paths(texts, length)], pa.binary()),
                ], ["set_key", "copies", "shingles", "paths"])

    found = docs.select("row_key", "text").join(wanted, "row_key").select("set_key", "copies", "text")
    return found.mapInArrow(extract, "set_key long, copies long, shingles binary, paths binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets of distinct elements shares; the diagonal is meaningless."""
    if len(sets) <= FEW:
        out = np.zeros((len(sets), len(sets)), np.float32)
        for i, j in combinations(range(len(sets)), 2):
            both = np.concatenate((sets[i], sets[j]))
            both.sort()
            out[i, j] = out[j, i] = np.count_nonzero(both[1:] == both[:-1])
        return out
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(column, minlength=len(value)) > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], place[column[kept]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    step = max((1 << 22) // len(sets), 1)
    for start in range(0, int(shared.sum()), step):
        part = (column >= start) & (column < start + step)
        held = np.zeros((len(sets), min(step, int(shared.sum()) - start)), np.float32)
        held[owner[part], column[part] - start] = 1
        out += held @ held.T
    return out


def stored_sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint64) for b in rows["shingles"].to_pylist()]


def _compare(rows: dict[str, np.ndarray], sets: list[np.ndarray], paths: list[bytes], similarity: float) -> np.ndarray:
    """set_key, similar documents besides its copies, and smallest linked set_key here, within one pair of blocks."""
    keys, size, common = rows["set_key"], np.array([len(s) for s in sets]), overlaps(sets)
    similar = common >= similarity * (size[:, None] + size[None] - common) - 1e-6
    np.fill_diagonal(similar, False)
    if rows["low"][0] != rows["high"][0]:
        similar &= rows["block"][:, None] != rows["block"][None]
    if rows["tree"][0]:
        nodes = np.stack([np.frombuffer(b, np.int64) for b in paths])
        for earlier in nodes[:, : rows["tree"][0]].T:
            similar &= earlier[:, None] != earlier[None]
    linked = similar.any(1)
    least, before = keys, None
    while linked.any() and (before is None or (least != before).any()):
        before, least = least, np.minimum(least, np.where(similar, least[None], np.iinfo(np.int64).max).min(1))
    return np.stack([keys, similar @ rows["copies"], least])[:, linked]


def _compare_all(table: pa.Table, similarity: float, sets_of: Callable[[pa.Table], list[np.ndarray]]) -> Iterator[np.ndarray]:
    """What ``_compare`` finds in each pair of blocks of the table, whose rows stand together.

    Most pairs of blocks have two or three members, so the shingles of many are made at once.
    """
    key = np.stack([table[c].to_numpy().astype(np.int64) for c in PAIR_OF_BLOCKS])
    group = np.cumsum(np.append(0, (key[:, 1:] != key[:, :-1]).any(0)))[: len(table)]
    keys = table["set_key"].to_numpy()
    order = np.lexsort((keys, group))
    order = order[np.append(True, (np.diff(group[order]) != 0) | (keys[order][1:] != keys[order][:-1]))[: len(order)]]
    order = order[np.bincount(group[order])[group[order]] > 1]
    ends = np.append(np.flatnonzero(np.diff(group[order])) + 1, len(order))
    start = 0
    while start < len(order):
        here = ends[(ends > start) & (ends <= max(start + 2 * BLOCK, ends[np.searchsorted(ends, start, "right")]))]
        rows = table.take(pa.array(order[start : here[-1]]))
        sets, paths = sets_of(rows), rows["paths"].to_pylist()
        columns = {c: rows[c].to_numpy() for c in ("set_key", "low", "high", "block", "tree", "copies")}
        a = 0
        for b in (here - start).tolist():
            yield _compare({c: x[a:b] for c, x in columns.items()}, sets[a:b], paths[a:b], similarity)
            a = b
        start = here[-1]


def similar_sets(members: DataFrame, similarity: float, sets_of: Callable[[pa.Table], list[np.ndarray]] = stored_sets) -> DataFrame:
    """set_key, links and least (a set it is linked to) for every pair of blocks in which a member has links.

    ``sets_of`` gives the sorted distinct shingles of each row.
    """
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = members.withColumn("parts", parts).withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("parts", "other", "members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(table: pa.Table) -> pa.RecordBatch:
            found = np.concatenate([np.zeros((3, 0), np.int64), *_compare_all(table, similarity, sets_of)], 1)
            return pa.record_batch([pa.array(x) for x in found], ["set_key", "links", "least"])

        open_group: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if open_group is not None:
                table = pa.concat_tables([open_group, table])
            if not len(table):
                continue
            # The last pair of blocks may go on in the next batch.
            key = np.stack([table[c].to_numpy().astype(np.int64) for c in PAIR_OF_BLOCKS])
            cut = int(np.argmax((key == key[:, -1:]).all(0)))
            if cut:
                yield answer(table.slice(0, cut))
            open_group = table.slice(cut)
        if open_group is not None:
            yield answer(open_group)

    dealt = placed.repartition(*PAIR_OF_BLOCKS).sortWithinPartitions(*PAIR_OF_BLOCKS)
    return dealt.mapInArrow(compare, "set_key long, links long, least long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """row_key, doc_id, class_id, n_links and keeper (row_key of the one to keep) of every document.

    Documents are linked if the Jaccard similarity of their shingle sets reaches ``similarity``; a class is
    all that links reach, named by its smallest doc_id.  n_links counts the documents linked directly,
    copies included.  Texts without words are not compared and stand alone, with a NULL class_id and keeper.
    """
    keyed = docs.select(F.xxhash64(doc_id, text).alias("row_key"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    length = prefix_length(similarity, TREES, TARGET_RECALL)
    rows = materialise(_signatures(keyed, length), "signatures")
    worded = rows.where("set_key IS NOT NULL")
    sets = worded.groupBy("set_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"), F.min("doc_id").alias("doc_id"), F.any_value("nodes").alias("nodes")
    )
    sets = materialise(sets, "shingle-sets")
    meetings = materialise(trie_meetings(sets), "meetings")
    wanted = meetings.select("set_key").distinct().join(sets, "set_key").select("row_key", "set_key", "copies")
    shingles = _shingles(keyed, wanted, length)
    found = materialise(similar_sets(meetings.join(shingles, "set_key"), similarity), "links")
    classes = link_components(found, "set_key", "least").select(F.col("node").alias("set_key"), F.col("component"))
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    known = (
        sets.select("set_key", "copies", "doc_id", "row_key").join(classes, "set_key", "left").join(links, "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    named = known.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.min("row_key").alias("keeper"))
    known = known.join(named, "component").select("set_key", "class_id", "keeper", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("row_key", "doc_id", "set_key").join(materialise(known, "classes"), "set_key", "left").select(
        "row_key", "doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "keeper"
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every class of near duplicates; rows equal in id and text count as one."""
    found = near_duplicates(docs, similarity, doc_id, text)
    repeated = materialise(found.where("row_key != keeper").select(F.col("row_key").alias("key")).distinct(), "near-duplicates")
    rows = packed(docs, key=F.xxhash64(doc_id, text))
    return unpacked(rows.join(repeated, "key", "left_anti").dropDuplicates(["key"]))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document of the corpus."""
    return near_duplicates(read_corpus(spark, tables_dir)).select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")
