"""Packing: documents as token sequences of power-of-two lengths, so that nothing is padded and nothing is mixed.

Every document is cut into pieces whose lengths are powers of two: as many of the longest length as fit, then
the binary digits of what is left.  Each piece is a sequence of its own, so no sequence crosses documents.
Sequences of equal length form a bucket and are numbered in a row, longest first; a training batch is a run of
numbers within one bucket.

Numbering needs no sort: each task numbers its own sequences per length, and a small table of counts per task and
length gives the number at which it starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import read_corpus
from stockwise.llm.vocabulary import byte_level, vocabulary_path
from stockwise.operators.ordered import running_total_within
from stockwise.session import materialise

LONGEST = 2048
END_OF_DOCUMENT = 1
# Token ids held by a task before it hands them on.
BATCH_TOKENS = 1 << 20


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``tokens``, largest first; none is over ``longest``, itself a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, vocabulary: str, longest: int = LONGEST, end: int = END_OF_DOCUMENT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per sequence: ``doc_id``, start and length of its piece, ids, doc_tokens, sequence_id (from 0).

    A document is its token ids and then ``end``; NULL and empty texts are ``end`` alone.  ``ids`` holds unsigned
    32-bit numbers, little-endian.  Rows with equal ids are documents of their own.  ``vocabulary`` is the path of
    a byte-level ``tokenizers`` file that every executor can read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    id_type = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = byte_level(vocabulary).encode, TaskContext.get().partitionId()
        numbered: dict[int, int] = {}
        rows: list[tuple] = []
        owners: list[pa.Array] = []

        def packed() -> pa.RecordBatch:
            start, length, ids, tokens, number = zip(*rows)
            longs = {"start": start, "length": length, "doc_tokens": tokens, "number": number, "task": [task] * len(rows)}
            arrays = [pa.concat_arrays(owners), pa.array(ids, pa.binary()), *(pa.array(v, pa.int64()) for v in longs.values())]
            return pa.record_batch(arrays, ["id", "ids", *longs])

        held = 0
        for batch in batches:
            for i, value in enumerate(batch["text"]):
                ids = np.array([*encode(value.as_py() or "", special=True), end], "<u4")
                lengths, start = piece_lengths(len(ids), longest), 0
                for length in lengths:
                    number = numbered[length] = numbered.get(length, -1) + 1
                    rows.append((start, length, ids[start : start + length].tobytes(), len(ids), number))
                    start += length
                owners.append(batch["id"].take(pa.array([i] * len(lengths))))
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield packed()
                    rows, owners, held = [], [], 0
        if rows:
            yield packed()

    named = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    pieces = named.mapInArrow(cut, f"id {id_type}, ids binary, start long, length long, doc_tokens long, number long, task long")
    pieces = materialise(pieces, "sequences")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("count"))
    places = running_total_within(counts, keys=[], order=[F.desc("length"), F.asc("task")], value=F.col("count"), out="until")
    places = materialise(places.select("length", "task", (F.col("until") - F.col("count")).alias("before")), "sequence-places")
    return pieces.join(places, ["length", "task"]).select(
        F.col("id").alias(doc_id), "start", "length", "ids", "doc_tokens", (F.col("before") + F.col("number")).alias("sequence_id")
    )


def pack_documents_job(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every part of every document of the corpus lies, with a checksum of its token ids."""
    found = pack_documents(read_corpus(spark, tables_dir), vocabulary or vocabulary_path("byte_bpe_50k.json"))
    return found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )
