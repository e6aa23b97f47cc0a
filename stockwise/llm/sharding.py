"""Balanced shards by histogram sort: probe the key space, count exact bytes, exchange once.

Documents are ordered by a 128-bit key: the hash of the text, then the hash of the id.  Equal texts
are therefore neighbours.  The boundaries between shards are found by counting, not by sampling: the first
round sums the bytes of 4,096 equal slices of the key space; each later round looks only into the slice
that holds a wanted boundary and cuts it into 4,096 again.  A round moves at most 4,096 sums per boundary.
The search ends when every boundary is within the tolerance, so it cuts between groups of equal texts
unless one group is too large for balanced shards; such a group is divided by id.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import packed, read_corpus, unpacked
from stockwise.operators.ordered import ranked_within
from stockwise.session import materialise

# Hex digits of the key that each round looks at: 16 of the text hash, then 16 of the id hash.
PREFIXES = (3, 6, 9, 12, 16, 19, 22, 25, 28, 32)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus the 8 bytes that a record's frame takes; a missing text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def sort_key(doc_id: Column, text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    digits = [F.lpad(F.hex(h), 16, "0") for h in (F.xxhash64(text), F.xxhash64(doc_id))]
    return F.concat(*digits)


def shard_boundaries(keys: DataFrame, shards: int, tolerance: float = 0.005) -> list[str]:
    """The smallest key of shards 1, 2, ... of a table with ``key`` and ``size``.

    Each boundary is as close to an equal share of the bytes as ``tolerance`` (a part of one share) asks,
    or at the nearest row if rows are larger than that.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = [total * i / shards for i in range(1, shards)]
    best: dict[int, tuple[float, str]] = {}
    searched = {"": (0, range(len(wanted)))}  # key prefix -> bytes below it, boundaries that fall into it
    known = 0
    for length in PREFIXES:
        rows = keys.where(F.substring("key", 1, known).isin(list(searched)))
        sums = rows.groupBy(F.substring("key", 1, length).alias("prefix")).agg(F.sum("size").alias("bytes"))
        slices: dict[str, list] = {}
        for prefix, size in sorted(sums.collect()):
            slices.setdefault(prefix[:known], []).append((prefix, size))
        deeper: dict[str, tuple[int, list[int]]] = {}
        for parent, parts in slices.items():
            below, boundaries = searched[parent]
            starts = [*accumulate((size for _, size in parts), initial=below)][:-1]
            for i in boundaries:
                at = bisect_right(starts, wanted[i]) - 1
                near = [(abs(starts[j] - wanted[i]), parts[j][0]) for j in (at, at + 1) if j < len(parts)]
                best[i] = min([best[i], *near] if i in best else near)
                if best[i][0] > tolerance * total / shards:
                    deeper.setdefault(parts[at][0], (starts[at], []))[1].append(i)
        searched, known = deeper, length
        if not searched:
            break
    return sorted(key for _, key in best.values())


def _shard_of(key: Column, bounds: list[str], first: int = 0) -> Column:
    """How many boundaries are at or below the key, as a balanced tree of comparisons."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(key < bounds[mid], _shard_of(key, bounds[:mid], first)).otherwise(
        _shard_of(key, bounds[mid + 1 :], first + mid + 1)
    )


def shard_documents(
    docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.005
) -> DataFrame:
    """``docs`` with the column ``shard`` (0 to ``shards`` - 1), dealt out by one exchange.

    Shards hold nearly equal bytes.  Rows equal in id and text cannot be told apart and stay together; a
    NULL text counts as an empty one; NULL ids are allowed.  An existing ``shard`` column is replaced.
    Within a shard, rows are spread over several partitions, so no shard is a single task.
    """
    key = sort_key(F.col(doc_id), F.col(text))
    keys = materialise(docs.select(key.alias("key"), text_bytes(F.col(text)).alias("size")), "shard-keys")
    bounds = shard_boundaries(keys, shards, tolerance)
    placed = packed(docs, key=key).withColumn("shard", _shard_of(F.col("key"), bounds))
    return unpacked(placed.repartition("shard", F.substring("key", 17, 2)), shard=F.col("shard"))


def shard_slots(docs: DataFrame, shards: int, tolerance: float = 0.005) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (place in the shard, from 0 without gaps) of every document."""
    text = F.coalesce("text", F.lit(""))
    keys = materialise(
        docs.select(
            "doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"),
            sort_key(F.col("doc_id"), F.col("text")).alias("key"),
        ),
        "shard-keys",
    )
    placed = keys.withColumn("shard", _shard_of(F.col("key"), shard_boundaries(keys, shards, tolerance)))
    ranked = ranked_within(placed, ["shard"], [F.col("key")], out="slot")
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def shard_documents_job(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Place and size of every document in ``shards`` shards of nearly equal bytes."""
    placed = shard_slots(read_corpus(spark, tables_dir), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
