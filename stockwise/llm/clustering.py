"""Centroid clustering: exact k-means on integer vectors, where bounds and sorted neighbours rule out most distances.

Every vector keeps its nearest and its second-nearest centroid, an upper bound on the distance to the first and a
lower bound on the distance to all others.  When the bounds no longer separate them, the search starts from the
closer of the two and walks that centroid's neighbours by distance.  By the triangle inequality it may stop at the
first neighbour outside a ball that shrinks whenever a closer centroid turns up.  Distances of those inside the
ball are compared as integers, so ties are exact and the smaller number wins.

A round is one pass over the vectors.  It writes them with their bounds, so a lost executor costs part of a round.
Each task also writes one row of exact sums per cluster; only the totals, one row per cluster, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import read_corpus
from stockwise.session import materialise

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
SEED = 2
# Scaled components from this on are left out: their squared distances would not fit 64 bits.
TOO_LARGE = 1 << 26
# Covers the rounding of bounds kept as 32-bit numbers.
SLACK = 1e-6
BLOCK = 1 << 13

STATE = "id {id}, point binary, near int, next int, upper float, lower float, members long, total array<long>"


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each row to its partner, exact."""
    peak = int(max(np.abs(points).max(initial=0), np.abs(others).max(initial=0)))
    kind = np.int32 if 4 * peak * peak * points.shape[1] < 1 << 31 else np.int64
    gap = points.astype(kind) - others.astype(kind)
    return np.einsum("ij,ij->i", gap, gap).astype(np.int64)


class Centroids:
    """Places of the centroids, and for each of them all others in order of distance."""

    def __init__(self, places: np.ndarray):
        self.places = places
        gaps = np.sqrt(np.stack([squared(places, np.broadcast_to(p, places.shape)) for p in places]))
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, 1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)
        self.half_gap = self.gaps[:, 1] / 2 if len(places) > 1 else np.full(1, np.inf)

    def search(self, points: np.ndarray, near: np.ndarray, other: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the nearest and second-nearest centroids and both bounds of all points up to date, in place."""
        apart = np.maximum(lower, self.half_gap[near])
        rows = np.flatnonzero(upper >= apart * (1 - SLACK))
        first_square = squared(points[rows], self.places[near[rows]])
        upper[rows] = np.sqrt(first_square)
        unsure = upper[rows] >= apart[rows] * (1 - SLACK)
        rows, first_square = rows[unsure], first_square[unsure]
        x, first, second = points[rows], near[rows], other[rows]
        second_square = squared(x, self.places[second])
        swap = (second_square < first_square) | ((second_square == first_square) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        first_square, second_square = np.where(swap, second_square, first_square), np.where(swap, first_square, second_square)
        start, known, from_start = first.copy(), second.copy(), np.sqrt(first_square)
        live = np.arange(len(rows))
        for step in range(1, len(self.places)):
            ball = (from_start[live] + np.sqrt(second_square[live])) * (1 + SLACK)
            live = live[self.gaps[start[live], step] <= ball]
            if not len(live):
                break
            found = self.order[start[live], step]
            fresh = found != known[live]
            at, found = live[fresh], found[fresh]
            square = squared(x[at], self.places[found])
            wins = (square < first_square[at]) | ((square == first_square[at]) & (found < first[at]))
            follows = ~wins & (square < second_square[at])
            won, later = at[wins], at[follows]
            second[won], second_square[won] = first[won], first_square[won]
            first[won], first_square[won] = found[wins], square[wins]
            second[later], second_square[later] = found[follows], square[follows]
        near[rows], other[rows] = first, second
        upper[rows], lower[rows] = np.sqrt(first_square), np.sqrt(second_square)


def _scaled(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that hold a whole vector of finite numbers, and their components times ``scale``, rounded down."""
    column = column.cast(pa.large_list(pa.float64()))
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False))
    values = pc.fill_null(column.take(pa.array(rows)).flatten(), np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(values * scale)
        good = (np.abs(values) < TOO_LARGE).all(1)
    return rows[good], values[good].astype(np.int32)


def _stored(points: np.ndarray) -> pa.Array:
    """Points as bytes, two a component where that is enough."""
    small = np.abs(points).max(initial=0) < 1 << 15
    return pa.array([p.tobytes() for p in points.astype(np.int16 if small else np.int32)], pa.binary())


def _restored(column: pa.Array, dimensions: int) -> np.ndarray:
    raw = column.to_pylist()
    if all(len(r) == 2 * dimensions for r in raw):
        return np.frombuffer(b"".join(raw), np.int16).reshape(-1, dimensions).astype(np.int32)
    return np.array([np.frombuffer(r, np.int16 if len(r) == 2 * dimensions else np.int32) for r in raw], np.int32).reshape(-1, dimensions)


def _loosened(near: np.ndarray, upper: np.ndarray, lower: np.ndarray, before: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds that hold after the centroids moved."""
    moved = np.sqrt(squared(before, now))
    most = int(moved.argmax())
    others = np.where(near == most, np.delete(moved, most).max(initial=0), moved[most])
    return (upper + moved[near]) * (1 + SLACK), np.maximum(lower * (1 - SLACK) - others, 0)


def _assign(rows: DataFrame, places: np.ndarray, before: np.ndarray | None, scale: int, final: bool) -> DataFrame:
    """One round: vectors with their new nearest centroids; ``before`` holds the last round's centroids, if any."""
    id_type = rows.schema["id"].dataType.simpleString()
    dimensions = places.shape[1]

    def start(batch: pa.RecordBatch):
        kept, points = _scaled(batch["vector"], dimensions, scale)
        n = len(kept)
        other = np.full(n, min(1, len(places) - 1))
        return batch["id"].take(pa.array(kept)), points, np.zeros(n, np.int64), other, np.full(n, np.inf), np.zeros(n)

    def resume(batch: pa.RecordBatch):
        near, other, upper, lower = (batch[c].to_numpy().astype(t) for c, t in (("near", np.int64), ("next", np.int64), ("upper", float), ("lower", float)))
        return batch["id"], _restored(batch["point"], dimensions), near, other, *_loosened(near, upper, lower, before, places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(places)
        members, totals = np.zeros(len(places), np.int64), np.zeros(places.shape, np.int64)
        for whole in batches:
            for batch in (whole.slice(a, BLOCK) for a in range(0, len(whole), BLOCK)):
                ids, points, near, other, upper, lower = (start if before is None else resume)(batch)
                centroids.search(points, near, other, upper, lower)
                if final:
                    yield pa.record_batch([ids, pa.array(near, pa.int32()), pa.array(squared(points, places[near]))], ["id", "cluster", "distance"])
                    continue
                members += np.bincount(near, minlength=len(places))
                for c in np.unique(near):
                    totals[c] += points[near == c].sum(0, dtype=np.int64)
                none = [pa.nulls(len(near), pa.int64()), pa.nulls(len(near), pa.list_(pa.int64()))]
                state = [pa.array(near, pa.int32()), pa.array(other, pa.int32()), pa.array(upper, pa.float32()), pa.array(lower, pa.float32())]
                yield pa.record_batch([ids, _stored(points), *state, *none], names)
        held = np.flatnonzero(members)
        if len(held):
            blank = [pa.nulls(len(held), t) for t in (id_arrow, pa.binary())]
            rest = [pa.nulls(len(held), t) for t in (pa.int32(), pa.float32(), pa.float32())]
            yield pa.record_batch([*blank, pa.array(held, pa.int32()), *rest, pa.array(members[held]), pa.array(totals[held].tolist(), pa.list_(pa.int64()))], names)

    names = ["id", "point", "near", "next", "upper", "lower", "members", "total"]
    id_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    return rows.mapInArrow(run, f"id {id_type}, cluster int, distance long" if final else STATE.format(id=id_type))


def first_centroids(rows: DataFrame, clusters: int, dimensions: int, scale: int, seed: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes, in their order."""
    usable = (F.size("vector") == dimensions) & F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE - 1, F.lit(False)))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.where(usable).select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(clusters).collect()
    return np.floor(np.array([r.vector for r in chosen], float).reshape(-1, dimensions) * scale).astype(np.int64)


def _moved(assigned: DataFrame, places: np.ndarray) -> np.ndarray:
    """The rounded-down mean of every cluster; an empty one stays."""
    sums = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(places.shape[1])]
    found = assigned.where("members IS NOT NULL").groupBy("near").agg(F.sum("members").alias("members"), F.array(*sums).alias("total")).collect()
    out = places.copy()
    for r in found:
        out[r.near] = [int(t) // r.members for t in r.total]
    return out


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE,
    seed: int = SEED, key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """(``key``, cluster and squared distance of every vector; cluster, centroid and inertia of every cluster).

    Components are multiplied by ``scale`` and rounded down.  Vectors that are NULL, have another length, or hold
    a NULL, non-finite or far too large component are left out.  Rows with equal ids are vectors of their own.
    With fewer vectors than ``clusters`` there are as many clusters as vectors.  A cluster can be empty; it has a
    centroid and an inertia of 0.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    places, before = first_centroids(rows, clusters, dimensions, scale, seed), None
    if not len(places):
        none = rows.where(F.lit(False)).select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none, spark.createDataFrame([], "cluster int, centroid array<long>, inertia long")
    for _ in range(rounds):
        rows = materialise(_assign(rows, places, before, scale, final=False), "clusters")
        before, places = places, _moved(rows, places)
        rows = rows.where("members IS NULL")
    found = materialise(_assign(rows, places, before, scale, final=True), "clustered")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    held = spark.createDataFrame([(i, p, inertia.get(i, 0)) for i, p in enumerate(places.tolist())], "cluster int, centroid array<long>, inertia long")
    return found.withColumnRenamed("id", key), held


def cluster_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with its cluster's inertia and a digest of the centroid."""
    found, clusters = cluster_vectors(read_corpus(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    every = F.coalesce(clusters.agg(F.sum("inertia")).scalar(), F.lit(0)).cast("long")
    known = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), every.alias("inertia"), digest.alias("centroid_sha256"))
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
