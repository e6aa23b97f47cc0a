"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task, so a key holding a third of the data becomes a single straggler.
These operators instead range-partition on (key, order): Spark's range
partitioner samples the sort keys and cuts a hot key into several partitions.
Each partition computes its local result for every (partition, key) slice; a
small table of per-slice totals - at most one row per key plus one per
partition boundary - gives each slice the offset contributed by the earlier
slices of its key.

The slices are materialised once with a reliable ``checkpoint()`` in the
cluster's checkpoint folder: range bounds are drawn from a seeded sample, so a
second exchange (or a rerun after a lost executor) could cut differently; the
checkpoint fixes every row's slice id for both consumers and cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.session import ensure_checkpoint_dir

_PART = "_slice"


def _sorted_slices(df: DataFrame, keys, order, num_partitions=None) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ensure_checkpoint_dir(spark)
    sliced = df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(_PART, F.spark_partition_id())
    return sliced.checkpoint(eager=True)


def _join_on(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
    out = left.join(right, cond, "left")
    for c in cols:
        out = out.drop(right[c])
    return out


def _slice_offsets(sliced: DataFrame, keys, value: Column, name: str) -> DataFrame:
    totals = sliced.groupBy(_PART, *keys).agg(F.sum(value).alias("_slice_total"))
    w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_PART, *keys, F.coalesce(F.sum("_slice_total").over(w), F.lit(0)).alias(name))


def ranked_within(df: DataFrame, keys, order, order_names=None, out: str = "rank", num_partitions=None) -> DataFrame:
    """1-based position of each row within its key under ``order`` (which must be a total order)."""
    sliced = _sorted_slices(df, keys, order, num_partitions)
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(_PART, *keys).orderBy(*order)))
    offsets = _slice_offsets(sliced, keys, F.lit(1), "_offset")
    joined = _join_on(local, offsets, [_PART, *keys])
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop("_local", "_offset", _PART)


def running_total_within(
    df: DataFrame, keys, order, value: Column, out: str = "running_total", num_partitions=None
) -> DataFrame:
    """Σ ``value`` over the key's rows up to and including this one.

    Rows equal in every ``order`` value are one step: each gets the total after
    all of them (a RANGE frame), and range partitioning keeps such peers in one
    partition.
    """
    sliced = _sorted_slices(df, keys, order, num_partitions).withColumn("_v", value)
    local_w = Window.partitionBy(_PART, *keys).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_local", F.sum("_v").over(local_w))
    offsets = _slice_offsets(sliced, keys, F.col("_v"), "_offset")
    joined = _join_on(local, offsets, [_PART, *keys])
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_v", _PART)


def slice_rows(df: DataFrame, keys, order, num_partitions=None) -> DataFrame:
    """Rows range-partitioned on (keys, order) with their slice id, materialised by a reliable checkpoint.

    The slice ids stay valid while rows are only filtered or gain columns, so
    iterative jobs slice once and run ``totals_on_slices`` each round.
    """
    return _sorted_slices(df, keys, order, num_partitions)


def totals_on_slices(sliced: DataFrame, keys, order, values: dict) -> DataFrame:
    """Running totals (``{out: value column}``, RANGE frame) over rows produced by ``slice_rows``."""
    names = list(values)
    for i, n in enumerate(names):
        sliced = sliced.withColumn(f"_v{i}", values[n])
    local_w = Window.partitionBy(_PART, *keys).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced
    for i, _ in enumerate(names):
        local = local.withColumn(f"_l{i}", F.sum(f"_v{i}").over(local_w))
    totals = sliced.groupBy(_PART, *keys).agg(*[F.sum(f"_v{i}").alias(f"_t{i}") for i, _ in enumerate(names)])
    carry_w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART, *keys, *[F.coalesce(F.sum(f"_t{i}").over(carry_w), F.lit(0)).alias(f"_o{i}") for i, _ in enumerate(names)]
    )
    joined = _join_on(local, offsets, [_PART, *keys])
    for i, n in enumerate(names):
        joined = joined.withColumn(n, F.col(f"_l{i}") + F.col(f"_o{i}"))
    return joined.drop(*[f"_{p}{i}" for i, _ in enumerate(names) for p in ("v", "l", "o")])


def running_totals_within(df: DataFrame, keys, order, values: dict, num_partitions=None) -> DataFrame:
    """Several running totals (``{out: value column}``) from one ordered scan; RANGE frame as above."""
    return totals_on_slices(slice_rows(df, keys, order, num_partitions), keys, order, values).drop(_PART)


def previous_within(
    df: DataFrame, keys, order, value: str, out: str = "previous", num_partitions=None
) -> DataFrame:
    """``value`` of the row just before this one within its key (NULL for the first row).

    Inside a slice this is ``lag``; the first row of a slice takes the last value
    of the nearest earlier slice of the same key.
    """
    sliced = _sorted_slices(df, keys, order, num_partitions)
    w = Window.partitionBy(_PART, *keys).orderBy(*order)
    local = sliced.withColumn("_lag", F.lag(value).over(w)).withColumn("_pos", F.row_number().over(w))
    last_w = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lasts = (
        sliced.withColumn("_last", F.last(value).over(last_w))
        .groupBy(_PART, *keys)
        .agg(F.first("_last").alias("_last"))
    )
    carry_w = Window.partitionBy(*keys).orderBy(_PART)
    carry = lasts.select(_PART, *keys, F.lag("_last").over(carry_w).alias("_carry"))
    joined = _join_on(local, carry, [_PART, *keys])
    return joined.withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_lag", "_pos", "_carry", _PART
    )
