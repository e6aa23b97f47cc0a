"""Exact-size random samples per stratum without collecting a stratum into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.ordered import ranked_within


def exact_sample_per_stratum(df: DataFrame, strata, id_col: str, fraction: float, seed: int) -> DataFrame:
    """k = max(1, ceil(fraction·n)) rows of each stratum of n rows, uniformly at random.

    Every row gets a pseudo-random key from a seeded 64-bit hash of its id (the
    same seed and input give the same sample on any partitioning); the k rows
    with the smallest keys are taken, which makes every k-subset equally likely.
    Ranks come from the skew-safe ordered scan, so a stratum holding most rows
    is still spread over many tasks.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    keyed = df.withColumn("_u", F.xxhash64(F.col(id_col), F.lit(int(seed))))
    sizes = keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_size"))
    ranked = ranked_within(keyed, keys=list(strata), order=[F.asc("_u"), F.asc(id_col)], out="_rank")
    k = F.greatest(F.lit(1), F.ceil(F.col("stratum_size") * F.lit(float(fraction))))
    return ranked.join(sizes, list(strata)).where(F.col("_rank") <= k).drop("_u", "_rank")
