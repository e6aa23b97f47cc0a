"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson draw says whose mean is the repetition rate of its source:
target weight x wanted rows / rows the source has.  The draw inverts the Poisson distribution at a number
hashed from the seed, the id and the text, so it needs no coordination and comes out alike on every rerun.
The copies are then dealt out over all partitions in an order of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.frames import packed, read_corpus, unpacked, unsigned_fraction
from stockwise.session import materialise

# Largest mean inverted in one draw; exp(-mean) must stay a normal double.  Larger means are sums of draws.
LARGEST_MEAN = 64.0


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: the row count raised to ``exponent``, which lifts small sources."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source", rows: int | None = None) -> DataFrame:
    """``source`` and ``rate``, the mean number of copies per document, for ``rows`` documents in all."""
    counts = docs.groupBy(F.col(source).alias("s")).agg(F.count(F.lit(1)).alias("n"))
    found = counts.join(weights, F.col("s").eqNullSafe(F.col("source"))).select("source", "weight", "n")
    found = materialise(found, "source-weights")
    total = found.agg(F.sum("weight").alias("w"), F.sum("n").alias("n")).first()
    wanted = float(rows if rows is not None else total.n or 0)
    return found.select("source", (F.col("weight") / (total.w or 1.0) * wanted / F.col("n")).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(count <= k) of a Poisson distribution for k = 0, 1, ... until nothing measurable is left."""
    step = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("c"))
    return F.aggregate(
        F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")),
        step,
        lambda a, k: F.struct(
            (a["p"] * mean / k).alias("p"), F.concat(a["c"], F.array(F.element_at(a["c"], -1) + a["p"] * mean / k)).alias("c")
        ),
        lambda a: a["c"],
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, rows: int | None = None, seed: int = 0,
    doc_id: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """``docs`` repeated to the target ``weights`` (source, weight) and shuffled, with ``copy`` counting from 1.

    ``rows`` is the expected number of rows (default: as many as the weighted sources have).  Documents of
    a source without a weight are left out; a NULL source is a source of its own.  Rows equal in id and
    text are repeated alike.  An existing ``copy`` column is replaced.
    """
    rates = repetition_rates(docs, weights, source, rows)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = rates.select(F.col("source").alias("s"), parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("chances"))
    rates = materialise(rates, "source-rates")
    drawn = packed(docs, source=F.col(source), draw=F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)))
    drawn = drawn.join(rates, F.col("source").eqNullSafe(F.col("s")))
    one_draw = lambda part: F.size(
        F.filter("chances", lambda c: c <= unsigned_fraction(F.xxhash64(F.col("draw"), part)))
    )
    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + one_draw(part))
    copies = drawn.select("row", "draw", count.alias("count")).where("count > 0")
    copies = copies.select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    place = F.xxhash64("draw", "copy", F.lit("place"))
    mixed = copies.withColumn("place", place).repartition("place").sortWithinPartitions(F.xxhash64("place"))
    return unpacked(mixed, copy=F.col("copy"))


def mix_sources_job(spark: SparkSession, tables_dir: str, exponent: float = 0.5) -> DataFrame:
    """The whole corpus, mixed so that a source weighs as much as the ``exponent`` power of its size."""
    docs = read_corpus(spark, tables_dir)
    return mix_sources(docs, tempered_weights(docs, exponent=exponent))
