"""All-or-nothing allocation of batch stock to documents in arrival order.

A document is accepted when, for every batch it uses, its own quantity plus
the quantity of every earlier *accepted* document stays within the batch's
stock.  A rejected document frees its stock for later ones, so a plain running
sum is wrong; replaying documents one by one is right but sequential.

This operator reaches the sequential answer with a few set-based rounds.
Each document is Undecided, Accepted or Rejected.  For every (document, batch)
pair of an undecided document, per round:

- ``hi`` = own need + Σ need of earlier Accepted *or* Undecided documents,
- ``lo`` = own need + Σ need of earlier Accepted documents.

Since the accepted set is squeezed between "earlier Accepted" and "earlier
Accepted or Undecided", a document whose every pair has ``hi <= stock`` is
certainly accepted, and one with some pair ``lo > stock`` certainly rejected.
The earliest undecided document always has ``hi == lo``, so every round
decides at least one document and the loop ends; in practice a handful of
rounds decide everything.  The (document, batch) pairs are range-sliced once
along (batch, arrival) and every round computes both running sums over the same
slices, so a batch that most documents compete for is still spread over many
tasks; each round's state is checkpointed to cut the lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.operators.ordered import slice_rows, totals_on_slices
from stockwise.session import ensure_checkpoint_dir

_log = logging.getLogger(__name__)

UNDECIDED, ACCEPTED, REJECTED = "U", "A", "R"


def _order():
    return [F.asc("_t"), F.asc("doc_id")]


def allocate(lines: DataFrame, stock: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Decide documents against stock.

    ``lines``: doc_id, arrival (timestamp, first order key), pos (0-based line
    position), batch_id, product_id, qty (> 0).  ``stock``: batch_id,
    product_id, available (NULL counts as 0).

    Returns one row per document: doc_id, accepted (boolean),
    first_bad_item (0-based position of the first failing line; NULL when
    accepted) and reason ('batch_not_found', 'insufficient_stock' or NULL).
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    s = stock.select("batch_id", "product_id", F.coalesce(F.col("available"), F.lit(0)).alias("available"))
    l = lines.select("doc_id", F.col("arrival").alias("_t"), "pos", "batch_id", "product_id", "qty")
    joined = l.join(s, ["batch_id", "product_id"], "left").withColumn("_missing", F.col("available").isNull())
    joined = joined.checkpoint(eager=True)

    missing = joined.where("_missing").groupBy("doc_id").agg(F.min("pos").alias("missing_pos"))
    docs = joined.select("doc_id", "_t").distinct()
    found = joined.where(~F.col("_missing"))
    # A document naming an unknown batch is rejected outright and takes no stock.
    pairs = (
        found.groupBy("doc_id", "_t", "batch_id", "product_id")
        .agg(F.sum("qty").alias("need"), F.first("available").alias("available"))
        .join(missing.select("doc_id", F.lit(True).alias("_bad")), "doc_id", "left")
        .select(
            "doc_id", "_t", "batch_id", "product_id", "need", "available",
            F.when(F.col("_bad"), F.lit(REJECTED)).otherwise(F.lit(UNDECIDED)).alias("state"),
        )
    )
    # Pairs are sliced once along (batch, arrival); the slices stay valid for every round.
    keys = ["batch_id", "product_id"]
    pairs = slice_rows(pairs, keys, _order())

    rounds = 0
    while True:
        undecided = pairs.where(F.col("state") == UNDECIDED).limit(1).count()
        if undecided == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"allocation did not settle within {max_rounds} rounds")
        rounds += 1
        _log.info("allocation round %d", rounds)
        live = pairs.where(F.col("state") != REJECTED)
        both = totals_on_slices(
            live, keys, _order(),
            {"_hi": F.col("need"), "_acc": F.when(F.col("state") == ACCEPTED, F.col("need")).otherwise(F.lit(0))},
        )
        # _acc includes this pair's own need only when it is already accepted; for undecided pairs add it.
        lo = F.col("_acc") + F.col("need")
        verdict = (
            both.where(F.col("state") == UNDECIDED)
            .groupBy("doc_id")
            .agg(
                F.max(F.when(lo > F.col("available"), 1).otherwise(0)).alias("_reject"),
                F.min(F.when(F.col("_hi") <= F.col("available"), 1).otherwise(0)).alias("_accept"),
            )
            .select(
                "doc_id",
                F.when(F.col("_reject") == 1, F.lit(REJECTED))
                .when(F.col("_accept") == 1, F.lit(ACCEPTED))
                .alias("_new"),
            )
            .where(F.col("_new").isNotNull())
        )
        pairs = (
            pairs.join(verdict, "doc_id", "left")
            .withColumn("state", F.coalesce(F.col("_new"), F.col("state")))
            .drop("_new")
            .checkpoint(eager=True)
        )

    state = pairs.groupBy("doc_id").agg(F.max(F.col("state") == ACCEPTED).alias("accepted"))
    # First failing line of rejected documents: running quantity per batch within the document plus
    # the needs of all earlier accepted documents on that batch.
    before = totals_on_slices(
        pairs, keys, _order(), {"_cum": F.when(F.col("state") == ACCEPTED, F.col("need")).otherwise(F.lit(0))}
    )
    rejected_base = before.where(F.col("state") == REJECTED).select(
        "doc_id", "batch_id", "product_id", F.col("_cum").alias("_earlier")
    )
    rl = found.join(rejected_base, ["doc_id", "batch_id", "product_id"])
    w = Window.partitionBy("doc_id", "batch_id", "product_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    fails = (
        rl.withColumn("_run", F.sum("qty").over(w) + F.col("_earlier"))
        .where(F.col("_run") > F.col("available"))
        .groupBy("doc_id")
        .agg(F.min("pos").alias("stock_pos"))
    )
    out = (
        docs.join(missing, "doc_id", "left")
        .join(state, "doc_id", "left")
        .join(fails, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
            F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.least("missing_pos", "stock_pos"))
            .cast("int")
            .alias("first_bad_item"),
            F.when(F.col("missing_pos").isNotNull(), F.lit("batch_not_found"))
            .when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit("insufficient_stock"))
            .alias("reason"),
        )
    )
    return out
