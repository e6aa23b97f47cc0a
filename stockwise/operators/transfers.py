"""All-or-nothing moves of stock between places, in arrival order, where a move may pass on what an earlier one brought.

A document is accepted when the place it takes from holds enough of everything it takes.  Accepted documents lower
the stock of one place and raise that of another, so later documents depend on earlier ones in both directions.

Replaying them one by one is right but sequential.  Here every round brackets the stock that each undecided
document finds: at least what is left if no earlier undecided document brings anything and all of them take, at
most what is there if all of them bring and none takes.  Enough at the lower bound is certainly accepted, too
little at the upper bound certainly rejected.  The earliest undecided document has equal bounds, so every round
decides something, and usually a few rounds decide everything.  The changes are sliced once along (place, item,
arrival), so a place that most documents want is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.ordered import slice_rows, totals_on_slices
from stockwise.session import materialise

UNDECIDED, ACCEPTED, REJECTED = "U", "A", "R"
KEYS = ["place", "item"]


def settle_moves(moves: DataFrame, stock: DataFrame) -> DataFrame:
    """doc_id and accepted of every document in ``moves``.

    ``moves``: doc_id, arrival, source, target, item, qty (> 0); a document has one source and another target, and
    may list an item more than once.  ``stock``: place, item, available; what is missing there counts as 0.
    """
    order = [F.asc("arrival"), F.asc("doc_id")]
    needs = moves.groupBy("doc_id", "arrival", "source", "target", "item").agg(F.sum(F.col("qty").cast("decimal(24,2)")).alias("need"))
    change = F.explode(F.array(
        F.struct(F.col("source").alias("place"), (-F.col("need")).alias("change")), F.struct(F.col("target").alias("place"), F.col("need").alias("change")),
    )).alias("at")
    held = stock.groupBy(*KEYS).agg(F.sum(F.coalesce("available", F.lit(0)).cast("decimal(24,2)")).alias("held"))
    changes = needs.select("doc_id", "arrival", "item", change).select("doc_id", "arrival", "item", "at.place", "at.change")
    changes = changes.join(held, KEYS, "left").withColumns({"held": F.coalesce("held", F.lit(0)), "state": F.lit(UNDECIDED)})
    changes = slice_rows(changes, KEYS, order)
    taken = F.col("change") < 0
    while changes.where(F.col("state") == UNDECIDED).limit(1).count():
        sure = F.when(F.col("state") == ACCEPTED, F.col("change"))
        bounds = totals_on_slices(changes.where(F.col("state") != REJECTED), KEYS, order, {
            "least": F.coalesce(sure, F.when(taken, F.col("change")), F.lit(0)),
            "most": F.coalesce(sure, F.when(~taken, F.col("change")), F.lit(0)),
        })
        # The lower bound has this document's own need taken off already; the upper one has not.
        verdict = bounds.where(taken & (F.col("state") == UNDECIDED)).groupBy("doc_id").agg(
            F.min(F.col("held") + F.col("least") >= 0).alias("enough"), F.max(F.col("held") + F.col("most") + F.col("change") < 0).alias("lacking"),
        )
        verdict = verdict.select("doc_id", F.when(F.col("lacking"), REJECTED).when(F.col("enough"), ACCEPTED).alias("new")).where("new IS NOT NULL")
        decided = changes.join(verdict, "doc_id", "left").withColumn("state", F.coalesce("new", "state")).drop("new")
        changes = materialise(decided, "transfer-rounds")
    return changes.groupBy("doc_id").agg((F.max("state") == ACCEPTED).alias("accepted"))
