"""Stock transfers between stores: staged documents settled in arrival order, each moved whole or rejected."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.ordered import ranked_within
from stockwise.operators.transfers import settle_moves
from stockwise.plans.snapshot import highest_id, max_id
from stockwise.session import job_folder, materialise
from stockwise.sources.sinks import publish_all, read_published
from stockwise.sources.state import posted_state
from stockwise.sources.tables import read_table

OUTCOME_COLUMNS = ("doc_id", "status", "reason", "line_count", "total_qty")


def transfer_stock(transfer_docs: DataFrame, store_stock: DataFrame, stores: DataFrame, run_at=None, last_stock_id: int | None = None) -> dict[str, DataFrame]:
    """Decide transfer documents; returns ``outcomes`` and the rows to publish.

    Reasons, first failing: bad_store (missing, unknown, or both the same), no_items, bad_line (a missing item,
    batch or quantity, or a quantity of 0 or less), insufficient_stock.  Copies of a doc_id count once.  A store's
    new stock of a batch goes to its first row; further rows of the same store and batch are emptied.
    """
    run_at = run_at or _dt.datetime.now().replace(microsecond=0)
    run_ts = F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz")
    known = stores.select("store_id").distinct()
    docs = transfer_docs.dropDuplicates(["doc_id"])
    for end in ("from", "to"):
        docs = docs.join(known.select(F.col("store_id").alias(f"{end}_store_id"), F.lit(True).alias(f"_{end}")), f"{end}_store_id", "left")
    unfit = F.exists("items", lambda i: F.coalesce(i["batch_id"].isNull() | i["quantity"].isNull() | (i["quantity"] <= 0), F.lit(True)))
    reason = (
        F.when(F.col("_from").isNull() | F.col("_to").isNull() | (F.col("from_store_id") == F.col("to_store_id")), "bad_store")
        .when(F.col("items").isNull() | (F.size("items") == 0), "no_items")
        .when(unfit, "bad_line")
    )
    docs = materialise(docs.withColumn("fault", reason).drop("_from", "_to"), "transfer-docs")
    lines = docs.where("fault IS NULL").select("doc_id", "received_at", "from_store_id", "to_store_id", F.posexplode("items").alias("pos", "it"))
    lines = lines.select("*", F.col("it.batch_id").alias("batch_id"), F.col("it.quantity").alias("quantity")).drop("it")
    moves = lines.select(
        "doc_id", F.col("received_at").alias("arrival"), F.col("from_store_id").alias("source"), F.col("to_store_id").alias("target"),
        F.col("batch_id").alias("item"), F.col("quantity").alias("qty"),
    )
    held = store_stock.select(F.col("store_id").alias("place"), F.col("batch_id").alias("item"), F.col("qty_available").alias("available"))
    settled = settle_moves(moves, held)
    outcome = F.coalesce("fault", F.when(~F.col("accepted"), "insufficient_stock"))
    decided = materialise(docs.join(settled, "doc_id", "left").withColumn("reason", outcome), "transfer-outcomes")
    posted = F.col("reason").isNull()
    total = F.aggregate("items", F.lit(0).cast("bigint"), lambda t, i: t + i["quantity"])
    outcomes = decided.select(
        "doc_id", F.when(posted, "posted").otherwise("rejected").alias("status"), "reason",
        F.when(posted, F.size("items")).alias("line_count"), F.when(posted, total).alias("total_qty"),
    )

    moved = lines.join(decided.where(posted).select("doc_id"), "doc_id", "left_semi")
    products = store_stock.groupBy("batch_id").agg(F.min("product_id").alias("product_id"))
    side = F.explode(F.array(
        F.struct(F.col("from_store_id").alias("store_id"), F.lit(0).cast("bigint").alias("qty_in"), F.col("quantity").alias("qty_out")),
        F.struct(F.col("to_store_id").alias("store_id"), F.col("quantity").alias("qty_in"), F.lit(0).cast("bigint").alias("qty_out")),
    )).alias("side")
    movements = moved.select("doc_id", "pos", "batch_id", side).join(products, "batch_id").select(
        "side.store_id", "product_id", "batch_id", F.lit("TRANSFER").alias("movement_type"), "side.qty_in", "side.qty_out",
        F.col("doc_id").alias("reference_id"), "pos", run_ts.alias("created_at"),
    )
    movements = materialise(movements, "transfer-movements")
    net = movements.groupBy("store_id", "batch_id", "product_id").agg(F.sum(F.col("qty_in") - F.col("qty_out")).alias("net"))
    rows = store_stock.join(net.select("store_id", "batch_id", "net"), ["store_id", "batch_id"])
    sums = rows.groupBy("store_id", "batch_id").agg(F.min("store_stock_id").alias("first"), F.sum("qty_available").alias("held"))
    qty = F.when(F.col("store_stock_id") == F.col("first"), F.coalesce("held", F.lit(0)) + F.col("net")).otherwise(0).cast("decimal(12,2)")
    changed = rows.join(sums, ["store_id", "batch_id"]).select("store_stock_id", "store_id", "batch_id", "product_id", qty.alias("qty_available"))
    fresh = net.join(store_stock.select("store_id", "batch_id"), ["store_id", "batch_id"], "left_anti")
    fresh = ranked_within(fresh, keys=[], order=[F.asc("store_id"), F.asc("batch_id")], out="rank")
    last = max_id(store_stock if last_stock_id is None else last_stock_id, "store_stock_id")
    fresh = fresh.select((last + F.col("rank")).alias("store_stock_id"), "store_id", "batch_id", "product_id", F.col("net").cast("decimal(12,2)").alias("qty_available"))
    rejects = decided.where(~posted).select("doc_id", "reason", run_ts.alias("rejected_at"))
    return {"outcomes": outcomes, "store_stock": changed.unionByName(fresh), "store_movements": movements, "transfer_rejects": rejects}


def run_transfers(spark: SparkSession, tables_dir: str, transfer_docs: DataFrame, publish_root: str, version: int | None = None, run_at=None) -> int:
    """Settle ``transfer_docs`` against the current stock of the stores and publish all outputs in one commit."""
    state = posted_state(spark, tables_dir, publish_root, writer="transfers", version=version)
    docs = state.undecided(spark, transfer_docs, "doc_id", "transfer_outcomes")
    last = highest_id(spark, state, "store_stock", "store_stock_id")
    out = transfer_stock(docs, read_table(spark, state, "store_stock"), read_table(spark, state, "stores"), run_at, last)
    out["transfer_outcomes"] = out.pop("outcomes")
    return publish_all(out, publish_root, version, "transfers", keyed={"store_stock": "store_stock_id"}, ids={"store_stock": "store_stock_id"})


def stock_transfer_between_stores_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None, run_at=None):
    """Settle every staged transfer, publish the run and return what became of each document."""
    root = publish_root or job_folder(spark, "stock_transfer_between_stores")
    run_transfers(spark, tables_dir, read_table(spark, tables_dir, "transfer_docs"), root, run_at=run_at)
    return read_published(spark, root, "transfer_outcomes").select(*OUTCOME_COLUMNS)
