"""Sale posting: validate staged sale documents, allocate batch stock all-or-nothing per document,
and produce headers, lines, batch stock changes and SALE ledger rows as one publishable set.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.codes import invoice_no
from stockwise.functions.money import dec, r2_double
from stockwise.functions.text import leading_int
from stockwise.operators.allocation import allocate
from stockwise.operators.ordered import running_totals_within
from stockwise.plans.snapshot import highest_id, max_id
from stockwise.session import job_folder, materialise
from stockwise.sources.sinks import publish_all, read_published
from stockwise.sources.state import PostedState, posted_state
from stockwise.sources.tables import read_table

# Id columns whose highest value is kept with every commit.
SALE_IDS = {"sales_headers": "sale_id", "invoice_items": "invoice_item_id"}
OUTCOME_COLUMNS = ("doc_id", "status", "reason", "sale_id", "invoice_no", "subtotal", "gst_amount", "total_amount")


def _doc_order():
    return [F.asc("received_at"), F.asc("doc_id")]


def _number(text) -> F.Column:
    """A text number parsed whole ('' is 0); NULL or unparsable text gives NULL."""
    t = F.trim(text)
    return F.when(t == "", F.lit(0).cast("decimal(20,6)")).otherwise(t.try_cast("decimal(20,6)"))


def _blank(c) -> F.Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def validate_sale_docs(sale_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with the first failing field rule as ``reason``, parsed lines of every document).

    Copies of a doc_id count once.
    """
    docs = sale_docs.dropDuplicates(["doc_id"])
    lines = docs.select("doc_id", F.posexplode("items").alias("pos", "it")).select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        leading_int(F.col("it.product_id")).alias("product_id"),
        leading_int(F.col("it.batch_id")).alias("batch_id"),
        _number(F.col("it.quantity")).alias("qty"),
        _number(F.col("it.rate")).alias("rate"),
        _number(F.col("it.gst_percent")).alias("gst"),
    )
    good = (
        (F.coalesce(F.col("product_id"), F.lit(0)) > 0)
        & (F.coalesce(F.col("batch_id"), F.lit(0)) > 0)
        & F.col("qty").isNotNull() & (F.col("qty") > 0)
        & F.col("rate").isNotNull() & (F.col("rate") >= 0)
        & F.col("gst").isNotNull() & (F.col("gst") >= 0)
    )
    bad = lines.where(~good).groupBy("doc_id").agg(F.min("pos").alias("bad_pos"))
    reason = (
        F.when(_blank("sale_type") | _blank("customer_name") | _blank("payment_mode"), F.lit("missing_field"))
        .when(F.col("items").isNull() | (F.size("items") == 0), F.lit("no_items"))
        .when(F.col("bad_pos").isNotNull(), F.lit("bad_line"))
    )
    checked = docs.join(bad, "doc_id", "left").withColumn("reason", reason)
    return checked, lines


def allocate_sale_stock(sale_docs: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Which valid documents stock can serve, in (received_at, doc_id) order, all-or-nothing."""
    checked, lines = validate_sale_docs(sale_docs)
    valid = checked.where(F.col("reason").isNull()).select("doc_id", F.col("received_at").alias("arrival"))
    l = lines.join(valid, "doc_id")
    stock = stock_batches.select("batch_id", "product_id", F.col("qty_available").alias("available"))
    decided = allocate(l, stock)
    return decided.select("doc_id", "accepted", "first_bad_item")


def post_sale_docs(
    sale_docs: DataFrame, stock_batches: DataFrame, sales_headers: DataFrame | int, invoice_items: DataFrame | int, run_at
) -> dict[str, DataFrame]:
    """Post staged sale documents against the current batch stock.

    New ids follow those of ``sales_headers`` and ``invoice_items``, which are tables or just their highest ids.

    Returns ``outcomes`` (one row per doc_id) and the rows to publish:
    ``sales_headers``, ``invoice_items``, ``stock_batches`` (changed batches with
    their new quantities), ``inventory_movements`` and ``sale_rejects``.
    """
    run_at = run_at or _dt.datetime.now().replace(microsecond=0)
    run_ts = F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz")
    checked, lines = validate_sale_docs(sale_docs)
    checked = materialise(checked.drop("items"), "sale-docs")
    valid = checked.where(F.col("reason").isNull()).select("doc_id", F.col("received_at").alias("arrival"))
    # Parsed lines of valid documents feed the allocation, the totals and the posted lines: materialise once.
    vlines = materialise(lines.join(valid, "doc_id"), "sale-lines")
    stock = stock_batches.select("batch_id", "product_id", F.col("qty_available").alias("available"))
    decided = allocate(vlines, stock)

    status = materialise(
        checked.select(
            "doc_id", "received_at", "sale_type", "customer_name", "payment_mode",
            F.col("reason").alias("field_reason"), "bad_pos",
        )
        .join(decided, "doc_id", "left")
        .select(
            "*",
            F.coalesce("field_reason", "reason").alias("final_reason"),
            F.coalesce("bad_pos", "first_bad_item").alias("item_index"),
        )
        .drop("reason"),
        "sale-status",
    )
    posted = status.where(F.col("final_reason").isNull())
    amount = F.col("qty") * F.col("rate")
    totals = vlines.join(posted.select("doc_id"), "doc_id").groupBy("doc_id").agg(
        F.sum(amount).alias("subtotal"),
        F.sum(amount * F.col("gst") * dec("0.01", 3, 2)).alias("gst_amount"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    # New ids follow the existing maximum in document order (one ordered scan gives both the
    # document rank and the number of lines before it), so they never collide with stored ids.
    numbered = running_totals_within(
        posted.join(totals, "doc_id"), keys=[], order=_doc_order(),
        values={"_rank": F.lit(1), "_lines": F.col("n_lines")},
    )
    posted = materialise(numbered.select(
        "*",
        (max_id(sales_headers, "sale_id") + F.col("_rank")).alias("sale_id"),
        (F.col("_lines") - F.col("n_lines")).alias("_before"),
        invoice_no(F.col("sale_type"), run_ts, F.col("doc_id")).alias("invoice_no"),
    ), "posted-sales")
    plines = materialise(
        vlines.join(posted.select("doc_id", "sale_id", "_before"), "doc_id")
        .withColumn("invoice_item_id", max_id(invoice_items, "invoice_item_id") + F.col("_before") + F.col("pos") + 1),
        "posted-sale-lines",
    )

    outcomes = status.join(posted.select("doc_id", "sale_id", "invoice_no", "subtotal", "gst_amount"), "doc_id", "left").select(
        "doc_id",
        F.when(F.col("final_reason").isNull(), "posted").otherwise("rejected").alias("status"),
        F.col("final_reason").alias("reason"),
        "sale_id",
        "invoice_no",
        r2_double("subtotal").alias("subtotal"),
        r2_double("gst_amount").alias("gst_amount"),
        r2_double(F.col("subtotal") + F.col("gst_amount")).alias("total_amount"),
    )
    headers = posted.select(
        "sale_id",
        "sale_type",
        "customer_name",
        "payment_mode",
        "invoice_no",
        F.col("subtotal").cast("decimal(38,4)").alias("subtotal"),
        F.col("gst_amount").cast("decimal(38,4)").alias("gst_amount"),
        (F.col("subtotal") + F.col("gst_amount")).cast("decimal(38,4)").alias("total_amount"),
        run_ts.alias("created_at"),
    )
    items = plines.select(
        "invoice_item_id",
        F.col("sale_id").alias("invoice_id"),
        "product_id",
        "batch_id",
        F.col("qty").cast("decimal(10,2)").alias("quantity"),
        F.col("rate").cast("decimal(20,4)").alias("selling_price"),
        F.col("gst").cast("decimal(20,2)").alias("tax_percent"),
        run_ts.alias("created_at"),
    )
    sold = plines.groupBy("batch_id", "product_id").agg(F.sum("qty").alias("_sold"))
    changed = stock_batches.join(sold, ["batch_id", "product_id"]).select(
        *[
            (F.col("qty_out") + F.col("_sold")).cast("decimal(10,2)").alias("qty_out") if c == "qty_out"
            else (F.coalesce(F.col("qty_available"), F.lit(0)) - F.col("_sold")).cast("decimal(10,2)").alias("qty_available")
            if c == "qty_available"
            else run_ts.alias("updated_at") if c == "updated_at"
            else F.col(c)
            for c in stock_batches.columns
        ]
    )
    movements = plines.select(
        "product_id",
        "batch_id",
        F.lit("SALE").alias("movement_type"),
        F.lit(0).cast("decimal(10,2)").alias("qty_in"),
        F.col("qty").cast("decimal(10,2)").alias("qty_out"),
        F.col("sale_id").alias("reference_id"),
        F.lit("SALE").alias("reference_type"),
        run_ts.alias("created_at"),
    )
    rejects = status.where(F.col("final_reason").isNotNull()).select(
        "doc_id", F.col("final_reason").alias("reason"), F.col("item_index").cast("int").alias("item_index"),
        run_ts.alias("rejected_at"),
    )
    return {
        "outcomes": outcomes,
        "sales_headers": headers,
        "invoice_items": items,
        "stock_batches": changed,
        "inventory_movements": movements,
        "sale_rejects": rejects,
    }


def sale_postings(spark: SparkSession, state: PostedState, sale_docs: DataFrame, run_at=None) -> dict[str, DataFrame]:
    """Everything to publish for the documents that no earlier commit of ``state`` has decided."""
    docs = state.undecided(spark, sale_docs, "doc_id", "sale_outcomes")
    last = [highest_id(spark, state, table, column) for table, column in SALE_IDS.items()]
    out = post_sale_docs(docs, read_table(spark, state, "stock_batches"), *last, run_at)
    out["sale_outcomes"] = out.pop("outcomes")
    return out


def run_sale_posting(
    spark: SparkSession, tables_dir: str, sale_docs: DataFrame, publish_root: str, version: int | None = None, run_at=None, also: dict[str, DataFrame] | None = None
) -> int:
    """Post ``sale_docs`` against the current state and publish every output in one commit.

    Documents already decided by an earlier commit are skipped, so a rerun adds nothing twice; publishing the last
    ``version`` again redoes it from the state before it.  ``also`` holds further tables for the same commit.
    """
    state = posted_state(spark, tables_dir, publish_root, writer="sales", version=version)
    out = sale_postings(spark, state, sale_docs, run_at)
    return publish_all(out | (also or {}), publish_root, version, "sales", keyed={"stock_batches": "batch_id"}, ids=SALE_IDS)


# --------------------------------------------------------------------------- jobs


def allocate_sale_stock_job(spark: SparkSession, tables_dir: str):
    return allocate_sale_stock(read_table(spark, tables_dir, "sale_docs"), read_table(spark, tables_dir, "stock_batches"))


def post_sale_docs_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None, run_at=None):
    """Post every staged sale document and publish the run; returns the per-document outcomes."""
    root = publish_root or job_folder(spark, "post_sale_docs")
    run_sale_posting(spark, tables_dir, read_table(spark, tables_dir, "sale_docs"), root, run_at=run_at)
    return read_published(spark, root, "sale_outcomes").select(*OUTCOME_COLUMNS)
