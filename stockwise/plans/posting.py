"""Posting everything that is staged into one current state, and closing the day on it.

Purchases and sales are decided on their own and committed together.  New batches get ids that no staged sale
names, so it makes no difference which kind comes first; a later run can sell from the batches bought here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.money import r2_double, zero_if_null
from stockwise.functions.params import parse_date
from stockwise.functions.text import leading_int
from stockwise.plans.common import DEFAULT_AS_OF
from stockwise.plans.dashboard import dashboard_summary_job
from stockwise.plans.purchase_posting import PURCHASE_IDS, purchase_postings
from stockwise.plans.reports import gst_report_summary_job, inventory_report_summary_job
from stockwise.plans.sales import SALE_IDS, sale_postings
from stockwise.session import job_folder
from stockwise.sources.sinks import publish_all, read_published
from stockwise.sources.state import posted_state
from stockwise.sources.tables import read_table

# Ids from here on are never given out, so a staged sale that names one cannot push new ids to the end of the range.
LARGEST_ID = 1 << 62


def _highest_named_batch(sale_docs: DataFrame) -> int:
    """The largest batch id that a staged sale names, whether or not the batch exists."""
    named = sale_docs.select(F.explode("items.batch_id").alias("text")).select(leading_int("text").alias("batch_id"))
    return named.where(F.col("batch_id") < LARGEST_ID).agg(F.max("batch_id")).first()[0] or 0


def run_posting(
    spark: SparkSession, tables_dir: str, purchase_docs: DataFrame, sale_docs: DataFrame, publish_root: str, as_of=DEFAULT_AS_OF, run_at=None
) -> int:
    """Post staged purchases and sales against the current state, in one commit; what was decided before is skipped.

    ``run_at`` is when the new rows count as created, by default the start of ``as_of``.
    """
    run_at = run_at or _dt.datetime.combine(parse_date(as_of, "as_of"), _dt.time())
    state = posted_state(spark, tables_dir, publish_root)
    bought = purchase_postings(spark, state, purchase_docs, as_of, run_at, above_batch=_highest_named_batch(sale_docs))
    sold = sale_postings(spark, state, sale_docs, run_at)
    both = {n: bought[n].unionByName(sold[n].select(*bought[n].columns)) for n in bought.keys() & sold.keys()}
    return publish_all(bought | sold | both, publish_root, writer="postings", keyed={"stock_batches": "batch_id"}, ids=SALE_IDS | PURCHASE_IDS)


def stock_movement(opening: DataFrame, closing: DataFrame, purchase_items: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Per product, how its stock went from the ``opening`` batches to the ``closing`` ones through these lines.

    closing_value is the stock left at each batch's own purchase rate.  NULL numbers count as 0.
    """
    parts = {
        "opening_qty": opening.select("product_id", zero_if_null("qty_available").alias("q")),
        "purchased_qty": purchase_items.select("product_id", (zero_if_null("qty") + zero_if_null("free_qty")).alias("q")),
        "sold_qty": invoice_items.select("product_id", zero_if_null("quantity").alias("q")),
        "value": closing.select("product_id", (zero_if_null("qty_available") * zero_if_null("purchase_rate")).alias("q")),
    }
    rows = None
    for name, part in parts.items():
        part = part.groupBy("product_id").agg(F.sum("q").cast("decimal(38,6)").alias("q")).withColumn("part", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    sums = rows.groupBy("product_id").agg(*[F.coalesce(F.max(F.when(F.col("part") == n, F.col("q"))), F.lit(0)).alias(n) for n in parts])
    return sums.select(
        "product_id", *[F.col(n).cast("double").alias(n) for n in ("opening_qty", "purchased_qty", "sold_qty")],
        (F.col("opening_qty") + F.col("purchased_qty") - F.col("sold_qty")).cast("double").alias("closing_qty"),
        r2_double("value").alias("closing_value"),
    )


def post_staged_documents_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, publish_root: str | None = None, run_at=None):
    """Post all staged purchases and sales and return each product's stock movement since the tables as given."""
    root = publish_root or job_folder(spark, "post_staged_documents")
    run_posting(spark, tables_dir, *(read_table(spark, tables_dir, n) for n in ("purchase_docs", "sale_docs")), root, as_of, run_at)
    state = posted_state(spark, tables_dir, root)
    posted = [read_published(spark, root, n, state.record) for n in ("purchase_items", "invoice_items")]
    return stock_movement(read_table(spark, tables_dir, "stock_batches"), read_table(spark, state, "stock_batches"), *posted)


def day_figures(spark: SparkSession, tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard of ``as_of``, the value of all stock and the month's GST due so far, from one state, in one row."""
    day = parse_date(as_of, "as_of")
    stock = inventory_report_summary_job(spark, tables, as_of).select("total_stock_value")
    gst = gst_report_summary_job(spark, tables, day.replace(day=1).isoformat(), day.isoformat()).select("net_gst_payable")
    figures = ("today_sales", "today_invoices", "month_sales", "profit_today", "low_stock_count", "expiring_soon_count")
    return dashboard_summary_job(spark, tables, as_of).select(*figures).crossJoin(stock).crossJoin(gst)


def close_day_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, publish_root: str | None = None):
    """Post everything staged on ``as_of`` and return the day's figures before and after."""
    root = publish_root or job_folder(spark, "close_day")
    run_posting(spark, tables_dir, *(read_table(spark, tables_dir, n) for n in ("purchase_docs", "sale_docs")), root, as_of)
    states = {"before": tables_dir, "after": posted_state(spark, tables_dir, root)}
    rows = [day_figures(spark, tables, as_of).select(F.lit(name).alias("state"), "*") for name, tables in states.items()]
    return rows[0].unionByName(rows[1])
