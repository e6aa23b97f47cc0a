"""Streaming jobs: live dashboard state, ledger balances, low-stock alerts, approximate best sellers,
store-item form ingest and continuous posting of sale and purchase documents, from tables or from files.

Every job keeps its state in the checkpoint folder, so a restart resumes without
losing or repeating input, and publishes each micro-batch under its batch id, so
a replayed batch takes the place of its own output.  Aggregating jobs run in
update mode: each batch writes only the keys it changed, and the newest row per
key counts.  All functions run until the input available at start is processed
(``availableNow``) and return the final result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.money import zero_if_null
from stockwise.plans.common import DEFAULT_AS_OF
from stockwise.plans import purchase_posting, sales, stores
from stockwise.session import job_folder, materialise
from stockwise.sources import documents
from stockwise.sources.schemas import SCHEMAS
from stockwise.sources.sinks import publish_all, read_published
from stockwise.sources.state import posted_state
from stockwise.sources.tables import read_table, table_path

# Counters kept by the best-seller summary; its error is at most total/(counters + 1).
TOP_COUNTERS = 2000
TOP_N = 5


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one table: a folder of Parquet parts, or a single Parquet file.

    New part files added to a folder table arrive as new micro-batches.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _keep_newest(query, root: str, key: str) -> DataFrame:
    """Run an aggregating stream; every micro-batch publishes the rows it changed, and the newest row per ``key`` counts."""
    def write(df: DataFrame, batch_id: int):
        publish_all({"updates": df}, root, batch_id, "updates", keyed={"updates": key})

    _run(query.writeStream.outputMode("update").foreachBatch(write), os.path.join(root, "checkpoint"))
    return read_published(query.sparkSession, root, "updates")


# --------------------------------------------------------------------------- live aggregates


def daily_sales_updates(headers: DataFrame) -> DataFrame:
    return headers.groupBy(F.to_date("created_at").alias("sale_date")).agg(
        F.sum(zero_if_null("total_amount")).cast("double").alias("total_sales"),
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
    )


def run_stream_daily_sales(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per-day sales total and invoice count kept live; late headers count for their own date."""
    root = folder or job_folder(spark, "stream_daily_sales")
    found = _keep_newest(daily_sales_updates(read_stream(spark, tables_dir, "sales_headers")), root, "sale_date")
    return found.select("sale_date", "total_sales", "invoices")


def batch_level_updates(movements: DataFrame) -> DataFrame:
    return (
        movements.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.min("product_id").alias("product_id"),
            (F.sum(zero_if_null("qty_in")) - F.sum(zero_if_null("qty_out"))).cast("double").alias("balance"),
            F.count(F.lit(1)).cast("bigint").alias("movements"),
        )
    )


def run_stream_batch_stock_levels(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Per-batch ledger balance and movement count kept live."""
    root = folder or job_folder(spark, "stream_batch_stock_levels")
    found = _keep_newest(batch_level_updates(read_stream(spark, tables_dir, "inventory_movements")), root, "batch_id")
    return found.select("batch_id", "product_id", "balance", "movements")


def stock_level_updates(movements: DataFrame) -> DataFrame:
    """Ledger stock per product; Spark adds up each task's rows before they are shuffled."""
    change = (zero_if_null("qty_in") - zero_if_null("qty_out")).cast("decimal(24,2)")
    return movements.groupBy("product_id").agg(F.sum(change).alias("stock"))


def run_stream_low_stock_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Products whose ledger stock is at or below their reorder level, kept current.

    Each micro-batch publishes the new stock of the products it changed (``levels``) and an alert for every product
    that was not low before it (``alerts``).
    """
    root = folder or job_folder(spark, "stream_low_stock_alerts")
    products = read_table(spark, tables_dir, "products").select(
        "product_id", "product_name", zero_if_null("min_stock_alert").cast("int").alias("reorder_level")
    )

    def write(df: DataFrame, batch_id: int):
        levels = df.join(products.drop("product_name"), "product_id").withColumn("low", F.col("stock") <= F.col("reorder_level"))
        levels = materialise(levels, "stock-levels")
        before = read_published(spark, root, "levels", posted_state(spark, tables_dir, root, writer="low stock", version=batch_id).record)
        entered = levels.where("low")
        if before is not None:
            entered = entered.join(before.where("low").select("product_id"), "product_id", "left_anti")
        publish_all({"levels": levels, "alerts": entered}, root, batch_id, "low stock", keyed={"levels": "product_id"})

    moves = read_stream(spark, tables_dir, "inventory_movements").select("product_id", "qty_in", "qty_out")
    _run(stock_level_updates(moves).writeStream.outputMode("update").foreachBatch(write), os.path.join(root, "checkpoint"))
    low = read_published(spark, root, "levels").where("low").select("product_id", F.col("stock").cast("double").alias("stock"))
    return low.join(products, "product_id").select("product_id", "product_name", "stock", "reorder_level")


def run_stream_daily_profit(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each day's sales amount, cost and gross profit, while headers and lines arrive apart and in any order.

    The two streams are joined on the sale without a watermark: a line waits for its header, and a header for
    further lines, however long it takes, so the state grows with the sales.  A line that completes late adds to
    the day of its header.  Each micro-batch publishes what it adds to every day it touches.
    """
    root = folder or job_folder(spark, "stream_daily_profit")
    headers = read_stream(spark, tables_dir, "sales_headers").select("sale_id", F.to_date("created_at").alias("sale_date"))
    lines = read_stream(spark, tables_dir, "invoice_items").select("invoice_id", "product_id", "batch_id", "quantity", "selling_price")
    rates = read_table(spark, tables_dir, "stock_batches").select("batch_id", "product_id", "purchase_rate")
    amounts = {
        "sales_amount": zero_if_null(F.col("quantity") * F.col("selling_price")), "cost_amount": zero_if_null(F.col("quantity") * F.col("purchase_rate")),
    }

    def write(df: DataFrame, batch_id: int):
        priced = df.join(rates, ["batch_id", "product_id"])
        added = priced.groupBy("sale_date").agg(*[F.sum(a).alias(n) for n, a in amounts.items()])
        publish_all({"days": added}, root, batch_id, "daily profit")

    sold = lines.join(headers, F.col("invoice_id") == F.col("sale_id"))
    _run(sold.writeStream.outputMode("append").foreachBatch(write), os.path.join(root, "checkpoint"))
    days = read_published(spark, root, "days").groupBy("sale_date").agg(*[F.sum(n).alias(n) for n in amounts])
    return days.select(
        "sale_date", *[F.col(n).cast("double").alias(n) for n in amounts],
        (F.col("sales_amount") - F.col("cost_amount")).cast("double").alias("profit"),
    )


def misra_gries_merge(summary: DataFrame, counts: DataFrame, counters: int = TOP_COUNTERS) -> DataFrame:
    """Merge weighted counts into a Misra-Gries summary of at most ``counters`` entries.

    Both inputs hold (product_id, count).  After adding them up, the
    (counters+1)-th largest count is subtracted from every entry and
    non-positive ones are dropped.  Estimates never exceed the truth and
    undercount by at most (total weight)/(counters + 1).  Only the summary, of
    bounded size, is kept between batches.
    """
    merged = summary.unionByName(counts).groupBy("product_id").agg(F.sum("count").alias("count"))
    cut_row = merged.orderBy(F.desc("count"), F.asc("product_id")).offset(counters).limit(1).agg(F.max("count").alias("c"))
    cut = F.coalesce(cut_row.scalar(), F.lit(0.0))
    return merged.select("product_id", (F.col("count") - cut).alias("count")).where(F.col("count") > 0)


def run_stream_top_products_approx(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Approximate five best sellers by quantity from the stream of sale lines, in bounded memory."""
    root = folder or job_folder(spark, "stream_top_products_approx")

    def write(df: DataFrame, batch_id: int):
        before = posted_state(spark, tables_dir, root, writer="best sellers", version=batch_id)
        prior = read_published(spark, root, "summary", before.record)
        prior = spark.createDataFrame([], "product_id bigint, count double") if prior is None else prior.drop("v")
        counts = df.groupBy("product_id").agg(F.sum(zero_if_null("quantity")).cast("double").alias("count"))
        publish_all({"summary": misra_gries_merge(prior, counts)}, root, batch_id, "best sellers", whole=("summary",))

    w = read_stream(spark, tables_dir, "invoice_items").select("product_id", "quantity").writeStream.foreachBatch(write)
    _run(w, os.path.join(root, "checkpoint"))
    top = read_published(spark, root, "summary").orderBy(F.desc("count"), F.asc("product_id")).limit(TOP_N)
    w_rank = Window.orderBy(F.desc("count"), F.asc("product_id"))
    return top.select(
        F.row_number().over(w_rank).cast("int").alias("rank"), "product_id", F.col("count").alias("est_quantity")
    )


# --------------------------------------------------------------------------- ingest and posting


def run_stream_store_item_forms(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store-item forms as a stream: items appended, one notification per accepted form."""
    root = folder or job_folder(spark, "stream_store_item_forms")

    def write(df: DataFrame, batch_id: int):
        publish_all(stores.store_item_forms(df), root, batch_id, "store forms")

    w = read_stream(spark, tables_dir, "catalog_requests").writeStream.foreachBatch(write)
    _run(w, os.path.join(root, "checkpoint"))
    return read_published(spark, root, "notifications").select("request_id", "received_at", "item_count")


def run_stream_post_sales(spark: SparkSession, tables_dir: str, folder: str | None = None, run_at=None) -> DataFrame:
    """Post sale documents per micro-batch against the latest published stock; batch id = version."""
    root = folder or job_folder(spark, "stream_post_sales")
    publish_root = os.path.join(root, "published")

    def write(df: DataFrame, batch_id: int):
        sales.run_sale_posting(spark, tables_dir, df, publish_root, version=batch_id, run_at=run_at)

    w = read_stream(spark, tables_dir, "sale_docs").writeStream.foreachBatch(write)
    _run(w, os.path.join(root, "checkpoint"))
    return read_published(spark, publish_root, "sale_outcomes").select(*sales.OUTCOME_COLUMNS)


def run_stream_post_purchases(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, folder: str | None = None, run_at=None
) -> DataFrame:
    """Post purchase documents per micro-batch; duplicate-bill checks see earlier batches' headers."""
    root = folder or job_folder(spark, "stream_post_purchases")
    publish_root = os.path.join(root, "published")

    def write(df: DataFrame, batch_id: int):
        purchase_posting.run_purchase_posting(
            spark, tables_dir, df, publish_root, as_of, version=batch_id, run_at=run_at
        )

    w = read_stream(spark, tables_dir, "purchase_docs").writeStream.foreachBatch(write)
    _run(w, os.path.join(root, "checkpoint"))
    return read_published(spark, publish_root, "purchase_outcomes").select(*purchase_posting.OUTCOME_COLUMNS)


def post_document_files(
    spark: SparkSession, tables_dir: str, documents_dir: str, as_of=DEFAULT_AS_OF, folder: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Post sale and purchase documents that arrive as files of JSON lines; counts per kind and file date.

    Files lie below ``<documents_dir>/sale`` and ``<documents_dir>/purchase`` and have their date (YYYY-MM-DD) in
    their path.  Older files are read first.  Both kinds are posted into one state below ``folder``.  A line that is
    no whole document is kept there with its file's name (``sale_lines`` and ``purchase_lines``, column ``broken``),
    in the same commit as the documents beside it, so a restart neither loses nor repeats a line.
    """
    root = folder or job_folder(spark, "post_document_files")
    publish_root = os.path.join(root, "published")
    day = F.to_date(F.regexp_extract("file", r".*(\d{4}-\d{2}-\d{2})", 1))
    kinds = {
        "sale": (documents.sale_docs_from, lambda d, **k: sales.run_sale_posting(spark, tables_dir, d, publish_root, **k)),
        "purchase": (documents.purchase_docs_from, lambda d, **k: purchase_posting.run_purchase_posting(spark, tables_dir, d, publish_root, as_of, **k)),
    }
    reports = []
    for kind, (read, post) in kinds.items():
        def write(df: DataFrame, batch_id: int, kind=kind, read=read, post=post):
            docs = materialise(read(df), "document-lines")
            lines = docs.select("file", day.alias("file_date"), F.when(F.col(documents.CORRUPT).isNull(), F.col("doc_id")).alias("doc_id"), F.col(documents.CORRUPT).alias("broken"))
            good = docs.where(F.col(documents.CORRUPT).isNull()).drop("file", documents.CORRUPT)
            post(good, version=batch_id, also={f"{kind}_lines": lines})

        reader = spark.readStream.option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        lines = reader.text(os.path.join(documents_dir, kind)).select("value", F.col("_metadata.file_path").alias("file"))
        _run(lines.writeStream.foreachBatch(write), os.path.join(root, "checkpoint", kind))
        seen = read_published(spark, publish_root, f"{kind}_lines")
        if seen is None:
            continue
        status = read_published(spark, publish_root, f"{kind}_outcomes").select("doc_id", "status")
        decided = seen.where("doc_id IS NOT NULL").select("file_date", "doc_id").distinct().join(status, "doc_id")
        decided = decided.groupBy("file_date").agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("posted", "rejected")])
        counts = seen.groupBy("file_date").agg(F.count(F.lit(1)).alias("lines"), F.count("broken").alias("broken_lines"))
        reports.append(counts.join(decided, "file_date", "left").select(
            F.lit(kind).alias("kind"), "file_date", "lines", "broken_lines", *[F.coalesce(s, F.lit(0)).alias(s) for s in ("posted", "rejected")]
        ))
    if not reports:
        return spark.createDataFrame([], "kind string, file_date date, lines long, broken_lines long, posted long, rejected long")
    return reduce(DataFrame.unionByName, reports)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STREAM_DAILY_SALES_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date, CAST(SUM(COALESCE(total_amount, 0)) AS DOUBLE) AS total_sales,
       COUNT(*) AS invoices
FROM sales_headers GROUP BY 1
"""

STREAM_BATCH_STOCK_LEVELS_SQL = """
SELECT batch_id, MIN(product_id) AS product_id,
       CAST(SUM(COALESCE(qty_in, 0)) - SUM(COALESCE(qty_out, 0)) AS DOUBLE) AS balance, COUNT(*) AS movements
FROM inventory_movements WHERE batch_id IS NOT NULL GROUP BY batch_id
"""

STREAM_LOW_STOCK_ALERTS_SQL = """
WITH s AS (SELECT product_id, CAST(SUM(COALESCE(qty_in, 0)) - SUM(COALESCE(qty_out, 0)) AS DOUBLE) AS stock
           FROM inventory_movements GROUP BY product_id)
SELECT s.product_id, p.product_name, s.stock, CAST(COALESCE(p.min_stock_alert, 0) AS INTEGER) AS reorder_level
FROM s JOIN products p ON p.product_id = s.product_id
WHERE s.stock <= COALESCE(p.min_stock_alert, 0)
"""

STREAM_DAILY_PROFIT_SQL = """
WITH d AS (SELECT CAST(h.created_at AS DATE) AS sale_date, SUM(COALESCE(i.quantity * i.selling_price, 0)) AS sales,
                  SUM(COALESCE(i.quantity * b.purchase_rate, 0)) AS cost
           FROM invoice_items i JOIN sales_headers h ON h.sale_id = i.invoice_id
           JOIN stock_batches b ON b.batch_id = i.batch_id AND b.product_id = i.product_id GROUP BY 1)
SELECT sale_date, CAST(sales AS DOUBLE) AS sales_amount, CAST(cost AS DOUBLE) AS cost_amount, CAST(sales - cost AS DOUBLE) AS profit FROM d
"""
