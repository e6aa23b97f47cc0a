"""Purchase reads: the purchase list, header and line lookups and nested purchase documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.plans.catalog import select_ids
from stockwise.sources.tables import read_table


def purchase_list(purchase_headers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Purchases of known suppliers with the supplier's name, newest purchase id first."""
    s = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return (
        purchase_headers.join(s, "supplier_id")
        .select(
            "purchase_id", "invoice_number", "invoice_date", "supplier_name", "purchase_type",
            F.col("total_amount").cast("double").alias("total_amount"),
        )
        .orderBy(F.desc("purchase_id"))
    )


def purchase_detail_header(purchase_headers: DataFrame, suppliers: DataFrame, ids=None) -> DataFrame:
    h = select_ids(purchase_headers, "purchase_id", ids)
    s = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return h.join(s, "supplier_id").select(
        "purchase_id", "supplier_id", "supplier_name", "invoice_number", "invoice_date", "purchase_type", "notes",
        F.col("subtotal").cast("double").alias("subtotal"),
        F.col("gst_total").cast("double").alias("gst_total"),
        F.col("total_amount").cast("double").alias("total_amount"),
        "created_at", "updated_at",
    )


def purchase_detail_items(purchase_items: DataFrame, products: DataFrame, stock_batches: DataFrame, ids=None) -> DataFrame:
    """Lines of known products, each paired with every batch of the same purchase and product."""
    i = select_ids(purchase_items, "purchase_id", ids).select(
        "purchase_item_id", "purchase_id", "product_id", "qty", "free_qty", "purchase_rate"
    )
    p = products.select("product_id", "product_name")
    b = select_ids(stock_batches, "purchase_id", ids).select("purchase_id", "product_id", "batch_id", "batch_no", "expiry_date")
    j = i.join(p, "product_id").join(b, ["purchase_id", "product_id"], "left")
    return j.select(
        "purchase_item_id", "batch_id", "purchase_id", "product_id", "product_name",
        F.col("qty").cast("double").alias("qty"),
        F.col("free_qty").cast("double").alias("free_qty"),
        F.col("purchase_rate").cast("double").alias("purchase_rate"),
        "batch_no", "expiry_date",
        (F.col("qty") * F.col("purchase_rate")).cast("double").alias("line_total"),
    )


def purchase_detail(
    purchase_headers: DataFrame, suppliers: DataFrame, purchase_items: DataFrame, products: DataFrame,
    stock_batches: DataFrame, ids=None,
) -> DataFrame:
    """Header with supplier name and its lines nested as a list ordered by line then batch.

    Lines are grouped per purchase document, whose size is bounded by one bill.
    """
    h = purchase_detail_header(purchase_headers, suppliers, ids).select(
        "purchase_id", "supplier_name", "invoice_number", "invoice_date", "total_amount"
    )
    items = purchase_detail_items(purchase_items, products, stock_batches, ids)
    nested = items.groupBy("purchase_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("purchase_item_id"), F.col("batch_id").alias("_batch"), F.col("product_id"),
                    F.col("product_name"), F.col("qty"), F.col("batch_no"), F.col("expiry_date"), F.col("line_total"),
                )
            )
        ).alias("_items")
    )
    out = h.join(nested, "purchase_id", "left")
    _NESTED = (
        "array<struct<purchase_item_id:bigint,_batch:bigint,product_id:bigint,product_name:string,qty:double,"
        "batch_no:string,expiry_date:date,line_total:double>>"
    )
    item = "struct<purchase_item_id:bigint,product_id:bigint,product_name:string,qty:double,batch_no:string,expiry_date:date,line_total:double>"
    items_col = F.transform(
        F.coalesce(F.col("_items"), F.array().cast(_NESTED)),
        lambda x: F.struct(
            x["purchase_item_id"].alias("purchase_item_id"), x["product_id"].alias("product_id"),
            x["product_name"].alias("product_name"), x["qty"].alias("qty"), x["batch_no"].alias("batch_no"),
            x["expiry_date"].alias("expiry_date"), x["line_total"].alias("line_total"),
        ),
    ).cast(f"array<{item}>")
    return out.select("purchase_id", "supplier_name", "invoice_number", "invoice_date", "total_amount", items_col.alias("items"))


# --------------------------------------------------------------------------- jobs


def purchase_list_job(spark: SparkSession, tables_dir: str):
    return purchase_list(read_table(spark, tables_dir, "purchase_headers"), read_table(spark, tables_dir, "suppliers"))


def purchase_detail_header_job(spark: SparkSession, tables_dir: str, ids=None):
    return purchase_detail_header(
        read_table(spark, tables_dir, "purchase_headers"), read_table(spark, tables_dir, "suppliers"), ids
    )


def purchase_detail_items_job(spark: SparkSession, tables_dir: str, ids=None):
    t = [read_table(spark, tables_dir, n) for n in ("purchase_items", "products", "stock_batches")]
    return purchase_detail_items(*t, ids)


def purchase_detail_job(spark: SparkSession, tables_dir: str, ids=None):
    t = [read_table(spark, tables_dir, n) for n in ("purchase_headers", "suppliers", "purchase_items", "products", "stock_batches")]
    return purchase_detail(*t, ids)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PURCHASE_LIST_SQL = """
SELECT h.purchase_id, h.invoice_number, h.invoice_date, s.name AS supplier_name, h.purchase_type,
       CAST(h.total_amount AS DOUBLE) AS total_amount
FROM purchase_headers h JOIN suppliers s ON s.supplier_id = h.supplier_id ORDER BY h.purchase_id DESC
"""

PURCHASE_DETAIL_HEADER_SQL = """
SELECT h.purchase_id, h.supplier_id, s.name AS supplier_name, h.invoice_number, h.invoice_date, h.purchase_type,
       h.notes, CAST(h.subtotal AS DOUBLE) AS subtotal, CAST(h.gst_total AS DOUBLE) AS gst_total,
       CAST(h.total_amount AS DOUBLE) AS total_amount, h.created_at, h.updated_at
FROM purchase_headers h JOIN suppliers s ON s.supplier_id = h.supplier_id
"""

PURCHASE_DETAIL_ITEMS_SQL = """
SELECT i.purchase_item_id, b.batch_id, i.purchase_id, i.product_id, p.product_name, CAST(i.qty AS DOUBLE) AS qty,
       CAST(i.free_qty AS DOUBLE) AS free_qty, CAST(i.purchase_rate AS DOUBLE) AS purchase_rate, b.batch_no,
       b.expiry_date, CAST(i.qty * i.purchase_rate AS DOUBLE) AS line_total
FROM purchase_items i JOIN products p ON p.product_id = i.product_id
LEFT JOIN stock_batches b ON b.purchase_id = i.purchase_id AND b.product_id = i.product_id
"""

PURCHASE_DETAIL_SQL = f"""
WITH h AS ({PURCHASE_DETAIL_HEADER_SQL}), it AS ({PURCHASE_DETAIL_ITEMS_SQL})
SELECT h.purchase_id, h.supplier_name, h.invoice_number, h.invoice_date, h.total_amount,
       COALESCE((SELECT list({{'purchase_item_id': it.purchase_item_id, 'product_id': it.product_id,
                               'product_name': it.product_name, 'qty': it.qty, 'batch_no': it.batch_no,
                               'expiry_date': it.expiry_date, 'line_total': it.line_total}}
                             ORDER BY it.purchase_item_id, it.batch_id NULLS FIRST)
                 FROM it WHERE it.purchase_id = h.purchase_id), []) AS items
FROM h
"""
