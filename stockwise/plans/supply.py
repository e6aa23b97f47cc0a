"""Buying and tracing: what to reorder, how supplier prices move, where recalled lots went, and the wide sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.money import r2_double, zero_if_null
from stockwise.plans.analytics import stock_cover_days
from stockwise.plans.common import DEFAULT_AS_OF, date_lit
from stockwise.session import job_folder, materialise
from stockwise.sources.sinks import publish_all, read_published
from stockwise.sources.tables import read_table


def _one_each(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """One row per key with these columns, so that a join on the key never doubles a line."""
    least = df.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("least"))
    return least.select(*keys, "least.*")


def purchase_order_proposal(
    products: DataFrame, stock_batches: DataFrame, invoice_items: DataFrame, sales_headers: DataFrame,
    purchase_items: DataFrame, purchase_headers: DataFrame, as_of,
) -> DataFrame:
    """Whole packs to order of every product whose usable stock is below its alert level plus 30 days' sales.

    Supplier and rate are those of the product's latest purchase line billed by ``as_of``.
    """
    exact = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)")
    stock = stock_cover_days(stock_batches, invoice_items, sales_headers, as_of).select(
        "product_id", exact("usable_qty").alias("usable_qty"), exact("sold_30d").alias("sold_30d")
    )
    billed = purchase_headers.where(F.col("invoice_date") <= date_lit(as_of)).select("purchase_id", "supplier_id", "invoice_date")
    latest = (
        purchase_items.select("purchase_id", "purchase_item_id", "product_id", "purchase_rate").join(billed, "purchase_id")
        .groupBy("product_id")
        .agg(F.max(F.struct("invoice_date", "purchase_item_id", "supplier_id", "purchase_rate")).alias("last"))
    )
    p = products.select("product_id", "min_stock_alert", F.greatest(F.coalesce("unit_per_pack", F.lit(1)), F.lit(1)).alias("units"))
    j = p.join(stock, "product_id", "left").withColumns({"usable_qty": exact("usable_qty"), "sold_30d": exact("sold_30d")})
    needed = zero_if_null("min_stock_alert") + F.col("sold_30d") - F.col("usable_qty")
    j = j.withColumn("needed_qty", needed).where("needed_qty > 0").join(latest, "product_id", "left")
    packs = F.ceil(F.col("needed_qty") / F.col("units")).cast("bigint")
    ordered = (packs * F.col("units")).cast("decimal(18,0)")
    return j.select(
        "product_id", *[F.col(c).cast("double").alias(c) for c in ("usable_qty", "sold_30d", "needed_qty")],
        packs.alias("packs"), F.col("last.supplier_id").alias("supplier_id"),
        F.col("last.purchase_rate").cast("double").alias("last_rate"),
        r2_double(ordered * F.col("last.purchase_rate")).alias("order_value"),
    )


def supplier_price_index(purchase_items: DataFrame, purchase_headers: DataFrame) -> DataFrame:
    """Each supplier's purchase rates per month against its first rates, weighted by quantity bought.

    A product's base is its average rate in the first month in which the supplier billed it.  Lines without
    a quantity, a bill or a bill date are left out.
    """
    h = purchase_headers.where("invoice_date IS NOT NULL").select(
        "purchase_id", "supplier_id", F.trunc("invoice_date", "month").alias("month")
    )
    lines = purchase_items.where("qty > 0").select("purchase_id", "product_id", "qty", "purchase_rate").join(h, "purchase_id")
    bought = lines.groupBy("supplier_id", "product_id", "month").agg(
        F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("purchase_rate")).alias("paid")
    )
    first = Window.partitionBy("supplier_id", "product_id").orderBy("month")
    rated = bought.withColumn("base", F.first(F.col("paid").cast("double") / F.col("qty").cast("double")).over(first))
    at_base = F.sum(F.col("qty").cast("double") * F.col("base"))
    return rated.groupBy("supplier_id", "month").agg(
        F.count("product_id").alias("products"), F.sum("qty").cast("double").alias("quantity"),
        F.when(at_base != 0, 100 * F.sum("paid").cast("double") / at_base).alias("price_index"),
    )


def recalled_batches(stock_batches: DataFrame, batch_nos=None, product_ids=None) -> DataFrame:
    """Batches with one of these printed lot numbers and the stock still on hand, also those never sold.

    Case and surrounding blanks do not count.  None stands for all lot numbers, or all products; a batch
    without a lot number is never recalled.  Both also take text such as 'A1,B2'.
    """
    as_list = lambda v: v.split(",") if isinstance(v, str) else list(v)
    lot = F.lower(F.trim("batch_no"))
    found = stock_batches.where(F.col("batch_no").isNotNull())
    if batch_nos is not None:
        found = found.where(lot.isin([str(n).strip(" ").lower() for n in as_list(batch_nos)]))
    if product_ids is not None:
        found = found.where(F.col("product_id").isin([int(i) for i in as_list(product_ids)]))
    return found.select("batch_id", "batch_no", "product_id", "purchase_id", "expiry_date", F.col("qty_available").cast("double").alias("on_hand"))


def batch_recall_trace(
    stock_batches: DataFrame, invoice_items: DataFrame, sales_headers: DataFrame, purchase_headers: DataFrame,
    batch_nos=None, product_ids=None,
) -> DataFrame:
    """Every sale line of a recalled batch with its customer, and the supplier the batch came from."""
    batches = _one_each(recalled_batches(stock_batches, batch_nos, product_ids), ["batch_id"], "batch_no", "product_id", "purchase_id")
    suppliers = _one_each(purchase_headers, ["purchase_id"], "supplier_id")
    batches = materialise(batches.join(suppliers, "purchase_id", "left").drop("purchase_id"), "recalled-batches")
    sold = invoice_items.select("invoice_item_id", "batch_id", F.col("invoice_id").alias("sale_id"), "quantity").join(batches, "batch_id")
    sales = _one_each(sales_headers, ["sale_id"], "invoice_no", "customer_name", "created_at")
    return sold.join(sales, "sale_id", "left").select(
        "invoice_item_id", "batch_id", "batch_no", "product_id", "supplier_id", "sale_id", "invoice_no", "customer_name",
        F.to_date("created_at").alias("sale_date"), F.col("quantity").cast("double").alias("quantity"),
    )


def sales_fact(
    invoice_items: DataFrame, sales_headers: DataFrame, products: DataFrame, categories: DataFrame,
    stock_batches: DataFrame, purchase_headers: DataFrame, suppliers: DataFrame, by_month: bool = False,
) -> DataFrame:
    """Every sale line with its invoice, product, category, batch supplier, cost and profit; what is unknown is NULL.

    The looked-up sides are written first: Spark then joins them by their real size, and splits a product or
    batch that holds a large share of all lines.

    ``by_month`` deals the lines to partitions by month of sale.  Amounts and category names come after that: the
    quantities, rates and ids they follow from take less room in a shuffle, and a shop's categories are few however
    much it sells.
    """
    sales = _one_each(sales_headers, ["sale_id"], "invoice_no", "created_at", "customer_name", "payment_mode")
    named = _one_each(products, ["product_id"], "product_name", "category_id")
    bought = _one_each(purchase_headers, ["purchase_id"], "supplier_id").join(
        _one_each(suppliers.withColumnRenamed("name", "supplier_name"), ["supplier_id"], "supplier_name"), "supplier_id", "left"
    )
    batches = _one_each(stock_batches, ["batch_id", "product_id"], "purchase_id", "purchase_rate").join(bought, "purchase_id", "left")
    lines = invoice_items.withColumnRenamed("invoice_id", "sale_id").drop("created_at")
    j = (
        lines.join(materialise(batches.drop("purchase_id"), "batch-suppliers"), ["batch_id", "product_id"], "left")
        .join(materialise(named, "product-names"), "product_id", "left")
        .join(sales.withColumn("sale_date", F.to_date("created_at")).drop("created_at"), "sale_id", "left")
    )
    if by_month:
        j = j.repartitionByRange(F.trunc("sale_date", "month"), "invoice_item_id")
    j = j.join(F.broadcast(_one_each(categories, ["category_id"], "category_name")), "category_id", "left")
    amount, cost = F.col("quantity") * F.col("selling_price"), F.col("quantity") * F.col("purchase_rate")
    return j.select(
        "invoice_item_id", "sale_id", "invoice_no", "sale_date", "customer_name", "payment_mode",
        "product_id", "product_name", "category_name", "batch_id", "supplier_id", "supplier_name",
        F.col("quantity").cast("double").alias("quantity"), amount.cast("double").alias("sales_amount"),
        (amount * zero_if_null("tax_percent") / 100).cast("double").alias("tax_amount"),
        cost.cast("double").alias("cost_amount"), (amount - cost).cast("double").alias("profit"),
    )


# --------------------------------------------------------------------------- jobs


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def purchase_order_proposal_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    names = ("products", "stock_batches", "invoice_items", "sales_headers", "purchase_items", "purchase_headers")
    return purchase_order_proposal(*_tables(spark, tables_dir, *names), as_of)


def supplier_price_index_job(spark: SparkSession, tables_dir: str):
    return supplier_price_index(*_tables(spark, tables_dir, "purchase_items", "purchase_headers"))


def batch_recall_trace_job(spark: SparkSession, tables_dir: str, batch_nos=None, product_ids=None):
    names = ("stock_batches", "invoice_items", "sales_headers", "purchase_headers")
    return batch_recall_trace(*_tables(spark, tables_dir, *names), batch_nos, product_ids)


def publish_sales_fact(spark: SparkSession, tables_dir: str, publish_root: str, months=None) -> int:
    """Write the sales table, or only the given ``months`` (such as '2024-11,2024-12'), which then replace their old rows.

    Rows lie together by month, so reading one month skips the files of all others.  Lines without a known sale have
    the month ''.  A month that has lost all its lines keeps its old rows.
    """
    names = ("invoice_items", "sales_headers", "products", "categories", "stock_batches", "purchase_headers", "suppliers")
    month = F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit(""))
    fact = sales_fact(*_tables(spark, tables_dir, *names), by_month=True).withColumn("sale_month", month)
    if months is not None:
        fact = fact.where(F.col("sale_month").isin(months.split(",") if isinstance(months, str) else list(months)))
    return publish_all({"sales_fact": fact.sortWithinPartitions("sale_month")}, publish_root, writer="sales fact", keyed={"sales_fact": "sale_month"})


def sales_fact_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None, months=None):
    """Write the sales table, or replace single months of one that stands in ``publish_root``, and read it."""
    root = publish_root or job_folder(spark, "sales_fact")
    publish_sales_fact(spark, tables_dir, root, months)
    return read_published(spark, root, "sales_fact").drop("sale_month", "v")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PURCHASE_ORDER_PROPOSAL_SQL = """
WITH u AS (SELECT product_id, SUM(COALESCE(qty_available, 0)) AS q FROM stock_batches
           WHERE expiry_date IS NULL OR expiry_date >= DATE '${as_of}' GROUP BY 1),
     s AS (SELECT product_id, SUM(COALESCE(quantity, 0)) AS q FROM invoice_items JOIN sales_headers ON sale_id = invoice_id
           WHERE CAST(sales_headers.created_at AS DATE) BETWEEN DATE '${as_of}' - 29 AND DATE '${as_of}' GROUP BY 1),
     l AS (SELECT i.product_id, h.supplier_id, i.purchase_rate FROM purchase_items i
           JOIN purchase_headers h ON h.purchase_id = i.purchase_id WHERE h.invoice_date <= DATE '${as_of}'
           QUALIFY row_number() OVER (PARTITION BY i.product_id ORDER BY h.invoice_date DESC, i.purchase_item_id DESC,
                                      h.supplier_id DESC NULLS LAST, i.purchase_rate DESC NULLS LAST) = 1),
     n AS (SELECT p.product_id, COALESCE(u.q, 0) AS usable, COALESCE(s.q, 0) AS sold,
                  COALESCE(p.min_stock_alert, 0) + COALESCE(s.q, 0) - COALESCE(u.q, 0) AS needed,
                  greatest(COALESCE(p.unit_per_pack, 1), 1) AS units
           FROM products p LEFT JOIN u ON u.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id)
SELECT n.product_id, CAST(usable AS DOUBLE) AS usable_qty, CAST(sold AS DOUBLE) AS sold_30d, CAST(needed AS DOUBLE) AS needed_qty,
       CAST(ceil(needed / units) AS BIGINT) AS packs, l.supplier_id, CAST(l.purchase_rate AS DOUBLE) AS last_rate,
       CAST(floor(CAST(ceil(needed / units) * units AS DECIMAL(18, 0)) * l.purchase_rate * 100 + 0.5) / 100 AS DOUBLE) AS order_value
FROM n LEFT JOIN l ON l.product_id = n.product_id WHERE needed > 0
"""

SUPPLIER_PRICE_INDEX_SQL = """
WITH b AS (SELECT h.supplier_id, i.product_id, date_trunc('month', h.invoice_date)::DATE AS month, SUM(i.qty) AS q,
                  SUM(i.qty * i.purchase_rate) AS paid
           FROM purchase_items i JOIN purchase_headers h ON h.purchase_id = i.purchase_id
           WHERE i.qty > 0 AND h.invoice_date IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, first_value(paid::DOUBLE / q::DOUBLE) OVER (PARTITION BY supplier_id, product_id ORDER BY month) AS base FROM b)
SELECT supplier_id, month, COUNT(product_id) AS products, CAST(SUM(q) AS DOUBLE) AS quantity,
       100 * CAST(SUM(paid) AS DOUBLE) / nullif(SUM(q::DOUBLE * base), 0) AS price_index
FROM r GROUP BY supplier_id, month
"""

_FIRST_ROWS = """
h AS (SELECT * FROM sales_headers WHERE sale_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {sale}) = 1),
pu AS (SELECT purchase_id, MIN(supplier_id) AS supplier_id FROM purchase_headers GROUP BY 1)"""

BATCH_RECALL_TRACE_SQL = f"""
WITH {_FIRST_ROWS.format(sale="invoice_no NULLS FIRST, customer_name NULLS FIRST, created_at NULLS FIRST")},
b AS (SELECT * FROM stock_batches WHERE batch_no IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY batch_no, product_id NULLS FIRST, purchase_id NULLS FIRST) = 1)
SELECT i.invoice_item_id, i.batch_id, b.batch_no, b.product_id, pu.supplier_id, i.invoice_id AS sale_id, h.invoice_no,
       h.customer_name, CAST(h.created_at AS DATE) AS sale_date, CAST(i.quantity AS DOUBLE) AS quantity
FROM invoice_items i JOIN b ON b.batch_id = i.batch_id LEFT JOIN pu ON pu.purchase_id = b.purchase_id
LEFT JOIN h ON h.sale_id = i.invoice_id
"""

SALES_FACT_SQL = f"""
WITH {_FIRST_ROWS.format(sale="invoice_no NULLS FIRST, created_at NULLS FIRST, customer_name NULLS FIRST, payment_mode NULLS FIRST")},
b AS (SELECT * FROM stock_batches
      QUALIFY row_number() OVER (PARTITION BY batch_id, product_id ORDER BY purchase_id NULLS FIRST, purchase_rate NULLS FIRST) = 1),
p AS (SELECT * FROM products
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS FIRST, category_id NULLS FIRST) = 1),
c AS (SELECT category_id, first(category_name ORDER BY category_name NULLS FIRST) AS category_name FROM categories GROUP BY 1),
s AS (SELECT supplier_id, first(name ORDER BY name NULLS FIRST) AS name FROM suppliers GROUP BY 1)
SELECT i.invoice_item_id, i.invoice_id AS sale_id, h.invoice_no, CAST(h.created_at AS DATE) AS sale_date, h.customer_name,
       h.payment_mode, i.product_id, p.product_name, c.category_name, i.batch_id, pu.supplier_id, s.name AS supplier_name,
       CAST(i.quantity AS DOUBLE) AS quantity, CAST(i.quantity * i.selling_price AS DOUBLE) AS sales_amount,
       CAST(i.quantity * i.selling_price * COALESCE(i.tax_percent, 0) * 0.01 AS DOUBLE) AS tax_amount,
       CAST(i.quantity * b.purchase_rate AS DOUBLE) AS cost_amount,
       CAST(i.quantity * i.selling_price - i.quantity * b.purchase_rate AS DOUBLE) AS profit
FROM invoice_items i LEFT JOIN h ON h.sale_id = i.invoice_id LEFT JOIN p ON p.product_id = i.product_id
LEFT JOIN c ON c.category_id = p.category_id LEFT JOIN b ON b.batch_id = i.batch_id AND b.product_id = i.product_id
LEFT JOIN pu ON pu.purchase_id = b.purchase_id LEFT JOIN s ON s.supplier_id = pu.supplier_id
"""
