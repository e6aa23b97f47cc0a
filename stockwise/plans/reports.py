"""Parameterised reports: sales, inventory, GST and profit, each as rows plus a one-row summary.

Summaries are aggregates over the already rounded report rows (so they add up
to what a reader sees), except the GST summary, which sums header amounts as
stored.  Amounts stay exact decimals until the final ``r2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.money import dec, r2, r2_double, zero_if_null
from stockwise.functions.params import parse_date
from stockwise.plans.common import DEFAULT_AS_OF, DEFAULT_FROM_DATE, DEFAULT_TO_DATE, checked_range, date_lit, on_days
from stockwise.sources.tables import read_table

EXPIRY_HORIZON_DAYS = 30


def _zero() -> F.Column:
    return F.lit(0)


# --------------------------------------------------------------------------- sales report


def sales_report_rows(sales_headers: DataFrame, from_date, to_date) -> DataFrame:
    """One row per sale invoice created in [from_date, to_date], newest first."""
    start, end = checked_range(from_date, to_date)
    h = sales_headers.where(on_days(F.col("created_at"), start, end))
    return h.select(
        "sale_id",
        "invoice_no",
        F.to_date("created_at").alias("sale_date"),
        F.coalesce("customer_name", F.lit("")).alias("customer"),
        F.coalesce("payment_mode", F.lit("")).alias("payment_mode"),
        r2_double(zero_if_null("subtotal")).alias("taxable_amount"),
        r2_double(zero_if_null("gst_amount")).alias("gst_amount"),
        r2_double(zero_if_null("total_amount")).alias("grand_total"),
        "created_at",
    ).orderBy(F.desc("created_at"), F.desc("sale_id")).drop("created_at")


def sales_report_summary(sales_headers: DataFrame, from_date, to_date) -> DataFrame:
    """Totals over the rounded rows of the sales report; exactly one row."""
    start, end = checked_range(from_date, to_date)
    h = sales_headers.where(on_days(F.col("created_at"), start, end)).select(
        r2(zero_if_null("total_amount")).alias("g"), r2(zero_if_null("gst_amount")).alias("t")
    )
    agg = h.agg(
        F.coalesce(F.sum("g"), _zero()).alias("sum_g"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("t"), _zero()).alias("sum_t"),
    )
    return agg.select(
        r2_double("sum_g").alias("total_sales"),
        F.col("n").cast("bigint").alias("total_invoices"),
        r2_double("sum_t").alias("total_gst"),
        F.when(F.col("n") > 0, r2_double(F.col("sum_g") / F.col("n"))).otherwise(F.lit(0.0)).alias(
            "average_invoice_value"
        ),
    )


# --------------------------------------------------------------------------- inventory report


def inventory_status(expiry, qty, threshold, as_of) -> F.Column:
    """Stock status of one batch; the first rule that holds wins."""
    day = date_lit(as_of)
    return (
        F.when(expiry.isNotNull() & (expiry < day), F.lit("Expired"))
        .when(expiry.isNotNull() & (expiry <= F.date_add(day, EXPIRY_HORIZON_DAYS)), F.lit("Expiring Soon"))
        .when(qty == 0, F.lit("Out of Stock"))
        .when(qty <= threshold, F.lit("Low Stock"))
        .otherwise(F.lit("In Stock"))
    )


def _inventory_base(stock_batches: DataFrame, products: DataFrame, as_of) -> DataFrame:
    parse_date(as_of, "as_of")
    p = products.select("product_id", "product_name", "min_stock_alert")
    b = stock_batches.select(
        "batch_id", "product_id", "batch_no", "expiry_date", "qty_available", "purchase_rate", "sale_rate"
    )
    j = b.join(p, "product_id", "inner")
    qty = zero_if_null("qty_available")
    return j.select(
        "batch_id",
        "product_id",
        "product_name",
        F.coalesce("batch_no", F.lit("")).alias("batch_no"),
        "expiry_date",
        qty.alias("qty"),
        r2(zero_if_null("purchase_rate")).alias("purchase_rate_r"),
        r2(zero_if_null("sale_rate")).alias("selling_price_r"),
        r2(qty * zero_if_null("purchase_rate")).alias("stock_value_r"),
        inventory_status(F.col("expiry_date"), qty, zero_if_null("min_stock_alert"), as_of).alias("status"),
    )


def inventory_report_rows(stock_batches: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """One row per batch of a known product with value and stock status as of a date."""
    base = _inventory_base(stock_batches, products, as_of)
    return base.select(
        "batch_id",
        "product_id",
        "product_name",
        "batch_no",
        "expiry_date",
        F.col("qty").cast("double").alias("available_qty"),
        F.col("purchase_rate_r").cast("double").alias("purchase_rate"),
        F.col("selling_price_r").cast("double").alias("selling_price"),
        F.col("stock_value_r").cast("double").alias("stock_value"),
        "status",
    ).orderBy("product_name", "expiry_date", "batch_no", "batch_id")


def inventory_report_summary(stock_batches: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Distinct products, total stock value and status counts over the inventory rows."""
    base = _inventory_base(stock_batches, products, as_of)
    agg = base.agg(
        F.countDistinct("product_id").alias("total_products"),
        F.coalesce(F.sum("stock_value_r"), _zero()).alias("v"),
        F.count_if(F.col("status") == "Low Stock").alias("low"),
        F.count_if(F.col("status").isin("Expired", "Expiring Soon")).alias("exp"),
    )
    return agg.select(
        F.col("total_products").cast("bigint").alias("total_products"),
        r2_double("v").alias("total_stock_value"),
        F.coalesce(F.col("low"), F.lit(0)).cast("bigint").alias("low_stock_items"),
        F.coalesce(F.col("exp"), F.lit(0)).cast("bigint").alias("expired_expiring_items"),
    )


# --------------------------------------------------------------------------- GST report


def gst_report_rows(invoice_items: DataFrame, sales_headers: DataFrame, from_date, to_date) -> DataFrame:
    """Per invoice and raw tax rate: taxable amount, CGST and SGST halves, total.

    NULL and 0 tax on one invoice stay two groups (``tax_is_null`` tells them apart).
    """
    start, end = checked_range(from_date, to_date)
    h = sales_headers.where(on_days(F.col("created_at"), start, end)).select(
        "sale_id", "invoice_no", "created_at"
    )
    i = invoice_items.select(
        F.col("invoice_id").alias("sale_id"), "quantity", "selling_price", "tax_percent"
    )
    amount = zero_if_null("quantity") * zero_if_null("selling_price")
    g = zero_if_null("tax_percent")
    j = i.join(h, "sale_id", "inner")
    agg = j.groupBy("sale_id", "tax_percent").agg(
        F.first("invoice_no").alias("invoice_no"),
        F.max("created_at").alias("created_at"),
        F.sum(amount).alias("taxable"),
        F.sum(amount * g * dec("0.005", 4, 3)).alias("half_tax"),
        F.sum(amount + amount * g * dec("0.01", 3, 2)).alias("total"),
    )
    return agg.select(
        "sale_id",
        F.col("tax_percent").isNull().alias("tax_is_null"),
        "invoice_no",
        F.to_date("created_at").alias("sale_date"),
        zero_if_null("tax_percent").cast("double").alias("gst_percent"),
        r2_double("taxable").alias("taxable_amount"),
        r2_double("half_tax").alias("cgst"),
        r2_double("half_tax").alias("sgst"),
        F.lit(0.0).alias("igst"),
        r2_double("total").alias("total"),
        "created_at",
    ).orderBy(F.desc("created_at"), "invoice_no", "gst_percent", "tax_is_null").drop("created_at")


def gst_report_summary(
    sales_headers: DataFrame, purchase_headers: DataFrame, from_date, to_date
) -> DataFrame:
    """Output GST from sales headers, input GST from purchase bills, net payable; one row.

    Both sides are tagged and unioned, then reduced by one global aggregate, so
    no join of the two sides is needed.
    """
    start, end = checked_range(from_date, to_date)
    z = F.lit(0).cast("decimal(16,4)")
    s = sales_headers.where(on_days(F.col("created_at"), start, end)).select(
        zero_if_null("subtotal").cast("decimal(16,4)").alias("taxable"),
        zero_if_null("gst_amount").cast("decimal(16,4)").alias("out_gst"),
        z.alias("in_gst"),
    )
    p = purchase_headers.where(
        F.col("invoice_date").between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"))
    ).select(z.alias("taxable"), z.alias("out_gst"), zero_if_null("gst_total").cast("decimal(16,4)").alias("in_gst"))
    agg = s.unionByName(p).agg(
        F.coalesce(F.sum("taxable"), _zero()).alias("taxable"),
        F.coalesce(F.sum("out_gst"), _zero()).alias("out_gst"),
        F.coalesce(F.sum("in_gst"), _zero()).alias("in_gst"),
    )
    return agg.select(
        r2_double("taxable").alias("taxable_sales"),
        r2_double("out_gst").alias("output_gst"),
        r2_double("in_gst").alias("input_gst"),
        r2_double(r2("out_gst") - r2("in_gst")).alias("net_gst_payable"),
    )


# --------------------------------------------------------------------------- profit report


def _profit_groups(
    invoice_items: DataFrame, sales_headers: DataFrame, products: DataFrame, stock_batches: DataFrame, start, end
) -> DataFrame:
    h = sales_headers.where(on_days(F.col("created_at"), start, end)).select(F.col("sale_id").alias("invoice_id"))
    i = invoice_items.select("invoice_id", "product_id", "batch_id", "quantity", "selling_price")
    b = stock_batches.select("batch_id", "product_id", "purchase_rate")
    q = zero_if_null("quantity")
    sales = q * zero_if_null("selling_price")
    cost = q * zero_if_null("purchase_rate")
    # Lines are reduced to one row per product before the product table is joined (its name only).
    per_product = (
        i.join(h, "invoice_id")
        .join(b, ["batch_id", "product_id"])
        .groupBy("product_id")
        .agg(F.sum(q).alias("qty"), F.sum(sales).alias("sales"), F.sum(cost).alias("cost"), F.sum(sales - cost).alias("profit"))
        .where(F.col("qty") > 0)
    )
    return per_product.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id",
        "product_name",
        "qty",
        r2("sales").alias("sales_r"),
        r2("cost").alias("cost_r"),
        r2("profit").alias("profit_r"),
    )


def profit_report_rows(
    invoice_items: DataFrame, sales_headers: DataFrame, products: DataFrame, stock_batches: DataFrame, from_date, to_date
) -> DataFrame:
    """Per product sold in range: quantity, sales, cost at batch purchase rate, profit, margin."""
    start, end = checked_range(from_date, to_date)
    g = _profit_groups(invoice_items, sales_headers, products, stock_batches, start, end)
    return g.select(
        "product_id",
        "product_name",
        F.col("qty").cast("double").alias("qty_sold"),
        F.col("sales_r").cast("double").alias("sales_amount"),
        F.col("cost_r").cast("double").alias("cost_amount"),
        F.col("profit_r").cast("double").alias("profit"),
        F.when(F.col("sales_r") != 0, r2_double(F.col("profit_r") * 100 / F.col("sales_r")))
        .otherwise(F.lit(0.0))
        .alias("margin_percent"),
    ).orderBy(F.desc("profit"), "product_name", "product_id")


def profit_report_summary(
    invoice_items: DataFrame, sales_headers: DataFrame, products: DataFrame, stock_batches: DataFrame, from_date, to_date
) -> DataFrame:
    """Revenue, cost, gross profit and margin over the rounded profit rows; one row."""
    start, end = checked_range(from_date, to_date)
    g = _profit_groups(invoice_items, sales_headers, products, stock_batches, start, end)
    agg = g.agg(F.coalesce(F.sum("sales_r"), _zero()).alias("s"), F.coalesce(F.sum("cost_r"), _zero()).alias("c"))
    return agg.select(
        r2_double("s").alias("total_revenue"),
        r2_double("c").alias("total_cost"),
        r2_double(F.col("s") - F.col("c")).alias("gross_profit"),
        F.when(F.col("s") != 0, r2_double(r2(F.col("s") - F.col("c")) * 100 / F.col("s")))
        .otherwise(F.lit(0.0))
        .alias("profit_margin_percent"),
    )


# --------------------------------------------------------------------------- jobs


def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def sales_report_rows_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    return sales_report_rows(*_t(spark, tables_dir, "sales_headers"), from_date, to_date)


def sales_report_summary_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    return sales_report_summary(*_t(spark, tables_dir, "sales_headers"), from_date, to_date)


def inventory_report_rows_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    return inventory_report_rows(*_t(spark, tables_dir, "stock_batches", "products"), as_of)


def inventory_report_summary_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    return inventory_report_summary(*_t(spark, tables_dir, "stock_batches", "products"), as_of)


def gst_report_rows_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    return gst_report_rows(*_t(spark, tables_dir, "invoice_items", "sales_headers"), from_date, to_date)


def gst_report_summary_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    return gst_report_summary(*_t(spark, tables_dir, "sales_headers", "purchase_headers"), from_date, to_date)


def profit_report_rows_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    t = _t(spark, tables_dir, "invoice_items", "sales_headers", "products", "stock_batches")
    return profit_report_rows(*t, from_date, to_date)


def profit_report_summary_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    t = _t(spark, tables_dir, "invoice_items", "sales_headers", "products", "stock_batches")
    return profit_report_summary(*t, from_date, to_date)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_IN_RANGE = "CAST(created_at AS DATE) BETWEEN DATE '${from_date}' AND DATE '${to_date}'"

SALES_REPORT_ROWS_SQL = f"""
SELECT sale_id, invoice_no, CAST(created_at AS DATE) AS sale_date,
       COALESCE(customer_name, '') AS customer, COALESCE(payment_mode, '') AS payment_mode,
       CAST(floor(COALESCE(subtotal, 0) * 100 + 0.5) * 0.01 AS DOUBLE) AS taxable_amount,
       CAST(floor(COALESCE(gst_amount, 0) * 100 + 0.5) * 0.01 AS DOUBLE) AS gst_amount,
       CAST(floor(COALESCE(total_amount, 0) * 100 + 0.5) * 0.01 AS DOUBLE) AS grand_total
FROM sales_headers WHERE {_IN_RANGE}
ORDER BY created_at DESC, sale_id DESC
"""

SALES_REPORT_SUMMARY_SQL = f"""
WITH r AS (
  SELECT floor(COALESCE(total_amount, 0) * 100 + 0.5) * 0.01 AS g,
         floor(COALESCE(gst_amount, 0) * 100 + 0.5) * 0.01 AS t
  FROM sales_headers WHERE {_IN_RANGE})
SELECT CAST(floor(COALESCE(SUM(g), 0) * 100 + 0.5) * 0.01 AS DOUBLE) AS total_sales,
       COUNT(*) AS total_invoices,
       CAST(floor(COALESCE(SUM(t), 0) * 100 + 0.5) * 0.01 AS DOUBLE) AS total_gst,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE CAST(floor(SUM(g) / COUNT(*) * 100 + 0.5) * 0.01 AS DOUBLE) END AS average_invoice_value
FROM r
"""

_INVENTORY_BASE = """
SELECT b.batch_id, b.product_id, p.product_name, COALESCE(b.batch_no, '') AS batch_no, b.expiry_date,
       COALESCE(b.qty_available, 0) AS qty,
       floor(COALESCE(b.purchase_rate, 0) * 100 + 0.5) * 0.01 AS pr,
       floor(COALESCE(b.sale_rate, 0) * 100 + 0.5) * 0.01 AS sr,
       floor(COALESCE(b.qty_available, 0) * COALESCE(b.purchase_rate, 0) * 100 + 0.5) * 0.01 AS sv,
       CASE WHEN b.expiry_date IS NOT NULL AND b.expiry_date < DATE '${as_of}' THEN 'Expired'
            WHEN b.expiry_date IS NOT NULL AND b.expiry_date <= DATE '${as_of}' + 30 THEN 'Expiring Soon'
            WHEN COALESCE(b.qty_available, 0) = 0 THEN 'Out of Stock'
            WHEN COALESCE(b.qty_available, 0) <= COALESCE(p.min_stock_alert, 0) THEN 'Low Stock'
            ELSE 'In Stock' END AS status
FROM stock_batches b JOIN products p ON p.product_id = b.product_id
"""

INVENTORY_REPORT_ROWS_SQL = f"""
WITH r AS ({_INVENTORY_BASE})
SELECT batch_id, product_id, product_name, batch_no, expiry_date, CAST(qty AS DOUBLE) AS available_qty,
       CAST(pr AS DOUBLE) AS purchase_rate, CAST(sr AS DOUBLE) AS selling_price, CAST(sv AS DOUBLE) AS stock_value,
       status
FROM r ORDER BY product_name, expiry_date NULLS FIRST, batch_no, batch_id
"""

INVENTORY_REPORT_SUMMARY_SQL = f"""
WITH r AS ({_INVENTORY_BASE})
SELECT COUNT(DISTINCT product_id) AS total_products,
       CAST(floor(COALESCE(SUM(sv), 0) * 100 + 0.5) * 0.01 AS DOUBLE) AS total_stock_value,
       COUNT(*) FILTER (WHERE status = 'Low Stock') AS low_stock_items,
       COUNT(*) FILTER (WHERE status IN ('Expired', 'Expiring Soon')) AS expired_expiring_items
FROM r
"""

GST_REPORT_ROWS_SQL = """
WITH l AS (
  SELECT h.sale_id, h.invoice_no, h.created_at, i.tax_percent,
         COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0) AS amt, COALESCE(i.tax_percent, 0) AS g
  FROM invoice_items i JOIN sales_headers h ON h.sale_id = i.invoice_id
  WHERE CAST(h.created_at AS DATE) BETWEEN DATE '${from_date}' AND DATE '${to_date}')
SELECT sale_id, tax_percent IS NULL AS tax_is_null, MIN(invoice_no) AS invoice_no,
       CAST(MAX(created_at) AS DATE) AS sale_date, CAST(COALESCE(tax_percent, 0) AS DOUBLE) AS gst_percent,
       CAST(floor(SUM(amt) * 100 + 0.5) * 0.01 AS DOUBLE) AS taxable_amount,
       CAST(floor(SUM(amt * g * 0.005) * 100 + 0.5) * 0.01 AS DOUBLE) AS cgst,
       CAST(floor(SUM(amt * g * 0.005) * 100 + 0.5) * 0.01 AS DOUBLE) AS sgst,
       0.0 AS igst,
       CAST(floor(SUM(amt + amt * g * 0.01) * 100 + 0.5) * 0.01 AS DOUBLE) AS total
FROM l GROUP BY sale_id, tax_percent
"""

GST_REPORT_SUMMARY_SQL = f"""
WITH s AS (SELECT COALESCE(SUM(subtotal), 0) AS taxable, COALESCE(SUM(gst_amount), 0) AS out_gst
           FROM sales_headers WHERE {_IN_RANGE}),
     p AS (SELECT COALESCE(SUM(gst_total), 0) AS in_gst FROM purchase_headers
           WHERE invoice_date BETWEEN DATE '${{from_date}}' AND DATE '${{to_date}}')
SELECT CAST(floor(taxable * 100 + 0.5) * 0.01 AS DOUBLE) AS taxable_sales,
       CAST(floor(out_gst * 100 + 0.5) * 0.01 AS DOUBLE) AS output_gst,
       CAST(floor(in_gst * 100 + 0.5) * 0.01 AS DOUBLE) AS input_gst,
       CAST(floor((floor(out_gst * 100 + 0.5) * 0.01 - floor(in_gst * 100 + 0.5) * 0.01) * 100 + 0.5) * 0.01 AS DOUBLE)
         AS net_gst_payable
FROM s, p
"""

_PROFIT_BASE = """
SELECT i.product_id, p.product_name, SUM(COALESCE(i.quantity, 0)) AS qty,
       floor(SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0)) * 100 + 0.5) * 0.01 AS s,
       floor(SUM(COALESCE(i.quantity, 0) * COALESCE(b.purchase_rate, 0)) * 100 + 0.5) * 0.01 AS c,
       floor(SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0)
                 - COALESCE(i.quantity, 0) * COALESCE(b.purchase_rate, 0)) * 100 + 0.5) * 0.01 AS pr
FROM invoice_items i
JOIN sales_headers h ON h.sale_id = i.invoice_id
JOIN products p ON p.product_id = i.product_id
JOIN stock_batches b ON b.batch_id = i.batch_id AND b.product_id = i.product_id
WHERE CAST(h.created_at AS DATE) BETWEEN DATE '${from_date}' AND DATE '${to_date}'
GROUP BY i.product_id, p.product_name
HAVING SUM(COALESCE(i.quantity, 0)) > 0
"""

PROFIT_REPORT_ROWS_SQL = f"""
WITH r AS ({_PROFIT_BASE})
SELECT product_id, product_name, CAST(qty AS DOUBLE) AS qty_sold, CAST(s AS DOUBLE) AS sales_amount,
       CAST(c AS DOUBLE) AS cost_amount, CAST(pr AS DOUBLE) AS profit,
       CASE WHEN s = 0 THEN 0.0 ELSE CAST(floor(pr / s * 100 * 100 + 0.5) * 0.01 AS DOUBLE) END AS margin_percent
FROM r ORDER BY pr DESC, product_name, product_id
"""

PROFIT_REPORT_SUMMARY_SQL = f"""
WITH r AS ({_PROFIT_BASE}), t AS (SELECT COALESCE(SUM(s), 0) AS s, COALESCE(SUM(c), 0) AS c FROM r)
SELECT CAST(floor(s * 100 + 0.5) * 0.01 AS DOUBLE) AS total_revenue,
       CAST(floor(c * 100 + 0.5) * 0.01 AS DOUBLE) AS total_cost,
       CAST(floor((s - c) * 100 + 0.5) * 0.01 AS DOUBLE) AS gross_profit,
       CASE WHEN s = 0 THEN 0.0
            ELSE CAST(floor(floor((s - c) * 100 + 0.5) * 0.01 / s * 100 * 100 + 0.5) * 0.01 AS DOUBLE) END
         AS profit_margin_percent
FROM t
"""
