"""Business analytics over the posted tables: tax returns, category and supplier views, stock health,
customer activity, basket pairs and ABC classes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.money import dec, r2, r2_double, zero_if_null
from stockwise.functions.params import parse_date
from stockwise.functions.text import spaced_key
from stockwise.operators.ordered import running_totals_within
from stockwise.plans.common import DEFAULT_AS_OF, DEFAULT_FROM_DATE, DEFAULT_TO_DATE, checked_range, date_lit, on_days
from stockwise.session import ensure_checkpoint_dir
from stockwise.sources.tables import read_table

DEFAULT_MIN_INVOICES = 20
DEFAULT_DEAD_DAYS = 90
DEFAULT_HORIZON_DAYS = 30
COVER_WINDOW_DAYS = 30


def _zero():
    """Zero without a scale of its own, so that a sum beside it keeps every digit until it is rounded."""
    return F.lit(0)


def _lines_in_range(invoice_items: DataFrame, sales_headers: DataFrame, start, end, *cols) -> DataFrame:
    h = sales_headers.where(on_days(F.col("created_at"), start, end)).select(F.col("sale_id").alias("invoice_id"))
    return invoice_items.select("invoice_id", *cols).join(h, "invoice_id")


def supplier_purchase_summary(
    purchase_headers: DataFrame, purchase_items: DataFrame, suppliers: DataFrame, from_date, to_date
) -> DataFrame:
    """Per supplier over a bill-date range: bills, lines, distinct products and amounts."""
    start, end = checked_range(from_date, to_date)
    h = purchase_headers.where(F.col("invoice_date").between(date_lit(start), date_lit(end)))
    heads = h.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("invoice_date").alias("first_bill"),
        F.max("invoice_date").alias("last_bill"),
        F.sum(zero_if_null("subtotal")).alias("subtotal"),
        F.sum(zero_if_null("gst_total")).alias("input_gst"),
        F.sum(zero_if_null("total_amount")).alias("total"),
    )
    lines = (
        purchase_items.select("purchase_id", "product_id")
        .join(h.select("purchase_id", "supplier_id"), "purchase_id")
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("product_id").alias("products"))
    )
    s = suppliers.select("supplier_id", "name", "gstin")
    j = heads.join(lines, "supplier_id", "left").join(s, "supplier_id", "left")
    return j.select(
        "supplier_id", "name", "gstin", F.col("purchases").cast("bigint"), "first_bill", "last_bill",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        r2_double("subtotal").alias("subtotal"), r2_double("input_gst").alias("input_gst"), r2_double("total").alias("total"),
    )


def stock_cover_days(stock_batches: DataFrame, invoice_items: DataFrame, sales_headers: DataFrame, as_of) -> DataFrame:
    """Usable stock per product and the days it lasts at the last 30 days' average daily sales."""
    day = parse_date(as_of, "as_of")
    usable = (
        stock_batches.where(F.col("expiry_date").isNull() | (F.col("expiry_date") >= date_lit(day)))
        .groupBy("product_id")
        .agg(F.sum(zero_if_null("qty_available")).alias("usable_qty"))
    )
    start = day - _dt.timedelta(days=COVER_WINDOW_DAYS - 1)
    sold = (
        _lines_in_range(invoice_items, sales_headers, start, day, "product_id", "quantity")
        .groupBy("product_id")
        .agg(F.sum(zero_if_null("quantity")).alias("sold_30d"))
    )
    j = usable.join(sold, "product_id", "full_outer").select(
        "product_id",
        F.coalesce("usable_qty", F.lit(0)).cast("double").alias("usable_qty"),
        F.coalesce("sold_30d", F.lit(0)).cast("double").alias("sold_30d"),
    )
    j = j.where((F.col("usable_qty") > 0) | (F.col("sold_30d") > 0))
    avg = F.col("sold_30d") / F.lit(float(COVER_WINDOW_DAYS))
    return j.select(
        "product_id", "usable_qty", "sold_30d", avg.alias("avg_daily"),
        F.when(F.col("sold_30d") != 0, F.col("usable_qty") / avg).alias("cover_days"),
    )


def monthly_gst_summary(sales_headers: DataFrame, purchase_headers: DataFrame) -> DataFrame:
    """GST return figures for every month with a sale or a purchase bill."""
    z = F.lit(0).cast("decimal(16,4)")
    s = sales_headers.select(
        F.trunc(F.to_date("created_at"), "month").alias("month"),
        zero_if_null("subtotal").cast("decimal(16,4)").alias("taxable"),
        zero_if_null("gst_amount").cast("decimal(16,4)").alias("out_gst"),
        z.alias("in_gst"),
    )
    p = purchase_headers.select(
        F.trunc("invoice_date", "month").alias("month"), z.alias("taxable"), z.alias("out_gst"),
        zero_if_null("gst_total").cast("decimal(16,4)").alias("in_gst"),
    )
    g = s.unionByName(p).where(F.col("month").isNotNull()).groupBy("month").agg(
        F.sum("taxable").alias("taxable"), F.sum("out_gst").alias("out_gst"), F.sum("in_gst").alias("in_gst")
    )
    return g.select(
        "month", r2_double("taxable").alias("taxable_sales"), r2_double("out_gst").alias("output_gst"),
        r2_double("in_gst").alias("input_gst"), r2_double(r2("out_gst") - r2("in_gst")).alias("net_gst_payable"),
    )


def gst_hsn_summary(invoice_items: DataFrame, sales_headers: DataFrame, products: DataFrame, from_date, to_date) -> DataFrame:
    """Sale lines in range by HSN code and tax rate: lines, quantity, taxable value and tax."""
    start, end = checked_range(from_date, to_date)
    lines = _lines_in_range(invoice_items, sales_headers, start, end, "product_id", "quantity", "selling_price", "tax_percent")
    amount = zero_if_null("quantity") * zero_if_null("selling_price")
    # Reduce lines per (product, rate) first; the product table then adds one HSN code per product.
    per_product = lines.groupBy("product_id", zero_if_null("tax_percent").alias("g")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(zero_if_null("quantity")).alias("quantity"),
        F.sum(amount).alias("taxable"),
        F.sum(amount * zero_if_null("tax_percent") * dec("0.01", 3, 2)).alias("tax"),
    )
    j = per_product.join(products.select("product_id", "hsn_code"), "product_id", "left")
    g = j.groupBy(F.coalesce(F.trim("hsn_code"), F.lit("")).alias("hsn_code"), "g").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("taxable").alias("taxable"),
        F.sum("tax").alias("tax"),
    )
    return g.select(
        "hsn_code", F.col("g").cast("double").alias("gst_percent"), F.col("lines").cast("bigint"),
        F.col("quantity").cast("double"), r2_double("taxable").alias("taxable_value"),
        r2_double(F.coalesce("tax", _zero())).alias("tax_amount"),
    )


def sales_by_category(
    invoice_items: DataFrame, sales_headers: DataFrame, products: DataFrame, categories: DataFrame, from_date, to_date
) -> DataFrame:
    """Sale lines in range per product category; unknown or missing categories form one NULL row."""
    start, end = checked_range(from_date, to_date)
    lines = _lines_in_range(invoice_items, sales_headers, start, end, "product_id", "quantity", "selling_price")
    c = categories.select("category_id", "category_name")
    pc = products.select("product_id", "category_id").join(c, "category_id")
    j = lines.join(pc, "product_id", "left")
    g = j.groupBy("category_id", "category_name").agg(
        F.countDistinct("invoice_id").alias("invoices"),
        F.sum(zero_if_null("quantity")).alias("quantity"),
        F.sum(zero_if_null("quantity") * zero_if_null("selling_price")).alias("sales"),
    )
    return g.select(
        F.col("category_id").cast("int"), "category_name", F.col("invoices").cast("bigint"),
        F.col("quantity").cast("double"), r2_double("sales").alias("sales_amount"),
    )


def daily_sales_series(sales_headers: DataFrame, from_date, to_date) -> DataFrame:
    """Every date of the range with its sales, invoice count and trailing seven-day total.

    The spine holds one row per calendar day of the range, so the trailing
    window runs over day totals, never over sale rows.
    """
    start, end = checked_range(from_date, to_date)
    lead = start - _dt.timedelta(days=6)
    per_day = (
        sales_headers.where(on_days(F.col("created_at"), lead, end))
        .groupBy(F.to_date("created_at").alias("sale_date"))
        .agg(F.sum(zero_if_null("total_amount")).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    spine = sales_headers.sparkSession.range(1).select(
        F.explode(F.sequence(date_lit(lead), date_lit(end))).alias("sale_date")
    )
    j = spine.join(per_day, "sale_date", "left").select(
        "sale_date", F.coalesce("s", _zero()).alias("s"), F.coalesce("n", F.lit(0)).alias("n")
    )
    w = Window.orderBy("sale_date").rowsBetween(-6, 0)
    out = j.select("sale_date", "s", "n", F.sum("s").over(w).alias("r"))
    return out.where(F.col("sale_date") >= date_lit(start)).select(
        "sale_date", F.col("s").cast("double").alias("day_sales"), F.col("n").cast("bigint").alias("invoices"),
        F.col("r").cast("double").alias("rolling_7d_sales"),
    ).orderBy("sale_date")


def expiry_value_at_risk(stock_batches: DataFrame, products: DataFrame, as_of, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Per product, stock already expired or expiring within the horizon, valued at purchase rate."""
    day = date_lit(as_of)
    e = F.col("expiry_date")
    b = stock_batches.where((F.col("qty_available") > 0) & e.isNotNull())
    expired = e < day
    expiring = (e >= day) & (e <= F.date_add(day, int(horizon_days)))
    q = F.col("qty_available")
    v = q * zero_if_null("purchase_rate")
    g = b.where(expired | expiring).groupBy("product_id").agg(
        F.sum(F.when(expired, q)).alias("xq"), F.sum(F.when(expired, v)).alias("xv"),
        F.sum(F.when(expiring, q)).alias("sq"), F.sum(F.when(expiring, v)).alias("sv"),
    )
    j = g.join(products.select("product_id", "product_name"), "product_id", "left")
    return j.select(
        "product_id", "product_name",
        F.coalesce("xq", F.lit(0)).cast("double").alias("expired_qty"),
        r2_double(F.coalesce("xv", _zero())).alias("expired_value"),
        F.coalesce("sq", F.lit(0)).cast("double").alias("expiring_qty"),
        r2_double(F.coalesce("sv", _zero())).alias("expiring_value"),
    )


def dead_stock(
    stock_batches: DataFrame, invoice_items: DataFrame, sales_headers: DataFrame, products: DataFrame, as_of,
    days: int = DEFAULT_DEAD_DAYS,
) -> DataFrame:
    """Products holding stock with no sale in the ``days`` before as_of, with their last sale date."""
    day = parse_date(as_of, "as_of")
    stock = stock_batches.groupBy("product_id").agg(
        F.sum(zero_if_null("qty_available")).alias("stock_qty"),
        F.sum(zero_if_null("qty_available") * zero_if_null("purchase_rate")).alias("value"),
    )
    h = sales_headers.where(F.col("created_at") < F.lit((day + _dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz"))
    last = (
        invoice_items.select("invoice_id", "product_id")
        .join(h.select(F.col("sale_id").alias("invoice_id"), F.to_date("created_at").alias("d")), "invoice_id")
        .groupBy("product_id")
        .agg(F.max("d").alias("last_sale_date"))
    )
    cutoff = date_lit(day - _dt.timedelta(days=int(days)))
    j = stock.where(F.col("stock_qty") > 0).join(last, "product_id", "left")
    j = j.where(F.col("last_sale_date").isNull() | (F.col("last_sale_date") <= cutoff))
    j = j.join(products.select("product_id", "product_name"), "product_id", "left")
    return j.select(
        "product_id", "product_name", F.col("stock_qty").cast("double"), r2_double("value").alias("stock_value"),
        "last_sale_date",
    )


def abc_classification(invoice_items: DataFrame, sales_headers: DataFrame, from_date, to_date) -> DataFrame:
    """A/B/C classes by cumulative revenue share (A below 80 %, B below 95 % before the product).

    Rank and cumulative revenue come from skew-safe ordered scans over the
    whole product list, so no single task has to sort every product.
    """
    start, end = checked_range(from_date, to_date)
    lines = _lines_in_range(invoice_items, sales_headers, start, end, "product_id", "quantity", "selling_price")
    rev = (
        lines.groupBy("product_id")
        .agg(F.sum(zero_if_null("quantity") * zero_if_null("selling_price")).alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    order = [F.desc("revenue"), F.asc("product_id")]
    cum = running_totals_within(rev, keys=[], order=order, values={"rank": F.lit(1), "cum": F.col("revenue")})
    total = rev.agg(F.sum("revenue")).scalar()
    share = F.col("revenue").cast("double") / total.cast("double")
    before = (F.col("cum") - F.col("revenue")).cast("double") / total.cast("double")
    out = cum.select("product_id", "revenue", "rank", share.alias("share"), before.alias("cum_share_before"))
    return out.select(
        "product_id", F.col("revenue").cast("double"), F.col("rank").cast("bigint"), "share", "cum_share_before",
        F.when(F.col("cum_share_before") < 0.80, "A").when(F.col("cum_share_before") < 0.95, "B").otherwise("C").alias("class"),
    )


def product_pairs(invoice_items: DataFrame, min_invoices: int = DEFAULT_MIN_INVOICES) -> DataFrame:
    """Product pairs on at least ``min_invoices`` common invoices, with support and confidences.

    Apriori pruning: a pair can only reach the threshold when both products do,
    so only lines of frequent products are paired, and only within one invoice.
    """
    # The distinct (invoice, product) baskets feed four consumers, so they are materialised once.
    ensure_checkpoint_dir(invoice_items.sparkSession)
    baskets = (
        invoice_items.select("invoice_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    ).checkpoint(eager=True)
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_product.where(F.col("n") >= int(min_invoices))
    fb = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = fb.select("invoice_id", F.col("product_id").alias("product_a"))
    b = fb.select("invoice_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "invoice_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(F.col("invoices") >= int(min_invoices))
    )
    n_invoices = baskets.select("invoice_id").distinct().agg(F.count(F.lit(1))).scalar()
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    j = pairs.join(na, "product_a").join(nb, "product_b")
    return j.select(
        "product_a", "product_b", F.col("invoices").cast("bigint"),
        (F.col("invoices") / n_invoices.cast("double")).alias("support"),
        (F.col("invoices") / F.col("na").cast("double")).alias("confidence_a"),
        (F.col("invoices") / F.col("nb").cast("double")).alias("confidence_b"),
    )


def customer_activity(sales_headers: DataFrame) -> DataFrame:
    """Per named customer (case and spacing ignored): first/last sale, invoices, active days, spend."""
    k = spaced_key("customer_name")
    h = sales_headers.where(k != "").select(
        k.alias("customer_key"), "created_at", "total_amount"
    )
    g = h.groupBy("customer_key").agg(
        F.min("created_at").alias("first_sale_at"), F.max("created_at").alias("last_sale_at"),
        F.count(F.lit(1)).alias("invoices"), F.countDistinct(F.to_date("created_at")).alias("active_days"),
        F.sum(zero_if_null("total_amount")).alias("spent"),
    )
    return g.select(
        "customer_key", "first_sale_at", "last_sale_at", F.col("invoices").cast("bigint"),
        F.col("active_days").cast("bigint"), r2_double(F.coalesce("spent", _zero())).alias("total_spent"),
    )


# --------------------------------------------------------------------------- jobs


def supplier_purchase_summary_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    t = [read_table(spark, tables_dir, n) for n in ("purchase_headers", "purchase_items", "suppliers")]
    return supplier_purchase_summary(*t, from_date, to_date)


def stock_cover_days_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    t = [read_table(spark, tables_dir, n) for n in ("stock_batches", "invoice_items", "sales_headers")]
    return stock_cover_days(*t, as_of)


def monthly_gst_summary_job(spark: SparkSession, tables_dir: str):
    return monthly_gst_summary(read_table(spark, tables_dir, "sales_headers"), read_table(spark, tables_dir, "purchase_headers"))


def gst_hsn_summary_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    t = [read_table(spark, tables_dir, n) for n in ("invoice_items", "sales_headers", "products")]
    return gst_hsn_summary(*t, from_date, to_date)


def sales_by_category_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    t = [read_table(spark, tables_dir, n) for n in ("invoice_items", "sales_headers", "products", "categories")]
    return sales_by_category(*t, from_date, to_date)


def daily_sales_series_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    return daily_sales_series(read_table(spark, tables_dir, "sales_headers"), from_date, to_date)


def expiry_value_at_risk_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days=DEFAULT_HORIZON_DAYS):
    return expiry_value_at_risk(
        read_table(spark, tables_dir, "stock_batches"), read_table(spark, tables_dir, "products"), as_of, horizon_days
    )


def dead_stock_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days=DEFAULT_DEAD_DAYS):
    t = [read_table(spark, tables_dir, n) for n in ("stock_batches", "invoice_items", "sales_headers", "products")]
    return dead_stock(*t, as_of, days)


def abc_classification_job(spark: SparkSession, tables_dir: str, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_TO_DATE):
    return abc_classification(
        read_table(spark, tables_dir, "invoice_items"), read_table(spark, tables_dir, "sales_headers"), from_date, to_date
    )


def product_pairs_job(spark: SparkSession, tables_dir: str, min_invoices=DEFAULT_MIN_INVOICES):
    return product_pairs(read_table(spark, tables_dir, "invoice_items"), min_invoices)


def customer_activity_job(spark: SparkSession, tables_dir: str):
    return customer_activity(read_table(spark, tables_dir, "sales_headers"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_R2 = "CAST(floor(({x}) * 100 + 0.5) * 0.01 AS DOUBLE)"


def _r2(x: str) -> str:
    return _R2.format(x=x)


SUPPLIER_PURCHASE_SUMMARY_SQL = f"""
WITH h AS (SELECT * FROM purchase_headers WHERE invoice_date BETWEEN DATE '${{from_date}}' AND DATE '${{to_date}}'),
     hs AS (SELECT supplier_id, COUNT(*) AS purchases, MIN(invoice_date) AS first_bill, MAX(invoice_date) AS last_bill,
                   SUM(COALESCE(subtotal, 0)) AS st, SUM(COALESCE(gst_total, 0)) AS gt, SUM(COALESCE(total_amount, 0)) AS tt
            FROM h GROUP BY supplier_id),
     ls AS (SELECT h.supplier_id, COUNT(*) AS lines, COUNT(DISTINCT i.product_id) AS products
            FROM purchase_items i JOIN h ON h.purchase_id = i.purchase_id GROUP BY h.supplier_id)
SELECT hs.supplier_id, s.name, s.gstin, hs.purchases, hs.first_bill, hs.last_bill, COALESCE(ls.lines, 0) AS lines,
       COALESCE(ls.products, 0) AS products, {_r2('hs.st')} AS subtotal, {_r2('hs.gt')} AS input_gst,
       {_r2('hs.tt')} AS total
FROM hs LEFT JOIN ls ON ls.supplier_id = hs.supplier_id LEFT JOIN suppliers s ON s.supplier_id = hs.supplier_id
"""

STOCK_COVER_DAYS_SQL = """
WITH u AS (SELECT product_id, SUM(COALESCE(qty_available, 0)) AS uq FROM stock_batches
           WHERE expiry_date IS NULL OR expiry_date >= DATE '${as_of}' GROUP BY product_id),
     s AS (SELECT i.product_id, SUM(COALESCE(i.quantity, 0)) AS sq FROM invoice_items i
           JOIN sales_headers h ON h.sale_id = i.invoice_id
           WHERE CAST(h.created_at AS DATE) BETWEEN DATE '${as_of}' - 29 AND DATE '${as_of}' GROUP BY i.product_id),
     j AS (SELECT COALESCE(u.product_id, s.product_id) AS product_id, CAST(COALESCE(u.uq, 0) AS DOUBLE) AS usable_qty,
                  CAST(COALESCE(s.sq, 0) AS DOUBLE) AS sold_30d
           FROM u FULL OUTER JOIN s ON s.product_id = u.product_id)
SELECT product_id, usable_qty, sold_30d, sold_30d / 30.0 AS avg_daily,
       CASE WHEN sold_30d <> 0 THEN usable_qty / (sold_30d / 30.0) END AS cover_days
FROM j WHERE usable_qty > 0 OR sold_30d > 0
"""

MONTHLY_GST_SUMMARY_SQL = f"""
WITH a AS (SELECT date_trunc('month', created_at)::DATE AS month, COALESCE(subtotal, 0) AS t,
                  COALESCE(gst_amount, 0) AS o, 0 AS i FROM sales_headers
           UNION ALL
           SELECT date_trunc('month', invoice_date)::DATE, 0, 0, COALESCE(gst_total, 0) FROM purchase_headers),
     g AS (SELECT month, SUM(t) AS t, SUM(o) AS o, SUM(i) AS i FROM a WHERE month IS NOT NULL GROUP BY month)
SELECT month, {_r2('t')} AS taxable_sales, {_r2('o')} AS output_gst, {_r2('i')} AS input_gst,
       {_r2('floor(o * 100 + 0.5) * 0.01 - floor(i * 100 + 0.5) * 0.01')} AS net_gst_payable
FROM g ORDER BY month
"""

GST_HSN_SUMMARY_SQL = f"""
SELECT COALESCE(trim(p.hsn_code), '') AS hsn_code, CAST(COALESCE(i.tax_percent, 0) AS DOUBLE) AS gst_percent,
       COUNT(*) AS lines, CAST(SUM(COALESCE(i.quantity, 0)) AS DOUBLE) AS quantity,
       {_r2('SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0))')} AS taxable_value,
       {_r2('COALESCE(SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0) * i.tax_percent * 0.01), 0)')} AS tax_amount
FROM invoice_items i JOIN sales_headers h ON h.sale_id = i.invoice_id
LEFT JOIN products p ON p.product_id = i.product_id
WHERE CAST(h.created_at AS DATE) BETWEEN DATE '${{from_date}}' AND DATE '${{to_date}}'
GROUP BY 1, 2
"""

SALES_BY_CATEGORY_SQL = f"""
WITH pc AS (SELECT p.product_id, c.category_id, c.category_name FROM products p
            JOIN categories c ON c.category_id = p.category_id)
SELECT pc.category_id, pc.category_name, COUNT(DISTINCT i.invoice_id) AS invoices,
       CAST(SUM(COALESCE(i.quantity, 0)) AS DOUBLE) AS quantity,
       {_r2('SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0))')} AS sales_amount
FROM invoice_items i JOIN sales_headers h ON h.sale_id = i.invoice_id
LEFT JOIN pc ON pc.product_id = i.product_id
WHERE CAST(h.created_at AS DATE) BETWEEN DATE '${{from_date}}' AND DATE '${{to_date}}'
GROUP BY 1, 2
"""

DAILY_SALES_SERIES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS sale_date
              FROM generate_series(DATE '${from_date}' - INTERVAL 6 DAY, DATE '${to_date}', INTERVAL 1 DAY) g(d)),
     s AS (SELECT CAST(created_at AS DATE) AS d, SUM(COALESCE(total_amount, 0)) AS v, COUNT(*) AS n
           FROM sales_headers GROUP BY 1),
     j AS (SELECT days.sale_date, COALESCE(s.v, 0) AS v, COALESCE(s.n, 0) AS n,
                  SUM(COALESCE(s.v, 0)) OVER (ORDER BY days.sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r
           FROM days LEFT JOIN s ON s.d = days.sale_date)
SELECT sale_date, CAST(v AS DOUBLE) AS day_sales, n AS invoices, CAST(r AS DOUBLE) AS rolling_7d_sales
FROM j WHERE sale_date >= DATE '${from_date}' ORDER BY sale_date
"""

EXPIRY_VALUE_AT_RISK_SQL = f"""
WITH b AS (SELECT product_id, qty_available AS q, qty_available * COALESCE(purchase_rate, 0) AS v,
                  expiry_date < DATE '${{as_of}}' AS x,
                  expiry_date BETWEEN DATE '${{as_of}}' AND DATE '${{as_of}}' + 30 AS s
           FROM stock_batches WHERE qty_available > 0 AND expiry_date IS NOT NULL),
     g AS (SELECT product_id, SUM(CASE WHEN x THEN q END) AS xq, SUM(CASE WHEN x THEN v END) AS xv,
                  SUM(CASE WHEN s THEN q END) AS sq, SUM(CASE WHEN s THEN v END) AS sv
           FROM b WHERE x OR s GROUP BY product_id)
SELECT g.product_id, p.product_name, CAST(COALESCE(xq, 0) AS DOUBLE) AS expired_qty,
       {_r2('COALESCE(xv, 0)')} AS expired_value, CAST(COALESCE(sq, 0) AS DOUBLE) AS expiring_qty,
       {_r2('COALESCE(sv, 0)')} AS expiring_value
FROM g LEFT JOIN products p ON p.product_id = g.product_id
"""

DEAD_STOCK_SQL = f"""
WITH s AS (SELECT product_id, SUM(COALESCE(qty_available, 0)) AS sq,
                  SUM(COALESCE(qty_available, 0) * COALESCE(purchase_rate, 0)) AS v
           FROM stock_batches GROUP BY product_id),
     l AS (SELECT i.product_id, MAX(CAST(h.created_at AS DATE)) AS last_sale_date
           FROM invoice_items i JOIN sales_headers h ON h.sale_id = i.invoice_id
           WHERE CAST(h.created_at AS DATE) <= DATE '${{as_of}}' GROUP BY i.product_id)
SELECT s.product_id, p.product_name, CAST(s.sq AS DOUBLE) AS stock_qty, {_r2('s.v')} AS stock_value, l.last_sale_date
FROM s LEFT JOIN l ON l.product_id = s.product_id LEFT JOIN products p ON p.product_id = s.product_id
WHERE s.sq > 0 AND (l.last_sale_date IS NULL OR l.last_sale_date <= DATE '${{as_of}}' - 90)
"""

ABC_CLASSIFICATION_SQL = """
WITH r AS (SELECT i.product_id, SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0)) AS revenue
           FROM invoice_items i JOIN sales_headers h ON h.sale_id = i.invoice_id
           WHERE CAST(h.created_at AS DATE) BETWEEN DATE '${from_date}' AND DATE '${to_date}'
           GROUP BY i.product_id HAVING SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0)) > 0),
     t AS (SELECT SUM(revenue) AS total FROM r),
     k AS (SELECT product_id, revenue, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
                  SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    - revenue AS before
           FROM r)
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue, rank,
       CAST(revenue AS DOUBLE) / CAST(t.total AS DOUBLE) AS share,
       CAST(before AS DOUBLE) / CAST(t.total AS DOUBLE) AS cum_share_before,
       CASE WHEN CAST(before AS DOUBLE) / CAST(t.total AS DOUBLE) < 0.80 THEN 'A'
            WHEN CAST(before AS DOUBLE) / CAST(t.total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM k, t
"""

PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT invoice_id, product_id FROM invoice_items WHERE product_id IS NOT NULL),
     n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS invoices
           FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id
           GROUP BY 1, 2 HAVING COUNT(*) >= 20),
     t AS (SELECT COUNT(DISTINCT invoice_id) AS total FROM b)
SELECT p.product_a, p.product_b, p.invoices, p.invoices / CAST(t.total AS DOUBLE) AS support,
       p.invoices / CAST(na.n AS DOUBLE) AS confidence_a, p.invoices / CAST(nb.n AS DOUBLE) AS confidence_b
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b, t
"""

CUSTOMER_ACTIVITY_SQL = f"""
SELECT lower(trim(regexp_replace(customer_name, '\\s+', ' ', 'g'))) AS customer_key,
       MIN(created_at) AS first_sale_at, MAX(created_at) AS last_sale_at, COUNT(*) AS invoices,
       COUNT(DISTINCT CAST(created_at AS DATE)) AS active_days,
       {_r2('COALESCE(SUM(COALESCE(total_amount, 0)), 0)')} AS total_spent
FROM sales_headers WHERE customer_name IS NOT NULL AND trim(customer_name) <> ''
GROUP BY 1
"""
