"""Dashboard datasets: the KPI row, the seven-day trend and the short lists.

"Today" is always the explicit ``as_of`` date.  KPI amounts are not rounded.
Low stock here is per product (Σ stock over all batches against the reorder
level), unlike the per-batch status of the inventory report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.money import zero_if_null
from stockwise.functions.params import parse_date
from stockwise.plans.common import DEFAULT_AS_OF, date_lit, on_days, ts_lit
from stockwise.sources.tables import read_table

EXPIRY_HORIZON_DAYS = 30
TREND_DAYS = 7
TOP_N = 5
RECENT_N = 5


def _month_bounds(day: _dt.date) -> tuple[_dt.date, _dt.date]:
    first = day.replace(day=1)
    nxt = (first + _dt.timedelta(days=32)).replace(day=1)
    return first, nxt


def _zero_double():
    return F.lit(0.0)


def today_sales(sales_headers: DataFrame, as_of) -> DataFrame:
    """Σ total_amount and invoice count of the headers created on ``as_of``."""
    day = parse_date(as_of, "as_of")
    h = sales_headers.where(on_days(F.col("created_at"), day, day))
    return h.agg(
        F.coalesce(F.sum(zero_if_null("total_amount")).cast("double"), _zero_double()).alias("today_sales"),
        F.count(F.lit(1)).cast("bigint").alias("today_invoices"),
    )


def month_sales(sales_headers: DataFrame, as_of) -> DataFrame:
    """Σ total_amount over the whole calendar month of ``as_of`` (later days included)."""
    first, nxt = _month_bounds(parse_date(as_of, "as_of"))
    ts = F.col("created_at")
    h = sales_headers.where((ts >= ts_lit(first)) & (ts < ts_lit(nxt)))
    return h.agg(F.coalesce(F.sum(zero_if_null("total_amount")).cast("double"), _zero_double()).alias("month_sales"))


def profit_today(invoice_items: DataFrame, sales_headers: DataFrame, stock_batches: DataFrame, as_of) -> DataFrame:
    """Σ (quantity·selling_price − quantity·purchase_rate) of today's lines with a matching batch."""
    day = parse_date(as_of, "as_of")
    h = sales_headers.where(on_days(F.col("created_at"), day, day)).select(F.col("sale_id").alias("invoice_id"))
    b = stock_batches.select("batch_id", "product_id", "purchase_rate")
    j = invoice_items.select("invoice_id", "batch_id", "product_id", "quantity", "selling_price").join(
        h, "invoice_id"
    ).join(b, ["batch_id", "product_id"])
    q = zero_if_null("quantity")
    gain = q * zero_if_null("selling_price") - q * zero_if_null("purchase_rate")
    return j.agg(F.coalesce(F.sum(gain).cast("double"), _zero_double()).alias("profit_today"))


def _stock_per_product(products: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Products with at least one batch, Σ qty_available pre-aggregated before the join."""
    s = stock_batches.groupBy("product_id").agg(F.sum(zero_if_null("qty_available")).alias("stock_qty"))
    p = products.select("product_id", "product_name", zero_if_null("min_stock_alert").alias("reorder_level"))
    return s.join(p, "product_id").where(F.col("stock_qty") <= F.col("reorder_level"))


def low_stock(products: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Products whose total batch stock is at or below their reorder level."""
    return _stock_per_product(products, stock_batches).select(
        "product_id",
        "product_name",
        F.col("stock_qty").cast("double").alias("stock_qty"),
        F.col("reorder_level").cast("int").alias("reorder_level"),
    ).orderBy("stock_qty", "product_name", "product_id")


def low_stock_count(products: DataFrame, stock_batches: DataFrame) -> DataFrame:
    return _stock_per_product(products, stock_batches).agg(F.count(F.lit(1)).cast("bigint").alias("low_stock_count"))


def _expiring(stock_batches: DataFrame, as_of, days: int = EXPIRY_HORIZON_DAYS) -> DataFrame:
    day = date_lit(as_of)
    e = F.col("expiry_date")
    return stock_batches.where(e.isNotNull() & (e >= day) & (e <= F.date_add(day, days)))


def expiring_soon_count(stock_batches: DataFrame, as_of) -> DataFrame:
    """Batches expiring in [as_of, as_of + 30 days], empty ones included."""
    parse_date(as_of, "as_of")
    return _expiring(stock_batches, as_of).agg(F.count(F.lit(1)).cast("bigint").alias("expiring_soon_count"))


def expiry_alerts(stock_batches: DataFrame, products: DataFrame, as_of, days: int = EXPIRY_HORIZON_DAYS) -> DataFrame:
    """Batches of known products expiring within ``days`` of as_of, with days left."""
    parse_date(as_of, "as_of")
    b = _expiring(stock_batches, as_of, days).select("batch_id", "product_id", "batch_no", "expiry_date")
    j = b.join(products.select("product_id", "product_name"), "product_id")
    return j.select(
        "batch_id",
        "product_name",
        "batch_no",
        "expiry_date",
        F.datediff("expiry_date", date_lit(as_of)).cast("int").alias("days_left"),
    ).orderBy("expiry_date", "product_name", "batch_id")


def dashboard_summary(
    sales_headers: DataFrame, invoice_items: DataFrame, stock_batches: DataFrame, products: DataFrame, as_of
) -> DataFrame:
    """The six KPIs in one row; each KPI is a scalar subquery of its own plan.

    Today's and the month's sales share one scan: the month range contains today.
    """
    day = parse_date(as_of, "as_of")
    first, nxt = _month_bounds(day)
    ts = F.col("created_at")
    amount = zero_if_null("total_amount")
    is_today = (ts >= ts_lit(day)) & (ts < ts_lit(day + _dt.timedelta(days=1)))
    sales = sales_headers.where((ts >= ts_lit(first)) & (ts < ts_lit(nxt))).agg(
        F.coalesce(F.sum(F.when(is_today, amount)).cast("double"), _zero_double()).alias("today_sales"),
        F.count_if(is_today).cast("bigint").alias("today_invoices"),
        F.coalesce(F.sum(amount).cast("double"), _zero_double()).alias("month_sales"),
    )
    profit = profit_today(invoice_items, sales_headers, stock_batches, as_of)
    low = low_stock_count(products, stock_batches)
    exp = expiring_soon_count(stock_batches, as_of)
    spark = sales_headers.sparkSession
    return spark.range(1).select(
        sales.select("today_sales").scalar().alias("today_sales"),
        F.coalesce(sales.select("today_invoices").scalar(), F.lit(0)).cast("bigint").alias("today_invoices"),
        sales.select("month_sales").scalar().alias("month_sales"),
        profit.select("profit_today").scalar().alias("profit_today"),
        low.select("low_stock_count").scalar().alias("low_stock_count"),
        exp.select("expiring_soon_count").scalar().alias("expiring_soon_count"),
    )


def sales_trend(sales_headers: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    """Σ total_amount per day for the ``days`` calendar days ending on as_of, zero-filled."""
    end = parse_date(as_of, "as_of")
    start = end - _dt.timedelta(days=days - 1)
    per_day = (
        sales_headers.where(on_days(F.col("created_at"), start, end))
        .groupBy(F.to_date("created_at").alias("trend_date"))
        .agg(F.sum(zero_if_null("total_amount")).alias("s"))
    )
    spine = sales_headers.sparkSession.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("trend_date")
    )
    return (
        spine.join(per_day, "trend_date", "left")
        .select("trend_date", F.coalesce(F.col("s").cast("double"), _zero_double()).alias("day_sales"))
        .orderBy("trend_date")
    )


def top_products(invoice_items: DataFrame, products: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` products with the largest all-time quantity sold (ties: smaller id first)."""
    sold = invoice_items.groupBy("product_id").agg(F.sum(zero_if_null("quantity")).alias("q"))
    j = sold.join(products.select("product_id", "product_name"), "product_id")
    top = j.orderBy(F.desc("q"), F.asc("product_id")).limit(n)
    w = Window.orderBy(F.desc("q"), F.asc("product_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "product_name",
        F.col("q").cast("double").alias("quantity_sold"),
    )


def recent_sales(sales_headers: DataFrame, n: int = RECENT_N) -> DataFrame:
    """The ``n`` sales with the highest sale ids, highest first."""
    return (
        sales_headers.select(
            "sale_id",
            "invoice_no",
            F.col("customer_name").alias("customer"),
            zero_if_null("total_amount").cast("double").alias("amount"),
            F.col("created_at").alias("sale_at"),
        )
        .orderBy(F.desc("sale_id"))
        .limit(n)
    )


# --------------------------------------------------------------------------- jobs


def today_sales_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    return today_sales(read_table(spark, tables_dir, "sales_headers"), as_of)


def month_sales_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    return month_sales(read_table(spark, tables_dir, "sales_headers"), as_of)


def profit_today_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    t = [read_table(spark, tables_dir, n) for n in ("invoice_items", "sales_headers", "stock_batches")]
    return profit_today(*t, as_of)


def low_stock_count_job(spark: SparkSession, tables_dir: str):
    return low_stock_count(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "stock_batches"))


def low_stock_job(spark: SparkSession, tables_dir: str):
    return low_stock(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "stock_batches"))


def expiring_soon_count_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    return expiring_soon_count(read_table(spark, tables_dir, "stock_batches"), as_of)


def expiry_alerts_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    return expiry_alerts(read_table(spark, tables_dir, "stock_batches"), read_table(spark, tables_dir, "products"), as_of)


def dashboard_summary_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    t = [read_table(spark, tables_dir, n) for n in ("sales_headers", "invoice_items", "stock_batches", "products")]
    return dashboard_summary(*t, as_of)


def sales_trend_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF):
    return sales_trend(read_table(spark, tables_dir, "sales_headers"), as_of)


def top_products_job(spark: SparkSession, tables_dir: str):
    return top_products(read_table(spark, tables_dir, "invoice_items"), read_table(spark, tables_dir, "products"))


def recent_sales_job(spark: SparkSession, tables_dir: str):
    return recent_sales(read_table(spark, tables_dir, "sales_headers"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

TODAY_SALES_SQL = """
SELECT CAST(COALESCE(SUM(COALESCE(total_amount, 0)), 0) AS DOUBLE) AS today_sales, COUNT(*) AS today_invoices
FROM sales_headers WHERE CAST(created_at AS DATE) = DATE '${as_of}'
"""

MONTH_SALES_SQL = """
SELECT CAST(COALESCE(SUM(COALESCE(total_amount, 0)), 0) AS DOUBLE) AS month_sales
FROM sales_headers
WHERE year(created_at) = year(DATE '${as_of}') AND month(created_at) = month(DATE '${as_of}')
"""

PROFIT_TODAY_SQL = """
SELECT CAST(COALESCE(SUM(COALESCE(i.quantity, 0) * COALESCE(i.selling_price, 0)
                         - COALESCE(i.quantity, 0) * COALESCE(b.purchase_rate, 0)), 0) AS DOUBLE) AS profit_today
FROM invoice_items i
JOIN sales_headers h ON h.sale_id = i.invoice_id
JOIN stock_batches b ON b.batch_id = i.batch_id AND b.product_id = i.product_id
WHERE CAST(h.created_at AS DATE) = DATE '${as_of}'
"""

_LOW_STOCK = """
SELECT p.product_id, p.product_name, SUM(COALESCE(b.qty_available, 0)) AS stock_qty,
       COALESCE(MAX(p.min_stock_alert), 0) AS reorder_level
FROM products p JOIN stock_batches b ON b.product_id = p.product_id
GROUP BY p.product_id, p.product_name
HAVING SUM(COALESCE(b.qty_available, 0)) <= COALESCE(MAX(p.min_stock_alert), 0)
"""

LOW_STOCK_SQL = f"""
SELECT product_id, product_name, CAST(stock_qty AS DOUBLE) AS stock_qty, CAST(reorder_level AS INTEGER) AS reorder_level
FROM ({_LOW_STOCK}) t ORDER BY stock_qty, product_name, product_id
"""

LOW_STOCK_COUNT_SQL = f"SELECT COUNT(*) AS low_stock_count FROM ({_LOW_STOCK}) t"

EXPIRING_SOON_COUNT_SQL = """
SELECT COUNT(*) AS expiring_soon_count FROM stock_batches
WHERE expiry_date IS NOT NULL AND expiry_date BETWEEN DATE '${as_of}' AND DATE '${as_of}' + 30
"""

EXPIRY_ALERTS_SQL = """
SELECT b.batch_id, p.product_name, b.batch_no, b.expiry_date,
       CAST(datediff('day', DATE '${as_of}', b.expiry_date) AS INTEGER) AS days_left
FROM stock_batches b JOIN products p ON p.product_id = b.product_id
WHERE b.expiry_date IS NOT NULL AND b.expiry_date BETWEEN DATE '${as_of}' AND DATE '${as_of}' + 30
ORDER BY b.expiry_date, p.product_name, b.batch_id
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT t.today_sales, t.today_invoices, m.month_sales, p.profit_today, l.low_stock_count, e.expiring_soon_count
FROM ({TODAY_SALES_SQL}) t, ({MONTH_SALES_SQL}) m, ({PROFIT_TODAY_SQL}) p, ({LOW_STOCK_COUNT_SQL}) l,
     ({EXPIRING_SOON_COUNT_SQL}) e
"""

SALES_TREND_SQL = """
WITH days AS (SELECT CAST(DATE '${as_of}' - CAST(x AS INTEGER) AS DATE) AS trend_date FROM range(0, 7) r(x)),
     s AS (SELECT CAST(created_at AS DATE) AS d, SUM(COALESCE(total_amount, 0)) AS v FROM sales_headers GROUP BY 1)
SELECT days.trend_date, CAST(COALESCE(s.v, 0) AS DOUBLE) AS day_sales
FROM days LEFT JOIN s ON s.d = days.trend_date ORDER BY days.trend_date
"""

TOP_PRODUCTS_SQL = """
WITH q AS (SELECT i.product_id, p.product_name, SUM(COALESCE(i.quantity, 0)) AS q
           FROM invoice_items i JOIN products p ON p.product_id = i.product_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY q DESC, product_id) AS INTEGER) AS rank, product_id, product_name,
       CAST(q AS DOUBLE) AS quantity_sold
FROM q ORDER BY q DESC, product_id LIMIT 5
"""

RECENT_SALES_SQL = """
SELECT sale_id, invoice_no, customer_name AS customer, CAST(COALESCE(total_amount, 0) AS DOUBLE) AS amount,
       created_at AS sale_at
FROM sales_headers ORDER BY sale_id DESC LIMIT 5
"""
