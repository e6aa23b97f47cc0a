"""The stock ledger: rebuild from posted lines, reconciliation, point-in-time stock, running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.money import zero_if_null
from stockwise.operators.ordered import running_total_within
from stockwise.plans.common import ts_lit
from stockwise.sources.tables import read_table

DEFAULT_AT = "2024-06-30 23:59:59"

LEDGER_COLUMNS = (
    "movement_type", "source_line_id", "product_id", "batch_id", "qty_in", "qty_out", "reference_id",
    "reference_type", "created_at",
)


def movement_ledger(
    purchase_items: DataFrame, invoice_items: DataFrame, stock_batches: DataFrame, sales_headers: DataFrame
) -> DataFrame:
    """One PURCHASE row per purchase line and one SALE row per sale line with a header."""
    batch = stock_batches.groupBy("purchase_id", "product_id").agg(F.min("batch_id").alias("batch_id"))
    purchases = purchase_items.join(batch, ["purchase_id", "product_id"], "left").select(
        F.lit("PURCHASE").alias("movement_type"),
        F.col("purchase_item_id").alias("source_line_id"),
        "product_id",
        "batch_id",
        (F.col("qty") + zero_if_null("free_qty")).cast("double").alias("qty_in"),
        F.lit(0.0).alias("qty_out"),
        F.col("purchase_id").alias("reference_id"),
        F.lit("PURCHASE").alias("reference_type"),
        "created_at",
    )
    h = sales_headers.select(F.col("sale_id").alias("invoice_id"), F.col("created_at").alias("sale_at"))
    sales = invoice_items.join(h, "invoice_id").select(
        F.lit("SALE").alias("movement_type"),
        F.col("invoice_item_id").alias("source_line_id"),
        "product_id",
        "batch_id",
        F.lit(0.0).alias("qty_in"),
        F.col("quantity").cast("double").alias("qty_out"),
        F.col("invoice_id").alias("reference_id"),
        F.lit("SALE").alias("reference_type"),
        F.col("sale_at").alias("created_at"),
    )
    return purchases.unionByName(sales)


def stock_reconciliation(inventory_movements: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Batches whose ledger balance (Σ in − Σ out) differs from their recorded available quantity."""
    ledger = (
        inventory_movements.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            (F.sum(zero_if_null("qty_in")) - F.sum(zero_if_null("qty_out"))).alias("ledger_qty"),
            F.min("product_id").alias("ledger_product"),
        )
    )
    b = stock_batches.select("batch_id", "product_id", zero_if_null("qty_available").alias("recorded_qty"))
    j = ledger.join(b, "batch_id", "full_outer")
    lq = F.coalesce(F.col("ledger_qty"), F.lit(0))
    rq = F.coalesce(F.col("recorded_qty"), F.lit(0))
    return j.where(lq != rq).select(
        "batch_id",
        F.coalesce(F.col("product_id"), F.col("ledger_product")).alias("product_id"),
        lq.cast("double").alias("ledger_qty"),
        rq.cast("double").alias("recorded_qty"),
        (lq - rq).cast("double").alias("difference"),
    )


def stock_as_of(inventory_movements: DataFrame, at) -> DataFrame:
    """Stock per batch replayed from the ledger rows created at or before ``at``."""
    m = inventory_movements.where((F.col("created_at") <= ts_lit(at)) & F.col("batch_id").isNotNull())
    return m.groupBy("batch_id").agg(
        F.min("product_id").alias("product_id"),
        (F.sum(zero_if_null("qty_in")) - F.sum(zero_if_null("qty_out"))).cast("double").alias("qty"),
        F.max("created_at").alias("last_movement_at"),
    )


def movement_running_balance(inventory_movements: DataFrame) -> DataFrame:
    """Each ledger row with its batch's balance after it (ties in the ordering are one step)."""
    m = inventory_movements.where(F.col("batch_id").isNotNull()).withColumn(
        "_type_rank", F.when(F.col("movement_type") == "PURCHASE", 0).otherwise(1)
    )
    r = running_total_within(
        m, keys=["batch_id"], order=[F.asc("created_at"), F.asc("_type_rank"), F.asc("reference_id")],
        value=zero_if_null("qty_in") - zero_if_null("qty_out"), out="balance",
    )
    return r.select(
        "batch_id", "product_id", "movement_type", "reference_id", "created_at",
        F.col("qty_in").cast("double").alias("qty_in"), F.col("qty_out").cast("double").alias("qty_out"),
        F.col("balance").cast("double").alias("balance"),
    )


def monthly_stock_statement(inventory_movements: DataFrame) -> DataFrame:
    """Opening, received, issued and closing quantity per product and month, without gaps.

    A product's months run from its first movement to the latest month of the whole ledger; in a month
    without movement the stock is carried over.  Rows without a date belong to no month and are left out.
    """
    m = inventory_movements.where("created_at IS NOT NULL")
    month = lambda c: F.trunc(F.to_date(c), "month")
    per_month = m.groupBy("product_id", month("created_at").alias("moved")).agg(
        F.sum(zero_if_null("qty_in")).alias("received"), F.sum(zero_if_null("qty_out")).alias("issued")
    )
    # One row per product and month is left, so a product's window holds as many rows as it has months.
    w = Window.partitionBy("product_id").orderBy("moved")
    last = m.agg(month(F.max("created_at"))).scalar()
    spans = per_month.withColumns({
        "closing": F.sum(F.col("received") - F.col("issued")).over(w),
        "until": F.coalesce(F.add_months(F.lead("moved").over(w), -1), last),
    })
    months = spans.withColumn("month", F.explode(F.expr("sequence(moved, until, interval 1 month)")))
    received, issued = (F.when(F.col("month") == F.col("moved"), F.col(c)).otherwise(0) for c in ("received", "issued"))
    return months.select(
        "product_id", "month", (F.col("closing") - received + issued).cast("double").alias("opening_qty"),
        received.cast("double").alias("received_qty"), issued.cast("double").alias("issued_qty"),
        F.col("closing").cast("double").alias("closing_qty"),
    )


# --------------------------------------------------------------------------- jobs


def movement_ledger_job(spark: SparkSession, tables_dir: str):
    t = [read_table(spark, tables_dir, n) for n in ("purchase_items", "invoice_items", "stock_batches", "sales_headers")]
    return movement_ledger(*t)


def stock_reconciliation_job(spark: SparkSession, tables_dir: str):
    return stock_reconciliation(
        read_table(spark, tables_dir, "inventory_movements"), read_table(spark, tables_dir, "stock_batches")
    )


def stock_as_of_job(spark: SparkSession, tables_dir: str, at=DEFAULT_AT):
    return stock_as_of(read_table(spark, tables_dir, "inventory_movements"), at)


def movement_running_balance_job(spark: SparkSession, tables_dir: str):
    return movement_running_balance(read_table(spark, tables_dir, "inventory_movements"))


def monthly_stock_statement_job(spark: SparkSession, tables_dir: str):
    return monthly_stock_statement(read_table(spark, tables_dir, "inventory_movements"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_STOCK_STATEMENT_SQL = """
WITH m AS (SELECT product_id, date_trunc('month', created_at)::DATE AS month, SUM(COALESCE(qty_in, 0)) AS i,
                  SUM(COALESCE(qty_out, 0)) AS o
           FROM inventory_movements WHERE created_at IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT product_id, MIN(month) AS first_month FROM m GROUP BY 1),
     g AS (SELECT product_id, unnest(generate_series(first_month, (SELECT MAX(month) FROM m), INTERVAL 1 MONTH))::DATE AS month
           FROM s),
     f AS (SELECT g.product_id, g.month, COALESCE(i, 0) AS i, COALESCE(o, 0) AS o
           FROM g LEFT JOIN m ON m.month = g.month AND m.product_id IS NOT DISTINCT FROM g.product_id),
     c AS (SELECT *, SUM(i - o) OVER (PARTITION BY product_id ORDER BY month) AS closing FROM f)
SELECT product_id, month, CAST(closing - i + o AS DOUBLE) AS opening_qty, CAST(i AS DOUBLE) AS received_qty,
       CAST(o AS DOUBLE) AS issued_qty, CAST(closing AS DOUBLE) AS closing_qty
FROM c
"""

MOVEMENT_LEDGER_SQL = """
WITH b AS (SELECT purchase_id, product_id, MIN(batch_id) AS batch_id FROM stock_batches GROUP BY 1, 2)
SELECT 'PURCHASE' AS movement_type, i.purchase_item_id AS source_line_id, i.product_id, b.batch_id,
       CAST(i.qty + COALESCE(i.free_qty, 0) AS DOUBLE) AS qty_in, 0.0 AS qty_out, i.purchase_id AS reference_id,
       'PURCHASE' AS reference_type, i.created_at
FROM purchase_items i LEFT JOIN b ON b.purchase_id = i.purchase_id AND b.product_id = i.product_id
UNION ALL
SELECT 'SALE', ii.invoice_item_id, ii.product_id, ii.batch_id, 0.0, CAST(ii.quantity AS DOUBLE), ii.invoice_id,
       'SALE', h.created_at
FROM invoice_items ii JOIN sales_headers h ON h.sale_id = ii.invoice_id
"""

STOCK_RECONCILIATION_SQL = """
WITH l AS (SELECT batch_id, SUM(COALESCE(qty_in, 0)) - SUM(COALESCE(qty_out, 0)) AS lq, MIN(product_id) AS lp
           FROM inventory_movements WHERE batch_id IS NOT NULL GROUP BY batch_id),
     j AS (SELECT COALESCE(b.batch_id, l.batch_id) AS batch_id, COALESCE(b.product_id, l.lp) AS product_id,
                  COALESCE(l.lq, 0) AS lq, COALESCE(b.qty_available, 0) AS rq
           FROM l FULL OUTER JOIN stock_batches b ON b.batch_id = l.batch_id)
SELECT batch_id, product_id, CAST(lq AS DOUBLE) AS ledger_qty, CAST(rq AS DOUBLE) AS recorded_qty,
       CAST(lq - rq AS DOUBLE) AS difference
FROM j WHERE lq <> rq
"""

STOCK_AS_OF_SQL = """
SELECT batch_id, MIN(product_id) AS product_id,
       CAST(SUM(COALESCE(qty_in, 0)) - SUM(COALESCE(qty_out, 0)) AS DOUBLE) AS qty, MAX(created_at) AS last_movement_at
FROM inventory_movements
WHERE created_at <= TIMESTAMP '2024-06-30 23:59:59' AND batch_id IS NOT NULL
GROUP BY batch_id
"""

MOVEMENT_RUNNING_BALANCE_SQL = """
SELECT batch_id, product_id, movement_type, reference_id, created_at, CAST(qty_in AS DOUBLE) AS qty_in,
       CAST(qty_out AS DOUBLE) AS qty_out,
       CAST(SUM(COALESCE(qty_in, 0) - COALESCE(qty_out, 0)) OVER (
            PARTITION BY batch_id
            ORDER BY created_at, CASE WHEN movement_type = 'PURCHASE' THEN 0 ELSE 1 END, reference_id
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS balance
FROM inventory_movements WHERE batch_id IS NOT NULL
"""
