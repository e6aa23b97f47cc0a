"""Estimates in bounded memory: distinct customers, invoice value quantiles, audit samples and a
per-product demand forecast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.money import zero_if_null
from stockwise.functions.params import parse_date
from stockwise.functions.text import spaced_key
from stockwise.operators.sampling import exact_sample_per_stratum
from stockwise.plans.common import DEFAULT_AS_OF, date_lit, on_days
from stockwise.sources.tables import read_table

# log2 of the entries a month's sketch keeps: exact up to 8192 customers, beyond that three standard
# deviations are an error of 3.3 %.
SKETCH_ENTRIES = 13
QUANTILE_ACCURACY = 10000
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SEED = 42
FORECAST_HORIZON_DAYS = 14
BASE_WINDOW_DAYS = 28
SEASON_WEEKS = 8


def approx_monthly_customers(sales_headers: DataFrame) -> DataFrame:
    """Distinct named customers per month from one theta sketch each, which is exact until it is full."""
    h = sales_headers.select(F.trunc(F.to_date("created_at"), "month").alias("month"), spaced_key("customer_name").alias("k"))
    h = h.where(F.col("k").isNotNull() & (F.col("k") != ""))
    sketch = F.theta_sketch_agg("k", SKETCH_ENTRIES)
    return h.groupBy("month").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("est_customers"))


def invoice_value_quantiles(sales_headers: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of invoice value per month from a bounded quantile sketch."""
    h = sales_headers.where(F.col("total_amount").isNotNull()).select(
        F.trunc(F.to_date("created_at"), "month").alias("month"), F.col("total_amount").cast("double").alias("v")
    )
    g = h.groupBy("month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return g.select(
        "month", F.col("invoices").cast("bigint"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def audit_invoice_sample(sales_headers: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """k = max(1, ceil(f·n)) invoices from each (month, payment mode) stratum of n invoices."""
    pm = F.coalesce(F.upper(F.trim("payment_mode")), F.lit(""))
    h = sales_headers.select(
        "sale_id", F.trunc(F.to_date("created_at"), "month").alias("month"), pm.alias("payment_mode")
    )
    return exact_sample_per_stratum(h, ["month", "payment_mode"], "sale_id", fraction, seed).select(
        "sale_id", "month", "payment_mode", F.col("stratum_size").cast("bigint")
    )


def product_demand_forecast(
    invoice_items: DataFrame, sales_headers: DataFrame, as_of, horizon_days: int = FORECAST_HORIZON_DAYS
) -> DataFrame:
    """Daily quantity forecast per product for the ``horizon_days`` after as_of.

    forecast = (mean daily quantity over the last 28 days) × (weekday factor),
    where the weekday factor is the product's mean quantity on that weekday
    over the last 8 weeks divided by its mean daily quantity over those weeks
    (1 when there is no history).  Every product that was ever sold is forecast;
    without a sale in the last 8 weeks its demand is 0.  Everything is a per-product aggregate; the future days are
    generated per product row, not by a join.
    """
    day = parse_date(as_of, "as_of")
    season_start = day - _dt.timedelta(days=7 * SEASON_WEEKS - 1)
    base_start = day - _dt.timedelta(days=BASE_WINDOW_DAYS - 1)
    h = sales_headers.where(on_days(F.col("created_at"), season_start, day)).select(
        F.col("sale_id").alias("invoice_id"), F.to_date("created_at").alias("d")
    )
    lines = invoice_items.select("invoice_id", "product_id", "quantity").join(h, "invoice_id")
    per = lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("d") >= date_lit(base_start), zero_if_null("quantity"))).alias("base_qty"),
        F.sum(zero_if_null("quantity")).alias("season_qty"),
    )
    dow = lines.groupBy("product_id", F.dayofweek("d").alias("dow")).agg(F.sum(zero_if_null("quantity")).alias("dow_qty"))
    sold = invoice_items.select("product_id").where("product_id IS NOT NULL").distinct()
    future = sold.join(per, "product_id", "left").select(
        "product_id", "base_qty", "season_qty",
        F.explode(F.sequence(date_lit(day + _dt.timedelta(days=1)), date_lit(day + _dt.timedelta(days=int(horizon_days))))).alias(
            "forecast_date"
        ),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    j = future.join(dow, ["product_id", "dow"], "left")
    season_daily = F.coalesce("season_qty", F.lit(0)).cast("double") / (7 * SEASON_WEEKS)
    dow_daily = F.coalesce(F.col("dow_qty"), F.lit(0)).cast("double") / SEASON_WEEKS
    factor = F.when(season_daily > 0, dow_daily / season_daily).otherwise(F.lit(1.0))
    base = F.coalesce(F.col("base_qty"), F.lit(0)).cast("double") / BASE_WINDOW_DAYS
    return j.select(
        "product_id", "forecast_date", base.alias("base_daily"), factor.alias("weekday_factor"),
        (base * factor).alias("forecast_qty"),
    )


def approx_monthly_customers_job(spark: SparkSession, tables_dir: str):
    return approx_monthly_customers(read_table(spark, tables_dir, "sales_headers"))


def invoice_value_quantiles_job(spark: SparkSession, tables_dir: str):
    return invoice_value_quantiles(read_table(spark, tables_dir, "sales_headers"))


def audit_invoice_sample_job(spark: SparkSession, tables_dir: str, fraction=DEFAULT_SAMPLE_FRACTION, seed=DEFAULT_SEED):
    return audit_invoice_sample(read_table(spark, tables_dir, "sales_headers"), fraction, seed)


def product_demand_forecast_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizon_days=FORECAST_HORIZON_DAYS):
    return product_demand_forecast(
        read_table(spark, tables_dir, "invoice_items"), read_table(spark, tables_dir, "sales_headers"), as_of, horizon_days
    )
