"""Unusual but legal input: one odd document or term must neither vanish nor stop a run, and sums keep every digit."""

import datetime as dt
import tempfile
from decimal import ROUND_FLOOR, Decimal

import duckdb
from stockwise.plans import analytics, catalog, requests
from stockwise.sources.tables import read_table

NOW = dt.datetime(2024, 12, 31, 12)


def _sale_docs(spark, sf, rows):
    """Made-up sale documents; ``rows`` maps a doc_id to its items."""
    full = [(i, NOW, NOW, "POS", "Asha", "Cash", items) for i, items in rows.items()]
    return spark.createDataFrame(full, read_table(spark, sf, "sale_docs").schema)


def _stocked(spark, sf):
    return read_table(spark, sf, "stock_batches").where("qty_available >= 5").orderBy("batch_id").first()


def test_one_large_target_or_tax_rate_leaves_other_requests(spark, sf0001):
    schema = read_table(spark, sf0001, "catalog_requests").schema
    rows = [
        (1, NOW, "category", "update", "99999999999", '{"category_name": "Far"}', None),
        (2, NOW, "category", "create", None, '{"category_name": "Odd new"}', None),
        (3, NOW, "product", "update", "1", '{"product_name": "Odd", "tax_percent": 150}', None),
    ]
    asked = spark.createDataFrame(rows, schema)
    categories, products = read_table(spark, sf0001, "categories"), read_table(spark, sf0001, "products")
    got = {r.request_id: r.outcome for r in requests.category_changes(asked, categories, products, NOW)["outcomes"].collect()}
    assert got == {1: "rejected", 2: "applied"}


def test_a_backslash_in_a_search_term_is_a_letter(spark, sf0001):
    assert catalog.product_list_job(spark, sf0001, search="\\").count() == 0
    rows = spark.createDataFrame([("a\\b",), ("ab",)], "name string")
    assert [r.name for r in rows.where(catalog.contains_like("name", "a\\B")).collect()] == ["a\\b"]


def test_ids_may_be_given_as_text(spark, sf0001):
    assert [r.product_id for r in catalog.product_detail_job(spark, sf0001, ids="12").collect()] == [12]


def test_names_of_white_space_are_no_customers(spark):
    rows = [("\t", NOW, Decimal(1)), (None, NOW, Decimal(1)), ("Asha", NOW, Decimal(2))]
    heads = spark.createDataFrame(rows, "customer_name string, created_at timestamp_ntz, total_amount decimal(16,4)")
    assert [r.customer_key for r in analytics.customer_activity(heads).collect()] == ["asha"]


def test_tax_and_stock_values_keep_every_digit(spark, data_root):
    """Sums against exact Python decimals over the largest tables."""
    folder = f"{data_root}/sf0.1"
    r2 = lambda x: float((x * 100 + Decimal("0.5")).to_integral_value(ROUND_FLOOR) / 100)
    rows = duckdb.sql(f"""
        SELECT b.product_id, CAST(b.qty_available AS VARCHAR), CAST(coalesce(b.purchase_rate, 0) AS VARCHAR)
        FROM '{folder}/stock_batches.parquet' b WHERE b.expiry_date < DATE '2024-12-31' AND b.qty_available > 0""").fetchall()
    value: dict[int, Decimal] = {}
    for product, quantity, rate in rows:
        value[product] = value.get(product, Decimal(0)) + Decimal(quantity) * Decimal(rate)
    got = {r.product_id: r.expired_value for r in analytics.expiry_value_at_risk_job(spark, folder, as_of="2024-12-31").collect()}
    assert {p: v for p, v in got.items() if v != r2(value.get(p, Decimal(0)))} == {}
