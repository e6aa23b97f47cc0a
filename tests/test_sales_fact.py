"""The sales table: one month is replaced alone, and all other months keep their rows."""

import datetime
import tempfile

from pyspark.sql import functions as F

from stockwise.plans import supply
from stockwise.sources.tables import read_table


def test_lines_without_matches_stay_and_repeated_rows_add_none(spark):
    lines = "(1L, 5L, 7L, 3L, 2.0BD), (2L, 5L, 7L, NULL, 1.0BD), (3L, NULL, NULL, 3L, 1.0BD), (4L, 6L, 8L, 3L, NULL), (5L, 9L, 9L, 9L, 1.0BD)"
    tables = [
        spark.sql(f"SELECT *, 10.00BD AS selling_price, CAST(NULL AS DECIMAL(5, 2)) AS tax_percent, 0 AS created_at FROM VALUES {lines} "
                  "AS t(invoice_item_id, invoice_id, product_id, batch_id, quantity)"),
        spark.sql("SELECT * FROM VALUES (5L, 'B', TIMESTAMP_NTZ'2024-03-31 23:59:59', 'x', 'cash'), (5L, 'A', TIMESTAMP_NTZ'2024-04-01 00:00:00', NULL, NULL), "
                  "(6L, 'C', NULL, 'y', 'card') AS t(sale_id, invoice_no, created_at, customer_name, payment_mode)"),
        spark.sql("SELECT * FROM VALUES (7L, 'seven', 1L), (7L, 'seven', 1L), (8L, 'eight', 2L) AS t(product_id, product_name, category_id)"),
        spark.sql("SELECT * FROM VALUES (1L, 'all'), (1L, 'other') AS t(category_id, category_name)"),
        spark.sql("SELECT * FROM VALUES (3L, 7L, 1L, 4.00BD), (3L, 7L, 1L, 4.00BD) AS t(batch_id, product_id, purchase_id, purchase_rate)"),
        spark.sql("SELECT * FROM VALUES (1L, 2L) AS t(purchase_id, supplier_id)"),
        spark.sql("SELECT * FROM VALUES (2L, 'Sup') AS t(supplier_id, name)"),
    ]
    april = datetime.date(2024, 4, 1)
    expected = [
        (1, 5, "A", april, None, None, 7, "seven", "all", 3, 2, "Sup", 2.0, 20.0, 0.0, 8.0, 12.0),
        (2, 5, "A", april, None, None, 7, "seven", "all", None, None, None, 1.0, 10.0, 0.0, None, None),
        (3, None, None, None, None, None, None, None, None, 3, None, None, 1.0, 10.0, 0.0, None, None),
        (4, 6, "C", None, "y", "card", 8, "eight", None, 3, None, None, None, None, None, None, None),
        (5, 9, None, None, None, None, 9, None, None, 9, None, None, 1.0, 10.0, 0.0, None, None),
    ]
    for by_month in (False, True):
        assert sorted(map(tuple, supply.sales_fact(*tables, by_month=by_month).collect())) == expected


def test_only_lines_of_the_chosen_months_are_dealt_and_without_their_amounts(spark, sf0001):
    names = ("invoice_items", "sales_headers", "products", "categories", "stock_batches", "purchase_headers", "suppliers")
    fact = supply.sales_fact(*[read_table(spark, sf0001, n) for n in names], by_month=True)
    chosen = fact.where(F.date_format("sale_date", "yyyy-MM").isin("2024-11"))
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RepartitionByExpression")
    assert "sales_amount" in above and "sales_amount" not in below
    assert "2024-11" in below and "2024-11" not in above
    dealt = below.split("Join")[0]
    assert "product_name" in dealt and "category_id" in dealt and "category_name" not in dealt
