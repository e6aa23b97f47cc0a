"""Column functions and parameter checks on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockwise.functions import codes, money, params, text


def test_r2_rounds_halves_up(spark):
    rows = [(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.675"),), (Decimal("-0.004"),), (None,)]
    df = spark.createDataFrame(rows, "x decimal(10,4)")
    got = [r[0] for r in df.select(money.r2_double("x")).collect()]
    assert got == [1.01, -1.0, 2.68, -0.0, None]


def test_leading_int(spark):
    vals = [" 12abc", "x", "-1", "", None, "007", "+5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(text.leading_int("s")).collect()] == [12, None, -1, None, None, 7, 5]


def test_contains_like_treats_wildcards_as_wildcards(spark):
    df = spark.createDataFrame([("Para 500mg",), ("PARAxx",), (None,), ("50%",)], "s string")
    assert [r[0] for r in df.select(text.contains_like("s", "para")).collect()] == [True, True, False, False]
    assert [r[0] for r in df.select(text.contains_like("s", "5_0")).collect()] == [True, False, False, False]
    assert [r[0] for r in df.select(text.contains_like("s", "%")).collect()] == [True, True, False, True]


def test_name_and_phone_keys(spark):
    df = spark.createDataFrame([("  Acme   Pharma ", "+91 98765 43210"), ("acme pharma", "12345")], "n string, p string")
    rows = df.select(text.spaced_key("n"), text.name_key("n"), text.phone_key("p")).collect()
    assert rows[0][0] == rows[1][0] == "acme pharma"
    assert rows[0][1] == "acme   pharma"
    assert rows[0][2] == "9876543210" and rows[1][2] is None


def test_page_params():
    assert params.page_params(None, None) == (1, 50, 0)
    assert params.page_params("3x", "20") == (3, 20, 40)
    assert params.page_params(0, 9999) == (1, 500, 0)
    assert params.page_params(-2, "abc") == (1, 50, 0)


def test_date_range_checks():
    assert params.date_range("2024-01-01", "2024-01-31") == (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    for bad in [("2024-13-45", "2024-12-31"), ("2024-02-01", "2024-01-01"), ("", "2024-01-01"), ("2024/01/01", "2024-01-02")]:
        with pytest.raises(ValueError):
            params.date_range(*bad)


def test_codes(spark):
    df = spark.createDataFrame([(7, 2024, " pos", dt.date(2024, 12, 5)), (123456, 2025, None, dt.date(2025, 1, 1))],
                               "id bigint, y int, t string, d date")
    rows = df.select(codes.internal_barcode(F.col("id"), F.col("y")), codes.invoice_no(F.col("t"), F.col("d"), F.col("id"))).collect()
    assert rows[0][0] == "101202400007" and rows[1][0] == "1012025123456"
    assert rows[0][1].startswith("INV- POS-20241205-") and rows[1][1].startswith("INV-POS-20250101-")
    assert 0 <= int(rows[0][1].rsplit("-", 1)[1]) < 1000000


def test_sale_tables_accept_alternative_names(spark, tmp_path):
    # Made-up sale lines written with the alternative column names qty, rate and gst.
    from stockwise.sources.tables import MissingColumnError, read_table

    rows = [(1, 10, 3, 4, Decimal("2.00"), Decimal("5.5000"), Decimal("12.00"), dt.datetime(2024, 1, 2))]
    spark.createDataFrame(
        rows, "invoice_item_id bigint, invoice_id bigint, product_id bigint, batch_id bigint, qty decimal(9,2), "
        "rate decimal(12,4), gst decimal(4,2), created_at timestamp_ntz",
    ).write.parquet(str(tmp_path / "invoice_items.parquet"))
    df = read_table(spark, str(tmp_path), "invoice_items")
    r = df.first()
    assert df.columns[:5] == ["invoice_item_id", "invoice_id", "product_id", "batch_id", "quantity"]
    assert (r.quantity, r.selling_price, r.tax_percent) == (Decimal("2.00"), Decimal("5.5000"), Decimal("12.00"))
    spark.createDataFrame([(1, "POS")], "sale_id bigint, sale_type string").write.parquet(str(tmp_path / "sales_headers.parquet"))
    with pytest.raises(MissingColumnError, match="customer_name"):
        read_table(spark, str(tmp_path), "sales_headers")
