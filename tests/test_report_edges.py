"""Reports on small hand-made tables: boundary days, NULL versus zero, empty inputs."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from stockwise.plans import catalog, dashboard, reports
from stockwise.sources.schemas import SCHEMAS

AS_OF = dt.date(2024, 6, 15)
T = dt.datetime(2024, 6, 15, 10, 0)


def _product(pid, name, min_alert):
    return (pid, 1, name, None, None, "box", "pcs", 1, None, None, None, None, min_alert, 1, 1, "FEFO", None, None, T, T)


def _batch(bid, pid, expiry, qty, rate="2.0000"):
    q = None if qty is None else Decimal(qty)
    return (bid, pid, 1, None, expiry, q, Decimal(0), q, Decimal(rate), None, None, T, T)


@pytest.fixture(scope="module")
def inventory(spark):
    products = spark.createDataFrame([_product(1, "A", 5), _product(2, "B", None)], SCHEMAS["products"])
    batches = spark.createDataFrame(
        [
            _batch(10, 1, AS_OF - dt.timedelta(days=1), "0.00"),  # expired, empty: Expired wins
            _batch(11, 1, AS_OF, "50.00"),  # expires today: Expiring Soon
            _batch(12, 1, AS_OF + dt.timedelta(days=30), "50.00"),  # last day of the horizon
            _batch(13, 1, AS_OF + dt.timedelta(days=31), "0.00"),  # just outside: Out of Stock
            _batch(14, 1, None, "5.00"),  # no expiry, at the threshold: Low Stock
            _batch(15, 2, None, "-1.00"),  # negative stock, threshold NULL as 0: Low Stock
            _batch(16, 2, None, None),  # NULL stock counts as 0: Out of Stock
            _batch(17, 3, None, "9.00"),  # unknown product: left out
        ],
        SCHEMAS["stock_batches"],
    )
    return products, batches


def test_inventory_status_precedence(inventory):
    products, batches = inventory
    got = {r.batch_id: r.status for r in reports.inventory_report_rows(batches, products, AS_OF).collect()}
    assert got == {10: "Expired", 11: "Expiring Soon", 12: "Expiring Soon", 13: "Out of Stock", 14: "Low Stock",
                   15: "Low Stock", 16: "Out of Stock"}
    s = reports.inventory_report_summary(batches, products, AS_OF).first()
    assert (s.total_products, s.low_stock_items, s.expired_expiring_items) == (2, 2, 3)
    assert s.total_stock_value == 208.0


def test_expiry_counts_include_empty_batches(inventory):
    _, batches = inventory
    assert dashboard.expiring_soon_count(batches, AS_OF).first()[0] == 2


def test_low_stock_is_per_product(inventory):
    products, batches = inventory
    rows = {r.product_id: (r.stock_qty, r.reorder_level) for r in dashboard.low_stock(products, batches).collect()}
    assert rows == {2: (-1.0, 0)}


@pytest.fixture(scope="module")
def sales(spark):
    headers = spark.createDataFrame(
        [
            (1, "POS", None, None, "INV-1", Decimal("10.0050"), Decimal("-1.0050"), Decimal("9.0000"), T),
            (2, "POS", "Ann", "Cash", "INV-2", Decimal("0"), Decimal("0"), Decimal("0"), T + dt.timedelta(days=1)),
        ],
        SCHEMAS["sales_headers"],
    )
    items = spark.createDataFrame(
        [
            (1, 1, 1, 10, Decimal("1.00"), Decimal("10.0000"), None, T),
            (2, 1, 1, 10, Decimal("1.00"), Decimal("10.0000"), Decimal("0.00"), T),
            (3, 1, 1, 10, Decimal("2.00"), Decimal("5.0000"), Decimal("12.00"), T),
            (4, 2, 1, 10, Decimal("1.00"), Decimal("0.0000"), Decimal("5.00"), T + dt.timedelta(days=1)),
        ],
        SCHEMAS["invoice_items"],
    )
    return headers, items


def test_null_and_zero_tax_stay_apart(sales):
    headers, items = sales
    rows = {(r.sale_id, r.tax_is_null, r.gst_percent): (r.taxable_amount, r.cgst, r.total)
            for r in reports.gst_report_rows(items, headers, "2024-06-15", "2024-06-15").collect()}
    assert rows == {(1, True, 0.0): (10.0, 0.0, 10.0), (1, False, 0.0): (10.0, 0.0, 10.0), (1, False, 12.0): (10.0, 0.6, 11.2)}


def test_rounding_halves_up_and_text_defaults(sales):
    headers, _ = sales
    r = reports.sales_report_rows(headers, "2024-06-15", "2024-06-15").first()
    assert (r.customer, r.payment_mode, r.taxable_amount, r.gst_amount) == ("", "", 10.01, -1.0)


def test_empty_range_gives_zero_summaries(spark, sales):
    headers, items = sales
    purchases = spark.createDataFrame([], SCHEMAS["purchase_headers"])
    s = reports.sales_report_summary(headers, "2020-01-01", "2020-01-31").first()
    assert tuple(s) == (0.0, 0, 0.0, 0.0)
    g = reports.gst_report_summary(headers, purchases, "2020-01-01", "2020-01-31").first()
    assert tuple(g) == (0.0, 0.0, 0.0, 0.0)


def test_zero_sales_margin_is_zero(spark, inventory, sales):
    products, batches = inventory
    headers, items = sales
    rows = {r.product_id: r for r in reports.profit_report_rows(items, headers, products, batches, "2024-06-16", "2024-06-16").collect()}
    assert rows[1].sales_amount == 0.0 and rows[1].margin_percent == 0.0 and rows[1].cost_amount == 2.0


@pytest.mark.parametrize("bad", [("2024-06-16", "2024-06-15"), ("2024-02-30", "2024-03-01"), (None, "2024-01-01")])
def test_bad_ranges_fail_before_planning(sales, bad):
    headers, _ = sales
    with pytest.raises(ValueError):
        reports.sales_report_rows(headers, *bad)


def test_page_past_the_end_is_empty(spark):
    cats = spark.createDataFrame([(1, "A", None, T, T), (2, "B", "", T, T)], SCHEMAS["categories"])
    assert catalog.category_list(cats, page=3, limit=1).count() == 0
    rows = catalog.category_list(cats, search="a", page=1, limit="x").collect()
    assert [(r.category_id, r.total) for r in rows] == [(1, 1)]


def test_pick_list_for_one_product(inventory):
    _, batches = inventory
    rows = [(r.batch_id, r.pick_rank) for r in catalog.product_batches(batches, [1]).orderBy("pick_rank").collect()]
    assert rows == [(14, 1), (11, 2), (12, 3)]
