"""Estimates against exact answers computed in plain Python over the same tables."""

import math
import re

import duckdb
import pytest

from stockwise.plans import estimates


def _key(name):
    if name is None:
        return None
    k = re.sub(r"\s+", " ", name).strip(" ").lower()
    return k or None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_monthly_customers_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {}
    for month, name in duckdb.connect().execute(
        f"SELECT date_trunc('month', created_at)::DATE, customer_name FROM '{tables}/sales_headers.parquet'"
    ).fetchall():
        k = _key(name)
        if k and month is not None:
            exact.setdefault(month, set()).add(k)
    got = {r.month: r.est_customers for r in estimates.approx_monthly_customers_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for month, keys in exact.items():
        n = len(keys)
        if n <= 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invoice_quantiles_within_rank_tolerance(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    values = {}
    for month, v in duckdb.connect().execute(
        f"SELECT date_trunc('month', created_at)::DATE, total_amount::DOUBLE FROM '{tables}/sales_headers.parquet' "
        "WHERE total_amount IS NOT NULL"
    ).fetchall():
        values.setdefault(month, []).append(v)
    rows = estimates.invoice_value_quantiles_job(spark, tables).collect()
    assert {r.month for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.month])
        n = len(xs)
        assert r.invoices == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_audit_sample_counts_per_stratum(spark, data_root):
    tables = f"{data_root}/sf0.01"
    sizes = {}
    for month, pm in duckdb.connect().execute(
        f"SELECT date_trunc('month', created_at)::DATE, coalesce(upper(trim(payment_mode)), '') "
        f"FROM '{tables}/sales_headers.parquet'"
    ).fetchall():
        sizes[(month, pm)] = sizes.get((month, pm), 0) + 1
    rows = estimates.audit_invoice_sample_job(spark, tables).collect()
    counts = {}
    for r in rows:
        counts[(r.month, r.payment_mode)] = counts.get((r.month, r.payment_mode), 0) + 1
        assert r.stratum_size == sizes[(r.month, r.payment_mode)]
    assert counts == {k: max(1, math.ceil(0.01 * n)) for k, n in sizes.items()}
    again = {r.sale_id for r in estimates.audit_invoice_sample_job(spark, tables).collect()}
    assert again == {r.sale_id for r in rows}


def test_forecast_on_held_out_days(spark, data_root):
    """Forecast from history up to a cut-off day, scored on the following 14 days of actual sales.

    Per product, the forecast total over the horizon is compared with what sold: its squared error must be far
    below that of forecasting nothing, and the grand total must be within 10 % of the actual total.
    """
    tables = f"{data_root}/sf0.1"
    cut = "2024-12-17"
    fc = {}
    for r in estimates.product_demand_forecast_job(spark, tables, as_of=cut).collect():
        fc[r.product_id] = fc.get(r.product_id, 0.0) + r.forecast_qty
    actual = dict(
        duckdb.connect().execute(
            f"SELECT i.product_id, SUM(i.quantity)::DOUBLE FROM '{tables}/invoice_items.parquet' i "
            f"JOIN '{tables}/sales_headers.parquet' h ON h.sale_id = i.invoice_id "
            f"WHERE CAST(h.created_at AS DATE) > DATE '{cut}' AND CAST(h.created_at AS DATE) <= DATE '{cut}' + 14 GROUP BY 1"
        ).fetchall()
    )
    keys = set(fc) | set(actual)
    err_model = sum((fc.get(k, 0.0) - actual.get(k, 0.0)) ** 2 for k in keys)
    err_zero = sum(actual.get(k, 0.0) ** 2 for k in keys)
    assert err_model < 0.5 * err_zero
    assert abs(sum(fc.values()) - sum(actual.values())) <= 0.1 * sum(actual.values())
