"""Streaming jobs end in the same state as their batch counterparts; the best-seller summary keeps its bound."""

import datetime as dt
import tempfile

import duckdb

from stockwise.plans import sales
from stockwise.streaming import jobs

RUN_AT = dt.datetime(2024, 12, 31, 21, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_sale_posting_equals_batch(spark, sf0001):
    batch = sales.post_sale_docs_job(spark, sf0001, publish_root=tempfile.mkdtemp(prefix="run-"), run_at=RUN_AT)
    stream = jobs.run_stream_post_sales(spark, sf0001, folder=tempfile.mkdtemp(prefix="run-"), run_at=RUN_AT)
    assert _rows(stream) == _rows(batch)


def test_best_sellers_within_bound(spark, sf0001):
    got = jobs.run_stream_top_products_approx(spark, sf0001, folder=tempfile.mkdtemp(prefix="run-")).collect()
    con = duckdb.connect()
    true = dict(
        con.execute(
            f"SELECT product_id, CAST(SUM(COALESCE(quantity, 0)) AS DOUBLE) FROM '{sf0001}/invoice_items.parquet' GROUP BY 1"
        ).fetchall()
    )
    total = sum(true.values())
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]
    for r in got:
        assert abs(r.est_quantity - true[r.product_id]) <= 0.001 * total
    fifth = sorted(true.values(), reverse=True)[4]
    must = {p for p, q in true.items() if q > fifth + 0.002 * total}
    assert must <= {r.product_id for r in got}


def test_misra_gries_merge_keeps_few_counters(spark):
    # Made-up weighted counts: 50 products, summary limited to 10 counters.
    counts = spark.createDataFrame([(i, float(100 - i)) for i in range(50)], "product_id bigint, count double")
    empty = spark.createDataFrame([], "product_id bigint, count double")
    merged = {r.product_id: r["count"] for r in jobs.misra_gries_merge(empty, counts, counters=10).collect()}
    total = sum(100 - i for i in range(50))
    assert len(merged) <= 10
    for p, c in merged.items():
        assert 0 <= (100 - p) - c <= total / 11


def test_stream_posting_resumes_after_stop(spark, sf0001):
    """Documents arrive in two steps; the stream is stopped in between and resumed from its checkpoint."""
    import os
    import shutil

    import pyarrow.parquet as pq

    tables = tempfile.mkdtemp(prefix="run-")
    for name in ("stock_batches", "sales_headers", "invoice_items"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    docs = pq.read_table(os.path.join(sf0001, "sale_docs.parquet")).sort_by([("received_at", "ascending"), ("doc_id", "ascending")])
    staged = os.path.join(tables, "sale_docs.parquet")
    os.makedirs(staged)
    half = docs.num_rows // 2
    pq.write_table(docs.slice(0, half), os.path.join(staged, "part-0.parquet"))
    folder = tempfile.mkdtemp(prefix="run-")
    first = jobs.run_stream_post_sales(spark, tables, folder=folder, run_at=RUN_AT).count()
    pq.write_table(docs.slice(half), os.path.join(staged, "part-1.parquet"))
    pq.write_table(docs.slice(half - 3, 3), os.path.join(staged, "part-2.parquet"))  # documents delivered again
    resumed = jobs.run_stream_post_sales(spark, tables, folder=folder, run_at=RUN_AT)
    batch = sales.post_sale_docs_job(spark, sf0001, publish_root=tempfile.mkdtemp(prefix="run-"), run_at=RUN_AT)
    assert 0 < first < resumed.count()
    assert _rows(resumed) == _rows(batch)


def test_daily_sales_state_survives_restart(spark, sf0001):
    """Headers arrive in two steps, with a stop in between; late headers still count for their own date."""
    import os

    import duckdb
    import pyarrow.parquet as pq

    tables = tempfile.mkdtemp(prefix="run-")
    staged = os.path.join(tables, "sales_headers.parquet")
    os.makedirs(staged)
    heads = pq.read_table(os.path.join(sf0001, "sales_headers.parquet"))
    # Later-created headers arrive first, earlier ones second: arrival order is not event order.
    ordered = heads.sort_by([("created_at", "descending")])
    half = heads.num_rows // 2
    pq.write_table(ordered.slice(0, half), os.path.join(staged, "part-0.parquet"))
    folder = tempfile.mkdtemp(prefix="run-")
    jobs.run_stream_daily_sales(spark, tables, folder=folder)
    pq.write_table(ordered.slice(half), os.path.join(staged, "part-1.parquet"))
    got = sorted(tuple(r) for r in jobs.run_stream_daily_sales(spark, tables, folder=folder).collect())
    con = duckdb.connect()
    want = sorted(
        con.execute(
            f"SELECT CAST(created_at AS DATE), CAST(SUM(COALESCE(total_amount, 0)) AS DOUBLE), COUNT(*) "
            f"FROM '{sf0001}/sales_headers.parquet' GROUP BY 1"
        ).fetchall()
    )
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and abs(g[1] - w[1]) < 1e-6 and g[2] == w[2]


def test_daily_profit_counts_late_lines_and_headers(spark, sf0001):
    """Lines arrive before and after their headers, in two steps with a stop in between; every day equals its own report."""
    import os
    import shutil

    import pyarrow.parquet as pq

    tables, folder = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    shutil.copy(f"{sf0001}/stock_batches.parquet", f"{tables}/stock_batches.parquet")
    parts = {}
    for name, backwards in (("sales_headers", False), ("invoice_items", True)):
        os.makedirs(f"{tables}/{name}.parquet")
        rows = pq.read_table(f"{sf0001}/{name}.parquet").sort_by([("created_at", "descending" if backwards else "ascending")])
        parts[name] = rows.slice(0, rows.num_rows // 2), rows.slice(rows.num_rows // 2)
    for step in range(2):
        for name, halves in parts.items():
            pq.write_table(halves[step], f"{tables}/{name}.parquet/part-{step}.parquet")
        got = {r.sale_date: (r.sales_amount, r.cost_amount, r.profit) for r in jobs.run_stream_daily_profit(spark, tables, folder).collect()}
    want = duckdb.sql(f"""
        SELECT CAST(h.created_at AS DATE), SUM(COALESCE(i.quantity * i.selling_price, 0)), SUM(COALESCE(i.quantity * b.purchase_rate, 0))
        FROM '{sf0001}/invoice_items.parquet' i JOIN '{sf0001}/sales_headers.parquet' h ON i.invoice_id = h.sale_id
        JOIN '{sf0001}/stock_batches.parquet' b USING (batch_id, product_id) GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _, _ in want}
    for day, amount, cost in want:
        assert all(abs(x - float(y)) < 1e-6 for x, y in zip(got[day], (amount, cost, amount - cost)))
