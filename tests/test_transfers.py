"""Stock transfers against a one-by-one replay: given tables, chains of transfers, and one store that all want."""

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from stockwise.plans import transfers
from stockwise.sources.schemas import SCHEMAS
from stockwise.sources.state import posted_state
from stockwise.sources.tables import read_table

DAY = dt.datetime(2024, 12, 20)


def replay(docs, stock, stores):
    """Outcome of every document and the stock it leaves, moving one document at a time."""
    held = defaultdict(int)
    for store, batch, qty in stock:
        held[store, batch] += qty or 0
    out = {}
    for doc, _, source, target, items in sorted({d[0]: d for d in docs}.values(), key=lambda d: (d[1], d[0])):
        if source not in stores or target not in stores or source == target:
            out[doc] = ("rejected", "bad_store", None, None)
        elif not items:
            out[doc] = ("rejected", "no_items", None, None)
        elif any(i is None or i["batch_id"] is None or (i["quantity"] or 0) <= 0 for i in items):
            out[doc] = ("rejected", "bad_line", None, None)
        else:
            need = Counter()
            for i in items:
                need[i["batch_id"]] += i["quantity"]
            if any(held[source, b] < q for b, q in need.items()):
                out[doc] = ("rejected", "insufficient_stock", None, None)
                continue
            for b, q in need.items():
                held[source, b] -= q
                held[target, b] += q
            out[doc] = ("posted", None, len(items), sum(need.values()))
    return out, {k: q for k, q in held.items() if q}


def check(spark, docs, stock, stores, result):
    outcomes, left = replay(docs, stock, stores)
    assert {r.doc_id: (r.status, r.reason, r.line_count, r.total_qty) for r in result["outcomes"].collect()} == outcomes
    return left


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents_equal_replay_and_rerun_moves_nothing(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duckdb.connect()
    docs = con.execute(f"SELECT doc_id, received_at, from_store_id, to_store_id, items FROM '{tables}/transfer_docs.parquet'").fetchall()
    stock = con.execute(f"SELECT store_id, batch_id, qty_available FROM '{tables}/store_stock.parquet'").fetchall()
    stores = {r[0] for r in con.execute(f"SELECT store_id FROM '{tables}/stores.parquet'").fetchall()}
    root = tempfile.mkdtemp(prefix="run-")
    outcomes, left = replay(docs, stock, stores)
    for _ in range(2):
        got = transfers.stock_transfer_between_stores_job(spark, tables, publish_root=root).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == outcomes and len(got) == len(outcomes)
        now = read_table(spark, posted_state(spark, tables, root), "store_stock")
        rows = now.groupBy("store_id", "batch_id").agg(F.sum("qty_available").alias("q")).where("q != 0").collect()
        assert {(r.store_id, r.batch_id): r.q for r in rows} == left
    assert now.groupBy("store_stock_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_and_a_store_that_all_want(spark, seed):
    """Made-up transfers: most take from store 1, others send on at once what they were just sent."""
    rng = random.Random(seed)
    stock = [(i, 1 if i < 5 else 2, i % 4, 7, rng.randrange(30)) for i in range(9)]
    docs = []
    for i in range(120):
        source = 1 if rng.random() < 0.6 else rng.randrange(2, 6)
        items = [{"batch_id": rng.randrange(4), "quantity": rng.randrange(1, 9)} for _ in range(rng.randrange(1, 4))]
        docs.append((i, DAY + dt.timedelta(seconds=i // 3), source, rng.randrange(1, 6), items))
    docs += [(200 + i, DAY + dt.timedelta(days=1, seconds=i), i % 5 + 1, (i + 1) % 5 + 1, [{"batch_id": 50, "quantity": 5}]) for i in range(12)]
    stock.append((20, 1, 50, 7, 5))
    docs += [docs[4], (300, DAY, 1, 2, [None]), (301, DAY, 1, 2, [{"batch_id": 1, "quantity": 1 << 62}] * 3)]
    result = transfers.transfer_stock(
        spark.createDataFrame(docs, SCHEMAS["transfer_docs"]),
        spark.createDataFrame(stock, "store_stock_id long, store_id long, batch_id long, product_id long, qty_available int").withColumn("qty_available", F.col("qty_available").cast("decimal(10,2)")),
        spark.createDataFrame([(i,) for i in range(1, 6)], "store_id long"),
    )
    check(spark, docs, [(s, b, q) for _, s, b, _, q in stock], set(range(1, 6)), result)
    sums = result["store_movements"].agg(F.sum("qty_in"), F.sum("qty_out")).first()
    assert sums[0] == sums[1]


def test_no_documents(spark, sf0001):
    result = transfers.transfer_stock(*(read_table(spark, sf0001, n).limit(0) for n in ("transfer_docs", "store_stock", "stores")))
    assert all(part.count() == 0 for part in result.values())
