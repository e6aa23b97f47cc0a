"""Batches picked for orders equal a one-by-one replay, on given tables and for one product that all want."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from stockwise.plans import picking
from stockwise.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)
NEVER = dt.date.min


def replay(orders, methods, batches):
    """doc_id, item_no, product_id, batch_id and quantity, serving one item at a time."""
    shelves = defaultdict(list)
    for b in batches:
        if b.qty_available and b.qty_available > 0 and (b.expiry_date is None or b.expiry_date >= AS_OF):
            age = (b.created_at - dt.datetime(1970, 1, 1)).total_seconds()
            method = methods.get(b.product_id)
            key = {"FIFO": (age,), "LIFO": (-age,)}.get(method, (b.expiry_date or NEVER, age))
            shelves[b.product_id].append([*key, b.batch_id, b.qty_available])
    for shelf in shelves.values():
        shelf.sort(reverse=True)
    out = set()
    for o in sorted(orders, key=lambda o: (o.received_at, o.doc_id, o.item_no)):
        left, shelf = o.quantity, shelves[o.product_id]
        while left and shelf:
            taken = min(left, shelf[-1][-1])
            out.add((o.doc_id, o.item_no, o.product_id, shelf[-1][-2], float(taken)))
            left -= taken
            shelf[-1][-1] -= taken
            if not shelf[-1][-1]:
                shelf.pop()
        if left:
            out.add((o.doc_id, o.item_no, o.product_id, None, float(left)))
    return out


def check(orders, products, batches):
    found = [tuple(r) for r in picking.pick_order_batches(orders, products, batches, AS_OF.isoformat()).collect()]
    wanted = replay(orders.collect(), {p.product_id: p.default_batch_allocation for p in products.collect()}, batches.collect())
    assert len(found) == len(set(found)) and set(found) == wanted
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_given_tables_equal_a_replay(spark, data_root, folder):
    docs, products, batches = (read_table(spark, f"{data_root}/{folder}", n) for n in ("sale_docs", "products", "stock_batches"))
    assert check(picking.staged_orders(docs), products, batches)


def test_one_product_that_all_want(spark):
    # Made-up orders and batches: fractions, equal times, unknown products and more demand than stock.
    rng, day = random.Random(5), dt.datetime(2024, 12, 1)
    orders = [(d, day + dt.timedelta(hours=rng.randrange(40)), i, rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(1, 900) / 100) for d in range(600) for i in range(2)]
    batches = [
        (b, rng.choice([1, 1, 2, 3]), rng.choice([None, dt.date(2024, 12, 30), AS_OF, dt.date(2025, 5, 1)]), rng.randrange(0, 2000) / 100,
         day - dt.timedelta(days=rng.randrange(9))) for b in range(300)
    ]
    check(
        spark.createDataFrame(orders, "doc_id long, received_at timestamp_ntz, item_no int, product_id long, quantity double").selectExpr(
            "doc_id", "received_at", "item_no", "product_id", "CAST(quantity AS decimal(20,6)) AS quantity"),
        spark.createDataFrame([(1, "LIFO"), (2, "FIFO")], "product_id long, default_batch_allocation string"),
        spark.createDataFrame(batches, "batch_id long, product_id long, expiry_date date, qty double, created_at timestamp_ntz").selectExpr(
            "*", "CAST(qty AS decimal(10,2)) AS qty_available"),
    )


def test_substitutes_compare_salts_and_strengths(spark):
    # Made-up compositions.
    salts = {
        1: '[{"salt": "Iron ", "strength": "5MG"}, {"salt": "zinc"}]', 2: '[{"salt": "ZINC"}, {"salt": "iron", "strength": " 5mg", "note": "x"}, {"salt": "zinc"}]',
        3: '[{"salt": "iron", "strength": "5mg"}, {"salt": "zinc", "strength": ""}]', 4: '[{"salt": "iron"}, {"strength": "5mg"}]', 5: "[]", 6: "", 7: None,
        8: '{"salt": "iron"}', 9: '["iron", "zinc"]', 10: "[]",
    }
    products = spark.createDataFrame(list(salts.items()), "product_id long, salt_composition string")
    stock = spark.createDataFrame([(i, 2.0 if i != 1 else 0.0, None) for i in salts], "product_id long, qty_available double, expiry_date date")
    found = {tuple(r) for r in picking.product_substitutes(products, stock).collect()}
    assert found == {(1, 2, True, 2.0), (1, 3, False, 2.0), (2, 3, False, 2.0), (3, 2, False, 2.0)}
