"""Sale and purchase posting: set-based results against a sequential replay, rules, invariants, reruns."""

import datetime as dt
import re
import tempfile
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from stockwise.plans import sales
from stockwise.sources.tables import read_table


def _lead_int(s):
    if s is None:
        return None
    m = re.match(r"^\s*([+-]?\d+)", s)
    return int(m.group(1)) if m else None


def _num(s):
    if s is None:
        return None
    t = s.strip()
    if t == "":
        return Decimal(0)
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def replay_sales(tables):
    """One document at a time, in arrival order, exactly as a cashier's system would post them."""
    con = duckdb.connect()
    docs = con.execute(f"SELECT * FROM '{tables}/sale_docs.parquet'").fetchall()
    stock = {
        (b, p): (q or Decimal(0))
        for b, p, q in con.execute(f"SELECT batch_id, product_id, qty_available FROM '{tables}/stock_batches.parquet'").fetchall()
    }
    first = {}
    for row in docs:
        first.setdefault(row[0], row)
    used, out = {}, {}
    for doc_id, received, _, st, cn, pm, items in sorted(first.values(), key=lambda r: (r[1], r[0])):
        if any(x is None or str(x).strip() == "" for x in (st, cn, pm)) or not items:
            continue
        parsed = []
        for it in items:
            p, b = _lead_int(it["product_id"]), _lead_int(it["batch_id"])
            q, r, g = _num(it["quantity"]), _num(it["rate"]), _num(it["gst_percent"])
            if not (p and p > 0 and b and b > 0 and q is not None and q > 0 and r is not None and r >= 0 and g is not None and g >= 0):
                parsed = None
                break
            parsed.append((b, p, q))
        if parsed is None:
            continue
        run, bad = {}, None
        for i, (b, p, q) in enumerate(parsed):
            if (b, p) not in stock:
                bad = i
                break
            run[(b, p)] = run.get((b, p), 0) + q
            if used.get((b, p), 0) + run[(b, p)] > stock[(b, p)]:
                bad = i
                break
        if bad is None:
            for k, v in run.items():
                used[k] = used.get(k, 0) + v
        out[doc_id] = (bad is None, bad)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_allocation_equals_sequential_replay(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r.doc_id: (r.accepted, r.first_bad_item) for r in sales.allocate_sale_stock_job(spark, tables).collect()}
    assert got == replay_sales(tables)


def test_allocation_with_heavy_contention(spark):
    # Made-up documents: many documents compete for one small batch; a rejected one frees stock for later ones.
    docs = []
    for i in range(1, 41):
        qty = "3" if i % 4 else "50"
        items = [{"product_id": "1", "batch_id": "10", "quantity": qty, "rate": "1", "gst_percent": "0"}]
        if i % 5 == 0:
            items.append({"product_id": "2", "batch_id": "20", "quantity": "1", "rate": "1", "gst_percent": "5"})
        docs.append((i, dt.datetime(2024, 12, 20, 10, 0, i % 7), None, "POS", "c", "Cash", items))
    docs.append(docs[3])  # a document delivered twice
    sd = spark.createDataFrame(docs, read_table_schema("sale_docs"))
    stock = spark.createDataFrame(
        [(10, 1, Decimal("40.00")), (20, 2, Decimal("3.00"))], "batch_id bigint, product_id bigint, qty_available decimal(10,2)"
    )
    got = {r.doc_id: r.accepted for r in sales.allocate_sale_stock(sd, stock).collect()}
    order = sorted({d[0]: d for d in docs}.values(), key=lambda d: (d[1], d[0]))
    left = {10: Decimal(40), 20: Decimal(3)}
    want = {}
    for d in order:
        need = {}
        for it in d[6]:
            need[int(it["batch_id"])] = need.get(int(it["batch_id"]), 0) + Decimal(it["quantity"])
        ok = all(left[b] >= q for b, q in need.items())
        if ok:
            for b, q in need.items():
                left[b] -= q
        want[d[0]] = ok
    assert got == want


def read_table_schema(name):
    from stockwise.sources.schemas import SCHEMAS

    return SCHEMAS[name]


def test_category_requests_replay_in_order(spark):
    # Made-up requests: a rename frees a name for a later create; a guarded delete; unknown target.
    cats = spark.createDataFrame(
        [(1, "Pain", None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)),
         (2, "Cold", None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
        read_table_schema("categories"),
    )
    prods = spark.createDataFrame([(10, 1)], "product_id bigint, category_id int")
    t = dt.datetime(2024, 12, 1)
    reqs = [
        (1, t, "category", "create", None, '{"category_name": " pain "}', None),
        (2, t + dt.timedelta(1), "category", "update", "2", '{"category_name": "Flu"}', None),
        (3, t + dt.timedelta(2), "category", "create", None, '{"category_name": "cold "}', None),
        (4, t + dt.timedelta(3), "category", "delete", "1", None, None),
        (5, t + dt.timedelta(4), "category", "delete", " 2x", None, None),
        (6, t + dt.timedelta(5), "category", "update", "77", '{"category_name": "X"}', None),
        (7, t + dt.timedelta(6), "category", "create", None, '{"category_name": "  "}', None),
    ]
    cr = spark.createDataFrame(reqs, read_table_schema("catalog_requests"))
    from stockwise.plans.requests import apply_category_requests

    got = {r.request_id: (r.outcome, r.reason, r.category_id, r.category_name) for r in apply_category_requests(cr, cats, prods).collect()}
    assert got == {
        1: ("rejected", "duplicate_name", None, None),
        2: ("applied", None, 2, "Flu"),
        3: ("applied", None, 4, "cold"),
        4: ("rejected", "in_use", 1, None),
        5: ("rejected", "invalid_id", None, None),
        6: ("rejected", "not_found", None, None),
        7: ("rejected", "missing_name", None, None),
    }


def test_category_snapshot_after_requests(spark):
    # Made-up categories and requests: rename, blank description, create, delete of the renamed one.
    cats = spark.createDataFrame(
        [(1, "Pain", "x", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)),
         (2, "Cold", None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))],
        read_table_schema("categories"),
    )
    prods = spark.createDataFrame([(10, 1)], "product_id bigint, category_id int")
    t = dt.datetime(2024, 12, 1)
    reqs = [
        (1, t, "category", "update", "1", '{"category_name": " Pain relief ", "description": ""}', None),
        (2, t + dt.timedelta(1), "category", "create", None, '{"category_name": "Skin", "description": "creams"}', None),
        (3, t + dt.timedelta(2), "category", "delete", "2", None, None),
    ]
    cr = spark.createDataFrame(reqs, read_table_schema("catalog_requests"))
    from stockwise.plans.requests import category_changes

    run_at = dt.datetime(2024, 12, 31, 8)
    out = category_changes(cr, cats, prods, run_at)
    snap = {r.category_id: (r.category_name, r.description, r.updated_at) for r in out["categories"].collect()}
    assert snap == {1: ("Pain relief", None, run_at), 3: ("Skin", "creams", run_at)}
    assert out["category_rejects"].count() == 0


def test_supplier_requests_see_names_already_shared(spark):
    # Made-up suppliers: two stored records already share a name; renaming one of them to it is a clash.
    sups = spark.createDataFrame(
        [(1, "Acme", None, None, None, None, dt.datetime(2024, 1, 1)),
         (2, "ACME ", None, None, None, None, dt.datetime(2024, 1, 1)),
         (3, "Zen", "", None, None, None, dt.datetime(2024, 1, 1))],
        read_table_schema("suppliers"),
    )
    t = dt.datetime(2024, 12, 1)
    reqs = [
        (1, t, "supplier", "update", "3", '{"name": "acme", "phone": ""}', None),
        (2, t + dt.timedelta(1), "supplier", "update", "1", '{"name": "Acme", "phone": "98"}', None),
        (3, t + dt.timedelta(2), "supplier", "delete", "2", None, None),
        (4, t + dt.timedelta(3), "supplier", "update", "3", '{"name": " Acme ", "email": "z@x"}', None),
    ]
    cr = spark.createDataFrame(reqs, read_table_schema("catalog_requests"))
    from stockwise.plans.requests import apply_supplier_requests

    got = {r.request_id: (r.outcome, r.reason, r.name, r.phone, r.email) for r in apply_supplier_requests(cr, sups).collect()}
    assert got == {
        1: ("rejected", "duplicate_name", None, None, None),
        2: ("rejected", "duplicate_name", None, None, None),
        3: ("applied", None, None, None, None),
        4: ("rejected", "duplicate_name", None, None, None),
    }


def _r2(x):
    from decimal import ROUND_FLOOR

    return float((x * 100 + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR) / 100)


def replay_sale_outcomes(tables):
    """Status, reason and rounded totals of every document, posting them one at a time."""
    con = duckdb.connect()
    docs = con.execute(f"SELECT * FROM '{tables}/sale_docs.parquet'").fetchall()
    stock = {
        (b, p): (q or Decimal(0))
        for b, p, q in con.execute(f"SELECT batch_id, product_id, qty_available FROM '{tables}/stock_batches.parquet'").fetchall()
    }
    first = {}
    for row in docs:
        first.setdefault(row[0], row)
    used, out = {}, {}
    for doc_id, _, _, st, cn, pm, items in sorted(first.values(), key=lambda r: (r[1], r[0])):
        if any(x is None or str(x).strip() == "" for x in (st, cn, pm)):
            out[doc_id] = ("rejected", "missing_field", None, None, None)
            continue
        if not items:
            out[doc_id] = ("rejected", "no_items", None, None, None)
            continue
        parsed = []
        for it in items:
            p, b = _lead_int(it["product_id"]), _lead_int(it["batch_id"])
            q, r, g = _num(it["quantity"]), _num(it["rate"]), _num(it["gst_percent"])
            if not (p and p > 0 and b and b > 0 and q is not None and q > 0 and r is not None and r >= 0 and g is not None and g >= 0):
                parsed = None
                break
            parsed.append((b, p, q, r, g))
        if parsed is None:
            out[doc_id] = ("rejected", "bad_line", None, None, None)
            continue
        if any((b, p) not in stock for b, p, *_ in parsed):
            out[doc_id] = ("rejected", "batch_not_found", None, None, None)
            continue
        need = {}
        for b, p, q, *_ in parsed:
            need[(b, p)] = need.get((b, p), 0) + q
        if any(used.get(k, 0) + v > stock[k] for k, v in need.items()):
            out[doc_id] = ("rejected", "insufficient_stock", None, None, None)
            continue
        for k, v in need.items():
            used[k] = used.get(k, 0) + v
        sub = sum(q * r for _, _, q, r, _ in parsed)
        gst = sum(q * r * g / 100 for _, _, q, r, g in parsed)
        out[doc_id] = ("posted", None, _r2(sub), _r2(gst), _r2(sub + gst))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sale_outcomes_equal_sequential_posting(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    t = {n: read_table(spark, tables, n) for n in ("sale_docs", "stock_batches", "sales_headers", "invoice_items")}
    res = sales.post_sale_docs(t["sale_docs"], t["stock_batches"], t["sales_headers"], t["invoice_items"], dt.datetime(2024, 12, 31, 9))
    got = {r.doc_id: (r.status, r.reason, r.subtotal, r.gst_amount, r.total_amount) for r in res["outcomes"].collect()}
    assert got == replay_sale_outcomes(tables)


def replay_purchase_outcomes(tables, as_of):
    """Reason, line count and rounded totals of every purchase document, posting them one at a time."""
    con = duckdb.connect()
    docs = con.execute(f"SELECT * FROM '{tables}/purchase_docs.parquet'").fetchall()
    suppliers = {r[0] for r in con.execute(f"SELECT supplier_id FROM '{tables}/suppliers.parquet'").fetchall()}
    products = {r[0] for r in con.execute(f"SELECT product_id FROM '{tables}/products.parquet'").fetchall()}
    taken = {
        (s, (n or "").strip(" "))
        for s, n in con.execute(f"SELECT supplier_id, invoice_number FROM '{tables}/purchase_headers.parquet'").fetchall()
    }

    def real_date(text):
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text or ""):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None

    first = {}
    for row in docs:
        first.setdefault(row[0], row)
    out = {}
    for doc_id, _, sup, inv, day, _, _, items in sorted(first.values(), key=lambda r: (r[1], r[0])):
        inv_t = (inv or "").strip(" ")
        reason = None
        if sup is None:
            reason = "missing_supplier"
        elif not inv_t:
            reason = "missing_invoice_number"
        elif not items:
            reason = "no_items"
        elif any(
            it["product_id"] is None or it["qty"] is None or it["qty"] <= 0 or it["purchase_rate"] is None
            or it["purchase_rate"] <= 0
            or (it["expiry_date"] is not None and it["expiry_date"] != "" and real_date(it["expiry_date"]) is None)
            for it in items
        ):
            reason = "bad_line"
        elif sup not in suppliers:
            reason = "unknown_supplier"
        elif (sup, inv_t) in taken:
            reason = "duplicate_invoice"
        elif real_date(day) is None:
            reason = "bad_invoice_date"
        else:
            faults = ("unknown_product" if it["product_id"] not in products else "expired" if it["expiry_date"] and real_date(it["expiry_date"]) <= as_of else None for it in items)
            reason = next(filter(None, faults), None)
        if reason:
            out[doc_id] = ("rejected", reason, None, None, None, None)
            continue
        taken.add((sup, inv_t))
        sub = sum(Decimal(str(it["qty"])) * Decimal(str(it["purchase_rate"])) for it in items)
        gst = sum(Decimal(str(it["qty"])) * Decimal(str(it["purchase_rate"])) * Decimal(str(it["gst"] or 0)) / 100 for it in items)
        out[doc_id] = ("posted", None, len(items), _r2(sub), _r2(gst), _r2(sub + gst))
    return out
