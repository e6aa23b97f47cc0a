"""Change requests: the per-component replay equals one sequential pass over all requests, created records included."""

import datetime as dt
import json
import random
import re
import tempfile

import duckdb
import pytest

from stockwise.plans import requests
from stockwise.sources.schemas import SCHEMAS
from stockwise.sources.tables import read_table


def _lead(s):
    m = re.match(r"^\s*([+-]?\d+)", s) if s is not None else None
    return int(m.group(1)) if m else None


def _field(body, name):
    try:
        v = json.loads(body).get(name) if body else None
    except (ValueError, AttributeError):
        return None
    return v if v is None or isinstance(v, str) else json.dumps(v)


def _nk(s):
    return s.strip(" ").lower() if s is not None else None


def _whole(s):
    """The number that a path id stands for: None if it is none, -1 if no stored id can equal it."""
    try:
        n = float(s)
    except (TypeError, ValueError):
        return None
    return int(n) if n == int(n) and abs(n) < 1 << 53 else -1


def sequential(rows, existing, entity, name_field, usage):
    """One request after another; every create takes the next id, also if it is rejected."""
    ids = {i: n for i, n in existing}
    next_id = max(ids) if ids else 0
    out = {}
    for rid, action, target, body in rows:
        name = _field(body, name_field)
        name = name.strip(" ") if name is not None else None
        key = _nk(name)
        tgt = _whole(target) if entity == "category" else _lead(target)
        reason = None
        if action == "create":
            next_id += 1
            tgt = next_id
        if action != "create" and entity == "category" and tgt is None:
            reason = "invalid_id"
        elif action != "delete" and not name:
            reason = "missing_name"
        elif action != "create" and tgt not in ids:
            reason = "not_found"
        elif action != "delete" and any(n == key and i != tgt for i, n in ids.items()):
            reason = "duplicate_name"
        elif action == "delete" and usage.get(tgt, 0) > 0:
            reason = "in_use"
        elif action == "delete":
            del ids[tgt]
        else:
            ids[tgt] = key
        hidden = reason and (action == "create" or (entity == "category" and reason in ("invalid_id", "not_found")))
        out[rid] = ("rejected" if reason else "applied", reason, None if hidden else tgt, None if reason or action == "delete" else name)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_requests_equal_sequential_pass(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT request_id, action, target_id, body FROM '{tables}/catalog_requests.parquet' "
        "WHERE entity = 'category' ORDER BY received_at, request_id"
    ).fetchall()
    existing = [(i, _nk(n)) for i, n in con.execute(f"SELECT category_id, category_name FROM '{tables}/categories.parquet'").fetchall()]
    usage = dict(con.execute(f"SELECT category_id, COUNT(*) FROM '{tables}/products.parquet' GROUP BY 1").fetchall())
    want = sequential(rows, existing, "category", "category_name", usage)
    got = {}
    for r in requests.apply_category_requests(*[read_table(spark, tables, n) for n in ("catalog_requests", "categories", "products")]).collect():
        got[r.request_id] = (r.outcome, r.reason, r.category_id, r.category_name)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supplier_requests_equal_sequential_pass(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT request_id, action, target_id, body FROM '{tables}/catalog_requests.parquet' "
        "WHERE entity = 'supplier' ORDER BY received_at, request_id"
    ).fetchall()
    existing = [(i, _nk(n)) for i, n in con.execute(f"SELECT supplier_id, name FROM '{tables}/suppliers.parquet'").fetchall()]
    want = sequential(rows, existing, "supplier", "name", {})
    got = {}
    for r in requests.apply_supplier_requests(read_table(spark, tables, "catalog_requests"), read_table(spark, tables, "suppliers")).collect():
        got[r.request_id] = (r.outcome, r.reason, r.supplier_id, r.name)
    assert got == want


def test_every_product_field_rule_rejects_with_its_message(spark, sf0001):
    # Made-up products: each breaks one rule, the first and the last few break none.
    salt = {"salt": "zinc", "strength": "5mg", "form": "oxide"}
    cases = [
        ({}, None),
        ({"sku": "s" * 101}, "sku is longer than 100"),
        ({"base_unit": "u" * 21}, "base_unit is longer than 20"),
        ({"hsn_code": "1" * 21}, "hsn_code is longer than 20"),
        ({"schedule_category": "H" * 51}, "schedule_category is longer than 50"),
        ({"manufacturer": "m" * 151}, "manufacturer is longer than 150"),
        ({"hsn_code": 3004}, "hsn_code must be text"),
        ({"base_unit": ""}, "base_unit must not be empty"),
        ({"batch_mandatory": None}, "batch_mandatory must not be null"),
        ({"unit_per_pack": 2.5}, "unit_per_pack must be an integer >= 1"),
        ({"is_batch_tracked": 2}, "is_batch_tracked must be 0 or 1"),
        ({"batch_mandatory": "yes"}, "batch_mandatory must be 0 or 1"),
        ({"selling_price": ""}, "selling_price must be >= 0"),
        *[({"salt_composition": bad}, "salt_composition must be a list of entries with salt and strength")
          for bad in ([salt, {"salt": "zinc"}], [{"strength": "5mg"}], [{"salt": "", "strength": "5mg"}], [{"salt": "zinc", "strength": 5}], [None], "zinc")],
        ({"salt_composition": [salt], "unit_per_pack": "10.0", "is_batch_tracked": 0, "sku": "", "hsn_code": None}, None),
        ({"salt_composition": None, "tax_percent": 28.001}, None),
        ({"salt_composition": []}, None),
    ]
    bodies = [json.dumps({"product_name": f"Rule case {i}", "unit": "strip"} | fields) for i, (fields, _) in enumerate(cases)]
    bodies.append('{"product_name": "Rule case twice", "unit": "strip", "unit": "box"}')
    wanted = [m and [m] for _, m in cases] + [["body must be a JSON object without repeated keys"]]
    frame = spark.createDataFrame(
        [(i, "product", "create", None, b) for i, b in enumerate(bodies)], "request_id long, entity string, action string, target_id string, body string"
    ).selectExpr("*", "timestamp_ntz'2024-12-30 10:00:00' AS received_at")
    parts = requests.product_changes(frame, read_table(spark, sf0001, "products"), None)
    got = {r.request_id: (r.outcome, r.errors) for r in parts["outcomes"].collect()}
    assert got == {i: ("rejected" if m else "applied", m) for i, m in enumerate(wanted)}
    stored = {r.product_name: r for r in parts["products"].where("product_name LIKE 'Rule case %'").collect()}
    assert len(stored) == sum(m is None for m in wanted)
    packed = stored[f"Rule case {len(cases) - 3}"]
    assert (packed.unit_per_pack, packed.is_batch_tracked, json.loads(packed.salt_composition)) == (10, 0, [salt])


def test_records_created_in_the_same_run_can_be_changed_and_deleted(spark, sf0001):
    """Made-up requests: of every entity, one new record is renamed and another deleted; a rejected create has no id."""
    day = dt.datetime(2024, 12, 30)
    kinds = {
        "category": ("category_name", {}, "categories", "category_id"), "supplier": ("name", {}, "suppliers", "supplier_id"),
        "product": ("product_name", {"unit": "strip"}, "products", "product_id"),
    }
    for entity, (field, extra, table, key) in kinds.items():
        stored = read_table(spark, sf0001, table)
        last = stored.agg({key: "max"}).first()[0]
        body = lambda name: json.dumps({field: name} | extra)
        steps = [
            ("create", None, body("Brand new one")), ("create", None, body(" brand NEW one")), ("create", None, body("Second new one")),
            ("update", str(last + 1), body("Renamed at once")), ("delete", str(last + 3), None), ("update", str(last + 3), body("Too late")),
            ("update", str(last + 2), body("Never made")), ("create", None, body("brand new one")), ("delete", str(last + 9), None),
        ]
        frame = spark.createDataFrame(
            [(i, day + dt.timedelta(seconds=i), entity, *s, None) for i, s in enumerate(steps)], SCHEMAS["catalog_requests"]
        )
        others = [read_table(spark, sf0001, "products")] if entity == "category" else []
        parts = {"category": requests.category_changes, "supplier": requests.supplier_changes, "product": requests.product_changes}[entity](frame, stored, *others, None)
        got = [(r.outcome, r.reason) for r in parts["outcomes"].orderBy("request_id").collect()]
        applied, missing = ("applied", None), ("rejected", "not_found")
        assert got == [applied, ("rejected", "duplicate_name"), applied, applied, applied, missing, missing, applied, missing]
        added = {r[key]: r[field if entity != "supplier" else "name"] for r in parts[table].where(f"{key} > {last}").collect()}
        assert added == {last + 1: "Renamed at once", last + 4: "brand new one"}
        assert parts[table].count() == stored.count() + 2


def test_random_requests_for_few_names_equal_sequential_pass(spark):
    """Made-up requests: a handful of names and ids, so that most requests depend on others."""
    for seed in range(3):
        rng, day = random.Random(seed), dt.datetime(2024, 12, 30)
        existing = [(i, f"n{i}") for i in range(1, 9)]
        rows = []
        for i in range(150):
            action = rng.choice(["create"] * 4 + ["update", "update", "delete"])
            name = f"{rng.choice('Nn')}{rng.randrange(1, 40)}"
            rows.append((i, action, None if action == "create" else str(rng.choice([*range(1, 6), rng.randrange(9, 60)])), json.dumps({"name": name})))
        frame = spark.createDataFrame([(i, day + dt.timedelta(seconds=i // 3), "supplier", a, t, b, None) for i, a, t, b in rows], SCHEMAS["catalog_requests"])
        stored = spark.createDataFrame([(i, n, *[None] * 4, day) for i, n in existing], SCHEMAS["suppliers"])
        got = {r.request_id: (r.outcome, r.reason, r.supplier_id, r.name) for r in requests.apply_supplier_requests(frame, stored).collect()}
        assert got == sequential(rows, existing, "supplier", "name", {})


def test_a_name_that_very_many_ask_for_is_not_replayed(spark):
    """Made-up requests: 100,000 creates for one new name, and as many for one that a stored record keeps."""
    rows = spark.range(200_000).selectExpr(
        "'req' AS kind", "timestamp_ntz'2024-12-30 10:00:00' AS ts", "id AS rid", "'create' AS action", "id + 10 AS target",
        "IF(id % 2 = 0, 'new', 'old') AS nkey", "CAST(NULL AS string) AS bkey", "0L AS usage",
    )
    stored = spark.sql("""SELECT 'row' AS kind, CAST(NULL AS timestamp_ntz) AS ts, CAST(NULL AS bigint) AS rid, CAST(NULL AS string) AS action,
        1L AS target, 'old' AS nkey, CAST(NULL AS string) AS bkey, 0L AS usage""")
    assert rows.join(requests.surely_taken(rows, stored), "rid", "left_anti").select("rid").collect() == [(0,)]
    found = requests.replay_requests(rows, stored)
    assert [r.rid for r in found.where("outcome = 'applied'").collect()] == [0] and found.count() == 200_000


def test_all_kinds_of_requests_share_one_folder(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    asked = {r.entity: r["count"] for r in read_table(spark, sf0001, "catalog_requests").groupBy("entity").count().collect()}
    assert requests.apply_category_requests_job(spark, sf0001, root).count() == asked["category"]
    assert requests.apply_supplier_requests_job(spark, sf0001, root).count() == asked["supplier"]
