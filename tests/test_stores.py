"""Store-item form ingest against a plain Python reading of the same forms."""

import json
import re
import tempfile

import duckdb
import pytest

from stockwise.plans import stores
from stockwise.sources.tables import read_table


def _as_object(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _lead(v):
    try:
        return int(v) if v is not None and not isinstance(v, (dict, list)) and re.fullmatch(r"-?\d+", str(v)) else None
    except ValueError:
        return None


def _num(v):
    try:
        return float(v) if v is not None and not isinstance(v, (dict, list, bool)) else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_forms_match_python(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT request_id, body, files FROM '{tables}/catalog_requests.parquet' WHERE entity = 'store_items'"
    ).fetchall()
    want = set()
    for rid, body, files in rows:
        form = _as_object(body)
        if form is None:
            continue
        items = {k: v for k, v in form.items() if re.fullmatch(r"item_(\d+)", k)}
        parsed = {k: _as_object(v) if isinstance(v, str) else None for k, v in items.items()}
        if not items or any(v is None for v in parsed.values()):
            continue
        for k, obj in parsed.items():
            n = k.split("_", 1)[1]
            photo = next((f["filename"] for f in (files or []) if f["fieldname"] == f"photo_{n}"), "")
            want.add((rid, k, _lead(obj.get("store")), _text(obj.get("productName")), _num(obj.get("price")), 50, photo))
    got = {tuple(r) for r in stores.ingest_store_item_forms(read_table(spark, tables, "catalog_requests")).collect()}
    assert got == want


def test_added_stores_are_found_beside_the_stored_ones(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    added = {r.store_id for r in stores.add_stores_job(spark, sf0001, publish_root=root).collect()}
    stored = {r.store_id for r in stores.store_detail_job(spark, sf0001).collect()}
    assert added and not added & stored
    assert {r.store_id for r in stores.store_detail_job(spark, sf0001, publish_root=root).collect()} == added | stored
