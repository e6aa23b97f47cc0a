"""Duplicate groups against a union-find over the same links."""

import re

import duckdb
import pytest

from stockwise.plans import duplicates


def _groups(rows, key_fns):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        for i, fn in enumerate(key_fns):
            k = fn(r)
            if k is None:
                continue
            if (i, k) in first:
                a, b = find(first[(i, k)]), find(r[0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[(i, k)] = r[0]
    members = {}
    for r in rows:
        members.setdefault(find(r[0]), []).append(r[0])
    return {x: (min(m), len(m)) for m in members.values() if len(m) > 1 for x in m}


def _spaced(s):
    return None if s is None else (re.sub(r"\s+", " ", s).strip(" ").lower() or None)


def _phone(p):
    if p is None:
        return None
    digits = re.sub(r"[^0-9]", "", p)
    return digits[-10:] if len(digits) >= 10 else None


def _gstin(g):
    return (g.strip(" ").upper() or None) if g is not None else None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_product_groups_match_union_find(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = duckdb.connect().execute(f"SELECT product_id, product_name, barcode FROM '{tables}/products.parquet'").fetchall()
    want = _groups(rows, [lambda r: _spaced(r[1]), lambda r: r[2] or None])
    got = {r.product_id: (r.group_id, r.group_size) for r in duplicates.product_duplicate_groups_job(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_supplier_groups_match_union_find(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = duckdb.connect().execute(f"SELECT supplier_id, name, gstin, phone FROM '{tables}/suppliers.parquet'").fetchall()
    want = _groups(rows, [lambda r: _spaced(r[1]), lambda r: _gstin(r[2]), lambda r: _phone(r[3])])
    got = {r.supplier_id: (r.group_id, r.group_size) for r in duplicates.supplier_duplicate_groups_job(spark, tables).collect()}
    assert got == want
    if folder == "sf0.1":
        assert want
