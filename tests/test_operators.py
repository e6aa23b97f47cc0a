"""Distributed operators against brute-force versions on small made-up data with a hot key."""

import random

from pyspark.sql import functions as F

from stockwise.operators.components import connected_components, link_components
from stockwise.operators.ordered import previous_within, ranked_within, running_total_within
from stockwise.operators.sampling import exact_sample_per_stratum


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rnd.randint(2, 9)  # key 1 holds two thirds of all rows
        rows.append((i, key, rnd.randint(0, 20), rnd.randint(-5, 5)))
    rows.append((600, None, 1, 1))
    return rows


def test_ordered_scans_match_sorted_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, k bigint, o int, v int")
    order = [F.asc("o"), F.asc("id")]
    ranked = {r.id: r.rank for r in ranked_within(df, ["k"], order, out="rank", num_partitions=6).collect()}
    totals = {r.id: r.t for r in running_total_within(df, ["k"], [F.asc("o")], F.col("v"), out="t", num_partitions=6).collect()}
    prev = {r.id: r.p for r in previous_within(df, ["k"], order, "v", out="p", num_partitions=6).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, members in by_key.items():
        members.sort(key=lambda r: (r[2], r[0]))
        for pos, r in enumerate(members):
            assert ranked[r[0]] == pos + 1
            assert prev[r[0]] == (members[pos - 1][3] if pos else None)
            assert totals[r[0]] == sum(m[3] for m in members if m[2] <= r[2])


def test_components_follow_links_transitively(spark):
    # a-b share a name, b-c share a barcode, d stands alone, e-f share a phone
    edges = [(1, "n:x"), (2, "n:x"), (2, "b:9"), (3, "b:9"), (4, "n:y"), (5, "p:1"), (6, "p:1"), (6, None)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_exact_sample_per_stratum(spark):
    rows = [(i, "hot" if i < 900 else f"s{i % 7}") for i in range(1000)]
    df = spark.createDataFrame(rows, "id bigint, s string")
    sample = exact_sample_per_stratum(df, ["s"], "id", 0.01, seed=3)
    counts = {r.s: r["count"] for r in sample.groupBy("s").count().collect()}
    sizes = {}
    for _, s in rows:
        sizes[s] = sizes.get(s, 0) + 1
    for s, n in sizes.items():
        assert counts[s] == max(1, -(-n // 100))
    again = {r.id for r in exact_sample_per_stratum(df.repartition(5), ["s"], "id", 0.01, seed=3).collect()}
    assert again == {r.id for r in sample.collect()}


def test_early_and_deep_pages(spark, sf001):
    import duckdb

    from stockwise.plans import catalog

    con = duckdb.connect()
    ids = [r[0] for r in con.execute(f"SELECT product_id FROM '{sf001}/products.parquet' ORDER BY created_at DESC, product_id DESC").fetchall()]
    for page, limit in [(1, 5), (3, 7), (40, 10), (500, 10)]:
        got = [r.product_id for r in catalog.product_list_job(spark, sf001, search="", page=page, limit=limit).collect()]
        assert got == ids[(page - 1) * limit: page * limit]


def test_hot_key_is_spread_over_slices(spark):
    """Made-up rows where one key holds 90 %: the slices stay near the average size."""
    from stockwise.operators.ordered import slice_rows

    n = 200000
    df = spark.range(n).select(
        F.when(F.col("id") % 10 != 0, F.lit(1)).otherwise(F.col("id") % 1000).alias("k"),
        F.col("id").alias("o"),
    )
    sliced = slice_rows(df, ["k"], [F.asc("o")], num_partitions=16)
    sizes = [r["count"] for r in sliced.groupBy("_slice").count().collect()]
    assert len(sizes) >= 12
    assert max(sizes) <= 2.5 * n / len(sizes)
    totals = running_total_within(df, ["k"], [F.asc("o")], F.lit(1), out="t", num_partitions=16)
    hot = totals.where("k = 1").agg(F.max("t")).first()[0]
    assert hot == n - n // 10


def test_long_chain_settles_in_few_rounds(spark):
    chain = spark.range(1, 1001).selectExpr("id AS a", "id - 1 AS b")
    got = link_components(chain, max_rounds=14).collect()
    assert len(got) == 1001 and {r.component for r in got} == {0}


def test_links_with_null_self_and_repeated_ends(spark):
    rows = [(1, 2), (2, 1), (2, 2), (5, None), (7, 7), (9, 8)]
    got = link_components(spark.createDataFrame(rows, "a long, b long"))
    assert sorted((r.node, r.component) for r in got.collect()) == [(1, 1), (2, 1), (8, 8), (9, 8)]
