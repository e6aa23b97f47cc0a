"""Walking all pages from the last row seen gives every row once, in the order of the numbered pages."""

import pytest
from pyspark.sql import functions as F

from stockwise.plans import catalog
from stockwise.sources.tables import read_table


@pytest.mark.parametrize("table,key", [("products", "product_id"), ("categories", "category_id"), ("suppliers", "supplier_id")])
def test_walk_over_all_pages(spark, sf0001, table, key):
    # Made-up creation times, so that many rows share one and pages end between them.
    rows = read_table(spark, sf0001, table).withColumn("created_at", F.expr(f"timestamp_ntz'2024-01-01 10:00:00.5' + make_dt_interval({key} % 4)")).cache()
    jobs = {
        "products": lambda **k: catalog.product_list(rows, read_table(spark, sf0001, "categories"), **k),
        "categories": lambda **k: catalog.category_list(rows, **k), "suppliers": lambda **k: catalog.supplier_list(rows, **k),
    }
    seen, after = [], None
    while page := jobs[table](limit=17, after=after).collect():
        seen += [r[key] for r in page]
        after = f"{page[-1].created_at},{page[-1][key]}" if len(seen) % 2 else (page[-1].created_at, page[-1][key])
    assert seen == [r[key] for r in rows.orderBy(F.desc("created_at"), F.desc(key)).collect()]
    assert [r[key] for r in jobs[table](limit=17, page=2).collect()] == seen[17:34]
