"""Merged products and the repaired ledger: nothing is lost, a second run finds nothing, and postings go on from there."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockwise.plans import corrections, posting
from stockwise.sources.schemas import SCHEMAS
from stockwise.sources.state import posted_state
from stockwise.sources.tables import read_table


def _rows(spark, tables, name):
    return Counter(tuple(r) for r in read_table(spark, tables, name).collect())


def test_empty_fields_come_from_the_next_product(spark):
    # Made-up catalogue entries of one article.
    rows = [(5, "Soap", "", None, None), (7, "soap", None, "34", 3), (9, " SOAP", "b9", "35", 4), (11, "Rope", None, None, None)]
    products = spark.createDataFrame(rows, "product_id long, product_name string, barcode string, hsn_code string, min_stock_alert int")
    groups = spark.createDataFrame([(i, 5) for i in (5, 7, 9)], "product_id long, group_id long")
    found = sorted(tuple(r) for r in corrections.merged_products(products, groups).collect())
    assert found == [(5, "Soap", "b9", "34", 3), (11, "Rope", None, None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_ledger_has_no_differences(spark, data_root, folder):
    tables, root = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="run-")
    found = corrections.repair_movement_ledger_job(spark, tables, root).collect()
    old, new = _rows(spark, tables, "inventory_movements"), _rows(spark, posted_state(spark, tables, root), "inventory_movements")
    assert (old - new).total() == sum(max(r.ledger_rows - r.due_rows, 0) for r in found)
    assert (new - old).total() == sum(max(r.due_rows - r.ledger_rows, 0) for r in found)
    assert corrections.repair_movement_ledger_job(spark, tables, root).count() == 0


def test_alike_sale_lines_are_each_due_a_row(spark):
    # Made-up lines: sale 1 has two alike lines without a batch, of which the ledger holds one, and one row is there twice.
    lines = spark.sql("""SELECT * FROM VALUES (1L, 1L, 8L, NULL, 2, TIMESTAMP_NTZ'2024-01-01 10:00:00'), (2L, 1L, 8L, NULL, 2, TIMESTAMP_NTZ'2024-01-01 10:00:05'),
        (3L, 2L, 8L, 4L, 1, TIMESTAMP_NTZ'2024-01-02 10:00:00') AS t(invoice_item_id, invoice_id, product_id, batch_id, quantity, created_at)""")
    due = corrections.due_movements(spark.createDataFrame([], SCHEMAS["stock_batches"]), lines.withColumn("batch_id", F.col("batch_id").cast("long")))
    held = due.where("created_at != '2024-01-01 10:00:05'")
    held = held.unionByName(due.where("reference_id = 2"))
    differences = corrections.ledger_differences(held, due)
    assert sorted((r.reference_id, r.due_rows, r.ledger_rows) for r in differences.collect()) == [(1, 2, 1), (2, 1, 2)]
    repaired = corrections.repaired_ledger(held, due, differences)
    assert Counter(map(tuple, repaired.collect())) == Counter(map(tuple, due.select(*repaired.columns).collect()))


def test_postings_go_on_from_corrected_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    corrections.merge_duplicate_products_job(spark, sf0001, root)
    merged = posted_state(spark, sf0001, root)
    posting.run_posting(spark, sf0001, *(read_table(spark, sf0001, n) for n in ("purchase_docs", "sale_docs")), root)
    now = posted_state(spark, sf0001, root)
    for name in ("purchase_items", "inventory_movements"):
        before, after = _rows(spark, merged, name), _rows(spark, now, name)
        assert not before - after and after.total() > before.total(), name
    ids = [r.batch_id for r in read_table(spark, now, "stock_batches").select("batch_id").collect()]
    assert len(ids) == len(set(ids)) > read_table(spark, merged, "stock_batches").count()
