"""Reports on what was just posted, on an earlier commit, and later sales from newly bought batches."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from stockwise.plans import posting, sales
from stockwise.sources.state import posted_state
from stockwise.sources.tables import read_table

DAY = "2024-12-31"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def posted(spark, data_root):
    """Everything staged, posted together; the folder it was published to and the result."""
    tables, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-")
    return tables, root, rows(posting.post_staged_documents_job(spark, tables, DAY, root))


def test_stock_movement_adds_up_and_a_rerun_adds_nothing(spark, posted):
    tables, root, first = posted
    assert rows(posting.post_staged_documents_job(spark, tables, DAY, root)) == first
    for _, opening, bought, sold, closing, _ in first:
        assert abs(opening + bought - sold - closing) < 1e-6
    batches = read_table(spark, posted_state(spark, tables, root), "stock_batches")
    left = {r[0]: (float(r[1]), float(r[2])) for r in batches.groupBy("product_id").agg(
        F.sum(F.coalesce("qty_available", F.lit(0))), F.sum(F.coalesce("qty_available", F.lit(0)) * F.col("purchase_rate"))).collect()}
    assert {r[0] for r in first} == set(left)
    assert all(abs(r[4] - left[r[0]][0]) < 1e-6 and abs(r[5] - left[r[0]][1]) < 0.006 for r in first)
