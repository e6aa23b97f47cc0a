"""Corpus operators on tables without rows, and on repeated rows, NULLs, a very long text and clashing column names."""

import pytest

from stockwise.llm import decontamination, near_duplicates

SCHEMA = "doc_id long, text string, removed string, item_id string, node int, row_key string"


@pytest.fixture(scope="module")
def benchmark(spark):
    # Made-up benchmark item.
    item = "which of the seven rivers named below crosses the old border twice before it reaches the northern sea at last"
    return spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")


def test_leaks_without_documents_or_without_items(spark, benchmark):
    docs = spark.createDataFrame([(1, "some text", "a", "b", 1, "c")], SCHEMA)
    assert decontamination.find_leaks(docs.limit(0), benchmark).collect() == []
    assert decontamination.find_leaks(docs, benchmark.limit(0)).collect() == []
