"""Publishing: only commits are visible, writers share one sequence, and small parts are merged."""

import os
import tempfile

import pytest
from stockwise.sources.commits import CommitConflict, Record, read_record, write_record


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "id bigint")


def test_a_record_number_is_given_out_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    write_record(spark, root, Record(0))
    with pytest.raises(CommitConflict):
        write_record(spark, root, Record(0, highest={"t.id": 7}))
    assert read_record(spark, root).highest == {}
