"""The posted state: the base tables plus everything published since, as of one commit.

Every job that takes a folder of tables takes a ``PostedState`` too, so any report can be run on what has just
been posted, or on an earlier commit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stockwise.sources.commits import Record, read_record
from stockwise.sources.sinks import read_published, replaced_commit, without_commit


@dataclass(frozen=True)
class PostedState:
    """Tables of ``tables_dir`` with the commits of ``root`` up to that of ``record``."""

    tables_dir: str
    root: str
    record: Record = field(repr=False)

    def table(self, spark: SparkSession, name: str, base: DataFrame) -> DataFrame:
        """The current rows of one table, in the columns of ``base``, its rows before any commit."""
        published = read_published(spark, self.root, name, self.record)
        if published is None:
            return base
        rows = published.select(*base.columns)
        held = self.record.tables[name]
        if held.current()[0].whole:
            return rows
        if held.kind == "keyed":
            base = base.join(rows.select(held.key), held.key, "left_anti").select(*base.columns)
        return base.unionByName(rows)

    def undecided(self, spark: SparkSession, rows: DataFrame, key: str, *tables: str) -> DataFrame:
        """Rows whose ``key`` none of these published tables holds, so that a rerun decides nothing twice."""
        for name in tables:
            done = read_published(spark, self.root, name, self.record)
            if done is not None:
                rows = rows.join(done.select(key), key, "left_anti")
        return rows


def posted_state(
    spark: SparkSession, tables_dir: str, root: str, commit: int | None = None, writer: str | None = None, version: int | None = None
) -> PostedState:
    """The state at ``commit``, by default the newest; without the effects of a writer's version that is being redone."""
    record = read_record(spark, root, commit)
    if writer is not None:
        record = without_commit(record, writer, replaced_commit(record, writer, version))
    return PostedState(tables_dir, root, record)
