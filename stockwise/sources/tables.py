"""Scans of the inventory tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.sources.schemas import ALTERNATIVE_COLUMNS, POSTED_TABLES, SCHEMAS, STAGED_TABLES, as_struct
from stockwise.sources.state import PostedState


class MissingColumnError(ValueError):
    """A table lacks a declared column (and every accepted alternative name of it)."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with the schema stored in its files (used by the table load check)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str | PostedState, name: str) -> DataFrame:
    """Scan one table as its declared schema; of a ``PostedState``, with all that was published since.

    Tables whose files use only declared names are read with the declared
    schema directly.  Sale tables may carry an accepted alternative name
    (invoice_number, qty, rate, gst); such a column is renamed and cast to the
    declared type.  A column missing under every name fails the run, naming it.
    Column pruning and filter pushdown reach the Parquet scan either way.
    """
    if isinstance(tables_dir, PostedState):
        return tables_dir.table(spark, name, read_table(spark, tables_dir.tables_dir, name))
    declared = SCHEMAS[name]
    alts = ALTERNATIVE_COLUMNS.get(name)
    if not alts:
        return spark.read.schema(declared).parquet(table_path(tables_dir, name))
    raw = read_raw(spark, tables_dir, name)
    present = set(raw.columns)
    cols = []
    for field in as_struct(declared).fields:
        names = alts.get(field.name, (field.name,))
        found = next((n for n in names if n in present), None)
        if found is None:
            raise MissingColumnError(f"table {name} has no column {field.name} (accepted names: {', '.join(names)})")
        cols.append(F.col(found).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    """Lazy scans of the posted and staged tables, keyed by table name."""
    wanted = names or (POSTED_TABLES + STAGED_TABLES)
    return {n: read_table(spark, tables_dir, n) for n in wanted}
