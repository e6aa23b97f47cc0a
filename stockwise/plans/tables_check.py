"""Load check of the posted tables: declared columns present, row counts, NULL and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.sources.schemas import ALTERNATIVE_COLUMNS, POSTED_TABLES, SCHEMAS, as_struct
from stockwise.sources.tables import read_raw

NO_KEY_TABLES = ("inventory_movements",)


def missing_columns(table: str, present: set[str]) -> list[str]:
    """Declared columns absent from the file; an accepted alternative name satisfies a column."""
    alts = ALTERNATIVE_COLUMNS.get(table, {})
    out = []
    for field in as_struct(SCHEMAS[table]).fieldNames():
        names = alts.get(field, (field,))
        if not any(n in present for n in names):
            out.append(field)
    return sorted(out)


def table_check(df: DataFrame, table: str) -> DataFrame:
    """One row: row_count, missing_columns, null_keys, duplicate_keys of one table."""
    missing = missing_columns(table, set(df.columns))
    key = as_struct(SCHEMAS[table]).fieldNames()[0]
    if table in NO_KEY_TABLES or key not in df.columns:
        stats = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            "row_count", F.lit(0).cast("bigint").alias("null_keys"), F.lit(0).cast("bigint").alias("duplicate_keys")
        )
    else:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        stats = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("duplicate_keys"),
        )
    return stats.select(
        F.lit(table).alias("table_name"),
        F.col("row_count").cast("bigint"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.col("null_keys").cast("bigint"),
        F.col("duplicate_keys").cast("bigint"),
    )


def load_inventory_tables(spark: SparkSession, tables_dir: str, tables=POSTED_TABLES, strict: bool = True) -> DataFrame:
    """Check every posted table; with ``strict`` a missing declared column fails the run, naming it."""
    frames = []
    for t in tables:
        df = read_raw(spark, tables_dir, t)
        missing = missing_columns(t, set(df.columns))
        if strict and missing:
            raise ValueError(f"table {t} lacks required column(s): {', '.join(missing)}")
        frames.append(table_check(df, t))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_inventory_tables_job(spark: SparkSession, tables_dir: str):
    return load_inventory_tables(spark, tables_dir)


LOAD_INVENTORY_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns,
       {'0' if t in NO_KEY_TABLES else f'COUNT(*) FILTER (WHERE {k} IS NULL)'} AS null_keys,
       {'0' if t in NO_KEY_TABLES else f'(SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1))'} AS duplicate_keys
FROM {t}"""
    for t, k in (
        ("categories", "category_id"), ("suppliers", "supplier_id"), ("products", "product_id"),
        ("purchase_headers", "purchase_id"), ("purchase_items", "purchase_item_id"), ("stock_batches", "batch_id"),
        ("sales_headers", "sale_id"), ("invoice_items", "invoice_item_id"), ("inventory_movements", None),
    )
)
