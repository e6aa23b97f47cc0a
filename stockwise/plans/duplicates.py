"""Probable duplicate records in the catalogue and supplier list, grouped transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.text import phone_key, spaced_key
from stockwise.operators.components import connected_components, groups_of_two_or_more
from stockwise.sources.tables import read_table


def _edges(df: DataFrame, id_col: str, keys: dict[str, F.Column]) -> DataFrame:
    parts = [df.select(F.col(id_col).alias("node"), F.concat(F.lit(p + ":"), k).alias("key")) for p, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_duplicate_groups(products: DataFrame) -> DataFrame:
    """Products linked by equal normalised names or equal non-empty barcodes, transitively."""
    barcode = F.when(F.col("barcode").isNotNull() & (F.col("barcode") != ""), F.col("barcode"))
    edges = _edges(products, "product_id", {"name": spaced_key("product_name"), "barcode": barcode})
    comp = connected_components(edges)
    return groups_of_two_or_more(comp, "node").select(
        F.col("node").alias("product_id"), "group_id", "group_size"
    )


def supplier_duplicate_groups(suppliers: DataFrame) -> DataFrame:
    """Suppliers linked by equal names, GSTINs or phone numbers, transitively."""
    gstin = F.upper(F.trim("gstin"))
    edges = _edges(
        suppliers,
        "supplier_id",
        {"name": spaced_key("name"), "gstin": F.when(gstin != "", gstin), "phone": phone_key("phone")},
    )
    comp = connected_components(edges)
    return groups_of_two_or_more(comp, "node").select(
        F.col("node").alias("supplier_id"), "group_id", "group_size"
    )


def product_duplicate_groups_job(spark: SparkSession, tables_dir: str):
    return product_duplicate_groups(read_table(spark, tables_dir, "products"))


def supplier_duplicate_groups_job(spark: SparkSession, tables_dir: str):
    return supplier_duplicate_groups(read_table(spark, tables_dir, "suppliers"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PRODUCT_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE k AS (
  SELECT product_id AS id, 'n:' || lower(trim(regexp_replace(product_name, '\\s+', ' ', 'g'))) AS key FROM products
  UNION ALL
  SELECT product_id, 'b:' || barcode FROM products WHERE barcode IS NOT NULL AND barcode <> ''),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.key = b.key),
lab(id, label) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT e.b, lab.label FROM lab JOIN e ON e.a = lab.id),
g AS (SELECT id, MIN(label) AS group_id FROM lab GROUP BY id),
s AS (SELECT group_id, COUNT(*) AS group_size FROM g GROUP BY group_id)
SELECT g.id AS product_id, g.group_id, s.group_size FROM g JOIN s USING (group_id) WHERE s.group_size > 1
"""

SUPPLIER_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE k AS (
  SELECT supplier_id AS id, 'n:' || lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS key FROM suppliers
  UNION ALL
  SELECT supplier_id, 'g:' || upper(trim(gstin)) FROM suppliers WHERE gstin IS NOT NULL AND trim(gstin) <> ''
  UNION ALL
  SELECT supplier_id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM suppliers
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10),
e AS (SELECT DISTINCT a.id AS a, b.id AS b FROM k a JOIN k b ON a.key = b.key),
lab(id, label) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT e.b, lab.label FROM lab JOIN e ON e.a = lab.id),
g AS (SELECT id, MIN(label) AS group_id FROM lab GROUP BY id),
s AS (SELECT group_id, COUNT(*) AS group_size FROM g GROUP BY group_id)
SELECT g.id AS supplier_id, g.group_id, s.group_size FROM g JOIN s USING (group_id) WHERE s.group_size > 1
"""
