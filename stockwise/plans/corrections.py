"""Corrections of posted tables: duplicate products merged into one, and the stock ledger brought in line with its sources.

Both write whole tables and publish them in one commit, so that later postings and all reports go on from the
corrected state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.ordered import ranked_within
from stockwise.plans.duplicates import PRODUCT_DUPLICATE_GROUPS_SQL, product_duplicate_groups
from stockwise.plans.snapshot import highest_id
from stockwise.session import job_folder, materialise
from stockwise.sources.sinks import publish_all
from stockwise.sources.state import PostedState, posted_state
from stockwise.sources.tables import read_table

# Tables whose rows name a product.
PRODUCT_ROWS = ("purchase_items", "stock_batches", "invoice_items", "inventory_movements", "store_stock")
# What makes two ledger rows alike; when they were written does not matter.
MOVEMENT = ("movement_type", "reference_id", "product_id", "batch_id", "qty_in", "qty_out")


def merged_products(products: DataFrame, groups: DataFrame) -> DataFrame:
    """The catalogue with one product left of each group, the one with the smallest id.

    A field that is NULL or '' there is taken from the group's next product, by id, that has a value.
    """
    fields = [c for c in products.columns if c != "product_id"]
    filled = {c: F.when(F.col(c).cast("string") != "", F.col("product_id")) for c in fields}
    members = products.join(groups.select("product_id", "group_id"), "product_id")
    survivors = members.groupBy(F.col("group_id").alias("product_id")).agg(*[
        F.coalesce(F.min_by(c, filled[c]), F.min_by(c, "product_id")).alias(c) for c in fields
    ])
    return products.join(groups.select("product_id"), "product_id", "left_anti").select(*products.columns).unionByName(survivors)


def moved_to_survivor(rows: DataFrame, merges: DataFrame) -> DataFrame:
    """``rows`` with the surviving product in place of a removed one."""
    found = rows.join(merges.select(F.col("removed_id").alias("product_id"), "survivor_id"), "product_id", "left")
    return found.select(*[F.coalesce("survivor_id", "product_id").alias(c) if c == "product_id" else F.col(c) for c in rows.columns])


def merge_duplicate_products(spark: SparkSession, tables: PostedState) -> DataFrame:
    """Merge the duplicates of a state, publish all tables concerned, and return removed_id and survivor_id."""
    products = read_table(spark, tables, "products")
    groups = materialise(product_duplicate_groups(products), "duplicate-products")
    merges = materialise(groups.where("product_id != group_id").select(F.col("product_id").alias("removed_id"), F.col("group_id").alias("survivor_id")), "merges")
    out = {n: moved_to_survivor(read_table(spark, tables, n), merges) for n in PRODUCT_ROWS}
    out["products"] = merged_products(products, groups)
    # Ids of removed products are not given out again.
    used = {"products.product_id": highest_id(spark, tables, "products", "product_id")}
    publish_all(out | {"product_merges": merges}, tables.root, writer="merges", whole=tuple(out), highest=used, based_on=tables.record)
    return merges


def merge_summary(merges: DataFrame, products: DataFrame, purchase_items: DataFrame, invoice_items: DataFrame, movements: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Per surviving product, how many products it replaced and what belongs to it now."""
    out = merges.groupBy(F.col("survivor_id").alias("product_id")).agg(F.count(F.lit(1)).alias("removed_products"))
    survivors = out.select("product_id")
    out = out.join(products.select("product_id", "barcode", "hsn_code"), "product_id")
    for name, rows in {"purchase_lines": purchase_items, "sale_lines": invoice_items, "ledger_rows": movements}.items():
        counts = rows.join(survivors, "product_id", "left_semi").groupBy("product_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "product_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    stock = stock_batches.join(survivors, "product_id", "left_semi").groupBy("product_id").agg(F.sum("qty_available").cast("double").alias("stock_qty"))
    return out.join(stock, "product_id", "left").withColumn("stock_qty", F.coalesce("stock_qty", F.lit(0.0)))


def due_movements(stock_batches: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """The ledger as it should be: a PURCHASE row per batch and a SALE row per sale line."""
    none = F.lit(0).cast("decimal(10,2)")

    def rows(source: DataFrame, kind: str, reference: str, received, issued) -> DataFrame:
        return source.select(
            "product_id", "batch_id", F.lit(kind).alias("movement_type"), received.cast("decimal(10,2)").alias("qty_in"),
            issued.cast("decimal(10,2)").alias("qty_out"), F.col(reference).alias("reference_id"), F.lit(kind).alias("reference_type"), "created_at",
        )

    bought = rows(stock_batches, "PURCHASE", "purchase_id", F.col("qty_in"), none)
    return bought.unionByName(rows(invoice_items, "SALE", "invoice_id", none, F.col("quantity")))


def ledger_differences(movements: DataFrame, due: DataFrame) -> DataFrame:
    """Kinds of alike rows of which the ledger holds more or fewer than are due."""
    both = due.select(*MOVEMENT, F.lit(1).alias("due"), F.lit(0).alias("held")).unionByName(
        movements.select(*MOVEMENT, F.lit(0).alias("due"), F.lit(1).alias("held"))
    )
    return both.groupBy(*MOVEMENT).agg(F.sum("due").alias("due_rows"), F.sum("held").alias("ledger_rows")).where("due_rows != ledger_rows")


def repaired_ledger(movements: DataFrame, due: DataFrame, differences: DataFrame) -> DataFrame:
    """The ledger without surplus rows, the latest of alike ones, and with the missing ones, dated as their source."""
    alike = [F.col(f"row.{c}").eqNullSafe(F.col(f"found.{c}")) for c in MOVEMENT]

    def numbered(rows: DataFrame) -> DataFrame:
        concerned = rows.alias("row").join(differences.alias("found"), alike).select("row.*", "due_rows", "ledger_rows")
        return ranked_within(concerned, MOVEMENT, [F.asc("created_at"), F.asc("reference_type")], out="number")

    right = movements.alias("row").join(differences.alias("found"), alike, "left_anti")
    kept = numbered(movements).where("number <= due_rows").select(*movements.columns)
    added = numbered(due).where("number > ledger_rows").select(*movements.columns)
    return right.unionByName(kept).unionByName(added)


def merge_duplicate_products_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Merge duplicate products with all their rows and report on every product that took over others."""
    root = publish_root or job_folder(spark, "merge_duplicate_products")
    merges = merge_duplicate_products(spark, posted_state(spark, tables_dir, root))
    now = posted_state(spark, tables_dir, root)
    return merge_summary(merges, *(read_table(spark, now, n) for n in ("products", "purchase_items", "invoice_items", "inventory_movements", "stock_batches")))


def repair_movement_ledger_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Publish the repaired ledger and return what was missing from it or posted too often."""
    root = publish_root or job_folder(spark, "repair_movement_ledger")
    state = posted_state(spark, tables_dir, root)
    movements = read_table(spark, state, "inventory_movements")
    due = due_movements(*(read_table(spark, state, n) for n in ("stock_batches", "invoice_items")))
    differences = materialise(ledger_differences(movements, due), "ledger-differences")
    repaired = repaired_ledger(movements, due, differences)
    publish_all({"inventory_movements": repaired}, root, writer="ledger repair", whole=("inventory_movements",), based_on=state.record)
    return differences.withColumns({c: F.col(c).cast("double") for c in ("qty_in", "qty_out")})


MERGE_DUPLICATE_PRODUCTS_SQL = """
WITH groups AS (""" + PRODUCT_DUPLICATE_GROUPS_SQL + """),
survivors AS (
  SELECT group_id AS product_id, COUNT(*) - 1 AS removed_products,
         coalesce(arg_min(barcode, product_id) FILTER (barcode <> ''), arg_min_null(barcode, product_id)) AS barcode,
         coalesce(arg_min(hsn_code, product_id) FILTER (hsn_code <> ''), arg_min_null(hsn_code, product_id)) AS hsn_code
  FROM groups JOIN products USING (product_id) GROUP BY group_id
)
SELECT product_id, removed_products, barcode, hsn_code,
       (SELECT COUNT(*) FROM purchase_items r JOIN groups g USING (product_id) WHERE g.group_id = s.product_id) AS purchase_lines,
       (SELECT COUNT(*) FROM invoice_items r JOIN groups g USING (product_id) WHERE g.group_id = s.product_id) AS sale_lines,
       (SELECT COUNT(*) FROM inventory_movements r JOIN groups g USING (product_id) WHERE g.group_id = s.product_id) AS ledger_rows,
       (SELECT CAST(coalesce(SUM(qty_available), 0) AS DOUBLE) FROM stock_batches r JOIN groups g USING (product_id)
        WHERE g.group_id = s.product_id) AS stock_qty
FROM survivors s
"""

REPAIR_MOVEMENT_LEDGER_SQL = """
WITH rows AS (
  SELECT 'PURCHASE' AS movement_type, purchase_id AS reference_id, product_id, batch_id, qty_in, 0 AS qty_out, 1 AS due, 0 AS held
  FROM stock_batches
  UNION ALL SELECT 'SALE', invoice_id, product_id, batch_id, 0, quantity, 1, 0 FROM invoice_items
  UNION ALL SELECT movement_type, reference_id, product_id, batch_id, qty_in, qty_out, 0, 1 FROM inventory_movements
)
SELECT movement_type, reference_id, product_id, batch_id, CAST(qty_in AS DOUBLE) AS qty_in, CAST(qty_out AS DOUBLE) AS qty_out,
       SUM(due) AS due_rows, SUM(held) AS ledger_rows
FROM rows GROUP BY ALL HAVING SUM(due) <> SUM(held)
"""
