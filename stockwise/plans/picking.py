"""What to hand over the counter: batches for ordered products, and substitutes for products that ran out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.money import zero_if_null
from stockwise.functions.text import name_key
from stockwise.operators.ordered import running_totals_within
from stockwise.plans.catalog import parse_salts
from stockwise.plans.common import DEFAULT_AS_OF, date_lit
from stockwise.plans.sales import validate_sale_docs
from stockwise.session import materialise
from stockwise.sources.tables import read_table

QUANTITY = "decimal(24,6)"


def _usable(as_of) -> Column:
    return F.col("expiry_date").isNull() | (F.col("expiry_date") >= date_lit(as_of))


def _laid_out(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Each row's place on its product's quantity axis: from ``start`` to ``stop``, as number ``place`` in ``order``."""
    totals = running_totals_within(rows, ["product_id"], order, {"stop": F.col("quantity"), "place": F.lit(1)})
    return materialise(totals.withColumn("start", (F.col("stop") - F.col("quantity")).cast(QUANTITY)).withColumn("stop", F.col("stop").cast(QUANTITY)), name)


def pick_order_batches(orders: DataFrame, products: DataFrame, stock_batches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The batches that serve every ordered item, and one row without a batch for what stock can't cover.

    ``orders`` holds doc_id, received_at, item_no, product_id and quantity (above 0), and is served by received_at,
    doc_id and item_no.  A product set to FIFO gives its oldest batch first, one set to LIFO its newest; all others
    give what expires first.  Batches that are empty or expired on ``as_of`` are not used.

    Orders and batches of a product are laid along one axis of quantities.  Every end of an order or batch closes a
    piece that belongs to exactly one order and one batch, and their places follow from counting the ends before it.
    So the work grows with the number of orders and batches, also for a product that most orders name.
    """
    orders = orders.select("product_id", "received_at", "doc_id", "item_no", F.col("quantity").cast(QUANTITY).alias("quantity"))
    wanted = _laid_out(orders, [F.asc("received_at"), F.asc("doc_id"), F.asc("item_no")], "wanted-stock")

    method = F.col("default_batch_allocation")
    batches = stock_batches.where((F.col("qty_available") > 0) & _usable(as_of)).join(products.select("product_id", method), "product_id", "left")
    batches = batches.select(
        "product_id", "batch_id", F.col("qty_available").cast(QUANTITY).alias("quantity"),
        F.when(method.isin("FIFO", "LIFO"), None).otherwise(F.col("expiry_date")).alias("expiry"),
        F.when(method == "LIFO", None).otherwise(F.col("created_at")).alias("oldest"),
        F.when(method == "LIFO", F.col("created_at")).alias("newest"),
    )
    held = _laid_out(batches, [F.asc_nulls_first("expiry"), F.asc("oldest"), F.desc("newest"), F.asc("batch_id")], "held-stock")

    ends = wanted.select("product_id", "stop", F.lit(1).alias("order_ends"), F.lit(0).alias("batch_ends")).unionByName(
        held.select("product_id", "stop", F.lit(0).alias("order_ends"), F.lit(1).alias("batch_ends"))
    )
    ends = ends.groupBy("product_id", "stop").agg(F.max("order_ends").alias("order_ends"), F.max("batch_ends").alias("batch_ends"))
    counted = running_totals_within(ends, ["product_id"], [F.asc("stop")], {"orders": F.col("order_ends"), "batches": F.col("batch_ends")})
    pieces = counted.select(
        "product_id", F.col("stop").alias("piece_stop"), (F.col("orders") - F.col("order_ends") + 1).alias("place"),
        (F.col("batches") - F.col("batch_ends") + 1).alias("batch_place"),
    )
    served = pieces.join(wanted.drop("stop", "quantity"), ["product_id", "place"])
    sources = held.select("product_id", F.col("place").alias("batch_place"), "batch_id", F.col("start").alias("batch_start"))
    stock = held.groupBy("product_id").agg(F.max("stop").alias("all_stock"))
    served = served.join(sources, ["product_id", "batch_place"], "left").join(stock, "product_id", "left")
    begin = F.greatest("start", F.coalesce("batch_start", "all_stock"))
    return served.select(
        "doc_id", F.col("item_no").cast("int").alias("item_no"), "product_id", "batch_id", (F.col("piece_stop") - begin).cast("double").alias("quantity")
    )


def staged_orders(sale_docs: DataFrame) -> DataFrame:
    """The items of all staged sales that are filled in properly, whatever batch they name."""
    checked, lines = validate_sale_docs(sale_docs)
    valid = checked.where(F.col("reason").isNull()).select("doc_id", "received_at")
    return lines.join(valid, "doc_id").select("doc_id", "received_at", F.col("pos").alias("item_no"), "product_id", F.col("qty").alias("quantity"))


def product_substitutes(products: DataFrame, stock_batches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every product, the other products in stock with the same set of salts.

    Salts and strengths are compared without case and outer blanks; order and repeats don't matter.  A product whose
    composition is empty, unreadable or has an entry without a salt has no substitutes and is none.  ``same_strength``
    tells whether every salt has the same strength too; a missing strength equals only a missing one.
    """
    salts = products.select("product_id", parse_salts(F.col("salt_composition")).alias("salts"))
    named = F.forall("salts", lambda s: F.coalesce(F.trim(s["salt"]) != "", F.lit(False)))
    doses = F.transform("salts", lambda s: F.struct(
        name_key(s["salt"]).alias("salt"), s["strength"].isNull().alias("unknown"), F.coalesce(name_key(s["strength"]), F.lit("")).alias("strength")
    ))
    known = salts.where((F.size("salts") > 0) & named).select(
        "product_id", F.sort_array(F.array_distinct(F.transform("salts", lambda s: name_key(s["salt"])))).alias("salts"),
        F.sort_array(F.array_distinct(doses)).alias("doses"),
    )
    usable = stock_batches.where(_usable(as_of)).groupBy("product_id").agg(F.sum(zero_if_null("qty_available")).alias("usable_qty")).where("usable_qty > 0")
    offered = known.join(usable, "product_id").select(
        "salts", F.col("product_id").alias("substitute_id"), F.col("doses").alias("offered_doses"), F.col("usable_qty").cast("double").alias("usable_qty")
    )
    return known.join(offered, "salts").where("product_id != substitute_id").select(
        "product_id", "substitute_id", (F.col("doses") == F.col("offered_doses")).alias("same_strength"), "usable_qty"
    )


def pick_order_batches_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Choose the batches for everything that staged sales order, and list what is short."""
    orders = staged_orders(read_table(spark, tables_dir, "sale_docs"))
    return pick_order_batches(orders, *(read_table(spark, tables_dir, n) for n in ("products", "stock_batches")), as_of)


def product_substitutes_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """List for every product what can be sold in its place."""
    return product_substitutes(*(read_table(spark, tables_dir, n) for n in ("products", "stock_batches")), as_of)


PRODUCT_SUBSTITUTES_SQL = """
WITH parsed AS (
  SELECT product_id, CASE WHEN json_valid(salt_composition) THEN CAST(salt_composition AS JSON) END AS salts FROM products
), entries AS (
  SELECT product_id, lower(trim(entry ->> 'salt')) AS salt, lower(trim(entry ->> 'strength')) AS strength
  FROM (SELECT product_id, unnest(CAST(salts AS JSON[])) AS entry FROM parsed WHERE json_type(salts) = 'ARRAY')
), known AS (
  SELECT product_id, list_sort(list_distinct(list(salt))) AS salts,
         list_sort(list_distinct(list(salt || coalesce('=' || strength, '')))) AS doses
  FROM entries GROUP BY product_id HAVING bool_and(coalesce(salt, '') <> '')
), usable AS (
  SELECT product_id, SUM(qty_available) AS qty FROM stock_batches
  WHERE expiry_date IS NULL OR expiry_date >= DATE '${as_of}' GROUP BY product_id HAVING SUM(qty_available) > 0
)
SELECT a.product_id, b.product_id AS substitute_id, a.doses = b.doses AS same_strength, CAST(u.qty AS DOUBLE) AS usable_qty
FROM known a JOIN known b ON a.salts = b.salts AND a.product_id <> b.product_id JOIN usable u ON u.product_id = b.product_id
"""
