"""Store requests: new stores and store-item forms (items keyed item_<n>, photos keyed photo_<n>)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.ordered import ranked_within
from stockwise.plans.catalog import select_ids
from stockwise.session import job_folder
from stockwise.sources.sinks import publish_all, read_published
from stockwise.sources.state import posted_state
from stockwise.sources.tables import read_table

INSTOCK = 50
CONTACT = 50
ITEM_KEY = r"^item_(\d+)$"


def add_stores(catalog_requests: DataFrame, first_id=None) -> DataFrame:
    """New stores from 'store' create requests whose body is a JSON object; contact is fixed at 50.

    Store ids follow ``first_id`` (a column or number; 0 when None) in arrival order.
    """
    r = catalog_requests.where((F.col("entity") == "store") & (F.col("action") == "create"))
    r = r.withColumn("_m", F.from_json("body", "map<string,string>")).where(F.col("_m").isNotNull())
    ranked = ranked_within(
        r.select("request_id", "received_at", "_m"), keys=[], order=[F.asc("received_at"), F.asc("request_id")],
        out="store_id",
    )
    base = F.lit(0) if first_id is None else (first_id if isinstance(first_id, F.Column) else F.lit(int(first_id)))
    return ranked.select(
        "request_id", (base + F.col("store_id")).cast("bigint").alias("store_id"), F.col("_m")["store_name"].alias("store_name"),
        F.lit(CONTACT).cast("int").alias("contact"), F.col("_m")["address"].alias("address"),
    )


def store_item_forms(catalog_requests: DataFrame) -> dict[str, DataFrame]:
    """Accepted item rows, rejected forms with a reason, and one notification per accepted form."""
    forms = catalog_requests.where(F.col("entity") == "store_items").select(
        "request_id", "received_at", "files", F.from_json("body", "map<string,string>").alias("_m"), "body"
    )
    entries = forms.where(F.col("_m").isNotNull()).select(
        "request_id", "files", F.explode("_m").alias("item_key", "value")
    ).where(F.col("item_key").rlike(ITEM_KEY))
    entries = entries.withColumn("_obj", F.from_json("value", "map<string,string>"))
    per_form = entries.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.max(F.col("_obj").isNull().cast("int")).alias("_broken")
    )
    judged = forms.join(per_form, "request_id", "left").withColumn(
        "reason",
        F.when(F.col("_m").isNull(), "body_not_json")
        .when(F.col("item_count").isNull(), "no_items")
        .when(F.col("_broken") == 1, "broken_item_json"),
    )
    accepted = judged.where(F.col("reason").isNull())
    n = F.regexp_extract("item_key", ITEM_KEY, 1)
    photo = F.filter("files", lambda f: f["fieldname"] == F.concat(F.lit("photo_"), n))
    items = entries.join(accepted.select("request_id"), "request_id", "left_semi").select(
        "request_id",
        "item_key",
        F.get_json_object("value", "$.store").try_cast("bigint").alias("store"),
        F.get_json_object("value", "$.productName").alias("item"),
        F.get_json_object("value", "$.price").try_cast("double").alias("price"),
        F.lit(INSTOCK).cast("int").alias("instock"),
        F.coalesce(F.try_element_at(photo, F.lit(1))["filename"], F.lit("")).alias("image"),
    )
    rejects = judged.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")
    notes = accepted.select("request_id", "received_at", F.col("item_count").cast("int").alias("item_count"))
    return {"items": items, "rejects": rejects, "notifications": notes}


def ingest_store_item_forms(catalog_requests: DataFrame) -> DataFrame:
    return store_item_forms(catalog_requests)["items"]


def store_items(catalog_requests: DataFrame, store_ids=None) -> DataFrame:
    """Items of accepted forms listed for the given stores (all stores when None)."""
    return select_ids(ingest_store_item_forms(catalog_requests), "store", store_ids)


def store_detail(stores_df: DataFrame, store_ids=None) -> DataFrame:
    """Stores by id (all when None) from a stores table such as the one ``add_stores_job`` publishes."""
    return select_ids(stores_df, "store_id", store_ids)


def store_detail_job(spark: SparkSession, tables_dir: str, store_ids=None, publish_root: str | None = None):
    """Stores by id, with those that ``add_stores_job`` has published under ``publish_root``."""
    known = read_table(spark, tables_dir, "stores")
    added = read_published(spark, publish_root, "stores") if publish_root else None
    return store_detail(known if added is None else known.unionByName(added.select(*known.columns)), store_ids)


def add_stores_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None):
    """Create the requested stores, append them to the published stores table and return them."""
    root = publish_root or job_folder(spark, "add_stores")
    state = posted_state(spark, tables_dir, root)
    reqs = state.undecided(spark, read_table(spark, tables_dir, "catalog_requests"), "request_id", "stores")
    last = read_table(spark, state, "stores").agg(F.max("store_id")).scalar()
    publish_all({"stores": add_stores(reqs, F.coalesce(last, F.lit(0)))}, root, writer="stores")
    return read_published(spark, root, "stores").drop("v")


def ingest_store_item_forms_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None):
    """Ingest store-item forms: publish items, rejected forms and notifications together; return the items."""
    root = publish_root or job_folder(spark, "ingest_store_item_forms")
    state = posted_state(spark, tables_dir, root)
    reqs = state.undecided(spark, read_table(spark, tables_dir, "catalog_requests"), "request_id", "notifications", "rejects")
    publish_all(store_item_forms(reqs), root, writer="store forms")
    return read_published(spark, root, "items").drop("v")


def store_items_job(spark: SparkSession, tables_dir: str, store_ids=None):
    return store_items(read_table(spark, tables_dir, "catalog_requests"), store_ids)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ADD_STORES_SQL = """
WITH r AS (SELECT request_id, received_at, body FROM catalog_requests
           WHERE entity = 'store' AND action = 'create' AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT request_id, (SELECT COALESCE(MAX(store_id), 0) FROM stores) + row_number() OVER (ORDER BY received_at, request_id) AS store_id,
       json_extract_string(body, '$$.store_name') AS store_name, 50 AS contact,
       json_extract_string(body, '$$.address') AS address
FROM r
"""


INGEST_STORE_ITEM_FORMS_SQL = """
WITH f AS (
  SELECT request_id, body, files FROM catalog_requests
  WHERE entity = 'store_items' AND json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (SELECT request_id, body, files, unnest(json_keys(body)) AS item_key FROM f),
i AS (
  SELECT request_id, files, item_key, json_extract_string(body, '$$."' || item_key || '"') AS v
  FROM k WHERE regexp_full_match(item_key, 'item_[0-9]+')),
ok AS (
  SELECT request_id FROM i GROUP BY request_id
  HAVING bool_and(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END))
SELECT i.request_id, i.item_key,
       TRY_CAST(json_extract_string(i.v, '$$.store') AS BIGINT) AS store,
       json_extract_string(i.v, '$$.productName') AS item,
       TRY_CAST(json_extract_string(i.v, '$$.price') AS DOUBLE) AS price,
       50 AS instock,
       COALESCE(list_filter(i.files, lambda x: x.fieldname = 'photo_' || regexp_extract(i.item_key, 'item_([0-9]+)', 1))[1].filename, '')
         AS image
FROM i JOIN ok ON ok.request_id = i.request_id
"""

STORE_DETAIL_SQL = "SELECT store_id, store_name, contact, address FROM stores"

# With no store filter the store items are exactly the ingested rows.
STORE_ITEMS_SQL = INGEST_STORE_ITEM_FORMS_SQL
