"""Catalogue reads: product, category and supplier pages, lookups, pick lists and duplicate checks.

Search follows the store's list screens: the trimmed term is matched anywhere in
a field ignoring case, with '%' and '_' left active as wildcards.  Pages are
``offset``/``limit`` slices of a total order whose last key is the primary key,
so every page is reproducible.  A walk over many pages goes on from the last row
seen (``after``) in place of a page number: each page then costs as much as the
first, and rows added meanwhile shift nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.params import page_params, parse_leading_int
from stockwise.functions.text import contains_like, name_key
from stockwise.operators.ordered import ranked_within
from stockwise.plans.common import ts_lit
from stockwise.sources.tables import read_table

SALTS_TYPE = "array<struct<salt:string,strength:string>>"

PRODUCT_LIST_COLUMNS = (
    "product_id",
    "product_name",
    "sku",
    "barcode",
    "hsn_code",
    "category_id",
    "category_name",
    "created_at",
)

DEFAULT_PRODUCT_SEARCH = "tablet"
DEFAULT_SUPPLIER_SEARCH = "pharma"
DEFAULT_CATEGORY_SEARCH = ""
DEFAULT_CATEGORY_ID = 1


def _search_filter(df: DataFrame, term, fields) -> DataFrame:
    t = (term or "").strip() if isinstance(term, str) or term is None else str(term).strip()
    if not t:
        return df
    cond = reduce(lambda a, b: a | b, [contains_like(F.col(f), t) for f in fields])
    return df.where(cond)


def select_ids(df: DataFrame, key: str, ids) -> DataFrame:
    """Rows whose ``key`` is in ``ids``: a DataFrame of ids (semi join), a list, text like '3,12', or None for all."""
    if ids is None:
        return df
    if isinstance(ids, str):
        ids = [int(i) for i in ids.split(",")]
    if isinstance(ids, int):
        ids = [ids]
    if isinstance(ids, DataFrame):
        idf = ids.select(F.col(ids.columns[0]).alias(key))
        return df.join(idf, key, "left_semi")
    return df.where(F.col(key).isin(list(ids)))


def with_stored(df: DataFrame, *first: str) -> DataFrame:
    """The named columns, then every other column of ``df`` as stored."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def _newest_first(df: DataFrame, key: str, page, limit, after) -> DataFrame:
    """One page, newest first: by number, or the rows that follow ``after``, the created_at and id of the last row seen.

    ``after`` may be text like '2024-05-31 10:15:00,17'.  Spark keeps a top-k per task for early pages and for those
    that follow a row, and sorts for deep page numbers.
    """
    _, n, off = page_params(page, limit)
    if after is not None:
        created, last = after.rsplit(",", 1) if isinstance(after, str) else after
        then = F.col("created_at")
        df = df.where((then < ts_lit(created)) | ((then == ts_lit(created)) & (F.col(key) < int(last))))
        off = 0
    return df.orderBy(F.desc("created_at"), F.desc(key)).offset(off).limit(n)


# --------------------------------------------------------------------------- products


def _filtered_products(products: DataFrame, search, category_id) -> DataFrame:
    p = _search_filter(products, search, ("product_name", "sku", "barcode", "hsn_code"))
    cid = parse_leading_int(category_id)
    if cid:
        p = p.where(F.col("category_id") == cid)
    return p


def product_list(products: DataFrame, categories: DataFrame, search=None, category_id=None, page=1, limit=50, after=None):
    """One page of products, newest first, with category names (NULL when the category is missing)."""
    p = _filtered_products(products, search, category_id)
    c = categories.select("category_id", "category_name")
    j = p.join(c, "category_id", "left")
    out = _newest_first(j, "product_id", page, limit, after)
    return with_stored(out, *PRODUCT_LIST_COLUMNS)


def product_list_pagination(products: DataFrame, search=None, category_id=None, page=1, limit=50):
    """Matching product count, page, limit and number of pages; one row."""
    p, n, _ = page_params(page, limit)
    total = _filtered_products(products, search, category_id).agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.col("total").cast("bigint").alias("total"),
        F.lit(p).cast("int").alias("page"),
        F.lit(n).cast("int").alias("limit"),
        F.ceil(F.col("total") / F.lit(n)).cast("bigint").alias("total_pages"),
    )


def product_search(products: DataFrame, categories: DataFrame, term, page=1, limit=50):
    """Rows of ``product_list`` for a required term; a blank term is an error."""
    if term is None or not str(term).strip():
        raise ValueError("a search term is required")
    return product_list(products, categories, search=term, category_id=None, page=page, limit=limit)


def parse_salts(col) -> F.Column:
    """Salt composition text parsed as a JSON array of {salt, strength}; NULL when not an array."""
    text = F.trim(col)
    return F.when(text.startswith("["), F.from_json(text, SALTS_TYPE))


def product_detail(products: DataFrame, categories: DataFrame, ids=None) -> DataFrame:
    """Products by id with category name, parsed salts and all stored columns."""
    p = select_ids(products, "product_id", ids).withColumn("salts", parse_salts(F.col("salt_composition")))
    c = categories.select("category_id", "category_name")
    return with_stored(p.join(c, "category_id", "left"), "product_id", "product_name", "category_id", "category_name", "salts")


def product_batches(stock_batches: DataFrame, ids=None) -> DataFrame:
    """FEFO pick list: batches with stock, earliest expiry (NULL first), then oldest.

    ``ids`` limits it to some products (a DataFrame of ids, a list, or None for every product).

    The rank is computed by a skew-safe ordered scan, so one very common product
    does not put all its batches into one task.
    """
    b = select_ids(stock_batches, "product_id", ids).where(F.col("qty_available") > 0).select(
        "product_id", "batch_id", "batch_no", "expiry_date", "qty_available", "sale_rate", "created_at"
    )
    ranked = ranked_within(
        b, keys=["product_id"], order=[F.asc_nulls_first("expiry_date"), F.asc("created_at"), F.asc("batch_id")],
        order_names=["expiry_date", "created_at", "batch_id"], out="pick_rank",
    )
    return ranked.select(
        "product_id",
        "batch_id",
        "batch_no",
        "expiry_date",
        F.col("qty_available").cast("double").alias("qty_available"),
        F.col("sale_rate").cast("double").alias("sale_rate"),
        F.lit(None).cast("double").alias("gst_percent"),
        F.col("pick_rank").cast("int").alias("pick_rank"),
    )


def products_by_category(products: DataFrame, category_id) -> DataFrame:
    p = products.where(F.col("category_id") == parse_leading_int(category_id))
    return with_stored(p, "product_id", "product_name", "category_id")


def all_items(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products of existing categories; shared column names take the category's value."""
    j = products.drop("created_at", "updated_at").join(categories, "category_id")
    return with_stored(
        j, "product_id", "product_name", "category_id", "category_name", "description", "created_at", "updated_at"
    )


def _groups_of(df: DataFrame, key_col: F.Column, id_col: str, key_name: str) -> DataFrame:
    """Rows whose key is shared with another row, with group size and smallest id (partial aggregates)."""
    k = df.select(id_col, key_col.alias(key_name), *[c for c in df.columns if c not in (id_col,)])
    stats = k.groupBy(key_name).agg(F.count(F.lit(1)).alias("group_size"), F.min(id_col).alias("first_id"))
    return k.join(stats.where(F.col("group_size") > 1), key_name)


def duplicate_product_names(products: DataFrame) -> DataFrame:
    p = products.select("product_id", "product_name").where(F.col("product_name").isNotNull())
    g = _groups_of(p, name_key("product_name"), "product_id", "name_key")
    return g.select(
        "product_id", "product_name", "name_key", F.col("group_size").cast("bigint"),
        F.col("first_id").alias("first_product_id"),
    )


def duplicate_barcodes(products: DataFrame) -> DataFrame:
    p = products.select("product_id", "barcode").where(F.col("barcode").isNotNull() & (F.col("barcode") != ""))
    g = _groups_of(p.select("product_id", F.col("barcode").alias("bc")), F.col("bc"), "product_id", "barcode")
    return g.select(
        "product_id", "barcode", F.col("group_size").cast("bigint"), F.col("first_id").alias("first_product_id")
    )


# --------------------------------------------------------------------------- categories and suppliers


def category_list(categories: DataFrame, search=None, page=1, limit=50, after=None) -> DataFrame:
    """One page of categories, newest first, with the total over all pages."""
    f = _search_filter(categories, search, ("category_name", "description"))
    total = f.agg(F.count(F.lit(1))).scalar()
    out = _newest_first(f, "category_id", page, limit, after)
    return out.select("category_id", "category_name", "description", "created_at", total.cast("bigint").alias("total"))


def category_detail(categories: DataFrame, ids=None) -> DataFrame:
    return select_ids(categories, "category_id", ids).select(
        "category_id", "category_name", "description", "created_at", "updated_at"
    )


SUPPLIER_COLUMNS = ("supplier_id", "name", "phone", "email", "gstin", "address", "created_at")


def supplier_list(suppliers: DataFrame, search=None, page=1, limit=50, after=None) -> DataFrame:
    f = _search_filter(suppliers, search, ("name", "phone", "email", "gstin"))
    total = f.agg(F.count(F.lit(1))).scalar()
    out = _newest_first(f, "supplier_id", page, limit, after)
    return out.select(*SUPPLIER_COLUMNS, total.cast("bigint").alias("total"))


def supplier_detail(suppliers: DataFrame, ids=None) -> DataFrame:
    return select_ids(suppliers, "supplier_id", ids).select(*SUPPLIER_COLUMNS)


# --------------------------------------------------------------------------- jobs


def product_list_job(spark: SparkSession, tables_dir: str, search=DEFAULT_PRODUCT_SEARCH, category_id=None, page=1, limit=50, after=None):
    return product_list(
        read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "categories"), search, category_id, page, limit, after
    )


def product_list_pagination_job(spark: SparkSession, tables_dir: str, search=DEFAULT_PRODUCT_SEARCH, category_id=None, page=1, limit=50):
    return product_list_pagination(read_table(spark, tables_dir, "products"), search, category_id, page, limit)


def product_search_job(spark: SparkSession, tables_dir: str, term=DEFAULT_PRODUCT_SEARCH, page=1, limit=50):
    return product_search(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "categories"), term, page, limit)


def product_detail_job(spark: SparkSession, tables_dir: str, ids=None):
    return product_detail(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "categories"), ids)


def product_batches_job(spark: SparkSession, tables_dir: str, ids=None):
    return product_batches(read_table(spark, tables_dir, "stock_batches"), ids)


def products_by_category_job(spark: SparkSession, tables_dir: str, category_id=DEFAULT_CATEGORY_ID):
    return products_by_category(read_table(spark, tables_dir, "products"), category_id)


def all_items_job(spark: SparkSession, tables_dir: str):
    return all_items(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "categories"))


def duplicate_product_names_job(spark: SparkSession, tables_dir: str):
    return duplicate_product_names(read_table(spark, tables_dir, "products"))


def duplicate_barcodes_job(spark: SparkSession, tables_dir: str):
    return duplicate_barcodes(read_table(spark, tables_dir, "products"))


def category_list_job(spark: SparkSession, tables_dir: str, search=DEFAULT_CATEGORY_SEARCH, page=1, limit=50, after=None):
    return category_list(read_table(spark, tables_dir, "categories"), search, page, limit, after)


def category_detail_job(spark: SparkSession, tables_dir: str, ids=None):
    return category_detail(read_table(spark, tables_dir, "categories"), ids)


def supplier_list_job(spark: SparkSession, tables_dir: str, search=DEFAULT_SUPPLIER_SEARCH, page=1, limit=50, after=None):
    return supplier_list(read_table(spark, tables_dir, "suppliers"), search, page, limit, after)


def supplier_detail_job(spark: SparkSession, tables_dir: str, ids=None):
    return supplier_detail(read_table(spark, tables_dir, "suppliers"), ids)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_PRODUCT_MATCH = """(product_name ILIKE '%tablet%' OR sku ILIKE '%tablet%' OR barcode ILIKE '%tablet%'
                     OR hsn_code ILIKE '%tablet%')"""

PRODUCT_LIST_SQL = f"""
SELECT p.product_id, p.product_name, p.sku, p.barcode, p.hsn_code, p.category_id, c.category_name, p.created_at,
       p.* EXCLUDE (product_id, product_name, sku, barcode, hsn_code, category_id, created_at)
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
WHERE {_PRODUCT_MATCH}
ORDER BY p.created_at DESC, p.product_id DESC LIMIT 50
"""

PRODUCT_SEARCH_SQL = PRODUCT_LIST_SQL

PRODUCT_LIST_PAGINATION_SQL = f"""
SELECT COUNT(*) AS total, 1 AS page, 50 AS "limit", CAST(ceil(COUNT(*) / 50.0) AS BIGINT) AS total_pages
FROM products WHERE {_PRODUCT_MATCH}
"""

PRODUCT_BATCHES_SQL = """
SELECT product_id, batch_id, batch_no, expiry_date, CAST(qty_available AS DOUBLE) AS qty_available,
       CAST(sale_rate AS DOUBLE) AS sale_rate, CAST(NULL AS DOUBLE) AS gst_percent,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY expiry_date NULLS FIRST, created_at, batch_id)
            AS INTEGER) AS pick_rank
FROM stock_batches WHERE qty_available > 0
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT product_id, product_name, category_id, products.* EXCLUDE (product_id, product_name, category_id)
FROM products WHERE category_id = 1
"""

ALL_ITEMS_SQL = """
SELECT p.product_id, p.product_name, c.category_id, c.category_name, c.description, c.created_at, c.updated_at,
       p.* EXCLUDE (product_id, product_name, category_id, created_at, updated_at)
FROM products p JOIN categories c ON c.category_id = p.category_id
"""

DUPLICATE_PRODUCT_NAMES_SQL = """
WITH k AS (SELECT product_id, product_name, lower(trim(product_name)) AS name_key FROM products
           WHERE product_name IS NOT NULL)
SELECT product_id, product_name, name_key, COUNT(*) OVER (PARTITION BY name_key) AS group_size,
       MIN(product_id) OVER (PARTITION BY name_key) AS first_product_id
FROM k QUALIFY COUNT(*) OVER (PARTITION BY name_key) > 1
"""

DUPLICATE_BARCODES_SQL = """
SELECT product_id, barcode, COUNT(*) OVER (PARTITION BY barcode) AS group_size,
       MIN(product_id) OVER (PARTITION BY barcode) AS first_product_id
FROM products WHERE barcode IS NOT NULL AND barcode <> ''
QUALIFY COUNT(*) OVER (PARTITION BY barcode) > 1
"""

CATEGORY_LIST_SQL = """
SELECT category_id, category_name, description, created_at, COUNT(*) OVER () AS total
FROM categories ORDER BY created_at DESC, category_id DESC LIMIT 50
"""

CATEGORY_DETAIL_SQL = "SELECT category_id, category_name, description, created_at, updated_at FROM categories"

SUPPLIER_LIST_SQL = """
WITH f AS (SELECT * FROM suppliers WHERE name ILIKE '%pharma%' OR phone ILIKE '%pharma%' OR email ILIKE '%pharma%'
                                      OR gstin ILIKE '%pharma%')
SELECT supplier_id, name, phone, email, gstin, address, created_at, (SELECT COUNT(*) FROM f) AS total
FROM f ORDER BY created_at DESC, supplier_id DESC LIMIT 50
"""

SUPPLIER_DETAIL_SQL = "SELECT supplier_id, name, phone, email, gstin, address, created_at FROM suppliers"

PRODUCT_DETAIL_SQL = """
SELECT p.product_id, p.product_name, p.category_id, c.category_name,
       CASE WHEN trim(p.salt_composition) LIKE '[%' AND json_valid(p.salt_composition)
            THEN CAST(from_json(p.salt_composition, '[{"salt":"VARCHAR","strength":"VARCHAR"}]')
                      AS STRUCT(salt VARCHAR, strength VARCHAR)[]) END AS salts,
       p.* EXCLUDE (product_id, product_name, category_id)
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
"""
