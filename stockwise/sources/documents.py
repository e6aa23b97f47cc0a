"""Readers of staged documents as clients send them: JSON lines with nested item lists.

Each reader declares the document schema (no inference), keeps malformed lines
in ``_corrupt_record`` instead of failing the run, and returns the documents
in the layout of the staged tables (``sale_docs``, ``purchase_docs``,
``catalog_requests``), so posting and ingest jobs take either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

SALE_DOC_JSON = (
    "doc_id bigint, received_at timestamp_ntz, submitted_at timestamp_ntz, sale_type string, customer_name string, "
    "payment_mode string, items array<struct<product_id:string, batch_id:string, quantity:string, rate:string, "
    "gst_percent:string>>, _corrupt_record string"
)

# Purchase documents arrive with the field names of the purchase form.
PURCHASE_DOC_JSON = (
    "doc_id bigint, received_at timestamp_ntz, supplierId bigint, invoiceNumber string, invoiceDate string, "
    "purchaseType string, notes string, items array<struct<productId:bigint, qty:double, freeQty:double, "
    "purchaseRate:double, saleRate:double, mrp:double, gst:double, batchNo:string, expiryDate:string>>, "
    "_corrupt_record string"
)

# What surrounds a product; its own fields stay as they were sent.
PRODUCT_DOC_JSON = "request_id bigint, received_at timestamp_ntz, action string, target_id string, _corrupt_record string"

STORE_FORM_JSON = (
    "request_id bigint, received_at timestamp_ntz, body map<string,string>, "
    "files array<struct<fieldname:string, filename:string>>, _corrupt_record string"
)


def parsed_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Documents from lines of JSON text (column ``value``), beside the caller's columns; blank lines are left out.

    Works on streams too.  A line that is no whole document has its text in ``_corrupt_record``.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]"}
    found = lines.where(F.trim("value") != "").withColumn("_doc", F.from_json("value", schema, options))
    return found.select(*lines.columns, "_doc.*")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return parsed_lines(spark.read.text(path), schema)


def corrupt_lines(df: DataFrame) -> DataFrame:
    """Rows of lines that could not be read as documents (the raw text is in ``_corrupt_record``)."""
    return df.where(F.col(CORRUPT).isNotNull())


def sale_docs_from(lines: DataFrame) -> DataFrame:
    """Sale documents in the ``sale_docs`` layout, plus ``_corrupt_record``, from lines of JSON text (``value``)."""
    return parsed_lines(lines, SALE_DOC_JSON).drop("value")


def read_sale_docs(spark: SparkSession, path: str) -> DataFrame:
    """Sale documents of JSON files, as ``sale_docs_from`` gives them."""
    return sale_docs_from(spark.read.text(path))


def read_purchase_docs(spark: SparkSession, path: str) -> DataFrame:
    """Purchase documents of JSON files, as ``purchase_docs_from`` gives them."""
    return purchase_docs_from(spark.read.text(path))


def purchase_docs_from(lines: DataFrame) -> DataFrame:
    """Purchase documents in the ``purchase_docs`` layout, plus ``_corrupt_record``, from lines of JSON text (``value``)."""
    d = parsed_lines(lines, PURCHASE_DOC_JSON)
    items = F.transform(
        "items",
        lambda i: F.struct(
            i["productId"].alias("product_id"), i["qty"].alias("qty"), i["freeQty"].alias("free_qty"),
            i["purchaseRate"].alias("purchase_rate"), i["saleRate"].alias("sale_rate"), i["mrp"].alias("mrp"),
            i["gst"].alias("gst"), i["batchNo"].alias("batch_no"), i["expiryDate"].alias("expiry_date"),
        ),
    )
    return d.select(
        "doc_id", "received_at", F.col("supplierId").alias("supplier_id"), F.col("invoiceNumber").alias("invoice_number"),
        F.col("invoiceDate").alias("invoice_date"), F.col("purchaseType").alias("purchase_type"), "notes",
        items.alias("items"), CORRUPT, *[c for c in lines.columns if c != "value"],
    )


def read_product_docs(spark: SparkSession, path: str) -> DataFrame:
    """Product create/update/delete documents as ``catalog_requests`` rows, whose body is the document as sent."""
    return _read(spark, path, PRODUCT_DOC_JSON).select(
        "request_id", "received_at", F.lit("product").alias("entity"), "action", "target_id",
        F.when(F.col("action") != "delete", F.col("value")).alias("body"),
        F.lit(None).cast("array<struct<fieldname:string,filename:string>>").alias("files"), CORRUPT,
    )


def read_store_item_forms(spark: SparkSession, path: str) -> DataFrame:
    """Store-item form submissions (text fields and uploaded file names) as ``catalog_requests`` rows."""
    d = _read(spark, path, STORE_FORM_JSON)
    return d.select(
        "request_id", "received_at", F.lit("store_items").alias("entity"), F.lit("create").alias("action"),
        F.lit(None).cast("string").alias("target_id"), F.to_json("body").alias("body"), "files", CORRUPT,
    )
