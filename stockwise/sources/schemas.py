"""Declared schemas of the inventory tables and of the staged input documents.

Posted tables hold decimals for money and quantities and wall-clock timestamps
without zone (``timestamp_ntz``).  Staged documents keep the raw text of what
was received: nested item lists whose numbers may arrive as text.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> str:
    # Schemas are kept as DDL text: readers accept it directly and no session is needed to import this module.
    return ddl


def as_struct(ddl: str) -> T.StructType:
    """The StructType of a DDL schema (needs an active session)."""
    return T.StructType.fromDDL(ddl)


SCHEMAS: dict[str, str] = {
    "categories": _schema(
        "category_id int, category_name string, description string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "suppliers": _schema(
        "supplier_id bigint, name string, phone string, email string, gstin string, address string, "
        "created_at timestamp_ntz"
    ),
    "products": _schema(
        "product_id bigint, category_id int, product_name string, sku string, barcode string, pack_unit string, "
        "base_unit string, unit_per_pack int, hsn_code string, tax_percent decimal(4,2), "
        "purchase_price_pack decimal(12,4), selling_price_unit decimal(12,4), min_stock_alert int, "
        "is_batch_tracked int, batch_mandatory int, default_batch_allocation string, schedule_category string, "
        "salt_composition string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "purchase_headers": _schema(
        "purchase_id bigint, supplier_id bigint, invoice_number string, invoice_date date, purchase_type string, "
        "notes string, subtotal decimal(16,4), gst_total decimal(16,4), total_amount decimal(16,4), "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "purchase_items": _schema(
        "purchase_item_id bigint, purchase_id bigint, product_id bigint, qty decimal(9,2), free_qty decimal(9,2), "
        "purchase_rate decimal(12,4), sale_rate decimal(12,4), mrp decimal(12,4), gst_percent decimal(4,2), "
        "created_at timestamp_ntz"
    ),
    "stock_batches": _schema(
        "batch_id bigint, product_id bigint, purchase_id bigint, batch_no string, expiry_date date, "
        "qty_in decimal(10,2), qty_out decimal(10,2), qty_available decimal(10,2), purchase_rate decimal(12,4), "
        "sale_rate decimal(12,4), mrp decimal(12,4), created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "sales_headers": _schema(
        "sale_id bigint, sale_type string, customer_name string, payment_mode string, invoice_no string, "
        "subtotal decimal(16,4), gst_amount decimal(16,4), total_amount decimal(16,4), created_at timestamp_ntz"
    ),
    "invoice_items": _schema(
        "invoice_item_id bigint, invoice_id bigint, product_id bigint, batch_id bigint, quantity decimal(9,2), "
        "selling_price decimal(12,4), tax_percent decimal(4,2), created_at timestamp_ntz"
    ),
    "inventory_movements": _schema(
        "product_id bigint, batch_id bigint, movement_type string, qty_in decimal(10,2), qty_out decimal(10,2), "
        "reference_id bigint, reference_type string, created_at timestamp_ntz"
    ),
    "stores": _schema("store_id bigint, store_name string, contact int, address string"),
    "store_stock": _schema("store_stock_id bigint, store_id bigint, batch_id bigint, product_id bigint, qty_available decimal(10,2)"),
    "transfer_docs": _schema(
        "doc_id bigint, received_at timestamp_ntz, from_store_id bigint, to_store_id bigint, "
        "items array<struct<batch_id:bigint, quantity:bigint>>"
    ),
    "sale_docs": _schema(
        "doc_id bigint, received_at timestamp_ntz, submitted_at timestamp_ntz, sale_type string, "
        "customer_name string, payment_mode string, "
        "items array<struct<product_id:string, batch_id:string, quantity:string, rate:string, gst_percent:string>>"
    ),
    "purchase_docs": _schema(
        "doc_id bigint, received_at timestamp_ntz, supplier_id bigint, invoice_number string, invoice_date string, "
        "purchase_type string, notes string, "
        "items array<struct<product_id:bigint, qty:double, free_qty:double, purchase_rate:double, sale_rate:double, "
        "mrp:double, gst:double, batch_no:string, expiry_date:string>>"
    ),
    "catalog_requests": _schema(
        "request_id bigint, received_at timestamp_ntz, entity string, action string, target_id string, body string, "
        "files array<struct<fieldname:string, filename:string>>"
    ),
}

POSTED_TABLES = (
    "categories",
    "suppliers",
    "products",
    "purchase_headers",
    "purchase_items",
    "stock_batches",
    "sales_headers",
    "invoice_items",
    "inventory_movements",
)
STAGED_TABLES = ("sale_docs", "purchase_docs", "catalog_requests")

# Columns that have an accepted alternative name in sale tables: either satisfies the declared schema.
ALTERNATIVE_COLUMNS: dict[str, dict[str, tuple[str, ...]]] = {
    "sales_headers": {"invoice_no": ("invoice_no", "invoice_number")},
    "invoice_items": {
        "quantity": ("quantity", "qty"),
        "selling_price": ("selling_price", "rate"),
        "tax_percent": ("tax_percent", "gst"),
    },
}

# Rows of store-item forms created by the ingest job.
STORE_ITEM_SCHEMA = _schema(
    "request_id bigint, item_key string, store bigint, item string, price double, instock int, image string"
)
