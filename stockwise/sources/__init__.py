"""Sources (declared schemas, table scans, staged documents) and sinks (versioned publish)."""

from stockwise.sources.schemas import SCHEMAS, POSTED_TABLES, STAGED_TABLES
from stockwise.sources.tables import load_tables, read_table, table_path
from stockwise.sources.state import PostedState, posted_state
from stockwise.sources.documents import read_sale_docs, read_purchase_docs, read_product_docs, read_store_item_forms

__all__ = [
    "SCHEMAS",
    "POSTED_TABLES",
    "STAGED_TABLES",
    "load_tables",
    "read_table",
    "table_path",
    "PostedState",
    "posted_state",
    "read_sale_docs",
    "read_purchase_docs",
    "read_product_docs",
    "read_store_item_forms",
]
