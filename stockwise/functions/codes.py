"""Generated codes: sale invoice numbers and internal barcodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def invoice_no(sale_type: Column, day: Column, doc_key: Column) -> Column:
    """'INV-<SALE TYPE upper>-<yyyymmdd>-<0..999999>'.

    The numeric tail is drawn from the document key by hashing (md5), so reruns
    of the same input give the same numbers; like a random draw it is not unique.
    The sale type is upper-cased as sent; a missing one is written 'POS'.
    """
    kind = F.upper(F.coalesce(F.nullif(sale_type, F.lit("")), F.lit("POS")))
    tail = F.conv(F.substring(F.md5(doc_key.cast("string")), 1, 8), 16, 10).cast("bigint") % 1000000
    return F.concat(F.lit("INV-"), kind, F.lit("-"), F.date_format(day, "yyyyMMdd"), F.lit("-"), tail.cast("string"))


def internal_barcode(product_id: Column, year: Column) -> Column:
    """'101' + year + product id padded to at least five digits (longer ids kept whole)."""
    return F.format_string("101%d%05d", year.cast("int"), product_id.cast("bigint"))
