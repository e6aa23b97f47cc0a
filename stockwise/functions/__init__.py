"""Column functions and driver-side parameter checks shared by all jobs."""

from stockwise.functions.money import r2, r2_double, dec, zero_if_null
from stockwise.functions.text import (
    name_key,
    spaced_key,
    leading_int,
    blank_to_null,
    contains_like,
    phone_key,
)
from stockwise.functions.params import date_range, parse_date, page_params, parse_leading_int
from stockwise.functions.codes import invoice_no, internal_barcode

__all__ = [
    "r2",
    "r2_double",
    "dec",
    "zero_if_null",
    "name_key",
    "spaced_key",
    "leading_int",
    "blank_to_null",
    "contains_like",
    "phone_key",
    "date_range",
    "parse_date",
    "page_params",
    "parse_leading_int",
    "invoice_no",
    "internal_barcode",
]
