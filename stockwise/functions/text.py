"""Text column functions: keys for duplicate checks, lenient number parsing, search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(col: Column | str) -> Column:
    """Equality key for names in uniqueness checks: case and surrounding blanks ignored."""
    return F.lower(F.trim(_c(col)))


def spaced_key(col: Column | str) -> Column:
    """Like ``name_key`` but inner runs of white space also count as one blank."""
    return F.lower(F.trim(F.regexp_replace(_c(col), r"\s+", " ")))


def blank_to_null(col: Column | str) -> Column:
    """'' (after trimming) becomes NULL; other values are kept as they are."""
    c = _c(col)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def leading_int(col: Column | str) -> Column:
    """Leading integer of a text value, as a lenient form parser reads it.

    ' 12abc' -> 12, 'x' -> NULL, '-1' -> -1.  Values too large for a long give NULL.
    """
    digits = F.regexp_extract(_c(col).cast("string"), r"^\s*([+-]?\d+)", 1)
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def phone_key(col: Column | str) -> Column:
    """Last 10 digits of a phone number with every non-digit removed; NULL if fewer remain."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def contains_like(col: Column | str, term: str) -> Column:
    """Case-insensitive containment where '%' and '_' in ``term`` are wildcards.

    The term is used as given (already trimmed by the caller); it is not escaped,
    so '%' matches any run of characters and '_' any single character; a
    backslash stands for itself.  A NULL
    field never matches.
    """
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return F.coalesce(_c(col).ilike(pattern), F.lit(False))
