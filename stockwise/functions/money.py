"""Money helpers.

Amounts are computed as exact decimals and rounded once, at the edge, with
``r2``: two decimals, halves toward +infinity (so 1.005 -> 1.01 and
-1.005 -> -1.00).  Spark's ``round`` rounds halves away from zero, which differs
for negative values, so it is not used for money.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF = Decimal("0.5")


def dec(value: str | int | float, precision: int = 10, scale: int = 4) -> Column:
    """A decimal literal of a fixed type, so arithmetic keeps exact scale."""
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def zero_if_null(col: Column | str) -> Column:
    """NULL numbers count as 0 (integer zero widens to the column's type)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def money(col: Column | str) -> Column:
    """Coalesce a decimal column to 0 keeping its own type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(Decimal(0)))


def r2(col: Column | str) -> Column:
    """Round a decimal to 2 places with halves toward +infinity (decimal result)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c * 100 + F.lit(_HALF)) / 100


def r2_double(col: Column | str) -> Column:
    """``r2`` then cast to double, the output type of every money column."""
    return r2(col).cast("double")
