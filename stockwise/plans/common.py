"""Defaults and small helpers shared by the plan modules."""

from __future__ import annotations

import datetime as _dt
from string import Template

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwise.functions.params import date_range, parse_date

# Default job parameters: "today" is the last day of the sales span and reports cover its final year.
DEFAULT_AS_OF = "2024-12-31"
DEFAULT_FROM_DATE = "2024-01-01"
DEFAULT_TO_DATE = "2024-12-31"

DEFAULTS = {
    "as_of": DEFAULT_AS_OF,
    "from_date": DEFAULT_FROM_DATE,
    "to_date": DEFAULT_TO_DATE,
}


def render_sql(sql: str, **params) -> str:
    """Fill ``${name}`` placeholders of a reference SQL text (defaults for missing ones)."""
    values = dict(DEFAULTS)
    values.update({k: str(v) for k, v in params.items()})
    return Template(sql).substitute(values)


def ts_lit(value: _dt.date | _dt.datetime | str) -> Column:
    """A wall-clock timestamp literal of the tables' type (timestamp_ntz)."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(parse_date(value).isoformat()).cast("date")


def on_days(ts: Column, start: _dt.date, end: _dt.date) -> Column:
    """Calendar date of ``ts`` in [start, end], written as a half-open range that pushes down."""
    return (ts >= ts_lit(start)) & (ts < ts_lit(end + _dt.timedelta(days=1)))


def checked_range(from_date, to_date) -> tuple[_dt.date, _dt.date]:
    """Validated inclusive date range; raises before any plan is built."""
    return date_range(from_date, to_date)
