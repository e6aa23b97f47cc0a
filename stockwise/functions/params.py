"""Driver-side parameter checks; they run before any plan is built."""

from __future__ import annotations

import datetime as _dt
import re

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_LEADING_INT_RE = re.compile(r"^\s*([+-]?\d+)")

DEFAULT_PAGE_LIMIT = 50
MAX_PAGE_LIMIT = 500


def parse_date(value: str | _dt.date, name: str = "date") -> _dt.date:
    """A real calendar date given as 'YYYY-MM-DD' (or a date object)."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    if value is None or not _DATE_RE.match(str(value)):
        raise ValueError(f"{name} must be a date written YYYY-MM-DD, got {value!r}")
    try:
        return _dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"{name} is not a real date: {value!r}") from exc


def date_range(from_date, to_date) -> tuple[_dt.date, _dt.date]:
    """Both ends required, real dates, from_date <= to_date (inclusive range)."""
    if from_date in (None, "") or to_date in (None, ""):
        raise ValueError("from_date and to_date are both required")
    start = parse_date(from_date, "from_date")
    end = parse_date(to_date, "to_date")
    if start > end:
        raise ValueError(f"from_date {start} is after to_date {end}")
    return start, end


def parse_leading_int(value) -> int | None:
    """Leading integer of a value as a lenient form parser reads it, else None."""
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if value == value else None
    m = _LEADING_INT_RE.match(str(value))
    return int(m.group(1)) if m else None


def page_params(page=None, limit=None) -> tuple[int, int, int]:
    """(page, limit, offset): page >= 1 (else 1); limit 1..500 (unset or < 1 gives 50)."""
    p = parse_leading_int(page)
    if p is None or p < 1:
        p = 1
    n = parse_leading_int(limit)
    if n is None or n < 1:
        n = DEFAULT_PAGE_LIMIT
    n = min(n, MAX_PAGE_LIMIT)
    return p, n, (p - 1) * n
