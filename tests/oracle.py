"""Comparison of a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of the folder, named after the table."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark_df, con, sql: str, tol: float = 1e-6) -> list[str]:
    """Differences between the two results as messages; an empty list means equal."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    srows = sorted(srows, key=_key)
    drows = sorted(drows, key=_key)
    for a, b in zip(srows, drows):
        if not _row_equal(a, b, tol):
            problems.append(f"first differing row: spark {a} vs sql {b}")
            break
    return problems


def _row_equal(a, b, tol):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
        elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True
