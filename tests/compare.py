"""Compare a Spark DataFrame with rows from DuckDB, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, columns=None, rel=1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=_sort_key)
    e_sorted = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_), (ra, re_)
        for i, (x, y) in enumerate(zip(ra, re_)):
            name = columns[i] if columns else i
            assert _close(x, y, rel=rel), f"column {name}: {x!r} != {y!r}\n spark={ra}\n duck={re_}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    assert_same_rows(spark_rows(df), duck_rows(con, sql), columns=df.columns, rel=rel)
