"""Comparing a Spark result with DuckDB reference SQL or with plain Python rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _is_float(v) -> bool:
    return isinstance(v, float) and not isinstance(v, bool)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if _is_float(a) or _is_float(b):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
        return False
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return _norm(a, 12) == _norm(b, 12)


def _sort_key(row, digits: int):
    return tuple((0, "") if v is None else (1, repr(_norm(v, digits))) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6, spark_rows=None, rel: float = 1e-7, abs_: float = 1e-7) -> None:
    """Same multiset of rows, floats equal within a tolerance."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = spark_rows if spark_rows is not None else spark_df.select(*cols).collect()
    got = [tuple(r) for r in got]
    expected = [tuple(r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    # sort on the non-float columns first, then on coarsely rounded floats
    def key(r):
        exact = tuple((0, "") if v is None else (1, repr(_norm(v, 12))) for v in r if not _is_float(v) and not isinstance(v, (list, tuple, dict)))
        return exact + _sort_key(r, 3)
    g = sorted(got, key=key)
    e = sorted(expected, key=key)
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b, rel, abs_)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, e.g.\n got {bad[0][0]}\n exp {bad[0][1]}")
