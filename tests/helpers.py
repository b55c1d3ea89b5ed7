"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb


def duck(tables_dir: str, sql: str, names=("film_feed", "feed_lines", "upload_log", "landed_objects")):
    """Run ``sql`` in DuckDB with the named tables registered as views; rows as dicts."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [{c: r[c] for c in cols} for r in df.select(*cols).collect()]


def assert_same_rows(actual: list[dict], expected: list[dict], ordered: bool = False, rel: float = 1e-6):
    """Bag equality of two row lists, with tolerance for floating point values."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    if not actual:
        return
    cols = sorted(expected[0].keys())
    assert sorted(actual[0].keys()) == cols, f"columns differ: {sorted(actual[0].keys())} != {cols}"

    def key(r):
        return tuple((0, "") if r[c] is None else (1, repr(_norm(r[c]))) for c in cols)

    a = actual if ordered else sorted(actual, key=key)
    e = expected if ordered else sorted(expected, key=key)
    for ra, re_ in zip(a, e):
        for c in cols:
            x, y = _norm(ra[c]), _norm(re_[c])
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{c}: {ra} != {re_}"
            else:
                assert x == y, f"{c}: {ra[c]!r} != {re_[c]!r}\n{ra}\n{re_}"
