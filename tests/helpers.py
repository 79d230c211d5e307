"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return ("ts", v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        v = float(v)
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("o", v)


def close(a, b):
    """Equal, but for the last digits of floating-point numbers."""
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(map(close, a, b))
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9)


def assert_same(df, folder, sql):
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want)
    diff = [(a, b) for a, b in zip(got, want) if not close(a, b)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
