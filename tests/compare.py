"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import datetime as dt
import glob
import math
import os

import duckdb


def _norm(value, digits=6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def normalised(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(df, sql, root, digits=6, check_columns=True):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalised(s_rows, 3), normalised(d_rows, 3)
    assert len(a) == len(b), (len(a), len(b))
    exact_a = sorted((tuple(_norm(v, 15) for v in r) for r in s_rows), key=lambda r: _key(normalised([r], 3)[0]))
    exact_b = sorted((tuple(_norm(v, 15) for v in r) for r in d_rows), key=lambda r: _key(normalised([r], 3)[0]))
    for x, y in zip(exact_a, exact_b):
        assert _close(x, y), (x, y)
    return len(a)
