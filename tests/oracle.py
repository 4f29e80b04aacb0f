"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["households", "daily_energy", "hourly_profiles", "sensor_records", "products",
          "topic_messages", "half_hourly_readings"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(x) if not isinstance(x, (int, float)) else x))
                 for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_rows, duck_rows, rel=1e-6, ordered=False):
    """Bag (or list) equality of rows with a relative tolerance on floats."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""


def compare(df, sql: str, folder: str, rel=1e-6, ordered=False):
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    ok, why = rows_equal([tuple(r) for r in df.collect()], expected, rel, ordered)
    assert ok, why
