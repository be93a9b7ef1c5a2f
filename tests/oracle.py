"""Compare a Spark result with a SQL statement run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import math
import os
import re

import datetime
import decimal

import duckdb


def data_dir(scale: str) -> str:
    """Folder of one scale of the input tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(rows_in) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in rows_in]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con, sql: str, rel_tol: float = 1e-6) -> int:
    """Assert that the Spark DataFrame and the SQL give the same rows (as
    multisets, floats compared with a tolerance); returns the row count."""
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    w = rows_of(res.fetchall())
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    g = rows_of([tuple(r) for r in spark_df.collect()])
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b, rel_tol), f"{a} != {b}"
    return len(g)


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=tol, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=1e-9)
    return a == b


def sql_constants(module) -> dict[str, str]:
    """The ``*_SQL`` constants of a plans module, by query name."""
    out = {}
    for k, v in vars(module).items():
        if k.endswith("_SQL") and isinstance(v, str) and not re.match(r"^_", k):
            out[k[: -len("_SQL")].lower()] = v
    return out
