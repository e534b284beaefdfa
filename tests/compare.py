"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from starledger.schemas import SOURCE_SCHEMAS


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table of ``source_dir``
    registered as a view under its own name."""
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None, rel=1e-9, abs_=1e-6):
    """Equal as multisets, floats within a tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            col = columns[j] if columns else j
            assert _close(x, y, rel, abs_), f"row {i} column {col}: {x!r} != {y!r}\n{a}\n{b}"


def compare_with_sql(spark_df, sql: str, source_dir: str, rel=1e-9, abs_=1e-6):
    con = duckdb_over(source_dir)
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    assert duck_cols == spark_df.columns, f"columns differ: {spark_df.columns} vs {duck_cols}"
    assert_same_rows(spark_df.collect(), duck_rows, spark_df.columns, rel, abs_)
