"""Comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("pos_sales", "sales_drop_lines", "biz_questions", "what_if_scenarios")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v, None)
    if isinstance(v, int):
        return ("n", float(v), Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None), None)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v), None)
    return ("s", v, None)


def _sort_key(row):
    key = []
    for v in row:
        n = _norm(v)
        if v is None:
            key.append((0, Decimal(0), ""))
        elif n[0] == "n" and n[2] is not None:
            key.append((1, n[2], ""))
        elif n[0] == "n":
            x = n[1]
            key.append((1, Decimal(f"{x:.6g}") if math.isfinite(x) else Decimal(0), repr(x)))
        else:
            key.append((2, Decimal(0), repr(n[1])))
    return tuple(key)


def values_equal(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        if na[2] is not None and nb[2] is not None:
            return na[2] == nb[2]
        x, y = na[1], nb[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if na[0] == "l" and nb[0] == "l":
        return len(na[1]) == len(nb[1]) and all(values_equal(x, y) for x, y in zip(a, b))
    return na[1] == nb[1]


def assert_same_rows(spark_df, duck_cols, duck_data, ordered=False, rel=1e-9):
    """The Spark result equals the DuckDB rows as a multiset (or a list), column by column."""
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    got = [tuple(r) for r in spark_df.collect()]
    want = list(duck_data)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for c, x, y in zip(duck_cols, g, w):
            assert values_equal(x, y, rel=rel), f"row {i} column {c}: {x!r} != {y!r}\n{g}\n{w}"
