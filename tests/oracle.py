"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

from shelfprice.sources.tables import TABLES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "__sub__") and type(a).__name__ == "Decimal":
        return float(a) == float(b)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    con = duck(data_dir)
    expected = con.execute(sql)
    cols = [d[0] for d in expected.description]
    want = [tuple(_norm(v) for v in row) for row in expected.fetchall()]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    assert len(got) == len(want), (len(got), len(want))

    def key(row):
        return tuple((x is None, str(x)) for x in row)

    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
