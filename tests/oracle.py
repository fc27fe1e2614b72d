"""Runs reference SQL in DuckDB over the same Parquet tables and compares results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["encounters", "encounter_rows", "csv_files"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, fold: bool, digits: int | None = None):
    if isinstance(v, str) and fold:
        return v.lower()
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, float) and digits:
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, fold) for x in v)
    return v


def as_bag(rows, fold_cols: set[int], digits: int | None = None):
    return Counter(tuple(_norm(v, i in fold_cols, digits) for i, v in enumerate(r)) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str, fold: tuple[str, ...] = (), digits: int | None = None):
    """Spark result equals the DuckDB result as a bag of rows, names and order of columns too.

    Columns in `fold` are compared ignoring case (their spelling is open). With `digits`, doubles are compared
    to so many significant ones, for figures that are not rounded and depend on the order of additions."""
    cols, expected = duck(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    idx = {i for i, c in enumerate(cols) if c in fold}
    eb, gb = as_bag(expected, idx, digits), as_bag(got, idx, digits)
    missing = eb - gb
    extra = gb - eb
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
