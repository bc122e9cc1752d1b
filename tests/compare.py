"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trajectories", "cells", "umi_counts", "fate_states", "clinical", "gene_annotation", "gene_sets",
          "list_lines")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        value = pd.Timestamp(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    return value


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, columns=None, rel: float = 1e-9, abs_: float = 1e-9,
                key=None) -> int:
    """Assert equal row multisets; floats compare with tolerance. Returns the row count."""
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns), (got.columns, columns)
    if key:
        got = got.sort_values(key).reset_index(drop=True)
        expected = expected.sort_values(key).reset_index(drop=True)
        left = [tuple(_norm(v) for v in r) for r in got[columns].itertuples(index=False, name=None)]
        right = [tuple(_norm(v) for v in r) for r in expected[columns].itertuples(index=False, name=None)]
    else:
        left, right = rows(got, columns), rows(expected, columns)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        assert ok, f"row {i}: {a} != {b}"
    return len(left)
