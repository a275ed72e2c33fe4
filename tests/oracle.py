"""Compares a Spark job's rows with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("encounters", "score_requests", "icd9_codes", "id_mappings", "drift_baseline", "model_runs")


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo is None else value.tz_convert("UTC").tz_localize(None)
    if value is pd.NaT:
        return None
    return value


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_normal(v) for v in row) for row in df[list(columns)].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def _sort_key(v):
    if v is None:
        return (1, "")
    if isinstance(v, float):
        return (0, round(v, 6))
    if isinstance(v, (int, bool)):
        return (0, v)
    return (0, str(v))


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duckdb_rows(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_rows, want_rows = _rows(got, got.columns), _rows(want, want.columns)
    for g, w in zip(got_rows, want_rows):
        assert _same(g, w, tol), f"{g} != {w}"
