"""Comparing DataFrames with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

SOURCES = [
    "launches",
    "payloads",
    "satellites",
    "rockets",
    "cores",
    "crew",
    "capsules",
    "landpads",
    "dragons",
]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw source registered as a view."""
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    clean = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in r) for r in clean.itertuples(index=False)]


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
            if x != y:
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
