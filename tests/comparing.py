"""Helpers that compare tables without regard to order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def as_set(df, cols=None):
    """Rows of ``df`` as a sorted list of tuples, for order-free comparison."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


#: The day after the last regular rows of the test tables.
RUN_DATE = day("2022-07-01")

RAW_TABLES = ["segment_facts", "segment_exports", "listens", "listeners", "tracks"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``folder``."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows(records) -> list:
    """Records as sorted tuples with doubles rounded, for order-free comparison."""
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)
