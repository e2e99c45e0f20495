"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ["event_messages", "ingest_offsets", "anomaly_log", "alert_log", "hourly_metrics", "events"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_cell(item) for item in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if type(v) is date:
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ts.value // 1000
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        return None if ts is pd.NaT else _cell(ts)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else v)) for v in row)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, tol) for p, q in zip(x, y)):
            out.append(f"{x}\n  != {y}")
            if len(out) >= limit:
                break
    return out


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.df())
