"""Helpers for comparing Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "courtbook" / "plans" / "sql"
PROJECT_TABLES = ["teams", "seasons", "games", "game_pages", "play_feed"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``) or the ``odd`` copy under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_result(folder: str, sql: str, extra: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False)),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: list[str] | None = None) -> pd.DataFrame:
    columns = columns or df.columns
    return pd.DataFrame([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns=columns)


def diff(expected: pd.DataFrame, actual: pd.DataFrame, columns: list[str], limit: int = 5) -> str:
    """Empty string when the two frames hold the same multiset of rows over ``columns``."""
    e, a = rows_of(expected, columns), rows_of(actual, columns)
    if e == a:
        return ""
    from collections import Counter
    ce, ca = Counter(e), Counter(a)
    missing = list((ce - ca).elements())[:limit]
    extra = list((ca - ce).elements())[:limit]
    return f"expected {len(e)} rows, got {len(a)}; missing {missing}; unexpected {extra}"
