"""Order-free comparison of Spark results with SQL results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def sql_rows(data_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in ("match_lines", "feed_files", "football", "market_odds", "divisions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    df = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in df)


def spark_rows(df, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*columns).collect())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in query: {only_a}\nonly in SQL: {only_b}"
