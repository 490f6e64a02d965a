"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["price_lines", "dividend_lines", "company_lines", "score_lines", "station_lines",
          "reading_lines", "keyed_records"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _near(a: list[tuple], b: list[tuple]) -> bool:
    """Whether rows differ in the last digits of sums only, which may lie on two sides of a rounding."""
    parts = lambda rows: sorted((repr([None if isinstance(x, float) else x for x in r]), [x for x in r if isinstance(x, float)]) for r in rows)
    return len(a) == len(b) and all(
        x[0] == y[0] and len(x[1]) == len(y[1]) and all(math.isclose(u, v, rel_tol=1e-10) for u, v in zip(x[1], y[1]))
        for x, y in zip(parts(a), parts(b)))


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(base_dir: str, sql: str) -> Counter:
    con = duck(base_dir)
    try:
        return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def diff(spark_df, base_dir: str, sql: str, limit: int = 5) -> str:
    """Empty when both sides hold the same rows; else a short description."""
    a, b = spark_rows(spark_df), duck_rows(base_dir, sql)
    if a == b or _near(list((a - b).elements()), list((b - a).elements())):
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
