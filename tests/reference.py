"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "rating_messages", "contributor_messages", "text_lines", "number_records", "left_records",
    "right_records", "profile_updates", "lookup_requests", "documents",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(timespec="milliseconds")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(df, con, sql: str) -> str | None:
    """None when the Spark frame and the SQL give the same multiset of rows."""
    cols = df.columns
    a = Counter(spark_rows(df))
    b = Counter(duck_rows(con, sql, cols))
    if a == b:
        return None
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return (
        f"rows spark={sum(a.values())} sql={sum(b.values())}; "
        f"spark-only={only_a}; sql-only={only_b}"
    )
