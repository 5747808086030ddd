"""Joins of the two keyed integer-text topics within two seconds of record time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import lenient_int, wrapping_int_add
from keyedflow.functions.numbers import ASCII_DIGITS, NON_ASCII_DIGITS
from keyedflow.operators import windowed_join
from keyedflow.sources import read_named, write_records

# Join bound: records pair when their times differ by at most this many milliseconds.
JOIN_WINDOW_MS = 2_000


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cols = ["key", "log_offset", "ts", "value"]
    return read_named(spark, root, "left_records").select(*cols), read_named(spark, root, "right_records").select(*cols)


def lenient_sum(joined: DataFrame) -> DataFrame:
    """value = both sides parsed leniently (else 0) and added as a wrapping 32-bit int."""
    return joined.select(
        "key", "left_offset", "right_offset",
        wrapping_int_add(lenient_int(F.col("left_value")), lenient_int(F.col("right_value"))).alias("value"),
    )


def labelled(joined: DataFrame) -> DataFrame:
    """value = Left='<l>', Right='<r>' with the raw texts and 'null' for a missing side."""
    return joined.select(
        "key", "left_offset", "right_offset",
        F.format_string("Left='%s', Right='%s'", F.col("left_value"), F.col("right_value")).alias("value"),
    )


def join_inner_sum(spark: SparkSession, root: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    left, right = _sides(spark, root)
    return lenient_sum(windowed_join(left, right, within_ms, how="inner"))


def join_inner_sum_job(spark: SparkSession, root: str, out: str) -> None:
    write_records(join_inner_sum(spark, root), out)


def join_left_final(spark: SparkSession, root: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    left, right = _sides(spark, root)
    return labelled(windowed_join(left, right, within_ms, how="left", emit="final"))


def join_outer_final(spark: SparkSession, root: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    left, right = _sides(spark, root)
    return labelled(windowed_join(left, right, within_ms, how="outer", emit="final"))


def join_left_eager(spark: SparkSession, root: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    left, right = _sides(spark, root)
    return labelled(windowed_join(left, right, within_ms, how="left", emit="eager"))


def join_outer_eager(spark: SparkSession, root: str, within_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    left, right = _sides(spark, root)
    return labelled(windowed_join(left, right, within_ms, how="outer", emit="eager"))


# Reference SQL (DuckDB dialect) over views named like the tables --------------------

_PAIRS_SQL = """
WITH l AS (SELECT key, log_offset AS lo, epoch_ms(ts) AS lms, value AS lv FROM left_records
           WHERE key IS NOT NULL AND value IS NOT NULL),
r AS (SELECT key, log_offset AS ro, epoch_ms(ts) AS rms, value AS rv FROM right_records
      WHERE key IS NOT NULL AND value IS NOT NULL),
p AS (SELECT l.key, lo, ro, lms, rms, lv, rv FROM l JOIN r ON l.key = r.key AND abs(lms - rms) <= 2000)
"""

_LABEL = "'Left=''' || coalesce(lv, 'null') || ''', Right=''' || coalesce(rv, 'null') || ''''"


def _lenient(col: str) -> str:
    digits = f"translate({col}, '{NON_ASCII_DIGITS}', '{ASCII_DIGITS}')"
    return (
        f"(CASE WHEN regexp_full_match({col}, '[+-]?\\p{{Nd}}+') "
        f"THEN coalesce(TRY_CAST({digits} AS INTEGER), 0) ELSE 0 END)"
    )


JOIN_INNER_SUM_SQL = f"""{_PAIRS_SQL}
SELECT key, lo AS left_offset, ro AS right_offset,
       CAST(((CAST({_lenient('lv')} AS BIGINT) + {_lenient('rv')} + 2147483648) % 4294967296 + 4294967296)
            % 4294967296 - 2147483648 AS INTEGER) AS value
FROM p
"""


def _padded_sql(left_match: str, right_match: str | None) -> str:
    sql = f"""{_PAIRS_SQL}
SELECT key, lo AS left_offset, ro AS right_offset, {_LABEL} AS value FROM p
UNION ALL
SELECT key, lo, CAST(NULL AS BIGINT), 'Left=''' || lv || ''', Right=''null''' FROM l
WHERE lo NOT IN (SELECT lo FROM p WHERE {left_match})
"""
    if right_match:
        sql += f"""UNION ALL
SELECT key, CAST(NULL AS BIGINT), ro, 'Left=''null'', Right=''' || rv || '''' FROM r
WHERE ro NOT IN (SELECT ro FROM p WHERE {right_match})
"""
    return sql


JOIN_LEFT_FINAL_SQL = _padded_sql("TRUE", None)
JOIN_OUTER_FINAL_SQL = _padded_sql("TRUE", "TRUE")
JOIN_LEFT_EAGER_SQL = _padded_sql("rms < lms", None)
JOIN_OUTER_EAGER_SQL = _padded_sql("rms < lms", "lms <= rms")

# Inner join after dropping records more than a day behind their topic's stream time.
JOIN_INNER_STREAM_SQL = JOIN_INNER_SUM_SQL.replace(
    "FROM left_records", """FROM (SELECT * FROM (SELECT *, max(ts) OVER (ORDER BY log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM left_records)
        WHERE st IS NULL OR epoch_ms(st) - epoch_ms(ts) <= 86400000)"""
).replace(
    "FROM right_records", """FROM (SELECT * FROM (SELECT *, max(ts) OVER (ORDER BY log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM right_records)
        WHERE st IS NULL OR epoch_ms(st) - epoch_ms(ts) <= 86400000)"""
)
