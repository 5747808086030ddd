"""Jobs over the integer topic: stateless routing and mapping, counts and sums.

Redelivered copies (same log_offset) are dropped first; producer retries under new
offsets are separate records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import int_to_wire_bytes, saw_value_line, wire_bytes_to_int
from keyedflow.functions.numbers import wrapping_int_add
from keyedflow.operators import (
    DEFAULT_SPAN,
    Fold,
    bounded_below,
    count_by,
    fold_scan,
    keyed_scan,
    latest_by_key,
    peek,
    split_by,
    sum_by,
)
from keyedflow.session import scratch_path
from keyedflow.sources.keyed_table import KeyedTable
from keyedflow.sources import distinct_records, read_named, through, write_outputs, write_records, write_text_lines


def number_records(spark: SparkSession, root: str) -> DataFrame:
    """The integer topic with redelivered copies removed."""
    return distinct_records(read_named(spark, root, "number_records"))


def _counted(spark: SparkSession, root: str) -> DataFrame:
    return number_records(spark, root).where(F.col("key").isNotNull() & F.col("value").isNotNull())


def count_per_key(spark: SparkSession, root: str, *, table: str | None = None) -> DataFrame:
    """Records per key, skipping NULL keys and values, kept as a table readable by key.

    Without ``table`` it lies in a fresh scratch folder, here and in the jobs below.
    """
    counts = count_by(_counted(spark, root), ["key"], "count")
    return KeyedTable(spark, table or scratch_path(spark, "counts"), ["key"]).replace(counts).read()


def sum_per_key(spark: SparkSession, root: str) -> DataFrame:
    """64-bit total of values per key, with the number of summed records."""
    return sum_by(_counted(spark, root), ["key"], "value", "total", count="n")


def sum_per_key_updates(spark: SparkSession, root: str, *, out: str | None = None, table: str | None = None,
                        span: int = DEFAULT_SPAN) -> DataFrame:
    """Running 64-bit sum per key, from 0, after every record.

    Every update is written to the topic folder ``out``, and each key's latest sum is kept as
    ``table``, readable by key.
    """
    recs = _counted(spark, root).withColumn("v", F.col("value").cast("long"))
    sums = keyed_scan(recs, ["key"], ["log_offset"], sums={"total": "v"}, span=span)
    updates = through(sums.select("key", "log_offset", "total"), out or scratch_path(spark, "sum_updates"))
    latest = latest_by_key(updates, ["key"], "log_offset", ["total", "log_offset"])
    KeyedTable(spark, table or scratch_path(spark, "sums"), ["key"]).replace(latest)
    return updates


def backlog_per_key(spark: SparkSession, root: str, *, fold: Fold | None = None, table: str | None = None,
                    span: int = DEFAULT_SPAN) -> DataFrame:
    """Each key's backlog after its last record, its peak, and where the peak was first reached.

    By default a record's value is added to a backlog that begins at 0 and never falls below it;
    ``fold`` gives another start and step, its first column being the state. The result is kept
    as a table readable by key, at ``table`` or in a fresh scratch folder.
    """
    fold = fold or bounded_below(F.col("value"))
    records = _counted(spark, root).select("key", "log_offset", "value")
    state = next(iter(fold.step))
    levels = fold_scan(records, ["key"], "log_offset", fold, span=span)
    result = levels.groupBy("key").agg(
        F.max_by(state, "log_offset").alias("backlog"), F.max(state).alias("peak"),
        F.max_by("log_offset", F.struct(F.col(state), -F.col("log_offset"))).alias("peak_offset"))
    return KeyedTable(spark, table or scratch_path(spark, "backlog"), ["key"]).replace(result).read()


def group_by_key_count_text(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Running count per key after every record, as decimal text."""
    return keyed_scan(_counted(spark, root), ["key"], ["log_offset"], count="n", span=span).select(
        "key", "log_offset", F.col("n").cast("string").alias("count_text")
    )


def reduce_named(spark: SparkSession, root: str) -> DataFrame:
    """Reduce per key seeded by the first value: the sum of a key's values, with
    the number of records folded."""
    return _counted(spark, root).groupBy("key").agg(
        F.sum(F.col("value").cast("long")).alias("value"), F.count("*").alias("n"))


def split_by_threshold(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Every record to 'above' when value > threshold, else 'rest' (NULL included),
    with the value widened to 64 bits."""
    recs = number_records(spark, root).withColumn("value", F.col("value").cast("long"))
    tagged = split_by(recs, F.col("value") > F.lit(threshold), matched="above", rest="rest")
    return tagged.select("output", "log_offset", "key", "value", "ts")


def flat_map_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Two outputs from one read: flat_map gives (k+1, v+2), (k+3, v+4); flat_map_values
    gives (k, v+10), (k, v+20)."""
    recs = number_records(spark, root).select("log_offset", "ts", "key", "value")
    k, v = F.col("key"), F.col("value")
    both = recs.withColumn(
        "__outs",
        F.array(
            F.struct(F.lit("flat_map").alias("output"), F.array(
                F.struct(wrapping_int_add(k, F.lit(1)).alias("key"), wrapping_int_add(v, F.lit(2)).alias("value")),
                F.struct(wrapping_int_add(k, F.lit(3)).alias("key"), wrapping_int_add(v, F.lit(4)).alias("value")),
            ).alias("items")),
            F.struct(F.lit("flat_map_values").alias("output"), F.array(
                F.struct(k.alias("key"), wrapping_int_add(v, F.lit(10)).alias("value")),
                F.struct(k.alias("key"), wrapping_int_add(v, F.lit(20)).alias("value")),
            ).alias("items")),
        ),
    )
    per_output = both.select("log_offset", "ts", F.explode("__outs").alias("__o"))
    rows = per_output.select(
        F.col("__o.output").alias("output"), "log_offset", "ts",
        F.posexplode("__o.items").alias("position", "__kv"),
    )
    return rows.select(
        "output", "log_offset", F.col("position").cast("int"),
        F.col("__kv.key").alias("key"), F.col("__kv.value").alias("value"), "ts",
    )


def map_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Two outputs from one read: map gives (k+1, v+2); map_values gives (k, v+10)."""
    recs = number_records(spark, root)
    k, v = F.col("key"), F.col("value")
    outs = F.array(
        F.struct(F.lit("map").alias("output"), wrapping_int_add(k, F.lit(1)).alias("key"), wrapping_int_add(v, F.lit(2)).alias("value")),
        F.struct(F.lit("map_values").alias("output"), k.alias("key"), wrapping_int_add(v, F.lit(10)).alias("value")),
    )
    return recs.select("log_offset", "ts", F.inline(outs)).select("output", "log_offset", "key", "value", "ts")


def select_key_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Replace the integer key with its decimal text."""
    recs = number_records(spark, root)
    return recs.select("log_offset", F.col("key").cast("string").alias("key"), "value", "ts")


def transcode_number_records(spark: SparkSession, root: str) -> DataFrame:
    """Encode keys and values to 4-byte big-endian wire bytes and decode them again."""
    recs = number_records(spark, root)
    enc = recs.select(
        "log_offset",
        int_to_wire_bytes(F.col("key")).alias("key_bytes"),
        int_to_wire_bytes(F.col("value")).alias("value_bytes"),
    )
    return enc.select(
        "log_offset", "key_bytes", "value_bytes",
        wire_bytes_to_int(F.col("key_bytes")).alias("key_back"),
        wire_bytes_to_int(F.col("value_bytes")).alias("value_back"),
    )


def for_each_lines(spark: SparkSession, root: str, *, out: str | None = None) -> DataFrame:
    """One audit line per record: Saw input value line '<v>'.

    The lines are appended to the text output ``out``, CR LF terminated; no topic is written.
    """
    lines = number_records(spark, root).select("log_offset", saw_value_line(F.col("value")).alias("line"))
    write_text_lines(lines, out or scratch_path(spark, "lines"))
    return lines


def peek_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records passed through unchanged, each with its audit line."""
    recs = number_records(spark, root).select("log_offset", "key", "value", "ts")
    return peek(recs, saw_value_line(F.col("value")))


# Jobs that perform the writes -------------------------------------------------------


def split_by_threshold_job(spark: SparkSession, root: str, out: str) -> None:
    """Write 'above' and 'rest' to their own folders in one pass."""
    write_outputs(split_by_threshold(spark, root), out)


def flat_map_fan_out_job(spark: SparkSession, root: str, out: str) -> None:
    write_outputs(flat_map_fan_out(spark, root), out)


def map_fan_out_job(spark: SparkSession, root: str, out: str) -> None:
    write_outputs(map_fan_out(spark, root), out)


def peek_audit_job(spark: SparkSession, root: str, out: str) -> None:
    """Write the unchanged records to ``out/records`` and the audit lines to ``out/audit``.

    The input is decoded once into a checkpointed frame so both outputs come from one
    read of the topic even if an executor is lost in between.
    """
    both = peek_audit(spark, root).checkpoint()
    write_records(both.drop("line"), f"{out}/records")
    write_text_lines(both, f"{out}/audit")


def select_key_to_text_job(spark: SparkSession, root: str, out: str) -> None:
    write_records(select_key_to_text(spark, root), out)



# Reference SQL (DuckDB dialect) over views named like the tables --------------------

DISTINCT_NUMBERS_SQL = "SELECT DISTINCT log_offset, topic_partition, ts, key, value FROM number_records"
COUNTED_NUMBERS_SQL = f"SELECT * FROM ({DISTINCT_NUMBERS_SQL}) WHERE key IS NOT NULL AND value IS NOT NULL"

COUNT_PER_KEY_SQL = f"SELECT key, count(*) AS count FROM ({COUNTED_NUMBERS_SQL}) GROUP BY key"

SUM_PER_KEY_SQL = f"""
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS n FROM ({COUNTED_NUMBERS_SQL}) GROUP BY key
"""

SUM_PER_KEY_UPDATES_SQL = f"""
SELECT key, log_offset,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY log_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM ({COUNTED_NUMBERS_SQL})
"""

# A sum that never falls below zero exceeds the plain sum by the depth of that sum's lowest point.
BACKLOG_PER_KEY_SQL = f"""
WITH sums AS (
  SELECT key, log_offset, sum(value) OVER (PARTITION BY key ORDER BY log_offset) AS plain FROM ({COUNTED_NUMBERS_SQL})),
levels AS (
  SELECT key, log_offset, plain - least(0, min(plain) OVER (PARTITION BY key ORDER BY log_offset)) AS backlog FROM sums),
peaks AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY backlog DESC, log_offset) AS high,
         row_number() OVER (PARTITION BY key ORDER BY log_offset DESC) AS latest
  FROM levels)
SELECT key, CAST(max(backlog) FILTER (latest = 1) AS BIGINT) AS backlog, CAST(max(backlog) AS BIGINT) AS peak,
       max(log_offset) FILTER (high = 1) AS peak_offset
FROM peaks GROUP BY key
"""

GROUP_BY_KEY_COUNT_TEXT_SQL = f"""
SELECT key, log_offset, CAST(row_number() OVER (PARTITION BY key ORDER BY log_offset) AS VARCHAR) AS count_text
FROM ({COUNTED_NUMBERS_SQL})
"""

SPLIT_BY_THRESHOLD_SQL = f"""
SELECT CASE WHEN value > 5 THEN 'above' ELSE 'rest' END AS output, log_offset, key,
       CAST(value AS BIGINT) AS value, ts
FROM ({DISTINCT_NUMBERS_SQL})
"""

FLAT_MAP_FAN_OUT_SQL = f"""
SELECT 'flat_map' AS output, log_offset, 0 AS position, key + 1 AS key, value + 2 AS value, ts FROM ({DISTINCT_NUMBERS_SQL})
UNION ALL SELECT 'flat_map', log_offset, 1, key + 3, value + 4, ts FROM ({DISTINCT_NUMBERS_SQL})
UNION ALL SELECT 'flat_map_values', log_offset, 0, key, value + 10, ts FROM ({DISTINCT_NUMBERS_SQL})
UNION ALL SELECT 'flat_map_values', log_offset, 1, key, value + 20, ts FROM ({DISTINCT_NUMBERS_SQL})
"""

MAP_FAN_OUT_SQL = f"""
SELECT 'map' AS output, log_offset, key + 1 AS key, value + 2 AS value, ts FROM ({DISTINCT_NUMBERS_SQL})
UNION ALL SELECT 'map_values', log_offset, key, value + 10, ts FROM ({DISTINCT_NUMBERS_SQL})
"""

SELECT_KEY_TO_TEXT_SQL = f"SELECT log_offset, CAST(key AS VARCHAR) AS key, value, ts FROM ({DISTINCT_NUMBERS_SQL})"

TRANSCODE_NUMBER_RECORDS_SQL = f"""
SELECT log_offset,
       unhex(right(lpad(printf('%X', CAST(key AS BIGINT) & 4294967295), 8, '0'), 8)) AS key_bytes,
       unhex(right(lpad(printf('%X', CAST(value AS BIGINT) & 4294967295), 8, '0'), 8)) AS value_bytes,
       key AS key_back, value AS value_back
FROM ({DISTINCT_NUMBERS_SQL})
"""

FOR_EACH_LINES_SQL = f"""
SELECT log_offset, 'Saw input value line ''' || coalesce(CAST(value AS VARCHAR), 'null') || '''' AS line
FROM ({DISTINCT_NUMBERS_SQL})
"""

PEEK_AUDIT_SQL = f"""
SELECT log_offset, key, value, ts,
       'Saw input value line ''' || coalesce(CAST(value AS VARCHAR), 'null') || '''' AS line
FROM ({DISTINCT_NUMBERS_SQL})
"""
