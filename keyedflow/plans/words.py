"""Word counts over the text topic and the shared documents table.

Tokens follow :func:`keyedflow.functions.tokens`. Totals use partial aggregation, so
a very common word is pre-counted in every task. Per-occurrence running counts use
the span-split scan, so the common word is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import tokens
from keyedflow.operators import DEFAULT_SPAN, compact_changelog, count_by, keyed_scan, window_counts
from keyedflow.operators.running import stream_time
from keyedflow.session import scratch_path
from keyedflow.sources import read_named, write_records
from keyedflow.sources.keyed_table import KeyedTable

GRACE_WINDOW_MS = 5_000
# Default grace of a windowed count: one day minus the window size.
DEFAULT_GRACE_MS = 24 * 3600 * 1000 - GRACE_WINDOW_MS


def token_occurrences(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("log_offset", "ts")) -> DataFrame:
    """One row per token occurrence: the kept columns, ``position`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(F.col(text))).alias("position", "word")).withColumn(
        "position", F.col("position").cast("int")
    )


def word_totals(occurrences: DataFrame) -> DataFrame:
    """word, count over all occurrences."""
    return count_by(occurrences, ["word"], "count")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count every word across all text lines (producer retries count too)."""
    return word_totals(token_occurrences(read_named(spark, root, "text_lines").select("log_offset", "ts", "value")))


def word_count_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Word count, writing each word's latest count to ``out``."""
    counts = word_count(spark, root)
    write_records(counts, out)
    return spark.read.parquet(out)


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The topic tokenizer over every document's text."""
    docs = read_named(spark, root, "documents").select("doc_id", "text")
    words = docs.select(F.explode(tokens(F.col("text"))).alias("word"))
    return count_by(words, ["word"], "count")


def word_count_updates(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """A word's running count after each occurrence, ordered by log_offset then position."""
    occ = token_occurrences(read_named(spark, root, "text_lines"))
    scanned = keyed_scan(occ, ["word"], ["log_offset", "position"], count="count", span=span)
    return scanned.select("word", "log_offset", "position", "count")


def group_by_word_count_text(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Re-key tokens by word and emit each word's running count as decimal text."""
    upd = word_count_updates(spark, root, span=span)
    return upd.select("word", "log_offset", "position", F.col("count").cast("string").alias("count_text"))


def _windowed(spark: SparkSession, root: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    occ = token_occurrences(read_named(spark, root, "text_lines"), keep=("ts",))
    return window_counts(occ, ["word"], size_ms, slide_ms)


def word_count_tumbling_5s(spark: SparkSession, root: str) -> DataFrame:
    """Words per 5-second tumbling window of record time; late records count in their window."""
    return _windowed(spark, root, 5_000)


def word_count_tumbling_65s(spark: SparkSession, root: str) -> DataFrame:
    """Words per 65-second tumbling window (a one-minute window widened by five
    seconds, with no advance set, is a tumbling window)."""
    return _windowed(spark, root, 65_000)


def word_count_hopping_60s(spark: SparkSession, root: str) -> DataFrame:
    """Words per 60-second window starting every 5 seconds (12 windows per record)."""
    return _windowed(spark, root, 60_000, 5_000)


def word_counts_within_grace(
    lines: DataFrame,
    *,
    window_ms: int = GRACE_WINDOW_MS,
    grace_ms: int = DEFAULT_GRACE_MS,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Windowed word counts that drop records whose window closed before they arrived.

    Stream time at a record is the highest ts of it and every earlier record; the
    record is dropped when its window end is at or before stream time minus grace.
    """
    timed = stream_time(lines.select("log_offset", "ts", "value"), inclusive=True, span=span)
    end_ms = (F.floor(F.unix_millis("ts") / F.lit(window_ms)) + 1) * F.lit(window_ms)
    kept = timed.where(end_ms > F.unix_millis("stream_time") - F.lit(grace_ms))
    return window_counts(token_occurrences(kept, keep=("ts",)), ["word"], window_ms)


def word_count_5s_grace(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Batch form of the 5-second windowed count with one day of grace."""
    return word_counts_within_grace(read_named(spark, root, "text_lines"), span=span)


def word_count_materialized(spark: SparkSession, root: str, *, table: str | None = None, changelog: str | None = None) -> DataFrame:
    """The word-to-count table (word, count), kept readable by word with its changelog.

    The changelog is compacted to each word's latest count, with the log_offset and ts of its last
    occurrence, and keeps 48 hours. Either lies in a fresh scratch folder if it is not given.
    """
    lines = read_named(spark, root, "text_lines")
    last = F.max_by(F.struct("log_offset", "ts"), F.struct("log_offset", "position"))
    latest = token_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"), last.alias("last"))
    kept = KeyedTable(spark, table or scratch_path(spark, "words"), ["word"]).replace(latest.select("word", "count", "last.*")).read()
    compact = compact_changelog(kept, ["word"], ["count", "log_offset", "ts"], as_of=lines.select(F.max("ts")).scalar())
    write_records(compact, changelog or scratch_path(spark, "word_changelog"))
    return kept.select("word", "count")


# Reference SQL (DuckDB dialect) over views named like the tables --------------------

# Full Unicode lower-casing turns U+0130 into "i" plus U+0307; DuckDB's lower() maps it to
# a bare "i", so the SQL below spells that one special case out before lower-casing.

# Token occurrences of text_lines: lower-case, strip one trailing separator run, split.
TEXT_TOKENS_SQL = r"""
SELECT log_offset, ts, t.pos - 1 AS position, t.word
FROM (
  SELECT log_offset, ts,
         regexp_split_to_array(regexp_replace(lower(replace(value, chr(304), 'i' || chr(775))), '\W+$', ''), '\W+') AS words
  FROM text_lines
  WHERE value = '' OR regexp_matches(lower(replace(value, chr(304), 'i' || chr(775))), '\w')
) s, LATERAL (SELECT unnest(s.words) AS word, generate_subscripts(s.words, 1) AS pos) t
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({TEXT_TOKENS_SQL}) GROUP BY word"

DOCUMENT_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(regexp_replace(lower(replace(text, chr(304), 'i' || chr(775))), '\W+$', ''), '\W+')) AS word
      FROM documents WHERE text = '' OR regexp_matches(lower(replace(text, chr(304), 'i' || chr(775))), '\w'))
GROUP BY word
"""

WORD_COUNT_UPDATES_SQL = f"""
SELECT word, log_offset, CAST(position AS INTEGER) AS position,
       row_number() OVER (PARTITION BY word ORDER BY log_offset, position) AS count
FROM ({TEXT_TOKENS_SQL})
"""

GROUP_BY_WORD_COUNT_TEXT_SQL = f"""
SELECT word, log_offset, CAST(position AS INTEGER) AS position,
       CAST(row_number() OVER (PARTITION BY word ORDER BY log_offset, position) AS VARCHAR) AS count_text
FROM ({TEXT_TOKENS_SQL})
"""


def _window_sql(size_ms: int, slide_ms: int) -> str:
    n = size_ms // slide_ms
    return f"""
SELECT word, make_timestamp(CAST(start_ms AS BIGINT) * 1000) AS window_start,
       make_timestamp((CAST(start_ms AS BIGINT) + {size_ms}) * 1000) AS window_end, count(*) AS count
FROM (SELECT word, (floor(epoch_ms(ts) / {slide_ms}) - k) * {slide_ms} AS start_ms
      FROM ({TEXT_TOKENS_SQL}), range(0, {n}) r(k))
GROUP BY ALL
"""


WORD_COUNT_TUMBLING_5S_SQL = _window_sql(5_000, 5_000)
WORD_COUNT_TUMBLING_65S_SQL = _window_sql(65_000, 65_000)
WORD_COUNT_HOPPING_60S_SQL = _window_sql(60_000, 5_000)

WORD_COUNT_5S_GRACE_SQL = f"""
WITH timed AS (
  SELECT log_offset, ts, value,
         max(ts) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM text_lines),
kept AS (
  SELECT log_offset, ts, value FROM timed
  WHERE (floor(epoch_ms(ts) / 5000) + 1) * 5000 > epoch_ms(st) - {DEFAULT_GRACE_MS})
SELECT word, make_timestamp(CAST(start_ms AS BIGINT) * 1000) AS window_start,
       make_timestamp((CAST(start_ms AS BIGINT) + 5000) * 1000) AS window_end, count(*) AS count
FROM (SELECT t.word, floor(epoch_ms(k.ts) / 5000) * 5000 AS start_ms
      FROM kept k, LATERAL (SELECT unnest(regexp_split_to_array(
          regexp_replace(lower(replace(k.value, chr(304), 'i' || chr(775))), '\\W+$', ''), '\\W+')) AS word) t
      WHERE k.value = '' OR regexp_matches(lower(replace(k.value, chr(304), 'i' || chr(775))), '\\w'))
GROUP BY ALL
"""
