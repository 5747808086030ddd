"""Jobs over the text topic that move records without aggregating them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import DEFAULT_SPAN, DAY_MS, branch, late_records
from keyedflow.session import scratch_path
from keyedflow.sources import append_batch, read_named, read_named_stream, through, write_outputs
from keyedflow.streaming.runner import locations, read_batches, run_until_processed

_TOPIC_COLUMNS = ["log_offset", "topic_partition", "ts", "key", "value"]


def passthrough_copy(spark: SparkSession, root: str, *, out: str | None = None, checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy the text topic exactly as read: nothing trimmed, dropped, added or re-encoded.

    The copy runs as a stream: started again with the same ``out`` and ``checkpoint``, it goes on
    after the last slice of the log that it committed. Within a slice, rows are in the order of
    topic partition and log_offset, over as many files as Spark cuts them into.
    """
    out, checkpoint = locations(spark, "passthrough_copy", out, checkpoint)
    lines = read_named_stream(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger)

    def copy(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.orderBy("topic_partition", "log_offset"), out, batch_id)

    run_until_processed(lines.writeStream.foreachBatch(copy), checkpoint)
    return read_batches(spark, out).select(*_TOPIC_COLUMNS)


def branch_odd_even(spark: SparkSession, root: str) -> DataFrame:
    """Route lines starting with the exact characters 'Odd' to 'odd', else those starting
    with 'Even' to 'even'; drop the rest and NULL values."""
    recs = read_named(spark, root, "text_lines")
    v = F.col("value")
    routed = branch(recs, [("odd", v.startswith("Odd")), ("even", v.startswith("Even"))])
    return routed.select("branch", "log_offset", "key", "value", "ts")


def branch_odd_even_job(spark: SparkSession, root: str, out: str) -> None:
    """Write each branch to its own folder from one read."""
    write_outputs(branch_odd_even(spark, root), out, by="branch")


def late_text_records(
    spark: SparkSession, root: str, lateness_ms: int = DAY_MS, *, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Records more than ``lateness_ms`` behind the topic's stream time before them."""
    recs = read_named(spark, root, "text_lines").select("log_offset", "ts")
    return late_records(recs, lateness_ms, span=span).select("log_offset", "ts", "stream_time", "lag_ms")


def suffix_through(df: DataFrame) -> DataFrame:
    """Append ' Through' to the value text; a NULL value prints as 'null'."""
    return df.withColumn("value", F.format_string("%s Through", F.col("value")))


def through_partitioned(spark: SparkSession, root: str, *, partition_of: Callable[[Column, Column], Column] | None = None,
                        between: str | None = None, out: str | None = None) -> DataFrame:
    """Suffix each value, pass the records through an intermediate topic, and write what comes out of it.

    ``partition_of(key, value)`` picks the partition of the intermediate topic ``between``; it is
    always 1 by default. Returns the final topic ``out``. Either lies in a fresh scratch folder if
    it is not given.
    """
    recs = suffix_through(read_named(spark, root, "left_records").select("log_offset", "key", "value", "ts"))
    partition = partition_of(F.col("key"), F.col("value")) if partition_of else F.lit(1)
    back = through(recs, between or scratch_path(spark, "between"), partition=partition)
    return through(back.select("log_offset", "key", "value", "out_partition", "ts"), out or scratch_path(spark, "through"))


# Reference SQL (DuckDB dialect) over views named like the tables --------------------

PASSTHROUGH_COPY_SQL = "SELECT log_offset, topic_partition, ts, key, value FROM text_lines"

BRANCH_ODD_EVEN_SQL = """
SELECT CASE WHEN starts_with(value, 'Odd') THEN 'odd' ELSE 'even' END AS branch, log_offset, key, value, ts
FROM text_lines WHERE starts_with(value, 'Odd') OR starts_with(value, 'Even')
"""

LATE_TEXT_RECORDS_SQL = """
SELECT log_offset, ts, stream_time, epoch_ms(stream_time) - epoch_ms(ts) AS lag_ms
FROM (SELECT log_offset, ts,
             max(ts) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
      FROM text_lines)
WHERE epoch_ms(stream_time) - epoch_ms(ts) > 86400000
"""

THROUGH_PARTITIONED_SQL = """
SELECT log_offset, key, coalesce(value, 'null') || ' Through' AS value, 1 AS out_partition, ts FROM left_records
"""
