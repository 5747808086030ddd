"""Streaming jobs over the topic folders. See :mod:`keyedflow.streaming`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keyedflow.functions import CONTRIBUTOR_FIELDS, RATING_FIELDS, decode_json_record
from keyedflow.operators import DAY_MS, DEFAULT_SPAN, collect_newest_first, latest_by_key, window_counts
from keyedflow.operators.running import stream_time
from keyedflow.plans.contributors import RECENT_MS
from keyedflow.plans.joins import JOIN_WINDOW_MS, labelled, lenient_sum
from keyedflow.plans.ratings import DEFAULT_BUCKETS, _rating_struct
from keyedflow.plans.words import DEFAULT_GRACE_MS, GRACE_WINDOW_MS, token_occurrences
from keyedflow.session import rocksdb_state
from keyedflow.sources import append_batch, read_named_stream
from keyedflow.sources.keyed_table import KeyedTable
from keyedflow.streaming import keyed_state
from keyedflow.streaming.joined import join_streams
from keyedflow.streaming.per_key import Rule, notify_at_most_every, process_by_key
from keyedflow.streaming.runner import locations, previous_batch, read_batches, run_until_processed, run_until_quiet
from keyedflow.streaming.running_totals import append_running_totals
from keyedflow.streaming.timers import reemit_recent

# Shortest time between two notices to the same recipient.
NOTICE_PAUSE_MS = 3_600_000


def _stateful_sink(df: DataFrame, out: str, checkpoint: str) -> DataFrame:
    run_until_processed(df.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return df.sparkSession.read.parquet(out)


# Word counts ---------------------------------------------------------------------------


def word_count_stream(spark: SparkSession, root: str, *, out: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word totals kept by a streaming aggregation; each micro-batch commits its changed counts
    to a keyed table, which readers can follow while the job runs."""
    out, checkpoint = locations(spark, "word_count_stream", out, checkpoint)
    lines = read_named_stream(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger)
    counts = token_occurrences(lines, keep=("log_offset",)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    table = KeyedTable(spark, out, ["word"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch=batch_id)

    run_until_processed(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return table.read()


def word_count_updates_stream(spark: SparkSession, root: str, *, out: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                              span: int = DEFAULT_SPAN) -> DataFrame:
    """A word's running count after every occurrence, with the per-word counts kept in a table
    across micro-batches and restarts."""
    out, checkpoint = locations(spark, "word_count_updates_stream", out, checkpoint)
    lines = read_named_stream(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger)
    occurrences = token_occurrences(lines, keep=("log_offset",)).withColumn("one", F.lit(1).cast("long"))
    totals = KeyedTable(spark, f"{out}/totals", ["word"])

    def step(batch: DataFrame, batch_id: int) -> None:
        append_running_totals(batch, batch_id, totals, f"{out}/updates", order=["log_offset", "position"],
                              amount="one", total="count", span=span)

    run_until_processed(occurrences.writeStream.foreachBatch(step), checkpoint)
    return read_batches(spark, f"{out}/updates", totals.last_batch()).select("word", "log_offset", "position", "count")


def word_count_5s_stream_grace(spark: SparkSession, root: str, *, out: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                               window_ms: int = GRACE_WINDOW_MS, grace_ms: int = DEFAULT_GRACE_MS,
                               span: int = DEFAULT_SPAN) -> DataFrame:
    """5-second word counts that drop records whose window closed before they arrived.

    Stream time is tracked per record (the highest ts so far, carried across micro-batches in a
    one-row table per batch). Each batch emits the updated counts of the windows that it changed
    (``out/updates``) and commits them to the table of all windows.
    """
    out, checkpoint = locations(spark, "word_count_5s_stream_grace", out, checkpoint)
    lines = read_named_stream(spark, root, "text_lines", max_files_per_trigger=max_files_per_trigger)
    keys, clock_path = ["word", "window_start", "window_end"], f"{out}/clock"
    table = KeyedTable(spark, f"{out}/counts", keys)

    def step(batch: DataFrame, batch_id: int) -> None:
        if table.last_batch() >= batch_id:
            return
        s = batch.sparkSession
        before = previous_batch(s, clock_path, batch_id, "stream_time timestamp").first()
        carried = before[0] if before else None
        timed = stream_time(batch.select("log_offset", "ts", "value"), inclusive=True, span=span)
        if carried is not None:
            timed = timed.withColumn("stream_time", F.greatest("stream_time", F.lit(carried).cast("timestamp")))
        end_ms = (F.floor(F.unix_millis("ts") / F.lit(window_ms)) + 1) * F.lit(window_ms)
        kept = timed.where(end_ms > F.unix_millis("stream_time") - F.lit(grace_ms))
        more = window_counts(token_occurrences(kept, keep=("ts",)), ["word"], window_ms)
        known = table.read_or("word string, window_start timestamp, window_end timestamp, count long")
        updated = more.join(known.withColumnRenamed("count", "__known"), keys, "left").select(
            *keys, (F.col("count") + F.coalesce("__known", F.lit(0))).alias("count"))
        append_batch(updated, f"{out}/updates", batch_id)
        clock = batch.agg(F.max("ts").alias("m")).select(
            F.greatest(F.col("m"), F.lit(carried).cast("timestamp")).alias("stream_time")
        )
        append_batch(clock, clock_path, batch_id)
        table.upsert(s.read.schema(updated.schema).parquet(f"{out}/updates/batch_id={batch_id}"), batch=batch_id)

    run_until_processed(lines.writeStream.foreachBatch(step), checkpoint)
    return table.read()


# Numbers -------------------------------------------------------------------------------


def sum_per_key_updates_stream(spark: SparkSession, root: str, *, out: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                               span: int = DEFAULT_SPAN) -> DataFrame:
    """Running 64-bit sum per key after every record. Each key's total and last summed offset are
    kept in a table; copies of summed records are skipped, however late any record is."""
    out, checkpoint = locations(spark, "sum_per_key_updates_stream", out, checkpoint)
    recs = read_named_stream(spark, root, "number_records", max_files_per_trigger=max_files_per_trigger)
    kept = recs.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "key", "log_offset", F.col("value").cast("long").alias("value"))
    totals = KeyedTable(spark, f"{out}/totals", ["key"])

    def step(batch: DataFrame, batch_id: int) -> None:
        append_running_totals(batch, batch_id, totals, f"{out}/updates", order=["log_offset"], amount="value",
                              total="total", span=span)

    run_until_processed(kept.writeStream.foreachBatch(step), checkpoint)
    return read_batches(spark, f"{out}/updates", totals.last_batch()).select("key", "log_offset", "total")


# Contributors --------------------------------------------------------------------------


def contributor_ranking_stream(spark: SparkSession, root: str, *, out: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The contributor ranking with the stored contributor per email in the state store."""
    out, checkpoint = locations(spark, "contributor_ranking_stream", out, checkpoint)
    recs = read_named_stream(spark, root, "contributor_messages", max_files_per_trigger=max_files_per_trigger)
    decoded = decode_json_record(recs, CONTRIBUTOR_FIELDS, record_status="contributor")
    kept = decoded.where((F.col("status") == "contributor") & F.col("email").isNotNull()).select(
        "log_offset", "key", "ts", "email", "ranking", "last_updated_time"
    )
    ranked = kept.groupBy("email").applyInPandasWithState(
        keyed_state.contributor_step,
        "log_offset bigint, key string, email string, ranking float, last_updated_time bigint",
        "ranking float, last_updated_time bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return _stateful_sink(ranked, out, checkpoint)


def recent_contributors_timer_stream(spark: SparkSession, root: str, *, tick_ms: int = 1000, recent_ms: int = RECENT_MS,
                                     out: str | None = None, checkpoint: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Every second of wall-clock time, emit again the contributors that arrived in the last 11 seconds.

    The timers fire without new input. This run ends when the available input is processed and no
    contributor is recent any more.
    """
    out, checkpoint = locations(spark, "recent_contributors_timer_stream", out, checkpoint)
    recs = read_named_stream(spark, root, "contributor_messages", max_files_per_trigger=max_files_per_trigger)
    decoded = decode_json_record(recs, CONTRIBUTOR_FIELDS, record_status="contributor")
    kept = decoded.where((F.col("status") == "contributor") & F.col("email").isNotNull()).select(
        "email", "ranking", "last_updated_time", "log_offset")
    writer = reemit_recent(kept, tick_ms=tick_ms, recent_ms=recent_ms).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_batch(batch, out, batch_id)).option("checkpointLocation", checkpoint).trigger(
        processingTime=f"{tick_ms} milliseconds")
    with rocksdb_state(spark):
        query = writer.start()
    run_until_quiet(query, recent_ms)
    return read_batches(spark, out).drop("batch_id")


# Profiles ------------------------------------------------------------------------------


def latest_profiles_stream(spark: SparkSession, root: str, *, out: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current region per user: each micro-batch commits its users' last records to a keyed table,
    in which a tombstone deletes the user."""
    out, checkpoint = locations(spark, "latest_profiles_stream", out, checkpoint)
    recs = read_named_stream(spark, root, "profile_updates", max_files_per_trigger=max_files_per_trigger)
    log = recs.where(F.col("key").isNotNull()).select(
        F.col("key").alias("user"), F.col("value").alias("region"), "log_offset", "ts"
    )
    table = KeyedTable(spark, out, ["user"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(batch, ["user"], "log_offset", ["region", "log_offset", "ts"])
        table.upsert(latest, deleted=F.col("region").isNull(), batch=batch_id)

    run_until_processed(log.writeStream.foreachBatch(upsert), checkpoint)
    return table.read()


def region_totals_stream(spark: SparkSession, root: str, *, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Region totals with retractions: the state store keeps each user's region, every
    change appends its signed deltas (retraction first), and the totals sum them."""
    out, checkpoint = locations(spark, "region_totals_stream", out, checkpoint)
    recs = read_named_stream(spark, root, "profile_updates", max_files_per_trigger=max_files_per_trigger)
    log = recs.where(F.col("key").isNotNull()).select(
        F.col("key").alias("user"), F.col("value").alias("region"), "log_offset"
    )
    deltas = log.groupBy("user").applyInPandasWithState(
        keyed_state.region_moves,
        "log_offset bigint, step int, user string, region string, delta int",
        "region string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    written = _stateful_sink(deltas, out, checkpoint)
    return written.groupBy("region").agg(F.sum("delta").cast("int").alias("total"))


# Ratings -------------------------------------------------------------------------------


def ratings_store_stream(spark: SparkSession, root: str, *, out: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The recipient ratings table kept current from the stream, one row per rating in buckets of the
    recipient, so that a lookup reads one bucket. Readers see whole micro-batches only. Returns each
    key's ratings newest first."""
    out, checkpoint = locations(spark, "ratings_store_stream", out, checkpoint)
    ratings = _rating_stream(spark, root, max_files_per_trigger).select("key", "log_offset", _rating_struct().alias("rating"))
    table = KeyedTable(spark, out, ["key", "log_offset"], buckets=buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.dropDuplicates(["log_offset"]), batch=batch_id)

    run_until_processed(ratings.writeStream.foreachBatch(upsert), checkpoint)
    return collect_newest_first(table.read(), ["key"], "log_offset", F.col("rating"), "ratings")


def _rating_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    recs = read_named_stream(spark, root, "rating_messages", max_files_per_trigger=max_files_per_trigger)
    decoded = decode_json_record(recs, RATING_FIELDS, record_status="rating")
    return decoded.where((F.col("status") == "rating") & F.col("key").isNotNull())


def rating_notifications(spark: SparkSession, root: str, *, pause_ms: int = NOTICE_PAUSE_MS, rule: Rule | None = None,
                         out: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Tell recipients of new ratings, with a pause of at least ``pause_ms`` between two notices.

    One row per notice: the rating that gave it and how many came since the last one. ``rule``
    puts other per-key logic in place of this one; it sees ``key``, ``log_offset`` and ``us``.
    """
    out, checkpoint = locations(spark, "rating_notifications", out, checkpoint)
    ratings = _rating_stream(spark, root, max_files_per_trigger).select("key", "log_offset", F.unix_micros("ts").alias("us"))
    notices = process_by_key(
        ratings, "key", rule or notify_at_most_every(pause_ms * 1000), order="log_offset",
        state="reported long, waiting long", output="key string, log_offset long, us long, new_ratings long")
    return _stateful_sink(
        notices.select("key", "log_offset", F.timestamp_micros("us").alias("ts"), "new_ratings"), out, checkpoint)


# Joins ---------------------------------------------------------------------------------

# A record that may be padded waits this long for partners, by event time.
KEEP_MS = 2 * DAY_MS


def _stream_join(spark: SparkSession, root: str, name: str, *, how: str, keep_ms: int, late_ms: int | None = None,
                 out: str | None, checkpoint: str | None, max_files_per_trigger: int | None) -> DataFrame:
    out, checkpoint = locations(spark, name, out, checkpoint)
    left, right = (read_named_stream(spark, root, topic, max_files_per_trigger=max_files_per_trigger).select(
        "key", "log_offset", "ts", "value") for topic in ("left_records", "right_records"))
    return join_streams(left, right, JOIN_WINDOW_MS, how=how, keep_ms=keep_ms, late_ms=late_ms, out=out, checkpoint=checkpoint)


def join_inner_stream(spark: SparkSession, root: str, *, out: str | None = None, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming 2-second inner join with the lenient sum, dropping records more than a
    day behind their topic's stream time."""
    j = _stream_join(spark, root, "join_inner_stream", how="inner", keep_ms=DAY_MS, late_ms=DAY_MS, out=out,
                     checkpoint=checkpoint, max_files_per_trigger=max_files_per_trigger)
    return lenient_sum(j)


def join_left_eager_stream(spark: SparkSession, root: str, *, out: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming left join that pads a left record in its own micro-batch when no
    partner preceded it."""
    j = _stream_join(spark, root, "join_left_eager_stream", how="left", keep_ms=KEEP_MS, out=out,
                     checkpoint=checkpoint, max_files_per_trigger=max_files_per_trigger)
    return labelled(j)


def join_outer_eager_stream(spark: SparkSession, root: str, *, out: str | None = None, checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming full outer join that pads either side in its own micro-batch when no
    partner preceded it."""
    j = _stream_join(spark, root, "join_outer_eager_stream", how="outer", keep_ms=KEEP_MS, out=out,
                     checkpoint=checkpoint, max_files_per_trigger=max_files_per_trigger)
    return labelled(j)
