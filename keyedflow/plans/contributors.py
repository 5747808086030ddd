"""Jobs over the contributor topic: decoding, the per-email ranking state, its
snapshots and changelog, and per-key report lines.

State is keyed by the email inside the value, not by the record key; records whose
key differs from that email are reported separately because they put state under a
key other than their partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import CONTRIBUTOR_FIELDS, decode_json_record, epoch_millis
from keyedflow.operators import CHANGELOG_RETENTION_MS, DEFAULT_SPAN, keyed_scan, rank_by_state, sessions
from keyedflow.sources import read_named, write_records, write_text_lines

# Window of "recently updated" contributors, in milliseconds.
RECENT_MS = 11_000

# Silence that ends a session of activity.
SESSION_GAP_MS = 30 * 60 * 1000

_DECODED = ["log_offset", "key", "ts", "status", "email", "ranking", "last_updated_time", "raw"]


def decoded_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Every record with status 'contributor', 'tombstone' or 'rejected'."""
    recs = read_named(spark, root, "contributor_messages")
    return decode_json_record(recs, CONTRIBUTOR_FIELDS, record_status="contributor")


def decode_contributor_messages(spark: SparkSession, root: str) -> DataFrame:
    return decoded_contributors(spark, root).select(*_DECODED)


def decode_contributor_messages_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write decoded contributors and quarantine rejected records."""
    decoded = decode_contributor_messages(spark, root).checkpoint()
    write_records(decoded.where(F.col("status") == "contributor").drop("raw"), f"{out}/contributors")
    write_records(decoded.where(F.col("status") == "rejected").select("log_offset", "key", "ts", "raw"), f"{out}/quarantine")
    return decoded


def _stateful_input(spark: SparkSession, root: str) -> DataFrame:
    d = decoded_contributors(spark, root)
    return d.where((F.col("status") == "contributor") & F.col("email").isNotNull()).select(
        "log_offset", "key", "ts", "email", "ranking", "last_updated_time"
    )


def contributor_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records whose key is NULL or differs from the value's email, or whose
    email is NULL."""
    d = decoded_contributors(spark, root).where(F.col("status") == "contributor")
    differs = F.col("key").isNull() | F.col("email").isNull() | (F.col("key") != F.col("email"))
    return d.where(differs).select("log_offset", "key", "email")


def contributor_ranking(spark: SparkSession, root: str, *, clock: Column | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """The ranking step's output, one row per processed record."""
    ranked = rank_by_state(_stateful_input(spark, root), clock=clock, span=span)
    return ranked.select("log_offset", "key", "email", "ranking", "last_updated_time")


def contributor_ranking_job(spark: SparkSession, root: str, out: str, *, span: int = DEFAULT_SPAN) -> None:
    """Write the ranking output as JSON values keyed by the record key."""
    ranked = contributor_ranking(spark, root, span=span)
    value = F.to_json(F.struct(
        F.col("email"), F.col("ranking"), F.col("last_updated_time").alias("lastUpdatedTime")
    ))
    write_records(ranked.select("log_offset", "key", value.alias("value")), out, fmt="json")


def contributor_states(spark: SparkSession, root: str) -> DataFrame:
    """The state after all records, per email, with the offset and time of the last
    record: email, ranking, last_updated_time, log_offset, ts.

    The n-th record of an email stores ranking r + n - 1 (r from the first record)
    and, for n > 1, its own time; so a single aggregation per email gives the final
    state without replaying every record.
    """
    c = _stateful_input(spark, root)
    per = c.groupBy("email").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("ranking", "last_updated_time"), "log_offset").alias("first"),
        F.max_by(F.struct("log_offset", "ts"), "log_offset").alias("last"),
    )
    single = F.col("n") == 1
    ranking = F.when(single, F.col("first.ranking")).otherwise(
        (F.col("first.ranking").cast("double") + (F.col("n") - 1)).cast("float")
    )
    updated = F.when(single, F.col("first.last_updated_time")).otherwise(epoch_millis(F.col("last.ts")))
    return per.select(
        "email", ranking.alias("ranking"), updated.alias("last_updated_time"),
        F.col("last.log_offset").alias("log_offset"), F.col("last.ts").alias("ts"),
    )


def contributor_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One entry per email holding state after the whole input."""
    return contributor_states(spark, root).select("email", "ranking", "last_updated_time")


def _default_as_of(spark: SparkSession, root: str) -> Column:
    return F.unix_millis(read_named(spark, root, "contributor_messages").select(F.max("ts")).scalar())


def recent_contributors(
    spark: SparkSession, root: str, as_of_ms: int | None = None, within_ms: int = RECENT_MS
) -> DataFrame:
    """Emails whose stored state was updated no more than ``within_ms`` before
    ``as_of_ms`` (later updates qualify; a NULL time never does)."""
    as_of = F.lit(as_of_ms) if as_of_ms is not None else _default_as_of(spark, root)
    s = contributor_state_snapshot(spark, root)
    return s.where((as_of - F.col("last_updated_time")) <= F.lit(within_ms))


def contributor_sessions(spark: SparkSession, root: str, *, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each contributor's sessions of activity, which end when no record follows within ``gap_ms``.

    Records count at their own time however late they arrive, so a late one can link two sessions.
    """
    return sessions(_stateful_input(spark, root), ["email"], gap_ms)


def contributor_changelog_compaction(
    spark: SparkSession, root: str, as_of_ms: int | None = None, retention_ms: int = CHANGELOG_RETENTION_MS
) -> DataFrame:
    """The state's changelog compacted to the last entry per email, kept if its ts is
    within ``retention_ms`` of ``as_of_ms``."""
    as_of = F.lit(as_of_ms) if as_of_ms is not None else _default_as_of(spark, root)
    s = contributor_states(spark, root)
    return s.where(F.unix_millis("ts") >= as_of - F.lit(retention_ms)).select(
        "email", "ranking", "last_updated_time", "log_offset", "ts"
    )


def contributor_changelog_compaction_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    write_records(contributor_changelog_compaction(spark, root), out)
    return spark.read.parquet(out)


def contributor_seen_report(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """After each decoded record with a key: 'key <k> has been seen <n> times'."""
    d = decoded_contributors(spark, root).where(
        (F.col("status") == "contributor") & F.col("key").isNotNull()
    ).select("log_offset", "key")
    seen = keyed_scan(d, ["key"], ["log_offset"], count="n", span=span)
    line = F.format_string("key %s has been seen %d times", F.col("key"), F.col("n"))
    return seen.select("key", "log_offset", line.alias("line"))


def contributor_seen_report_job(spark: SparkSession, root: str, out: str) -> None:
    """Write the report lines as text, each ending in CR LF."""
    write_text_lines(contributor_seen_report(spark, root), out)


def rekey_transform(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """A stateful step that changes the record key: each ranked contributor is re-keyed
    by the email its state lives under. Output: log_offset, key (the email), old_key,
    ranking, last_updated_time."""
    ranked = contributor_ranking(spark, root, span=span)
    return ranked.select(
        "log_offset", F.col("email").alias("key"), F.col("key").alias("old_key"), "ranking", "last_updated_time"
    )


def recent_contributors_timer(
    spark: SparkSession, root: str, *, every_ms: int = 1_000, within_ms: int = RECENT_MS, span: int = DEFAULT_SPAN
) -> DataFrame:
    """Replay of a timer that fires every ``every_ms`` of event time and re-emits each
    contributor whose stored state was updated within ``within_ms`` before the tick.

    A state written by record i is current from its arrival until the email's next
    record; it is emitted at every tick in that span for which it is still recent.
    Each state yields at most ``within_ms / every_ms + 1`` ticks, so the output grows
    with the input, not with the length of the stream. Output: tick, email, ranking,
    last_updated_time.
    """
    ranked = rank_by_state(_stateful_input(spark, root), span=span)
    # Scanning in reverse arrival order turns "previous" into the email's next record.
    rev = ranked.withColumn("rev_offset", -F.col("log_offset"))
    nxt = keyed_scan(rev, ["email"], ["rev_offset"], previous=["ts"], span=span)
    # Neither an update time ahead of the clock nor one before it stretches the ticks.
    stream_end = read_named(spark, root, "contributor_messages").select(F.max(F.unix_millis("ts"))).scalar()
    since = F.greatest(F.unix_millis("ts"), F.col("last_updated_time"))
    start = F.ceil(since / F.lit(every_ms)) * F.lit(every_ms)
    recent_until = F.least(F.col("last_updated_time") + F.lit(within_ms), stream_end)
    superseded = F.when(F.col("has_prev"), F.unix_millis("prev_ts") - 1)
    end = F.least(recent_until, F.coalesce(superseded, recent_until))
    last_tick = F.floor(end / F.lit(every_ms)) * F.lit(every_ms)
    ticks = F.when(last_tick >= start, F.sequence(start.cast("long"), last_tick.cast("long"), F.lit(every_ms).cast("long")))
    fired = nxt.select("email", "ranking", "last_updated_time", F.explode(ticks).alias("tick_ms"))
    return fired.select(F.timestamp_millis("tick_ms").alias("tick"), "email", "ranking", "last_updated_time")


# Reference SQL (DuckDB dialect) over views named like the tables --------------------

DECODED_CONTRIBUTORS_SQL = """
WITH t AS (SELECT *, decode(value) AS txt FROM contributor_messages),
c AS (
  SELECT *,
    CASE WHEN value IS NULL OR trim(txt) = 'null' THEN 'tombstone'
         WHEN json_valid(txt) THEN (
           CASE WHEN json_type(txt) = 'OBJECT'
                 AND len(list_filter(json_keys(txt), lambda k: k NOT IN ('email', 'ranking', 'lastUpdatedTime'))) = 0
                 AND coalesce(json_type(txt, '$.email'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(txt, '$.ranking'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                 AND coalesce(json_type(txt, '$.lastUpdatedTime'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                THEN 'contributor' ELSE 'rejected' END)
         ELSE 'rejected' END AS status
  FROM t)
SELECT log_offset, key, ts, status,
       CASE WHEN status = 'contributor' THEN json_extract_string(txt, '$.email') END AS email,
       CASE WHEN status = 'contributor' THEN CAST(CAST(json_extract_string(txt, '$.ranking') AS DOUBLE) AS FLOAT) END AS ranking,
       CASE WHEN status = 'contributor' THEN CAST(json_extract_string(txt, '$.lastUpdatedTime') AS BIGINT) END AS last_updated_time,
       CASE WHEN status = 'rejected' THEN value END AS raw
FROM c
"""

DECODE_CONTRIBUTOR_MESSAGES_SQL = DECODED_CONTRIBUTORS_SQL

CONTRIBUTOR_KEY_MISMATCH_SQL = f"""
SELECT log_offset, key, email FROM ({DECODED_CONTRIBUTORS_SQL})
WHERE status = 'contributor' AND (key IS NULL OR email IS NULL OR key <> email)
"""

_RANKED_SQL = f"""
WITH c AS (SELECT * FROM ({DECODED_CONTRIBUTORS_SQL}) WHERE status = 'contributor' AND email IS NOT NULL),
r AS (SELECT *, row_number() OVER w AS n, first_value(ranking) OVER w AS r0
      FROM c WINDOW w AS (PARTITION BY email ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT log_offset, key, email,
       CASE WHEN n = 1 THEN ranking ELSE CAST(CAST(r0 AS DOUBLE) + (n - 1) AS FLOAT) END AS ranking,
       CASE WHEN n = 1 THEN last_updated_time ELSE epoch_ms(ts) END AS last_updated_time,
       ts
FROM r
"""

CONTRIBUTOR_RANKING_SQL = f"SELECT log_offset, key, email, ranking, last_updated_time FROM ({_RANKED_SQL})"

_LAST_STATE_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY log_offset DESC) AS rn
               FROM ({_RANKED_SQL})) WHERE rn = 1
"""

CONTRIBUTOR_STATE_SNAPSHOT_SQL = f"SELECT email, ranking, last_updated_time FROM ({_LAST_STATE_SQL})"

RECENT_CONTRIBUTORS_SQL = f"""
SELECT email, ranking, last_updated_time FROM ({_LAST_STATE_SQL})
WHERE (SELECT epoch_ms(max(ts)) FROM contributor_messages) - last_updated_time <= 11000
"""

CONTRIBUTOR_CHANGELOG_COMPACTION_SQL = f"""
SELECT email, ranking, last_updated_time, log_offset, ts FROM ({_LAST_STATE_SQL})
WHERE epoch_ms(ts) >= (SELECT epoch_ms(max(ts)) FROM contributor_messages) - 172800000
"""

CONTRIBUTOR_SEEN_REPORT_SQL = f"""
SELECT key, log_offset,
       'key ' || key || ' has been seen ' || CAST(row_number() OVER (PARTITION BY key ORDER BY log_offset) AS VARCHAR)
       || ' times' AS line
FROM ({DECODED_CONTRIBUTORS_SQL}) WHERE status = 'contributor' AND key IS NOT NULL
"""

CONTRIBUTOR_SESSIONS_SQL = f"""
WITH records AS (
  SELECT email, ts, ts - lag(ts) OVER (PARTITION BY email ORDER BY ts) AS silence
  FROM ({DECODED_CONTRIBUTORS_SQL}) WHERE status = 'contributor' AND email IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (silence IS NULL OR silence > INTERVAL 30 MINUTE) OVER (
    PARTITION BY email ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM records)
SELECT email, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n FROM numbered GROUP BY email, session
"""
