"""Jobs over the profile changelog (user -> region; a NULL region deletes the user).

The changelog read as a table gives each user's current region. Re-keying that table
by region needs retractions: when a user moves, the old region must shrink before the
new one grows. These are computed as signed deltas from each user's previous record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions import utf16_length
from keyedflow.operators import (
    CHANGELOG_RETENTION_MS,
    DEFAULT_SPAN,
    compact_changelog,
    keyed_scan,
    latest_by_key,
    map_table_values,
    table_regroup_deltas,
)
from keyedflow.session import scratch_path
from keyedflow.sources import read_named, through, write_records


def profile_changelog(spark: SparkSession, root: str) -> DataFrame:
    """user, region, log_offset, ts with NULL users skipped."""
    recs = read_named(spark, root, "profile_updates").where(F.col("key").isNotNull())
    return recs.select(F.col("key").alias("user"), F.col("value").alias("region"), "log_offset", "ts")


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's current region; deleted users are absent."""
    latest = latest_by_key(profile_changelog(spark, root), ["user"], "log_offset", ["region", "log_offset", "ts"])
    return latest.where(F.col("region").isNotNull())


def compact_profile_log(
    spark: SparkSession, root: str, *, as_of: int | None = None, retention_ms: int = CHANGELOG_RETENTION_MS
) -> DataFrame:
    """Latest record per user (a tombstone included) if no older than 48 hours before
    ``as_of``, in epoch milliseconds (default: the highest ts in the input)."""
    log = profile_changelog(spark, root)
    newest = read_named(spark, root, "profile_updates").select(F.max("ts"))
    return compact_changelog(
        log, ["user"], ["region", "log_offset", "ts"], as_of=newest.scalar() if as_of is None else F.timestamp_millis(F.lit(as_of)),
        retention_ms=retention_ms,
    ).select("user", "region", "log_offset", "ts")


def compact_profile_log_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the compacted log to a new location and read it back."""
    write_records(compact_profile_log(spark, root), out)
    return spark.read.parquet(out)


def _name_length(user: Column, region: Column) -> Column:
    return utf16_length(user)


def region_changes(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Signed region deltas of re-keying users by region: per record, step 0 retracts
    the user's name length from the old region, step 1 adds it to the new one.
    ``sign`` is -1 for a retraction and +1 for an addition."""
    d = table_regroup_deltas(
        profile_changelog(spark, root),
        key="user",
        value="region",
        group_of=lambda user, region: region,
        amount_of=_name_length,
        span=span,
    )
    return d.select("log_offset", "step", "user", F.col("group").alias("region"), F.col("delta").cast("int"), "sign")


def region_deltas(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """log_offset, step, user, region, delta: summing delta by region gives each
    region's current total."""
    return region_changes(spark, root, span=span).drop("sign")


def region_totals(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Total name length per current region; a region emptied of users stays with 0."""
    d = region_deltas(spark, root, span=span)
    return d.groupBy("region").agg(F.sum("delta").cast("int").alias("total"))


def region_total_updates(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Every region total each change causes, retraction (step 0) before addition (step 1).

    Regions are few and each holds a large share of all changes, so the running total
    per region uses the span-split scan rather than one window per region.
    """
    d = region_deltas(spark, root, span=span).withColumn("d", F.col("delta").cast("long"))
    scanned = keyed_scan(d, ["region"], ["log_offset", "step"], sums={"total": "d"}, span=span)
    return scanned.select("log_offset", "step", "region", F.col("total").cast("int").alias("total"))


def profile_history(spark: SparkSession, root: str, *, changelog: str | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """Every stay of a user in a region: when it began, and when another region or a delete ended it.

    Region names are first trimmed and upper-cased. That changelog, with all its deletes, is written
    to ``changelog`` (or a fresh scratch folder) and the stays are read from it. Sending the same
    region again changes nothing; the last stay of a user is open until something ends it.
    """
    mapped = map_table_values(profile_changelog(spark, root), "region", lambda region: F.upper(F.trim(region)))
    log = through(mapped, changelog or scratch_path(spark, "profile_changelog"))
    scanned = keyed_scan(log, ["user"], ["log_offset"], previous=["region"], span=span)
    changes = scanned.where(~F.col("region").eqNullSafe(F.col("prev_region"))).select(*log.columns)
    # Read backwards, the previous change is the one that ends a stay.
    ended = keyed_scan(
        changes.withColumn("backwards", -F.col("log_offset")), ["user"], ["backwards"], previous=["log_offset", "ts"], span=span)
    return ended.where(F.col("region").isNotNull()).select(
        "user", "region", F.col("log_offset").alias("from_offset"), F.col("ts").alias("from_ts"),
        F.col("prev_log_offset").alias("to_offset"), F.col("prev_ts").alias("to_ts"))


def region_member_counts(spark: SparkSession, root: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Users currently in each region, by adding and subtracting one per change."""
    d = region_changes(spark, root, span=span)
    return d.groupBy("region").agg(F.sum("sign").cast("long").alias("members"))


def region_totals_job(spark: SparkSession, root: str, out: str, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """Write every region update and the final totals."""
    write_records(region_total_updates(spark, root, span=span), f"{out}/updates")
    totals = region_totals(spark, root, span=span)
    write_records(totals, f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")



# Reference SQL (DuckDB dialect) over views named like the tables --------------------

PROFILE_LOG_SQL = """
SELECT key AS "user", value AS region, log_offset, ts FROM profile_updates WHERE key IS NOT NULL
"""

# UTF-16 length: code points plus one more for every astral character.
_UTF16_LEN = "(length(\"user\") + length(regexp_replace(\"user\", '[\\x{0}-\\x{FFFF}]', '', 'g')))"

LATEST_PROFILES_SQL = f"""
SELECT "user", region, log_offset, ts
FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY log_offset DESC) AS rn FROM ({PROFILE_LOG_SQL}))
WHERE rn = 1 AND region IS NOT NULL
"""

COMPACT_PROFILE_LOG_SQL = f"""
SELECT "user", region, log_offset, ts
FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY log_offset DESC) AS rn FROM ({PROFILE_LOG_SQL}))
WHERE rn = 1 AND epoch_ms(ts) >= (SELECT epoch_ms(max(ts)) FROM profile_updates) - 172800000
"""

REGION_DELTAS_SQL = f"""
WITH p AS (
  SELECT *, lag(region) OVER (PARTITION BY "user" ORDER BY log_offset) AS prev,
         row_number() OVER (PARTITION BY "user" ORDER BY log_offset) AS rn
  FROM ({PROFILE_LOG_SQL}))
SELECT log_offset, 0 AS step, "user", prev AS region, CAST(-{_UTF16_LEN} AS INTEGER) AS delta
FROM p WHERE rn > 1 AND prev IS NOT NULL
UNION ALL
SELECT log_offset, 1 AS step, "user", region, CAST({_UTF16_LEN} AS INTEGER) AS delta FROM p WHERE region IS NOT NULL
"""

REGION_TOTALS_SQL = f"SELECT region, CAST(sum(delta) AS INTEGER) AS total FROM ({REGION_DELTAS_SQL}) GROUP BY region"

REGION_MEMBER_COUNTS_SQL = f"""
SELECT region, CAST(sum(CASE WHEN step = 0 THEN -1 ELSE 1 END) AS BIGINT) AS members
FROM ({REGION_DELTAS_SQL}) GROUP BY region
"""

REGION_TOTAL_UPDATES_SQL = f"""
SELECT log_offset, step, region,
       CAST(sum(delta) OVER (PARTITION BY region ORDER BY log_offset, step
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS total
FROM ({REGION_DELTAS_SQL})
"""

PROFILE_HISTORY_SQL = f"""
WITH log AS (SELECT "user", upper(trim(region, ' ')) AS region, log_offset, ts FROM ({PROFILE_LOG_SQL})),
changes AS (
  SELECT * FROM (SELECT *, lag(region) OVER (PARTITION BY "user" ORDER BY log_offset) AS prev FROM log)
  WHERE region IS DISTINCT FROM prev),
stays AS (
  SELECT *, lead(log_offset) OVER w AS to_offset, lead(ts) OVER w AS to_ts
  FROM changes WINDOW w AS (PARTITION BY "user" ORDER BY log_offset))
SELECT "user", region, log_offset AS from_offset, ts AS from_ts, to_offset, to_ts FROM stays WHERE region IS NOT NULL
"""
