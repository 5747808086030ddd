"""Sessions: runs of a key's records without a long silence between two of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 24 * 3600 * 1_000_000


def sessions(df: DataFrame, keys: Sequence[str], gap_ms: int, *, ts: str = "ts", slot_us: int = DAY_US) -> DataFrame:
    """One row per session: ``keys``, ``session_start``, ``session_end`` and ``n`` records.

    A record that comes at most ``gap_ms`` after the one before it, in time order, belongs to the
    same session. Records are first joined up within slots of time, so a hot key spreads over many
    tasks; then the pieces of a key are joined across the slots' edges. A key has no more pieces
    than slots and silences. Keys and times are not null.
    """
    keys, gap_us = list(keys), gap_ms * 1000
    timed = df.select(*keys, F.unix_micros(ts).alias("us")).withColumn("slot", F.expr(f"us div {slot_us}"))

    def joined_up(rows: DataFrame, by: list[str]) -> DataFrame:
        """Rows (first, last, n) merged where the gap to the row before is short."""
        w = Window.partitionBy(*by).orderBy("first", "last")
        begins = F.coalesce(F.col("first") - F.lag("last").over(w) > gap_us, F.lit(True))
        number = F.sum(F.col("begins").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return rows.withColumn("begins", begins).withColumn("session", number).groupBy(*by, "session").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))

    # Records at the same instant need no order among them.
    instants = timed.groupBy(*keys, "slot", "us").agg(F.count("*").alias("n"))
    pieces = joined_up(instants.withColumnRenamed("us", "first").withColumn("last", F.col("first")), [*keys, "slot"])
    return joined_up(pieces.drop("session"), keys).select(
        *keys, F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "n")
