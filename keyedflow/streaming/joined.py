"""Joins of two keyed topics as streams, within a bound of event time.

Spark's stream-stream join keeps the records that can still find a partner in its state store,
drops them by event time and restores them from the checkpoint. Records meet by key and time
slot, so a hot key's state spreads over its slots.

The join runs in one query with the records themselves. A micro-batch therefore holds each new
record beside all of its pairs with earlier ones, which tells at once whether it stands alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators import DEFAULT_SPAN
from keyedflow.operators.running import stream_time
from keyedflow.sources import append_batch
from keyedflow.streaming.runner import previous_batch, read_batches, run_until_processed

_CLOCK = "left_time timestamp, right_time timestamp"
_LATE = "left_offset long, right_offset long"


def _side(records: DataFrame, side: str) -> DataFrame:
    return records.select("key", *[F.col(c).alias(f"{side}_{n}") for c, n in (("log_offset", "offset"), ("ts", "ts"), ("value", "value"))])


def stream_pairs(left: DataFrame, right: DataFrame, within_ms: int) -> DataFrame:
    """Pairs of records with one key, at most ``within_ms`` apart; both sides carry a watermark on their ts.

    Records without a key or value have no partner.
    """
    lt = left.where("key is not null and left_value is not null")
    rt = right.where("key is not null and right_value is not null").withColumnRenamed("key", "right_key")
    slot = F.floor(F.unix_millis("left_ts") / F.lit(max(within_ms, 1)))
    lt = lt.withColumn("left_slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    rt = rt.withColumn("right_slot", F.floor(F.unix_millis("right_ts") / F.lit(max(within_ms, 1))))
    near = f"""left_ts >= right_ts - INTERVAL {within_ms} MILLISECONDS and left_ts <= right_ts + INTERVAL {within_ms} MILLISECONDS"""
    pairs = lt.join(rt, F.expr(f"key = right_key and left_slot = right_slot and {near}"))
    return pairs.drop("right_key", "left_slot", "right_slot")


def _with_lone_rows(rows: DataFrame, how: str) -> DataFrame:
    """The pairs among ``rows``, and the single records that no partner precedes in event time.

    A left record precedes a right one of the same time.
    """
    pairs = rows.where("left_offset is not null and right_offset is not null")
    out = pairs
    for side, other, preceded in (("left", "right", "right_ts < left_ts"), ("right", "left", "left_ts <= right_ts"))[:("inner", "left", "outer").index(how)]:
        single = rows.where(f"{other}_offset is null and key is not null and {side}_value is not null")
        found = pairs.where(preceded).select(f"{side}_offset")
        out = out.unionByName(single.join(found, f"{side}_offset", "left_anti").select(rows.columns))
    return out


def _late(rows: DataFrame, clock: dict, late_ms: int, span: int) -> DataFrame:
    """Offsets of the new records more than ``late_ms`` behind their topic's time before them."""
    found = []
    for side, other in (("left", "right"), ("right", "left")):
        single = rows.where(f"{other}_offset is null").select(f"{side}_offset", f"{other}_offset", f"{side}_ts")
        timed = stream_time(single, ts=f"{side}_ts", order=f"{side}_offset", inclusive=False, span=span)
        now = F.greatest("stream_time", F.lit(clock.get(f"{side}_time")).cast("timestamp"))
        found.append(timed.where(F.unix_millis(now) - F.unix_millis(f"{side}_ts") > late_ms).select("left_offset", "right_offset"))
    return found[0].unionByName(found[1])


def join_streams(left: DataFrame, right: DataFrame, within_ms: int, *, how: str, keep_ms: int, out: str, checkpoint: str,
                 late_ms: int | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """Join two streams of ``key``, ``log_offset``, ``ts`` and ``value`` until their available input is processed.

    With ``how`` "left" or "outer", a record that no partner precedes is also emitted alone, in
    the micro-batch that brings it. A record waits for partners until both topics are ``keep_ms``
    past it. With ``late_ms``, records further behind their own topic's time have no pairs; it
    is at most ``keep_ms``. Returns key and the offset, ts and value of both sides.
    """
    spark = left.sparkSession
    lt, rt = (_side(s.withWatermark("ts", f"{keep_ms} milliseconds"), n) for s, n in ((left, "left"), (right, "right")))
    both = stream_pairs(lt, rt, within_ms).unionByName(lt, allowMissingColumns=True).unionByName(rt, allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()  # so that the join's state advances once
        result = _with_lone_rows(rows, how)
        if late_ms is not None:
            before = previous_batch(batch.sparkSession, f"{out}/clock", batch_id, _CLOCK).first()
            clock = before.asDict() if before else {}
            append_batch(_late(rows, clock, late_ms, span), f"{out}/late", batch_id)
            append_batch(rows.agg(*[F.greatest(F.max(f"{s}_ts"), F.lit(clock.get(f"{s}_time")).cast("timestamp")).alias(f"{s}_time")
                                    for s in ("left", "right")]), f"{out}/clock", batch_id)
            late = batch.sparkSession.read.schema(_LATE).option("basePath", f"{out}/late").parquet(f"{out}/late")
            for offset in ("left_offset", "right_offset"):
                result = result.join(late.where(F.col(offset).isNotNull()).select(offset), offset, "left_anti")
        append_batch(result.select(batch.columns), f"{out}/rows", batch_id)
        rows.unpersist()

    run_until_processed(both.writeStream.foreachBatch(step), checkpoint)
    # A partner that precedes a lone record in event time may have arrived after it.
    return _with_lone_rows(read_batches(spark, f"{out}/rows").drop("batch_id"), how)
