"""Time windows over record (event) time and lateness relative to stream time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.running import DEFAULT_SPAN, stream_time

DAY_MS = 24 * 3600 * 1000


def window_counts(
    df: DataFrame,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int | None = None,
    *,
    ts: str = "ts",
    out: str = "count",
) -> DataFrame:
    """Count rows per key and epoch-aligned window of ``ts``.

    Tumbling when ``slide_ms`` is None; otherwise hopping windows of ``size_ms``
    starting every ``slide_ms``. Windows are half-open ``[start, end)``. Output:
    keys, window_start, window_end, count.
    """
    if slide_ms is not None and slide_ms < size_ms and size_ms % slide_ms == 0:
        return _hopping_from_slots(df, keys, size_ms, slide_ms, ts=ts, out=out)
    size = f"{int(size_ms)} milliseconds"
    win = F.window(ts, size) if slide_ms is None else F.window(ts, size, f"{int(slide_ms)} milliseconds")
    return (
        df.groupBy(win.alias("__w"), *keys)
        .agg(F.count(F.lit(1)).alias(out))
        .select(*keys, F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), out)
    )


def late_records(
    df: DataFrame,
    lateness_ms: int = DAY_MS,
    *,
    ts: str = "ts",
    order: str = "log_offset",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Records whose ``ts`` is more than ``lateness_ms`` below the stream time before
    them (the highest ``ts`` of all earlier records). Adds stream_time and lag_ms."""
    st = stream_time(df, ts=ts, order=order, inclusive=False, span=span)
    lag = F.unix_millis("stream_time") - F.unix_millis(ts)
    return st.withColumn("lag_ms", lag).where(F.col("lag_ms") > F.lit(int(lateness_ms)))


def drop_late(
    df: DataFrame,
    lateness_ms: int,
    *,
    ts: str = "ts",
    order: str = "log_offset",
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Keep records no more than ``lateness_ms`` below the highest earlier ``ts``."""
    st = stream_time(df, ts=ts, order=order, inclusive=False, span=span)
    lag = F.unix_millis("stream_time") - F.unix_millis(ts)
    return st.where(F.col("stream_time").isNull() | (lag <= F.lit(int(lateness_ms)))).drop("stream_time")


def _hopping_from_slots(
    df: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, *, ts: str, out: str
) -> DataFrame:
    """Hopping counts built from slot counts: count per key and ``slide_ms`` slot first
    (map-side partial aggregation). Each window is then made once, by the first of the key's
    slots that lies in it, which adds up the slots ahead of it. So the windows are neither
    shuffled nor held in a hash table; a key's slots are bounded by the time span."""
    slot = (F.floor(F.unix_millis(ts) / F.lit(slide_ms)) * F.lit(slide_ms)).cast("long")
    slots = df.groupBy(*keys, slot.alias("__slot")).agg(F.count(F.lit(1)).alias("__n"))
    by_time = Window.partitionBy(*keys).orderBy("__slot")
    reach = size_ms - slide_ms
    first = F.greatest(F.col("__slot") - F.lit(reach), F.lag("__slot").over(by_time) + F.lit(slide_ms))
    ahead = F.collect_list(F.struct("__slot", "__n")).over(by_time.rangeBetween(0, reach))
    starts = F.sequence("__first", "__slot", F.lit(slide_ms).cast("long"))
    made = slots.select(*keys, "__slot", first.alias("__first"), ahead.alias("__ahead")).select(
        *keys, "__ahead", F.explode(starts).alias("__start"))
    inside = F.filter("__ahead", lambda s: s["__slot"] < F.col("__start") + F.lit(size_ms))
    return made.select(
        *keys,
        F.timestamp_millis("__start").alias("window_start"),
        F.timestamp_millis(F.col("__start") + F.lit(size_ms)).alias("window_end"),
        F.aggregate(inside, F.lit(0).cast("long"), lambda total, s: total + s["__n"]).alias(out),
    )
