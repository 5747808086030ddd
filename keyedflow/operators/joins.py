"""Stream-to-stream joins on the key within a symmetric time bound.

Every left (L) and right (R) record with equal key and ``|L.ts - R.ts| <= within``
(both ends inclusive) forms a pair. Records with a NULL key or NULL value never join.

Hot keys: a plain equi-join on the key puts a hot key's whole history in one task and
compares all of it. Instead, R is placed in event-time buckets of width ``within`` and
every L probes its own bucket and the two neighbours, so the join key is (key, bucket)
and a task only compares records that are close in time.

Padding (left and outer joins) comes in two flavours:

- ``emit="final"`` pads a record only if it never finds a partner (batch semantics,
  and what a watermark-closed stream join produces);
- ``emit="eager"`` pads a record when no partner preceded it in the processing order
  ``(ts, left before right, log_offset)``. A later partner adds its pair and retracts
  nothing, so a record may have both a padded row and pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KINDS = ("inner", "left", "outer")
EMIT_MODES = ("final", "eager")


def _side(df: DataFrame, tag: str) -> DataFrame:
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        F.col("key"),
        F.col("log_offset").alias(f"{tag}_offset"),
        F.unix_millis("ts").alias(f"{tag}_ms"),
        F.col("value").alias(f"{tag}_value"),
    )


def join_pairs(left: DataFrame, right: DataFrame, within_ms: int) -> DataFrame:
    """All pairs: key, left_offset, right_offset, left_ms, right_ms, left_value, right_value."""
    width = max(int(within_ms), 1)
    lt = _side(left, "left")
    rt = _side(right, "right")
    lb = F.floor(F.col("left_ms") / F.lit(width))
    probes = lt.withColumn("__b", F.explode(F.array(lb - 1, lb, lb + 1)))
    buckets = rt.withColumn("__b", F.floor(F.col("right_ms") / F.lit(width))).withColumnRenamed("key", "__rk")
    cond = (
        (probes["key"] == buckets["__rk"])
        & (probes["__b"] == buckets["__b"])
        & (F.abs(probes["left_ms"] - buckets["right_ms"]) <= F.lit(int(within_ms)))
    )
    return probes.join(buckets, cond, "inner").select(
        probes["key"], "left_offset", "right_offset", "left_ms", "right_ms", "left_value", "right_value"
    )


def windowed_join(
    left: DataFrame,
    right: DataFrame,
    within_ms: int,
    *,
    how: str = "inner",
    emit: str = "final",
) -> DataFrame:
    """Join two keyed record frames (``key``, ``log_offset``, ``ts``, ``value``).

    Returns key, left_offset, right_offset, left_value, right_value; the missing side
    of a padded row is NULL.
    """
    if how not in JOIN_KINDS or emit not in EMIT_MODES:
        raise ValueError(f"unsupported join {how!r}/{emit!r}")
    pairs = join_pairs(left, right, within_ms)
    cols = ["key", "left_offset", "right_offset", "left_value", "right_value"]
    out = pairs.select(*cols)
    if how == "inner":
        return out
    lt = _side(left, "left")
    matched_l = pairs if emit == "final" else pairs.where(F.col("right_ms") < F.col("left_ms"))
    left_pads = lt.join(matched_l.select("left_offset"), "left_offset", "left_anti").select(
        "key", "left_offset", F.lit(None).cast("long").alias("right_offset"), "left_value",
        F.lit(None).cast(out.schema["right_value"].dataType).alias("right_value"),
    )
    out = out.unionByName(left_pads)
    if how == "outer":
        rt = _side(right, "right")
        matched_r = pairs if emit == "final" else pairs.where(F.col("left_ms") <= F.col("right_ms"))
        right_pads = rt.join(matched_r.select("right_offset"), "right_offset", "left_anti").select(
            "key", F.lit(None).cast("long").alias("left_offset"), "right_offset",
            F.lit(None).cast(out.schema["left_value"].dataType).alias("left_value"), "right_value",
        )
        out = out.unionByName(right_pads)
    return out
