"""Record-at-a-time operators: filters, routing, mapping, flat-mapping and re-keying.

All are narrow projections, so they fuse into the scan's code-generated stage. A
multi-output operator adds an ``output`` column instead of reading its input twice;
one partitioned write then fans the rows out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by(df: DataFrame, predicate: Column, *, matched: str, rest: str, out: str = "output") -> DataFrame:
    """Tag each record ``matched`` where ``predicate`` holds and ``rest`` otherwise (a
    NULL predicate counts as false): filter and its inverse from one read."""
    return df.withColumn(out, F.when(F.coalesce(predicate, F.lit(False)), F.lit(matched)).otherwise(F.lit(rest)))


def branch(df: DataFrame, branches: Sequence[tuple[str, Column]], *, out: str = "branch") -> DataFrame:
    """Route each record to the first branch whose predicate holds; drop it if none does."""
    tag = F.lit(None).cast("string")
    for name, pred in reversed(list(branches)):
        tag = F.when(F.coalesce(pred, F.lit(False)), F.lit(name)).otherwise(tag)
    return df.withColumn(out, tag).where(F.col(out).isNotNull())


def map_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Replace key and value; both expressions see the record's original columns."""
    return df.withColumns({"key": key, "value": value})


def map_values(df: DataFrame, value: Column) -> DataFrame:
    """Replace the value and keep the key."""
    return df.withColumn("value", value)


def flat_map(df: DataFrame, outputs: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Zero or more (key, value) records per input, numbered by ``position``."""
    items = F.array(*[F.struct(k.alias("key"), v.alias("value")) for k, v in outputs])
    rest = [c for c in df.columns if c not in ("key", "value")]
    return df.select(*rest, F.posexplode(items).alias("position", "__kv")).select(
        *rest, F.col("position").cast("int"), F.col("__kv.key").alias("key"), F.col("__kv.value").alias("value")
    )


def flat_map_values(df: DataFrame, values: Column) -> DataFrame:
    """Zero or more values per input under the same key; ``values`` is an array
    Column. Each output is numbered by ``position``."""
    rest = [c for c in df.columns if c != "value"]
    return df.select(*rest, F.posexplode(values).alias("position", "value")).withColumn(
        "position", F.col("position").cast("int")
    )


def select_key(df: DataFrame, key: Column) -> DataFrame:
    """Replace the key, possibly with a new type."""
    return df.withColumn("key", key)


def peek(df: DataFrame, line: Column, *, out: str = "line") -> DataFrame:
    """Pass records through unchanged with an audit line beside each, for a side output."""
    return df.withColumn(out, line)
