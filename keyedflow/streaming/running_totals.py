"""Running totals after every record of a stream, for keys of any size.

Each micro-batch is scanned like a batch topic, with every key cut into spans of arrival order,
and goes on from the totals that a keyed table holds. The table's commit comes last: a batch that
was cut short is computed again from the same totals, and one that is committed is not repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.running import DEFAULT_SPAN, keyed_scan
from keyedflow.sources.keyed_table import KeyedTable
from keyedflow.sources.sinks import append_batch


def append_running_totals(batch: DataFrame, batch_id: int, totals: KeyedTable, out: str, *, order: Sequence[str],
                          amount: str, total: str, span: int = DEFAULT_SPAN) -> None:
    """Write the key, ``order`` and running ``total`` of ``amount`` for every record of a micro-batch.

    ``order`` begins with the arrival offset. A topic arrives in its order, so a record at or below
    the last offset of its key is a redelivered copy. ``totals`` keeps each key's ``total`` and
    ``last_offset``.
    """
    if totals.last_batch() >= batch_id:
        return
    (key,), spark = totals.keys, batch.sparkSession
    kind = batch.schema[key].dataType.simpleString()
    before = totals.read_or(f"{key} {kind}, {total} long, last_offset long").withColumnRenamed(total, "__before")
    fresh = batch.dropDuplicates(list(order)).join(before, key, "left").where(
        F.col("last_offset").isNull() | (F.col(order[0]) > F.col("last_offset")))
    scanned = keyed_scan(fresh, [key], order, sums={"__since": amount}, span=span)
    rows = scanned.select(key, *order, (F.coalesce("__before", F.lit(0)) + F.col("__since")).cast("long").alias(total))
    append_batch(rows, out, batch_id)
    written = spark.read.schema(rows.schema).parquet(f"{out}/batch_id={batch_id}")
    totals.upsert(written.groupBy(key).agg(
        F.max_by(total, F.struct(*order)).alias(total), F.max(order[0]).alias("last_offset")), batch=batch_id)
