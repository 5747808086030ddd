"""Per-key stateful steps, computed in batch from the record order.

The contributor ranking keeps one stored contributor per email. The first record of
an email is stored and passed on as it is; every later record passes on the stored
contributor with its ranking raised by one and its update time set to the record's
time, and stores that. So the n-th record of an email (1-based) carries ranking
``r + (n - 1)`` where ``r`` is the first record's ranking, and its own ranking is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.json import epoch_millis
from keyedflow.operators.running import DEFAULT_SPAN, keyed_scan


def rank_by_state(
    contributors: DataFrame,
    *,
    state_key: str = "email",
    clock: Column | None = None,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Apply the ranking step to decoded contributors (``email``, ``ranking``,
    ``last_updated_time``, ``log_offset``, ``ts``; NULL state keys already removed).

    ``clock`` gives a later record's update time; it defaults to the record's event
    time in epoch milliseconds, which keeps results reproducible. Adds ``n`` (position
    within the state key) and replaces ranking and last_updated_time with the emitted
    state.
    """
    clock = epoch_millis(F.col("ts")) if clock is None else clock
    scanned = keyed_scan(
        contributors, [state_key], ["log_offset"], count="n", first=["ranking", "last_updated_time"], span=span
    )
    first = F.col("n") == 1
    # Rankings are whole or dyadic numbers far below 2**24, where adding 1 to a float
    # n times equals adding n once; the addition is done in double and rounded once.
    ranking = F.when(first, F.col("first_ranking")).otherwise(
        (F.col("first_ranking").cast("double") + (F.col("n") - 1)).cast("float")
    )
    updated = F.when(first, F.col("first_last_updated_time")).otherwise(clock.cast("long"))
    return scanned.withColumn("ranking", ranking).withColumn("last_updated_time", updated).drop(
        "first_ranking", "first_last_updated_time"
    )
