"""Ordered folds of any kind, computed in parallel.

A sum may add its records in any order, but many folds may not: a stock that cannot fall below
zero depends on what came first. Such a fold can still be cut into spans if its steps compose,
that is, if two steps in a row amount to one step of the same kind. "Add v, never below low"
is such a kind: the step ``x -> max(low, x + v)`` followed by another is again one of them.

A :class:`Fold` says what a record does to the state and how two steps compose, on numpy arrays.
:func:`fold_scan` composes each key's steps span by span, joins the spans up, and gives the state
after every record. No task holds more than one span of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.running import _SPAN, DEFAULT_SPAN, _span

Steps = dict[str, np.ndarray]

_HEAD = "__head"


@dataclass(frozen=True)
class Fold:
    """A fold whose steps are named 64-bit integers.

    ``start`` is the step that leads to a key's first state, ``step`` gives each record's step,
    and ``compose(earlier, later)`` one step that does what both do. It must be associative.
    The state after a record is the composition of all steps up to it.
    """

    start: Mapping[str, int]
    step: Mapping[str, Column]
    compose: Callable[[Steps, Steps], Steps]


def bounded_below(change: Column, *, start: int = 0, low: int = 0) -> Fold:
    """Add ``change`` to ``level``, which begins at ``start`` and never falls below ``low``."""
    return Fold(
        start={"level": start, "change": 0},
        step={"level": F.lit(low), "change": change},
        compose=lambda a, b: {"level": np.maximum(b["level"], a["level"] + b["change"]), "change": a["change"] + b["change"]},
    )


def _scan(first: np.ndarray, steps: Steps, compose: Callable[[Steps, Steps], Steps]) -> Steps:
    """Compose every row's step with all earlier ones of its run; ``first`` marks where runs begin.

    Each round doubles how many rows a step covers, so a run of n rows takes log2(n) rounds.
    """
    place = np.arange(len(first)) - np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    reach = 1
    while len(later := np.flatnonzero(place >= reach)):
        joined = compose({k: v[later - reach] for k, v in steps.items()}, {k: v[later] for k, v in steps.items()})
        steps = {k: v.copy() for k, v in steps.items()}
        for name, values in joined.items():
            steps[name][later] = values
        reach *= 2
    return steps


def _scan_rows(df: DataFrame, run: Sequence[str], fold: Fold, *, last_only: bool) -> DataFrame:
    """Compose steps along each run of equal ``run`` columns; ``df`` is sorted by them within partitions.

    A run may go on from one Arrow batch to the next. With ``last_only``, one row a run is left.
    """
    names, compose = list(fold.step), fold.compose

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far, with all that its step covers
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            columns = [table[c] for c in run]
            change = np.zeros(table.num_rows - 1, bool)
            for column in columns:
                change |= pc.not_equal(column[1:], column[:-1]).to_numpy()
            steps = _scan(np.append(True, change), {n: table[n].to_numpy() for n in names}, compose)
            for name in names:
                at = table.schema.get_field_index(name)
                table = table.set_column(at, table.schema.field(at), pa.array(steps[name]))
            rows = table.to_batches()[0]
            if last_only:
                done = rows.slice(0, len(change)).filter(pa.array(change))
            else:
                done = rows.slice(0 if held is None else 1)
            if done.num_rows:
                yield done
            held = rows.slice(len(change))
        if last_only and held is not None:
            yield held

    return df.mapInArrow(scan, df.schema)


def fold_scan(df: DataFrame, keys: Sequence[str], order: str, fold: Fold, *, span: int = DEFAULT_SPAN) -> DataFrame:
    """``df`` with the state of its key after each record, as the columns of ``fold.step``.

    ``order`` is a long column that is distinct within a key. Keys are not null.
    """
    keys, names = list(keys), list(fold.step)
    run = [*keys, _SPAN]
    rows = df.select("*", *(c.cast("long").alias(n) for n, c in fold.step.items()), _span(order, span).alias(_SPAN))
    # Every span is reduced to one step before the spans of a key meet.
    steps = rows.select(*run, order, *names).repartition(*run).sortWithinPartitions(*run, order)
    spans = _scan_rows(steps, run, fold, last_only=True).drop(order)
    sums = _scan_rows(spans.repartition(*keys).sortWithinPartitions(*run), keys, fold, last_only=False)
    # Two more rows stand before a span's first: the start, and what all earlier spans do.
    earlier = F.lag(F.struct(*names)).over(Window.partitionBy(*keys).orderBy(_SPAN))
    start = F.struct(*(F.lit(fold.start[n]).cast("long").alias(n) for n in names))
    both = F.posexplode(F.array(start, F.col("__earlier"))).alias(_HEAD, "__step")
    heads = sums.withColumn("__earlier", earlier).select(*run, both).where("__step is not null").select(
        *run, _HEAD, *(F.col("__step")[n].alias(n) for n in names))
    rows = rows.withColumn(_HEAD, F.lit(2)).unionByName(heads, allowMissingColumns=True)
    scanned = _scan_rows(rows.repartition(*run).sortWithinPartitions(*run, _HEAD, order), run, fold, last_only=False)
    return scanned.where(F.col(_HEAD) == 2).drop(_HEAD, _SPAN)
