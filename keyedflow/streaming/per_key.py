"""Per-key logic of the user's own, with state that Spark keeps between records and restarts.

A rule is a function ``rule(state, record) -> (new state, rows)``. It sees one key's records in
order, ``state`` being None before the first, and returns any number of output rows for each.
Spark's state store holds the state, its checkpoint makes a restart continue where the last
micro-batch ended, and the file sink lists each micro-batch's output once.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

Rule = Callable[[tuple | None, tuple], tuple[tuple, list[tuple]]]

_ROWS = 10_000  # output rows handed to Spark at a time


def process_by_key(records: DataFrame, key: str, rule: Rule, *, order: str, state: str, output: str) -> DataFrame:
    """Run ``rule`` over every key of a stream; returns the rows that it emits, as a stream.

    ``order`` is a long column that rises along the topic: records are taken in its order, and one
    that was seen already is a redelivered copy and skipped. ``state`` and ``output`` are schemas
    (``"name type, ..."``) of what the rule keeps and returns. ``record`` has the columns of
    ``records`` as attributes.

    One task handles a key's records of a micro-batch, since only the rule knows how they depend on
    each other. Pass few columns, and bound the micro-batch at the source.
    """
    columns, names = records.columns, StructType.fromDDL(output).names
    record = namedtuple("record", columns)

    def run(_, frames: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        *kept, last = held.get if held.exists else (None,)
        kept = tuple(kept) if held.exists else None
        # Most keys bring few records. Sorting one array is much quicker for them than sorting a table.
        first, *more = frames
        rows = pd.concat([first, *more], ignore_index=True) if more else first
        seen, places = np.unique(rows[order].to_numpy(), return_index=True)
        if last is not None:
            places = places[seen > last]
        values, out = [rows[c].tolist() for c in columns], []
        for place in places:
            one = record(*[column[place] for column in values])
            kept, emitted = rule(kept, one)
            last = getattr(one, order)
            out.extend(emitted)
            if len(out) >= _ROWS:
                yield pd.DataFrame(out, columns=names)
                out = []
        if len(places):
            held.update((*kept, last))
        if out:
            yield pd.DataFrame(out, columns=names)

    return records.groupBy(key).applyInPandasWithState(
        run, output, f"{state}, last_order long", "append", GroupStateTimeout.NoTimeout)


def notify_at_most_every(pause_us: int) -> Rule:
    """A rule that reports how many records came since its last report, with a pause between reports.

    Records have ``key``, ``log_offset`` and ``us``, their time in microseconds. The first one is
    reported at once. The state is the time of the last report and the records since then.
    """

    def rule(state: tuple | None, record: tuple) -> tuple[tuple, list[tuple]]:
        reported, waiting = state or (None, 0)
        waiting += 1
        if reported is None or record.us - reported >= pause_us:
            return (record.us, 0), [(record.key, record.log_offset, record.us, waiting)]
        return (reported, waiting), []

    return rule
