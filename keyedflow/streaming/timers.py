"""State that speaks up by the clock, without a new record.

Spark's timers call a stateful step back at a chosen time. Here each contributor's current state
is emitted again at every tick of the clock for as long as it counts as recent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

EMITTED = "tick timestamp, email string, ranking float, last_updated_time long"


class ReemitRecent(StatefulProcessor):
    """Emit a contributor's newest state at every tick within ``recent_ms`` of its arrival.

    The clock is the one that Spark hands to the step. The state of a quiet contributor is dropped
    after its last tick.
    """

    def __init__(self, tick_ms: int, recent_ms: int):
        self._tick_ms, self._recent_ms = tick_ms, recent_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._state = handle.getValueState("contributor", "ranking float, last_updated_time long, log_offset long, arrived_ms long")

    def _next_tick(self, now: int) -> int:
        return (now // self._tick_ms + 1) * self._tick_ms

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        held = self._state.get() if self._state.exists() else None
        newest = held and held[:3]
        for frame in rows:
            last = frame.loc[frame["log_offset"].idxmax()]
            if newest is None or last["log_offset"] > newest[2]:
                newest = tuple(None if pd.isna(last[c]) else last[c].item() for c in ("ranking", "last_updated_time", "log_offset"))
        if held is None:
            self._handle.registerTimer(self._next_tick(now))
        self._state.update((*newest, now))
        yield pd.DataFrame()

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        tick = expiredTimerInfo.getExpiryTimeInMs()
        ranking, updated, _, arrived = self._state.get()
        if tick - arrived > self._recent_ms:
            self._state.clear()
            yield pd.DataFrame()
            return
        self._handle.registerTimer(self._next_tick(max(tick, timerValues.getCurrentProcessingTimeInMs())))
        yield pd.DataFrame({
            "tick": pd.to_datetime([tick], unit="ms"), "email": [key[0]], "ranking": pd.array([ranking], "Float32"),
            "last_updated_time": pd.array([updated], "Int64")})

    def close(self) -> None:
        pass


def reemit_recent(contributors: DataFrame, *, tick_ms: int, recent_ms: int) -> DataFrame:
    """The stream of ticks for a stream of decoded contributors (email, ranking, last_updated_time, log_offset)."""
    return contributors.groupBy("email").transformWithStateInPandas(
        statefulProcessor=ReemitRecent(tick_ms, recent_ms), outputStructType=EMITTED, outputMode="Update",
        timeMode="ProcessingTime")
