"""States re-emitted by the clock, with a clock that the test sets."""

from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from keyedflow.streaming import jobs
from keyedflow.streaming.runner import run_until_quiet
from keyedflow.streaming.timers import ReemitRecent


class _Value:
    def __init__(self):
        self.held = None

    def exists(self):
        return self.held is not None

    def get(self):
        return self.held

    def update(self, value):
        self.held = value

    def clear(self):
        self.held = None


class _Spark:
    """Stands in for what Spark hands to a stateful step: one key's state, its timers and the time."""

    def __init__(self):
        self.now, self.timers, self.value = 0, [], _Value()

    def getValueState(self, name, schema):
        return self.value

    def registerTimer(self, at):
        self.timers.append(at)

    def getCurrentProcessingTimeInMs(self):
        return self.now

    def getExpiryTimeInMs(self):
        return self.fired

    def advance(self, step, to):
        """Move the clock on and call back every timer that is due, in order."""
        self.now, rows = to, []
        while due := sorted(t for t in self.timers if t <= to):
            self.fired = due[0]
            self.timers.remove(self.fired)
            for frame in step.handleExpiredTimer(("a@example.org",), self, self):
                rows += frame.to_dict("records")
        return rows


def _rows(*records):
    return iter([pd.DataFrame(records, columns=["log_offset", "email", "ranking", "last_updated_time"])])


def test_quiet_state_is_emitted_at_every_tick_until_it_is_old():
    spark, step = _Spark(), ReemitRecent(tick_ms=1000, recent_ms=3000)
    step.init(spark)
    spark.now = 10_500
    list(step.handleInputRows(("a@example.org",), _rows((4, "a@example.org", 2.0, 7), (3, "a@example.org", 9.0, 6)), spark))
    seen = [row for now in range(11_000, 16_000, 1000) for row in spark.advance(step, now)]
    assert [r["tick"].timestamp() for r in seen] == [11, 12, 13]
    assert {(r["email"], r["ranking"], r["last_updated_time"]) for r in seen} == {("a@example.org", 2.0, 7)}
    assert not spark.timers and not spark.value.exists()


def test_a_new_record_renews_the_state_and_keeps_one_timer():
    spark, step = _Spark(), ReemitRecent(tick_ms=1000, recent_ms=2000)
    step.init(spark)
    for now, offset in ((100, 1), (1900, 2)):
        spark.advance(step, now)
        list(step.handleInputRows(("a@example.org",), _rows((offset, "a@example.org", float(offset), None)), spark))
        assert len(spark.timers) == 1
    seen = [row for now in (2000, 3000, 4000, 5000) for row in spark.advance(step, now)]
    assert [(r["tick"].timestamp(), r["ranking"]) for r in seen] == [(2, 2.0), (3, 2.0)]


def test_timer_stream_runs_whatever_state_store_the_session_names(spark, scratch):
    rows = {"log_offset": [1, 2], "topic_partition": [0, 0], "ts": [1, 2], "key": ["a", "a"],
            "value": [b'{"email":"a@example.org","ranking":%d}' % n for n in (1, 2)]}  # made up for the test
    types = [pa.int64(), pa.int32(), pa.timestamp("us", "UTC"), pa.string(), pa.binary()]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(rows.values(), types)], names=list(rows)),
                   f"{scratch}/contributor_messages.parquet")
    name = "spark.sql.streaming.stateStore.providerClass"
    usual, plain = spark.conf.get(name), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, plain)
    try:
        ticks = jobs.recent_contributors_timer_stream(spark, scratch, tick_ms=1000, recent_ms=4000).collect()
        assert spark.conf.get(name) == plain
    finally:
        spark.conf.set(name, usual)
    assert ticks and {(t.email, t.ranking) for t in ticks} == {("a@example.org", 2.0)}


class _SlowQuery:
    """Stands in for a running query whose micro-batches take 30 seconds each."""

    def __init__(self):
        self.recentProgress, self.stopped = [], False

    def awaitTermination(self, seconds):
        n = len(self.recentProgress)
        self.recentProgress.append(SimpleNamespace(
            timestamp=f"2025-06-02T00:0{n // 2}:{n % 2 * 30:02d}.000Z", numInputRows=5 if n < 2 else 0,
            durationMs={"triggerExecution": 30_000, "addBatch": 29_000}))
        return False

    def stop(self):
        self.stopped = True


def test_a_slow_run_awaits_the_timers_after_the_last_input():
    query = _SlowQuery()
    run_until_quiet(query, 11_000)
    assert query.stopped and [p.numInputRows for p in query.recentProgress] == [5, 5, 0]
