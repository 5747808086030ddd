"""Operators against brute-force Python versions on small generated inputs.

Spans are set very small so that every key is split over many arrival spans, which
is the path a hot key takes at scale.
"""

import datetime as dt
import random
import re

from pyspark.sql import functions as F
from keyedflow.operators import (
    branch,
    keyed_scan,
    late_records,
    split_by,
    stream_time,
    window_counts,
    windowed_join,
)

# Session time zone is UTC; timestamps are compared as naive UTC datetimes.
UNIX = dt.datetime(1970, 1, 1)
BASE_MS = 1_748_822_400_000  # 2025-06-02 00:00 UTC


def at(ms):
    return UNIX + dt.timedelta(milliseconds=ms)


def ts(ms):
    return at(BASE_MS + ms)


def records(n=400, seed=7, keys=5):
    rnd = random.Random(seed)
    rows = []
    off = 0
    for _ in range(n):
        off += rnd.randint(1, 9)
        # one hot key, a few cold ones
        k = 0 if rnd.random() < 0.4 else rnd.randint(1, keys)
        rows.append((off, k, rnd.randint(-50, 50), rnd.randint(0, 20_000)))
    return rows


def test_keyed_scan_matches_brute_force(spark):
    rows = records()
    df = spark.createDataFrame(rows, "log_offset long, key int, value int, ms long")
    got = keyed_scan(
        df, ["key"], ["log_offset"], count="n", sums={"total": "value"}, first=["value"], previous=["ms"], span=16
    ).collect()
    by = {r.log_offset: r for r in got}
    seen = {}
    for off, k, v, ms in rows:
        hist = seen.setdefault(k, [])
        hist.append((v, ms))
        r = by[off]
        assert r.n == len(hist)
        assert r.total == sum(x for x, _ in hist)
        assert r.first_value == hist[0][0]
        assert r.has_prev == (len(hist) > 1)
        assert r.prev_ms == (hist[-2][1] if len(hist) > 1 else None)
    assert len(got) == len(rows)


def test_keyed_scan_returns_wanted_rows_and_counts_the_others(spark):
    df = spark.createDataFrame(records(), "log_offset long, key int, value int, ms long")
    scan = dict(count="n", sums={"total": "value"}, first=["value"], previous=["ms"], span=16)
    every = keyed_scan(df, ["key"], ["log_offset"], **scan).where("value > 30")
    some = keyed_scan(df, ["key"], ["log_offset"], wanted=F.col("value") > 30, **scan)
    assert sorted(some.collect()) == sorted(every.collect()) and some.count() > 10


def test_keyed_scan_leaves_out_null_keys_and_joins_only_what_has_earlier_rows(spark):
    rows = [(1, "a", 1), (2, None, 2), (None, "a", 4), (9, "a", 8), (9, "b", None)]
    got = keyed_scan(spark.createDataFrame(rows, "log_offset long, key string, value int"), ["key"], ["log_offset"],
                     sums={"total": "value"}, previous=["value"], span=4)
    assert sorted((r.log_offset, r.key, r.total, r.has_prev, r.prev_value) for r in got.collect()) == [
        (1, "a", 1, False, None), (9, "a", 9, True, 1), (9, "b", None, False, None)]
    joined = got._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftOuter")[2]
    assert re.search(r"Filter .*> 0\)", joined)


def test_stream_time_matches_brute_force(spark):
    rows = records(seed=3)
    df = spark.createDataFrame([(o, ts(ms)) for o, _, _, ms in rows], "log_offset long, ts timestamp")
    inc = {r.log_offset: r.stream_time for r in stream_time(df, inclusive=True, span=8).collect()}
    exc = {r.log_offset: r.stream_time for r in stream_time(df, inclusive=False, span=8).collect()}
    best = None
    for o, _, _, ms in rows:
        assert exc[o] == (None if best is None else ts(best))
        best = ms if best is None else max(best, ms)
        assert inc[o] == ts(best)


def test_late_records(spark):
    df = spark.createDataFrame(
        [(1, ts(100_000_000)), (2, ts(10_000_000)), (3, ts(13_599_999)), (4, ts(13_600_000))],
        "log_offset long, ts timestamp",
    )
    late = late_records(df, 86_400_000, span=2).orderBy("log_offset").collect()
    assert [(r.log_offset, r.lag_ms) for r in late] == [(2, 90_000_000), (3, 86_400_001)]


def brute_join(left, right, within, how, emit):
    out = []
    lv = [r for r in left if r[1] is not None and r[3] is not None]
    rv = [r for r in right if r[1] is not None and r[3] is not None]
    for lo, lk, lms, lval in lv:
        for ro, rk, rms, rval in rv:
            if lk == rk and abs(lms - rms) <= within:
                out.append((lk, lo, ro, lval, rval))
    if how in ("left", "outer"):
        for lo, lk, lms, lval in lv:
            ok = [r for r in rv if r[1] == lk and abs(lms - r[2]) <= within and (emit == "final" or r[2] < lms)]
            if not ok:
                out.append((lk, lo, None, lval, None))
    if how == "outer":
        for ro, rk, rms, rval in rv:
            ok = [l for l in lv if l[1] == rk and abs(l[2] - rms) <= within and (emit == "final" or l[2] <= rms)]
            if not ok:
                out.append((rk, None, ro, None, rval))
    return sorted(out, key=repr)


def join_frames(spark, left, right):
    ddl = "log_offset long, key int, ms long, value string"
    mk = lambda rows: spark.createDataFrame(rows, ddl).withColumn("ts", F.timestamp_millis("ms"))
    return mk(left), mk(right)


def test_join_vectors(spark):
    # Boundary: a right record exactly 2000 ms away matches, 2001 ms does not.
    left = [(1, 1, 10_000, "a")]
    right = [(1, 1, 7_999, "w"), (2, 1, 8_000, "x"), (3, 1, 12_000, "y"), (4, 1, 12_001, "z")]
    l, r = join_frames(spark, left, right)
    got = sorted(x.right_offset for x in windowed_join(l, r, 2000).collect())
    assert got == [2, 3]
    # Left join: left "1"@2902, left "2"@5916, right "4"@5916 (null records first).
    left = [(0, 1, 1900, None), (1, 1, 2902, "1"), (2, 1, 5916, "2")]
    right = [(0, 1, 1901, None), (1, 1, 5916, "4")]
    l, r = join_frames(spark, left, right)
    eager = windowed_join(l, r, 2000, how="left", emit="eager").collect()
    assert sorted(((x.left_value, x.right_value) for x in eager), key=repr) == sorted(
        [("1", None), ("2", None), ("2", "4")], key=repr
    )
    final = windowed_join(l, r, 2000, how="left", emit="final").collect()
    assert sorted(((x.left_value, x.right_value) for x in final), key=repr) == sorted(
        [("1", None), ("2", "4")], key=repr
    )


def test_joins_match_brute_force(spark):
    rnd = random.Random(11)
    def side(n):
        rows, off = [], 0
        for _ in range(n):
            off += 1
            key = None if rnd.random() < 0.05 else (1 if rnd.random() < 0.5 else rnd.randint(2, 4))
            val = None if rnd.random() < 0.05 else str(rnd.randint(0, 9))
            rows.append((off, key, rnd.randint(0, 30_000) // 500 * 500 + rnd.choice([0, 0, 1, 999]), val))
        return rows
    left, right = side(120), side(120)
    l, r = join_frames(spark, left, right)
    for how in ("inner", "left", "outer"):
        for emit in ("final", "eager"):
            got = sorted(
                (tuple(x) for x in windowed_join(l, r, 2000, how=how, emit=emit).collect()), key=repr
            )
            assert got == brute_join(left, right, 2000, how, emit), (how, emit)


def test_branch_first_match_and_split(spark):
    df = spark.createDataFrame([(7,), (3,), (-1,), (None,)], "v int")
    routed = branch(df, [("b0", F.col("v") > 5), ("b1", F.col("v") > 0)]).collect()
    assert sorted((r.v, r.branch) for r in routed) == [(3, "b1"), (7, "b0")]
    split = split_by(spark.createDataFrame([(5,), (None,), (6,)], "v int"), F.col("v") > 5, matched="above", rest="rest")
    assert sorted((r.v if r.v is not None else -1, r.output) for r in split.collect()) == [(-1, "rest"), (5, "rest"), (6, "above")]


def test_window_edges(spark):
    df = spark.createDataFrame([("k", 0), ("k", 4999), ("k", 5000), ("k", 64999), ("k", 65000)], "key string, ms long")
    df = df.withColumn("ts", F.timestamp_millis("ms"))
    five = {(r.window_start, r["count"]) for r in window_counts(df.where("ms < 6000"), ["key"], 5000).collect()}
    assert five == {(at(0), 2), (at(5000), 1)}
    sixty_five = sorted(r["count"] for r in window_counts(df.where("ms >= 64999"), ["key"], 65000).collect())
    assert sixty_five == [1, 1]
    hop = window_counts(df.where("ms = 4999"), ["key"], 60000, 5000).collect()
    starts = sorted(r.window_start for r in hop)
    assert starts == [at(ms) for ms in range(-55000, 5000, 5000)]


def test_hopping_windows_are_made_once(spark):
    """Counts over gaps, ties and empty keys; no second grouping holds all windows in memory."""
    rows = [(k, t) for k, times in (("a", (0, 1, 4_999, 5_000, 61_000, 300_000)), (None, (-1, 59_999)), ("b", (7_500,)))
            for t in times]
    found = window_counts(spark.createDataFrame([(k, ts(t)) for k, t in rows], "k string, ts timestamp"), ["k"], 60_000, 5_000)
    want = {}
    for k, t in rows:
        for start in range(t // 5_000 * 5_000 - 55_000, t + 1, 5_000):
            want[k, start] = want.get((k, start), 0) + 1
    got = found.select("k", F.unix_millis("window_start"), F.unix_millis("window_end"), "count").collect()
    assert len(got) == len(want)
    assert {(k, start - BASE_MS): n for k, start, _, n in got} == want and all(end - start == 60_000 for _, start, end, _ in got)
    assert found._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 2
