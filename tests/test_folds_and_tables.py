"""Ordered folds against a plain loop, and named tables across commits."""

import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.folds import Fold, bounded_below, fold_scan
from keyedflow.sources.keyed_table import KeyedTable


@pytest.mark.parametrize("span", [1, 7, 1 << 20])
def test_bounded_fold_equals_a_loop(spark, span):
    rng = random.Random(span)
    rows = [(i * 3, rng.choice(["a", "b", "c", "hot", "hot", "hot"]), rng.randint(-9, 8)) for i in range(300)]
    df = spark.createDataFrame(rows, "at long, k string, v int").repartition(5)
    got = fold_scan(df, ["k"], "at", bounded_below(F.col("v"), start=4, low=-2), span=span).collect()
    level, want = {}, {}
    for at, key, value in rows:
        level[key] = max(-2, level.get(key, 4) + value)
        want[at] = level[key]
    assert {r["at"]: r["level"] for r in got} == want


def test_fold_takes_any_steps_that_compose(spark):
    """Affine steps x -> a x + b, whose order matters."""
    rows = [(i, i % 2, 1 + i % 3, i) for i in range(20)]
    df = spark.createDataFrame(rows, "at long, k int, times int, plus int")
    fold = Fold({"a": 0, "b": 5}, {"a": F.col("times"), "b": F.col("plus")},
                lambda x, y: {"a": x["a"] * y["a"], "b": x["b"] * y["a"] + y["b"]})
    state, want = {0: 5, 1: 5}, {}
    for at, key, times, plus in rows:
        state[key] = state[key] * times + plus
        want[at] = state[key]
    assert {r["at"]: r["b"] for r in fold_scan(df, ["k"], "at", fold, span=4).collect()} == want


def test_fold_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "at long, k int, v int")
    assert fold_scan(df, ["k"], "at", bounded_below(F.col("v"))).count() == 0


def _rows(table, **kw):
    return sorted(map(tuple, table.read(**kw).collect()))


def test_readers_keep_the_version_that_they_began_with(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], buckets=4)
    assert table.version() is None and table.read_or("k string, n int").count() == 0
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int"))
    reading = table.read()
    table.upsert(spark.createDataFrame([("b", 3), ("c", 4)], "k string, n int"))
    assert sorted(map(tuple, reading.collect())) == [("a", 1), ("b", 2)]
    assert _rows(table) == [("a", 1), ("b", 3), ("c", 4)] and _rows(table, version=0) == [("a", 1), ("b", 2)]
    assert [tuple(r) for r in table.get("b").collect()] == [("b", 3)] and table.get("zz").count() == 0


def test_a_failed_write_is_never_seen(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.upsert(spark.createDataFrame([("a", 1)], "k string, n int"))
    broken = spark.createDataFrame([("a", 5), ("b", 6)], "k string, n int").withColumn(
        "n", F.when(F.col("k") == "b", F.raise_error(F.lit("made to fail"))).otherwise(F.col("n")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(broken)
    assert table.version() == 0 and _rows(table) == [("a", 1)]


def test_deletes_replays_and_compaction(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], buckets=3, max_parts=3)
    for batch in range(8):
        rows = spark.createDataFrame([(batch % 3, batch, batch == 4)], "k int, n int, gone boolean")
        for _ in range(2):  # the second time the batch is committed already
            table.upsert(rows.drop("gone") if batch != 4 else rows.drop("gone"), deleted=F.lit(batch == 4), batch=batch)
    assert table.version() == 7 and table.last_batch() == 7
    assert _rows(table) == [(0, 6), (1, 7), (2, 5)] and _rows(table, version=4) == [(0, 3), (2, 2)]


def test_two_commits_at_once_cannot_both_win(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.upsert(spark.createDataFrame([(1, 1)], "k int, n int"))
    late = KeyedTable(spark, f"{scratch}/t", ["k"])
    seen = late._commit()
    late._commit = lambda version=None: seen  # a writer that has not seen the next commit
    table.upsert(spark.createDataFrame([(1, 2)], "k int, n int"))
    with pytest.raises(Exception, match="exist"):
        late.upsert(spark.createDataFrame([(1, 3)], "k int, n int"))
    assert _rows(table) == [(1, 2)]
