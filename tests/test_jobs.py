"""Jobs that write outputs: text side outputs, fan-out folders, keyed tables."""

import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyedflow.plans import contributors, numbers, text, words
from keyedflow.sources.keyed_table import KeyedTable


def test_lines_end_in_crlf_and_each_run_appends_its_own(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "lines")
    count = numbers.for_each_lines(spark, root, out=out).count()
    numbers.for_each_lines(spark, root, out=out)
    data = b"".join(
        open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.startswith("part-")
    )
    lines = data.split(b"\r\n")
    assert lines[-1] == b""
    assert len(lines) - 1 == 2 * count > 0
    assert all(line.startswith(b"Saw input value line '") for line in lines[:-1])


def _topic(path, rows, value):
    """Append a slice to a made-up topic."""
    os.makedirs(path, exist_ok=True)
    columns = list(zip(*rows))
    types = [pa.int64(), pa.int32(), pa.timestamp("us", "UTC"), *value]
    names = ["log_offset", "topic_partition", "ts", "key", "value"]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names), f"{path}/{rows[0][0]}.parquet")


def test_copy_goes_on_where_it_stopped(spark, scratch):
    topic, places = f"{scratch}/text_lines.parquet", {"out": f"{scratch}/out", "checkpoint": f"{scratch}/checkpoint"}
    first = [(1, 0, 10, None, " a "), (2, 1, 5, "k", None), (3, 0, 10, "k", "É")]
    _topic(topic, first, [pa.string(), pa.string()])
    assert text.passthrough_copy(spark, scratch, **places).count() == 3
    assert text.passthrough_copy(spark, scratch, **places).count() == 3
    _topic(topic, [(4, 0, 1, "k", "")], [pa.string(), pa.string()])
    copied = text.passthrough_copy(spark, scratch, **places).select("log_offset", "topic_partition", "key", "value").collect()
    assert sorted(map(tuple, copied)) == [(1, 0, None, " a "), (2, 1, "k", None), (3, 0, "k", "É"), (4, 0, "k", "")]


def test_counts_and_sums_can_be_read_by_key(spark, scratch):
    rows = [(1, 0, 1, 7, 5), (2, 0, 2, 7, -8), (2, 0, 2, 7, -8), (3, 0, 3, None, 1), (4, 0, 4, 9, None), (5, 0, 5, 9, 2**31 - 1), (6, 0, 6, 9, 1)]
    _topic(f"{scratch}/number_records.parquet", rows, [pa.int32(), pa.int32()])
    numbers.count_per_key(spark, scratch, table=f"{scratch}/counts")
    updates = numbers.sum_per_key_updates(spark, scratch, out=f"{scratch}/updates", table=f"{scratch}/sums")
    assert KeyedTable(spark, f"{scratch}/counts", ["key"]).get(7).first()["count"] == 2
    assert KeyedTable(spark, f"{scratch}/sums", ["key"]).get(9).first()["total"] == 2**31
    want = [(1, 7, 5), (2, 7, -3), (5, 9, 2**31 - 1), (6, 9, 2**31)]
    for written in (updates, spark.read.parquet(f"{scratch}/updates")):
        assert sorted(map(tuple, written.select("log_offset", "key", "total").collect())) == want


def test_word_changelog_keeps_the_latest_count_for_two_days(spark, scratch):
    hour = 3_600_000_000
    rows = [(1, 0, 1 * hour, None, "old new"), (2, 0, 60 * hour, None, "new, new"), (3, 0, 59 * hour, None, "other new")]
    _topic(f"{scratch}/text_lines.parquet", rows, [pa.string(), pa.string()])
    table = words.word_count_materialized(spark, scratch, table=f"{scratch}/words", changelog=f"{scratch}/changelog")
    assert {tuple(r) for r in table.collect()} == {("old", 1), ("new", 4), ("other", 1)}
    kept = KeyedTable(spark, f"{scratch}/words", ["word"])
    assert kept.get("new").first()["count"] == 4 and kept.get("absent").count() == 0
    changelog = spark.read.parquet(f"{scratch}/changelog").select("word", "count", "log_offset")
    assert sorted(map(tuple, changelog.collect())) == [("new", 4, 3), ("other", 1, 3)]


def test_records_pass_through_the_chosen_partition_to_the_final_topic(spark, scratch):
    _topic(f"{scratch}/left_records.parquet", [(1, 0, 1, 4, " 7"), (2, 0, 2, 5, None)], [pa.int32(), pa.string()])
    text.through_partitioned(spark, scratch, partition_of=lambda key, value: key % 2, between=f"{scratch}/between", out=f"{scratch}/final")
    assert {d for d in os.listdir(f"{scratch}/between") if "=" in d} == {"out_partition=0", "out_partition=1"}
    final = spark.read.parquet(f"{scratch}/final").select("log_offset", "value", "out_partition")
    assert sorted(map(tuple, final.collect())) == [(1, " 7 Through", 0), (2, "null Through", 1)]


def test_fan_out_writes_each_output_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "split")
    numbers.split_by_threshold_job(spark, root, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("output=")) == ["output=above", "output=rest"]
    back = spark.read.parquet(out)
    assert back.count() == numbers.number_records(spark, root).count()
    assert back.where((F.col("output") == "above") & ~(F.col("value") > 5)).count() == 0


def test_branch_writes_two_folders(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "branches")
    text.branch_odd_even_job(spark, root, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("branch=")) == ["branch=even", "branch=odd"]


def test_seen_report_lines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = contributors.contributor_seen_report(spark, root).orderBy("log_offset").collect()
    counts = {}
    for r in rows:
        counts[r.key] = counts.get(r.key, 0) + 1
        assert r.line == f"key {r.key} has been seen {counts[r.key]} times"
