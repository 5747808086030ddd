"""Streaming jobs equal their batch versions, across many micro-batches and a restart.

Each topic is split by log_offset into files with increasing modification times and
read one file per micro-batch; the query is stopped after the first half of the files
and restarted from its checkpoint once the rest have arrived.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyedflow.plans import  words
from keyedflow.sources.keyed_table import KeyedTable
from keyedflow.streaming import jobs
from keyedflow.streaming.joined import join_streams
from keyedflow.streaming.per_key import process_by_key
from keyedflow.streaming.runner import read_batches, run_until_processed
from keyedflow.streaming.running_totals import append_running_totals

TABLES = ["rating_messages", "text_lines", "contributor_messages", "profile_updates", "left_records", "right_records", "number_records"]
PARTS = 4


def _split(src_root, dst_root, name, first_half: bool):
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    table = table.sort_by("log_offset")
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // PARTS for i in range(PARTS + 1)]
    chosen = range(0, PARTS // 2) if first_half else range(PARTS // 2, PARTS)
    for i in chosen:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _run_twice(spark, job, src, dst, scratch):
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    job(spark, dst, out=out, checkpoint=ckpt, max_files_per_trigger=1)
    for t in TABLES:
        _split(src, dst, t, first_half=False)
    return job(spark, dst, out=out, checkpoint=ckpt, max_files_per_trigger=1)


def test_a_late_record_joins_nothing_even_if_its_partner_comes_later(spark, tmp_path):
    """Made-up records: the second left one is a day and a second behind the first."""
    day, schema = 86_400, "key int, log_offset long, ts timestamp, value string"
    sides = {"left": [(1, 1, 2 * day, "a"), (1, 2, day - 1, "late"), (1, 3, day, "b"), (None, 4, day, "c")],
             "right": [(1, 1, day, "x"), (1, 2, 2 * day - 2, "y"), (1, 3, 2 * day + 3, "z")]}
    streams = []
    for name, rows in sides.items():
        made = spark.createDataFrame(rows, "key int, log_offset long, s long, value string")
        made.selectExpr("key", "log_offset", "timestamp_seconds(s) as ts", "value").write.parquet(str(tmp_path / name))
        streams.append(spark.readStream.schema(schema).parquet(str(tmp_path / name)))
    got = join_streams(*streams, 2000, how="inner", keep_ms=day * 1000, late_ms=day * 1000,
                       out=str(tmp_path / "out"), checkpoint=str(tmp_path / "checkpoint"))
    assert sorted((r.left_value, r.right_value) for r in got.collect()) == [("a", "y")] + [("b", "x")]


def test_a_rule_of_the_users_own_may_emit_any_number_of_rows(spark, tmp_path):
    """Every record is emitted as often as its key was seen before, from a made-up topic with copies."""
    folder = str(tmp_path / "topic")
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (3, "a"), (5, "a")], "log_offset long, k string").write.parquet(folder)

    def rule(state, record):
        seen = state[0] if state else 0
        return (seen + 1,), [(record.k, record.log_offset)] * seen

    stream = spark.readStream.schema("log_offset long, k string").parquet(folder)
    rows = process_by_key(stream, "k", rule, order="log_offset", state="seen long", output="k string, log_offset long")
    out = str(tmp_path / "out")
    run_until_processed(rows.writeStream.format("parquet").option("path", out), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [("a", 3), ("a", 5), ("a", 5)]


def test_a_rule_sees_each_record_once_and_in_order(spark, tmp_path):
    """A made-up topic in two micro-batches, out of order, with copies in both and texts left out."""
    folder = tmp_path / "topic"
    folder.mkdir()
    for i, part in enumerate([[(5, "a", "e"), (1, "a", None), (3, "a", "c"), (3, "a", "c"), (2, "b", None)],
                              [(3, "a", "c"), (8, "a", "h"), (7, "a", None), (2, "b", None)]]):
        offsets, keys, texts = (list(column) for column in zip(*part))
        pq.write_table(pa.table({"log_offset": offsets, "k": keys, "text": pa.array(texts, pa.string())}), folder / f"{i}.parquet")
        os.utime(folder / f"{i}.parquet", (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))

    def rule(state, record):
        seen = (state[0] if state else "") + (record.text or "-")
        return (seen,), [(record.k, record.log_offset, seen)] if record.log_offset != 2 else []

    stream = spark.readStream.schema("log_offset long, k string, text string").option("maxFilesPerTrigger", "1").parquet(str(folder))
    rows = process_by_key(stream, "k", rule, order="log_offset", state="seen string", output="k string, log_offset long, seen string")
    out = str(tmp_path / "out")
    run_until_processed(rows.writeStream.format("parquet").option("path", out), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [
        ("a", 1, "-"), ("a", 3, "-c"), ("a", 5, "-ce"), ("a", 7, "-ce-"), ("a", 8, "-ce-h")]


def test_running_totals_split_a_key_into_spans_and_skip_committed_batches(spark, tmp_path):
    totals, out = KeyedTable(spark, str(tmp_path / "totals"), ["k"]), str(tmp_path / "out")
    rows = [(i, "hot" if i % 4 else "cold", i) for i in range(40)]
    for batch_id, part in enumerate([rows[:25], rows[20:]]):  # the second batch brings copies again
        batch = spark.createDataFrame(part, "log_offset long, k string, v long")
        for _ in range(2):
            append_running_totals(batch, batch_id, totals, out, order=["log_offset"], amount="v", total="sum", span=6)
    sums, want = {}, []
    for at, key, value in rows:
        sums[key] = sums.get(key, 0) + value
        want.append((key, at, sums[key]))
    assert sorted(tuple(r)[:3] for r in read_batches(spark, out, totals.last_batch()).collect()) == sorted(want)
    assert {r.k: r["sum"] for r in totals.read().collect()} == sums
