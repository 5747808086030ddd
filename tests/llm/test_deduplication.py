"""Near duplicates and repeated passages against brute-force versions, on small made-up texts."""

import hashlib
import random
import re

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keyedflow.llm import components, simhash, suffixes, windows

SCHEMA = "doc_id long, text string, spans string, bucket int"  # extra columns whose names clash


def made_up_docs() -> list[tuple]:
    """Random texts with shared passages, copies, ties and odd rows."""
    r = random.Random(7)
    vocabulary = ["ab", "né", "词", "x" * 30, "the", "of", "zebra", "Σ", "🙂", "end."]
    passage = " ".join(r.choices(vocabulary, k=40))
    texts = [" ".join(r.choices(vocabulary, k=r.choice([0, 3, 25, 80]))) for _ in range(60)]
    texts = [t + " \n" + passage if i % 7 == 0 else t for i, t in enumerate(texts)]
    texts += [texts[5], texts[7], passage + " " + passage, None, "", " \t ", "=" * 3000, "=" * 2999 + "-", "word " * 5000]
    return [(i * 3 % 211, t, "x", 1) for i, t in enumerate(texts)]


def test_strings_of_earlier_documents(spark):
    docs = made_up_docs()
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        own = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = bytearray(len(data))
        for p, part in enumerate(own):
            if part in seen:
                gone[p:p + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[doc_id] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    found = suffixes.remove_earlier_strings(spark.createDataFrame(docs, SCHEMA).repartition(5), keep=["bucket"]).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want
    assert {r.bucket for r in found} == {1}


def test_suffix_family_with_several_levels():
    r = np.random.default_rng(4)
    sizes = [1600, 500, 150, 40, 700, 10]
    keys, docs = r.integers(0, 2500, sum(sizes)).astype("S8"), r.integers(0, 300, sum(sizes))
    family, at, most = suffixes.SuffixFamily(len(keys)), 0, 0
    for size in sizes:
        refs = np.arange(at, at + size)
        family.add(keys[refs], docs[refs], refs)
        at, most = at + size, max(most, len(family.levels))
    first = {}
    for key, doc in zip(keys, docs):
        first[key] = min(doc, first.get(key, doc))
    assert most >= 3 and family.matched.tolist() == [doc > first[key] for key, doc in zip(keys, docs)]


def test_copies_of_whole_runs_stay_out_of_the_index():
    """The same text sent by two tasks: only the earlier document's strings are left to compare."""
    r = random.Random(5)
    text = "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=2000)).encode()
    sent = [suffixes.SentRuns(suffixes.zstandard.decompress(row.as_py()), 50)
            for doc_id in (8, 3, 8) for batch in suffixes.deal_strings([(doc_id, text)], 50, 1) for row in batch["runs"].drop_null()]
    assert [runs.count.sum() for runs in sent] == [1951] * 3
    assert [set(equal.tolist()) for equal in suffixes.settle_equal_runs(sent)] == [{True}, {False}, {True}]


def test_strings_with_a_common_piece_are_spread(spark):
    """A phrase in every text, amid others: its strings must not all meet in one place."""
    r = random.Random(1)
    noise = lambda: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=60))
    texts = [noise() + " a phrase of more than thirty letters " + noise() for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:50])), "doc_id long, text string").repartition(3)
    data, begin, end = suffixes._joined([(i, t.encode()) for i, t in enumerate(texts)])
    largest = lambda runs: np.bincount(np.unique(runs[2], return_inverse=True)[1], runs[1]).max()
    crowded = suffixes.crowded_pieces(docs, 50, 1000, len(data) * 2)
    assert largest(suffixes.text_runs(data, begin, end, 50)) > 5000
    assert largest(suffixes.text_runs(data, begin, end, 50, crowded)) <= 1000
    spans = suffixes.earlier_strings(docs, 50, most=1000).collect()
    gone = {(x.doc_id, p) for x in spans for a, b in zip(x.spans[::2], x.spans[1::2]) for p in range(a, b)}
    assert gone == {(2000 + i, p) for i in range(50) for p in range(len(texts[i]))}


@pytest.mark.parametrize("width", [20, 7])
def test_repeated_word_windows(spark, width):
    docs = made_up_docs()
    first, want = {}, {}
    for doc_id, text, *_ in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [0] * len(words)
        for p in range(len(words) - width + 1):
            if first.setdefault(tuple(words[p:p + width]), (doc_id, p)) != (doc_id, p):
                gone[p:p + width] = [1] * width
        want[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = windows.remove_repeated_windows(spark.createDataFrame(docs, SCHEMA).repartition(5), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want


def test_windows_with_common_words_are_spread(spark):
    """A phrase in every text, amid others: its windows must not all meet in one place."""
    r = random.Random(1)
    noise = lambda: " ".join(str(r.random()) for _ in range(20))
    texts = [noise() + " a phrase of more than eleven words that all of the texts hold " + noise() for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:50])), "doc_id long, text string").repartition(3)
    *_, words, at = windows._hashed([(i, t.encode()) for i, t in enumerate(texts)], 20)
    largest = lambda values: np.unique(values[at], return_counts=True)[1].max()
    crowded = windows.crowded_runs(docs, 20, 500, 2 * sum(map(len, texts)))
    assert largest(windows.window_values(words, 20)) > 1500
    assert largest(windows.window_values(words, 20, crowded)) <= 500
    spans = windows.repeated_windows(docs, 20, most=500).collect()
    gone = {(x.doc_id, p) for x in spans for a, b in zip(x.spans[::2], x.spans[1::2]) for p in range(a, b)}
    assert gone == {(2000 + i, p) for i in range(50) for p in range(len(texts[i].split()))}


def slow_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_all_near_fingerprints_are_paired(spark, max_bits):
    r = random.Random(max_bits)
    values = {r.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for bits in range(8):
            values.add(value ^ sum(1 << b for b in r.sample(range(64), bits)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    found = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()
    assert len(found) == len(want) and {tuple(p) for p in found} == want


def test_near_duplicate_groups(spark):
    docs = [(i, t) for i, t, *_ in made_up_docs()] + [(None, "alone"), (None, "the end"), (4, "the end")]
    found = simhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    prints = {r.fingerprint & (2**64 - 1) for r in found}
    assert prints == {slow_simhash(t) for _, t in docs}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {}
    for doc_id, text in docs:
        if doc_id is not None:
            key = group[slow_simhash(text)]
            smallest[key] = min(doc_id, smallest.get(key, doc_id))
    assert all(r.component_id == smallest.get(group[r.fingerprint & (2**64 - 1)]) for r in found)
    assert len(found) == len(docs)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.remove_earlier_strings(empty).count() == 0
    assert windows.remove_repeated_windows(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_rows_with_one_id_and_no_id(spark):
    text = "a passage of more than fifty bytes that several rows of the table repeat"
    rows = [(1, text), (1, text), (1, text + "!"), (None, text), (2, text)]
    found = suffixes.remove_earlier_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (1, 0), (2, len(text))]


def test_more_buckets_hardly_send_more_windows():
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(5000)]
    group = [(i, " ".join(r.choices(vocabulary, k=400)).encode()) for i in range(2000)]
    few, many = (sum(c.nbytes for batch in windows.deal_windows(group, 20, n) for c in batch.columns) for n in (100, 10_000))
    assert many < 1.5 * few


def test_variants_of_fingerprints_are_not_broadcast(spark):
    """A few fingerprints look small enough to broadcast, but each has 66 variants."""
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.near_pairs(prints, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_join_of_near_duplicates_is_broadcast(spark, monkeypatch):
    """Tables with a row per document, fingerprint or link grow with the input, however small they look here."""
    plans = []

    def keep(df, name=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(components, "stored", keep)
    monkeypatch.setattr(simhash, "stored", keep)
    rows = [(i, text, "en", "made up", len(text)) for i, text in [(1, "some words"), (2, "some words"), (3, "others")]]
    docs = spark.createDataFrame(rows, corpus_pipeline.COLUMNS)
    assert {r.doc_id for r in keep(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")).collect()} == {1, 3}
    assert sum("SortMergeJoin" in plan for plan in plans) >= 3 and not any("Broadcast" in plan for plan in plans)
