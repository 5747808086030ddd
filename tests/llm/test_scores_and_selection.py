"""Filter audits, byte-model scores and resampling against brute-force versions."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyedflow.llm import context_tree, filter_audit, resampling
from keyedflow.llm.byte_runs import byte_class, runs

LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (1, LONG, "en"), (2, LONG, "en"), (3, LONG + " #", "en"), (4, "A B C", "de"), (5, None, "de"), (6, "", None),
    (7, "same same " * 80, ""), (8, LONG.upper(), "en"), (9, "été ÉTÉ\ttab\x0bx", "fr"), (10, LONG, "fr"),
    (11, "x" * 5000 + " y", "fr"), (None, LONG, "en"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (8, 1, 0), (8, 0, 0), (5, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string, lang string")


def _fails(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in TEXTS)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy,
    }


def test_filter_audit_equals_running_every_order(spark, docs):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.text_facts(docs, labels), filter_audit.TEXT_FILTERS).collect()
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    want, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {lang or "" for _, _, lang in TEXTS}:
            left = [(i, _fails(i, t)) for i, t, lang in TEXTS if (lang or "") == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [d for d in left if d[1][name]]
                redundant = sum(f[name] for _, f in gone)
                unique = sum(f[name] and sum(f.values()) == 1 for _, f in left + gone)
                left, gone = [d for d in left if not d[1][name]], gone + out
                want[part, order, step] = (len(left), len(out), redundant, unique, sum(i in good for i, _ in out),
                                           sum(i in toxic for i, _ in out))
                shapley[part, name] += len(out)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got) and len(got) == len(want)


def test_filter_audit_of_nothing_is_empty(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.text_facts(docs.limit(0), labels), filter_audit.TEXT_FILTERS).count() == 0


def _tree_probability(training: list[bytes], texts: list[bytes]) -> list[float]:
    """Context-tree weighting as its recursive definition says, for texts scored by a fixed model."""
    depth, edge = context_tree.DEPTH, bytes([context_tree.EDGE])
    counts = Counter()

    def decisions(text):
        data = edge * depth + text + edge
        for i in range(depth, len(data)):
            for bit in range(8):
                yield data[i - depth:i], (bit, data[i] >> (8 - bit)), (data[i] >> (7 - bit)) & 1

    for text in training:
        for context, node, one in decisions(text):
            for length in range(depth + 1):
                counts[context[depth - length:], node, one] += 1
    longer = {}
    for context, node, _ in counts:
        if context:
            longer.setdefault((context[1:], node), set()).add(context)

    def log_kt(zeros, ones):
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def achieved(context, node):
        own = log_kt(counts[context, node, 0], counts[context, node, 1])
        if len(context) == depth:
            return own, 0.0
        below = sum(mixed(c, node) for c in longer.get((context, node), ()))
        return own, below

    def mixed(context, node):
        own, below = achieved(context, node)
        return own if len(context) == depth else np.logaddexp(own, below) - math.log(2)

    def chance(context, length, node, one):
        here = context[depth - length:]
        zeros, ones = counts[here, node, 0], counts[here, node, 1]
        estimate = ((ones if one else zeros) + .5) / (zeros + ones + 1)
        if length == depth:
            return estimate
        own, below = achieved(here, node)
        weight = 1 / (1 + math.exp(below - own))
        return weight * estimate + (1 - weight) * chance(context, length + 1, node, one)

    return [sum(math.log10(chance(c, 0, n, o)) for c, n, o in decisions(t)) for t in texts]


def test_byte_model_equals_its_recursive_definition(spark):
    texts = ["abra cadabra", "abra abra", "cadabra!", "", None, "été Abra", "abra cadabra", "zz"]
    rows = spark.createDataFrame([(i % 7, t, i in (2, 5, 7)) for i, t in enumerate(texts)], "doc_id long, text string, out boolean")
    got = context_tree.score_texts(rows, F.col("out")).collect()
    data = [(t or "").encode().lower() for t in texts]
    training = [d for i, d in enumerate(data) if i not in (2, 5, 7)]
    assert np.allclose(sorted(r.score for r in got), sorted(_tree_probability(training, data)), atol=1e-6)
    tokens = Counter(w for d in training for w in [*d.split(), None])
    size, kinds = sum(tokens.values()), len(tokens)
    base = sorted(sum(math.log10((tokens[w] + 1) / (size + kinds + 1)) for w in [*d.split(), None]) for d in data)
    assert np.allclose(sorted(r.base_score for r in got), base) and {r.train_tokens for r in got} == {size}
    assert sorted((r.n_tokens, r.n_known) for r in got) == sorted(
        (len(d.split()) + 1, sum(tokens[w] > 0 for w in [*d.split(), None])) for d in data)


def test_byte_model_without_texts_or_training(spark, docs):
    assert context_tree.score_texts(docs.limit(0), F.lit(False)).count() == 0
    row = context_tree.score_texts(docs.where("doc_id = 4"), F.lit(True)).first()
    assert row.bits_per_byte == pytest.approx(8) and row.train_tokens == 0 and row.n_known == 0


def test_byte_model_predicts_held_out_texts_better_than_shuffled_ones(spark):
    rng = np.random.default_rng(3)
    parts = ["tion", "er", "the", "ing", "ou", "st", "an"]
    text = [" ".join("".join(rng.choice(parts, 3)) for _ in range(60)) for _ in range(60)]
    mixed = ["".join(rng.permutation(list(t))) for t in text[:10]]
    rows = spark.createDataFrame([(i, t, i < 10 or i >= 60) for i, t in enumerate(text + mixed)], "doc_id long, text string, out boolean")
    bits = {r.doc_id: r.bits_per_byte for r in context_tree.score_texts(rows, F.col("out")).collect()}
    assert max(bits[i] for i in range(10)) < 2 < min(bits[i] for i in range(60, 70))


def test_runs_are_the_words_of_each_text():
    texts = [b"", b" a  bc", "é x\n".encode(), b"", b"end"]
    words, starts, ends, place = runs(texts, byte_class(rb"[^\x20\x09-\x0D]"))
    want = [(w, i) for i, t in enumerate(texts) for w in re.findall(rb"[^\x20\x09-\x0D]+", t)]
    assert list(zip(words.to_pylist(), place.tolist())) == want
    joined = b" ".join([*texts, b""])
    assert [joined[s:e] for s, e in zip(starts, ends)] == words.to_pylist()


def test_crc_matrices_equal_zlib():
    rng = np.random.default_rng(1)
    values = [rng.bytes(n) for n in [0, 1, 1, 5, 5, 5, 40, 1023, 1024, 3000]] + [b"", b"\xff" * 5]
    assert resampling.crc32_all(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]


def _resampled(rows, target):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = [(i, *features(t)) for i, t in rows]
    source, wanted = Counter(b for _, _, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    s_all, t_all = source.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000)))) for b in source}
    out = []
    for i, n_words, f in found:
        weight, score = sum(gain[b] for b in f) // len(f) if f else 0, None
        if i is not None:
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296)))
        out.append([i, len(f), weight, score, None, n_words])
    part = sorted((r for r in out if r[5] >= 20 and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(part[:25 * len(part) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


def test_resampling_equals_a_plain_version(spark, docs):
    rng = np.random.default_rng(5)
    rows = [(i, t) for i, t, _ in TEXTS] + [
        (100 + i, " ".join(rng.choice(["Alpha", "beta", "Été", "x1", "y-z", "nul\x00l"], rng.integers(15, 60)))) for i in range(60)]
    target = ["beta beta x1 beta", None, "Alpha"]
    got = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"),
                              spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == _resampled(rows, target)


def test_resampling_of_nothing_is_empty(spark, docs):
    assert resampling.resample(docs.limit(0), docs).count() == 0
    none = resampling.resample(docs.where("doc_id = 5"), docs.limit(0)).first()
    assert (none.n_features, none.weight, none["rank"]) == (0, 0, None)
