"""Importance resampling: draw the documents that look most like a target corpus.

Texts are bags of hashed word runs. The share of each bucket in the target and in the corpus
gives its gain, a document's weight is the mean gain of its features, and adding Gumbel noise
to the weights turns "take the highest" into a draw without replacement in their proportion.

Features are hashed with CRC-32, many at a time: the distinct features of a group of texts are
laid out as byte matrices, one for each length, and every matrix takes one table step per
column. The buckets then go back to where each feature occurs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.byte_runs import byte_class, runs
from keyedflow.llm.common import stored

GROUP_BYTES = 4 << 20
_WORD = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")  # of lower-cased text: digits, a-z, all beyond ASCII
_LONG = 1024  # bytes from which a feature is hashed by itself, as few others share its length


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, from the polynomial in reversed bit order."""
    table = np.arange(256, dtype="u4")
    for _ in range(8):
        table = np.where(table & 1, 0xEDB88320 ^ (table >> 1), table >> 1).astype("u4")
    return table


_CRC = _crc_table()


def crc32_all(features: pa.Array) -> np.ndarray:
    """CRC-32 of every value of a large binary array."""
    offsets = np.frombuffer(features.buffers()[1], "i8")[features.offset:features.offset + len(features) + 1]
    data = np.frombuffer(features.buffers()[2] or b"", "u1")
    sizes, out = np.diff(offsets), np.zeros(len(features), "u4")
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    for length, members in zip(lengths.tolist(), np.split(order, first[1:])):
        if length >= _LONG:
            out[members] = [zlib.crc32(data[offsets[m]:offsets[m] + length]) for m in members]
            continue
        matrix = data[offsets[members][:, None] + np.arange(length)]
        crc = np.full(len(members), 0xFFFFFFFF, "u4")
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[members] = ~crc
    return out


def _joined(words: pa.Array, left: np.ndarray, right: np.ndarray) -> pa.Array:
    """``words[left]``, a space and ``words[right]`` for parallel arrays of places."""
    # Three values a feature in one flat array; its offsets are those of every third.
    spaces = pa.array([b" "], pa.large_binary())
    places = np.stack([left, np.full(len(left), len(words)), right], axis=1).ravel()
    parts = pa.concat_arrays([words, spaces]).take(pa.array(places))
    offsets = np.frombuffer(parts.buffers()[1], "i8")[:len(parts) + 1:3].copy()
    return pa.Array.from_buffers(pa.large_binary(), len(left), [None, pa.py_buffer(offsets), parts.buffers()[2]])


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The buckets of each text's words and pairs of neighbouring words, and its number of words."""
    words, _, _, place = runs([t.lower() for t in texts], _WORD)
    coded = words.dictionary_encode()
    word = coded.indices.to_numpy().astype("i8")
    of_word = (crc32_all(coded.dictionary) % buckets)[word]
    pairs = np.flatnonzero(place[1:] == place[:-1])
    distinct, which = np.unique(word[pairs] * max(1, len(coded.dictionary)) + word[pairs + 1], return_inverse=True)
    left, right = np.divmod(distinct, max(1, len(coded.dictionary)))
    of_pair = (crc32_all(_joined(coded.dictionary, left, right)) % buckets)[which]
    n_words = np.bincount(place, minlength=len(texts))
    n_pairs = np.maximum(n_words - 1, 0)
    by_word, by_pair = (np.split(b.astype("<u4"), np.cumsum(n)[:-1]) for b, n in ((of_word, n_words), (of_pair, n_pairs)))
    return [np.concatenate(both) for both in zip(by_word, by_pair)], n_words


def hashed_features(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, ``n_words`` and the buckets of all features (little-endian 32-bit) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _groups(batches):
            found, n_words = feature_buckets(texts, buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n_words.astype("i8")), pa.array([f.tobytes() for f in found], pa.binary())],
                names=["doc_id", "n_words", "buckets"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id long, n_words long, buckets binary")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= GROUP_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one sum a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = np.zeros(buckets, "i8")
    for row in features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in target and source, rounded down."""
    buckets, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())])


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), "<u4") for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(f) for f in found], pa.int64()),
                 pa.array([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, *, buckets: int = 10_000, least_words: int = 20,
             percent: int = 25, seed: int = 7) -> DataFrame:
    """Rank the ``percent`` of ``docs`` (doc_id, text) drawn for their likeness to ``target`` (text).

    Only documents of ``least_words`` or more take part. All are returned: ``rank`` counts the
    drawn ones from 1, ties going to the smaller doc_id, and is null for the others.

    The noise comes from ``seed`` and doc_id, so a run can be repeated. A null text has no words
    and weight 0. Rows without a doc_id count as source text but have no score and are never
    drawn; rows that share one have the same noise and are each ranked.
    """
    features = stored(hashed_features(docs, buckets), "hashed-features")
    wanted = hashed_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = stored(_weights(features, gains).withColumn("score", F.col("weight") + gumbel), "resampling-scores")
    takes_part = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    return _ranked(scored, takes_part, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, takes_part: Column, percent: int) -> DataFrame:
    """All rows, with the ``rank`` of the highest ``percent`` of those that take part.

    Scores are whole thousandths in a narrow range however many rows there are. A row's rank is
    the number of rows with a higher score plus its place among equals, so no task orders all.
    """
    sizes = scored.where(takes_part).groupBy("score").agg(F.count("*").alias("n"))
    drawn = percent * sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before")).where(F.col("before") < drawn)
    placed = scored.join(F.broadcast(before), "score", "left")
    reached = takes_part & F.col("before").isNotNull()
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.where(reached).withColumn("rank", place.cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        placed.where(~reached).withColumn("rank", F.lit(None).cast("long")))
