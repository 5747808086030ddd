"""Removal of passages that occur earlier in the corpus, by hashed word windows.

Every window of ``width`` consecutive words gets a rolling (Rabin-Karp) hash, and Spark
deals the hashes to buckets, where equal ones meet. Windows that share a run of words too common
for one bucket are counted first and spread by longer runs, or by the whole window. All but the earliest occurrence of a
window are repeats; repeats that overlap or touch merge into maximal intervals.

A task first settles repeats among its own documents and sends each window once, so a
passage in a third of all documents reaches its bucket once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from keyedflow.llm.common import among, bucket_count, crowded_values, from_steps, group_steps, join_parts, keyed_texts, split_parts
from keyedflow.llm.spans import SPANS, any_buckets, covered, span_rows, text_tag, with_spans
from keyedflow.llm.suffixes import window_minimum

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd multipliers of the two rolling hashes
_NAMES = ["bucket", "doc_id", "tag", "spans", "hashes", "places"]
_SENT = "bucket long, doc_id long, tag long, spans array<int>, hashes binary, places binary"
GRAM_WORDS = 5
BUCKET_BYTES = 8 << 20
BATCH_BYTES = 10 << 20


def rolling_hash(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash of every run of ``width`` word hashes, modulo 2 ** 64, by doubling the run length."""
    done, length, power = None, 0, 1
    part, size = words, 1
    base %= 1 << 64
    step = base
    while True:
        if width & size:
            if done is None:
                done, length = part, size
            else:  # the runs built so far stand to the right of this part
                n = len(words) - length - size + 1
                done = part[:n] * np.uint64(power) + done[size:size + n]
                length += size
            power = power * step % (1 << 64)
        if 2 * size > width:
            return done
        n = len(part) - size
        part = part[:n] * np.uint64(step) + part[size:size + n]
        step = step * step % (1 << 64)
        size *= 2


def window_values(words: np.ndarray, width: int, crowded: Sequence[np.ndarray] = (), way: int = 0) -> np.ndarray:
    """A number for every window: of its smallest hashed run of up to five words.

    Equal windows agree in it, and so do most neighbours: a repeated passage then lies in a
    few buckets and not in as many as it has windows. Windows whose number is among the first
    of the ``crowded`` ones get that of a longer run (way 1), and if that is crowded too, of the
    whole window (way 2).
    """
    short = min(GRAM_WORDS, width)
    size = (short, max(short, width // 2), width)[way]
    grams = rolling_hash(words, size, _BASES[1])
    grams = grams ^ grams >> np.uint64(31)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    value = window_minimum((grams >> np.uint64(32)).astype("u4"), width - size + 1)
    for following, some in enumerate(crowded, way + 1):
        many = among(value, some)
        if many.any():
            value = np.where(many, window_values(words, width, way=following), value)
    return value


def _runs(ids: np.ndarray, tags: np.ndarray, start: np.ndarray, width: int) -> list[pa.Array]:
    """Span columns of windows in order of place, neighbouring windows as one span."""
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 1) | (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    return span_rows(ids[first], tags[first], start[first], start[last] + width)


def _repeats(hashes: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal one that starts earlier, by doc_id and then place."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    many = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) > 1 else order[:0]
    many = many[np.lexsort((start[many], doc_id[many], hashes[many]))]
    h, d, s = hashes[many], doc_id[many], start[many]
    new = np.ones(len(many), bool)
    new[1:] = h[1:] != h[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(many)), 0))
    out = np.zeros(len(hashes), bool)
    out[many] = (d != d[first]) | (s != s[first])
    return out


def _hashed(group: list[tuple[int, bytes]], width: int) -> tuple[np.ndarray, ...] | None:
    """(ids, tags, numbers of words, word hashes, places of windows) of the texts that have a window."""
    digest = xxhash.xxh64_intdigest
    ids, tags, sizes, values = [], [], [], []
    for doc_id, data in group:
        words = data.split()
        if len(words) >= width:
            ids.append(doc_id)
            tags.append(text_tag(data))
            sizes.append(len(words))
            values.append(np.array([digest(w) for w in words], "u8"))
    if not ids:
        return None
    sizes = np.array(sizes, "i8")
    inside = np.ones(sizes.sum(), bool)
    for back in range(1, width):
        inside[np.cumsum(sizes) - back] = False
    return np.array(ids, "i8"), np.array(tags, "i8"), sizes, np.concatenate(values), np.flatnonzero(inside)


def crowded_runs(docs: DataFrame, width: int, most: int, total_bytes: int) -> list[np.ndarray]:
    """Values of the runs of words, and of the longer ones, that are smallest in more than ``most`` windows."""
    def count(group: list[tuple[int, bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
        hashed = _hashed(group, width)
        if not hashed:
            return []
        *_, words, at = hashed
        _, first = np.unique(rolling_hash(words, width, _BASES[0])[at], return_index=True)
        return [(window_values(words, width, way=way)[at[first]], np.ones(len(first))) for way in (0, 1)]

    return crowded_values(docs, count, BATCH_BYTES, most, total_bytes)


def deal_windows(group: list[tuple[int, bytes]], width: int, buckets: int,
                 crowded: Sequence[np.ndarray] = ()) -> Iterator[pa.RecordBatch]:
    """What a group of texts sends to the buckets: spans of its own repeats, and every other window once.

    A bucket's windows bring along the ids of their own documents only, so what is sent
    hardly grows with the number of buckets.
    """
    hashed = _hashed(group, width)
    if not hashed:
        return
    ids, tags, sizes, words, at = hashed
    begin = np.cumsum(sizes) - sizes
    doc = np.repeat(np.arange(len(ids), dtype="i4"), sizes - width + 1)
    hashes = rolling_hash(words, width, _BASES[0])[at]
    bucket = window_values(words, width, crowded)[at].astype("u8") * np.uint64(_BASES[0]) >> np.uint64(24)
    bucket = (bucket % np.uint64(buckets)).astype("u4")
    del words, hashed
    start = at - begin[doc]
    known = _repeats(hashes, ids[doc], start)
    columns = _runs(ids[doc[known]], tags[doc[known]], start[known], width)
    n = len(columns[0])
    yield pa.RecordBatch.from_arrays(
        [any_buckets(n, tags, buckets), *columns, *[pa.nulls(n, pa.binary())] * 2], names=_NAMES)
    fresh = np.flatnonzero(~known)
    if not len(fresh):
        return
    fresh = fresh[np.argsort(bucket[fresh], kind="stable")]
    bucket, at, doc, hashes = bucket[fresh], at[fresh], doc[fresh], hashes[fresh]
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(fresh))
    # The documents of each bucket, in order of place.
    leads = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(bucket, prepend=-1) != 0))
    owners, lead_cuts = doc[leads], np.searchsorted(leads, cuts)
    pack = zstandard.ZstdCompressor(level=1).compress
    places = [pack(join_parts(*parts)) for parts in zip(
        group_steps(at, cuts, "<u4"), *(group_steps(column[owners], lead_cuts) for column in (ids, tags, begin)))]
    n = len(places)
    yield pa.RecordBatch.from_arrays([
        pa.array(bucket[cuts[:-1]].astype("i8")), *[pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int32()))],
        pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer((8 * cuts).astype("i4")), pa.py_buffer(hashes)]),
        pa.array(places, pa.binary())], names=_NAMES)


def repeated_windows(docs: DataFrame, width: int, most: int = BUCKET_BYTES // 8) -> DataFrame:
    """Spans, in words, of every window that also starts earlier in the corpus.

    Windows with one smallest run of words share a bucket where they are not more than ``most``.
    """
    buckets = bucket_count(docs, "text", BUCKET_BYTES)
    crowded = crowded_runs(docs, width, most, buckets * BUCKET_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in keyed_texts(batches, BATCH_BYTES):
            yield from deal_windows(group, width, buckets, crowded)

    def meet(table: pa.Table) -> pa.Table:
        unpack, out = zstandard.ZstdDecompressor().decompress, []
        known = table.filter(pa.compute.is_valid(table["spans"]))
        parts = []
        for row in table.filter(pa.compute.is_valid(table["hashes"])).select(["hashes", "places"]).to_pylist():
            places, *owners = split_parts(unpack(row["places"]))
            at, (ids, tags, begin) = from_steps(places, "<u4"), map(from_steps, owners)
            doc = np.searchsorted(begin, at, side="right") - 1
            parts.append((np.frombuffer(row["hashes"], "u8"), ids[doc], tags[doc], at - begin[doc]))
        if parts:
            hashes, ids, tags, start = map(np.concatenate, zip(*parts))
            hit = _repeats(hashes, ids, start)
            out = _runs(ids[hit], tags[hit], start[hit], width)
            out = [pa.Table.from_arrays(out, names=["doc_id", "tag", "spans"])]
        return pa.concat_tables([known.select(["doc_id", "tag", "spans"]), *out], promote_options="permissive")

    return docs.select("doc_id", "text").mapInArrow(send, _SENT).groupBy("bucket").applyInArrow(meet, SPANS)


def remove_repeated_windows(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove from every text the words of windows that also start earlier in the corpus.

    Returns doc_id, n_words, n_removed, kept_text (the other words joined by single spaces),
    kept_sha256 and removed (the maximal intervals, in words). Earlier means a smaller
    doc_id, or the same and an earlier start; windows are judged on the input, not on what is
    left. Rows that share an id count as one document. Rows without an id neither lose words
    nor make others lose any. A null or empty text has no words.
    """
    fields = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
                        ("kept_sha256", pa.string()), ("removed", pa.list_(pa.int32()))])

    def apply(data: bytes, spans: list | None) -> tuple:
        words = data.split()
        gone = covered(spans, len(words))
        kept = b" ".join([w for w, g in zip(words, gone) if not g] if spans else words)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view("i1"), [0]])))
        return len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest(), edges

    return with_spans(docs, repeated_windows(docs, width), apply, fields,
                      "n_words long, n_removed long, kept_text string, kept_sha256 string, removed array<int>")
