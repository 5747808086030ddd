"""Removal of byte strings that occur in earlier documents, with families of suffix arrays.

The suffix space is dealt to buckets by content: a string of ``width`` bytes belongs to the
bucket of its smallest hashed 8-byte piece, so equal strings meet wherever they stand.
Neighbouring strings mostly share that piece and travel as one run of text. Strings are
counted by piece first: those of a piece too common for one bucket are dealt by their smallest
longer piece, and where that is too common as well, by a hash of the whole string.

In its bucket, a run that an earlier document holds as a whole is settled by comparing the two,
and its strings stay out of the index. Every batch of the other runs gets a suffix array, ordered
by the suffixes' first ``width`` bytes. The array is merge-scanned against the levels of a
logarithmic family: where suffixes agree over the whole width, the later documents' ones are
matches and leave the index. What is left becomes a new level, and levels of equal size merge, so
a bucket keeps few arrays and each suffix is merged a logarithmic number of times.

A task first settles runs that repeat among its own documents and sends each once, so a
passage in a third of all documents reaches its bucket once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from keyedflow.llm.common import (
    among, bucket_count, crowded_values, from_steps, give_back_memory, group_steps, join_parts, keyed_texts, split_parts, tidy,
)
from keyedflow.llm.spans import SPANS, any_buckets, covered, span_rows, text_tag, with_spans

GRAM = 8
BUCKET_BYTES = 2 << 20
BATCH_BYTES = 16 << 20
BATCH_SUFFIXES = 1 << 18  # a suffix array is made of this many at least, where a bucket has them
_CHUNK = 1 << 20
_NAMES = ["bucket", "doc_id", "tag", "spans", "runs"]
_SENT = "bucket long, doc_id long, tag long, spans array<int>, runs binary"


def _mixed_grams(data: bytes | np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for the 8 bytes at every place."""
    grams = np.ndarray(len(data) - GRAM + 1, "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(29)
    return grams


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if width > size else values


def _string_hashes(grams: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes at every place, from hashes of two shorter strings that cover them."""
    size, out = GRAM, grams
    while size < width:
        step = min(size, width - size)
        out = out[:-step] * np.uint64(0x9FB21C651E98DF25 + 2 * size) + out[step:]
        size += step
    return out


def _string_values(grams: np.ndarray, width: int, way: int) -> np.ndarray:
    """A number for every string: of its smallest piece (0), smallest longer piece (1) or whole (2)."""
    size = (GRAM, max(GRAM, width // 2), width)[way]
    pieces = _string_hashes(grams, size) if way else grams
    return window_minimum((pieces >> np.uint64(32)).astype("u4"), width - size + 1)


def text_runs(data: bytes, begin: np.ndarray, end: np.ndarray, width: int,
              crowded: Sequence[np.ndarray] = (), way: int = 0) -> tuple[np.ndarray, ...]:
    """(start, count, bucket value, content hash) of runs of strings with one bucket value.

    ``begin`` and ``end`` bound the documents in ``data``; no string crosses them. Strings are
    valued in the given way (see :func:`_string_values`), and those whose value is among the
    ``crowded`` ones of that way in the next.
    """
    found, last = [], len(data) - width + 1
    for low in range(0, last, _CHUNK):
        high = min(low + _CHUNK, last)
        grams = _mixed_grams(data[low:high + width - 1])
        value = _string_values(grams, width, way)
        for following, some in enumerate(crowded, way + 1):
            many = among(value, some)
            if many.any():
                value = np.where(many, _string_values(grams, width, following), value)
        new = np.ones(high - low, bool)
        new[1:] = value[1:] != value[:-1]
        for edge in (begin, end - width + 1):
            new[edge[(edge >= low) & (edge < high)] - low] = True
        start = np.flatnonzero(new)
        count = np.diff(start, append=high - low)
        stop = start + count + width - GRAM
        total = np.concatenate([[np.uint64(0)], np.cumsum(grams)])
        placed = np.concatenate([[np.uint64(0)], np.cumsum(grams * np.arange(len(grams), dtype="u8"))])
        flat = total[stop] - total[start]
        content = (placed[stop] - placed[start] - start.astype("u8") * flat) * np.uint64(0xA0761D6478BD642F) + flat
        found.append((start + low, count, value[start], content))
    start, count, value, content = map(np.concatenate, zip(*found))
    whole = start + width <= end[np.searchsorted(begin, start, side="right") - 1]
    return start[whole], count[whole], value[whole], content[whole]


class SentRuns:
    """The runs of text that one packed row holds, in order of place; see :func:`deal_strings`."""

    def __init__(self, packed: bytes, width: int):
        text, count, at, *owners = split_parts(packed)
        self.count, at = np.frombuffer(count, "<u4").astype("i8"), from_steps(at, "<u4")
        ids, tags, begin = map(from_steps, owners)
        doc = np.searchsorted(begin, at, side="right") - 1
        self.ids, self.tags, self.start = ids[doc], tags[doc], at - begin[doc]
        ends = np.cumsum(self.count + width - 1).tolist()
        self.texts = [text[a:b] for a, b in zip([0, *ends], ends)]


def settle_equal_runs(sent: list[SentRuns]) -> list[np.ndarray]:
    """Which runs an earlier document holds as a whole; the earliest copy can stand for them."""
    least: dict[bytes, int] = {}
    for runs in sent:
        for text, doc_id in zip(runs.texts, runs.ids.tolist()):
            if least.setdefault(text, doc_id) > doc_id:
                least[text] = doc_id
    return [runs.ids > np.fromiter(map(least.__getitem__, runs.texts), "i8", len(runs.texts)) for runs in sent]


class SuffixFamily:
    """Levels of suffix arrays; each keeps only suffixes not yet found in an earlier document."""

    def __init__(self, size: int):
        self.matched = np.zeros(size, bool)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _scan(self, *arrays: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        """Mark suffixes that agree with one of a smaller document, by one merge of sorted arrays."""
        keys, docs, refs = map(np.concatenate, zip(*arrays))
        order = np.argsort(keys, kind="stable")
        keys, docs, refs = keys[order], docs[order], refs[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        least = np.minimum.reduceat(docs, np.flatnonzero(new))
        self.matched[refs[docs > least[np.cumsum(new) - 1]]] = True

    def _left(self, array: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keep = ~self.matched[array[2]]
        return tuple(column[keep] for column in array)

    def add(self, keys: np.ndarray, docs: np.ndarray, refs: np.ndarray) -> None:
        """Index a batch of suffixes and match it with all before it."""
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        batch = (keys[order], docs[order], refs[order])
        self._scan(batch)
        for at, level in enumerate(self.levels):
            self._scan(level, batch)
            self.levels[at] = self._left(level)
        self.levels.append(self._left(batch))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            merged = tuple(map(np.concatenate, zip(self.levels.pop(-2), self.levels.pop())))
            order = np.argsort(merged[0], kind="stable")
            self.levels.append(tuple(column[order] for column in merged))


def _joined(group: list[tuple[int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts as one, and where each begins and ends."""
    end = np.cumsum([len(t) for _, t in group])
    return b"".join(t for _, t in group), np.concatenate([[0], end[:-1]]), end


def crowded_pieces(docs: DataFrame, width: int, most: int, total_bytes: int) -> list[np.ndarray]:
    """Values of the pieces, and of the longer ones, that are smallest in more than ``most`` strings."""
    def count(group: list[tuple[int, bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
        group, out = [(i, t) for i, t in group if len(t) >= width], []
        for way in (0, 1) if group else ():
            _, size, value, content = text_runs(*_joined(group), width, way=way)
            _, first = np.unique(content, return_index=True)
            out.append((value[first], size[first]))
        return out

    return crowded_values(docs, count, BATCH_BYTES, most, total_bytes)


def deal_strings(group: list[tuple[int, bytes]], width: int, buckets: int,
                 crowded: Sequence[np.ndarray] = ()) -> Iterator[pa.RecordBatch]:
    """What a group of texts sends to the buckets: spans of its own repeats, and every other run once.

    A bucket gets one packed row: the text of its runs, their numbers of strings, places and
    documents. Rows are smaller where there are more buckets, and then compress less well.
    """
    group = [(i, t) for i, t in group if len(t) >= width]
    if not group:
        return
    ids = np.array([i for i, _ in group], "i8")
    tags = np.array([text_tag(t) for _, t in group], "i8")
    data, begin, end = _joined(group)
    at, count, value, content = text_runs(data, begin, end, width, crowded)
    doc = np.searchsorted(begin, at, side="right") - 1
    order = np.argsort(content, kind="stable")  # documents stay in order within equal runs
    new = np.ones(len(order), bool)
    new[1:] = (content[order][1:] != content[order][:-1]) | (count[order][1:] != count[order][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    known = np.zeros(len(order), bool)
    known[order] = ids[doc[order]] > ids[doc[order[first]]]
    start = at[known] - begin[doc[known]]
    columns = span_rows(ids[doc[known]], tags[doc[known]], start, start + count[known] + width - 1)
    n = len(columns[0])
    yield pa.RecordBatch.from_arrays([any_buckets(n, tags, buckets), *columns, pa.nulls(n, pa.binary())], names=_NAMES)
    fresh = np.flatnonzero(~known)
    if not len(fresh):
        return
    bucket = value[fresh].astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)
    bucket = (bucket % np.uint64(buckets)).astype("i8")
    order = np.argsort(bucket, kind="stable")
    bucket, fresh = bucket[order], fresh[order]
    at, count, doc = at[fresh], count[fresh], doc[fresh]
    stop = at + count + width - 1
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(fresh))
    # The documents of each bucket, in order of place.
    leads = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(bucket, prepend=-1) != 0))
    owners, lead_cuts = doc[leads], np.searchsorted(leads, cuts)
    counts, ends, stop = count.astype("<u4").tobytes(), cuts.tolist(), stop.tolist()
    parts = zip(ends, ends[1:], group_steps(at, cuts, "<u4"),
                *(group_steps(column[owners], lead_cuts) for column in (ids, tags, begin)))
    at = at.tolist()
    pack, rows, size, done = zstandard.ZstdCompressor(level=5).compress, [], 0, 0
    for i, (low, high, *columns) in enumerate(parts, 1):
        text = b"".join([data[a:b] for a, b in zip(at[low:high], stop[low:high])])
        rows.append(pack(join_parts(text, counts[4 * low:4 * high], *columns)))
        size += len(rows[-1])
        if size >= _CHUNK or i == len(cuts) - 1:
            n = len(rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[cuts[done:i]]), *[pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.list_(pa.int32()))],
                pa.array(rows, pa.binary())], names=_NAMES)
            rows, size, done = [], 0, i


def earlier_strings(docs: DataFrame, width: int, most: int = BUCKET_BYTES) -> DataFrame:
    """Spans, in bytes, of every ``width``-byte string that also starts in an earlier document.

    Strings with one smallest piece share a bucket where they are not more than ``most``.
    """
    buckets = bucket_count(docs, "text", BUCKET_BYTES)
    crowded = crowded_pieces(docs, width, most, buckets * BUCKET_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in keyed_texts(batches, BATCH_BYTES):
            yield from deal_strings(group, width, buckets, crowded)

    def meet(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        known = table.filter(pa.compute.is_valid(table["spans"])).select(["doc_id", "tag", "spans"])
        sent = [SentRuns(unpack(row.as_py()), width) for row in table["runs"].drop_null()]
        settled, texts, hashes = settle_equal_runs(sent), [], []
        for runs, equal in zip(sent, settled):
            left = np.flatnonzero(~equal)
            text, count = b"".join([runs.texts[i] for i in left.tolist()]), runs.count[left]
            runs.texts = []
            # Strings are numbered without those that cross from run to run, of which there are width - 1 a run.
            inner = np.arange(count.sum()) + np.repeat(np.arange(len(left)) * (width - 1), count)
            hashes.append(_string_hashes(_mixed_grams(text), width)[inner] if text else np.zeros(0, "u8"))
            texts.append((text, left, np.cumsum(count)))
        out = [known]
        if texts:
            joined = np.concatenate(hashes)
            joined.sort()
            twice = joined[1:][joined[1:] == joined[:-1]]
            del joined
            # A string whose hash occurs once has no match and stays out of the index; the
            # table lets through few others.
            table = np.zeros(1 << 22, bool)
            table[twice >> np.uint64(42)] = True
            chosen = [np.flatnonzero(table[one >> np.uint64(42)]) for one in hashes]
            del hashes
            sizes = np.cumsum([0, *map(len, chosen)])
            family = SuffixFamily(int(sizes[-1]))
            keys, owners, added = [], [], 0
            for runs, (text, left, ends), some, high in zip(sent, texts, chosen, sizes[1:]):
                if len(some):
                    strings = np.ndarray(len(text) - width + 1, f"S{width}", text, strides=(1,))
                    run = np.searchsorted(ends, some, side="right")
                    keys.append(strings[some + run * (width - 1)])
                    owners.append(runs.ids[left[run]])
                if keys and (high - added >= BATCH_SUFFIXES or high == sizes[-1]):
                    family.add(np.concatenate(keys), np.concatenate(owners), np.arange(added, high))
                    keys, owners, added = [], [], high
            for runs, equal, (_, left, ends), some, low, high in zip(sent, settled, texts, chosen, sizes, sizes[1:]):
                hit = some[family.matched[low:high]]
                run = np.searchsorted(ends, hit, side="right")
                first = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(run, prepend=-1) != 0))
                last = np.append(first[1:], len(hit))[:len(first)] - 1
                run, whole = run[first], np.flatnonzero(equal)
                before = ends[run] - runs.count[left[run]]
                owner = np.concatenate([whole, left[run]])
                begin = np.concatenate([np.zeros(len(whole), "i8"), hit[first] - before])
                end = np.concatenate([runs.count[whole] - 1, hit[last] - before]) + width
                order = np.argsort(owner, kind="stable")
                owner, start = owner[order], runs.start[owner[order]]
                columns = span_rows(runs.ids[owner], runs.tags[owner], start + begin[order], start + end[order])
                out.append(pa.Table.from_arrays(columns, names=["doc_id", "tag", "spans"]))
        return pa.concat_tables(out, promote_options="permissive")

    def meet_tidily(table: pa.Table) -> pa.Table:
        found = meet(table)
        give_back_memory()
        return found

    return docs.select("doc_id", "text").mapInArrow(tidy(send), _SENT).groupBy("bucket").applyInArrow(meet_tidily, SPANS)


def remove_earlier_strings(docs: DataFrame, width: int = 50, keep: list[str] | None = None) -> DataFrame:
    """Remove from every text the bytes covered by ``width``-byte strings of earlier documents.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the
    other bytes), kept_text (they as text) and the columns of ``docs`` named in ``keep``. Earlier means a smaller doc_id; strings are judged on the input, not on
    what is left, and never cross documents. Rows that share an id do not count as earlier than
    each other. Rows without an id neither lose bytes nor make others lose any. A null or empty
    text has no bytes. Where removal cuts a character in two, ``kept_text`` leaves out the rest of it.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM} bytes")
    fields = pa.schema([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_text", pa.string()), ("kept_sha256", pa.string())])

    def apply(data: bytes, spans: list | None) -> tuple:
        if not spans:
            return len(data), 0, 0, data.decode(), hashlib.sha256(data).hexdigest()
        gone = covered(spans, len(data))
        kept = np.frombuffer(data, "u1")[~gone].tobytes()
        runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return len(data), int(gone.sum()), runs, kept.decode(errors="ignore"), hashlib.sha256(kept).hexdigest()

    return with_spans(docs, earlier_strings(docs, width), apply, fields,
                      "n_bytes long, n_removed long, n_spans long, kept_text string, kept_sha256 string", keep)
