"""Best-fit packing of documents into sequences of a fixed token capacity.

Only lengths decide how documents pack, and there are at most ``capacity`` different
lengths. The plan is therefore made from a histogram of that many numbers, whatever the
corpus holds, and every document then finds its own place in the plan:

1. Martello and Toth's dominance reduction fixes sets of one or two documents that no
   other choice can beat, a whole length class at a time, and shrinks the instance;
2. best-fit decreasing packs the rest, again by class.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import stored, tidy
from keyedflow.llm.tokens import encoder, read_tokenizer


@dataclass
class Plan:
    """``times`` sequences hold the same lengths; each slot is one length in them.

    A slot is (length, first of the length's pieces that it takes, how many, first
    sequence, offset): its pieces go to consecutive sequences at one offset.
    """

    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    used: dict[int, int] = field(default_factory=lambda: defaultdict(int))
    sequences: int = 0

    def add(self, lengths: list[int], times: int) -> None:
        offset = 0
        for length in lengths:
            self.slots.append((length, self.used[length], times, self.sequences, offset))
            self.used[length] += times
            offset += length
        self.sequences += times


def _reduce(counts: dict[int, int], capacity: int, plan: Plan) -> None:
    """Fix dominating sets of one or two lengths until none is left."""
    lengths = sorted(counts)

    def take(chosen: list[int], times: int) -> None:
        plan.add(chosen, times)
        for length in chosen:
            counts[length] -= times
        for length in set(chosen):
            if not counts[length]:
                del counts[length]
                lengths.pop(bisect_left(lengths, length))

    def smallest_two() -> int:
        return lengths[0] * 2 if counts[lengths[0]] > 1 else sum(lengths[:2])

    at = len(lengths) - 1
    while at >= 0:
        if at >= len(lengths):
            at = len(lengths) - 1
            continue
        length = lengths[at]
        room = capacity - length
        alone = lengths[0] > room or (len(lengths) == 1 and counts[length] == 1)
        if alone:
            take([length], counts[length])
            continue
        fits = bisect_left(lengths, room + 1) - 1
        partner = lengths[fits]
        if partner == length and counts[length] == 1:
            partner = lengths[fits - 1] if fits else 0
        # Nothing can beat a partner that fills the sequence, nor the longest partner
        # where no two other documents fit beside this one.
        if partner and (partner == room or smallest_two() > room):
            same = partner == length
            take([length, partner], counts[length] // 2 if same else min(counts[length], counts[partner]))
            at = len(lengths) - 1 if at >= len(lengths) else at
            continue
        at -= 1


def _best_fit(counts: dict[int, int], capacity: int, plan: Plan) -> None:
    """Best-fit decreasing over length classes; like sequences are kept as one group."""
    groups: dict[int, list[tuple[list[int], int]]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(lengths: list[int], times: int, room: int) -> None:
        if times:
            if room not in groups:
                insort(rooms, room)
            groups[room].append((lengths, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                lengths, times = groups[room].pop()
                if not groups[room]:
                    del groups[room]
                    rooms.pop(at)
            else:
                room, lengths, times = capacity, [], left
            each = min(room // length, left)
            full = min(times, left // each)
            put(lengths + [length] * each, full, room - each * length)
            if lengths:
                put(lengths, times - full, room)
            left -= full * each
    for same_room in groups.values():
        for lengths, times in same_room:
            plan.add(lengths, times)


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """A plan that places ``counts[length]`` pieces of every length up to ``capacity``."""
    plan, rest = Plan(), {length: n for length, n in counts.items() if n}
    _reduce(rest, capacity, plan)
    _best_fit(rest, capacity, plan)
    return plan


def _pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, keep_caches: bool) -> DataFrame:
    """Every document's pieces, numbered within their task and length class."""
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_json).encode, TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                stop, piece = total % capacity or min(total, capacity), 0
                start = 0
                while start < total:
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        if not keep_caches:
            encoder.cache_clear()

    return docs.select("doc_id", "text").mapInArrow(
        tidy(cut), "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, *,
                   keep_caches: bool = True) -> DataFrame:
    """Pack whole texts, each followed by ``end_id``, into few sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (the document's tokens before it),
    length, ids_crc32, sequence_id and offset in the sequence. Only documents longer than
    a sequence are cut; their first piece may be shorter than ``capacity``. A null or empty
    text is its end token. Repeated rows and ids are packed like any others, a null doc_id
    stays null, and an empty table gives no rows.

    A length's pieces are numbered over the corpus from per-task counts, so a length that
    many pieces share is never ranked in one task.
    """
    pieces = stored(_pieces(docs, read_tokenizer(tokenizer_file), end_id, capacity, keep_caches), "pieces")
    tasks = pieces.groupBy("part", "length").count()
    histogram = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = sorted(plan_sequences(histogram, capacity).slots)
    # One number orders the slots: pieces of a length take its slots from left to right.
    shift = 1 << 44
    keys = np.array([length * shift + first for length, first, *_ in slots], "i8")
    first, _, sequence, offset = np.array([s[1:] for s in slots], "i8").reshape(-1, 4).T
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = tasks.select("part", "length", F.coalesce(before, F.lit(0)).alias("base"))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(bases, ["part", "length"]).select(*kept, (F.col("base") + F.col("nth")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, length * shift + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[slot] + rank - first[slot]), pa.array(offset[slot])],
                names=[*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
