"""Token files: documents' ids, entropy-coded and written in ascending document order.

The coder is a static range asymmetric numeral system (rANS). One frequency table, made
from all ids of the corpus, serves every block. A block holds whole documents and is coded
on its own by ``LANES`` interleaved coders, so numpy codes a step of all lanes at once.
Every ``STEPS`` steps the block keeps a checkpoint (the coders' states and the place in
the words), from which a reader can decode that segment alone; each segment has a checksum.

A token file set is a folder with two Parquet datasets: ``frequencies`` (id, frequency)
and ``blocks``, one row per block. Spark's committer writes them, so a lost executor leaves
neither gaps nor repeated blocks, and any store that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import stored
from keyedflow.llm.tokens import encoder, read_tokenizer

PRECISION = 20  # frequencies add up to 2 ** PRECISION
LOWEST = np.uint64(1 << 31)  # a coder's state stays in [LOWEST, LOWEST << 32)
LANES = 4096
STEPS = 128
BLOCK_TOKENS = 1 << 20

BLOCKS = pa.schema([
    ("part", pa.int32()), ("part_tokens", pa.int64()), ("doc_ids", pa.binary()), ("has_id", pa.binary()),
    ("doc_tokens", pa.binary()), ("words", pa.binary()), ("checkpoints", pa.binary()),
    ("checksums", pa.binary()),
])


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to sum to ``2 ** PRECISION``, each id that occurs keeping at least 1."""
    counts = np.asarray(counts, "f8")
    total = 1 << PRECISION
    if not counts.sum():
        return counts.astype("i8")
    if np.count_nonzero(counts) > total:
        raise ValueError("more distinct ids than the coder's precision can tell apart")
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts / counts.sum() * total)), 0).astype("i8")
    spare = int(total - scaled.sum())
    order = np.argsort(-scaled, kind="stable")
    if spare > 0:
        scaled[order[0]] += spare
    for at in order:  # rounding small ids up to 1 may have taken too much
        if spare >= 0:
            break
        give = min(-spare, int(scaled[at]) - 1)
        scaled[at] -= give
        spare += give
    return scaled


class RansCoder:
    """Codes arrays of ids with one shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype("u8")
        self.lower = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequencies), dtype="u4"), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, checkpoints, checksums) of ``ids``.

        A checkpoint row is the place of the segment's first word, then each lane's state.
        Padding repeats the first id, to fill the last step.
        """
        steps = -(-len(ids) // LANES)
        grid = np.full(steps * LANES, ids[0] if len(ids) else 0, "u4")
        grid[:len(ids)] = ids
        grid = grid.reshape(steps, LANES)
        state = np.full(LANES, LOWEST, "u8")
        groups, marks, written = [], [], 0
        shift, low = np.uint64(63 - PRECISION), np.uint64(0xFFFFFFFF)
        for step in range(steps - 1, -1, -1):
            frequency = self.frequency[grid[step]]
            full = state >= frequency << shift
            if full.any():
                groups.append((state[full] & low).astype("<u4"))
                written += len(groups[-1])
                state[full] >>= np.uint64(32)
            whole = state // frequency
            state = (whole << np.uint64(PRECISION)) + (state - whole * frequency) + self.lower[grid[step]]
            if step % STEPS == 0:
                marks.append((written, state.copy()))
        words = np.concatenate(groups[::-1]) if groups else np.empty(0, "<u4")
        checkpoints = np.array([np.concatenate([[np.uint64(written - n)], s]) for n, s in marks[::-1]], "<u8")
        size = STEPS * LANES
        sums = [zlib.crc32(ids[i:i + size].astype("<u4").tobytes()) for i in range(0, len(ids), size)]
        return words, checkpoints, np.array(sums, "<u4")

    def decode_segment(self, words: np.ndarray, checkpoint: np.ndarray, n: int, checksum: int) -> np.ndarray:
        """The ``n`` ids that follow a checkpoint, up to the next one."""
        place, state = int(checkpoint[0]), checkpoint[1:].astype("u8")
        steps = -(-n // LANES)
        out = np.empty((steps, LANES), "<u4")
        mask = np.uint64((1 << PRECISION) - 1)
        for step in range(steps):
            slot = state & mask
            ids = self.symbol[slot]
            out[step] = ids
            state = self.frequency[ids] * (state >> np.uint64(PRECISION)) + slot - self.lower[ids]
            low = state < LOWEST
            more = int(np.count_nonzero(low))
            if more:
                state[low] = (state[low] << np.uint64(32)) | words[place:place + more]
                place += more
        ids = out.ravel()[:n]
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError("a token block's checksum does not match its ids")
        return ids

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, checksums: np.ndarray, n: int) -> np.ndarray:
        """All ``n`` ids of a block."""
        size = STEPS * LANES
        parts = [self.decode_segment(words, c, min(size, n - i * size), int(s))
                 for i, (c, s) in enumerate(zip(checkpoints, checksums))]
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, ids) with each document's ids as compressed little-endian numbers."""
    tokenizer_json, end = read_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, pack = encoder(tokenizer_json).encode_all, zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            ids = [pack(_narrow(np.frombuffer(text_ids + end, "<u4"))) for text_ids in encode_all(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def _narrow(ids: np.ndarray) -> bytes:
    """A mark and the ids in 16 bits where they all fit, else in 32."""
    return b"\2" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\4" + ids.tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u2" if data[0] == 2 else "<u4", offset=1)


def _count_ids(tokens: DataFrame) -> np.ndarray:
    """How often every id occurs; the result is as long as the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, total = zstandard.ZstdDecompressor().decompress, np.zeros(0, "i8")
        for batch in batches:
            for ids in batch.column(0):
                one = np.bincount(_wide(unpack(ids.as_py())))
                if len(one) > len(total):
                    total = np.concatenate([total, np.zeros(len(one) - len(total), "i8")])
                total[:len(one)] += one
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, "i8")
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the ids of whole texts, each followed by ``end_id``, as a token file set at ``path``.

    Documents follow each other by doc_id, nulls first; rows with the same id follow each
    other in any order. A null or empty text is its end token. An empty table makes a set
    without blocks.
    """
    tokens = stored(tokenize(docs, tokenizer_file, end_id), "tokens", compression="none")  # the ids are compressed already
    frequencies = scaled_frequencies(_count_ids(tokens))
    spark = docs.sparkSession
    spark.createDataFrame(
        [(i, int(f)) for i, f in enumerate(frequencies)], "id long, frequency long",
    ).coalesce(1).write.parquet(f"{path}/frequencies")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, unpack = RansCoder(frequencies), zstandard.ZstdDecompressor().decompress
        part, before, held, keys, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            words, checkpoints, checksums = coder.encode(np.concatenate(held))
            row = [part, before, np.array([k or 0 for k in keys], "<i8"), np.array([k is not None for k in keys], "u1"),
                   np.array([len(h) for h in held], "<i8"), words, checkpoints, checksums]
            cells = [x.tobytes() if isinstance(x, np.ndarray) else x for x in row]
            return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(cells, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(_wide(unpack(ids.as_py())))
                keys.append(key)
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, held, keys, size = before + size, [], [], 0
        if held:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kinds = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'int' if f.name == 'part' else 'long'}" for f in BLOCKS)
    ordered.mapInArrow(code, kinds).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the token file set at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers. Every block is checked against its checksums.
    """
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    frequencies = np.array([r["frequency"] for r in rows], "i8")
    blocks = spark.read.parquet(f"{path}/blocks")
    length = F.col("part_tokens") + F.col("tokens")
    ends = _block_sizes(blocks).groupBy("part").agg(F.max(length).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = ends.select("part", F.coalesce(before, F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["doc_tokens"], "<i8")
                ends = np.cumsum(sizes)
                checkpoints = np.frombuffer(row["checkpoints"], "<u8").reshape(-1, LANES + 1)
                ids = coder.decode(np.frombuffer(row["words"], "<u4"), checkpoints,
                                   np.frombuffer(row["checksums"], "<u4"), int(ends[-1]))
                missing = np.frombuffer(row["has_id"], "u1") == 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), row["part"], "i4")),
                    pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=missing),
                    pa.array(row["part_tokens"] + ends - sizes), pa.array(sizes),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                ], names=["part", "doc_id", "start", "n_tokens", "ids"])

    found = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def _block_sizes(blocks: DataFrame) -> DataFrame:
    """Tokens of each block, from its documents' lengths."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(np.frombuffer(b.as_py(), "<i8").sum()) for b in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums, pa.int64())],
                                             names=["part", "part_tokens", "tokens"])

    return blocks.select("part", "part_tokens", "doc_tokens").mapInArrow(total, "part int, part_tokens long, tokens long")
