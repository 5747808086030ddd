"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import scratch_path


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs a re-read and not a recomputation. An empty result keeps its schema.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**{"compression": "zstd", **options}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(df: DataFrame, column: str, bytes_per_bucket: int) -> int:
    """How many hash buckets keep each bucket near ``bytes_per_bucket`` of ``column``.

    One aggregate over the whole column; the count follows the input, with no upper end.
    """
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * width, -(-total // bytes_per_bucket))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def give_back_memory() -> None:
    """Return memory that was freed to the system. A Python worker outlives its tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, giving back its memory at the end of every task."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back_memory()

    return tidied


def keyed_texts(batches: Iterator[pa.RecordBatch], at_most: int) -> Iterator[list[tuple[int, bytes]]]:
    """(doc_id, text as UTF-8) of rows that have an id, by id, in groups of about ``at_most`` bytes.

    A group ends with the text that fills it, so texts stay whole.
    """
    group, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode()
            if doc_id is not None and data:
                group.append((doc_id, data))
                size += len(data)
            if size >= at_most:
                yield sorted(group)
                group, size = [], 0
    if group:
        yield sorted(group)


def crowded_values(docs: DataFrame, count: Callable[[list[tuple[int, bytes]]], list[tuple[np.ndarray, np.ndarray]]],
                   batch_bytes: int, most: int, total_bytes: int) -> list[np.ndarray]:
    """The values that too many units of text carry for one bucket, for each of two ways to value them.

    ``count`` returns (values, numbers of units) of a group of texts for either way. All values
    of more than ``most`` units are found, and none of less than half as many: a group leaves out
    those that are rare for its size, which over all groups (``total_bytes`` at most) add up to
    no more than half of ``most``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in keyed_texts(batches, batch_bytes):
            least = sum(len(t) for _, t in group) * most / (2 * total_bytes)
            for way, (values, sizes) in enumerate(count(group)):
                value, place = np.unique(values, return_inverse=True)
                units = np.bincount(place, sizes, len(value)).astype("i8")
                many = units > least
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(many.sum(), way)), pa.array(value[many].astype("i8")), pa.array(units[many])],
                    names=["way", "value", "units"])

    counted = docs.select("doc_id", "text").mapInArrow(tidy(run), "way long, value long, units long")
    found = counted.groupBy("way", "value").agg(F.sum("units").alias("units")).where(F.col("units") > most / 2).collect()
    return [np.array(sorted(r["value"] for r in found if r["way"] == way), "u4") for way in (0, 1)]


def among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``some``; quick where neighbours are mostly equal."""
    if not len(some) or not len(values):
        return np.zeros(len(values), bool)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return np.repeat(np.isin(values[first], some), np.diff(first, append=len(values)))


def group_steps(values: np.ndarray, cuts: np.ndarray, kind: str = "<i8") -> list[bytes]:
    """The values between each two ``cuts``, as bytes of their differences, which compress well."""
    steps = np.diff(values, prepend=0)
    steps[cuts[:-1]] = values[cuts[:-1]]
    data, ends = steps.astype(kind).tobytes(), (cuts * np.dtype(kind).itemsize).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def from_steps(data: bytes, kind: str = "<i8") -> np.ndarray:
    return np.cumsum(np.frombuffer(data, kind), dtype="i8")


def join_parts(*parts: bytes) -> bytes:
    """Byte strings as one, led by their number and lengths; see :func:`split_parts`."""
    return struct.pack(f"<{len(parts) + 1}I", len(parts), *map(len, parts)) + b"".join(parts)


def split_parts(data: bytes) -> list[bytes]:
    count, = struct.unpack_from("<I", data)
    parts, at = [], 4 * (count + 1)
    for size in struct.unpack_from(f"<{count}I", data, 4):
        parts.append(data[at:at + size])
        at += size
    return parts
