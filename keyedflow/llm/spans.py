"""Spans found in documents, brought back to the documents' texts.

Detectors return rows (doc_id, tag, spans): ``tag`` tells apart rows that share an id but
not a text, and ``spans`` alternates starts and ends in the document's units. A document may
have many such rows; they are gathered here, per document and therefore no larger than it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import tidy

SPANS = "doc_id long, tag long, spans array<int>"


def text_tag(data: bytes) -> int:
    """Tells apart different texts under one id."""
    return zlib.crc32(data)


def covered(spans: list[list[int]] | None, length: int) -> np.ndarray:
    """Which of ``length`` units lie in any of the spans."""
    change = np.zeros(length + 1, "i4")
    for part in spans or []:
        ends = np.asarray(part, "i8")
        np.add.at(change, ends[::2], 1)
        np.add.at(change, ends[1::2], -1)
    return np.cumsum(change[:-1]) > 0


def span_rows(doc_id: np.ndarray, tag: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[pa.Array]:
    """The columns of :data:`SPANS` from parallel arrays in which a document's spans are adjacent."""
    new = np.ones(len(doc_id), bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (tag[1:] != tag[:-1])
    first = np.flatnonzero(new)
    flat = np.stack([start, end], axis=1).astype("i4").ravel()
    offsets = np.append(2 * first, len(flat)).astype("i4")
    return [pa.array(doc_id[first].astype("i8")), pa.array(tag[first].astype("i8")),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]


def any_buckets(rows: int, tags: np.ndarray, buckets: int) -> pa.Array:
    """Buckets for rows that may go anywhere: one after another, from a place that the texts' tags decide."""
    return pa.array((np.arange(rows) + int(tags.sum())) % buckets, pa.int64())


def with_spans(docs: DataFrame, found: DataFrame, apply: Callable[[bytes, list | None], tuple],
               fields: pa.Schema, schema: str, keep: list[str] | None = None) -> DataFrame:
    """Call ``apply(text as UTF-8, its spans)`` for every document; returns doc_id and ``fields``.

    Texts travel compressed. ``apply`` gets None for a document without spans, and an empty
    text for a null one. The columns of ``docs`` named in ``keep`` follow unchanged.
    """
    rest = F.struct(F.lit(True).alias("row"), *(keep or []))
    rows = docs.select("doc_id", "text", rest.alias("rest"))
    rest_type = rows.schema["rest"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([text_tag(t) for t in texts], pa.int64()),
                pa.array([squeeze(t) for t in texts], pa.binary()), batch.column(2)],
                names=["doc_id", "tag", "packed", "rest"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = [apply(unpack(p.as_py()), s.as_py()) for p, s in zip(batch.column(1), batch.column(2))]
            columns = list(zip(*rows)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, fields)), batch.column(3)],
                names=["doc_id", *fields.names, "rest"])

    texts = rows.mapInArrow(tidy(pack), f"doc_id long, tag long, packed binary, rest {rest_type}")
    gathered = found.groupBy("doc_id", "tag").agg(F.collect_list("spans").alias("spans"))
    done = texts.join(gathered, ["doc_id", "tag"], "left").select("doc_id", "packed", "spans", "rest").mapInArrow(
        tidy(finish), f"doc_id long, {schema}, rest {rest_type}")
    return done.select("doc_id", *fields.names, *(F.col("rest")[c].alias(c) for c in keep or []))
