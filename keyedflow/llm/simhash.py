"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a text's word shingles in 64 bits, so that texts which share most
shingles differ in few bits. Pairs within ``max_bits`` are found without comparing all
fingerprints: cut into ``max_bits // 2 + 1`` segments, two such fingerprints have a segment
that differs by one bit at most. Every segment is indexed as it is and once with each bit
struck out; an equality join on these variants finds the pairs, and counting differing
bits verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored
from keyedflow.llm.components import connected_components

_CHUNK = 1 << 15  # shingles whose bits are counted at a time


def simhash(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], ">u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].view("u1").reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype="u2")
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; A-Z are lower-cased and white space is not kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _variants(column: str, segments: int) -> F.Column:
    """Every segment as it is (bit -1) and with each of its bits cleared."""
    edges = [64 * i // segments for i in range(segments + 1)]
    found = []
    for low, high in zip(edges, edges[1:]):
        mask = ((1 << (high - low)) - 1) << low
        for bit in [-1, *range(low, high)]:
            keep = mask & ~(1 << bit) if bit >= 0 else mask
            signed = keep - (1 << 64) if keep >> 63 else keep
            found.append(F.struct(F.lit(low).alias("segment"), F.lit(bit).alias("bit"), F.col(column).bitwiseAND(F.lit(signed)).alias("value")))
    return F.explode(F.array(*found))


def near_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) of all fingerprints in ``distinct`` that differ by at most ``max_bits`` bits."""
    keyed = distinct.select("fingerprint", _variants("fingerprint", max_bits // 2 + 1).alias("key")).select("fingerprint", "key.*")
    # Spark takes the variants for no larger than the fingerprints and would broadcast them, hence the hint.
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b").hint("merge")
    # A struck-out bit is only of use where the two differ in it; else the plain segment finds them.
    return left.join(right, ["segment", "bit", "value"]).where(
        "a < b and bit_count(a ^ b) <= %d and (bit < 0 or ((a ^ b) & shiftleft(1L, bit)) != 0)" % max_bits
    ).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint and the smallest doc_id of its component.

    Documents whose fingerprints differ by at most ``max_bits`` bits are linked, and links
    chain. Copies share a fingerprint and enter the search once. Texts that are null, empty
    or blank have fingerprint 0 and are linked like others. Rows without a doc_id get their
    fingerprint's component, or null where no row that has an id shares it.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first is not null"), "distinct")
    pairs = near_pairs(distinct, max_bits)
    # There may be as many fingerprints as documents, so none of these joins may collect them in the driver.
    names = [distinct.select(F.col("fingerprint").alias(c), F.col("first").alias(f"first_{c}")).hint("merge") for c in "ab"]
    links = pairs.join(names[0], "a").join(names[1], "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    components = connected_components(links).hint("merge")
    labels = distinct.join(components, distinct["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(labels.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
