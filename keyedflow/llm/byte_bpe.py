"""Byte-level BPE encoding and decoding from a file of ranks.

A text is split into words, which are folded: starting from single bytes, the neighbours
whose union has the lowest rank are merged until no union has a rank. Words that a Python
worker has not met are folded side by side, one merge of each at a time, as array
operations. Decoding joins the bytes that the ids stand for.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keyedflow.llm.batch_encoder import BatchEncoder

# How the vocabulary splits a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_NONE = np.int64(1 << 62)  # the rank of a union that the vocabulary lacks


class ByteBpe:
    """Encodes and decodes with the ranks of a tiktoken vocabulary file, given as its content."""

    def __init__(self, ranks_file: bytes):
        self._ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks_file.splitlines())}
        self._pieces = {rank: word for word, rank in self._ranks.items()}
        self._of_byte = np.array([self._ranks[bytes([b])] for b in range(256)], "i8")
        unions = sorted(
            (self._ranks[word[:at]] << 32 | self._ranks[word[at:]], rank) for word, rank in self._ranks.items()
            for at in range(1, len(word)) if word[:at] in self._ranks and word[at:] in self._ranks)
        self._pairs, self._unions = np.array(unions, "i8").reshape(-1, 2).T.copy()
        id_bytes = np.zeros(max(self._pieces) + 1, "i8")
        for rank, word in self._pieces.items():
            id_bytes[rank] = len(word)
        split = regex.compile(SPLIT).findall
        self.encode = BatchEncoder(lambda texts: self.fold([w.encode() for t in texts for w in split(t)]), id_bytes).encode

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the unions of neighbouring parts."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._unions[at], _NONE)

    def fold(self, words: list[bytes]) -> np.ndarray:
        """Ids of the words, one word after the other.

        Every occurrence of a word's lowest-ranked union is merged in one pass, left to right:
        a union of three parts always ranks above the union of two that it was made from, so
        no merge can bring up a lower one.
        """
        if not words:
            return np.empty(0, "i8")
        whole = [self._ranks.get(word, -1) for word in words]
        sizes = np.array([len(word) if rank < 0 else 1 for word, rank in zip(words, whole)])
        part = self._of_byte[np.frombuffer(b"".join(w if r < 0 else b" " for w, r in zip(words, whole)), "u1")]
        whole, starts = np.array(whole), np.cumsum(sizes) - sizes
        part[starts[whole >= 0]] = whole[whole >= 0]
        word, place = np.repeat(np.arange(len(words)), sizes), np.arange(len(part))
        union = np.full(len(part), _NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        union[inner] = self._union(part[inner], part[inner + 1])
        result = np.full(len(part), -1)
        while len(part):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(union, first), np.diff(first, append=len(word)))
            live = least < _NONE
            result[place[~live]] = part[~live]
            part, word, place, union, least = (x[live] for x in (part, word, place, union, least))
            at = np.flatnonzero(union == least)
            # Of unions that overlap, as in a repeated letter, every other one is merged.
            count = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, count, 0))
            at = at[(count - run) % 2 == 0]
            part[at] = union[at]
            stays = np.ones(len(part), bool)
            stays[at + 1] = False
            part, word, place, union = (x[stays] for x in (part, word, place, union))
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            union[changed] = _NONE
            changed = changed[changed + 1 < len(part)]
            changed = changed[word[changed] == word[changed + 1]]
            union[changed] = self._union(part[changed], part[changed + 1])
        return result[result >= 0]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        return b"".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(ranks_file: bytes) -> ByteBpe:
    return ByteBpe(ranks_file)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    ``ids`` are little-endian unsigned 32-bit integers; the digests are of them and of the
    bytes that they decode to. A null text counts as empty and has no ids. Rows are encoded
    one by one, whatever their doc_id.
    """
    ranks = Path(ranks_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            ids = codec.encode(text.as_py() for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(codec.decode(i)).hexdigest() for i in ids], pa.string()),
            ], names=["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids binary, n_tokens long, ids_sha256 string, decoded_sha256 string")
