"""Words of many texts at once, as runs of bytes of one class."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa


def byte_class(pattern: bytes) -> np.ndarray:
    """Which of the 256 byte values the one-byte ``pattern`` matches.

    Bytes of a multi-byte character match wherever a negated ASCII class does.
    """
    return np.array([re.fullmatch(pattern, bytes([b]), re.DOTALL) is not None for b in range(256)])


def runs(texts: list[bytes], members: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Every maximal run of ``members`` in the texts, in order.

    Returns the runs as a binary array, where each starts and ends in the joined texts (with
    one separator after each text), and the number of the text that holds it.
    """
    flat = np.frombuffer(b" ".join([*texts, b""]), "u1")
    inside = members[flat]
    inside[np.cumsum([len(t) + 1 for t in texts], dtype="i8") - 1] = False
    change = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = change[::2], change[1::2]
    offsets = np.cumsum(np.append(0, ends - starts)).astype("i8")
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat[inside])])
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype="i8")
    return words, starts, ends, np.searchsorted(text_ends, starts, side="right")
