"""Byte-level token ids of many texts at once, with each distinct piece of text encoded once.

A text is cut where no token can reach across, and a Python worker keeps the ids of the
pieces that it has met. New pieces are encoded together in one string, whose ids are dealt
back to the pieces by the bytes that each id stands for. This suits encoders that work on
arrays; one that takes a word at a time is better served by ``tokens.PieceEncoder``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

# A cut is safe before a space that follows another character.
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
_SPACE_IN_RUN = re.compile(r"\s ")
_GROUP_CHARS = 1 << 18  # characters whose pieces are held at a time


def _pieces(text: str) -> list[str]:
    """The pieces of ``text``, all but the first without the space that they begin with."""
    if not _SPACE_IN_RUN.search(text):
        return text.split(" ")
    first, *rest = _SAFE_CUT.split(text)
    return [first, *(piece[1:] for piece in rest)]


def _groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= _GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class BatchEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``encode_strings`` encodes several strings, each by itself, and gives their ids one after
    the other; ``id_bytes`` holds how many bytes each id stands for. ``max_pieces`` bounds the memory of the cache, never which
    texts are encoded: what does not fit is encoded again where it occurs.
    """

    def __init__(self, encode_strings: Callable[[list[str]], np.ndarray], id_bytes: np.ndarray, max_pieces: int = 1_000_000):
        self._encode_strings, self._id_bytes = encode_strings, id_bytes
        self._known: dict[str, bytes] = {}
        self._max_pieces = max_pieces

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of every whole text; a null is an empty text."""
        return list(chain.from_iterable(map(self._encode_group, _groups(texts))))

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        firsts, found, new, known = [], [], set(), self._known
        for text in texts:
            first, *pieces = _pieces(text)
            ids = list(map(known.get, pieces))
            missing = [at for at, one in enumerate(ids) if one is None] if None in ids else []
            lacking = [pieces[at] for at in missing]
            new.update(lacking)
            firsts.append(first)
            found.append((ids, missing, lacking))
        # White space at a piece's end would run on into the next piece.
        alone = [piece for piece in new if not piece or piece[-1].isspace()]
        joined = list(new.difference(alone))
        single = [*(f" {piece}" for piece in alone), *firsts]
        ids = self._encode_strings(["".join([f" {piece}" for piece in joined]), *single])
        ends = np.cumsum([*(len(piece.encode()) + 1 for piece in joined), *(len(text.encode()) for text in single)])
        ends = 4 * np.searchsorted(np.cumsum(np.append(0, self._id_bytes[ids])), ends)
        data, start, parts = ids.astype("<u4").tobytes(), 0, []
        for end in ends.tolist():
            parts.append(data[start:end])
            start = end
        fresh, out = dict(zip(joined + alone, parts)), []
        for first, (ids, missing, pieces) in zip(parts[len(new):], found):
            for at, piece in zip(missing, pieces):
                ids[at] = fresh[piece]
            out.append(first + b"".join(ids))
        if len(known) < self._max_pieces:
            known.update(fresh)
        return out
