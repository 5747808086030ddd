"""Token ids of whole texts, with one tokenizer call per distinct word.

A byte-level BPE tokenizer never joins characters across the start of a white-space run,
so a text can be cut there and each piece encoded by itself. Pieces repeat a lot; every
Python worker keeps the ids of those it has met, which is several times faster than
encoding the texts, with the same ids. Many texts at once are faster still: a piece is then
looked up once for all of them.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import attrgetter
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A cut is safe before white space that follows another character.
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
_SPACE_IN_RUN = re.compile(r"\s ")

# Plain text has only Latin letters. This is how byte-level tokenizers split it into words.
_PLAIN = re.compile("[\n -~\u00a1-\u017f]*")
_LETTERS, _NUMBERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_WORDS = re.compile(
    rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBERS}]+| ?[^\s{_LETTERS}{_NUMBERS}]+|\s+(?!\S)|\s+")
_ENTRY_BYTES = 150  # of a cached piece, besides its characters and ids
_GROUP_BYTES = 8 << 20  # of whole texts whose pieces are looked up together
_NEW_PIECES = 256  # pieces that are split into words together


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, to be shipped to executors with a task's closure."""
    return Path(path).read_text(encoding="utf-8")


class PieceEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, word by word.

    ``split`` cuts a text into the tokenizer's words and ``encode_word`` gives a word's ids.
    ``max_bytes`` bounds the memory of the caches, which outlive a task, and never which texts
    are encoded: what does not fit is encoded whenever it occurs.
    """

    def __init__(self, split: Callable[[str], list[str]], encode_word: Callable[[str], bytes], max_bytes: int = 128 << 20):
        self._split, self._encode_word = split, encode_word
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._room = max_bytes

    def _keep(self, cache: dict[str, bytes], text: str, ids: bytes) -> None:
        if text in cache:
            return
        size = _ENTRY_BYTES + len(text) + len(ids)
        if size <= self._room:
            cache[text] = ids
            self._room -= size

    def _word_ids(self, words: list[str]) -> list[bytes]:
        known, encode_word = self._words.get, self._encode_word
        return [known(word) or encode_word(word) for word in words]

    def _encode(self, text: str) -> bytes:
        words = self._split(text)
        ids = self._word_ids(words)
        if self._room > _ENTRY_BYTES:
            for word, one in zip(words, ids):
                self._keep(self._words, word, one)
        return b"".join(ids)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes] | None:
        """Ids of a space and each piece, all split at once; None where a space is no safe cut."""
        text = " " + " ".join(pieces)
        if _SPACE_IN_RUN.search(text + " "):
            return None
        words = self._split(text)
        ids = self._word_ids(words)
        cuts = [at for at, word in enumerate(words) if word[0] == " "]  # every space begins a piece
        cuts.append(len(words))
        found = [ids[a] if b - a == 1 else b"".join(ids[a:b]) for a, b in zip(cuts, cuts[1:])]
        if self._room > _ENTRY_BYTES:
            for piece, one, a, b in zip(pieces, found, cuts, cuts[1:]):
                self._keep(self._pieces, piece, one)
                if b - a > 1:  # a single word is kept as a piece
                    for at in range(a, b):
                        if words[at] not in self._words:
                            self._keep(self._words, words[at], ids[at])
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole ``text``; a null is an empty text."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self._encode(text)
        found = list(map(self._pieces.get, rest))
        missing = [at for at, ids in enumerate(found) if ids is None]
        if missing:
            new = self._encode_pieces([rest[at] for at in missing])
            if new is None:
                return self._encode(text)
            for at, ids in zip(missing, new):
                found[at] = ids
        return self._encode(first) + b"".join(found)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every whole text of a string column, in order; a null is an empty text."""
        texts = texts.fill_null("")
        groups = np.cumsum(pc.binary_length(texts).to_numpy(), dtype="i8") // _GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            group = texts[start:end]
            for at, ids in enumerate(self._encode_group(group)):
                yield self._encode(group[at].as_py()) if ids is None else ids

    def _encode_group(self, texts: pa.Array) -> list[bytes | None]:
        """Ids of each text; None where one of its spaces is no safe cut."""
        parts = pc.split_pattern(texts, " ")
        distinct = parts.values.dictionary_encode()
        pieces = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._pieces.get, pieces))
        new = [at for at, ids in enumerate(found) if ids is None and pieces[at] and not pieces[at][-1].isspace()]
        for start in range(0, len(new), _NEW_PIECES):
            some = new[start:start + _NEW_PIECES]
            for at, ids in zip(some, self._encode_pieces([pieces[at] for at in some])):
                found[at] = ids
        # No space precedes a text's first piece, so it has ids of its own.
        places, begins = distinct.indices.to_numpy().copy(), parts.offsets.to_numpy()[:-1]
        firsts = [pieces[at] for at in places[begins].tolist()]
        places[begins] = np.arange(len(found), len(found) + len(firsts))
        found += [None if first[-1:].isspace() else self._encode(first) for first in firsts]
        ids = pa.array(found, pa.binary()).take(pa.array(places))
        return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids), b"").to_pylist()


def _byte_characters() -> str:
    """The characters by which a byte-level vocabulary writes the 256 bytes: those that print, and others from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in prints else next(others)) for b in range(256))


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder for a byte-level tokenizers file; special tokens stay text.

    It outlives a task, so later tasks find its caches warm.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    library_split, model, characters = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model, _byte_characters()
    find, is_plain, token_id = _WORDS.findall, _PLAIN.fullmatch, attrgetter("id")

    def split(text: str) -> list[str]:
        if is_plain(text):
            return find(text)
        words = []
        for piece in _SAFE_CUT.split(text):
            if is_plain(piece):
                words += find(piece)
            else:  # beyond Latin letters, the library's own Unicode tables decide
                words += [piece[a:b] for _, (a, b) in library_split(piece)]
        return words

    def encode_word(word: str) -> bytes:
        shown, _ = charmap_decode(word.encode(), "strict", characters)
        ids = list(map(token_id, model.tokenize(shown)))
        return pack(f"<{len(ids)}I", *ids)

    return PieceEncoder(split, encode_word)
