"""Secrets in texts: known forms, and strings that a tokenizer cannot shorten.

Three patterns find credentials by their form. Beyond them, any run of key-like characters is
tested for token efficiency: words and names take few tokens of a vocabulary made from real
text, random strings take one for every two characters or so. Dots, colons and at signs end a
run, so each part of a web token or of ``user:key@host`` is tested by itself. Known digests,
UUIDs, numbers, mail addresses, host names and paths are not secrets and are excluded; a key
in one part of a path is still found.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms: an assignment to a telling name, a cloud access key, a hexadecimal string.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

# How the vocabularies of byte-level tokenizers split a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text without white space, quotes or brackets, long enough to hold a key.
_CHUNK = re.compile(r"""[^\s"'`<>(){}\[\],;|]{20,}""")
# What a chunk consists of: mail addresses, the host and path of a web address, and key-like
# runs. What stands after "://" or a colon and before an at sign is a login, not an address.
_PART = re.compile(r"""
    (?<![A-Za-z0-9._%+=/:-]) (?:mailto:)? [A-Za-z0-9._%+=-]+ @ (?:[A-Za-z0-9-]+\.)+ [A-Za-z]{2,}
    | :// (?= [^\s/@]* @ )
    | (?: :// | @ (?= [a-z0-9-]+ \. ) ) [a-z0-9-]{1,63} (?: \. [a-z0-9-]{1,63} )* (?! [A-Za-z0-9+_=-] ) (?: : [0-9]+ )? (?P<path> / [^?\#]* )?
    | (?P<run> [A-Za-z0-9+/_=-]{20,} )""", re.VERBOSE)
_PIECE = re.compile(r"[A-Za-z0-9+_-]{20,}")  # of a path or an assignment
_WORD = r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*|[0-9]+)"
_PATH = re.compile(rf"/*{_WORD}(?:[_-]{_WORD})*(?:/+{_WORD}(?:[_-]{_WORD})*)+/*")
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
_UUID = re.compile(r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}", re.IGNORECASE)


def read_ranks(path: str) -> tuple[tuple[bytes, int], ...]:
    """The ranks of a tiktoken vocabulary file."""
    with open(path, "rb") as lines:
        return tuple((base64.b64decode(word), int(rank)) for word, rank in map(bytes.split, lines))


@lru_cache(maxsize=1)
def _encoding(ranks: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens={})


def _is_random(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> bool:
    kinds = bool(re.search("[0-9]", text)) + bool(re.search("[a-z]", text)) + bool(re.search("[A-Z]", text))
    if kinds < 2 or not re.search("[0-9]", text) or _DIGEST.fullmatch(text) or _UUID.fullmatch(text):
        return False
    return len(text) / len(encoding.encode_ordinary(text)) < chars_per_token


def _random_parts(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> Iterator[tuple[int, int]]:
    """Places of key-like runs that read like random strings, or else of such pieces of them."""
    for chunk in _CHUNK.finditer(text):
        for part in _PART.finditer(text, *chunk.span()):
            run = part["run"]
            if run and not _PATH.fullmatch(run) and _is_random(run, encoding, chars_per_token):
                yield part.span()
            elif part["path"] or run and ("/" in run or "=" in run):
                for piece in _PIECE.finditer(text, *part.span("run" if run else "path")):
                    if _is_random(piece[0], encoding, chars_per_token):
                        yield piece.span()


def find_secrets(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind; places count code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    starts, ends = [], []  # of the stretches that the known forms cover
    for start, end, _ in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    for start, end in _random_parts(text, encoding, chars_per_token):
        before = bisect_left(starts, end)
        if not before or ends[before - 1] <= start:
            found.append((start, end, "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each secret, overlapping ones together, replaced by a mark."""
    out, at = [], 0
    for start, end, _ in spans:
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = end
    return "".join([*out, text[at:]])


def redact(ranks_file: str, chars_per_token: float = 2.0) -> Callable[[Column | str], Column]:
    """A column function: the text with every secret replaced by ``[secret]``; a null stays null."""
    ranks = read_ranks(ranks_file)

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks)
        return pd.Series([t if t is None else _redacted(t, find_secrets(t, encoding, chars_per_token)) for t in texts], dtype=object)

    return run


def scan_secrets(docs: DataFrame, ranks_file: str, chars_per_token: float = 2.0) -> DataFrame:
    """Find the secrets of every whole text.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (digest of the known
    forms' spans) and spans (all of them as kind:start:end). Rows are scanned one by one,
    whatever their ids; a null or empty text has no secrets.
    """
    ranks = read_ranks(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            spans = [find_secrets(t or "", encoding, chars_per_token) for t in texts]
            counts = [pa.array([sum(s[2] == kind for s in some) for some in spans], pa.int64()) for kind in KINDS]
            base = [hashlib.sha256(_listed([s for s in some if s[2] != "random"]).encode()).hexdigest() for some in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(base, pa.string()), pa.array([_listed(s) for s in spans], pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
