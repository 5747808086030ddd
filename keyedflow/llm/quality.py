"""Document quality by compression: does a text compress better after good or bad ones?

Two zstandard dictionaries are built from labelled texts. A text is compressed in blocks
with either; the difference of the two sizes, normalised by the larger, tells whose
patterns it shares. A logistic curve, fitted on labelled texts that the dictionaries do not
hold, turns it into a probability. The curve also sees how far the text compresses at all
and its length: a text that merely repeats itself, or is short, leaves little for the
dictionaries to differ in.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 2048  # bytes compressed at a time, so that a long text does not drown the dictionary
_PLACES = 1 << 30


@dataclass(frozen=True)
class QualityModel:
    bad: bytes
    good: bytes
    weights: tuple[float, ...]
    longest: int = 0  # bytes of the longest text that the curve was fitted on


class _Meter:
    def __init__(self, bad: bytes, good: bytes, longest: int):
        self._sizes, self._longest = [], longest
        for content in (bad, good):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=3)
            self._sizes.append(zstandard.ZstdCompressor(
                dict_data=words, write_content_size=False, write_dict_id=False).compress)

    def features(self, data: bytes) -> list[float]:
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]
        bad, good = (sum(len(size(b)) for b in blocks) for size in self._sizes)
        difference = 10 * (bad - good) / max(bad, good)
        density = np.log(min(bad, good) / (len(data) + 16))
        size = np.log(min(len(data), self._longest) + 16) - 7  # the curve says nothing about longer ones
        known = [difference, density, size]
        return [1.0, *known, *(a * b for i, a in enumerate(known) for b in known[i:])]


def _logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - ridge * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _sizes(labelled: DataFrame) -> dict[int, int]:
    return {r["quality"]: r["count"] for r in labelled.where("quality in (0, 1)").groupBy("quality").count().collect()}


def _drawn(sizes: dict[int, int], max_rows: int) -> Column:
    """Whether a row's hashed doc_id is among the share that leaves about ``max_rows`` of its label."""
    place, drawn = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES)), F.lit(False)
    for quality, size in sizes.items():
        drawn = F.when(F.col("quality") == quality, place < min(1.0, max_rows / size) * _PLACES).otherwise(drawn)
    return drawn


def fit(labelled: DataFrame, max_rows: int = 3000, sample_chars: int = 8192, dictionary_bytes: int = 112 << 10) -> QualityModel:
    """Fit on (doc_id, text, quality), with about ``max_rows`` texts of either label.

    The sample is the same in every run: rows whose hashed doc_id is below a bound. Of a text
    longer than ``sample_chars`` characters, it takes a stretch at a hashed place. Rows without a
    text or label are left out. Without both labels, every text scores the share of good ones (or
    a half).
    """
    sizes = _sizes(labelled.where("text is not null"))
    return _fit(labelled.where(_drawn(sizes, max_rows)), sizes, sample_chars, dictionary_bytes)


def fit_by_id(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, sample_chars: int = 8192,
              dictionary_bytes: int = 112 << 10) -> QualityModel:
    """As :func:`fit`, with the labels (doc_id, quality) in a table of their own.

    The sample is drawn from the labels alone, so texts are read once and only the drawn ones move.
    """
    sizes = _sizes(labels)
    drawn = labels.where(_drawn(sizes, max_rows)).select("doc_id", "quality")
    return _fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), sizes, sample_chars, dictionary_bytes)


def _fit(sample: DataFrame, sizes: dict[int, int], sample_chars: int, dictionary_bytes: int) -> QualityModel:
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - sample_chars)) + 1
    rows = sample.where("text is not null").select(
        "quality", F.xxhash64("doc_id").alias("order"),
        F.encode(F.substr("text", place.cast("int"), F.lit(sample_chars)), "UTF-8").alias("text")).collect()
    texts = {q: [bytes(r["text"]) for r in sorted(rows, key=lambda r: (r["order"], bytes(r["text"]))) if r["quality"] == q] for q in (0, 1)}
    if not texts[0] or not texts[1]:
        score = 0.999 if texts[1] else 0.001 if texts[0] else 0.5
        return QualityModel(b"", b"", (float(np.log(score / (1 - score))),))
    contents = []
    for q in (0, 1):
        blocks = [t[i:i + BLOCK] for t in texts[q][::2] for i in range(0, len(t), BLOCK)]
        random.Random(q).shuffle(blocks)
        contents.append(b"".join(blocks)[:dictionary_bytes])
    rest = [(t, q) for q in (0, 1) for t in texts[q][1::2] or texts[q]]
    longest = max(len(t) for t, _ in rest)
    meter = _Meter(*contents, longest)
    features, labels = np.array([meter.features(t) for t, _ in rest]), np.array([q for _, q in rest], float)
    weights = _logistic(features, labels)
    # The sample may hold the labels in another proportion than the labelled texts do.
    weights[0] += np.log(sizes[1] / sizes[0]) - np.log(labels.sum() / (len(labels) - labels.sum()))
    return QualityModel(*contents, tuple(weights.tolist()), longest)


def score(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function: the probability, from 0 to 1, that a text is a good one.

    Whole texts are scored; a null scores like an empty text.
    """

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.array(model.weights)
        meter = _Meter(model.bad, model.good, model.longest) if len(weights) > 1 else None
        for texts in batches:
            rows = np.array([meter.features((t or "").encode()) if meter else [1.0] for t in texts]).reshape(-1, len(weights))
            yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))))

    return run
