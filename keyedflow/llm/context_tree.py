"""Language-model scoring with context-tree weighting over bytes.

Every byte of a text is eight binary decisions, most significant bit first. For each
decision there is a tree of contexts: nothing, the last byte, the last two, and so on up to
``DEPTH`` bytes. A node counts the zeros and ones that followed its context in the training
texts and predicts with the Krichevsky-Trofimov estimate. Context-tree weighting mixes the
estimates of all depths, each node weighing its own against what the longer contexts below
it achieved, so frequent contexts are used at full length and rare ones fall back.

The counts grow with the corpus and are never gathered in one place:

1. Each group of texts sends every distinct byte string and word that it holds once, with its
   training count, as packed keys in a bounded number of buckets.
2. Spark adds up the counts, and the trees below each pair of last bytes are solved by themselves.
   Only the two top levels, at most 65,280 nodes however large the corpus, pass the driver.
3. Each bucket answers its groups, in the order in which they asked, and the groups score texts.

Word counts for a simple baseline (add-one smoothed single words) travel the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.byte_runs import byte_class, runs
from keyedflow.llm.common import stored

DEPTH = 5  # bytes of the longest context
EDGE = 0xFF  # stands before and after every text; UTF-8 has no such byte
GROUP_BYTES = 12 << 20  # text that is scored together
SOLVE_KEYS = 1 << 18  # distinct byte strings whose contexts are solved together
BUCKET_BYTES = 2 << 20  # text behind one bucket, until there are MOST_BUCKETS
MOST_BUCKETS = 1024  # beyond, every bucket is cut into slices of groups
SLICE_BYTES = 64 << 20

_WORD = byte_class(rb"[^\x20\x09-\x0D]")
_END_KEY = -1  # the key of the token that ends every text; other words have lower keys, byte strings higher
_LOG2 = math.log(2)

GROUPED = pa.schema([
    ("batch", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
    ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("text", pa.binary())])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up so that it also holds for small ``x``."""
    below, y = np.ones_like(x), x + 8
    for step in range(8):
        below = below * (x + step)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(below)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any sequence with these counts."""
    zeros, ones = np.asarray(zeros, "f8"), np.asarray(ones, "f8")
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1)


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and one edge after each: a key of its context and itself.

    The byte before it is the key's highest, so that sorted keys keep a context's longer
    contexts together. The second array holds where each text's keys begin.
    """
    edge = bytes([EDGE])
    flat = b"".join([*(edge * DEPTH + t + edge for t in texts), bytes(8)])
    window = np.ndarray(len(flat) - 8 - DEPTH, "<u8", flat, strides=(1,))  # eight bytes from every place
    keys = ((window & ((1 << 8 * DEPTH) - 1)) << 8 | window >> 8 * DEPTH & 0xFF).view("i8")
    starts = np.cumsum([0, *(len(t) + 1 + DEPTH for t in texts)])[:-1]
    inside = np.ones(len(keys), bool)
    for back in range(DEPTH):  # keys that would end in the padding of the next text
        inside[starts[1:] - 1 - back] = False
    return keys[inside], np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]


class _Contexts:
    """The context trees below some pairs of last bytes, level by level from the deepest."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("key")
        self.keys, counts = table["key"].to_numpy(), table["n"].to_numpy()
        self.levels = [(self.keys, counts)]  # (context and next byte, how often in training)
        self.up = [np.arange(len(self.keys))]  # place of each deepest entry in every level
        for dropped in range(1, DEPTH - 1):
            shorter = (self.keys >> 8 * (dropped + 1) << 8) | (self.keys & 0xFF)
            entries, place = np.unique(shorter, return_inverse=True)
            self.up.append(place)
            self.levels.append((entries, np.bincount(place, counts, len(entries))))

    def solve(self, bit: int) -> tuple[np.ndarray, ...]:
        """One of the eight decisions.

        Returns the first entry of every node of two bytes, its zeros and ones, the log
        probability that it gives the training data, and for every key the mixed probability of
        its own bit.
        """
        under = chance = achieved = None
        for (entries, counts), place in zip(self.levels, self.up):
            prefix, own = entries >> (8 - bit), (entries >> (7 - bit)) & 1
            new = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            starts, node = np.flatnonzero(new), (np.cumsum(new) - 1)[place]
            total, ones = np.add.reduceat(counts, starts), np.add.reduceat(counts * own, starts)
            estimate = log_estimate(total - ones, ones)
            here = (np.where(own[place], ones[node], (total - ones)[node]) + 0.5) / (total[node] + 1)
            if under is None:
                achieved, chance = estimate, here
            else:
                children = np.bincount(node[under], achieved, len(starts))
                weight = _own_weight(estimate, children)[node]
                chance = weight * here + (1 - weight) * chance
                achieved = np.logaddexp(estimate, children) - _LOG2
            under = np.zeros(len(starts), "i8")
            under[node] = np.arange(len(node))  # one key under each node
        return entries[starts], total - ones, ones, achieved, chance


def _own_weight(estimate: np.ndarray, children: np.ndarray) -> np.ndarray:
    """How far a node trusts its own estimate, given what the longer contexts achieved."""
    return 1 / (1 + np.exp(np.clip(children - estimate, -700, 700)))


def _nodes(entries: np.ndarray, bit: int) -> np.ndarray:
    """The decision that ``bit`` of each entry's next byte takes: 1 to 255, as in a heap."""
    return (1 << bit) | ((entries & 0xFF) >> (8 - bit))


def _sum_tops(table: pa.Table) -> pa.Table:
    """Per last byte and decision: its counts, and what the contexts of two bytes achieved."""
    contexts, sums = _Contexts(table), np.zeros((3, 1 << 16))
    for bit in range(8):
        entries, *values, _ = contexts.solve(bit)
        place = (entries >> 16 << 8) | _nodes(entries, bit)
        sums += [np.bincount(place, v, 1 << 16) for v in values]
    some = np.flatnonzero(sums.any(axis=0))
    return pa.table({"place": some, **dict(zip(("zeros", "ones", "below"), sums[:, some]))})


class _Top:
    """The two shortest contexts of every decision, solved from the sums of all others."""

    def __init__(self, rows: list):
        zeros, ones, below = np.zeros((3, 1 << 16))
        for r in rows:
            zeros[r["place"]], ones[r["place"]], below[r["place"]] = r["zeros"], r["ones"], r["below"]
        zeros, ones, below = (c.reshape(256, 256) for c in (zeros, ones, below))
        self.levels = []
        for _ in range(2):
            estimate = log_estimate(zeros, ones)
            self.levels.append((_own_weight(estimate, below), (ones + 0.5) / (zeros + ones + 1)))
            below = (np.logaddexp(estimate, below) - _LOG2).sum(axis=0, keepdims=True)
            zeros, ones = zeros.sum(axis=0, keepdims=True), ones.sum(axis=0, keepdims=True)

    def mix(self, keys: np.ndarray, bit: int, chance: np.ndarray) -> np.ndarray:
        """``chance`` of the bit of each key's next byte, mixed with the two shortest contexts."""
        node, own = _nodes(keys, bit), (keys >> (7 - bit)) & 1
        for (weights, one), last in zip(self.levels, (keys >> 8 * DEPTH, 0)):
            weight, here = weights[last, node], np.where(own, one[last, node], 1 - one[last, node])
            chance = weight * here + (1 - weight) * chance
        return chance


def _solver(top: _Top) -> Callable[[pa.Table], pa.Table]:
    """The log10 probability of every key's byte after its context."""

    def run(table: pa.Table) -> pa.Table:
        contexts = _Contexts(table)
        value = sum(np.log10(top.mix(contexts.keys, bit, contexts.solve(bit)[-1])) for bit in range(8))
        return pa.table({"key": contexts.keys, "value": value})

    return run


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys ^ keys >> 13 ^ keys >> 29) % buckets


def _bucket_column(key: Column, buckets: int) -> Column:
    mixed = key.bitwiseXOR(F.shiftright(key, 13)).bitwiseXOR(F.shiftright(key, 29))
    return F.pmod(mixed, F.lit(buckets)).cast("int")


class _Group:
    """Texts with the keys of their byte strings and words, and all distinct keys in order."""

    def __init__(self, texts: list[bytes]):
        self.size = len(texts)
        self.keys, self.starts = byte_strings(texts)
        words, _, _, self.text_of_word = runs(texts, _WORD)
        words = words.dictionary_encode()
        low = 1 << 63
        known = np.fromiter((xxhash.xxh3_64_intdigest(w) | low for w in words.dictionary.to_pylist()), "u8", len(words.dictionary))
        self.words = np.minimum(known.view("i8"), _END_KEY - 1)[words.indices.to_numpy()]
        self.asked = np.concatenate([np.unique(np.append(self.words, _END_KEY)), np.unique(self.keys)])

    def training_counts(self, learn: np.ndarray) -> np.ndarray:
        """How often each distinct key occurs in the texts that ``learn`` marks."""
        counts = np.zeros(len(self.asked), "<u4")
        of_key = np.repeat(learn, np.diff(self.starts, append=len(self.keys)))
        ends = np.full(learn.sum(), _END_KEY)
        for found in (self.keys[of_key], self.words[learn[self.text_of_word]], ends):
            known, n = np.unique(found, return_counts=True)
            counts[np.searchsorted(self.asked, known)] = n
        return counts

    def by_bucket(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """The order in which the distinct keys are sent, and the bucket of each."""
        bucket = _buckets(self.asked, buckets)
        order = np.argsort(bucket, kind="stable")
        return order, bucket[order]


def _group_texts(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts in groups, each followed by a row of keys for every bucket that it asks."""

    def rows(number: int, length: int, **columns) -> pa.RecordBatch:
        columns["batch"] = np.full(length, number)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in GROUPED],
            schema=GROUPED)

    def flush(number: int, ids: list, held_out: list[bool], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for at in range(0, len(texts), 1000):
            part = slice(at, at + 1000)
            yield rows(number, len(texts[part]), doc_id=ids[part], held_out=held_out[part], text=[pack(t) for t in texts[part]])
        group = _Group(texts)
        counts = group.training_counts(~np.array(held_out))
        order, bucket = group.by_bucket(buckets)
        names, first = np.unique(bucket, return_index=True)
        keys, counts = (np.split(c[order], first[1:]) for c in (group.asked, counts))
        yield rows(number, len(names), bucket=names, keys=[k.tobytes() for k in keys], counts=[c.tobytes() for c in counts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, held_out, text in zip(*(c.to_pylist() for c in batch.columns)):
                group.append((doc_id, bool(held_out), (text or b"").lower()))
                size += len(group[-1][2]) + 1
                if size >= GROUP_BYTES:
                    yield from flush(number, *map(list, zip(*group)))
                    group, size, number = [], 0, number + 1
        if group:
            yield from flush(number, *map(list, zip(*group)))

    return run


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _add_up(asked: pa.Table) -> pa.Table:
    """The training counts of every distinct key that some groups sent to one bucket."""
    keys, place = np.unique(_joined(asked["keys"], "<i8"), return_inverse=True)
    return pa.table({"key": keys, "n": np.bincount(place, _joined(asked["counts"], "<u4"), len(keys)).astype("i8")})


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """For each row of keys, the counts of its words and the probabilities of its byte strings."""
    model = model.sort_by("key")
    keys = _joined(asked["keys"], "<i8")
    values = model["value"].to_numpy()[np.searchsorted(model["key"].to_numpy(), keys)]
    ends = np.cumsum([len(k.as_buffer()) // 8 for k in asked["keys"]])[:-1]
    parts = [(v[k < 0].astype("<i8").tobytes(), v[k >= 0].astype("<f4").tobytes())
             for k, v in zip(np.split(keys, ends), np.split(values, ends))]
    counts, chances = zip(*parts)
    return pa.table({"batch": asked["batch"], "bucket": asked["bucket"], "counts": pa.array(counts, pa.binary()),
                     "chances": pa.array(chances, pa.binary())})


def _score_group(log_floor: float, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add up the answers for every text of a group."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        group, answers = _Group([unpack(t) for t in texts["text"].to_pylist()]), answers.sort_by("bucket")
        order, _ = group.by_bucket(buckets)
        n_words = np.searchsorted(group.asked, 0)
        words, strings = group.asked[:n_words], group.asked[n_words:]
        count, chance = np.zeros(len(words)), np.zeros(len(strings))
        count[order[order < n_words]] = _joined(answers["counts"], "<i8")
        chance[order[order >= n_words] - n_words] = _joined(answers["chances"], "<f4")
        score = np.add.reduceat(chance[pc.index_in(pa.array(group.keys), pa.array(strings)).to_numpy()], group.starts)
        of_word, end, place = count[np.searchsorted(words, group.words)], count[-1], group.text_of_word
        n_tokens = np.bincount(place, minlength=group.size) + 1
        base = np.bincount(place, np.log10(of_word + 1), group.size) + np.log10(end + 1) - n_tokens * log_floor
        known = np.bincount(place, of_word > 0, group.size) + (end > 0)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"],
            "n_bytes": np.diff(group.starts, append=len(group.keys)) - 1,
            "n_tokens": n_tokens.astype("i8"), "n_known": known.astype("i8"), "base_score": base, "score": score})

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of those not ``held_out``.

    Letters A-Z are lower-cased. ``score`` is the model's log10 probability of the whole text
    and its end, ``bits_per_byte`` the code length that follows from it. ``base_score`` is that
    of the words under single-word counts with add-one smoothing; ``n_tokens`` counts words and
    the end, ``n_known`` those seen in training, ``train_tokens`` all of the training texts.

    A null text is an empty one, and a null ``held_out`` is false. Rows that share an id are
    scored each by itself. Without training texts every byte costs eight bits.
    """
    spark, width = docs.sparkSession, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(MOST_BUCKETS, max(width, total // BUCKET_BYTES))
    slices = 1 + total // (buckets * SLICE_BYTES)
    rows = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    groups = stored(rows.mapInArrow(
        _group_texts(buckets),
        "batch long, bucket int, keys binary, counts binary, doc_id long, held_out boolean, text binary"), "byte-contexts")
    asked = groups.where("bucket is not null").select(
        F.pmod("batch", F.lit(slices)).alias("slice"), "batch", "bucket", "keys", "counts")

    partial = asked.groupBy("bucket", "slice").applyInArrow(_add_up, "key long, n long")
    counts = stored(partial.groupBy("key").agg(F.sum("n").alias("n")), "context-counts")
    contexts, words = counts.where("key >= 0"), counts.where("key < 0")
    # All contexts that end in the same two bytes are solved together.
    parts = max(width, contexts.count() // SOLVE_KEYS)
    part = F.pmod(F.xxhash64(F.shiftright("key", 8 * (DEPTH - 1))), F.lit(parts))
    dealt = contexts.select(part.alias("part"), "key", "n").repartition(parts, "part").groupBy("part")
    tops = dealt.applyInArrow(_sum_tops, "place long, zeros double, ones double, below double")
    top = _Top(tops.groupBy("place").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).collect())
    solved = dealt.applyInArrow(_solver(top), "key long, value double")

    model = solved.unionByName(words.select("key", F.col("n").cast("double").alias("value"))).select(
        _bucket_column(F.col("key"), buckets).alias("of_bucket"), "key", "value",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("of_slice"))
    answers = asked.drop("counts").groupBy("bucket", "slice").cogroup(model.groupBy("of_bucket", "of_slice")).applyInArrow(
        _answer, "batch long, bucket int, counts binary, chances binary")
    tokens = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    texts = groups.where("bucket is null").select(F.col("batch").alias("of_batch"), "doc_id", "held_out", "text")
    scored = texts.groupBy("of_batch").cogroup(answers.groupBy("batch")).applyInArrow(
        _score_group(math.log10(tokens["all"] + tokens["distinct"] + 1), buckets),
        "doc_id long, held_out boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens["all"]).cast("long").alias("train_tokens"),
        "base_score", "score", (-F.col("score") * F.lit(math.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
