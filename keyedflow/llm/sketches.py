"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, and the smallest
few in any case, so that short texts can be told apart. Unlike a sketch
of fixed size it grows with the text, so the sketches of a short and a very long document
can be compared, and those of parts merge: the same rule applied to their union. Everything here is built from Spark SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.common import bucket_count

BUCKET_BYTES = 8 << 20
LEAST = 16  # hashes that a sketch keeps whatever their size, if the text has as many


def _limit(one_in: int) -> int:
    return -(1 << 63) + (1 << 64) // one_in


def with_sketch(df: DataFrame, text: str, sketch: str, shingle_words: int = 5, one_in: int = 8) -> DataFrame:
    """Add ``sketch``: the distinct shingle hashes of ``text`` below 1/``one_in`` of the range, in order.

    Where these are fewer than ``LEAST``, the sketch has the ``LEAST`` smallest hashes. A text with
    fewer words than a shingle is one shingle; only one without words has an empty sketch.
    """
    words, hashes, low = f"{sketch}_words", f"{sketch}_hashes", f"{sketch}_low"
    split = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    shingle = lambda first, at: F.xxhash64(first, *(F.get(words, at + i) for i in range(1, shingle_words)))
    return (
        df.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
        .withColumn(hashes, F.transform(F.slice(words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))), shingle))
        .withColumn(low, F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < F.lit(_limit(one_in))))))
        .withColumn(sketch, F.when(F.size(low) >= LEAST, F.col(low)).otherwise(
            F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST)))
        .drop(words, hashes, low)
    )


def containment(a: str, b: str, one_in: int = 8) -> Column:
    """Estimated share of the smaller text's shingles that the other text holds, from 0 to 1.

    Only the part of the hash range that both sketches cover counts: a sketch of fewer than
    ``LEAST`` hashes has all of its text. Two texts without words count as alike; texts of which
    one has no hash in that part count as unlike.
    """
    reach = lambda s: F.when(F.size(s) < LEAST, F.lit((1 << 63) - 1)).otherwise(
        F.greatest(F.lit(_limit(one_in) - 1), F.get(s, F.size(s) - 1)))
    both = F.least(reach(a), reach(b))
    least = F.least(*(F.size(F.filter(s, lambda h: h <= both)) for s in (a, b)))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise(
        F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(0.0))


def fingerprint(sketch: str) -> Column:
    """The sketch as a string of 16 hexadecimal digits a hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(df: DataFrame, columns: list[str], size_column: str) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by descending doc_id; the first follows the last.

    Rows are dealt to ranges of doc_id whose upper ends are ids of the table. The row at an
    upper end also goes, as a guest, to the range above it, where it follows the last row; so
    each range is complete by itself and no task orders the whole table. Rows without an id
    come last, and rows with the same id follow each other by ``size_column``.
    """
    parts = bucket_count(df, size_column, BUCKET_BYTES)
    shares = [(i + 1) / parts for i in range(parts)]
    ends = df.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] or [0]
    ends = sorted(set(ends))
    steps = [1 << i for i in reversed(range(len(ends).bit_length()))]
    bounds = F.lit(ends)
    # Binary search: how many upper ends lie below the id.
    part = F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(
        F.get(bounds, low + step - 1) < F.col("doc_id"), low + step).otherwise(low))
    placed = df.withColumn("part", part)
    at_end = F.get(bounds, F.col("part")) == F.col("doc_id")
    home = F.struct(F.col("part").alias("range"), F.lit(False).alias("guest"))
    above = F.struct(((F.col("part") + 1) % len(ends)).alias("range"), F.lit(True).alias("guest"))
    dealt = placed.withColumn("place", F.explode(F.when(at_end, F.array(home, above)).otherwise(F.array(home))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc_nulls_last("doc_id"), size_column)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).where("not place.guest").drop("part", "place")


def sketch_documents(docs: DataFrame, shingle_words: int = 5, one_in: int = 8) -> DataFrame:
    """Fingerprint every whole text and its edited form, and compare them.

    The edited form has its last third replaced by the beginning of the next document's text,
    by descending doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (see :func:`containment`). A null text
    counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_sketch(texts, "text", "sketch", shingle_words, one_in), ["text", "sketch"], "text")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = pairs.select(
        "doc_id", "sketch", "next_sketch", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substr("text", F.lit(1), F.length("text") - third), F.substr("next_text", F.lit(1), third)).alias("edited"))
    return with_sketch(edited, "edited", "edited_sketch", shingle_words, one_in).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint("sketch").alias("fingerprint"),
        fingerprint("edited_sketch").alias("edited_fingerprint"),
        containment("sketch", "edited_sketch", one_in).alias("near_edited"), containment("sketch", "next_sketch", one_in).alias("near_next"))
