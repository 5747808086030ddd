"""What each filter of a chain removes, in every order in which the chain could run.

Documents are reduced to one row of facts, then to counts per part of the corpus and set of
failed filters: at most 2 to the power of the filters for each part. Every such cell is folded
over all orders with SQL's higher-order functions, which gives one weighted struct per order
and step, and the structs of a part's cells are added element by element. No document is
compared with an order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import stored

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
TEXT_FILTERS = ["A", "B", "C", "D", "E"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of four filters; a null is an empty text.

    They want at least 100 words, four in five of them distinct, at most one capital A-Z in
    ten characters, and none of the characters ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)).cast("long") < 80 * F.size(words).cast("long"),
        100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    ]


def _mask(failures: Sequence[Column]) -> Column:
    return sum((F.coalesce(f, F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(failures)), F.lit(0))


def text_facts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``part`` (its lang), ``mask`` of failed filters, ``good``, ``toxic``.

    The fifth filter fails where a smaller doc_id has the same text. Rows without a doc_id never
    fail it and have no labels; rows that share an id are no copies of each other. A document
    with several labels is good or toxic if any of them says so.
    """
    facts = stored(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), _mask(text_failures(F.col("text"))).alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "filter-facts")
    first = facts.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = first.withColumn("is_first", F.lit(True))
    known = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # The id is part of the key, so that copies of one text spread over the tasks.
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return facts.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("mask") + copy.cast("int") * 16).alias("mask"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def _fold(cell: Column, order: Column) -> Column:
    """What happens to the documents of ``cell`` at each step of ``order``, an array of filter bits."""
    n, mask = cell["n"], cell["mask"]

    def step(state: Column, bit: Column) -> Column:
        fails, gone = mask.bitwiseAND(bit) != 0, state["gone"]

        def count(when: Column, of: Column = n) -> Column:
            return F.when(when, of).otherwise(F.lit(0).cast("long"))

        here = fails & ~gone
        done = F.struct(*(c.alias(name) for name, c in zip(COUNTS, [
            count(~fails & ~gone), count(here), count(fails & gone), count(mask == bit),
            count(here, cell["good"]), count(here, cell["toxic"])])))
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(done)).alias("steps"))

    none = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda s: s["steps"])


def audit_orders(facts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Counts per part, order of the filters and step, from rows (part, mask, good, toxic).

    Bit i of ``mask`` tells whether a document fails ``filters[i]``. ``kept`` documents are left
    after the step, ``removed`` fail there, ``redundant`` fail its filter but are gone already,
    ``unique_fails`` fail no other filter, ``good_lost`` and ``toxic_lost`` are removed there.
    ``shapley`` adds up what the step's filter removes over all orders. Every part has a row for
    every order and step. An empty input gives no rows.
    """
    orders = list(permutations(range(len(filters))))
    bits = F.array(*(F.array(*(F.lit(1 << i) for i in order)) for order in orders))
    cells = facts.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    zero = F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTS))

    def add(total: Column, cell: Column) -> Column:
        folded = F.flatten(F.transform(bits, lambda order: _fold(cell, order)))
        return F.zip_with(total, folded, lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS)))

    merged = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).select(
        "part", F.posexplode(F.aggregate("cells", F.array_repeat(zero, len(orders) * len(filters)), add)).alias("at", "counts"))
    letters = F.lit(["".join(filters[i] for i in order) for order in orders])
    named = merged.select(
        "part", letters[F.floor(F.col("at") / len(filters)).cast("int")].alias("filter_order"),
        (F.col("at") % len(filters) + 1).alias("step"), "counts.*")
    name = F.col("filter_order").substr(F.col("step"), F.lit(1))
    removed = named.groupBy("part", name.alias("filter")).agg(F.sum("removed").alias("shapley"))
    return named.withColumn("filter", name).join(removed, ["part", "filter"]).select(
        "part", "filter_order", "step", *COUNTS, "shapley")
