"""Prepare the ``documents`` of a folder of tables for training a language model.

The stages filter by quality, keep one of each group of near duplicates, remove passages
that earlier documents hold, redact secrets, and pack what is left into sequences. Each takes
the documents that the stage before it kept, and all but the last return them with the same
columns. Rows without a doc_id, and rows that share one, are documents like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import jobs, packing, quality, secret_scan, simhash, suffixes
from keyedflow.llm.common import stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a changed text, and its length to match."""
    return docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; an empty text is judged like any other."""
    score = quality.score(jobs.quality_model(docs, table(spark, sf_dir, "labels")))
    return docs.where(score("text") >= 0.7).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, once."""
    # Rows are told apart by id and text, so that different texts under one id both stay.
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    # Both joins sort: a broadcast would collect a row per document in the driver.
    group_of = groups.select(F.col("doc_id").alias("row"), "component_id").distinct().hint("merge")
    named = rows.select("row", "doc_id").join(group_of, "row")
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = named.groupBy("component_id").agg(first.alias("row")).select("row")
    return rows.join(kept.hint("merge"), "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def remove_earlier_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 50-byte strings of earlier documents; a text that is all repeats goes."""
    left = suffixes.remove_earlier_strings(docs, width=50, keep=["lang", "source"])
    return _with_text(left.where("n_removed = 0 or n_removed < n_bytes"), "kept_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with every secret replaced by a mark."""
    clean = secret_scan.redact(jobs.tokenizer_path("byte_bpe_50k.tiktoken"))
    return _with_text(docs.withColumn("text", clean("text")), "text")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.json"), capacity=2048, keep_caches=False)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_earlier_passages),
    ("secrets", redact_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
