"""The corpus operators applied to a folder of tables.

Each job is ``fn(spark, root) -> DataFrame`` over ``documents`` or ``embeddings``, reads
its whole table, and reports small columns (counts, places, digests) from which a run can
be compared with another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import (
    byte_bpe, context_tree, filter_audit, neighbours, packing, quality, resampling, secret_scan, simhash, sketches,
    suffixes, token_files, windows,
)
from keyedflow.llm.common import table
from keyedflow.session import scratch_path


def tokenizer_path(name: str) -> str:
    """A file in the folder of tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids as a token file set, read it back, and digest each document."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=2048)


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups: 3-word shingles, fingerprints at most 2 bits apart."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 20-word passages that occur earlier."""
    return windows.remove_repeated_windows(table(spark, root, "documents"), width=20).drop("kept_text", "removed")


def earlier_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 50-byte strings that earlier documents hold."""
    return suffixes.remove_earlier_strings(table(spark, root, "documents"), width=50).drop("kept_text")


def document_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return sketches.sketch_documents(table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets."""
    return secret_scan.scan_secrets(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def _held_out() -> Column:
    """The quarter of documents whose labels serve to judge a model, not to fit it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality model of the labelled documents that are not held out."""
    return quality.fit_by_id(docs, labels.where(~_held_out()))


def quality_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; a quarter of the labels is held out from fitting."""
    docs, held_out = table(spark, root, "documents"), _held_out()
    model = quality_model(docs, table(spark, root, "labels"))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.score(model)("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vec_id."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def bpe_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    return byte_bpe.encode_documents(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.tiktoken")).drop("ids")


def filter_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language, in all 120 orders."""
    facts = filter_audit.text_facts(table(spark, root, "documents"), table(spark, root, "labels"))
    return filter_audit.audit_orders(facts, filter_audit.TEXT_FILTERS)


def context_tree_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a byte model; a seventh of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return context_tree.score_texts(table(spark, root, "documents"), held_out)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the texts of ``benchmark``."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
