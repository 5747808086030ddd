"""Topic dumps as DataFrames.

A topic dump has the columns ``log_offset`` (arrival order), ``topic_partition``, ``ts``
(event time), ``key`` and ``value``. Readers always pass a declared schema: nothing is
inferred, and a column whose type drifted fails the read instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TOPIC = "log_offset bigint, topic_partition int, ts timestamp, key {k}, value {v}"

# Declared schemas of the topics and tables the jobs read.
TOPIC_SCHEMAS = {
    "rating_messages": _TOPIC.format(k="string", v="binary"),
    "contributor_messages": _TOPIC.format(k="string", v="binary"),
    "text_lines": _TOPIC.format(k="string", v="string"),
    "number_records": _TOPIC.format(k="int", v="int"),
    "left_records": _TOPIC.format(k="int", v="string"),
    "right_records": _TOPIC.format(k="int", v="string"),
    "profile_updates": _TOPIC.format(k="string", v="string"),
    "lookup_requests": "request_id bigint, ts timestamp, email string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` dumps."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Batch read of a parquet topic dump (a file or a folder) with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``root`` with its declared schema."""
    return read_topic(spark, table_path(root, name), TOPIC_SCHEMAS[name])


def read_topic_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a parquet topic: every new file is a new slice of the log.

    A path naming a single file is streamed from its folder with a file-name filter,
    because file streams watch folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stripped = path.rstrip("/")
    if _is_file(spark, stripped):
        folder, _, name = stripped.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(stripped)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_named_stream(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    """Streaming read of table ``name`` from ``root`` with its declared schema."""
    return read_topic_stream(spark, table_path(root, name), TOPIC_SCHEMAS[name], **kw)


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows sharing a ``log_offset`` are one record.

    Producer retries carry new offsets and stay. The shuffle is on ``log_offset``,
    which is unique per record, so it never concentrates a hot key in one task, and
    it spreads a topic read as few large splits evenly before per-record decoding.
    """
    return df.dropDuplicates(["log_offset"])
