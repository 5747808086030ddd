"""Writing outputs: fanned-out topics, text side outputs, keyed tables and changelogs.

Writers of topics and tables overwrite the folder they are given, so a repeated run leaves the
same rows behind. Text outputs are side effects: each run appends its lines to what is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"


def write_outputs(df: DataFrame, root: str, *, by: str = "output", fmt: str = "parquet") -> None:
    """Write every row to the output named in column ``by``, one folder per output.

    A single partitioned write does all outputs in one pass over the input.
    """
    df.write.mode("overwrite").partitionBy(by).format(fmt).save(root)


def write_text_lines(df: DataFrame, path: str, line: str = "line", *, line_sep: str = CRLF) -> None:
    """Append one text line per row; each line ends in ``line_sep`` (CR LF by default).

    A run adds its files when all of its tasks are done; a run that fails adds none.
    """
    df.select(F.col(line).cast("string")).write.mode("append").option("lineSep", line_sep).text(path)


def write_records(df: DataFrame, path: str, *, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Write records to a topic folder (parquet by default, or ``json``)."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(path)


def through(df: DataFrame, path: str, *, partition: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Hand records over through an intermediate topic folder and continue from it.

    With ``partition`` (an int Column chosen by a user function) the records are
    written into that numbered partition folder, as a producer with a custom
    partitioner would; ``partitions`` bounds the number of partitions.
    """
    out = df
    if partition is not None:
        p = partition if partitions is None else F.pmod(partition, F.lit(partitions))
        out = out.withColumn("out_partition", p.cast("int"))
        out.write.mode("overwrite").partitionBy("out_partition").parquet(path)
    else:
        out.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def hash_bucket(key: Column, buckets: int) -> Column:
    """Stable bucket of a key: ``pmod(xxhash64(key), buckets)``.

    Cast the key to the stored type before looking it up, because the hash of an
    int differs from the hash of the same number as a long.
    """
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a table partitioned by the hash bucket of ``key``, so that reading one key
    touches one partition folder."""
    df.withColumn("bucket", hash_bucket(F.col(key), buckets)).write.mode("overwrite").partitionBy(
        "bucket"
    ).parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int, *, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``; replaying the batch overwrites
    the same folder, so the table never holds a batch twice."""
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(target)
