"""Starting streaming queries and reading back what they wrote."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyedflow.session import scratch_path


def locations(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; fresh ones under the shared folder if not given."""
    base = None if out and checkpoint else scratch_path(spark, name)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def run_until_processed(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query over all input available now, then stop. A restart with the same
    checkpoint resumes after the last committed micro-batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_until_quiet(query: StreamingQuery, quiet_ms: int) -> None:
    """Stop a query with timers after the first micro-batch that began ``quiet_ms`` after the last input.

    That micro-batch is awaited, however long it takes, so no timer that was due by then is lost.
    """
    quiet_from = None
    while not query.awaitTermination(1):
        for done in query.recentProgress:
            began, took = datetime.fromisoformat(done.timestamp), done.durationMs
            if done.numInputRows or quiet_from is None:
                # Records arrive when their micro-batch is planned, before its work starts.
                planned = took.get("triggerExecution", 0) - took.get("addBatch", 0)
                quiet_from = began + timedelta(milliseconds=planned + quiet_ms)
            elif began >= quiet_from:
                query.stop()
                return


def read_batches(spark: SparkSession, path: str, last: int | None = None) -> DataFrame:
    """The micro-batch folders (``batch_id=<n>``) under ``path``, up to the ``last`` that is committed."""
    batches = spark.read.option("basePath", path).parquet(path)
    return batches if last is None else batches.where(F.col("batch_id") <= last)


def previous_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The folder written by micro-batch ``batch_id - 1`` (empty before the first)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/batch_id={batch_id - 1}")
