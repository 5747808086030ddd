"""Session settings and shared scratch locations.

Jobs that must write intermediate tables or streaming checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never a machine-local
temporary folder, so that any executor can read them and lost executors do not lose
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Settings that the jobs are designed for: adaptive execution (runtime coalescing,
# skew-join splitting and size-checked broadcast), UTC timestamps, and the RocksDB
# state store for streaming state that outgrows memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Parquet writers look at the size of their buffers after a hundred rows at the earliest, and
# then only now and then. Where one row can hold megabytes they have to look after every row.
LARGE_ROW_CONF = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size.row.check.min": "1",
    "parquet.block.size.row.check.max": "1",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def expect_large_rows(spark: SparkSession) -> None:
    """Apply :data:`LARGE_ROW_CONF` to the session's later Parquet writes; values that are set already stay."""
    for k, v in LARGE_ROW_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, whatever the session's setting.

    Steps with timers work with no other store. A query keeps the settings that it started with.
    """
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, RECOMMENDED_CONF[_STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this run."""
    return "/".join([shared_root(spark), "keyedflow", *parts, uuid.uuid4().hex])
