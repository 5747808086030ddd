"""Named tables with one row per key, kept current by commits.

A table is a folder. A commit writes its changed rows once, in hash buckets of the key, and
then a small file in ``commits`` that lists the row folders of the new version. A version
exists when its commit file does, and that file appears in one step, so a reader sees the
version before or the version after, never half a change.

Changes are merged when the table is read: the newest row of a key counts, and a deletion hides
the key. After ``max_parts`` commits, the next one writes the merged rows as one folder. Folders
of earlier versions stay, so that readers who began with them can finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from keyedflow.sources.sinks import hash_bucket

DEFAULT_BUCKETS = 16
_BUCKET, _DELETED, _PART = "__bucket", "__deleted", "__part"


class _Folder:
    """The few file operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path))

    def create(self, name: str, text: str) -> None:
        """Add a file that appears complete or not at all; fails if there is one of that name."""
        hadoop = self._jvm.org.apache.hadoop.fs
        draft, final = hadoop.Path(self._path, f".{name}-{uuid.uuid4().hex}"), hadoop.Path(self._path, name)
        stream = self._fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        files = hadoop.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(final), self._gateway.new_array(hadoop.Options.Rename, 0))


class KeyedTable:
    """The table at ``path`` with one row for each value of ``keys``.

    ``bucket_by`` names the key column that lookups give; by default it is the first. One writer
    at a time may commit: of two at once, one fails and leaves the table as the other made it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], *, buckets: int = DEFAULT_BUCKETS, max_parts: int = 10):
        self._spark, self._path = spark, path.rstrip("/")
        self.keys, self._buckets, self._max_parts = list(keys), buckets, max_parts

    def _commit(self, version: int | None = None) -> dict | None:
        folder = f"{self._path}/commits"
        if version is None:
            names = [n for n in _Folder(self._spark, folder).names() if not n.startswith(".")]
            if not names:
                return None
            version = int(names[-1].removesuffix(".json"))
        text = self._spark.read.text(f"{folder}/{version:012d}.json", wholetext=True).first()[0]
        return {"version": version, **json.loads(text)}

    def version(self) -> int | None:
        """The number of the last commit, from 0; None before the first."""
        commit = self._commit()
        return commit and commit["version"]

    def last_batch(self) -> int:
        """The highest ``batch`` committed, -1 if there is none."""
        commit = self._commit()
        return -1 if commit is None else commit["batch"]

    def _merged(self, commit: dict, where: Column | None = None) -> DataFrame:
        """The newest row of every key, deleted ones included."""
        schema = StructType.fromJson(commit["schema"])
        stored = StructType([*schema.fields]).add(_DELETED, BooleanType()).add(_BUCKET, IntegerType())
        parts = [self._spark.read.schema(stored).parquet(f"{self._path}/{p}").withColumn(_PART, F.lit(i))
                 for i, p in enumerate(commit["parts"])]
        rows = reduce(DataFrame.unionByName, parts)
        if where is not None:
            rows = rows.where(where)
        if len(parts) == 1:
            return rows.select(*schema.names, _DELETED)
        rest = [c for c in [*schema.names, _DELETED] if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), _PART).alias("__row"))
        return newest.select(*self.keys, "__row.*").select(*schema.names, _DELETED)

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of the last version, or of an earlier one."""
        commit = self._commit(version)
        if commit is None:
            raise LookupError(f"no commit yet in {self._path}")
        return self._merged(commit).where(~F.col(_DELETED)).drop(_DELETED)

    def read_or(self, schema: str) -> DataFrame:
        """All rows, or none with this schema before the first commit."""
        return self._spark.createDataFrame([], schema) if self._commit() is None else self.read()

    def get(self, key: object) -> DataFrame:
        """The rows whose first key column equals ``key``; only that key's bucket is read."""
        commit = self._commit()
        if commit is None:
            raise LookupError(f"no commit yet in {self._path}")
        field = StructType.fromJson(commit["schema"])[self.keys[0]]
        value = F.lit(key).cast(field.dataType)
        where = (F.col(_BUCKET) == hash_bucket(value, self._buckets)) & (F.col(self.keys[0]) == value)
        return self._merged(commit, where).where(~F.col(_DELETED)).drop(_DELETED)

    def upsert(self, rows: DataFrame, *, deleted: Column | None = None, batch: int | None = None) -> int:
        """Put ``rows`` in place of those with the same keys; returns the new version.

        Keys of ``rows`` are distinct and not null. Rows where ``deleted`` holds remove their key.
        With the ``batch`` number of a stream, a batch that is committed already changes nothing.
        """
        before = self._commit()
        if before and batch is not None and batch <= before["batch"]:
            return before["version"]
        flag = F.lit(False) if deleted is None else F.coalesce(deleted, F.lit(False))
        parts = before["parts"] if before else []
        part = self._write(rows.withColumn(_DELETED, flag))
        commit = {"parts": [*parts, part], "schema": rows.schema.jsonValue(), "batch": before["batch"] if before else -1}
        if batch is not None:
            commit["batch"] = batch
        if len(commit["parts"]) > self._max_parts:
            commit["parts"] = [self._write(self._merged(commit).where(~F.col(_DELETED)))]
        version = before["version"] + 1 if before else 0
        _Folder(self._spark, f"{self._path}/commits").create(f"{version:012d}.json", json.dumps(commit))
        return version

    def replace(self, rows: DataFrame) -> "KeyedTable":
        """Make ``rows`` the whole content, as one commit."""
        before = self._commit()
        commit = {"parts": [self._write(rows.withColumn(_DELETED, F.lit(False)))], "schema": rows.schema.jsonValue(),
                  "batch": before["batch"] if before else -1}
        version = before["version"] + 1 if before else 0
        _Folder(self._spark, f"{self._path}/commits").create(f"{version:012d}.json", json.dumps(commit))
        return self

    def _write(self, rows: DataFrame) -> str:
        part = f"rows/{uuid.uuid4().hex}"
        # Rebalancing gives a bucket few files, and splits one that holds a hot key.
        rows.withColumn(_BUCKET, hash_bucket(F.col(self.keys[0]), self._buckets)).hint("rebalance", F.col(_BUCKET)).write.partitionBy(
            _BUCKET).parquet(f"{self._path}/{part}")
        return part
