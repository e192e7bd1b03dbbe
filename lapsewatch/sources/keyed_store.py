"""A Parquet table keyed by columns, updated by idempotent batch merges.

Rows are spread over a fixed number of buckets by a hash of their key. A merge rewrites
only the buckets that hold keys of its batch: it reads them, combines them with the
batch, and writes them to a new folder. One commit record per bucket (written by a Spark
job, so it works on any shared file system Spark can write) then names the folder and the
batch. A batch whose id is already committed is skipped, so replaying a batch after a
stop, or rerunning a whole load, never counts anything twice. Readers see only committed
folders: a merge that dies midway leaves a folder that nothing reads.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "version bigint, batch string, bucket int, folder string"


class KeyedTable:
    """A keyed Parquet table under ``path`` with schema ``schema``.

    ``buckets`` is fixed with the first merge; choose it so that a bucket fits a few tasks.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets
        self._made: list[str] = []  # bucket folders this object wrote, oldest first

    def _file_system(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def _commits(self) -> DataFrame:
        files, folder = self._file_system(f"{self.path}/_commits")
        if not files.exists(folder):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).json(f"{self.path}/_commits")

    def _head(self) -> tuple[int, dict[int, str]]:
        """The latest version, and the current folder of every bucket that has rows."""
        rows = self._commits().groupBy("bucket").agg(F.max("version").alias("version"), F.max_by("folder", "version").alias("folder")).collect()
        return max((r.version for r in rows), default=0), {r.bucket: r.folder for r in rows if r.bucket is not None}

    def committed(self, batch_id: str) -> bool:
        return not self._commits().where(F.col("batch") == batch_id).isEmpty()

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """The latest committed rows (none before the first merge)."""
        return self._read(list(self._head()[1].values()))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def merge(self, batch: DataFrame, batch_id: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Apply ``combine(current, batch)`` unless ``batch_id`` is committed.

        ``combine`` gets the stored rows of all buckets that the batch touches, and returns
        them as they shall be, with this table's columns and no key lost. Returns True when
        the batch was applied, False when it was already there.
        """
        if self.committed(batch_id):
            return False
        batch = batch.persist()  # read for its buckets and for the merge
        try:
            version, current = self._head()
            touched = [r[0] for r in batch.select(self._bucket()).distinct().collect()]
            stored = self._read([current[b] for b in touched if b in current])
            merged = combine(stored, batch).select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            folder = f"v{version + 1:08d}-{uuid.uuid4().hex[:8]}"
            if touched:
                merged.withColumn("_bucket", self._bucket()).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        finally:
            batch.unpersist()
        records = [(version + 1, batch_id, b, f"{folder}/_bucket={b}") for b in touched] or [(version + 1, batch_id, None, None)]
        self.spark.createDataFrame(records, COMMITS).coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        self._drop_replaced(current)
        self._made += [r[3] for r in records if r[3]]
        return True

    def _drop_replaced(self, before: dict[int, str]) -> None:
        """Remove folders of this object's own earlier merges that the version before no longer used.

        The version just replaced stays, for readers that still have it open.
        """
        for folder in [f for f in self._made if f not in before.values()]:
            files, target = self._file_system(f"{self.path}/{folder}")
            files.delete(target, True)
            self._made.remove(folder)


def replace_by_key(key: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine rule for upserts: batch rows replace stored rows with the same key."""

    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        # Null-safe key match, so a NULL key part (a missing type) is a key like any other.
        keys = batch.select(*[F.col(k).alias(f"_new_{k}") for k in key])
        cond = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key]
        kept = current.join(keys, cond, "left_anti")
        return kept.unionByName(batch.select(*current.columns))

    return combine
