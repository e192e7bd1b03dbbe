"""Reading tables, storing intermediate results and filtering by id, shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import ensure_checkpoint_dir

# Id lists up to this length (8 bytes each) are sent to every executor; longer ones are joined by a shuffle.
BROADCAST_IDS = 1_000_000
BATCH_LIMIT, BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared checkpoint folder and read back.

    Later steps then read the files, also after executors are lost. The folder is
    removed when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def mapped(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow(work, schema)`` for work on long texts, which needs much memory for a while.

    Spark keeps its Python workers for later tasks. So each gives its free memory back to the
    system at the end of a task; else every executor would carry the peaks of all its workers.
    For the same reason texts go to them in batches of ``BATCH`` bytes, unless the session has a
    limit of its own.
    """
    if df.sparkSession.conf.get(BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(BATCH_LIMIT, BATCH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def by_id(docs: DataFrame, ids: DataFrame, keep: bool, key: str = "doc_id", limit: int = BROADCAST_IDS) -> DataFrame:
    """The rows of ``docs`` whose id is (``keep``) or is not in the one-column table ``ids``.

    ``ids`` is counted first: up to ``limit`` it is broadcast, so texts are not
    shuffled; beyond, both sides are shuffled by id. A row without an id is in no list.
    """
    ids = ids.toDF("__id").where("__id IS NOT NULL")
    if ids.limit(limit + 1).count() <= limit:
        ids = F.broadcast(ids)
    return docs.join(ids, docs[key] == ids["__id"], "left_semi" if keep else "left_anti")


def without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` but for those that ``dropped(docs)`` lists by ``doc_id``.

    Where ids repeat or are missing, the rows are numbered in the order of id and text, and
    ``dropped`` gets ``doc_id`` (the number), ``text`` and ``own_id``. So a decision always falls
    on one row, never on another with the same id.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return by_id(docs, dropped(docs).select("doc_id"), keep=False)
    rows = docs.select(F.struct("*").alias("row")).orderBy("row.doc_id", "row.text")
    rows = stored(rows.select("row", F.monotonically_increasing_id().alias("number")))
    numbered = rows.select(F.col("number").alias("doc_id"), "row.text", F.col("row.doc_id").alias("own_id"))
    left = by_id(rows, dropped(numbered).select("doc_id"), keep=False, key="number")
    return left.select("row.*")


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out part: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def class_sample(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label`` (all, if fewer), picked by a hash of ``doc_id``."""
    share = F.lit(None).cast("double")
    for value, n in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_class / n)).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(label)), 11) / F.lit(float(1 << 53))
    return rows.where(draw < share)
