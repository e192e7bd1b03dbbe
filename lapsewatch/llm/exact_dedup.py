"""Exact duplicates of whole texts, safe for texts that make up a large part of the corpus.

Duplicates are combined in three steps, each comparing full texts: within every
input task, within salted shares of each digest, and over the shares. So even a
text that a third of all rows repeat reaches no task more than once per sender.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.bytewords import LOWER, text_buffers
from lapsewatch.llm.frames import mapped, stored, table, without


def _normalised(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, bounds = text_buffers(batch.column(1))
        data = LOWER[raw].tobytes()
        digests = [hashlib.sha256(data[i:j]).hexdigest() for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        columns = {"doc_id": batch.column(0), "text_sha256": pa.array(digests, pa.string())}
        if with_text:
            texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(bounds.tobytes()), pa.py_buffer(data))
            columns["normalised"] = texts.cast(pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def normalised(docs: DataFrame, with_text: bool) -> DataFrame:
    """Per document its id, the SHA-256 of its text with A-Z lowered, and, if asked, that text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_sha256 string" + ", normalised string" * with_text
    return mapped(docs.select("doc_id", F.col("text").cast("string")), lambda b: _normalised(b, with_text), schema)


def exact_duplicates(docs: DataFrame, salts: int = 32, digest_chars: int = 64) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as
    empty. Rows that repeat an id and its text count separately in ``group_size``
    and share their decision. A row without an id counts in its group and is kept,
    as nothing can name it. An empty table gives an empty result.

    ``digest_chars`` is how much of the digest serves as join key. Should different
    texts share a key, their rows are told apart by comparing the texts themselves.
    """
    key = F.substring("text_sha256", 1, digest_chars).alias("key")
    texts = normalised(docs, with_text=True).select("doc_id", key, "normalised")
    local = texts.withColumn("salt", F.spark_partition_id() % salts)
    shares = local.groupBy("key", "normalised", "salt").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = shares.groupBy("key", "normalised").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    winners = stored(groups.select("key", "keep_id", "group_size"))
    members = normalised(docs, with_text=False).select("doc_id", key, "text_sha256")
    found = members.join(winners, "key")
    shared = winners.groupBy("key").count().where("count > 1").select("key")
    if not shared.isEmpty():
        exact = groups.join(shared, "key", "left_semi")
        rows = normalised(docs, with_text=True).select("doc_id", key, "text_sha256", "normalised").join(exact, ["key", "normalised"])
        found = found.join(shared, "key", "left_anti").unionByName(rows.drop("normalised"))
    kept = F.col("doc_id").isNull() | (F.col("doc_id") == F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one row, that with the largest id."""
    return without(docs, lambda rows: exact_duplicates(rows).where("NOT kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(table(spark, folder, "documents"))
