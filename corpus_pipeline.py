"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before it kept and is written as Parquet before the next
starts, so a lost executor costs one stage's task and not the run. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm import byte_bpe, exact_dedup, mixture, near_dup, quality
from lapsewatch.llm.frames import stored, table


def choose_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that do not read like those labelled as good."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    return near_dup.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixture.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, with digests that prove the round trip."""
    return byte_bpe.token_table(docs)


STAGES = [
    ("quality", choose_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of a table folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
