"""Near duplicates by five-word shingles, found with a multi-index Hamming join of MinHash signatures.

A signature keeps 16 bits of each of 64 MinHash values. Texts with a Jaccard similarity of
0.75 agree in 48 of the 64 places on average, and differ in more than 31 with a probability
of about one in 100,000. Cut into 16 chunks of four places, two signatures that differ in at
most 31 places have a chunk with at most one difference. So each chunk is indexed once for
every place it may differ in, and all pairs within that distance share an index entry.

Entries can be as large as a group of copies or the readers of one popular passage, so
their pairs are never written out:

1. texts with equal shingle sets are one from here on;
2. every text is compared with one leader of each of its entries, and confirmed links give
   first groups, which hold most large groups of copies whole;
3. only texts of entries that still mix groups can have links left. They are joined by their
   rarest shingles, which popular passages are not among, and compared in blocks.

Links are confirmed on full shingle sets (64-bit hashes of the shingles).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.bytewords import groups, mix, words
from lapsewatch.llm.components import components
from lapsewatch.llm.frames import by_id, mapped, stored, table, without

SHINGLE = 5
PLACES, CHUNKS, DISTANCE = 64, 16, 31
WIDTH = PLACES // CHUNKS
BLOCK = 256

_FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of ``texts`` with their sorted distinct shingles, and where each row's begin."""
    for i, j in groups(texts):
        grams, first = words(texts.slice(i, j - i)).ngrams(SHINGLE)
        sets = [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:])]
        yield i, j, np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 16-bit values for every non-empty set."""
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), PLACES), dtype=np.uint16)
    for k, factor in enumerate(_FACTORS if len(starts) else ()):
        out[:, k] = mix(np.minimum.reduceat(shingles * factor, starts)) >> np.uint64(48)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, shingles, first in shingle_sets(batch.column(1)):
            sizes = np.diff(first)
            signed = iter(signatures(shingles, first))
            same = [hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(first[:-1], first[1:])]
            signature = [next(signed).tobytes() if n else None for n in sizes]
            columns = [batch.column(0).slice(i, j - i), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(signature, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "same", "signature"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature under one key for each chunk and each place in it that may differ."""
    for batch in batches:
        signed = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint16).reshape(-1, PLACES).astype(np.uint64)
        for chunk in range(CHUNKS):
            for free in range(WIDTH):
                key = np.full(len(signed), chunk * WIDTH + free, dtype=np.uint64)
                for place in range(WIDTH):
                    if place != free:
                        key = mix((key << np.uint64(16)) + signed[:, chunk * WIDTH + place])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], names=["key", "id"])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, signature of a, signature of b) within the signature distance."""
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, PLACES) for c in (2, 3))
        near = pa.array((one != two).sum(axis=1) <= DISTANCE)
        yield batch.select([0, 1]).filter(near)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, shingles, first in shingle_sets(batch.column(1)):
            packed = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(packed, pa.binary())], names=["id", "shingles"])


def _linked(common: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return 100 * common >= 75 * (one + two - common)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, shingles of a, shingles of b) whose sets are similar enough."""
    for batch in batches:
        found = []
        for x, y in zip(batch.column(2), batch.column(3)):
            one, two = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            found.append(bool(_linked(len(np.intersect1d(one, two, assume_unique=True)), len(one), len(two))))
        yield batch.select([0, 1]).filter(pa.array(found, pa.bool_()))


def _singles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every shingle of a set."""
    for batch in batches:
        for i, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shingles = np.frombuffer(packed, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(np.full(len(shingles), i)), pa.array(np.full(len(shingles), len(shingles)))], names=["shingle", "id", "n"])


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of a block (id, shingles): each text with the first of its linked group."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[code] > 1
    code, owner = np.unique(code[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        part = slice(*np.searchsorted(code, (low, low + 4096)))
        member = np.zeros((len(sets), 4096), dtype=np.float32)
        member[owner[part], code[part] - low] = 1
        common += member @ member.T
    linked = _linked(common.astype(np.int64), size[:, None], size[None, :])
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(sets))]


def _rare_groups(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts (id, group) that share one of their rarest shingles across components.

    With n shingles, a similar text shares at least one of the n - ceil(0.75 n) + 1 rarest.
    """
    singles = stored(mapped(sets, _singles, "shingle bigint, id bigint, n bigint"))
    held = singles.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    repeated = singles.join(held, "shingle")
    # Shingles that only one text holds come first in the order; the others follow by how many hold them.
    text = Window.partitionBy("id")
    place = F.col("n") - F.count(F.lit(1)).over(text) + F.row_number().over(text.orderBy("held", "shingle"))
    rare = repeated.withColumn("place", place).where("place <= n - ceil(0.75 * n) + 1").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    rare = stored(rare.select("shingle", "id", "label"))
    mixed = rare.groupBy("shingle").agg(F.min("id").alias("first"), F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    together = components(rare.join(mixed, "shingle").select(F.col("id").alias("a"), F.col("first").alias("b")))
    return together.withColumnRenamed("label", "group")


def _in_blocks(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare all texts of a group, two blocks at a time."""
    sizes = grouped.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = grouped.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("id", "group", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    return cells.join(sets, "id").groupBy("group", "row", "column").applyInPandas(lambda rows: compare_block(rows[["id", "shingles"]]), "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by a similarity of at least 0.75, directly or through others.

    Returns one row per input row: ``doc_id`` (an integer), ``n_shingles``, ``component_id``
    (the smallest id reachable) and ``kept`` (whether it is the row's own). A text of fewer
    than five words is one shingle; a null text or one without words is linked with nothing.
    Rows that repeat an id and its text share their result; an id must not name two texts.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(mapped(rows, _sketch, "doc_id bigint, n_shingles bigint, same binary, signature binary"))
    classes = stored(sketches.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")).where("id IS NOT NULL"))
    entries = mapped(classes.select("id", "signature"), _entries, "key bigint, id bigint")
    leaders = entries.groupBy("key").agg(F.min(F.struct(F.xxhash64("id").alias("order"), "id")).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(entries.join(leaders.select("key", F.col("leader.id").alias("leader")), "key"))

    one, two = (classes.select(F.col("id").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    pairs = shared.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    near = mapped(pairs.join(one, "a").join(two, "b").select("a", "b", "signature_a", "signature_b"), _close, "a bigint, b bigint")
    texts = by_id(rows, shared.select("id").distinct(), keep=True)
    sets = stored(mapped(texts, _shingle_rows, "id bigint, shingles binary"))
    one, two = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"shingles_{c}")) for c in "ab")
    links = stored(mapped(near.join(one, "a").join(two, "b").select("a", "b", "shingles_a", "shingles_b"), _confirm, "a bigint, b bigint"))

    labels = components(links)
    labelled = shared.join(labels, "id", "left").select("key", "id", F.coalesce("label", "id").alias("label"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("key")
    open_ids = shared.join(mixed, "key", "left_semi").select("id").distinct()
    open_sets = stored(sets.join(open_ids, "id", "left_semi"))
    more = _in_blocks(_rare_groups(open_sets, labels), open_sets)
    labels = components(links.unionByName(more))

    found = sketches.join(classes.select("same", "id"), "same", "left").join(labels, "id", "left")
    component = F.coalesce("label", "id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near duplicates keeps one row, that with the smallest id."""
    return without(docs, lambda rows: near_duplicates(rows).where("NOT kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
