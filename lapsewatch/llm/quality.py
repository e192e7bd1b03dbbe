"""Choose documents that read like good ones by importance resampling.

Two generative models of hashed n-grams are counted, one over texts known to be good
(the target) and one over all texts (raw). A document's log weight is the log of the
ratio of its probabilities under the two. Gumbel top-k sampling, which adds Gumbel noise
to the log weights and takes the k largest, then draws documents without replacement in
proportion to their weights.

N-grams are runs of one and two words and of one to three word forms. A form is a
word's case, ending, length and whether it repeats a word just before, which is what
lists, shouting, symbol noise and stuck text have in common whatever their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.bytewords import Words, groups, mix, text_buffers, words
from lapsewatch.llm.frames import class_sample, held_out, mapped, stored, table, without
from lapsewatch.operators.ranking import positions

BUCKETS = 1 << 13

# Character classes by byte: 0 other ASCII, 1 a-z, 2 A-Z, 3 digit, 4 full stop or comma, 5 not ASCII.
_CLASS = np.zeros(256, dtype=np.uint64)
for _first, _last, _kind in ((97, 122, 1), (65, 90, 2), (48, 57, 3), (46, 46, 4), (44, 44, 4), (128, 255, 5)):
    _CLASS[_first : _last + 1] = _kind


def word_forms(raw: np.ndarray, found: Words) -> np.ndarray:
    """A small number for the form of every word."""
    start, end, own = found.starts, found.ends, found.hashes
    length = end - start
    first, second, last = _CLASS[raw[start]], _CLASS[raw[np.minimum(start + 1, end - 1)]], _CLASS[raw[end - 1]]
    again = np.zeros(len(own), dtype=np.uint64)
    for back in (1, 2):
        again[back:] |= own[back:] == own[:-back]
    form = (first * np.uint64(6) + second) * np.uint64(6) + last
    return (form * np.uint64(2) + again) * np.uint64(4) + np.minimum(length // 4, 3).astype(np.uint64)


def gram_buckets(raw: np.ndarray, found: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every kind of n-gram, the bucket at each word and whether the run stays within its text."""
    left = np.repeat(found.first[1:], found.counts()) - np.arange(len(found.hashes))
    for kind, (units, longest) in enumerate(((found.hashes, 2), (word_forms(raw, found), 3))):
        run = np.zeros(len(units), dtype=np.uint64)
        for n in range(1, longest + 1):
            run = mix(run + np.uint64(17 * kind + n))
            run[: len(units) - n + 1] += units[n - 1 :] * np.uint64(0x9E3779B97F4A7C15)
            yield (mix(run) >> np.uint64(51)).astype(np.int64), left >= n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for i, j in groups(batch.column(0)):
            text = batch.column(0).slice(i, j - i)
            found = words(text)
            good = np.repeat(batch.column(1).slice(i, j - i).to_numpy(zero_copy_only=False), found.counts())
            for bucket, inside in gram_buckets(text_buffers(text)[0], found):
                counts[0] += np.bincount(bucket[inside], minlength=BUCKETS)
                counts[1] += np.bincount(bucket[inside & good], minlength=BUCKETS)
    at = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int64()), "raw": pa.array(counts[0][at], pa.int64()), "target": pa.array(counts[1][at], pa.int64())})


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Per bucket the log of target over raw probability; ``good`` is a bounded table of ``doc_id``.

    Target counts are smoothed towards the raw model, so n-grams that no good text
    happens to hold count as neutral when the target is small.
    """
    known = good.select("doc_id").distinct().withColumn("good", F.lit(True))
    marked = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id", "left")
    rows = marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = mapped(rows, _count, "bucket bigint, raw bigint, target bigint").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in counts.collect():  # one row per bucket
        raw[bucket], target[bucket] = r, t
    raw = (raw + 0.5) / (raw + 0.5).sum()
    return np.log((target + 2 * BUCKETS * raw) / (target.sum() + 2 * BUCKETS) / raw).astype(np.float32)


def _weigh(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = []
        for i, j in groups(batch.column(1)):
            text = batch.column(1).slice(i, j - i)
            found = words(text)
            total = np.zeros(len(found.hashes) + 1)
            for bucket, inside in gram_buckets(text_buffers(text)[0], found):
                total[1:] += np.where(inside, ratios[bucket], 0)
            np.cumsum(total, out=total)
            weights.append(np.diff(total[found.first]))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "log_weight": pa.array(np.concatenate(weights) if weights else [], pa.float64())})


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row; 0 for a text without words."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(ratios)
    rows = docs.select("doc_id", F.col("text").cast("string"))
    return mapped(rows, lambda b: _weigh(b, sent.value), f"doc_id {id_type}, log_weight double")


def resample(weighted: DataFrame, k: int, seed: int = 3) -> DataFrame:
    """Add ``kept``: whether a row is among the k that Gumbel top-k sampling draws by ``log_weight``."""
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    key = weighted.withColumn("key", F.col("log_weight") - F.log(-F.log(draw)))
    placed = positions(key, [], -F.col("key"), [F.desc("key"), F.col("doc_id")], out="place", split_rows=50_000)
    return placed.select(*weighted.columns, (F.col("place") < k).alias("kept"))


def chosen(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``kept`` of every row of ``docs``.

    ``labels`` (doc_id, quality) names good (1) and bad (0) texts, of which about
    ``per_class`` of each serve: the good ones as target, and both to set how many
    documents to draw, namely as many as weigh more than the cut that best separates them.
    Without labels of both classes every row is kept. Null texts count as empty; rows that
    repeat an id share its noise.
    """
    sample = stored(class_sample(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "quality", per_class))
    weighted = stored(log_weights(docs, log_ratios(docs, sample.where("quality = 1"))))
    known = weighted.join(F.broadcast(sample), "doc_id").select("log_weight", "quality").toPandas()  # at most the sample
    good = known.loc[known.quality == 1, "log_weight"].to_numpy()
    bad = known.loc[known.quality == 0, "log_weight"].to_numpy()
    if not len(good) or not len(bad):
        return weighted.withColumn("kept", F.lit(True))
    return resample(weighted, weighted.where(F.col("log_weight") > separating_cut(good, bad)).count())


def separating_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The value with the least sum of the shares of good values below and bad values above it."""
    values = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2])
    missed = np.searchsorted(np.sort(good), cuts, side="right") / len(good)
    passed = 1 - np.searchsorted(np.sort(bad), cuts, side="right") / len(bad)
    best = np.flatnonzero(missed + passed <= (missed + passed).min() + 1e-12)
    return float(cuts[best[0]])


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the sampling draws; rows that share an id share its label."""

    def rejected(rows: DataFrame) -> DataFrame:
        known = labels.select("doc_id", "quality")
        if rows is not docs:
            known = known.withColumnRenamed("doc_id", "own_id").join(rows.select("doc_id", "own_id"), "own_id").drop("own_id")
        return chosen(rows, known).where("NOT kept")

    return without(docs, rejected)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The log weight of every document and whether it is chosen, learned from four fifths of the labels."""
    held = held_out(F.col("doc_id"), 5, 0)
    found = chosen(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held))
    return found.select("doc_id", held.alias("held_out"), "log_weight", "kept")
