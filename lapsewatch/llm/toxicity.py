"""Toxicity of whole texts by a convolutional classifier over hashed word embeddings.

A word's embedding is the sum of three hashed ones: of the whole word and of its first
four and six bytes, so that inflected forms share what they have in common. Filters of
several widths slide over a text's words, each keeps its largest response anywhere in the
text, and a logistic unit weighs those. The network learns from every labelled text: Spark
tasks descend side by side, each on its own texts, and their networks are averaged after
every round. Cross-validation on all of them sets where a score becomes 0.5, and a threshold
for each language.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.bytewords import Words, groups, mix, words
from lapsewatch.llm.frames import BROADCAST_IDS, held_out, table
from lapsewatch.session import checkpointed

BUCKETS = 1 << 15
DIMS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
# One block of filter columns for every place in every width.
PLACES = [(w, j) for w in WIDTHS for j in range(w)]
# For every filter column, its filter's place in ``Network.bias`` and how many words ahead it looks.
UNIT = np.array([WIDTHS.index(w) * FILTERS + f for w, _ in PLACES for f in range(FILTERS)])
AHEAD = np.repeat([j for _, j in PLACES], FILTERS)
FOLDS = 3
# Texts that a task holds at once; up to so many are learned from in one task.
BLOCK = 5000
# Tasks at most, as each sends its networks (3 MB each) to be averaged.
TASKS = 64


@dataclass
class Network:
    embed: np.ndarray  # (3 * BUCKETS, DIMS)
    filters: np.ndarray  # (DIMS, len(PLACES) * FILTERS)
    bias: np.ndarray  # one per width and filter
    weigh: np.ndarray  # one per width and filter
    shift: float = 0.0


@dataclass
class ToxicityModel:
    network: Network
    thresholds: dict[str, float]  # by language; other languages use 0.5


def word_ids(found: Words) -> np.ndarray:
    """Three embedding rows for every word: its own, and those of its first 4 and 6 bytes."""
    start, end = found.starts, found.ends
    prefix = np.zeros(len(start), dtype=np.uint64)
    ids = np.empty((len(start), 3), dtype=np.int32)
    ids[:, 0] = found.hashes >> np.uint64(49)
    for k in range(6):
        at = start + k
        inside = at < end
        prefix = (prefix << np.uint64(8)) | np.where(inside, found.data[np.where(inside, at, start)], 0).astype(np.uint64)
        if k in (3, 5):
            ids[:, 1 + (k == 5)] = (mix(prefix + np.uint64(k)) >> np.uint64(49)).astype(np.int32) + (1 + (k == 5)) * BUCKETS
    return ids


def responses(net: Network, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word vectors, and every filter's response at every word; beyond a text's end stand zero vectors."""
    vectors = net.embed[ids[:, 0]] + net.embed[ids[:, 1]] + net.embed[ids[:, 2]]
    parts = vectors @ net.filters
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(ids))  # words from here to the text's end
    out = np.zeros((len(ids), len(WIDTHS) * FILTERS), dtype=np.float32)
    for p, (w, j) in enumerate(PLACES):
        block = parts[j:, p * FILTERS : (p + 1) * FILTERS]
        at = WIDTHS.index(w) * FILTERS
        # In a single text, all words that far ahead are its own.
        out[: len(block), at : at + FILTERS] += block if len(first) == 2 else block * (left[: len(block), None] > j)
    return vectors, out


def scores(net: Network, found: Words) -> np.ndarray:
    """Between 0 and 1 for every text; a text without words has no filter response."""
    first = found.first
    pooled = np.zeros((len(first) - 1, len(net.bias)), dtype=np.float32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        _, out = responses(net, word_ids(found), first)
        pooled[filled] = np.maximum(np.maximum.reduceat(out, first[filled], axis=0) + net.bias, 0)
    return sigmoid(pooled @ net.weigh - net.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30).astype(np.float64)))


def _step(net: Network, ids: np.ndarray, label: int, rate: float) -> None:
    """One step of stochastic gradient descent on one text."""
    vectors, out = responses(net, ids, np.array([0, len(ids)]))
    top = out.argmax(axis=0)
    pooled = np.maximum(out[top, np.arange(len(top))] + net.bias, 0)
    error = float(sigmoid(pooled @ net.weigh - net.shift)) - label
    back = np.where(pooled > 0, error * net.weigh, 0).astype(np.float32)
    net.weigh -= rate * error * pooled
    net.shift += rate * error
    net.bias -= rate * back
    at, grad = top[UNIT] + AHEAD, back[UNIT]
    used = np.flatnonzero((at < len(ids)) & (grad != 0))
    if len(used):
        at, grad = at[used], grad[used, None]
        down = net.filters[:, used].T * grad
        net.filters[:, used] -= rate * (vectors[at] * grad).T
        np.subtract.at(net.embed, ids[at], rate * down[:, None])


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed word ids of every text with words, in two bytes each: a column's ids differ by less than ``BUCKETS``."""
    for batch in batches:
        for i, j in groups(batch.column(2)):
            found = words(batch.column(2).slice(i, j - i))
            ids = (word_ids(found) % BUCKETS).astype(np.uint16)
            packed = [zlib.compress(ids[a:b].tobytes(), 1) if b > a else None for a, b in zip(found.first[:-1], found.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i), pa.array(packed, pa.binary())], names=["toxic", "lang", "ids"])


@dataclass
class Example:
    """A labelled text; ``fold`` is that of all texts with the same words."""

    toxic: int
    lang: str | None
    packed: bytes

    @property
    def ids(self) -> np.ndarray:
        return np.frombuffer(self.packed, np.uint16).reshape(-1, 3).astype(np.int32) + np.arange(3, dtype=np.int32) * BUCKETS

    @property
    def fold(self) -> int:
        return zlib.crc32(self.packed) % FOLDS


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Example]]:
    """Blocks of at most ``BLOCK`` texts, in an order that does not depend on how they came."""
    held: list[Example] = []
    in_order = lambda rows: sorted(rows, key=lambda r: (r.packed, r.toxic))
    for batch in batches:
        for toxic, lang, packed in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(Example(toxic, lang, zlib.decompress(packed)))
            if len(held) == BLOCK:
                yield in_order(held)
                held = []
    if held:
        yield in_order(held)


def best_cut(score: np.ndarray, toxic: np.ndarray, clean: np.ndarray, otherwise: float, clean_weight: float = 2.0) -> float:
    """The middle of the gap between scores that best separates the classes.

    ``toxic`` and ``clean`` are the numbers of texts with each score. A share of clean texts above
    the cut counts ``clean_weight`` times as much as an equal share of toxic texts below it.
    """
    if not toxic.sum() or not clean.sum():
        return otherwise
    order = np.argsort(score)
    s, t, c = score[order], toxic[order], clean[order]
    gain = clean_weight * np.cumsum(c) / c.sum() - np.cumsum(t) / t.sum()
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    k = best[len(best) // 2]
    return float((s[k] + s[min(k + 1, len(s) - 1)]) / 2)


def occurrences(rows: list[tuple[int, str | None, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """By class, in how many texts each embedding row occurs, and the number of texts."""
    seen, texts = np.zeros((2, 3 * BUCKETS)), np.zeros(2)
    for toxic, _, ids in rows:
        seen[toxic][np.unique(ids)] += 1
        texts[toxic] += 1
    return seen, texts


def first_network(rows: list[tuple[int, str | None, np.ndarray]]) -> Network:
    return network_from(*occurrences(rows))


def network_from(seen: np.ndarray, texts: np.ndarray, prior: float = 3.0) -> Network:
    """A network that starts from how much more often each embedding row occurs in toxic texts.

    The first dimension holds the log of the ratio of shares, drawn towards 0 as if each class
    had ``prior`` more texts with every word. So words seen once say little, and few labelled
    texts are enough to begin with.
    """
    share = seen / np.maximum(texts, 1)[:, None] + prior / max(texts.min(), 1)
    rng = np.random.default_rng(7)
    net = Network(
        rng.normal(0, 0.01, (3 * BUCKETS, DIMS)).astype(np.float32),
        rng.normal(0, 0.1, (DIMS, len(PLACES) * FILTERS)).astype(np.float32),
        np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
        np.full(len(WIDTHS) * FILTERS, 0.1, dtype=np.float32),
    )
    net.embed[:, 0] = np.log(share[1] / share[0])
    net.filters[0] = np.abs(net.filters[0]) + 0.3
    return net


def _summed(texts: DataFrame, work: Callable[[Iterator[list[Example]]], list[np.ndarray]]) -> list[np.ndarray]:
    """The sums over all tasks of the arrays that ``work`` makes of a task's blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(_blocks(batches))
        yield pa.RecordBatch.from_arrays([pa.array([a.astype(np.float64).tobytes() for a in made], pa.binary()), pa.array([list(a.shape) for a in made], pa.list_(pa.int64()))], names=["data", "shape"])

    arrays = texts.mapInArrow(run, "data binary, shape array<bigint>").withColumn("at", F.monotonically_increasing_id() % (1 << 33))
    load = lambda r: (r.at, np.frombuffer(bytes(r.data)).reshape(r.shape))
    added = arrays.rdd.map(load).reduceByKey(np.add, 8).collect()
    return [a for _, a in sorted(added, key=lambda x: x[0])]


def _parts(net: Network) -> list[np.ndarray]:
    return [net.embed, net.filters, net.bias, net.weigh, np.array([net.shift])]


def _descend(texts: DataFrame, nets: list[Network], rates: list[float]) -> list[Network]:
    """``nets`` after one pass over all texts for every rate; network ``k`` skips fold ``k``.

    Tasks start from the same networks; the results are averaged by the number of texts.
    """
    sent = texts.sparkSession.sparkContext.broadcast(nets)

    def work(blocks: Iterator[list[Example]]) -> list[np.ndarray]:
        own, rng, n = copy.deepcopy(sent.value), np.random.default_rng(11), 0
        for block in blocks:
            n += len(block)
            for rate in rates:
                for i in rng.permutation(len(block)):
                    ids, fold = block[i].ids, block[i].fold
                    for k, net in enumerate(own):
                        if k != fold:
                            _step(net, ids, block[i].toxic, rate)
        # Only the changes are sent: most words do not occur in a task's texts, and zeros take no space.
        return [np.array([n]), *(n * (part - was) for net, first in zip(own, sent.value) for part, was in zip(_parts(net), _parts(first)))]

    total, *moved = _summed(texts, work)
    parts = [(was + m / total[0]).astype(np.float32) for was, m in zip([p for net in nets for p in _parts(net)], moved)]
    return [Network(*parts[i : i + 4], float(parts[i + 4][0])) for i in range(0, len(parts), 5)]


def train(docs: DataFrame, labels: DataFrame, steps: int = 10_000) -> ToxicityModel | None:
    """Learn from every text of ``docs`` with a label in ``labels`` (doc_id, toxic).

    ``lang`` of ``docs``, if there, serves only to set the thresholds. There are at least two
    passes over the texts, and up to 30 while those take fewer than ``steps`` steps. Returns None
    unless both classes occur.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = known.count()
    if not n:
        return None
    tasks = min(TASKS, -(-n // BLOCK))
    # Texts stay where they are as long as the labels fit every executor.
    known = F.broadcast(known) if n <= BROADCAST_IDS else known
    texts = docs.select("doc_id", _lang(docs), F.col("text").cast("string").alias("text")).join(known, "doc_id")
    rows = checkpointed(texts.select("toxic", "lang", "text").mapInArrow(_word_rows, "toxic int, lang string, ids binary").where("ids IS NOT NULL").repartition(tasks))
    return fit(rows, steps)


def fit(texts: DataFrame, steps: int) -> ToxicityModel | None:
    """Train on ``toxic``, ``lang`` and word ids of each text, in the partitions that they have.

    Where a score becomes 0.5, and the thresholds, come from scores that each text gets from a
    network trained on the other folds.
    """

    def count(blocks: Iterator[list[Example]]) -> list[np.ndarray]:
        seen, n = np.zeros((FOLDS, 2, 3 * BUCKETS)), np.zeros((FOLDS, 2))
        for block in blocks:
            for k in range(FOLDS):
                more, texts = occurrences([(r.toxic, r.lang, r.ids) for r in block if r.fold == k])
                seen[k] += more
                n[k] += texts
        return [seen, n]

    found = _summed(texts, count)
    if not found or not found[1].sum(axis=0).all():
        return None
    seen, n = found
    nets = [network_from(seen.sum(axis=0) - own, n.sum(axis=0) - m) for own, m in [*zip(seen, n), (0, 0)]]
    epochs = int(min(30, max(2, steps // n.sum())))
    rates = [0.02 * (1.05 - epoch / epochs) for epoch in range(epochs)]
    # A single task needs no averaging between its rounds.
    for some in [rates] if texts.rdd.getNumPartitions() == 1 else [[r] for r in rates]:
        nets = _descend(texts, nets, some)
    *crossed, net = nets
    sent = texts.sparkSession.sparkContext.broadcast(crossed)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            score = [round(_logit(sent.value[r.fold], r.ids), 3) for r in block]
            yield pa.RecordBatch.from_arrays([pa.array([r.lang or "" for r in block], pa.string()), pa.array(score, pa.float64()), pa.array([r.toxic for r in block], pa.int32())], names=["lang", "score", "toxic"])

    # Scores have three decimals, so their number does not grow with the texts.
    counts = texts.mapInArrow(judge, "lang string, score double, toxic int").groupBy("lang", "score").agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).collect()
    lang = np.array([r[0] for r in counts])
    score, toxic, clean = np.array([r[1:] for r in counts], dtype=float).T
    cut = best_cut(score, toxic, clean, 0.0)
    net.shift += cut
    score = sigmoid(score - cut)
    return ToxicityModel(net, {x: best_cut(score[lang == x], toxic[lang == x], clean[lang == x], 0.5) for x in sorted(set(lang)) if x})


def _logit(net: Network, ids: np.ndarray) -> float:
    _, out = responses(net, ids, np.array([0, len(ids)]))
    return float(np.maximum(out.max(axis=0) + net.bias, 0) @ net.weigh - net.shift)


def _lang(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string").alias("lang")


def _predict(batches: Iterator[pa.RecordBatch], net: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column(2)
        found = [scores(net, words(text.slice(i, j - i))) for i, j in groups(text, 1 << 20)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(found) if found else [], pa.float64())], names=["doc_id", "lang", "score"])


def predict(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and ``over_threshold`` of every row of ``docs``.

    The score comes from the text alone; ``predicted`` is 1 from 0.5 on. ``over_threshold``
    compares it with the threshold of the row's ``lang``. Null and empty texts get the score
    of a text without any response. Without a model every score is 0.
    """
    rows = docs.select("doc_id", _lang(docs), F.col("text").cast("string").alias("text"))
    if model is None:
        rows, thresholds = rows.select("doc_id", "lang", F.lit(0.0).alias("score")), {}
    else:
        sent = docs.sparkSession.sparkContext.broadcast(model.network)  # 3 MB whatever the data
        id_type = docs.schema["doc_id"].dataType.simpleString()
        rows = rows.mapInArrow(lambda b: _predict(b, sent.value), f"doc_id {id_type}, lang string, score double")
        thresholds = model.thresholds
    return rows.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= _threshold(thresholds)).alias("over_threshold"))


def _threshold(thresholds: dict[str, float]) -> Column:
    cut = F.lit(0.5)
    for lang, value in thresholds.items():
        cut = F.when(F.col("lang") == lang, F.lit(value)).otherwise(cut)
    return cut


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held = held_out(F.col("doc_id"), 5, 0)
    model = train(docs, table(spark, folder, "labels").where(~held))
    return predict(docs, model).select("doc_id", held.alias("held_out"), "score", "predicted", "over_threshold")
