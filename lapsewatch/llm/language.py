"""Language of whole texts: averaged embeddings of hashed subwords under a linear softmax.

Every run of 2, 3 and 4 bytes of a text is hashed to an embedding; their average goes
through a linear softmax. Embeddings and softmax are trained together in NumPy by
stochastic gradient descent on a bounded sample of labelled rows. Part of the sample is
held back to scale the scores to probabilities and to set the score below which a
prediction counts as unreliable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.bytewords import LOWER, text_buffers
from lapsewatch.llm.frames import class_sample, held_out, table

BUCKETS = 1 << 13
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, and embeddings already multiplied with the softmax weights."""

    languages: list[str]
    weights: np.ndarray  # one row per bucket, one column per language
    bias: np.ndarray
    sharpness: float
    threshold: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.weights + self.bias) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def subword_shares(data: np.ndarray) -> np.ndarray:
    """The share of each bucket among the byte runs of a text, A-Z as a-z."""
    text = LOWER[data].astype(np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.float32)
    run = text
    for n in (2, 3, 4):
        if len(text) < n:
            break
        run = (run[:-1] << np.uint32(8)) | text[n - 1 :]
        counts += np.bincount((run * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(19), minlength=BUCKETS)
    return counts / max(counts.sum(), 1.0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffers(batch.column(1))
        found = [subword_shares(data[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
        at = [np.flatnonzero(x).astype(np.uint16) for x in found]
        yield pa.RecordBatch.from_pydict({"lang": batch.column(0), "at": pa.array([a.tobytes() for a in at], pa.binary()), "share": pa.array([x[a].tobytes() for x, a in zip(found, at)], pa.binary())})


def train(labelled: DataFrame, per_language: int = 500, dims: int = 16, epochs: int = 20, precision: float = 0.99) -> LanguageModel | None:
    """Fit a model on about ``per_language`` whole texts of every language of ``labelled`` (doc_id, text, lang).

    A fifth of them calibrates: ``threshold`` is the lowest score from which on at least
    ``precision`` of the predictions are right. Returns None without labelled rows.
    """
    sample = class_sample(labelled.where(F.length("text") > 0), "lang", per_language).select("lang", "text")
    rows = sorted(sample.mapInArrow(_features, "lang string, at binary, share binary").collect())
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    place = [(np.frombuffer(bytes(r.at), np.uint16), np.frombuffer(bytes(r.share), np.float32)) for r in rows]
    answer = np.array([languages.index(r.lang) for r in rows])
    rng = np.random.default_rng(7)
    order = rng.permutation(len(rows))
    check, learn = order[: len(rows) // 5], order[len(rows) // 5 :]
    embed = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    out = rng.normal(0, 0.1, (dims, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    # Averages over thousands of runs are small, so steps are large.
    for epoch in range(epochs):
        step = 20.0 * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            at, share = place[i]
            mean = share @ embed[at]
            error = softmax(mean @ out + bias)
            error[answer[i]] -= 1.0
            back = out @ error
            out -= 0.05 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            embed[at] -= step * np.outer(share, back)
    weights = embed @ out
    logits = np.array([share @ weights[at] for at, share in place]) + bias
    held = check if len(check) else learn
    # Scores are probabilities when their mean is the share of right answers, here with one
    # more right and one wrong answer, as no finite check proves a model free of error.
    expected = ((logits[held].argmax(axis=1) == answer[held]).sum() + 1) / (len(held) + 2)
    sharpness = float(min(np.geomspace(0.01, 10, 121), key=lambda s: abs(softmax(logits[held] * s).max(axis=1).mean() - expected)))
    scores = softmax(logits[held] * sharpness)
    right = scores.argmax(axis=1) == answer[held]
    best = np.argsort(-scores.max(axis=1), kind="stable")
    good = np.flatnonzero(np.cumsum(right[best]) >= precision * np.arange(1, len(best) + 1))
    threshold = float(scores.max(axis=1)[best[good[-1]]]) if len(good) else 1.0
    return LanguageModel(languages, weights, bias, sharpness, threshold)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffers(batch.column(1))
        letters = batch.column(2).to_pylist()
        best, score = [UNKNOWN] * len(letters), [0.0] * len(letters)
        for i, has_letter in enumerate(letters):
            if has_letter:
                scores = model.scores(subword_shares(data[bounds[i] : bounds[i + 1]]))
                best[i] = model.languages[int(scores.argmax())]
                score[i] = float(scores.max())
        reliable = pa.array([s >= model.threshold and b != UNKNOWN for s, b in zip(score, best)], pa.bool_())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "lang_pred": pa.array(best, pa.string()), "score": pa.array(score, pa.float64()), "reliable": reliable})


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``reliable`` of every row of ``docs``, from its text alone.

    A text that is null or has no letter, and every text without a model, is ``und`` with
    score 0. Repeated rows give repeated results.
    """
    text = F.col("text").cast("string")
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred bytes per language and kilobyte of buckets
    return rows.mapInArrow(lambda b: _predict(b, sent.value), f"doc_id {id_type}, lang_pred string, score double, reliable boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held = held_out(F.col("doc_id"), 3, 1)
    model = train(docs.where(~held & F.col("lang").isNotNull()))
    return predict(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score", "reliable")
