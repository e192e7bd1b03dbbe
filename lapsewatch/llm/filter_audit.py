"""How quality filters interact: what each removes, and what it only removes before another would.

One pass of a finite-state transducer over the UTF-8 bytes of every text counts its words,
capitals, characters and symbols. The words' places go into a hash table that compares the
bytes of every hit, which gives the exact number of different words. A document is then
nothing more than the set of filters it fails, and all orders of the filters are worked out
from the number of documents with each set.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.bytewords import groups, mix, text_buffers
from lapsewatch.llm.frames import stored, table

# A: few words, B: repeated words, C: many capitals, D: symbols, E: text seen before.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
BLOCK = 1 << 20

# What the transducer says about a byte.
OPENS, CAPITAL, CONTINUES, SYMBOL, CLOSES = 1, 2, 4, 8, 16


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """For every byte the next state (1 within a word), and for every state and byte what is said."""
    byte = np.arange(256)
    within = ~np.isin(byte, [9, 10, 11, 12, 13, 32])
    said = np.zeros((2, 256), dtype=np.uint8)
    said |= np.where((byte >= 65) & (byte <= 90), CAPITAL, 0).astype(np.uint8)
    said |= np.where((byte & 0xC0) == 0x80, CONTINUES, 0).astype(np.uint8)
    said |= np.where(np.isin(byte, list(b"#$%&*|")), SYMBOL, 0).astype(np.uint8)
    said[0, within] |= OPENS
    said[1, ~within] |= CLOSES
    return within.astype(np.uint16), said.ravel()


NEXT, SAID = _transducer()


@dataclass
class Measured:
    """Per text: code points, capitals, symbols, words and different words."""

    points: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray
    words: np.ndarray
    distinct: np.ndarray


def measure(texts: pa.Array) -> Measured:
    """Run the transducer over all texts; white space put after each closes its last word."""
    raw, bounds = text_buffers(texts)
    n = len(bounds) - 1
    data = np.insert(raw, bounds[1:], 32)
    first = bounds[:-1] + np.arange(n)
    counts = np.zeros((4, n), dtype=np.int64)
    starts, ends, state = [], [], 0
    for low in range(0, len(data), BLOCK):
        part = data[low : low + BLOCK]
        states = NEXT[part]
        before = np.concatenate(([np.uint16(state)], states[:-1]))
        state = states[-1]
        said = SAID[(before << np.uint16(8)) | part]
        starts.append(np.flatnonzero(said & OPENS) + low)
        ends.append(np.flatnonzero(said & CLOSES) + low)
        own = int(np.searchsorted(first, low, side="right")) - 1
        until = int(np.searchsorted(first, low + len(part)))
        cuts = np.concatenate(([0], first[own + 1 : until] - low))
        for k, flag in enumerate((OPENS, CAPITAL, CONTINUES, SYMBOL)):
            counts[k, own:until] += np.add.reduceat((said & flag) != 0, cuts, dtype=np.int64)
    words, capitals, continued, symbols = counts
    start, end = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (starts, ends))
    distinct = count_distinct(data, start, end, np.repeat(np.arange(n), words), n)
    return Measured(np.diff(bounds) - continued, capitals, symbols, words, distinct)


class Spans:
    """Words given by their places in ``data``, read eight bytes at a time."""

    LONG = 64  # bytes; what a word has beyond them is read at once

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
        self.eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=self.data, strides=(1,))
        self.start, self.end, self.length = start, end, end - start

    def _read(self, word: np.ndarray, k: int) -> np.ndarray:
        """Bytes 8k to 8k + 7 of each word, zero beyond its end."""
        missing = np.maximum(8 * (k + 1) - self.length[word], 0).astype(np.uint64)
        return self.eight[self.start[word] + 8 * k] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (missing * np.uint64(8)))

    def _rest(self, word: int) -> bytes:
        return self.data[self.start[word] + self.LONG : self.end[word]].tobytes()

    def hashes(self, seed: np.ndarray) -> np.ndarray:
        out, left = mix(seed), np.arange(len(seed))
        for k in range(self.LONG // 8):
            out[left] = mix(out[left] ^ self._read(left, k))
            left = left[self.length[left] > 8 * (k + 1)]
        for word in left:
            out[word] ^= np.uint64(zlib.crc32(self._rest(word)))
        return out

    def same(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether the words at equal places of both lists have the same bytes."""
        out = self.length[one] == self.length[two]
        left = np.flatnonzero(out)
        for k in range(self.LONG // 8):
            equal = self._read(one[left], k) == self._read(two[left], k)
            out[left[~equal]] = False
            left = left[equal & (self.length[one[left]] > 8 * (k + 1))]
        for i in left:
            out[i] = one[i] == two[i] or self._rest(one[i]) == self._rest(two[i])
        return out


def count_distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different words each of the ``n`` texts has; word i belongs to text ``owner[i]``.

    All words enter one open-addressing table at once. A word that meets another one in
    its slot goes on to the next slot, together with all its repeats.
    """
    spans = Spans(data, start, end)
    size = 1 << max(4, (2 * len(start)).bit_length())
    table = np.full(size, -1, dtype=np.int64)
    slot = (spans.hashes(owner.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(start))
    while len(left):
        at = slot[left]
        free = table[at] < 0
        table[at[free]] = left[free]
        held = table[at]
        left = left[~((owner[left] == owner[held]) & spans.same(left, held))]
        slot[left] = (slot[left] + 1) & (size - 1)
    return np.bincount(owner[table[table >= 0]], minlength=n)


def failures(m: Measured) -> np.ndarray:
    """The filters A to D that each text fails, one bit each."""
    failed = (m.words < 50, 100 * m.distinct < 65 * m.words, 100 * m.capitals > 5 * m.points, m.symbols > 0)
    return sum(f.astype(np.int32) << k for k, f in enumerate(failed))


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in groups(batch.column(2)):
            part = batch.slice(i, j - i)
            raw, bounds = text_buffers(part.column(2))
            digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:])]
            failed = pa.array(failures(measure(part.column(2))), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), failed, pa.array(digests, pa.binary())], names=["doc_id", "part", "failed", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part``, set of ``failed`` filters, ``good`` and ``toxic``: a table of at most 128 rows a part."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string"))
    examined = rows.mapInArrow(_examine, f"doc_id {kind}, part string, failed int, digest binary")
    # One row per id, so that a repeated label counts no document twice.
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = examined.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    marked = stored(marked)  # a few dozen bytes a document, read twice
    kinds = ["part", "failed", "good", "toxic"]
    # Equal texts fail the same filters A to D, so copies can be counted without naming them:
    # all documents count as copies, and the first of each text is then moved out.
    everyone = marked.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    first = marked.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *kinds)).alias("first"))
    first = first.groupBy(*[F.col(f"first.{c}").alias(c) for c in kinds]).agg(F.count(F.lit(1)).alias("n"))
    copies = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    moved = first.unionByName(first.withColumns({"failed": copies, "n": -F.col("n")}))
    return everyone.withColumn("failed", copies).unionByName(moved).groupBy(*kinds).agg(F.sum("n").alias("n")).where("n > 0")


STEPS = "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def order_steps(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters for the documents of one part."""
    failed = np.arange(1 << len(FILTERS))
    n, good, toxic = (np.bincount(counts["failed"], weights=counts["n"] * chosen, minlength=len(failed)).astype(np.int64) for chosen in (1, counts["good"], counts["toxic"]))
    rows = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            fails, gone = (failed & own) > 0, (failed & earlier) > 0
            lost = fails & ~gone
            rows.append((name, "".join(order), step, n[~fails & ~gone].sum(), n[lost].sum(), n[fails & gone].sum(), n[own], good[lost].sum(), toxic[lost].sum()))
            earlier |= own
    out = pd.DataFrame(rows, columns=["name", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("name")["removed"].transform("sum")
    return out.drop(columns="name").assign(part=counts["part"].iloc[0])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source, order of the five filters and step: what stays, what goes, and what went before.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. A null text counts as empty, a null source as the part ''. Of equal texts the
    smallest id passes filter E; of rows that repeat that id too, one passes. A row without
    an id comes after all others and has no label. An empty table gives an empty result.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(order_steps, STEPS)


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the five filters over all documents, source by source."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))
