"""Compress vectors to a few small codes each: product quantisation in exact integers.

Vectors are cut into parts, and every part gets a codebook by k-means. The vectors are held
in chunks. Within a chunk, each part's pieces are sorted along a Hilbert curve and cut into
blocks, which store the box around their pieces and their sum. In every round, distances
from a box to the codebook entries leave a short list of entries that can be nearest to any
piece in it. A block with one entry left is assigned as a whole by its stored sum; for the
others the distances to the short list are computed. Spark only moves the sums per entry.

Everything is computed in 64-bit integers, so the result does not depend on how rows are
spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.frames import stored, table

SCALE = 4096
# Scaled components are held within these bounds, so that squared distances fit 64 bits.
LARGEST = 1 << 27
CHUNK, BLOCK = 8192, 64
# Label totals up to this number of rows are sent to every executor; longer ones are joined by a shuffle.
BROADCAST_LABELS = 1_000_000


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer ``points`` (one per row) along a Hilbert curve through their bounding box."""
    dims = min(points.shape[1], 60)
    bits = max(1, min(8, 60 // dims))
    low = points[:, :dims].min(axis=0)
    span = np.maximum(points[:, :dims].max(axis=0) - low, 1)
    x = ((points[:, :dims] - low) * ((1 << bits) - 1) // span).T.copy()
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for i in range(dims):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(dims):
            key = key << 1 | (x[i] >> bit & 1)
    return np.argsort(key, kind="stable")


class Blocks:
    """One part of a chunk's vectors in Hilbert order, with the box and the sum of each block."""

    def __init__(self, order: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray):
        self.order, self.values, self.low, self.high, self.total = order, values, low, high, total

    @classmethod
    def of(cls, points: np.ndarray) -> "Blocks":
        order = hilbert_order(points)
        values = points[order]
        at = np.arange(0, len(values), BLOCK)
        return cls(order, values, *(f.reduceat(values, at, axis=0) for f in (np.minimum, np.maximum, np.add)))

    def pack(self) -> list[bytes]:
        kinds = (np.int32, np.int32, np.int32, np.int32, np.int64)
        return [x.astype(k).tobytes() for x, k in zip((self.order, self.values, self.low, self.high, self.total), kinds)]

    @classmethod
    def unpack(cls, packed: list[bytes], width: int) -> "Blocks":
        order, values, low, high = (np.frombuffer(x, np.int32).astype(np.int64) for x in packed[:4])
        return cls(order, *(x.reshape(-1, width) for x in (values, low, high, np.frombuffer(packed[4], np.int64))))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Per block, the entries that may be nearest to a piece within its box."""
        low, high = self.low[:, None] - entries, self.high[:, None] - entries
        least = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=2)
        return least <= most.min(axis=1)[:, None]

    def _open(self, entries: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """The one entry of each settled block (else -1), and the pieces of the others by short list."""
        short = self.shortlists(entries)
        single = np.where(short.sum(axis=1) == 1, short.argmax(axis=1), -1)
        lists, which = np.unique(short[single < 0], axis=0, return_inverse=True)
        blocks = np.flatnonzero(single < 0)

        def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for k, chosen in enumerate(lists):
                rows = (blocks[which.ravel() == k, None] * BLOCK + np.arange(BLOCK)).ravel()
                yield rows[rows < len(self.values)], np.flatnonzero(chosen)

        return single, each()

    def add_to(self, sums: np.ndarray, counts: np.ndarray, entries: np.ndarray) -> None:
        """Add every piece to the sum and the count of its nearest entry."""
        single, others = self._open(entries)
        settled = np.flatnonzero(single >= 0)
        np.add.at(sums, single[settled], self.total[settled])
        np.add.at(counts, single[settled], np.minimum(len(self.values) - settled * BLOCK, BLOCK))
        for rows, chosen in others:
            near, _ = nearest(self.values[rows], entries, chosen)
            for entry in chosen:
                own = rows[near == entry]
                sums[entry] += self.values[own].sum(axis=0)
                counts[entry] += len(own)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every piece, in the order of the chunk's vectors."""
        near, error = np.empty((2, len(self.values)), dtype=np.int64)
        single, others = self._open(entries)
        for entry in np.unique(single[single >= 0]):
            rows = (np.flatnonzero(single == entry)[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(self.values)]
            near[self.order[rows]], error[self.order[rows]] = nearest(self.values[rows], entries, np.array([entry]))
        for rows, chosen in others:
            near[self.order[rows]], error[self.order[rows]] = nearest(self.values[rows], entries, chosen)
        return near, error


def nearest(points: np.ndarray, entries: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the ``chosen`` entries (the first, if several) and its squared distance."""
    distance = np.stack([((points - entries[k]) ** 2).sum(axis=1) for k in chosen])
    best = distance.argmin(axis=0)
    return chosen[best], distance[best, np.arange(len(points))]


def scaled(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Integer components (rows, parts, width); zeros fill up a length that ``parts`` does not divide."""
    whole = np.clip(np.floor(SCALE * vectors.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // parts)
    return np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1]))).reshape(len(whole), parts, width)


PACKED = "ids array<{id}>, labels array<{label}>, blocks array<array<binary>>"


def _chunks(batches: Iterator[pa.RecordBatch], parts: int, dims: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        points = scaled(rows.column(2).combine_chunks().flatten().to_numpy().reshape(-1, dims), parts)
        blocks = [Blocks.of(points[:, p]).pack() for p in range(parts)]
        ids, labels = (pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(c).combine_chunks()) for c in (0, 1))
        return pa.RecordBatch.from_arrays([ids, labels, pa.array([blocks], pa.list_(pa.list_(pa.binary())))], names=["ids", "labels", "blocks"])

    for batch in batches:
        for i in range(0, len(batch), CHUNK):
            held.append(batch.slice(i, CHUNK))
            if sum(map(len, held)) >= CHUNK:
                yield packed()
                held = []
    if sum(map(len, held)):
        yield packed()


def _blocks(packed: pa.Scalar, books: np.ndarray) -> list[Blocks]:
    return [Blocks.unpack(p, books.shape[2]) for p in packed.as_py()]


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum (and count, in the last place) per component of every codebook entry, once per task."""
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
    for batch in batches:
        for packed in batch.column(0):
            for part, blocks in enumerate(_blocks(packed, books)):
                blocks.add_to(totals[part, :, :-1], totals[part, :, -1], books[part])
    flat = totals.ravel()
    yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(flat))), "total": pa.array(flat)})


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    digits = np.array([f"{k:02x}" for k in range(books.shape[1])])
    for batch in batches:
        for ids, labels, packed in zip(*batch.columns):
            found = [blocks.assign(book) for blocks, book in zip(_blocks(packed, books), books)]
            code = ["".join(row) for row in digits[np.stack([near for near, _ in found], axis=1)]]
            columns = [ids.values, labels.values, pa.array(code, pa.string()), pa.array(sum(error for _, error in found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has components, all of them finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(finite & (F.size("embedding") > 0))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, label, embedding), and the codebooks (parts, entries, width).

    The first table has ``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error``, the
    squared distance between a vector and what its code stands for. Codebooks start from the
    vectors with the smallest ids, as many as there are if fewer than ``entries`` (at most 256).

    Left out are vectors that are null, empty or hold a null or non-finite component, and those of
    another length than the one with the smallest id. Repeated rows count and stay. Components
    beyond 32,768 count as that. Without vectors both results are empty.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    first = rows.orderBy("vec_id", "embedding").limit(1).collect()
    dims = len(first[0].embedding) if first else 1
    rows = rows.where(F.size("embedding") == dims)
    start = [r.embedding for r in rows.orderBy("vec_id", "embedding").limit(entries).collect()]
    books = scaled(np.array(start).reshape(-1, dims), parts).transpose(1, 0, 2)
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    coded = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"
    if not start:
        return spark.createDataFrame([], coded), books
    chunks = stored(rows.mapInArrow(lambda b: _chunks(b, parts, dims), PACKED.format(id=kinds["vec_id"], label=kinds["label"])))
    for _ in range(rounds):
        sums = chunks.select("blocks").mapInArrow(lambda b, books=books: _sums(b, books), "place bigint, total bigint")
        total = np.zeros(parts * books.shape[1] * (books.shape[2] + 1), dtype=np.int64)
        for place, value in sums.groupBy("place").agg(F.sum("total")).collect():  # one row per codebook component
            total[place] = value
        total = total.reshape(parts, books.shape[1], -1)
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return chunks.mapInArrow(lambda b: _codes(b, books), coded), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame, limit: int = BROADCAST_LABELS) -> DataFrame:
    """Add ``label_error``, the error summed over all rows with the same label; nulls count as one label."""
    codes = stored(codes)
    totals = stored(codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")))
    if totals.limit(limit + 1).count() <= limit:
        totals = F.broadcast(totals)
    return codes.join(totals, F.col("label").eqNullSafe(F.col("own"))).drop("own")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    codes, books = compress(table(spark, folder, "embeddings"))
    found = with_label_errors(codes)
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
