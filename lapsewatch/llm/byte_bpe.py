"""Byte-level BPE encoding and decoding of whole texts with the ranks of a public vocabulary.

A text up to ``chunk`` characters is encoded in one call. A longer one is cut into
overlapping chunks that are pre-tokenised in parallel. Neighbours are stitched at the
first place in their overlap where both found a pre-token boundary, since from there on
both read the same pre-tokens; the pieces between those places are then encoded in
parallel. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import mapped, stored, table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 40_000
OVERLAP = 400


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file (about a megabyte), read once and sent to every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _pairs(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


def _coder(ranks: bytes) -> tiktoken.Encoding:
    """Built for every task, as it holds too much memory to stay in idle workers."""
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=_pairs(ranks), special_tokens={})


@lru_cache(maxsize=1)
def _tokens(ranks: bytes) -> list[bytes]:
    """The bytes of every id."""
    pairs = _pairs(ranks)
    raw = [b""] * (max(pairs.values()) + 1)
    for token, i in pairs.items():
        raw[i] = token
    return raw


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Where pre-tokens of ``text`` end within [start, end], after a character that is no white space.

    White space is left out because a run of it splits differently when nothing follows;
    so is the end of the text, where a pre-token may be incomplete.
    """
    ends = (m.end() for m in regex.finditer(PATTERN, text))
    return [e for e in ends if start <= e <= end and e < len(text) and not text[e - 1].isspace()]


def _encode(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, a text, by its ids as little-endian unsigned 32-bit integers."""
    coder = _coder(ranks.value)
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            ids = [np.asarray(coder.encode_ordinary(t or ""), dtype="<u4").tobytes() for t in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids, pa.binary())], names=[*part.schema.names[:-1], "ids"])


def _raw_bytes(ids: bytes, raw: list[bytes]) -> bytes:
    return b"".join(map(raw.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


def _decode(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Adds the bytes that the ids in the last column stand for."""
    raw = _tokens(ranks.value)
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            texts = [_raw_bytes(x, raw) for x in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])


def _edges(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[pa.RecordBatch]:
    """Per chunk the boundaries in its first and last ``overlap`` characters, as places in the whole text."""
    for batch in batches:
        row, at, start, text = (c.to_pylist() for c in batch.columns)
        found = [(boundaries(t, 1, overlap), boundaries(t, len(t) - overlap, len(t))) for t in text]
        head, tail = ([[s + e for e in f[k]] for s, f in zip(start, found)] for k in (0, 1))
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_pydict({"row": pa.array(row, pa.int64()), "at": pa.array(at, pa.int32()), "head": pa.array(head, kind), "tail": pa.array(tail, kind)})


def encode(docs: DataFrame, ranks: Broadcast, chunk: int = CHUNK, overlap: int = OVERLAP, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row of ``docs``.

    With ``decoded``, the result of ``decode`` is added in the same tasks.

    The ids are those of encoding the whole text at once, without special tokens. A null
    text has no ids; repeated rows give repeated results. A long text whose neighbouring
    chunks never agree, such as one endless word, is encoded in one piece.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, ids binary" + ", decoded binary" * decoded
    finish = lambda b: _decode(_encode(b, ranks), ranks) if decoded else _encode(b, ranks)
    short = mapped(docs.where(F.length("text") <= chunk), finish, result)

    long = docs.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    starts = F.sequence(F.lit(0), F.length("text") - 1 - overlap, F.lit(chunk))
    cut = long.select("row", "doc_id", "text", F.posexplode(starts).alias("at", "start"))
    text = F.substring("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("text")
    chunks = stored(cut.select("row", "doc_id", "at", F.col("start").cast("bigint").alias("start"), text))
    chunks = chunks.repartition("row", "at")
    edges = mapped(chunks.select("row", "at", "start", "text"), lambda b: _edges(b, overlap), "row bigint, at int, head array<bigint>, tail array<bigint>")
    document = Window.partitionBy("row")
    in_order = document.orderBy("at")
    agreed = F.get(F.array_intersect("tail", F.lead("head").over(in_order)), F.lit(0))
    last = F.lead("at").over(in_order).isNull()
    cuts = edges.select("row", "at", agreed.alias("until"), last.alias("last"))
    cuts = cuts.withColumn("whole", F.max(F.col("until").isNull() & ~F.col("last")).over(document))
    cuts = cuts.withColumn("since", F.coalesce(F.lag("until").over(in_order), F.lit(0)))
    # A text without agreement keeps its chunks without their overlaps, to be joined before encoding.
    placed = chunks.join(cuts, ["row", "at"])
    since = F.when(F.col("whole"), F.col("start")).otherwise(F.col("since"))
    until = F.when(F.col("last"), F.lit(1 << 40)).when(F.col("whole"), F.col("start") + chunk).otherwise(F.col("until"))
    piece = F.substring("text", (since - F.col("start") + 1).cast("int"), F.least(until - since, F.lit(1 << 30)).cast("int"))
    pieces = placed.select("row", "doc_id", "at", "whole", piece.alias("text"))
    rest = pieces.where("whole").groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
    rest = rest.select("row", "doc_id", F.lit(0).alias("at"), F.array_join("parts.text", "").alias("text"))
    pieces = pieces.where("NOT whole").drop("whole").unionByName(rest)
    encoded = mapped(pieces, lambda b: _encode(b, ranks), f"row bigint, doc_id {kind}, at int, ids binary")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids = b"".join(rows.sort_values("at")["ids"])
        out = {"doc_id": rows["doc_id"].iloc[:1], "ids": [ids]}
        return pd.DataFrame(out | {"decoded": [_raw_bytes(ids, _tokens(ranks.value))]} if decoded else out)

    return short.unionByName(encoded.groupBy("row").applyInPandas(join, result))


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids of ``encode`` stand for."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return mapped(encoded.select("doc_id", "ids"), lambda b: _decode(b, ranks), f"doc_id {kind}, ids binary, decoded binary")


def vocabulary(folder: str | None = None) -> str:
    """The rank file for many languages in a folder of tokenizers, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per row of ``docs`` its ids, their number, and digests of the ids and of the decoded bytes."""
    ranks = load_ranks(docs.sparkSession, path or vocabulary())
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("ids", "decoded")]
    return encode(docs, ranks, decoded=True).select("doc_id", n_tokens, "ids", *digests)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_table(table(spark, folder, "documents")).drop("ids")
