"""Encoding equals encoding each whole text at once, and decoding gives the text back."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from lapsewatch.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.load_ranks(spark, byte_bpe.vocabulary())


def plain_coder() -> tiktoken.Encoding:
    """The vocabulary with the split pattern that its folder's README states."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md"), encoding="utf-8") as f:
        pattern = re.search(r'PATTERN = r"""(.*)"""', f.read())[1]
    with open(byte_bpe.vocabulary(), "rb") as f:
        pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=pairs, special_tokens={})


def made_texts() -> list:
    rng = random.Random(3)
    parts = ["the", " word", "'s", "!'s", "  ", "\n", " \n\n", "é", "ü 12", "…", "\t", "don't", "<|endoftext|>", "日本", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 900))) for _ in range(40)]
    return [*texts, None, "", " " * 700, "x" * 2500, "a b" * 900, "' " * 600 + "end"]


@pytest.mark.parametrize("chunk, overlap", [(200, 40), (40_000, 400)])
def test_equals_whole_text_encoding(spark, ranks, chunk, overlap):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    coder = plain_coder()
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk, overlap), ranks).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == coder.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_repeated_rows_and_empty_table(spark, ranks):
    docs = spark.createDataFrame([(1, "some words " * 50)] * 3, "doc_id long, text string")
    rows = byte_bpe.encode(docs, ranks, 100, 20).collect()
    assert len(rows) == 3 and len({bytes(r.ids) for r in rows}) == 1
    assert byte_bpe.token_table(docs.limit(0)).count() == 0


def test_digests_of_the_round_trip(spark):
    texts = ["short text é", "long text " * 6000, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.decoded_sha256 for r in byte_bpe.token_table(docs).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(texts)}
