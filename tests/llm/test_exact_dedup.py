"""Exact duplicates against a plain dictionary of lower-cased texts."""

import hashlib
import re

import pytest

from lapsewatch.llm import exact_dedup


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.mark.parametrize("digest_chars", [64, 1])
def test_equals_a_plain_dictionary(spark, digest_chars):
    """With one digest character nearly all texts share a key and must be told apart by content."""
    texts = ["same text", "Same Text", "SAME TEXT", "É", "é", None, "", " ", "long " * 50_000, "x"] * 3 + [f"t{i}" for i in range(200)]
    rows = [(i, t, "a", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, normalised string, key long")
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(lowered(t), []).append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs, digest_chars=digest_chars).collect()}
    assert got == expected
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, None)], "doc_id int, text string")
    rows = sorted((tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs).collect()), key=str)
    assert rows == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, True), (None, None, 1, True)]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_rows_go_and_not_ids(spark):
    docs = spark.createDataFrame([(1, "same text", "a"), (1, "only here", "b"), (2, "same text", "c"), (3, "x", "d"), (3, "x", "d"), (None, "x", "e")], "doc_id long, text string, row string")
    assert sorted(tuple(r) for r in exact_dedup.without_exact_duplicates(docs).collect()) == [(1, "only here", "b"), (2, "same text", "c"), (3, "x", "d")]
