import re
from itertools import permutations

import pandas as pd
import pyarrow as pa
import pytest

from lapsewatch.llm import filter_audit
from lapsewatch.llm.filter_audit import FILTERS, filter_interactions, measure

LONG = "x" * 200
TEXTS = [
    None,
    "",
    " \t\n",
    "One two THREE",
    "word " * 60,
    " ".join(f"w{i}" for i in range(70)),
    " ".join(f"w{i}" for i in range(70)) + " 5%",
    "ÀÉ é 日本語 A B C D",  # a wide space is no white space here
    f"{LONG}a {LONG}b {LONG}a {LONG}",
    "a\x00b a\x00c a\x00b",
    " ".join(f"Mot{i % 40} é{i}" for i in range(90)),
]


def plain(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(words), len(set(words))


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_one_pass_counts_what_patterns_count(monkeypatch, block):
    monkeypatch.setattr(filter_audit, "BLOCK", block)
    m = measure(pa.array(TEXTS))
    assert list(zip(m.points, m.capitals, m.symbols, m.words, m.distinct)) == [plain(t) for t in TEXTS]


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit.Spans, "hashes", lambda self, seed: seed * 0)
    assert measure(pa.array(["a b a c", "a a", ""])).distinct.tolist() == [3, 1, 0]


def brute_force(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    fails = {}
    for doc_id, text, source in docs:
        points, capitals, symbols, words, distinct = plain(text)
        copy = any(d < doc_id and (t or "") == (text or "") for d, t, _ in docs)
        failed = (words < 50, 100 * distinct < 65 * words, 100 * capitals > 5 * points, symbols > 0, copy)
        fails[doc_id] = {f for f, x in zip(FILTERS, failed) if x}
    out = {}
    for part in {source or "" for _, _, source in docs}:
        own = [d for d, _, s in docs if (s or "") == part]
        for order in permutations(FILTERS):
            left = own
            for step, f in enumerate(order, 1):
                lost = [d for d in left if f in fails[d]]
                left = [d for d in left if f not in fails[d]]
                redundant = sum(f in fails[d] for d in own) - len(lost)
                unique = sum(fails[d] == {f} for d in own)
                good, toxic = (sum(labels.get(d, (0, 0))[k] == 1 for d in lost) for k in (0, 1))
                out[part, "".join(order), step] = [len(left), len(lost), redundant, unique, good, toxic]
    for f in FILTERS:
        for part in {p for p, _, _ in out}:
            own = [k for k in out if k[0] == part and k[1][k[2] - 1] == f]
            total = sum(out[k][1] for k in own)
            for k in own:
                out[k].append(total)
    return {k: tuple(v) for k, v in out.items()}


def test_every_order_equals_filtering_one_after_the_other(spark):
    sources = ["web", None, "books"]
    docs = [(i, TEXTS[(i * 7) % len(TEXTS)], sources[i % 3]) for i in range(40)]
    labels = {i: (i % 2, (i // 2) % 2) for i in range(0, 40, 3)}
    frame = spark.createDataFrame([(*d, "own") for d in docs], "doc_id bigint, text string, source string, part string").repartition(5)
    marks = spark.createDataFrame([(d, *v) for d, v in labels.items()] * 2, "doc_id bigint, quality int, toxic int")
    rows = filter_interactions(frame, marks).collect()
    assert len(rows) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == brute_force(docs, labels)


def test_rows_without_id_and_empty_tables(spark):
    schema, marks = "doc_id bigint, text string, source string", spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_interactions(spark.createDataFrame([], schema), marks).count() == 0
    docs = spark.createDataFrame([(None, "same", "a"), (5, "same", "a"), (5, "same", "a")], schema)
    last = filter_interactions(docs, marks).where("filter_order = 'EABCD' AND step = 1").toPandas()
    pd.testing.assert_series_equal(last[["kept", "removed"]].iloc[0], pd.Series({"kept": 1, "removed": 2}), check_names=False, check_dtype=False)
