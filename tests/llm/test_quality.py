"""Importance resampling keeps texts like the good ones; all texts are made up, some corrupted on purpose."""

import random

import numpy as np
from pyspark.sql import functions as F

from lapsewatch.llm import quality


def made_rows(n=600):
    rng = random.Random(8)
    common = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = rng.choices(common, k=rng.randint(8, 80))
        good = int(rng.random() < 0.8)
        if not good:
            text = rng.choice([[t.upper() + "!!" for t in text], [t + "###" for t in text], [text[0]] * 40])
        rows.append((i, " ".join(text), good))
    return rows


def test_keeps_good_texts_and_rejects_bad_ones(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, True, "x") for i, t, _ in rows], "doc_id long, text string, kept boolean, good string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i % 3], "doc_id long, quality int")
    found = {r.doc_id: r.kept for r in quality.chosen(docs, labels).collect()}
    held = [(found[i], bool(good)) for i, _, good in rows if i % 3 == 0]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert sorted(r.doc_id for r in quality.good_documents(docs, labels).collect()) == sorted(i for i, kept in found.items() if kept)


def test_gumbel_top_k_draws_k_in_proportion(spark):
    weighted = spark.range(40_000).select(F.col("id").alias("doc_id"), F.log(1 + 3 * (F.col("id") % 2)).alias("log_weight"))
    kept = quality.resample(weighted, 2000).where("kept")
    assert kept.count() == 2000
    assert 0.75 < kept.where("doc_id % 2 = 1").count() / 2000 < 0.85


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "word " * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.chosen(docs, labels).collect()
    assert len(rows) == 4 and all(r.kept for r in rows)
    assert quality.chosen(docs.limit(0), labels).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    rows = made_rows()
    labels = spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, quality int")
    good, bad = (next(t for _, t, g in rows if g == x and len(t) > 150) for x in (1, 0))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, good, "good"), (5000, bad, "bad")], "doc_id long, text string, own_id string")
    assert [r.own_id for r in quality.good_documents(docs, labels).where("doc_id = 5000").collect()] == ["good"]
