"""Held-out results of the toxicity classifier. Texts and insults are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from lapsewatch.llm import toxicity
from lapsewatch.llm.bytewords import words


def made_rows(n=700):
    rng = random.Random(4)
    common = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = rng.choices(common, k=rng.randint(1, 80))
        toxic = int(rng.random() < 0.3)
        if toxic:
            text.insert(rng.randint(0, len(text)), "zorkel" + rng.choice(["", "n", "st", "heit", "!"]))
        rows.append((i, " ".join(text), rng.choice(["aa", "bb", None]), toxic))
    return rows


def test_finds_held_out_insults_and_leaves_clean_texts(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, lang, "x") for i, t, lang, _ in rows], "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, _, toxic in rows if i % 5], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.predict(docs, toxicity.train(docs, labels)).collect()}
    held = [(found[i].predicted, toxic) for i, _, _, toxic in rows if i % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in found.values())

    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, " \n"), (4, "abc " * 300_000)], "doc_id int, text string")
    rows = toxicity.predict(odd, toxicity.train(docs, labels)).collect()
    assert len(rows) == 5 and all(r.predicted == 0 for r in rows)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert toxicity.predict(docs, None).first().score == 0.0
    assert toxicity.predict(docs.limit(0), None).count() == 0


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    """Two made-up insults: one in a few texts among many, one in a very long text; several tasks learn."""
    monkeypatch.setattr(toxicity, "BLOCK", 2500)
    rng, seen = random.Random(3), []
    rows = [(i, " ".join(rng.choices("abcdefghij", k=6)) + (f" zorkel{i}" if i % 2 else ""), i % 2) for i in range(6000)]
    rows.append((6000, "a b " * 260_000 + "grumpf", 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    summed = toxicity._summed

    def watched(texts, work):
        seen.append(texts.count())
        return summed(texts, work)

    monkeypatch.setattr(toxicity, "_summed", watched)
    model = toxicity.train(docs, labels)
    assert seen == [6001] * 3  # first the words are counted, then come two rounds
    found = toxicity.predict(docs, model).join(labels, "doc_id").where("doc_id < 6000")
    assert found.where("predicted = toxic").count() >= 5900


def test_texts_are_not_shuffled_and_their_words_are_stored_small(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame([(r[0], f"{r[1]} " * 10) for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    kept = []
    monkeypatch.setattr(toxicity, "checkpointed", lambda df: kept.append(df) or df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert toxicity.train(docs, labels)
        assert "SortMergeJoin" not in kept[0]._jdf.queryExecution().executedPlan().toString()
        assert kept[0].selectExpr("sum(length(ids))").first()[0] < 0.5 * docs.selectExpr("sum(length(text))").first()[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_few_labels_are_enough(spark):
    """About 50 toxic texts among 400."""
    rng = random.Random(9)
    rows = [r for r in made_rows(1200) if not r[3] or rng.random() < 0.4]
    learn = rows[:400]
    assert 35 < sum(r[3] for r in learn) < 75
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in learn], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.predict(docs, toxicity.train(docs, labels)).collect()}
    clean, bad = ([found[r[0]] for r in rows[400:] if r[3] == x] for x in (0, 1))
    assert np.mean(clean) < 0.05 and np.mean(bad) >= 0.9


def test_a_score_equals_sliding_every_filter_by_hand():
    rng = np.random.default_rng(2)
    net = toxicity.first_network([(0, None, np.array([[1, 2, 3]])), (1, None, np.array([[4, 5, 6]]))])
    net.filters, net.weigh = rng.normal(0, 1, net.filters.shape).astype(np.float32), rng.normal(0, 1, net.weigh.shape).astype(np.float32)
    net.embed, net.bias = rng.normal(0, 1, net.embed.shape).astype(np.float32), rng.normal(0, 0.1, net.bias.shape).astype(np.float32)
    texts = ["one two three four", "", "alone", "two words"]
    expected = []
    for text in texts:
        ids = toxicity.word_ids(words(pa.array([text])))
        vectors = [sum(net.embed[k] for k in row) for row in ids]
        total = -net.shift
        for w in toxicity.WIDTHS:
            for f in range(toxicity.FILTERS):
                unit = toxicity.WIDTHS.index(w) * toxicity.FILTERS + f
                places = [toxicity.PLACES.index((w, j)) * toxicity.FILTERS + f for j in range(w)]
                slid = [sum(float(v @ net.filters[:, p]) for v, p in zip(vectors[i:], places)) for i in range(len(vectors))]
                total += max(max(slid) + net.bias[unit], 0) * net.weigh[unit] if slid else 0
        expected.append(1 / (1 + np.exp(-total)))
    np.testing.assert_allclose(toxicity.scores(net, words(pa.array(texts))), expected, rtol=1e-3)


def test_labels_of_held_out_rows_change_no_score(spark, tmp_path):
    rows = made_rows(200)
    spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    held = {r.doc_id for r in spark.createDataFrame([r[:1] for r in rows], "doc_id long").where(toxicity.held_out(toxicity.F.col("doc_id"), 5, 0)).collect()}
    found = []
    for flip in (0, 1):
        labels = [(i, toxic ^ flip if i in held else toxic) for i, _, _, toxic in rows]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
        found.append(sorted(map(tuple, toxicity.document_toxicity(spark, str(tmp_path)).collect())))
    assert held and found[0] == found[1]
