"""Held-out accuracy of the language model on made-up words of three invented languages."""

import random

from pyspark.sql import functions as F

from lapsewatch.llm import language

SYLLABLES = {"aa": "ka lo mi ru te", "bb": "sch ung ver öß ein", "cc": "eau que ié tion ç"}


def made_rows(n=240):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))]
        rows.append((i, " ".join(words), lang, 0.0))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    docs = spark.createDataFrame(made_rows(), "doc_id long, text string, lang string, score double")
    model = language.train(docs.where("doc_id % 3 != 1"), per_language=60)
    found = language.predict(docs.where("doc_id % 3 = 1"), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 OR score > 1").isEmpty()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (3, "12 !?"), (4, "k"), (5, "schung " * 100_000)], "doc_id int, text string")
    rows = sorted((r.doc_id, r.lang_pred) for r in language.predict(odd, model).collect())
    assert rows[:4] == [(1, "und"), (2, "und"), (3, "und"), (3, "und")]
    assert rows[4][1] in SYLLABLES and rows[5] == (5, "bb")


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.train(docs.where("lang IS NOT NULL")) is None
    assert language.predict(docs, None).first().lang_pred == "und"
