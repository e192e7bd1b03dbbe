"""The stages in order over made-up documents, some corrupted on purpose."""

import random

import corpus_pipeline


def made_tables(spark, folder):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(300):
        text = rng.choices(words, k=rng.randint(30, 90))
        good = rng.random() < 0.8
        docs.append((i, " ".join(text if good else [t.upper() + "!!" for t in text]), "aa", rng.choice(["s1", "s2", None]), 0))
        labels.append((i, int(good), 0))
    good = [d for d, (_, q, _) in zip(docs, labels) if q]
    docs += [(1000 + i, d[1].upper() if i % 2 else d[1] + " end", *d[2:]) for i, d in enumerate(good[:20])]
    docs += [(2000, None, None, None, None), (2001, "", "aa", "s1", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages(spark, tmp_path):
    made_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        kept[name] = docs.count()
        assert name == "tokens" or docs.columns == columns
    assert 220 < kept["quality"] < 275
    assert kept["near duplicates"] <= kept["exact duplicates"] < kept["quality"]
    assert kept["tokens"] == kept["mixture"] > 0


def test_empty_table(spark, tmp_path):
    made_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
    assert docs.count() == 0


def test_repeated_ids_lose_no_text(spark, tmp_path):
    """Without labels and with one source, all that may go are copies."""
    texts = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(12)]
    docs = [(i // 3, t, None, "s", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(docs + docs[:4], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = corpus_pipeline.stored(stage(spark, rows, str(tmp_path)))
    assert sorted(r.text for r in rows.collect()) == sorted(texts)
