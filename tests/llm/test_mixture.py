"""Targets against sharing out step by step, and what the mix takes against them."""

from pyspark.sql import functions as F

from lapsewatch.llm import mixture


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by moving the excess of full sources to the others until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    left, open_ = float(sum(sizes.values())), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in open_)
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def test_targets_equal_sharing_out_step_by_step(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 500, "é": 3, None: 70}, {"a": 5}, {"a": 0, "b": 9}, {None: 0}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixture.source_targets(table).collect()}
        want = shared_out(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes), (sizes, got, want)


def test_mix_comes_near_its_targets_and_repeats(spark):
    words = F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 90 + 1).cast("int")), " ")
    source = F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 9, "b")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), words.alias("text"), source.alias("source"), F.lit(1).alias("copies"), F.lit(2).alias("rate"))
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixture.word_count(F.col("text"))).alias("n")).collect()}
    plan = {r.source: r.target for r in mixture.mixing_plan(mixture.document_sizes(docs)).collect()}
    assert all(abs(taken[s] - t) < 0.02 * t for s, t in plan.items())
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert sorted(r.doc_id for r in mixture.mixed_documents(docs.repartition(7)).collect()) == sorted(r.doc_id for r in mixed.collect())


def test_odd_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "  x\ty ", "a"), (3, "x", "a")], "doc_id int, text string, source string")
    assert sorted((r.doc_id, r.size) for r in mixture.document_sizes(docs).collect()) == [(1, 0), (2, 0), (3, 1), (3, 2)]
    assert mixture.mixed_documents(docs.limit(0)).count() == 0
