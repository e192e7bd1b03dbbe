"""M-tree search against computing every inner product."""

import numpy as np
import pytest

from lapsewatch.llm import metric_search


def expected(ids, vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-int(vectors[ids.index(q)] @ v), i) for i, v in zip(ids, vectors) if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("spread", [2, 60])
def test_equals_all_products(spark, spread):
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 40, (6, 12))
    vectors = np.floor(centres[rng.integers(0, 6, 1500)] + rng.normal(0, spread, (1500, 12)))
    vectors[:300] = vectors[0]  # more equal vectors than a page holds
    vectors[300:310] = 0
    ids = [int(i) for i in rng.permutation(5000)[:1500]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, vector array<double>")
    found = metric_search.top_products(table, table.where("vec_id % 20 = 0"), tree_rows=400, query_block=30)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(ids, vectors, [i for i in ids if i % 20 == 0], 5))


def test_no_tree_passes_through_the_driver(spark):
    """Trees of equal vectors take little room in files, but much in memory."""
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 40, (5, 12)))[rng.integers(0, 5, 800)]
    ids = list(range(800))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, vector array<double>")
    found = metric_search.top_products(table, table.where("vec_id % 20 = 0"), tree_rows=300, query_block=2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(ids, vectors, [i for i in ids if i % 20 == 0], 5))


def test_search_skips_most_vectors_of_clustered_data():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(0, 100, (40, 8)), 250, axis=0) + rng.normal(0, 1, (10_000, 8))
    length = float(np.square(vectors).sum(axis=1).max())
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(length - np.square(vectors).sum(axis=1), 0))])
    pages = metric_search.build(np.arange(10_000), lifted)
    seen = []

    class Watched(list):
        def __getitem__(self, i):
            seen.append(i)
            return super().__getitem__(i)

    metric_search.search(Watched(pages), lifted[0], 0, np.append(vectors[0], 0.0), length, 5)
    assert len(seen) < len(pages) / 2


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.5, 1.0], 1), (50, None, 1), (1, [None, 1.0], 1), (2, [nan, 1.0], 1), (3, [inf, 0.0], 1), (4, [-0.001, 0.5], 1), (5, [1.0], 1), (6, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    vectors = metric_search.whole_vectors(table)
    found = metric_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 5, 128 * 256), (0, 2, 4, -128 + 256 * 128)]
    assert metric_search.top_products(vectors.limit(0), vectors).count() == 0
