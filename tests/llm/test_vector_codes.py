from collections import defaultdict

import numpy as np
import pytest

from lapsewatch.llm import vector_codes
from lapsewatch.llm.vector_codes import Blocks, compress, hilbert_order, with_label_errors


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    """The same k-means one vector at a time: codes and errors by id, and the codebooks."""
    rows = sorted(rows)
    whole = {i: [int(np.floor(4096 * x)) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(whole[i], p) for i, _ in rows[:entries]] for p in range(parts)]

    def near(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in whole.values():
                members[near(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if members[k] else entry for k, entry in enumerate(book)]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_a_hilbert_curve_goes_from_neighbour_to_neighbour():
    grid = np.array([(a, b) for a in range(16) for b in range(16)], dtype=np.int64)
    # Every value of eight bits, so that the curve has a step for every point.
    steps = np.abs(np.diff(grid[hilbert_order(grid * 17)], axis=0)).sum(axis=1)
    assert np.mean(steps) < 1.3


def test_short_lists_hold_every_nearest_entry_and_settle_tight_blocks():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (16, 4))
    points = np.repeat(centres, 200, axis=0) + rng.integers(-20, 20, (3200, 4))
    blocks = Blocks.of(points)
    short = blocks.shortlists(centres)
    distance = ((blocks.values[:, None] - centres) ** 2).sum(axis=2)
    assert short[np.arange(len(points)) // vector_codes.BLOCK, distance.argmin(axis=1)].all()
    assert (short.sum(axis=1) == 1).mean() > 0.5
    near, error = blocks.assign(centres)
    np.testing.assert_array_equal(near, ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1))
    np.testing.assert_array_equal(error, ((points - centres[near]) ** 2).sum(axis=1))


SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_codes_equal_those_of_one_vector_at_a_time(spark, monkeypatch, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (10, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 10] + spread * rng.normal(0, 1, 8)]) for i in range(700)]
    rows[30:60] = [(i, rows[0][1]) for i in range(30, 60)]  # ties
    frame = spark.createDataFrame([(i, v, i % 3 or None, "own") for i, v in rows], SCHEMA).repartition(4)
    codes, books = compress(frame, parts=4, entries=6, rounds=3)
    found = with_label_errors(codes).collect()
    expected, plain_books = plain_codes(rows, 4, 6, 3)
    assert books.tolist() == plain_books
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    sums = defaultdict(int)
    for r in found:
        sums[r.label] += r.error
    assert all(r.label_error == sums[r.label] for r in found)
    shuffled = with_label_errors(codes, limit=0).collect()
    assert sorted(map(str, shuffled)) == sorted(map(str, found))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [nan, 0.0]), (3, [0.0, inf]), (4, [None, 1.0]), (5, [0.5, -0.5]), (6, [1.0]), (7, [1e30, 0.0]), (8, []), (5, [0.5, -0.5])]
    codes, books = compress(spark.createDataFrame([(i, v, None, "own") for i, v in rows], SCHEMA), parts=4)
    assert sorted((r.vec_id, r.error) for r in codes.collect()) == [(5, 0), (5, 0), (7, 0)]
    assert books.shape == (4, 3, 1)
    codes, books = compress(spark.createDataFrame([], SCHEMA))
    assert with_label_errors(codes).count() == 0 and books.size == 0
