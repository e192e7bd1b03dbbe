"""Near duplicates against comparing all pairs of shingle sets. All texts are made up."""

import random
import re

from lapsewatch.llm import near_dup
from lapsewatch.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                label[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i)) for i in sets}


def made_texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(60))
    original = [word() for _ in range(120)]
    texts = [None, "", " \n", "one two", "One TWO", "one two three"]
    for _ in range(330):  # a large group of near copies, some edited too much to be linked
        copy = list(original)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randint(5, 80)))}" for _ in range(120)]
    texts += [" ".join(original).upper()] * 5
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))


def test_equals_comparing_all_pairs(spark):
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, label int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_dup.near_duplicates(docs).collect()) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("(id * 77) % 201 AS a", "((id + 1) * 77) % 201 AS b")
    assert {r.label for r in components(chain).collect()} == {0}


def test_rows_go_and_not_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, "only here"), (2, text + " end"), (2, text + " end"), (2, "also only here")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_dup.without_near_duplicates(docs).collect()) == [(1, "only here"), (1, text), (2, "also only here")]
