"""License marks against a plain loop over the words of every text."""

import math
import random
import re

from lapsewatch.llm import licenses


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text):
    words = words_of(text)
    at, base = [], set()
    for label, phrase in licenses.PHRASES.items():
        parts = phrase.split()
        for i in range(len(words) - len(parts) + 1):
            if words[i : i + len(parts)] == parts:
                at.append(i)
                base.add(label)
    best, more = 0.0, set()
    for label, template in licenses.TEMPLATES.items():
        wanted, length = set(template.split()), math.ceil(1.5 * len(template.split()))
        for i in range(len(words)):
            run = set(words[i : i + length])
            common = len(wanted & run)
            if common >= math.ceil(0.8 * len(wanted) - 1e-9) and run.issuperset(licenses.NAMES.get(label, "").split()):
                more.add(label)
                best = max(best, common / len(wanted))
    score = 1.0 if at else best
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | more)), score


def test_matches_plain_loop(spark):
    rng = random.Random(5)
    vocabulary = " ".join([*licenses.TEMPLATES.values(), *licenses.PHRASES.values(), "É été 日本 x9"]).split()
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    notices = [t.upper().replace(" ", rng.choice([" ", ", ", "-"])) for t in licenses.TEMPLATES.values()]
    lines = [f"line one\n{n}\nlast" for n in notices] + [" ".join(n.split()[1:]) for n in licenses.TEMPLATES.values()]
    texts = [*made, *lines, None, "", "CC-BY", "accc by", "cc\nby cc by", "All rights\treserved. " * 3000, "Licénsed CC_BY"]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, label string, words double")
    got = {r[0]: tuple(r)[1:] for r in licenses.license_marks(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i] == expected(t), (t or "")[:80]


def labels_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["labels"] for r in licenses.license_marks(docs).orderBy("doc_id").collect()]


def test_notices_over_line_breaks(spark):
    texts = [
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "# Licensed under the Apache License,\n# Version 2.0",
        "word " * 1000 + "Released\nunder\nthe\nMIT\nLicense" + " word" * 1000,
    ]
    assert labels_of(spark, texts) == ["bsd", "apache", "mit"]


def test_other_licenses_in_the_same_wording(spark):
    texts = [
        "Licensed under CC BY 4.0",
        "Released under the Apache License",
        "Licensed under the Educational Community License, Version 2.0",
        "This source code form is subject to the terms of the Eclipse Public License",
        "licensed under " + "word " * 100 + "the apache license " + "word " * 100 + "version 2 0",
    ]
    assert labels_of(spark, texts) == ["cc-by", "", "", "", ""]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.license_marks(docs).count() == 0


def test_labels_belong_to_the_row_and_not_to_its_id(spark):
    notice = licenses.TEMPLATES["mit"]
    docs = spark.createDataFrame([(1, notice), (1, "plain text"), (None, notice), (None, "plain text"), (2, notice)], "doc_id long, text string")
    found = licenses.license_marks(docs).collect()
    assert len(found) == 5
    assert sorted((str(r.doc_id), r.labels) for r in found) == [("1", ""), ("1", "mit"), ("2", "mit"), ("None", ""), ("None", "mit")]
