"""License notices in texts: exact phrases, and an exact set-similarity join with notice templates.

A notice is a run of words, over any line breaks, that is not much longer than a template
and contains at least a given share of the template's words, the license's name among them. Texts are cut into
overlapping blocks, so that every such run lies within one. Words are ordered by how many
documents hold them, rarest first. With n words of which k must be present, a matching
block holds one of the first n - k + 1, so only blocks with such a rare word are joined,
and only where block length and the rarest common word's position still allow k common
words. The runs of the remaining blocks are compared one by one. No notice is missed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.frames import table

# Characters between words: ASCII without letters and digits.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Wording of common license notices.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
}

# Words that tell a template from notices of other licenses in the same wording.
NAMES = {"apache": "apache", "cc-by-nc": "cc by nc", "gpl": "gnu", "mit": "mit", "mpl": "mozilla"}


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{GAP}]+"), F.lit(0))


def _contains(text: Column, phrases: list[str]) -> Column:
    """Whether the words of one of the phrases stand in the text in sequence, in any case of A-Z."""
    any_of = "|".join(p.replace(" ", f"[{GAP}]+") for p in phrases)
    return text.rlike(f"(?i)(?<![^{GAP}])(?:{any_of})(?![^{GAP}])")


def word_frequencies(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many documents hold each word of a short vocabulary."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = docs.select(F.explode(F.array_intersect(_words(F.lower("text")), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, containment: float = 0.8, spread: float = 1.5, names: Mapping[str, str] = NAMES) -> DataFrame:
    """The documents with a run of words that holds at least ``containment`` of a template's distinct words.

    A run has at most ``spread`` times as many words as the template and holds all words
    that ``names`` has for its label. Returns ``doc_id``, ``text_key`` (a hash of the text),
    ``labels`` of the templates found and the best ``containment``, once per id and text.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    sets = {label: set(text.split()) for label, text in templates.items()}
    held = word_frequencies(docs, sorted(set().union(*sets.values())))
    rarest_first = sorted(set().union(*sets.values()), key=lambda w: (held.get(w, 0), w))
    ordered = {label: [w for w in rarest_first if w in words] for label, words in sets.items()}
    need = {label: math.ceil(containment * len(words) - 1e-9) for label, words in ordered.items()}
    rare = {label: words[: len(words) - need[label] + 1] for label, words in ordered.items()}
    length = {label: math.ceil(spread * len(text.split())) for label, text in templates.items()}
    rows = [
        F.struct(
            F.lit(w).alias("word"),
            F.lit(i).alias("place"),
            F.lit(label).alias("label"),
            F.lit(need[label]).alias("need"),
            F.lit(length[label]).alias("length"),
            F.array(*map(F.lit, ordered[label])).alias("template"),
            F.array(*map(F.lit, names.get(label, "").split())).cast("array<string>").alias("name"),
        )
        for label, words in rare.items()
        for i, w in enumerate(words)
    ]
    index = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    prefix = sorted(set().union(*rare.values()))
    texts = docs.where(_contains(F.col("text"), prefix)).select("doc_id", "text_key", _words(_lower(F.col("text"))).alias("words"))
    # A run that starts in the first half of a block ends within the block.
    half = max(length.values())
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(half))
    blocks = texts.select("doc_id", "text_key", F.explode(F.transform(starts, lambda i: F.slice("words", i, 2 * half))).alias("words"))
    # The index has one short row per rare template word.
    blocks = blocks.withColumn("known", F.array_intersect(F.array(*map(F.lit, rarest_first)), "words"))
    pairs = blocks.withColumn("word", F.explode(F.array_intersect("known", F.array(*map(F.lit, prefix))))).join(F.broadcast(index), "word")
    # Words still to come, from the shared one on, in the block and in the template: both must be enough.
    to_come = F.size("known") - F.array_position("known", F.col("word")) + 1
    pairs = pairs.where((F.size("words") >= F.col("need")) & (F.least(to_come, F.size("template") - F.col("place")) >= F.col("need")))
    # Of several rare words in common, only the first in the template's order reports the pair.
    common = F.array_intersect("template", "words")
    pairs = pairs.withColumn("common", common).where((F.size("common") >= F.col("need")) & (F.get("common", F.lit(0)) == F.col("word")))
    runs = F.transform(F.sequence(F.lit(1), F.lit(half)), lambda i: F.array_intersect("template", F.slice("words", i, F.col("length"))))
    named = F.filter(runs, lambda common: F.size(F.array_except("name", common)) == 0)
    best = F.array_max(F.transform(named, F.size))
    matches = pairs.select("doc_id", "text_key", "label", "need", F.size("template").alias("size"), best.alias("best")).where(F.col("best") >= F.col("need"))
    return matches.groupBy("doc_id", "text_key").agg(F.collect_set("label").alias("labels"), F.max(F.col("best") / F.col("size")).alias("containment"))


def _places(words: Column, phrase: str) -> Column:
    """Starts of a phrase in an array of words, as indexes from 0."""
    parts = phrase.split()
    here = lambda i: reduce(lambda a, b: a & b, [F.coalesce(F.get(words, i + k) == F.lit(w), F.lit(False)) for k, w in enumerate(parts)])
    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), here)


def license_marks(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, **settings) -> DataFrame:
    """Per row of ``docs`` the places of license phrases, and the labels found by phrases and templates.

    ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and ``last_word``
    (their smallest and largest start), ``base_labels``, ``labels`` and ``score``: 1 with a
    phrase, else the best containment of a matched template, else 0. A null text is
    empty. Rows without an id, or with one that others have too, get the labels of their own text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("own_key"), _words(text).alias("words"), _contains(text, list(phrases.values())).alias("hit"))
    lowered = F.transform("words", _lower)
    rows = rows.select("doc_id", "own_key", F.size("words").cast("bigint").alias("n_words"), F.when(F.col("hit"), lowered).alias("words"))
    found = [F.struct(F.lit(label).alias("label"), _places(F.col("words"), phrase).alias("at")) for label, phrase in sorted(phrases.items())]
    rows = rows.select("doc_id", "own_key", "n_words", F.when(F.col("words").isNotNull(), F.array(*found)).alias("found"))
    rows = rows.withColumn("found", F.coalesce(F.filter("found", lambda x: F.size(x["at"]) > 0), F.array().cast(rows.schema["found"].dataType)))
    at = F.flatten("found.at")
    base = F.col("found.label")
    joined = notices(docs, **settings).withColumnsRenamed({"doc_id": "__id", "labels": "more"})
    rows = rows.join(joined, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("own_key") == F.col("text_key")), "left")
    every = F.array_sort(F.array_distinct(F.concat(base, F.coalesce("more", F.array().cast("array<string>")))))
    return rows.select(
        "doc_id",
        "n_words",
        F.size(at).cast("bigint").alias("n_base"),
        F.array_min(at).cast("bigint").alias("first_word"),
        F.array_max(at).cast("bigint").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size(at) > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_marks(table(spark, folder, "documents"))
