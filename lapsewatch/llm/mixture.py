"""Mix sources of text to target weights by repeating or leaving out whole documents.

Words are summed per source, each source's target is set by its weight, and the
ratio of target to size is its repetition rate: every document is taken
floor(rate) times, and once more with a probability equal to the rest, decided by
a seeded hash of its id so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import BROADCAST_IDS, stored, table

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share the
    sum of all sizes by them. A target stops at ``most`` times its source's size; what
    is left over is shared again by weight among the others until no target is above.
    """
    # One short row per source, not per document, is ordered here.
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = stored(sizes.withColumn("weight", F.get(cycle, turn)).withColumn("cap", F.col("source_size") * F.lit(float(most))))
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    # share: words per unit of weight. Each round fixes the sources that it would lift above their cap.
    share = 0.0
    while True:
        capped = F.col("cap") <= F.col("weight") * F.lit(share)
        fixed, free = rows.agg(F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        larger = (total - (fixed or 0.0)) / free if free else share
        if larger <= share:
            break
        share = larger
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * F.lit(share)).alias("target"))


def _extra(rate: Column, seed: Column | int) -> Column:
    """1 with a probability equal to the fraction of the rate, by a hash of id and seed."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), seed), 11) / F.lit(float(1 << 53))
    return (draw < rate - F.floor(rate)).cast("bigint")


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0, seeds: int = 32) -> DataFrame:
    """Per source of ``sizes`` (doc_id, source, size): ``source_size``, ``target``, ``rate`` and ``seed``.

    A few long documents can hold most of a source, so single draws may miss its
    target widely. All ``seeds`` are tried at once, and each source gets the one whose
    words come closest to the target.
    """
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.withColumn("rate", rate)
    rows = with_plan(sizes, targets)
    taken = [F.sum(F.col("size") * (F.floor("rate") + _extra(F.col("rate"), k))) for k in range(seeds)]
    tried = rows.groupBy("source", "source_size", "target", "rate").agg(F.array(*taken).alias("taken"))
    misses = F.transform("taken", lambda x: F.abs(x - F.col("target")))
    return stored(tried.withColumn("seed", F.array_position(misses, F.array_min(misses)).cast("int") - 1).drop("taken"))


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` beside the line of their source; a null source is a source of its own."""
    if plan.count() <= BROADCAST_IDS:
        plan = F.broadcast(plan)
    plan = plan.withColumnRenamed("source", "__source")
    return rows.join(plan, rows["source"].eqNullSafe(plan["__source"])).drop("__source")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Id, source and number of words (0 for a null text) of every document, stored."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size")))


def copies() -> Column:
    """How often the mix takes a row that stands beside its source's plan."""
    return F.floor("rate") + _extra(F.col("rate"), F.col("seed"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with the columns of ``docs``.

    Rows that repeat an id share its decision; a row without text has no words and
    follows the rate of its source like any other.
    """
    plan = mixing_plan(document_sizes(docs), **settings).select("source", "rate", "seed")
    rows = with_plan(docs.select(F.struct("*").alias("row"), "doc_id", "source"), plan).withColumn("copies", copies())
    return rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    sizes = document_sizes(table(spark, folder, "documents"))
    taken = (F.col("size") * copies()).alias("taken")
    return with_plan(sizes, mixing_plan(sizes)).select("doc_id", "size", "source_size", "target", taken)
