"""Customer profile features: tenure at the cutoff and sparse indicators of profile values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.config import StudyConfig
from lapsewatch.operators.population import KEY, Population
from lapsewatch.operators.ranking import positions

CATEGORIES = ("ACCOUNT_TYPE", "GENDER", "REGION")
MISSING = "missing"


def tenure(profiles: DataFrame, pop: Population, cfg: StudyConfig) -> DataFrame:
    """Whole days from opening to the cutoff per population account; 0 if unknown or in the future."""
    days = F.datediff(F.lit(cfg.cutoff), F.col("ACCOUNT_OPEN_DATE"))
    block = profiles.select(KEY, F.greatest(days, F.lit(0)).cast("bigint").alias("tenure_days"))
    return pop.left_join(block, {"tenure_days": 0})


def profile_long(profiles: DataFrame, pop: Population) -> DataFrame:
    """One row per population account and category with its stored value, ``missing`` for none."""
    joined = pop.left_join(profiles.select(KEY, *CATEGORIES))
    entries = [F.struct(F.lit(c).alias("attribute"), F.coalesce(F.col(c), F.lit(MISSING)).alias("value")) for c in CATEGORIES]
    return joined.select(KEY, F.inline(F.array(*entries)))


def numbered_values(long: DataFrame) -> DataFrame:
    """The vocabulary: ``attribute``, ``value``, ``accounts`` and ``number``, counted from 0.

    The more accounts have a value, the smaller its number; ties follow attribute and value.
    Store it, and scoring numbers the values as training did.
    """
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("accounts"))
    return positions(counts, [], -F.col("accounts"), [F.desc("accounts"), F.asc("attribute"), F.asc("value")], out="number")


def profile_numbers(profiles: DataFrame, pop: Population, vocabulary: DataFrame) -> DataFrame:
    """``profile`` per population account: the numbers of its values, as a sparse row of indicators.

    Free text can hold any number of different values, so there is no column per value. A
    value that the vocabulary lacks has no number.
    """
    out = pop.left_join(profiles.select(KEY, *CATEGORIES))
    known = vocabulary.select("attribute", "value", F.col("number").cast("int").alias("number"))
    if known.limit(pop.broadcast_limit + 1).count() <= pop.broadcast_limit:
        known = F.broadcast(known)
    for c in CATEGORIES:
        own = known.where(F.col("attribute") == c).select(F.col("value").alias(f"_{c}"), F.col("number").alias(f"_n_{c}"))
        out = out.join(own, F.coalesce(F.col(c), F.lit(MISSING)) == F.col(f"_{c}"), "left")
    numbers = F.array_sort(F.array_compact(F.array(*[F.col(f"_n_{c}") for c in CATEGORIES])))
    return out.select(KEY, numbers.alias("profile"))
