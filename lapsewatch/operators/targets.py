"""Survival targets, cross-validation folds, the search sample and activity-derived labels.

``DURATION_DAYS`` counts days from the cutoff and ``EVENT_FLAG`` is 1 for churn,
0 for right-censored. Fold assignment and sampling are seeded MD5 orders, so
they do not depend on row order, partitioning or the engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.config import StudyConfig
from lapsewatch.functions.columns import seeded_digest
from lapsewatch.operators.metrics import survived_past
from lapsewatch.operators.population import KEY, Population
from lapsewatch.operators.ranking import positions


def horizon_labels(labels: DataFrame, cfg: StudyConfig) -> DataFrame:
    """``y_h = 1`` when the account survived strictly past ``h`` days, whatever its flag."""
    return labels.select(KEY, *[survived_past(h, cfg).cast("int").alias(f"y_{h}") for h in cfg.horizons])


def aft_bounds(labels: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Interval bounds for the time model: exact for churn, open-ended when censored."""
    lower = F.greatest(F.col("DURATION_DAYS"), F.lit(cfg.min_duration))
    upper = F.when(F.col("EVENT_FLAG") == 1, lower).otherwise(F.lit(float("inf")))
    return labels.select(KEY, lower.alias("y_lower"), upper.alias("y_upper"))


def cox_labels(labels: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Signed time: positive for churn, negative for censored, never exactly 0."""
    t = F.greatest(F.col("DURATION_DAYS"), F.lit(cfg.min_duration))
    return labels.select(KEY, F.when(F.col("EVENT_FLAG") == 1, t).otherwise(-t).alias("cox_label"))


def _digest_prefix(digest: F.Column) -> F.Column:
    # First 13 hex digits (52 bits) as a number: exact in a double and ordered like the text.
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")


def stratified_folds(labels: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Fold ``p mod k`` for the account at position ``p`` of its flag's seeded MD5 order."""
    keyed = labels.select(KEY, "EVENT_FLAG", seeded_digest(cfg.seed, F.col(KEY)).alias("_h"))
    placed = positions(keyed, ["EVENT_FLAG"], _digest_prefix(F.col("_h")), [F.col("_h"), F.col(KEY)], out="_p", materialize=False)
    return placed.select(KEY, "EVENT_FLAG", (F.col("_p") % cfg.folds).cast("int").alias("fold"))


def search_sample(labels: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The first ``min(search_sample, n)`` accounts of the seeded MD5 order, with their position."""
    keyed = labels.select(KEY, seeded_digest(cfg.seed, F.col(KEY)).alias("_h"))
    placed = positions(keyed, [], _digest_prefix(F.col("_h")), [F.col("_h"), F.col(KEY)], out="sample_pos", materialize=False)
    return placed.where(F.col("sample_pos") < cfg.search_sample).select(KEY, F.col("sample_pos").cast("bigint"))


def churn_labels(
    transfers: DataFrame,
    pop: Population,
    cutoff: dt.date,
    study_end: dt.date,
    gap: int = 30,
) -> DataFrame:
    """Survival labels from activity: churn on the 30th silent day, else censored at the study end.

    Active days are days after ``cutoff`` up to ``study_end`` with a transfer on
    either side; the cutoff day itself counts as active. The first active day ``a``
    whose next active day is later than ``a + gap`` dates the event at ``a + gap``.
    The per-account ordering holds at most one row per day of the study.
    """
    sides = F.array(F.col("SRC_ACCOUNT"), F.col("DST_ACCOUNT"))
    day = F.to_date("TRX_DATETIME")
    active = (
        transfers.where((day > F.lit(cutoff)) & (day <= F.lit(study_end)))
        .select(F.explode(F.array_distinct(sides)).alias(KEY), day.alias("day"))
    )
    days = pop.aggregate(active, [KEY, "day"], [F.count(F.lit(1)).alias("_n")]).select(KEY, "day")
    anchored = days.unionByName(pop.ids.select(KEY, F.lit(cutoff).alias("day")))
    nxt = F.lead("day").over(Window.partitionBy(KEY).orderBy("day"))
    gaps = anchored.withColumn("_next", nxt)
    silent = F.when(F.col("_next").isNull() | (F.col("_next") > F.date_add(F.col("day"), gap)), F.col("day"))
    first = gaps.groupBy(KEY).agg(F.min(silent).alias("_a"))
    event_day = F.date_add(F.col("_a"), gap)
    horizon = (study_end - cutoff).days
    churned = event_day <= F.lit(study_end)
    return first.select(
        KEY,
        F.when(churned, F.datediff(event_day, F.lit(cutoff))).otherwise(F.lit(horizon)).cast("double").alias("DURATION_DAYS"),
        churned.cast("int").alias("EVENT_FLAG"),
    )
