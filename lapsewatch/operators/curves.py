"""Survival curves from model outputs: hazard clipping, Breslow baseline, as-of lookup.

Model outputs arrive in the keyed prediction layout: one row per account,
split, fold and model, with ``risk`` and the survival columns ``surv_h``.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.config import HAZARD_MODELS, StudyConfig
from lapsewatch.functions.columns import normal_cdf
from lapsewatch.operators.population import KEY
from lapsewatch.operators.ranking import exact_quantile

BATCH = ("model", "split", "fold")


def hazard_caps(preds: DataFrame, cfg: StudyConfig, batch: Sequence[str] = BATCH, approx: bool = False) -> DataFrame:
    """Per batch, the cap: the ``hazard_cap_quantile`` quantile of ``risk``.

    Exact by default (linear interpolation between order statistics, computed
    without sorting a batch in one task); ``approx`` uses Spark's quantile sketch
    with rank error below one in ten thousand.
    """
    if approx:
        return preds.groupBy(*batch).agg(F.percentile_approx("risk", cfg.hazard_cap_quantile, 10000).alias("cap"))
    return exact_quantile(preds, "risk", list(batch), cfg.hazard_cap_quantile, out="cap")


def clip_hazard(preds: DataFrame, cfg: StudyConfig, approx: bool = False) -> DataFrame:
    """Cox and forest risks clipped to ``[risk_floor, cap of their batch]``."""
    rows = preds.where(F.col("model").isin(*HAZARD_MODELS))
    if cfg.fixed_hazard_cap is not None:
        caps = rows.select(*BATCH).distinct().withColumn("cap", F.lit(float(cfg.fixed_hazard_cap)))
    else:
        caps = hazard_caps(rows, cfg, approx=approx)
    # One row per model, split and fold: bounded by the number of batches.
    joined = rows.join(F.broadcast(caps), list(BATCH), "left")
    clipped = F.least(F.greatest(F.col("risk"), F.lit(cfg.risk_floor)), F.col("cap"))
    return joined.select(KEY, "split", "fold", "model", "cap", clipped.alias("clipped_risk"))


def breslow_curves(oof: DataFrame, labels: DataFrame, cfg: StudyConfig, models: Sequence[str] = HAZARD_MODELS) -> DataFrame:
    """Breslow baseline cumulative hazard per model and fold ``k`` from the other folds' rows.

    Each labelled out-of-fold row is reused once for every fold it does not belong
    to, its risk is clipped to that base's cap, and the per-duration sums become a
    reverse running sum (risk sets) and a forward running sum (cumulative hazard)
    over distinct durations only.
    """
    rows = oof.where(F.col("model").isin(*models)).join(labels, KEY, "inner")
    folds = F.array(*[F.lit(k) for k in range(cfg.folds)])
    base = rows.select(
        "model", F.explode(F.filter(folds, lambda k: k != F.col("fold"))).alias("fold"), "risk", "DURATION_DAYS", "EVENT_FLAG"
    )
    caps = exact_quantile(base, "risk", ["model", "fold"], cfg.hazard_cap_quantile, out="cap")
    r = F.least(F.greatest(F.col("risk"), F.lit(cfg.risk_floor)), F.col("cap"))
    clipped = base.join(F.broadcast(caps), ["model", "fold"]).withColumn("risk", r)
    curves = breslow_from(clipped, ["model", "fold"])
    grid = _grid(oof.sparkSession, models, cfg)
    empty = grid.join(curves.select("model", "fold").distinct(), ["model", "fold"], "left_anti").select(
        "model", "fold", F.lit(0.0).alias("event_time"), F.lit(0).cast("bigint").alias("events"), F.lit(0.0).alias("risk_sum"), F.lit(0.0).alias("cum_hazard")
    )
    return curves.unionByName(empty)


def breslow_from(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Breslow cumulative hazard per group from (risk, DURATION_DAYS, EVENT_FLAG) rows.

    Rows are first summed per distinct duration, so both running sums (the risk
    set, from the longest duration down, and the hazard, from the shortest up)
    see one row per duration instead of one per account.
    """
    groups = list(groups)
    per_time = rows.groupBy(*groups, "DURATION_DAYS").agg(
        F.sum("EVENT_FLAG").cast("bigint").alias("events"), F.sum("risk").alias("_r")
    )
    later = Window.partitionBy(*groups).orderBy(F.desc("DURATION_DAYS")).rowsBetween(Window.unboundedPreceding, 0)
    with_sets = per_time.withColumn("risk_sum", F.sum("_r").over(later)).where(F.col("events") > 0)
    upto = Window.partitionBy(*groups).orderBy("DURATION_DAYS").rowsBetween(Window.unboundedPreceding, 0)
    return with_sets.select(
        *groups,
        F.col("DURATION_DAYS").alias("event_time"),
        "events",
        "risk_sum",
        F.sum(F.col("events") / F.col("risk_sum")).over(upto).alias("cum_hazard"),
    )


def _grid(spark, models: Sequence[str], cfg: StudyConfig) -> DataFrame:
    return spark.createDataFrame([(m, k) for m in models for k in range(cfg.folds)], "model string, fold int")


def hazard_at(curves: DataFrame, cfg: StudyConfig) -> DataFrame:
    """``H0(h)``: cumulative hazard at the last event time ``<= h``, 0 if there is none."""
    hs = F.array(*[F.lit(h) for h in cfg.horizons])
    hit = curves.select("model", "fold", "event_time", "cum_hazard", F.explode(F.filter(hs, lambda h: h >= F.col("event_time"))).alias("horizon"))
    found = hit.groupBy("model", "fold", "horizon").agg(F.max_by("cum_hazard", "event_time").alias("H0"))
    grid = curves.select("model", "fold").distinct().select("model", "fold", F.explode(hs).alias("horizon"))
    return grid.join(found, ["model", "fold", "horizon"], "left").select(
        "model", "fold", F.col("horizon").cast("int"), F.coalesce(F.col("H0"), F.lit(0.0)).alias("H0")
    )


def cox_survival(preds: DataFrame, hazards: DataFrame, cfg: StudyConfig, approx: bool = False) -> DataFrame:
    """``S(h) = exp(-H0_fold(h) * clipped risk)`` for every cox and forest row."""
    clipped = clip_hazard(preds, cfg, approx=approx)
    wide = hazards.groupBy("model", "fold").agg(*[F.max(F.when(F.col("horizon") == h, F.col("H0"))).alias(f"_H{h}") for h in cfg.horizons])
    # One row per model and fold: bounded by models x folds.
    joined = clipped.join(F.broadcast(wide), ["model", "fold"], "left")
    return joined.select(
        KEY, "split", "fold", "model", *[F.exp(-F.coalesce(F.col(f"_H{h}"), F.lit(0.0)) * F.col("clipped_risk")).alias(f"surv_{h}") for h in cfg.horizons]
    )


def aft_survival(preds: DataFrame, cfg: StudyConfig) -> DataFrame:
    """``S(h) = Phi((mu - ln h) / scale)`` with ``mu = -risk`` the predicted log time."""
    mu = -F.col("risk")
    rows = preds.where(F.col("model") == "aft")
    return rows.select(KEY, "split", "fold", *[normal_cdf((mu - F.lit(math.log(h))) / cfg.aft_scale).alias(f"surv_{h}") for h in cfg.horizons])


def oriented_risk(cfg: StudyConfig) -> Column:
    """Higher is riskier: hazard ratio and negated log time as stored, classifiers ``1 - S(h)``."""
    expr = F.col("risk")
    for h in cfg.horizons:
        expr = F.when(F.col("model") == f"h{h}", 1.0 - F.col(f"surv_{h}")).otherwise(expr)
    return expr


def model_risk(preds: DataFrame, cfg: StudyConfig) -> DataFrame:
    return preds.select(KEY, "split", "fold", "model", oriented_risk(cfg).alias("oriented_risk"))


def monotone(cols: Sequence[Column], names: Sequence[str]) -> list[Column]:
    """Clip to [0, 1], then cap each horizon by the previous one (a running minimum)."""
    out, prev = [], None
    for c, n in zip(cols, names):
        v = F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
        if prev is not None:
            v = F.least(v, prev)
        out.append(v.alias(n))
        prev = v
    return out


def enforce_monotone(preds: DataFrame, cfg: StudyConfig) -> DataFrame:
    src = [F.col(f"surv_{h}") for h in cfg.horizons]
    present = src[0].isNotNull()
    for c in src[1:]:
        present = present & c.isNotNull()
    rows = preds.where(present)
    return rows.select(KEY, "split", "fold", "model", *monotone(src, [f"p{h}" for h in cfg.horizons]))
