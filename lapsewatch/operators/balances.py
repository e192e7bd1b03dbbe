"""Per-account day-end balance features in one grouped aggregation.

Whole-period, cutoff-day and trailing-window statistics, zero-balance counts and
the least-squares trend are all conditional aggregates over the same grouped
scan, so the balance table is read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.config import StudyConfig
from lapsewatch.functions.columns import ratio_or_zero
from lapsewatch.operators.population import KEY, Population

STATS = ("mean", "std", "min", "max", "days")


def _stats(b: Column, suffix: str) -> list[Column]:
    return [
        F.avg(b).alias(f"bal_mean_{suffix}"),
        F.stddev_samp(b).alias(f"bal_std_{suffix}"),
        F.min(b).alias(f"bal_min_{suffix}"),
        F.max(b).alias(f"bal_max_{suffix}"),
        F.count(b).alias(f"bal_days_{suffix}"),
    ]


def balance_block(balances: DataFrame, pop: Population, cfg: StudyConfig) -> DataFrame:
    """Aggregates per population account over balance rows dated in the period.

    ``balances`` has NaN as NULL (see ``scan_balances``). Values absent for an
    account are NULL here and filled by ``balance_features``.
    """
    rows = balances.where((F.col("DATE") >= F.lit(cfg.period_start)) & (F.col("DATE") <= F.lit(cfg.cutoff)))
    b, day = F.col("AVAILABLE_BALANCE"), F.col("DATE")
    x = F.datediff(day, F.lit(cfg.period_start)).cast("double")
    aggs = _stats(b, "total") + [
        (
            F.max_by(b, F.when(b.isNotNull(), F.struct(day, b))) if cfg.carry_forward_balance else F.avg(F.when(day == F.lit(cfg.cutoff), b))
        ).alias("bal_last"),
        # NULL exactly when fewer than two distinct days carry a balance.
        F.regr_slope(b, x).alias("_slope"),
    ]
    for w in cfg.windows:
        in_w = day >= F.lit(cfg.window_start(w))
        bw = F.when(in_w, b)
        aggs += _stats(bw, f"{w}d")
        aggs.append(F.count(F.when(in_w & (b <= 0), b)).alias(f"zero_bal_days_{w}d"))
    return pop.aggregate(rows, [KEY], aggs)


def balance_features(block: DataFrame, pop: Population, cfg: StudyConfig) -> DataFrame:
    """Every population account with finished balance features; none gives 0."""
    joined = pop.left_join(block)
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("bigint")

    def stat_cols(suffix: str) -> list[Column]:
        return [
            F.coalesce(F.col(f"bal_mean_{suffix}"), zero_d).alias(f"bal_mean_{suffix}"),
            F.coalesce(F.col(f"bal_std_{suffix}"), zero_d).alias(f"bal_std_{suffix}"),
            F.coalesce(F.col(f"bal_min_{suffix}"), zero_d).alias(f"bal_min_{suffix}"),
            F.coalesce(F.col(f"bal_max_{suffix}"), zero_d).alias(f"bal_max_{suffix}"),
            F.coalesce(F.col(f"bal_days_{suffix}"), zero_l).alias(f"bal_days_{suffix}"),
        ]

    cols = [F.col(KEY), *stat_cols("total"), F.coalesce(F.col("bal_last"), zero_d).alias("bal_last")]
    for w in cfg.windows:
        cols += stat_cols(f"{w}d")
        zd = F.coalesce(F.col(f"zero_bal_days_{w}d"), zero_l)
        cols += [
            zd.alias(f"zero_bal_days_{w}d"),
            (zd / (F.coalesce(F.col(f"bal_days_{w}d"), zero_l) + F.lit(1e-6))).alias(f"zero_bal_ratio_{w}d"),
        ]
    cols += [
        (F.coalesce(F.col("bal_max_total") - F.col("bal_min_total"), zero_d)).alias("bal_range_total"),
        F.coalesce(F.col("_slope"), zero_d).alias("bal_slope_total"),
    ]
    out = joined.select(*cols)
    return out.withColumn("bal_last_vs_30d_mean", ratio_or_zero(F.col("bal_last"), F.col("bal_mean_30d") + 1))


BALANCE_DAY_STATE = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("n_reports", T.LongType()),
        T.StructField("n_values", T.LongType()),
        T.StructField("bal_sum", T.DoubleType()),
        T.StructField("bal_min", T.DoubleType()),
        T.StructField("bal_max", T.DoubleType()),
    ]
)


def balance_day_partials(balances: DataFrame) -> DataFrame:
    """Mergeable per account and day state of a batch of balance rows (NaN already NULL)."""
    b = F.col("AVAILABLE_BALANCE")
    return balances.groupBy(KEY, "DATE").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count(b).alias("n_values"), F.sum(b).alias("bal_sum"), F.min(b).alias("bal_min"), F.max(b).alias("bal_max")
    )


def combine_balance_days(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's partial state to the stored state, key by key."""
    both = current.unionByName(batch)
    return both.groupBy(KEY, "DATE").agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("n_values").alias("n_values"),
        F.sum("bal_sum").alias("bal_sum"),
        F.min("bal_min").alias("bal_min"),
        F.max("bal_max").alias("bal_max"),
    )


def balance_days_view(state: DataFrame) -> DataFrame:
    """The day table from merged state: mean of non-null reports, report count, conflict flag."""
    return state.select(
        KEY,
        "DATE",
        (F.col("bal_sum") / F.when(F.col("n_values") > 0, F.col("n_values"))).alias("AVAILABLE_BALANCE"),
        "n_reports",
        F.coalesce(F.col("bal_min") != F.col("bal_max"), F.lit(False)).alias("conflicting"),
    )
