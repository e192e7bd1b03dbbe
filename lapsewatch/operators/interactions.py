"""Features derived from the per-account transfer and balance columns.

These are plain column arithmetic on one row per account; ratios with a ``+ 1``
denominator use ``try_divide`` so a denominator of 0 gives 0 instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.config import StudyConfig
from lapsewatch.functions.columns import ratio_or_zero


def activity_columns(cfg: StudyConfig) -> list[Column]:
    """Per window: total count, in-to-out count ratio and a no-activity flag."""
    cols = []
    for w in cfg.windows:
        out_n, in_n = F.col(f"out_txn_count_{w}d"), F.col(f"in_txn_count_{w}d")
        total = out_n + in_n
        cols += [
            total.cast("bigint").alias(f"total_txn_count_{w}d"),
            (in_n / (out_n + 1)).cast("double").alias(f"in_out_count_ratio_{w}d"),
            (total == 0).cast("int").alias(f"no_activity_{w}d"),
        ]
    return cols


def flow_columns(cfg: StudyConfig) -> list[Column]:
    """Per window: net money flow and in-to-out amount ratio (0 when undefined)."""
    cols = []
    for w in cfg.windows:
        out_a, in_a = F.col(f"out_amt_sum_{w}d"), F.col(f"in_amt_sum_{w}d")
        cols += [(in_a - out_a).alias(f"net_flow_{w}d"), ratio_or_zero(in_a, out_a + 1).alias(f"in_out_amt_ratio_{w}d")]
    return cols


def recency_columns() -> list[Column]:
    return [F.least(F.col("out_days_since_last_txn"), F.col("in_days_since_last_txn")).alias("days_since_last_any_txn")]


def decline_columns() -> list[Column]:
    """Recent against older activity, counted over both sides."""

    def n(w: int) -> Column:
        return F.col(f"out_txn_count_{w}d") + F.col(f"in_txn_count_{w}d")

    return [
        ((n(7) + 1) / (n(30) + 1)).alias("activity_rate_7_vs_30"),
        ((n(30) + 1) / (n(90) + 1)).alias("activity_rate_30_vs_90"),
    ]


def with_interactions(features: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Add every derived column to a frame holding the transfer and balance features."""
    cols = activity_columns(cfg) + flow_columns(cfg) + recency_columns() + decline_columns()
    if "bal_last" in features.columns and "bal_last_vs_30d_mean" not in features.columns:
        cols.append(ratio_or_zero(F.col("bal_last"), F.col("bal_mean_30d") + 1).alias("bal_last_vs_30d_mean"))
    return features.select("*", *cols)
