"""Feature jobs against their DuckDB restatements, on the regular and the odd tables."""

import pytest

from lapsewatch.plans import features as fp

from frames import assert_same

JOBS = [
    "scan_transactions",
    "scan_balances",
    "scan_kyc",
    "scan_labels",
    "base_population",
    "population_filter",
    "transaction_sides",
    "tenure_days",
    "one_hot_profile",
    "txn_totals",
    "txn_recency",
    "txn_windows",
    "top_txn_types",
    "txn_type_pivot",
    "txn_type_shares",
    "txn_intensity",
    "activity_interactions",
    "flow_interactions",
    "any_recency",
    "activity_decline",
    "balance_totals",
    "balance_at_cutoff",
    "balance_windows",
    "zero_balance",
    "balance_momentum",
    "balance_trend",
    "quiet_accounts",
]


def test_rows_after_the_cutoff_change_no_feature(spark, data_root, tmp_path):
    import os

    from pyspark.sql import functions as F

    base = os.path.join(data_root, "sf0.001")
    folder = tmp_path / "later"
    folder.mkdir()
    for name in ("dayend_balance", "kyc", "train_labels", "scoring_accounts"):
        os.symlink(os.path.join(base, f"{name}.parquet"), folder / f"{name}.parquet")
    transfers = spark.read.parquet(os.path.join(base, "transfers.parquet"))
    # Made-up extra transfers: every stored row again, dated after the cutoff day.
    later = transfers.withColumn("TRX_DATETIME", F.lit("2024-04-01 00:00:00")).unionByName(
        transfers.withColumn("TRX_DATETIME", F.lit("2024-04-09T23:59:59.5"))
    )
    transfers.unionByName(later).write.parquet(str(folder / "transfers.parquet"))
    for job in ("txn_totals", "txn_windows", "txn_recency", "txn_type_pivot", "activity_decline"):
        before = getattr(fp, job)(spark, base).toPandas()
        after = getattr(fp, job)(spark, str(folder)).toPandas()
        assert_same(after, before)
