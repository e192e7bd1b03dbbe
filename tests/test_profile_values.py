"""Profile values of any text and number, from the feature table to a stored model. Rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT
from lapsewatch.sources.tables import BALANCES, KYC, LABELS, SCORING, TRANSFERS_RAW
from lapsewatch.study import Study

REGIONS = ["Cox`s Bazar", "North", "north", "north__2", "a.b", "", None, "é" * 300]


def made_study(spark, folder, n=80) -> str:
    ids = [f"W{i}" for i in range(n)]
    kyc = [(a, "basic", dt.date(2020, 1, 1), "F", REGIONS[i % len(REGIONS)]) for i, a in enumerate(ids)]
    transfers = [(a, ids[i - 1], f"2024-03-{i % 28 + 1:02d} 10:00:00", "P2P", float(i)) for i, a in enumerate(ids)]
    tables = {
        "transfers": (transfers, TRANSFERS_RAW),
        "dayend_balance": ([(a, dt.date(2024, 3, 31), 5.0) for a in ids], BALANCES),
        "kyc": (kyc, KYC),
        "train_labels": ([(a, float(i % 90), i % 2) for i, a in enumerate(ids[: n // 2])], LABELS),
        "scoring_accounts": ([(a,) for a in ids[n // 2 :]], SCORING),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_a_hundred_thousand_regions(spark, tmp_path, limit):
    folder = made_study(spark, tmp_path)
    ids = spark.range(100_000).select(F.concat(F.lit("R"), "id").alias("ACCOUNT_ID"))
    ids.write.mode("append").parquet(f"{folder}/scoring_accounts.parquet")
    row = [F.lit("basic").alias("ACCOUNT_TYPE"), F.lit(None).cast("date").alias("ACCOUNT_OPEN_DATE"), F.lit("F").alias("GENDER"), F.concat(F.lit("region "), "ACCOUNT_ID").alias("REGION")]
    ids.select("ACCOUNT_ID", *row).write.mode("append").parquet(f"{folder}/kyc.parquet")
    s = Study(spark, folder, DEFAULT.with_(broadcast_key_limit=limit))
    table = s.feature_table()
    assert len(table.columns) < 400 and s.indicators == 256
    sizes = table.groupBy(F.size("profile").alias("n")).count().collect()
    assert [(r.n, r["count"]) for r in sizes] == [(3, 100_080)]
    assert table.select(F.explode("profile")).distinct().count() == 100_000 + len(REGIONS) + 2
