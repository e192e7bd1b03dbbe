"""Readers for the raw inputs, each under one declared schema.

Every reader takes a path (a file or a folder of files) and never infers a
schema, so a folder of thousands of Parquet parts is listed once and read with
the same types. Cleaning that a reader does is limited to what every later job
needs: trimmed or parsed keys, NaN as NULL, and quarantines for rows that no
job may use.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.functions.columns import nan_to_null, parse_event_time, trimmed

S, D, I = T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSFERS_RAW = _schema(("SRC_ACCOUNT", S), ("DST_ACCOUNT", S), ("TRX_DATETIME", S), ("TRX_TYPE", S), ("TRX_AMT", D))
BALANCES = _schema(("ACCOUNT_ID", S), ("DATE", T.DateType()), ("AVAILABLE_BALANCE", D))
KYC = _schema(("ACCOUNT_ID", S), ("ACCOUNT_TYPE", S), ("ACCOUNT_OPEN_DATE", T.DateType()), ("GENDER", S), ("REGION", S))
LABELS = _schema(("ACCOUNT_ID", S), ("DURATION_DAYS", D), ("EVENT_FLAG", I))
SCORING = _schema(("ACCOUNT_ID", S))
PREDICTIONS = _schema(
    ("ACCOUNT_ID", S), ("split", S), ("fold", I), ("model", S), ("risk", D), ("surv_30", D), ("surv_60", D), ("surv_90", D)
)
SCORES = _schema(("ACCOUNT_ID", S), ("RISK_SCORE", D), ("SURV_PROB_30D", D), ("SURV_PROB_60D", D), ("SURV_PROB_90D", D))
OFFERS = _schema(("TRX_TYPE", S), ("OFFER_CODE", S), ("OFFER_NAME", S), ("PRIORITY", I))

# Transfers that come in after the first load, with the time of their delivery.
DELIVERIES = T.StructType([*TRANSFERS_RAW.fields, T.StructField("DELIVERED_AT", T.TimestampNTZType(), True)])

SCHEMAS: dict[str, T.StructType] = {
    "transfers": TRANSFERS_RAW,
    "transfer_deliveries": DELIVERIES,
    "dayend_balance": BALANCES,
    "kyc": KYC,
    "train_labels": LABELS,
    "scoring_accounts": SCORING,
    "model_predictions": PREDICTIONS,
    "submitted_scores": SCORES,
    "offer_catalog": OFFERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``name.parquet`` (file or folder), else ``name``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table under its declared schema (``fmt`` is parquet or csv)."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.option("header", True).option("enforceSchema", False).csv(path)
    return reader.option("pathGlobFilter", "*.parquet").parquet(path) if os.path.isdir(path) else reader.parquet(path)


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, name), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.raw(name)
        raise AttributeError(name)


@dataclass
class Scan:
    """Rows a job may use, plus the quarantined rows it set aside."""

    kept: DataFrame
    quarantine: DataFrame


def scan_transfers(raw: DataFrame, counts: Observation | None = None) -> Scan:
    """Parse transfer times and amounts; rows whose time does not parse go to quarantine.

    Returned rows keep their ids and type exactly as stored; NaN amounts become NULL.
    Returned plus quarantined rows always equal the input rows. ``counts`` gets the numbers of
    rows read, kept and quarantined while the quarantine is written, without a pass of its own.
    """
    parsed = raw.select(
        "SRC_ACCOUNT",
        "DST_ACCOUNT",
        parse_event_time(F.col("TRX_DATETIME")).alias("TRX_TIME"),
        F.col("TRX_DATETIME").alias("TRX_DATETIME_RAW"),
        "TRX_TYPE",
        nan_to_null(F.col("TRX_AMT")).alias("TRX_AMT"),
    )
    kept = parsed.where(F.col("TRX_TIME").isNotNull()).select(
        "SRC_ACCOUNT", "DST_ACCOUNT", F.col("TRX_TIME").alias("TRX_DATETIME"), "TRX_TYPE", "TRX_AMT"
    )
    if counts is not None:
        ok = F.col("TRX_TIME").isNotNull()
        parsed = parsed.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(ok).alias("kept"), F.count_if(~ok).alias("quarantined"))
    quarantine = parsed.where(F.col("TRX_TIME").isNull()).select(
        "SRC_ACCOUNT",
        "DST_ACCOUNT",
        F.col("TRX_DATETIME_RAW").alias("TRX_DATETIME"),
        "TRX_TYPE",
        "TRX_AMT",
        F.when(F.col("TRX_DATETIME_RAW").isNull(), "null_time").otherwise("unparsable_time").alias("reason"),
    )
    return Scan(kept, quarantine)


def scan_balances(raw: DataFrame) -> DataFrame:
    """Day-end balances with NaN as NULL. Every row is kept, repeats included."""
    return raw.select("ACCOUNT_ID", F.col("DATE").cast("date").alias("DATE"), nan_to_null(F.col("AVAILABLE_BALANCE")).alias("AVAILABLE_BALANCE"))


_PROFILE = ["ACCOUNT_TYPE", "ACCOUNT_OPEN_DATE", "GENDER", "REGION"]


def scan_kyc(raw: DataFrame) -> Scan:
    """One profile per trimmed id; ids with two or more different rows go to quarantine.

    Exact repeats (after trimming the id) count once. The conflict test is one
    grouped aggregation, min and max of the whole row per id, so a very common id
    is reduced map-side instead of being gathered in one task.
    """
    rows = raw.select(trimmed(F.col("ACCOUNT_ID")).alias("ACCOUNT_ID"), *_PROFILE)
    row = F.struct(*[F.col(c) for c in _PROFILE])
    per_id = rows.groupBy("ACCOUNT_ID").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    per_id = per_id.withColumn("conflicting", ~F.col("lo").eqNullSafe(F.col("hi")))
    kept = per_id.where(~F.col("conflicting")).select("ACCOUNT_ID", *[F.col(f"lo.{c}").alias(c) for c in _PROFILE])
    bad_ids = per_id.where(F.col("conflicting")).select("ACCOUNT_ID")
    quarantine = rows.join(bad_ids, "ACCOUNT_ID", "left_semi")
    return Scan(kept, quarantine)


def conflicting_kyc_ids(raw: DataFrame) -> DataFrame:
    """One row: the number of trimmed ids whose profile rows disagree."""
    return scan_kyc(raw).quarantine.agg(F.count_distinct("ACCOUNT_ID").alias("conflicting_ids"))


def valid_label(d: str = "DURATION_DAYS", e: str = "EVENT_FLAG"):
    dur = F.col(d)
    ok = dur.isNotNull() & ~F.isnan(dur) & (F.abs(dur) != F.lit(float("inf"))) & (dur >= 0) & F.col(e).isin(0, 1)
    return F.coalesce(ok, F.lit(False))


class LabelConflict(ValueError):
    """One account carries two different valid survival labels."""


def scan_labels(raw: DataFrame) -> Scan:
    """One valid survival label per account; invalid rows go to quarantine.

    A label is valid when its duration is a finite number at least 0 and its flag
    is 0 or 1. Exact repeats count once. ``check_labels`` fails on an id with two
    different valid labels.
    """
    ok = valid_label()
    valid = raw.where(ok)
    label = F.struct("DURATION_DAYS", "EVENT_FLAG")
    per_id = valid.groupBy("ACCOUNT_ID").agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
    kept = per_id.select("ACCOUNT_ID", F.col("lo.DURATION_DAYS").alias("DURATION_DAYS"), F.col("lo.EVENT_FLAG").alias("EVENT_FLAG"))
    return Scan(kept, raw.where(~ok))


def check_labels(raw: DataFrame) -> None:
    """Raise ``LabelConflict`` when an id has two different valid labels."""
    label = F.struct("DURATION_DAYS", "EVENT_FLAG")
    n = (
        raw.where(valid_label())
        .groupBy("ACCOUNT_ID")
        .agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .count()
    )
    if n:
        raise LabelConflict(f"{n} accounts have two different labels")


def labels(raw: DataFrame) -> DataFrame:
    """Valid labels, one per account."""
    return scan_labels(raw).kept
