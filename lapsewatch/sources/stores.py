"""Stored outputs: feature table, prediction store, score file and run record.

Each store is a restart point between the stages of a scoring run. Writers take
the destination path from the caller; ``scratch_path`` gives a fresh folder under
the session's checkpoint folder for runs that only need the round trip.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from lapsewatch.config import RISK_MODELS
from lapsewatch.session import ensure_checkpoint_dir, file_system
from lapsewatch.sources.tables import PREDICTIONS, SCORES

SCORE_COLUMNS = [f.name for f in SCORES.fields]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder, unique to this call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


# Parts of a stored vocabulary.
TYPES, PROFILE_VALUES = "transaction_types", "profile_values"


def write_vocabulary(values: DataFrame, folder: str, part: str) -> None:
    values.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{part}")


def read_vocabulary(spark: SparkSession, folder: str, part: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{part}")


def write_quarantine(rows: DataFrame, counts: DataFrame | Observation, folder: str) -> None:
    """Rows that a reader set aside, and one row of counts that reports on the load.

    Counts can be observed while the rows are written.
    """
    rows.write.mode("overwrite").parquet(f"{folder}/quarantine")
    if isinstance(counts, Observation):
        counts = rows.sparkSession.createDataFrame([Row(**counts.get)])
    counts.coalesce(1).write.mode("overwrite").json(f"{folder}/counts")


def write_features(features: DataFrame, path: str) -> None:
    features.write.mode("overwrite").parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_predictions(preds: DataFrame, path: str) -> None:
    """Keyed predictions, partitioned by split and model so a reader prunes to what it needs."""
    cols = [f.name for f in PREDICTIONS.fields]
    preds.select(*cols).write.mode("overwrite").partitionBy("split", "model").parquet(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in PREDICTIONS.fields]
    return spark.read.schema(PREDICTIONS).parquet(path).select(*cols)


def predictions_wide(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per account, split and fold: each model's risk, plus the label on ``oof`` rows.

    Rows are matched by key, never by position; the label join is a left join
    restricted to out-of-fold rows.
    """
    wide = preds.groupBy("ACCOUNT_ID", "split", "fold").agg(
        *[F.max(F.when(F.col("model") == m, F.col("risk"))).alias(f"risk_{m}") for m in RISK_MODELS]
    )
    lab = labels.select("ACCOUNT_ID", F.lit("oof").alias("split"), "DURATION_DAYS", "EVENT_FLAG")
    return wide.join(lab, ["ACCOUNT_ID", "split"], "left").select(
        "ACCOUNT_ID", "split", "fold", *[f"risk_{m}" for m in RISK_MODELS], "DURATION_DAYS", "EVENT_FLAG"
    )


def write_scores_csv(scores: DataFrame, path: str, single_file: bool = False) -> None:
    """The score file: a header and exactly the five score columns, in order."""
    out = scores.select(*SCORE_COLUMNS)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file by its own header, so a wrong column order stays visible."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).select(
        *[F.col(c).try_cast("double").alias(c) if c != "ACCOUNT_ID" else F.col(c) for c in
          spark.read.option("header", True).csv(path).columns]
    )


def write_score_file(scores: DataFrame, path: str) -> None:
    """All scores as one CSV file named ``path``, which replaces an earlier one of that name.

    Tasks write their records side by side; the parts are then copied one after the other
    into the file, behind a single header, in a stream that holds no more than a buffer.
    Ids are quoted, so they may hold any text.
    """
    spark = scores.sparkSession
    quoted = F.concat(F.lit('"'), F.replace(F.col("ACCOUNT_ID"), F.lit('"'), F.lit('""')), F.lit('"'))
    folder = scratch_path(spark, "score_parts")
    fields = [F.coalesce(c, F.lit("")) for c in (quoted, *[F.col(c).cast("string") for c in SCORE_COLUMNS[1:]])]
    scores.select(F.concat_ws(",", *fields).alias("value")).write.text(folder)
    files, parts = file_system(spark, folder)
    target_files, target = file_system(spark, path)
    target_files.setWriteChecksum(False)  # else a local file system leaves a second file beside it
    try:
        out = target_files.create(target, True)
        try:
            out.write((",".join(SCORE_COLUMNS) + "\n").encode())
            for part in sorted((s.getPath() for s in files.listStatus(parts)), key=str):
                if part.getName().startswith("part-"):
                    piece = files.open(part)
                    try:
                        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(piece, out, 1 << 16, False)
                    finally:
                        piece.close()
        finally:
            out.close()
    finally:
        target_files.setWriteChecksum(True)
    files.delete(parts, True)


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """A file of ``write_score_file``, by its own header, with ids exactly as they were."""
    reader = spark.read.options(header=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue="\0", emptyValue="")
    rows = reader.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return rows.select(*[F.col(c).try_cast("double").alias(c) if c != "ACCOUNT_ID" else F.col(c) for c in rows.columns])


def write_run_record(spark: SparkSession, record: dict, path: str) -> DataFrame:
    """One JSON record: model names, chosen weights and out-of-fold metrics."""
    # Metrics are absent when no out-of-fold row is labelled; JSON text needs no type for them.
    df = spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string")
    df.coalesce(1).write.mode("overwrite").text(path)
    return df
