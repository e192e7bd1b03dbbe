"""Label jobs: survival targets, folds and the search sample from the label table,
and labels derived from transfer activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.config import DEFAULT, StudyConfig
from lapsewatch.operators import targets
from lapsewatch.operators.population import text_between
from lapsewatch.sources import tables as src
from lapsewatch.study import Study


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.labels(src.Tables(spark, data_dir).train_labels)


def horizon_labels(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return targets.horizon_labels(_labels(spark, data_dir), cfg)


def aft_bounds(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return targets.aft_bounds(_labels(spark, data_dir), cfg)


def cox_labels(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return targets.cox_labels(_labels(spark, data_dir), cfg)


def stratified_folds(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return targets.stratified_folds(_labels(spark, data_dir), cfg)


def search_sample(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return targets.search_sample(_labels(spark, data_dir), cfg)


def churn_labels(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Labels from activity with a 2024-01-31 cutoff and 2024-03-31 study end (30 silent days)."""
    s = Study(spark, data_dir, cfg)
    first, last = dt.date(2024, 1, 31), dt.date(2024, 3, 31)
    raw = s.tables.transfers.where(text_between(first, last + dt.timedelta(days=1)))
    return targets.churn_labels(src.scan_transfers(raw).kept, s.population, first, last)
