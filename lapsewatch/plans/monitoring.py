"""Jobs that watch a churn model in use: curves of what happened, calibration, drift, signal and refreshes.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT, StudyConfig
from lapsewatch.functions.columns import named
from lapsewatch.operators import ensemble, monitoring, quality, reporting
from lapsewatch.operators.population import KEY, all_sides, base_population, text_between
from lapsewatch.plans.scoring import final_scores
from lapsewatch.session import checkpointed
from lapsewatch.sources import tables as src
from lapsewatch.study import Study


def survival_curves(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """How labelled accounts survived, overall and by profile, to compare groups without a model."""
    s = Study(spark, data_dir, cfg)
    return monitoring.survival_curves(s.labels, s.profiles, cfg.cutoff)


def calibration_report(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Predicted against observed survival of each model and of the report blend."""
    t = src.Tables(spark, data_dir)
    oof = t.model_predictions.where("split = 'oof'")
    own = [F.struct(F.lit(h).alias("horizon"), F.col(f"surv_{h}").alias("predicted")) for h in cfg.horizons]
    blend = ensemble.blend_survival(ensemble.surv_wide(oof, cfg), cfg.report_prob_weights, cfg)
    mixed = [F.struct(F.lit(h).alias("horizon"), F.col(f"p{h}").alias("predicted")) for h in cfg.horizons]
    rows = oof.select(KEY, "model", F.inline(F.array(*own))).unionByName(blend.select(KEY, F.lit("blend").alias("model"), F.inline(F.array(*mixed))))
    return monitoring.calibration(rows.where("predicted IS NOT NULL"), src.labels(t.train_labels))


BACKTEST_CUTOFFS = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def activity_backtest(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Whether falling activity foretold silence in past months, before trusting it as a warning."""
    s = Study(spark, data_dir, cfg)
    first, end = BACKTEST_CUTOFFS[0] - dt.timedelta(days=29), BACKTEST_CUTOFFS[-1] + dt.timedelta(days=31)
    rows = src.scan_transfers(s.tables.transfers.where(text_between(first, end))).kept
    sides = all_sides(rows.select("SRC_ACCOUNT", "DST_ACCOUNT", F.to_date("TRX_DATETIME").alias("day"), F.col("TRX_AMT").alias("amt")))
    return monitoring.activity_backtest(sides, s.population, BACKTEST_CUTOFFS)


def _feature_values(table: DataFrame) -> DataFrame:
    """Every number of a feature table as a row: (account, feature, value)."""
    entries = [F.struct(F.lit(c).alias("feature"), named(c).cast("double").alias("value")) for c in table.columns if c not in (KEY, "profile")]
    return table.select(KEY, F.inline(F.array(*entries)))


def _indicators(s: Study) -> DataFrame:
    """The vocabulary with each indicator's name as a feature."""
    return s.profile_values.select("number", F.concat_ws("_", "attribute", "value").alias("feature"))


def feature_drift(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Whether accounts to score still look like those the models were trained on."""
    s = Study(spark, data_dir, cfg)
    # The transfers behind the features are read once, not by every step below.
    table = checkpointed(s.feature_table().join(base_population(s.tables.train_labels, s.tables.scoring_accounts), KEY))
    groups = table.select(KEY, "in_train", "in_scoring")
    values = _feature_values(table.drop("in_train", "in_scoring")).join(groups, KEY)
    return monitoring.drift(values).unionByName(monitoring.indicator_drift(table, _indicators(s)))


def feature_signal(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Which features matter by themselves: the concordance of each with time to churn."""
    s = Study(spark, data_dir, cfg)
    table = checkpointed(s.feature_table())
    return monitoring.signal(table, [c for c in table.columns if c not in (KEY, "profile")], s.labels).unionByName(monitoring.indicator_signal(table, _indicators(s), s.labels))


def segment_changes(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Accounts whose risk segment moved between the received score file and the newest scores."""
    t = src.Tables(spark, data_dir)
    old = reporting.risk_segments(quality.valid_score_rows(t.submitted_scores, t.scoring_accounts))
    return monitoring.segment_changes(old, reporting.risk_segments(final_scores(spark, data_dir, cfg)))
