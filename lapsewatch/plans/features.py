"""Feature jobs: raw tables to per-account features.

Every function takes a Spark session and the folder holding the input tables,
and returns a lazy DataFrame. The wide feature table (``feature_table``) is one
plan: one grouped aggregation per fact table, joined on the account key with the
profile columns; each job below exposes one part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewatch.config import StudyConfig, DEFAULT
from lapsewatch.operators import interactions as inter
from lapsewatch.operators import profile as prof
from lapsewatch.operators import transactions as trx
from lapsewatch.operators.population import KEY, base_population as _base_population, population_filter_counts
from lapsewatch.operators.ranking import average_rank
from lapsewatch.sources import stores
from lapsewatch.sources import tables as src
from lapsewatch.study import Study
from lapsewatch.session import checkpointed


def scan_transactions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Transfers whose time parses, typed.

    The others, with their raw text, and the numbers of rows read, kept and set aside are
    written to ``out_dir`` (by default a new folder beside the checkpoints).
    """
    counts = Observation()
    scan = src.scan_transfers(src.Tables(spark, data_dir).transfers, counts)
    stores.write_quarantine(scan.quarantine, counts, out_dir or stores.scratch_path(spark, "transfers"))
    return scan.kept


def scan_balances(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return src.scan_balances(src.Tables(spark, data_dir).dayend_balance)


def scan_kyc(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """One profile per id; ids with conflicting rows, and their number, are written to ``out_dir``."""
    raw = src.Tables(spark, data_dir).kyc
    scan = src.scan_kyc(raw)
    stores.write_quarantine(scan.quarantine, src.conflicting_kyc_ids(raw), out_dir or stores.scratch_path(spark, "kyc"))
    return scan.kept


def scan_labels(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """One valid label per account; invalid rows, and their number, are written to ``out_dir``."""
    raw = src.Tables(spark, data_dir).train_labels
    src.check_labels(raw)
    scan = src.scan_labels(raw)
    counts = Observation()
    invalid = scan.quarantine.observe(counts, F.count(F.lit(1)).alias("invalid_rows"))
    stores.write_quarantine(invalid, counts, out_dir or stores.scratch_path(spark, "labels"))
    return scan.kept


def base_population(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    t = src.Tables(spark, data_dir)
    return _base_population(t.train_labels, t.scoring_accounts)


def population_filter(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    s = Study(spark, data_dir, cfg)
    return population_filter_counts(s.tables.transfers, s.tables.dayend_balance, s.population)


def transaction_sides(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    s = Study(spark, data_dir, cfg)
    return s.population.restrict(s.sides).select(KEY, "side", "TRX_DATETIME", "TRX_DATE", "TRX_TYPE", "TRX_AMT")


def tenure_days(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    s = Study(spark, data_dir, cfg)
    return prof.tenure(s.profiles, s.population, cfg)


def one_hot_profile(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Profile values in long form; the numbered vocabulary of the sparse indicators is written to ``out_dir``."""
    s = Study(spark, data_dir, cfg)
    stores.write_vocabulary(s.profile_values, out_dir or stores.scratch_path(spark, "vocabulary"), stores.PROFILE_VALUES)
    return s.profile_long


def txn_totals(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return Study(spark, data_dir, cfg).transaction_features().select(KEY, *trx.TOTAL_COLUMNS)


def txn_recency(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return Study(spark, data_dir, cfg).transaction_features().select(KEY, "out_days_since_last_txn", "in_days_since_last_txn")


def txn_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return Study(spark, data_dir, cfg).transaction_features().select(KEY, *trx.window_columns(cfg))


def top_txn_types(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """The type list, as written to ``out_dir`` for later scoring runs."""
    folder = out_dir or stores.scratch_path(spark, "vocabulary")
    stores.write_vocabulary(trx.top_types_frame(spark, Study(spark, data_dir, cfg).top_types), folder, stores.TYPES)
    return stores.read_vocabulary(spark, folder, stores.TYPES)


def txn_type_pivot(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    s = Study(spark, data_dir, cfg)
    return trx.type_pivot_long(s.type_totals, s.population, s.top_types)


def txn_type_shares(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    s = Study(spark, data_dir, cfg)
    return trx.type_shares_long(trx.type_pivot_long(s.type_totals, s.population, s.top_types), s.transaction_features())


def txn_intensity(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    s = Study(spark, data_dir, cfg)
    return trx.intensity(s.sides, s.population)


def _derived(spark: SparkSession, data_dir: str, cfg: StudyConfig, cols) -> DataFrame:
    f = Study(spark, data_dir, cfg).transaction_features()
    return f.select(KEY, *cols)


def activity_interactions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _derived(spark, data_dir, cfg, inter.activity_columns(cfg))


def flow_interactions(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _derived(spark, data_dir, cfg, inter.flow_columns(cfg))


def any_recency(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _derived(spark, data_dir, cfg, inter.recency_columns())


def activity_decline(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _derived(spark, data_dir, cfg, inter.decline_columns())


def _balances(spark: SparkSession, data_dir: str, cfg: StudyConfig, cols) -> DataFrame:
    return Study(spark, data_dir, cfg).balance_features().select(KEY, *cols)


def balance_totals(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _balances(spark, data_dir, cfg, [f"bal_{s}_total" for s in ("mean", "std", "min", "max", "days")])


def balance_at_cutoff(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _balances(spark, data_dir, cfg, ["bal_last"])


def balance_windows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _balances(spark, data_dir, cfg, [f"bal_{s}_{w}d" for w in cfg.windows for s in ("mean", "std", "min", "max", "days")])


def zero_balance(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _balances(spark, data_dir, cfg, [f"zero_bal_{s}_{w}d" for w in cfg.windows for s in ("days", "ratio")])


def balance_momentum(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _balances(spark, data_dir, cfg, ["bal_last_vs_30d_mean"])


def balance_trend(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return _balances(spark, data_dir, cfg, ["bal_range_total", "bal_slope_total"])


def feature_table(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The model input: one finite numeric row per population account, with sparse profile indicators."""
    return Study(spark, data_dir, cfg).feature_table()


def quiet_accounts(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Population accounts ranked by how sharply their last week fell behind their last month.

    ``quiet_rank`` is the normalised average rank of the negated 7-against-30-day
    activity rate over all population accounts: in (0, 1], higher is quieter.
    """
    f = Study(spark, data_dir, cfg).transaction_features()
    n7 = F.col("out_txn_count_7d") + F.col("in_txn_count_7d")
    n30 = F.col("out_txn_count_30d") + F.col("in_txn_count_30d")
    rates = f.select(KEY, n7.alias("n_7"), n30.alias("n_30"), ((n7 + 1) / (n30 + 1)).alias("activity_rate_7_vs_30"))
    # The ranking reads the rates twice (value counts, then the join back), so the
    # transfer aggregation behind them is written once instead of run twice.
    rates = checkpointed(rates)
    ranked = average_rank(rates.withColumn("_neg", -F.col("activity_rate_7_vs_30")), "_neg", [], "quiet_rank")
    return ranked.select(KEY, "n_7", "n_30", "activity_rate_7_vs_30", "quiet_rank")


def training_frame(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Valid labels joined to the feature table; ``n_features`` counts the joined columns and profile indicators."""
    s = Study(spark, data_dir, cfg)
    features = s.feature_table()
    n = len(features.columns) - 2 + s.profile_values.count()
    return s.labels.join(features, KEY, "inner").select(KEY, "DURATION_DAYS", "EVENT_FLAG", F.lit(n).alias("n_features"))


def model_input(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Valid labels joined with every feature column (the full training frame)."""
    s = Study(spark, data_dir, cfg)
    return s.labels.join(s.feature_table(), KEY, "inner")
