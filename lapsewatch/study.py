"""A study: one data folder, its parameters and the shared lazy plans built on it.

Jobs build their plans from a ``Study`` so that the population, the parsed
transfers and the transfer sides are defined once, the same way, for every job.
Nothing here runs a Spark job except the population size check and the small
vocabulary queries, which return bounded results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT, StudyConfig
from lapsewatch.functions.columns import finite_or_zero, named
from lapsewatch.operators import balances as bal
from lapsewatch.operators import interactions as inter
from lapsewatch.operators import profile as prof
from lapsewatch.operators import tiles as day_tiles
from lapsewatch.operators import transactions as trx
from lapsewatch.operators.population import KEY, Population, period_text_filter, transaction_sides
from lapsewatch.session import checkpointed
from lapsewatch.sources import stores
from lapsewatch.sources import tables as src


class Study:
    """``vocabulary`` names a folder written by ``store_vocabulary``: features then get the columns
    of that earlier study, whatever types and profile values this data holds. With ``tiles`` (see
    ``operators.tiles``), transfer features are combined from them instead of the raw transfers."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, vocabulary: str | None = None, tiles: DataFrame | None = None):
        self.tiles = tiles
        self.vocabulary = vocabulary
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.tables = src.Tables(spark, data_dir)

    # Inputs --------------------------------------------------------------
    @cached_property
    def transfers(self) -> DataFrame:
        """Transfers with a parsed time (any period)."""
        return src.scan_transfers(self.tables.transfers).kept

    @cached_property
    def period_transfers(self) -> DataFrame:
        """Parsed transfers, pre-filtered on the raw text so the reader can skip data."""
        raw = self.tables.transfers.where(period_text_filter(self.cfg))
        return src.scan_transfers(raw).kept

    @cached_property
    def balances(self) -> DataFrame:
        return src.scan_balances(self.tables.dayend_balance)

    @cached_property
    def profiles(self) -> DataFrame:
        return src.scan_kyc(self.tables.kyc).kept

    @cached_property
    def labels(self) -> DataFrame:
        return src.labels(self.tables.train_labels)

    @cached_property
    def population(self) -> Population:
        return Population.of(self.tables.train_labels, self.tables.scoring_accounts, self.cfg)

    @cached_property
    def sides(self) -> DataFrame:
        """In-period transfer sides (not yet restricted to the population)."""
        return transaction_sides(self.period_transfers, self.cfg)

    # Vocabularies ----------------------------------------------------------
    @cached_property
    def type_totals(self) -> DataFrame:
        """Written once: the top types and the per-type features both read it."""
        return checkpointed(trx.type_totals(self.sides, self.population))

    @cached_property
    def top_types(self) -> list[trx.TopType]:
        if self.vocabulary:
            return trx.top_types_from(stores.read_vocabulary(self.spark, self.vocabulary, stores.TYPES))
        if self.tiles is not None:
            return trx.find_top_types(day_tiles.type_counts(self.tiles, self.population, self.cfg), self.cfg)
        return trx.find_top_types(self.type_totals, self.cfg)

    @cached_property
    def profile_long(self) -> DataFrame:
        return prof.profile_long(self.profiles, self.population)

    @cached_property
    def profile_values(self) -> DataFrame:
        """The numbered values that ``profile`` of the feature table refers to."""
        if self.vocabulary:
            return stores.read_vocabulary(self.spark, self.vocabulary, stores.PROFILE_VALUES)
        return checkpointed(prof.numbered_values(self.profile_long))

    @cached_property
    def indicators(self) -> int:
        """How many profile indicators a model sees."""
        return self.profile_values.limit(self.cfg.model_indicators).count()

    def store_vocabulary(self, folder: str) -> None:
        """Write the type list and the profile values that name the feature columns."""
        stores.write_vocabulary(trx.top_types_frame(self.spark, self.top_types), folder, stores.TYPES)
        stores.write_vocabulary(self.profile_values, folder, stores.PROFILE_VALUES)

    # Feature blocks ----------------------------------------------------------
    def transaction_features(self, with_types: bool = False) -> DataFrame:
        if self.tiles is not None:
            top = self.top_types if with_types else []
            return trx.transaction_features(day_tiles.transaction_block(self.tiles, self.population, self.cfg, top), self.population, self.cfg, top)
        block = trx.transaction_block(self.sides, self.population, self.cfg)
        features = trx.transaction_features(block, self.population, self.cfg)
        if not with_types:
            return features
        return features.join(trx.type_features(self.type_totals, self.population, self.top_types), KEY)

    def balance_features(self) -> DataFrame:
        return bal.balance_features(bal.balance_block(self.balances, self.population, self.cfg), self.population, self.cfg)

    def feature_table(self, extended: bool = False) -> DataFrame:
        """One finite numeric row per population account, with its profile values by number in ``profile``."""
        txn = self.transaction_features(with_types=True)
        balances = self.balance_features()
        if not extended:
            balances = balances.drop("bal_range_total", "bal_slope_total")
        tenure = prof.tenure(self.profiles, self.population, self.cfg)
        values = prof.profile_numbers(self.profiles, self.population, self.profile_values)
        joined = txn.join(balances, KEY, "left").join(tenure, KEY, "left").join(values, KEY, "left")
        with_derived = inter.with_interactions(joined, self.cfg)
        return clean_numeric(with_derived)


def clean_numeric(df: DataFrame, key: str = KEY) -> DataFrame:
    """Replace NULL, NaN and infinities by 0 in every numeric column except the key."""
    numeric = {"double", "float"}
    integral = {"bigint", "int", "smallint", "tinyint"}
    cols = []
    for name, kind in df.dtypes:
        c = named(name)
        if name == key:
            cols.append(c)
        elif kind in numeric:
            cols.append(finite_or_zero(c).alias(name))
        elif kind in integral:
            cols.append(F.coalesce(c, F.lit(0).cast(kind)).alias(name))
        elif kind == "boolean":
            cols.append(F.coalesce(c.cast("int"), F.lit(0)).alias(name))
        else:
            cols.append(c)
    return df.select(*cols)
