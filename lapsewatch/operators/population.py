"""The population of accounts a study builds features for, and how facts are tied to it.

The population is every labelled training account plus every account to score.
Fact tables (transfers, balances) are far larger and also mention accounts
outside it: merchants, billers, agents and outside wallets. A job keeps only
population facts, either by a broadcast semi-join when the population is known
to be small enough, or, beyond that size, by aggregating first (map-side
partial aggregation absorbs hot keys) and joining the per-account result.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.config import StudyConfig
from lapsewatch.functions.columns import start_of

KEY = "ACCOUNT_ID"


def base_population(train_labels: DataFrame, scoring_accounts: DataFrame) -> DataFrame:
    """One row per distinct id in either table, with ``in_train`` and ``in_scoring`` flags.

    Ids compare exactly as text; any label row, valid or not, puts an id in the population.
    """
    both = train_labels.select(KEY, F.lit(True).alias("in_train"), F.lit(False).alias("in_scoring")).unionByName(
        scoring_accounts.select(KEY, F.lit(False).alias("in_train"), F.lit(True).alias("in_scoring"))
    )
    return both.groupBy(KEY).agg(F.bool_or("in_train").alias("in_train"), F.bool_or("in_scoring").alias("in_scoring"))


class Population:
    """The population ids, with a size check that decides how facts are restricted to them."""

    def __init__(self, ids: DataFrame, broadcast_limit: int):
        self.ids = ids.select(KEY)
        self.broadcast_limit = broadcast_limit
        self._size: int | None = None

    @classmethod
    def of(cls, train_labels: DataFrame, scoring_accounts: DataFrame, cfg: StudyConfig) -> "Population":
        return cls(base_population(train_labels, scoring_accounts), cfg.broadcast_key_limit)

    @property
    def size(self) -> int:
        if self._size is None:
            self._size = self.ids.count()
        return self._size

    @property
    def small(self) -> bool:
        """True when the id list is proven small enough to broadcast."""
        return self.size <= self.broadcast_limit

    def restrict(self, facts: DataFrame, key: str = KEY) -> DataFrame:
        """Facts whose ``key`` is a population id (a semi-join)."""
        ids = self.ids.withColumnRenamed(KEY, key) if key != KEY else self.ids
        if self.small:
            return facts.join(F.broadcast(ids), key, "left_semi")
        return facts.join(ids, key, "left_semi")

    def aggregate(self, facts: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
        """``facts.groupBy(keys).agg(aggs)`` for population accounts only.

        Small population: filter first with a broadcast semi-join. Large one: group
        first, so a hot account is reduced by partial aggregation before any
        shuffle, then semi-join the per-account rows.
        """
        if self.small:
            return self.restrict(facts).groupBy(*keys).agg(*aggs)
        return self.restrict(facts.groupBy(*keys).agg(*aggs))

    def left_join(self, block: DataFrame, fill: dict | None = None) -> DataFrame:
        """Every population id with ``block``'s columns; absent accounts get ``fill``."""
        out = self.ids.join(block, KEY, "left")
        return out.fillna(fill) if fill else out


def in_period(ts: Column, cfg: StudyConfig) -> Column:
    """``start <= ts < cutoff + 1 day`` on a parsed timestamp."""
    return (ts >= start_of(cfg.period_start)) & (ts < start_of(cfg.period_end))


def text_between(first: dt.date, end: dt.date, col: str = "TRX_DATETIME") -> Column:
    """A string-range predicate implied by ``first <= time < end`` on parsed times.

    Any text that parses to such a time starts with its date, so it sorts between
    these bounds. Unlike the parsed test it reaches the Parquet
    reader as a pushed filter and can skip row groups and files.
    """
    return (F.col(col) >= F.lit(first.isoformat())) & (F.col(col) < F.lit(end.isoformat()))


def period_text_filter(cfg: StudyConfig) -> Column:
    """``text_between`` for the observation period."""
    return text_between(cfg.period_start, cfg.period_end)


def transaction_sides(transfers: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Each parsed, in-period transfer once as ``out`` for its sender and once as ``in`` for its receiver.

    ``transfers`` has parsed times (see ``scan_transfers``). One scan feeds both
    sides through ``inline``; a self-transfer yields both rows.
    """
    sides = F.array(
        F.struct(F.col("SRC_ACCOUNT").alias(KEY), F.lit("out").alias("side")),
        F.struct(F.col("DST_ACCOUNT").alias(KEY), F.lit("in").alias("side")),
    )
    return (
        transfers.where(in_period(F.col("TRX_DATETIME"), cfg))
        .select(F.inline(sides), "TRX_DATETIME", "TRX_TYPE", "TRX_AMT")
        .withColumn("TRX_DATE", F.to_date("TRX_DATETIME"))
    )


def all_sides(transfers: DataFrame) -> DataFrame:
    """Every transfer once per side, without a period filter (raw text kept as is)."""
    sides = F.array(
        F.struct(F.col("SRC_ACCOUNT").alias(KEY), F.lit("out").alias("side")),
        F.struct(F.col("DST_ACCOUNT").alias(KEY), F.lit("in").alias("side")),
    )
    others = [c for c in transfers.columns if c not in ("SRC_ACCOUNT", "DST_ACCOUNT")]
    return transfers.select(F.inline(sides), *others)


def population_filter_counts(transfers_raw: DataFrame, balances: DataFrame, pop: Population) -> DataFrame:
    """Rows per source, side and population account: transfers per side, balances as ``balance``."""
    trx = pop.aggregate(all_sides(transfers_raw), [KEY, "side"], [F.count(F.lit(1)).alias("n")])
    bal = pop.aggregate(balances.withColumn("side", F.lit("balance")), [KEY, "side"], [F.count(F.lit(1)).alias("n")])
    return trx.select(F.lit("transfers").alias("source"), "side", KEY, "n").unionByName(
        bal.select(F.lit("dayend_balance").alias("source"), "side", KEY, "n")
    )
