"""Per-account transfer features, computed in one pass over the transfer sides.

All whole-period and trailing-window statistics of both directions come out of a
single grouped aggregation keyed by account: each statistic is a conditional
aggregate (``count(when(side = 'out' and t >= start, amt))``), so the transfer
table is scanned once and shuffled once, and only partial aggregates cross the
network. Exact distinct active days use a bitmask per account (one bit per day of
the period, OR-combined), which keeps the aggregation state fixed-size and
code-generated instead of collecting sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.config import StudyConfig
from lapsewatch.functions.columns import named, slug, start_of, whole_days_to
from lapsewatch.operators.population import KEY, Population

SIDES = ("out", "in")


def _n_days(cfg: StudyConfig) -> int:
    return (cfg.period_end - cfg.period_start).days


def _n_words(cfg: StudyConfig) -> int:
    return max(1, math.ceil(_n_days(cfg) / 64))


def _window_masks(cfg: StudyConfig, first_day: int) -> list[int]:
    """Bit masks (as signed 64-bit ints) selecting day indexes >= ``first_day``."""
    masks = []
    for k in range(_n_words(cfg)):
        m = 0
        for bit in range(64):
            day = 64 * k + bit
            if first_day <= day < _n_days(cfg):
                m |= 1 << bit
        masks.append(m - (1 << 64) if m >= 1 << 63 else m)
    return masks


def _day_bits(date_col: Column, cfg: StudyConfig, word: int) -> Column:
    idx = F.datediff(date_col, F.lit(cfg.period_start))
    return F.when((idx >= 64 * word) & (idx < 64 * (word + 1)), F.call_function("shiftleft", F.lit(1).cast("bigint"), (idx - 64 * word).cast("int")))


def day_masks(prefix: str, on: Column, date_col: Column, cfg: StudyConfig) -> list[Column]:
    """Aggregates that mark every day of the period with a row where ``on`` holds."""
    return [F.bit_or(F.when(on, _day_bits(date_col, cfg, k))).alias(f"_{prefix}_days{k}") for k in range(_n_words(cfg))]


def _active_days(prefix: str, cfg: StudyConfig, first_day: int) -> Column:
    total = F.lit(0).cast("bigint")
    for k, mask in enumerate(_window_masks(cfg, first_day)):
        total = total + F.bit_count(F.coalesce(F.col(f"_{prefix}_days{k}"), F.lit(0).cast("bigint")).bitwiseAND(F.lit(mask)))
    return total.cast("bigint")


@dataclass(frozen=True)
class TopType:
    side: str
    rank: int
    trx_type: str
    n: int
    slug: str

    @property
    def columns(self) -> tuple[str, str]:
        """The names of its count and its sum in the feature table."""
        return f"{self.side}_{self.slug}_count", f"{self.side}_{self.slug}_sum"


def type_totals(sides: DataFrame, pop: Population) -> DataFrame:
    """Per population account, side and stored type: rows ``n``, counted amounts and their sum.

    Both the top types and the per-type features come from this table.
    """
    amt = F.col("TRX_AMT")
    aggs = [F.count(F.lit(1)).alias("n"), F.count(amt).alias("type_count"), F.sum(amt).alias("type_sum")]
    return pop.aggregate(sides.where(F.col("TRX_TYPE").isNotNull()), [KEY, "side", "TRX_TYPE"], aggs)


def find_top_types(totals: DataFrame, cfg: StudyConfig) -> list[TopType]:
    """The ``top_types`` most frequent types per side, each with a column name of its own.

    Ties go to the smaller type text. A name taken by a better rank of the same side gets
    ``_2``, ``_3`` and so on, whichever is free.
    """
    counts = totals.groupBy("side", "TRX_TYPE").agg(F.sum("n").cast("bigint").alias("n"))
    rank = F.row_number().over(Window.partitionBy("side").orderBy(F.desc("n"), F.asc("TRX_TYPE")))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= cfg.top_types).withColumn("slug", slug(F.col("TRX_TYPE")))
    taken: set[tuple[str, str]] = set()
    found = []
    for r in top.orderBy("side", "rank").collect():
        name, k = r.slug, 1
        while (r.side, name) in taken:
            k += 1
            name = f"{r.slug}_{k}"
        taken.add((r.side, name))
        found.append(TopType(r.side, r.rank, r.TRX_TYPE, r.n, name))
    return found


TOP_TYPES = "side string, rank int, TRX_TYPE string, n bigint, slug string"


def top_types_frame(spark: SparkSession, top: list[TopType]) -> DataFrame:
    return spark.createDataFrame([(t.side, t.rank, t.trx_type, t.n, t.slug) for t in top], TOP_TYPES)


def top_types_from(frame: DataFrame) -> list[TopType]:
    """A stored type list, at most ``2 * top_types`` rows."""
    return [TopType(r.side, r.rank, r.TRX_TYPE, r.n, r.slug) for r in frame.orderBy("side", "rank").collect()]


def type_features(totals: DataFrame, pop: Population, top: list[TopType]) -> DataFrame:
    """One row per population account with a count and a sum column per top type, 0 without rows."""
    cols = []
    for t in top:
        on = (F.col("side") == t.side) & (F.col("TRX_TYPE") == F.lit(t.trx_type))
        cols += [F.max(F.when(on, F.col(c))).alias(name) for c, name in zip(("type_count", "type_sum"), t.columns)]
    return pop.left_join(totals.groupBy(KEY).agg(*cols)).fillna(0) if cols else pop.ids


def transaction_block(
    sides: DataFrame,
    pop: Population,
    cfg: StudyConfig,
) -> DataFrame:
    """One row per population account with at least one in-period side row.

    Columns (``p`` is out or in): totals, windows, last time and day bitmasks. Absent
    values are NULL here; ``transaction_features`` fills and finishes them.
    """
    aggs: list[Column] = []
    ts, amt, side = F.col("TRX_DATETIME"), F.col("TRX_AMT"), F.col("side")
    for p in SIDES:
        on = side == p
        a = F.when(on, amt)
        aggs += [
            F.count(a).alias(f"{p}_txn_count_total"),
            F.sum(a).alias(f"{p}_amt_sum_total"),
            F.avg(a).alias(f"{p}_amt_mean_total"),
            F.stddev_samp(a).alias(f"{p}_amt_std_total"),
            F.max(a).alias(f"{p}_amt_max_total"),
            F.max(F.when(on, ts)).alias(f"_{p}_last_time"),
        ]
        aggs += day_masks(p, on, F.col("TRX_DATE"), cfg)
        for w in cfg.windows:
            aw = F.when(on & (ts >= start_of(cfg.window_start(w))), amt)
            aggs += [F.count(aw).alias(f"{p}_txn_count_{w}d"), F.sum(aw).alias(f"{p}_amt_sum_{w}d"), F.avg(aw).alias(f"{p}_amt_mean_{w}d")]
    return pop.aggregate(sides, [KEY], aggs)


def transaction_features(block: DataFrame, pop: Population, cfg: StudyConfig, top: Sequence[TopType] = ()) -> DataFrame:
    """Every population account with finished transfer features; no rows give 0.

    ``top`` are the types whose counts and sums ``block`` holds too.
    """
    joined = pop.left_join(block)
    cols: list[Column] = [F.col(KEY)]
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("bigint")
    never = zero_l if cfg.never_active_days is None else F.lit(cfg.never_active_days).cast("bigint")
    for p in SIDES:
        cols += [
            F.coalesce(F.col(f"{p}_txn_count_total"), zero_l).alias(f"{p}_txn_count_total"),
            *[F.coalesce(F.col(f"{p}_amt_{s}_total"), zero_d).alias(f"{p}_amt_{s}_total") for s in ("sum", "mean", "std", "max")],
            _active_days(p, cfg, 0).alias(f"{p}_active_days_total"),
            F.coalesce(whole_days_to(F.col(f"_{p}_last_time"), cfg.cutoff), never).alias(f"{p}_days_since_last_txn"),
        ]
        for w in cfg.windows:
            first = (cfg.window_start(w) - cfg.period_start).days
            cols += [
                F.coalesce(F.col(f"{p}_txn_count_{w}d"), zero_l).alias(f"{p}_txn_count_{w}d"),
                F.coalesce(F.col(f"{p}_amt_sum_{w}d"), zero_d).alias(f"{p}_amt_sum_{w}d"),
                F.coalesce(F.col(f"{p}_amt_mean_{w}d"), zero_d).alias(f"{p}_amt_mean_{w}d"),
                _active_days(p, cfg, max(first, 0)).alias(f"{p}_active_days_{w}d"),
            ]
    for t in top:
        cols += [F.coalesce(named(c), zero).alias(c) for c, zero in zip(t.columns, (zero_l, zero_d))]
    return joined.select(*cols)


TOTAL_COLUMNS = [f"{p}_{c}_total" for p in SIDES for c in ("txn_count", "amt_sum", "amt_mean", "amt_std", "amt_max", "active_days")]


def window_columns(cfg: StudyConfig) -> list[str]:
    return [f"{p}_{c}_{w}d" for p in SIDES for w in cfg.windows for c in ("txn_count", "amt_sum", "amt_mean", "active_days")]


def type_pivot_long(totals: DataFrame, pop: Population, top: list[TopType]) -> DataFrame:
    """One row per population account, side and top type, 0 without rows."""
    types = F.broadcast(top_types_frame(totals.sparkSession, top).select("side", "TRX_TYPE", "slug"))
    # The grid has at most 2 * top_types rows per account.
    grid = pop.ids.crossJoin(types)
    found = grid.join(totals.drop("n"), [KEY, "side", "TRX_TYPE"], "left")
    return found.select(KEY, "side", "slug", F.coalesce("type_count", F.lit(0)).alias("type_count"), F.coalesce("type_sum", F.lit(0.0)).alias("type_sum"))


def type_shares_long(pivot: DataFrame, features: DataFrame) -> DataFrame:
    """Each top type's share of the account's counted transfers on its side (0 when none)."""
    totals = F.when(F.col("side") == "out", F.col("out_txn_count_total")).otherwise(F.col("in_txn_count_total"))
    joined = pivot.join(features.select(KEY, "out_txn_count_total", "in_txn_count_total"), KEY)
    return joined.select(KEY, "side", "slug", F.when(totals > 0, F.col("type_count") / totals).otherwise(F.lit(0.0)).alias("share"))


def intensity(sides: DataFrame, pop: Population) -> DataFrame:
    """Per account and side: exact median amount and counted transfers per active day.

    The median is Spark's exact ``percentile``, whose state holds one entry per
    distinct amount of the group (not per row) and is merged map-side first.
    """
    # Restricted first at any size: a biller outside the population may hold a tenth of all
    # rows, and an exact median would gather its amounts in one task.
    agg = pop.restrict(sides).groupBy(KEY, "side").agg(
        F.percentile(F.col("TRX_AMT"), F.lit(0.5)).alias("amt_median"),
        F.count("TRX_AMT").alias("n_amt"),
        F.count_distinct("TRX_DATE").alias("n_days"),
    )
    grid = pop.ids.select(KEY, F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side"))
    out = grid.join(agg, [KEY, "side"], "left")
    return out.select(
        KEY,
        "side",
        F.coalesce(F.col("amt_median"), F.lit(0.0)).alias("amt_median"),
        F.when(F.col("n_days") > 0, F.col("n_amt") / F.col("n_days")).otherwise(F.lit(0.0)).alias("txn_per_active_day"),
    )
