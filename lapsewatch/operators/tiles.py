"""Day tiles: transfers summed up per account, side, type and day, so that windows need no raw rows.

Every transfer statistic of a period is a combination of its days' tiles. Tiles of later
batches, also of days long past, are simply more rows of the same kind.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.config import StudyConfig
from lapsewatch.operators.population import KEY, Population
from lapsewatch.operators.transactions import SIDES, TopType, day_masks

# ``n`` counts all transfers, ``n_amt`` those with an amount; ``amt_dev`` is the sum of squared
# distances from the tile's own mean.
TILES = f"{KEY} string, side string, TRX_TYPE string, day date, n bigint, n_amt bigint, amt_sum double, amt_dev double, amt_max double, last_time timestamp_ntz"


# Transfers that a task sums up at a time.
TOGETHER = 500_000


def day_tiles(transfers: DataFrame) -> DataFrame:
    """Tiles of parsed transfers (see ``scan_transfers``), for all accounts.

    Every task sums up the transfers it reads, so none are shuffled. An account's day can so get
    several tiles of a type; they add up like those of different batches.
    """
    rows = transfers.select("SRC_ACCOUNT", "DST_ACCOUNT", "TRX_TYPE", F.to_date("TRX_DATETIME").alias("day"), "TRX_AMT", "TRX_DATETIME")
    return rows.mapInArrow(_summed_up, TILES)


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= TOGETHER:
            yield from _tiles_of(pa.Table.from_batches(held))
            held, n = [], 0
    if n:
        yield from _tiles_of(pa.Table.from_batches(held))


def _tiles_of(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    sums = [("TRX_DATETIME", "count"), *[("TRX_AMT", s) for s in ("count", "sum", "variance", "max")], ("TRX_DATETIME", "max")]
    for side, account in (("out", "SRC_ACCOUNT"), ("in", "DST_ACCOUNT")):
        found = rows.group_by([account, "TRX_TYPE", "day"], use_threads=False).aggregate(sums)
        n_amt = found["TRX_AMT_count"]
        tiles = {
            KEY: found[account],
            "side": pa.repeat(side, len(found)),
            "TRX_TYPE": found["TRX_TYPE"],
            "day": found["day"],
            "n": found["TRX_DATETIME_count"],
            "n_amt": n_amt,
            "amt_sum": found["TRX_AMT_sum"],
            "amt_dev": pc.multiply(found["TRX_AMT_variance"], n_amt.cast(pa.float64())),
            "amt_max": found["TRX_AMT_max"],
            "last_time": found["TRX_DATETIME_max"],
        }
        yield from pa.table(tiles).to_batches(max_chunksize=50_000)


def in_period(tiles: DataFrame, cfg: StudyConfig) -> DataFrame:
    return tiles.where(F.col("day").between(F.lit(cfg.period_start), F.lit(cfg.cutoff)))


def type_counts(tiles: DataFrame, pop: Population, cfg: StudyConfig) -> DataFrame:
    """Rows of population accounts whose ``n`` add up to the transfers of each side and stored type."""
    rows = in_period(tiles, cfg).where(F.col("TRX_TYPE").isNotNull()).select(KEY, "side", "TRX_TYPE", "n")
    # Next to a small population the tiles need no shuffle by account.
    return pop.restrict(rows) if pop.small else pop.aggregate(rows, [KEY, "side", "TRX_TYPE"], [F.sum("n").alias("n")])


def transaction_block(tiles: DataFrame, pop: Population, cfg: StudyConfig, top: Sequence[TopType] = ()) -> DataFrame:
    """What ``transactions.transaction_block`` gives for the transfers behind the tiles.

    With ``top``, also a count and a sum per top type, from the same shuffle of the tiles.
    """
    place = F.lit(None).cast("int")
    for i, t in enumerate(top):
        place = F.when((F.col("side") == t.side) & (F.col("TRX_TYPE") == F.lit(t.trx_type)), i).otherwise(place)
    # Only what the sums need is shuffled: a type by its place in ``top``, and the day by its last time.
    rows = pop.restrict(in_period(tiles, cfg)).select(KEY, "side", place.alias("_top"), "n_amt", "amt_sum", "amt_dev", "amt_max", "last_time")
    # Squared distances add up once each tile's mean is held against the mean of the account's
    # side. The window and the aggregation below share one shuffle by account.
    account = Window.partitionBy(KEY)
    mean = F.lit(None).cast("double")
    for p in SIDES:
        on = F.col("side") == p
        own = F.try_divide(F.sum(F.when(on, F.col("amt_sum"))).over(account), F.sum(F.when(on, F.col("n_amt"))).over(account))
        mean = F.when(on, own).otherwise(mean)
    away = F.try_divide("amt_sum", "n_amt") - F.col("_mean")
    rows = rows.withColumn("_mean", mean).withColumn("_dev", F.col("amt_dev") + F.col("n_amt") * away * away)
    rows = rows.withColumn("day", F.to_date("last_time"))

    aggs: list[Column] = []
    for p in SIDES:
        on = F.col("side") == p
        total = lambda c, where=on: F.sum(F.when(where, F.col(c)))
        n = F.coalesce(total("n_amt"), F.lit(0))
        aggs += [
            n.alias(f"{p}_txn_count_total"),
            total("amt_sum").alias(f"{p}_amt_sum_total"),
            F.try_divide(total("amt_sum"), n).alias(f"{p}_amt_mean_total"),
            F.when(n > 1, F.sqrt(total("_dev") / (n - 1))).alias(f"{p}_amt_std_total"),
            F.max(F.when(on, F.col("amt_max"))).alias(f"{p}_amt_max_total"),
            F.max(F.when(on, F.col("last_time"))).alias(f"_{p}_last_time"),
        ]
        aggs += day_masks(p, on, F.col("day"), cfg)
        for w in cfg.windows:
            within = on & (F.col("day") >= F.lit(cfg.window_start(w)))
            count, amount = total("n_amt", within), total("amt_sum", within)
            aggs += [F.coalesce(count, F.lit(0)).alias(f"{p}_txn_count_{w}d"), amount.alias(f"{p}_amt_sum_{w}d"), F.try_divide(amount, count).alias(f"{p}_amt_mean_{w}d")]
    for i, t in enumerate(top):
        own = F.col("_top") == i
        aggs += [F.sum(F.when(own, F.col(c))).alias(name) for c, name in zip(("n_amt", "amt_sum"), t.columns)]
    return rows.groupBy(KEY).agg(*aggs)
