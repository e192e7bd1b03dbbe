"""Streaming jobs run over a data folder: the transfer or balance table is streamed
to the end into a fresh keyed table, and the final table is returned.

On a live feed the same functions in ``lapsewatch.streaming.activity`` run with a
processing-time trigger against a folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT, StudyConfig
from lapsewatch.operators import interactions as inter
from lapsewatch.operators.population import KEY, base_population
from lapsewatch.sources import stores
from lapsewatch.sources import tables as src
from lapsewatch.sources.keyed_store import KeyedTable
from lapsewatch.sources.tile_store import TileStore
from lapsewatch.streaming import activity as act
from lapsewatch.study import Study, clean_numeric


def _fresh(spark: SparkSession, name: str, schema, key) -> tuple[KeyedTable, str]:
    store = KeyedTable(spark, stores.scratch_path(spark, name), schema, key)
    return store, stores.scratch_path(spark, f"{name}-checkpoint")


def account_activity_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Stream every transfer file into a new per-account activity table."""
    store, checkpoint = _fresh(spark, "account_activity", act.ACTIVITY, [KEY])
    stream = act.read_stream(spark, src.table_path(data_dir, "transfers"), "transfers")
    act.run_upserts(act.activity_totals(stream), store, checkpoint)
    return store


def stream_account_activity(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return act.activity_view(account_activity_table(spark, data_dir))


def stream_daily_flows(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Totals of every day, closed or still open; closed days are also written to a table of their own."""
    key = ["day", "TRX_TYPE"]
    store, checkpoint = _fresh(spark, "daily_flows", act.DAILY_FLOWS, key)
    closed, _ = _fresh(spark, "closed_days", act.DAILY_FLOWS, key)
    stream = act.read_stream(spark, src.table_path(data_dir, "transfers"), "transfers")
    act.run_daily_flows(stream, store, closed, checkpoint)
    return store.read()


def stream_balance_latest(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    store, checkpoint = _fresh(spark, "balance_latest", act.LATEST_BALANCE, [KEY])
    stream = act.read_stream(spark, src.table_path(data_dir, "dayend_balance"), "dayend_balance")
    act.run_latest_balances(stream, store, checkpoint)
    return act.latest_balance_view(store)


def _population(spark: SparkSession, data_dir: str) -> DataFrame:
    t = src.Tables(spark, data_dir)
    return base_population(t.train_labels, t.scoring_accounts)


def stream_silence_watch(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    activity = account_activity_table(spark, data_dir).read()
    return act.silence_watch(activity, _population(spark, data_dir))


def stream_recency_refresh(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    activity = account_activity_table(spark, data_dir).read()
    return act.recency_refresh(activity, _population(spark, data_dir))


def take_in_transfers(spark: SparkSession, data_dir: str, folder: str) -> TileStore:
    """Stream the first load and all later deliveries into the day tiles of ``folder``.

    Called again, also after a stop, it takes in only what has arrived since.
    """
    store = TileStore(spark, f"{folder}/tiles")
    for name in ("transfers", "transfer_deliveries"):
        act.run_tiles(act.read_stream(spark, src.table_path(data_dir, name), name), store, f"{folder}/checkpoint-{name}", name)
    return store


def transfer_features_now(spark: SparkSession, data_dir: str, store: TileStore, cfg: StudyConfig) -> DataFrame:
    """Every transfer feature as of the latest day in ``store``, one row per population account.

    The observation period keeps its length and ends on that day; ``as_of_day`` is null, and all
    features are as without transfers, if there is none.
    """
    tiles = store.read()
    latest = tiles.agg(F.max("day")).first()[0]
    moved = (latest or cfg.cutoff) - cfg.cutoff
    now = cfg.with_(cutoff=cfg.cutoff + moved, period_start=cfg.period_start + moved)
    study = Study(spark, data_dir, now, tiles=tiles)
    study.top_types = Study(spark, data_dir, cfg, tiles=store.read("transfers")).top_types  # the columns stay those of the first load
    table = inter.with_interactions(study.transaction_features(with_types=True), now)
    return clean_numeric(table).withColumn("as_of_day", F.lit(latest).cast("date"))


def stream_feature_refresh(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Transfer features kept up to date as new and late transfers arrive, in long form.

    The table for scoring, with a row per account and a column per feature, is written to
    ``features`` in ``out_dir`` (by default a new folder beside the checkpoints).
    """
    out = out_dir or stores.scratch_path(spark, "feature_refresh")
    store = take_in_transfers(spark, data_dir, out)
    stores.write_features(transfer_features_now(spark, data_dir, store, cfg), f"{out}/features")
    table = stores.read_features(spark, f"{out}/features")
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in table.columns if c not in (KEY, "as_of_day")]
    return table.select(KEY, "as_of_day", F.inline(F.array(*entries)))
