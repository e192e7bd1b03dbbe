"""Structured Streaming jobs over arriving transfer and balance files.

Each job reads a folder of files as a stream (oldest first), keeps its progress
and any aggregation state in a checkpoint folder, and upserts results into a
``KeyedTable``. The micro-batch id is the store's batch id, so a batch replayed
after a stop is recognised and skipped: nothing is lost or counted twice.

Late rows count however late they arrive: running per-account totals keep state per
account with no time bound, and daily flows add each micro-batch to a stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.functions.columns import nan_to_null, parse_event_time, whole_days_to
from lapsewatch.operators.population import KEY
from lapsewatch.sources.keyed_store import KeyedTable, replace_by_key
from lapsewatch.sources.tables import SCHEMAS, scan_transfers
from lapsewatch.sources.tile_store import TileStore

ACTIVITY = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("n_out", T.LongType()),
        T.StructField("n_in", T.LongType()),
        T.StructField("amt_out", T.DoubleType()),
        T.StructField("amt_in", T.DoubleType()),
        T.StructField("last_time", T.TimestampNTZType()),
        T.StructField("last_out", T.TimestampNTZType()),
        T.StructField("last_in", T.TimestampNTZType()),
    ]
)
DAILY_FLOWS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("TRX_TYPE", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_amount", T.LongType()),
        T.StructField("amt_sum", T.DoubleType()),
    ]
)
LATEST_BALANCE = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("bal_sum", T.DoubleType()),
        T.StructField("n_values", T.LongType()),
    ]
)


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the files of ``path`` (a folder, or one file) under the table's declared schema, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.option("pathGlobFilter", "*.parquet").parquet(path)


def _parsed(transfers: DataFrame) -> DataFrame:
    return transfers.select(
        "SRC_ACCOUNT", "DST_ACCOUNT", parse_event_time(F.col("TRX_DATETIME")).alias("ts"), "TRX_TYPE", nan_to_null(F.col("TRX_AMT")).alias("amt")
    ).where(F.col("ts").isNotNull())


def activity_totals(transfers: DataFrame) -> DataFrame:
    """Running per-account counts, sums and latest times, both sides; a stateful streaming aggregate."""
    sides = F.array(
        F.struct(F.col("SRC_ACCOUNT").alias(KEY), F.lit(True).alias("_out")),
        F.struct(F.col("DST_ACCOUNT").alias(KEY), F.lit(False).alias("_out")),
    )
    rows = _parsed(transfers).select(F.inline(sides), "ts", "amt")
    out, inn = F.col("_out"), ~F.col("_out")
    return rows.groupBy(KEY).agg(
        F.count_if(out).alias("n_out"),
        F.count_if(inn).alias("n_in"),
        F.coalesce(F.sum(F.when(out, F.col("amt"))), F.lit(0.0)).alias("amt_out"),
        F.coalesce(F.sum(F.when(inn, F.col("amt"))), F.lit(0.0)).alias("amt_in"),
        F.max("ts").alias("last_time"),
        F.max(F.when(out, F.col("ts"))).alias("last_out"),
        F.max(F.when(inn, F.col("ts"))).alias("last_in"),
    )


def daily_flows(transfers: DataFrame) -> DataFrame:
    """Per calendar day and stored type of parsed rows (``_parsed``): rows, rows with an amount, and their sum."""
    return transfers.groupBy(F.to_date("ts").alias("day"), "TRX_TYPE").agg(
        F.count(F.lit(1)).alias("n"), F.count("amt").alias("n_amount"), F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amt_sum")
    )


def add_daily_flows(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's counts and sums to the stored ones."""
    return current.unionByName(batch).groupBy("day", "TRX_TYPE").agg(*[F.sum(c).alias(c) for c in ("n", "n_amount", "amt_sum")])


def run_daily_flows(transfers: DataFrame, store: KeyedTable, closed: KeyedTable, checkpoint: str, lateness_days: int = 10, available_now: bool = True):
    """Stream transfers into the running totals ``store`` and the table of ``closed`` days.

    A day closes once a row more than ``lateness_days`` after it has arrived, and is then
    written to ``closed``. Rows that arrive even later still count: they change the totals,
    and the day's row in ``closed`` with them.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(daily_flows(batch), str(batch_id), add_daily_flows)
        totals = store.read()
        last = totals.agg(F.max("day")).first()[0]
        if last:
            over = totals.where(F.date_add("day", lateness_days) < F.lit(last))
            written = closed.read().select(*[F.col(c).alias(f"_{c}") for c in totals.columns])
            news = over.join(written, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in totals.columns], "left_anti")
            closed.merge(news, str(batch_id), replace_by_key(closed.key))

    writer = _parsed(transfers).writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_upserts(
    frame: DataFrame, store: KeyedTable, checkpoint: str, mode: str = "update", available_now: bool = True, name: str | None = None
):
    """Run a streaming frame into ``store``: each micro-batch's rows replace stored rows by key.

    ``mode`` is ``update`` (every changed key each batch, so the table is always
    current) or ``append`` (a windowed key only once its window has closed).
    With ``available_now`` the query processes what has arrived and stops.
    """
    combine = replace_by_key(store.key)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, str(batch_id), combine)

    writer = frame.writeStream.outputMode(mode).foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_tiles(transfers: DataFrame, store: TileStore, checkpoint: str, name: str, available_now: bool = True):
    """Stream transfers into day tiles, one batch of tiles per micro-batch.

    ``name`` tells the batches of this stream from those of others that feed the same store.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(scan_transfers(batch).kept, f"{name}-{batch_id}")

    writer = transfers.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _latest_of(rows: DataFrame) -> DataFrame:
    """Per account, the latest date's sums; rows of one date add up.

    The latest dates are found first, and only their rows are summed up. So a task holds its
    accounts, never their days: the hash join keeps the dates and lets the rows pass by.
    """
    latest = rows.groupBy(F.col(KEY).alias("_key")).agg(F.max("DATE").alias("_latest"))
    at_latest = F.col(KEY).eqNullSafe(F.col("_key")) & F.col("DATE").eqNullSafe(F.col("_latest"))
    last_day = rows.join(latest.hint("shuffle_hash"), at_latest, "left_semi")
    return last_day.groupBy(KEY, "DATE").agg(F.sum("bal_sum").alias("bal_sum"), F.sum("n_values").alias("n_values"))


def merge_latest_balances(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep each account's latest date; a batch row of the same date adds its reports."""
    return _latest_of(current.unionByName(batch))


def run_latest_balances(balances: DataFrame, store: KeyedTable, checkpoint: str, available_now: bool = True):
    """Stream balance rows into the per-account latest-balance table.

    The per-account state lives in the table itself: each micro-batch is reduced
    to its accounts' latest dates and merged, so no unbounded account-day state is
    kept in the checkpoint, which only records the files already read.
    """
    b = nan_to_null(F.col("AVAILABLE_BALANCE"))
    rows = balances.select(KEY, F.col("DATE").cast("date").alias("DATE"), b.alias("b")).where(F.col("b").isNotNull())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reports = batch.select(KEY, "DATE", F.col("b").alias("bal_sum"), F.lit(1).cast("bigint").alias("n_values"))
        store.merge(_latest_of(reports), str(batch_id), merge_latest_balances)

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_balance_view(store: KeyedTable) -> DataFrame:
    return store.read().select(KEY, "DATE", (F.col("bal_sum") / F.col("n_values")).alias("AVAILABLE_BALANCE"))


def activity_view(store: KeyedTable) -> DataFrame:
    return store.read().select(KEY, "n_out", "n_in", "amt_out", "amt_in", "last_time")


def _stream_clock(activity: DataFrame) -> DataFrame:
    """One row: the latest parsed time seen anywhere in the stream."""
    return activity.agg(F.max("last_time").alias("as_of"))


def silence_watch(activity: DataFrame, population: DataFrame, silent_days: int = 30) -> DataFrame:
    """Population accounts with their last time, whole silent days to the stream clock, and a flag."""
    clock = _stream_clock(activity)
    seen = population.select(KEY).join(activity.select(KEY, "last_time"), KEY, "left")
    # The clock is a single row.
    joined = seen.crossJoin(F.broadcast(clock))
    days = F.timestamp_diff("DAY", F.col("last_time"), F.col("as_of")).cast("bigint")
    return joined.select(
        KEY, "last_time", days.alias("silent_days"), (F.col("last_time").isNull() | (days >= silent_days)).alias("flagged")
    )


def recency_refresh(activity: DataFrame, population: DataFrame) -> DataFrame:
    """Population accounts with whole days since their last outgoing and incoming transfer.

    Measured to 00:00 of the latest day seen in the stream; 0 for a side with no rows.
    """
    clock = _stream_clock(activity).select(F.to_date("as_of").alias("as_of_day"))
    seen = population.select(KEY).join(activity.select(KEY, "last_out", "last_in"), KEY, "left")
    # The clock is a single row.
    joined = seen.crossJoin(F.broadcast(clock))

    def since(c: Column) -> Column:
        return F.coalesce(whole_days_to(c, F.col("as_of_day")), F.lit(0).cast("bigint"))

    return joined.select(KEY, "as_of_day", since(F.col("last_out")).alias("out_days_since_last_txn"), since(F.col("last_in")).alias("in_days_since_last_txn"))

