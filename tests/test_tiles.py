"""Features from day tiles equal those from the raw transfers, however the transfers come in."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT
from lapsewatch.operators import tiles
from lapsewatch.operators.population import Population
from lapsewatch.operators.tiles import day_tiles
from lapsewatch.operators.transactions import TopType
from lapsewatch.plans import streams
from lapsewatch.sources.tables import DELIVERIES, TRANSFERS_RAW, Tables, scan_transfers
from lapsewatch.sources.tile_store import TileStore
from lapsewatch.study import Study

from frames import assert_same


@pytest.mark.parametrize("folder, limit", [("sf0.001", 2_000_000), ("odd", 0)])
def test_tiles_give_the_features_of_their_transfers(spark, data_root, folder, limit):
    data_dir, cfg = f"{data_root}/{folder}", DEFAULT.with_(broadcast_key_limit=limit)
    raw = Study(spark, data_dir, cfg)
    rows = scan_transfers(raw.tables.transfers).kept
    # Two batches that share accounts and days.
    tiles = day_tiles(rows.where("TRX_AMT % 2 < 1")).unionByName(day_tiles(rows.where("NOT coalesce(TRX_AMT % 2 < 1, false)")))
    tiled = Study(spark, data_dir, cfg, tiles=tiles)
    assert tiled.top_types == raw.top_types
    assert_same(tiled.transaction_features(True).toPandas(), raw.transaction_features(True).toPandas())


def test_tiles_are_summed_up_where_transfers_are_read(spark, monkeypatch):
    """Only one shuffle lies between transfers and features: that of the tiles by account."""
    monkeypatch.setattr(tiles, "TOGETHER", 2)
    times = ["2024-03-01 10:00:00", "2024-03-01T11:00:00", "2024-03-01 12:00:00.5", "2024-03-02 09:00:00", "not a time"]
    rows = spark.createDataFrame([("A", "B", t, "P2P", float(i)) for i, t in enumerate(times)] + [("A", None, times[0], None, None)], TRANSFERS_RAW)
    made = day_tiles(scan_transfers(rows).kept)
    assert "Exchange" not in made._jdf.queryExecution().executedPlan().toString()
    found = {(r.ACCOUNT_ID, r.side, r.TRX_TYPE, r.day.day): (r.n, r.n_amt, r.amt_sum) for r in made.groupBy("ACCOUNT_ID", "side", "TRX_TYPE", "day").agg(F.sum("n").alias("n"), F.sum("n_amt").alias("n_amt"), F.sum("amt_sum").alias("amt_sum")).collect()}
    own = {("P2P", 1): (3, 3, 3.0), ("P2P", 2): (1, 1, 3.0), (None, 1): (1, 0, None)}
    assert found == {("A", "out", *k): v for k, v in own.items()} | {("B" if k[0] else None, "in", *k): v for k, v in own.items()}

    top = [TopType("out", 1, "P2P", 4, "p2p")]
    block = tiles.transaction_block(made, Population(spark.createDataFrame([("A",)], "ACCOUNT_ID string"), 10), DEFAULT, top)
    assert block._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert block.select("out_p2p_count", "out_p2p_sum").collect() == [(4, 6.0)]


def linked(data_root, folder, skip):
    base = f"{data_root}/sf0.001"
    os.makedirs(folder)
    for name in os.listdir(base):
        if name not in skip:
            os.symlink(f"{base}/{name}", f"{folder}/{name}")
    return base


def test_stream_equals_the_feature_jobs_and_survives_a_stop(spark, data_root, tmp_path, monkeypatch):
    """Transfers up to the cutoff come partly late, so the latest day is the cutoff."""
    split = tmp_path / "split"
    base = linked(data_root, split, ["transfers.parquet", "transfer_deliveries.parquet"])
    rows = spark.read.schema(TRANSFERS_RAW).parquet(f"{base}/transfers.parquet").where("TRX_DATETIME < '2024-04-01'")
    late = F.coalesce(F.col("TRX_AMT") % 5 < 1, F.lit(False))
    # Types are those of the first load alone: the late rows repeat it in equal shares.
    rows.where(~late).write.parquet(f"{split}/transfers.parquet")
    delivered = rows.where(late).withColumn("DELIVERED_AT", F.lit("2024-04-11 06:00:00").cast("timestamp_ntz"))
    delivered.select(*[f.name for f in DELIVERIES.fields]).write.parquet(f"{split}/transfer_deliveries.parquet")

    write, out = TileStore.add, str(tmp_path / "out")

    def stopped(self, transfers, batch):
        write(self, transfers, batch)
        raise RuntimeError("stopped after the batch was stored, before its progress was")

    monkeypatch.setattr(TileStore, "add", stopped)
    with pytest.raises(Exception, match="stopped"):
        streams.take_in_transfers(spark, str(split), out)
    monkeypatch.setattr(TileStore, "add", write)
    found = streams.stream_feature_refresh(spark, str(split), out_dir=out)
    assert {r.as_of_day for r in found.select("as_of_day").distinct().collect()} == {DEFAULT.cutoff}

    whole = tmp_path / "whole"
    linked(data_root, whole, ["transfers.parquet"])
    rows.write.parquet(f"{whole}/transfers.parquet")
    study = Study(spark, str(whole))
    study.top_types = Study(spark, str(split)).top_types
    expected = study.feature_table().toPandas()
    wide = spark.read.parquet(f"{out}/features").drop("as_of_day").toPandas()
    assert_same(wide, expected[wide.columns])
    assert found.count() == len(wide) * (len(wide.columns) - 1)
