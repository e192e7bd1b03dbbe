"""Streaming jobs: final tables against DuckDB, and restarts that neither lose nor double rows."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from lapsewatch.plans import streams
from lapsewatch.plans.reference_sql import reference_sql
from lapsewatch.sources.keyed_store import KeyedTable, replace_by_key
from lapsewatch.sources.tables import BALANCES, TRANSFERS_RAW
from lapsewatch.streaming import activity as act

from frames import assert_same, duck

JOBS = ["stream_account_activity", "stream_daily_flows", "stream_balance_latest", "stream_silence_watch", "stream_recency_refresh"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_reference_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    actual = getattr(streams, job)(spark, data_dir).toPandas()
    expected = duck(data_dir).sql(reference_sql(job)).df()
    assert_same(actual, expected)


def _batch(i):
    # Made-up transfers for the test: wallet W1 sends to W2 each day, one late row, one bad time.
    day = dt.datetime(2024, 3, 1) + dt.timedelta(days=i)
    return [
        ("W1", "W2", day.strftime("%Y-%m-%d %H:%M:%S"), "P2P", 10.0 + i),
        ("W2", "W1", (day - dt.timedelta(days=9)).strftime("%Y-%m-%dT%H:%M:%S"), "P2P", float("nan")),
        ("W3", "W3", "not a time", None, 1.0),
        ("W1", "W2", day.strftime("%Y-%m-%d %H:%M:%S"), "P2P", 10.0 + i),
    ]


@pytest.fixture
def inbox(spark):
    """A new folder, the folder in it that a stream reads, and a function that drops a file of rows there."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(root, "in")
    os.makedirs(src)

    def drop(i, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"tmp{i}"))
        part = [f for f in os.listdir(os.path.join(root, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(root, f"tmp{i}", part), os.path.join(src, f"part-{i:03d}.parquet"))

    return root, src, drop


def test_restart_counts_every_row_once(spark, inbox):
    root, src, drop = inbox

    def drop_file(i):
        drop(i, _batch(i), TRANSFERS_RAW)

    store = KeyedTable(spark, os.path.join(root, "table"), act.ACTIVITY, ["ACCOUNT_ID"])
    checkpoint = os.path.join(root, "checkpoint")
    for i in range(2):
        drop_file(i)
    act.run_upserts(act.activity_totals(act.read_stream(spark, src, "transfers")), store, checkpoint)
    for i in range(2, 4):
        drop_file(i)
    # A new query on the same checkpoint resumes after the files already read.
    act.run_upserts(act.activity_totals(act.read_stream(spark, src, "transfers")), store, checkpoint)
    # Replaying an already committed micro-batch changes nothing.
    assert not store.merge(store.read(), "0", lambda cur, new: cur.unionByName(new))
    got = act.activity_view(store).toPandas().set_index("ACCOUNT_ID").sort_index()
    rows = pd.DataFrame([r for i in range(4) for r in _batch(i)], columns=[f.name for f in TRANSFERS_RAW.fields])
    rows = rows[rows.TRX_DATETIME != "not a time"]
    assert got.loc["W1", "n_out"] == 8 and got.loc["W1", "n_in"] == 4
    assert got.loc["W2", "n_out"] == 4 and got.loc["W2", "n_in"] == 8
    assert got.loc["W1", "amt_out"] == pytest.approx(2 * sum(10.0 + i for i in range(4)))
    assert got.loc["W2", "amt_out"] == 0.0
    assert "W3" not in got.index
    assert got.loc["W2", "last_time"] == pd.Timestamp("2024-03-04 00:00:00")
    assert len(rows) == 12


def test_daily_flows_count_every_row_and_close_each_day(spark, inbox):
    root, src, drop = inbox
    key = ["day", "TRX_TYPE"]
    store = KeyedTable(spark, f"{root}/flows", act.DAILY_FLOWS, key)
    closed = KeyedTable(spark, f"{root}/closed", act.DAILY_FLOWS, key)

    def run():
        stream = act.read_stream(spark, src, "transfers", files_per_trigger=1)
        act.run_daily_flows(stream, store, closed, f"{root}/checkpoint")
        return [{str(r.day): (r.n, r.n_amount, r.amt_sum) for r in t.read().collect()} for t in (store, closed)]

    # Made-up rows: one dated years ahead closes all earlier days, yet later rows of those days count.
    row = lambda day, amount: ("W1", "W2", f"{day} 10:00:00", "P2P", amount)
    drop(0, [row("2024-03-01", 1.0), row("2024-03-02", 2.0)], TRANSFERS_RAW)
    totals, done = run()
    assert totals == {"2024-03-01": (1, 1, 1.0), "2024-03-02": (1, 1, 2.0)} and done == {}
    drop(1, [row("2030-01-01", 5.0)], TRANSFERS_RAW)
    drop(2, [row("2024-03-02", float("nan")), row("2024-03-05", 3.0)], TRANSFERS_RAW)
    totals, done = run()
    assert totals == {"2024-03-01": (1, 1, 1.0), "2024-03-02": (2, 1, 2.0), "2024-03-05": (1, 1, 3.0), "2030-01-01": (1, 1, 5.0)}
    assert done == {day: row for day, row in totals.items() if day < "2030"}


def test_latest_balances_survive_a_restart(spark, inbox):
    root, src, drop = inbox
    store = KeyedTable(spark, f"{root}/latest", act.LATEST_BALANCE, ["ACCOUNT_ID"])
    for i, rows in enumerate([[("W1", dt.date(2024, 3, 1), 5.0), ("W2", dt.date(2024, 3, 3), 1.0)], [("W1", dt.date(2024, 3, 2), 7.0), ("W2", dt.date(2024, 3, 2), 9.0)]]):
        drop(i, rows, BALANCES)
        act.run_latest_balances(act.read_stream(spark, src, "dayend_balance"), store, f"{root}/checkpoint")
    assert {tuple(r) for r in act.latest_balance_view(store).collect()} == {("W1", dt.date(2024, 3, 2), 7.0), ("W2", dt.date(2024, 3, 3), 1.0)}


def test_merge_rewrites_only_touched_buckets_and_drops_old_folders(spark, tmp_path):
    schema = spark.createDataFrame([], "k string, v long").schema
    store = KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], buckets=8)
    rule = replace_by_key(["k"])
    assert store.merge(spark.createDataFrame([(f"k{i}", i) for i in range(50)], schema), "first", rule)
    before = store._head()[1]
    for turn in range(3):
        assert store.merge(spark.createDataFrame([("k7", 100 + turn)], schema), f"turn {turn}", rule)
    after = store._head()[1]
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r.k: r.v for r in store.read().collect()} == {f"k{i}": 102 if i == 7 else i for i in range(50)}
    # The current folder of the bucket and the one before it are left.
    changed = next(b for b in before if before[b] != after[b])
    assert len(list((tmp_path / "t").glob(f"v*/_bucket={changed}"))) == 2
    assert store.merge(spark.createDataFrame([], schema), "empty", rule) and not store.merge(spark.createDataFrame([], schema), "empty", rule)


def test_latest_balances_sum_up_only_the_latest_day(spark):
    """Days are told apart before anything is summed up, so no task holds all days of its accounts."""
    day = lambda n: dt.date(2024, 3, n)
    rows = [("A", day(1), 5.0, 1), ("A", day(2), 1.0, 1), ("A", day(2), 2.0, 1), ("B", day(1), 4.0, 1), ("C", None, 3.0, 1), (None, day(1), 8.0, 1), (None, day(3), 9.0, 2)]
    found = act._latest_of(spark.createDataFrame(rows, act.LATEST_BALANCE))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert [line for line in plan.splitlines() if "Aggregate" in line or "Join" in line][1].lstrip(" +-:").startswith("Join LeftSemi")
    assert set(map(tuple, found.collect())) == {("A", day(2), 3.0, 2), ("B", day(1), 4.0, 1), ("C", None, 3.0, 1), (None, day(3), 9.0, 2)}
