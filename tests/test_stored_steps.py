"""What jobs store beside their results, and results that must not depend on the machine. Rows are made up."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT
from lapsewatch.plans import features, scoring
from lapsewatch.sources import stores
from lapsewatch.sources.tables import BALANCES, KYC, LABELS, SCORING, TRANSFERS_RAW
from lapsewatch.study import Study

from frames import assert_same


def made_tables(spark, folder, transfers, kyc=(), labels=(("A", 40.0, 1),)):
    balances = [("A", dt.date(2024, 3, 31), 5.0)]
    tables = {"transfers": (transfers, TRANSFERS_RAW), "dayend_balance": (balances, BALANCES), "kyc": (kyc, KYC), "train_labels": (labels, LABELS), "scoring_accounts": ([("B",)], SCORING)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def move(kind, amount=1.0, at="2024-03-01 10:00:00"):
    return ("A", "X", at, kind, amount)


@pytest.fixture
def machine_zone():
    """Sets the machine's time zone, and puts the old one back."""
    before = os.environ.get("TZ")

    def use(zone):
        os.environ["TZ"] = zone
        time.tzset()

    yield use
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


@pytest.mark.parametrize("job", ["transaction_sides", "txn_windows", "txn_recency"])
def test_results_do_not_depend_on_the_machines_time_zone(spark, data_root, machine_zone, job):
    found = []
    for zone in ("UTC", "Asia/Dhaka"):
        machine_zone(zone)
        rows = getattr(features, job)(spark, f"{data_root}/sf0.001")
        found.append(sorted(rows.select(*[F.col(c).cast("string") for c in rows.columns]).collect(), key=str))
    assert found[0] == found[1]


def test_every_top_type_has_its_own_columns(spark, tmp_path):
    rows = [move("P2P", 1.0)] * 3 + [move("p2p", 2.0)] * 2 + [move("p2p 2", 4.0)]
    folder = made_tables(spark, tmp_path, rows)
    types = features.top_txn_types(spark, folder, out_dir=f"{folder}/vocabulary")
    assert [(r.TRX_TYPE, r.slug) for r in types.where("side = 'out'").orderBy("rank").collect()] == [("P2P", "p2p"), ("p2p", "p2p_2"), ("p2p 2", "p2p_2_2")]
    table = features.feature_table(spark, folder).where("ACCOUNT_ID = 'A'").first()
    assert [table[f"out_{s}_sum"] for s in ("p2p", "p2p_2", "p2p_2_2")] == [3.0, 4.0, 4.0]


def test_scoring_keeps_the_columns_of_a_stored_vocabulary(spark, tmp_path):
    profile = lambda region: [("A", "basic", dt.date(2020, 1, 1), "F", region)]
    first = Study(spark, made_tables(spark, tmp_path / "first", [move("P2P"), move("Bill")], profile("North")))
    first.store_vocabulary(str(tmp_path / "vocabulary"))
    later = Study(spark, made_tables(spark, tmp_path / "later", [move("New kind"), move("Bill", 7.0)], profile("South")), vocabulary=str(tmp_path / "vocabulary"))
    table = later.feature_table()
    assert table.columns == first.feature_table().columns
    row = table.where("ACCOUNT_ID = 'A'").first()
    values = {r.number: r.value for r in later.profile_values.collect()}
    assert (row.out_bill_sum, row.out_p2p_sum) == (7.0, 0.0)
    assert sorted(values[n] for n in row.profile) == ["F", "basic"]  # the new region has no number


def test_readers_store_what_they_set_aside(spark, tmp_path):
    transfers = [move("P2P"), move("P2P", at="2024-03-01 10:00:00\n"), move("P2P", at=None)]
    kyc = [("A\t", "basic", None, "F", "N"), (" A", "basic", None, "F", "N"), ("B", "x", None, None, None), ("B ", "y", None, None, None)]
    folder = made_tables(spark, tmp_path, transfers, kyc, [("A", 3.0, 1), ("C", -1.0, 0)])
    read = lambda name: (spark.read.parquet(f"{folder}/{name}/quarantine").collect(), spark.read.json(f"{folder}/{name}/counts").first().asDict())

    assert features.scan_transactions(spark, folder, out_dir=f"{folder}/a").count() == 1
    rows, counts = read("a")
    assert {r.TRX_DATETIME for r in rows} == {"2024-03-01 10:00:00\n", None} and counts == {"read": 3, "kept": 1, "quarantined": 2}
    assert [r.ACCOUNT_ID for r in features.scan_kyc(spark, folder, out_dir=f"{folder}/b").collect()] == ["A"]
    rows, counts = read("b")
    assert [r.ACCOUNT_ID for r in rows] == ["B", "B"] and counts == {"conflicting_ids": 1}
    assert [r.ACCOUNT_ID for r in features.scan_labels(spark, folder, out_dir=f"{folder}/c").collect()] == ["A"]
    rows, counts = read("c")
    assert [r.ACCOUNT_ID for r in rows] == ["C"] and counts == {"invalid_rows": 1}


def test_final_scores_write_the_file_and_the_run_record(spark, data_root, tmp_path):
    scores = scoring.final_scores(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path))
    back = stores.read_scores_csv(spark, f"{tmp_path}/scores_csv")
    assert back.columns == stores.SCORE_COLUMNS
    assert_same(back.toPandas(), scores.toPandas())
    record = json.loads(spark.read.text(f"{tmp_path}/run_record").first().value)
    assert record["risk_weights"] == list(DEFAULT.report_risk_weights) and 0 < record["oof_c_index"] < 1


FEATURE_JOBS = ["txn_totals", "txn_recency", "txn_windows", "activity_interactions", "flow_interactions", "any_recency", "activity_decline", "balance_totals", "balance_at_cutoff", "balance_windows", "zero_balance", "balance_momentum", "tenure_days"]


def test_search_picks_the_pair_that_a_nested_search_finds(spark, data_root):
    cfg = DEFAULT.with_(risk_candidates=12, prob_candidates=8, ibs_cap=0.5)
    found = scoring.weight_search(spark, f"{data_root}/sf0.01", cfg).collect()
    risk = sorted((r for r in found if r.kind == "risk"), key=lambda r: r.candidate)
    prob = sorted((r for r in found if r.kind == "prob"), key=lambda r: r.candidate)
    score = lambda r, p: 40 * max(0, (r.c_index - 0.5) / 0.5) + 30 * max(0, (cfg.ibs_cap - p.ibs) / cfg.ibs_cap)
    best = max(score(r, p) for r in risk for p in prob)
    winner = next((r, p) for r in risk for p in prob if score(r, p) >= best - 1e-9)
    assert winner == tuple(next(x for x in part if x.chosen) for part in (risk, prob))
    assert [x.pair_score for x in winner] == pytest.approx([best, best])
