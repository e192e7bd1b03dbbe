"""Monitoring jobs against reference SQL or a plain loop, and refreshes from stored models."""

import datetime as dt
import random

import numpy as np
import pytest
from lapsewatch.operators import monitoring
from lapsewatch.plans import features
from lapsewatch.plans import monitoring as jobs
from lapsewatch.plans.reference_sql import reference_sql
from lapsewatch.plans.scoring import final_scores
from lapsewatch.sources.tables import Tables, labels
from lapsewatch.study import Study

from frames import assert_same, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job", ["survival_curves", "activity_backtest"])
def test_matches_reference_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    actual = getattr(jobs, job)(spark, data_dir).toPandas()
    assert_same(actual, duck(data_dir).sql(reference_sql(job)).df())


def test_calibration_equals_a_plain_loop(spark):
    rng = np.random.default_rng(1)
    rows = [(f"A{i}", "m", 30, float(np.round(rng.random(), 1)), float(rng.integers(0, 60)), int(rng.random() < 0.5)) for i in range(95)]
    preds = spark.createDataFrame([r[:4] for r in rows], "ACCOUNT_ID string, model string, horizon int, predicted double")
    known = spark.createDataFrame([(r[0], *r[4:]) for r in rows], "ACCOUNT_ID string, DURATION_DAYS double, EVENT_FLAG int")
    got = {r.bin: (r.accounts, r.predicted, r.observed) for r in monitoring.calibration(preds, known).collect()}
    p = np.array([r[3] for r in rows])
    rank = np.array([(p < x).sum() + ((p == x).sum() + 1) / 2 for x in p])
    bins = np.ceil(np.round(10 * rank / len(p), 9)).astype(int)
    assert set(got) == set(bins.tolist())
    for b, (n, predicted, observed) in got.items():
        d, e = (np.array([r[k] for r, x in zip(rows, bins) if x == b]) for k in (4, 5))
        survival = np.prod([1 - ((d == u) & (e == 1)).sum() / (d >= u).sum() for u in np.unique(d[(e == 1) & (d <= 30)])])
        assert (n, predicted, observed) == (len(d), pytest.approx(p[bins == b].mean()), pytest.approx(survival))


def test_calibration_covers_every_model_and_horizon(spark, sf01):
    out = jobs.calibration_report(spark, sf01)
    assert {(r.model, r.horizon) for r in out.select("model", "horizon").distinct().collect()} >= {("blend", 30), ("cox", 90), ("h60", 60)}
    assert out.where("observed NOT BETWEEN 0 AND 1 OR abs(gap - (predicted - observed)) > 1e-12").isEmpty()


def test_drift_and_signal_equal_plain_loops(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = features.feature_table(spark, folder).toPandas().set_index("ACCOUNT_ID")
    t = Tables(spark, folder)
    train, scoring = (table.index.isin([r[0] for r in rows.select("ACCOUNT_ID").collect()]) for rows in (t.train_labels, t.scoring_accounts))
    drift = {r.feature: r for r in jobs.feature_drift(spark, folder).collect()}
    signal = {r.feature: r for r in jobs.feature_signal(spark, folder).collect()}
    values = {f"{r.attribute}_{r.value}": r.number for r in Study(spark, folder).profile_values.collect()}
    for name, number in values.items():
        table[name] = [float(number in held) for held in table["profile"]]
    table = table.drop(columns="profile")
    assert drift.keys() == signal.keys() == set(table.columns)
    known = [(r[0], r[1], r[2]) for r in labels(t.train_labels).collect()]
    for name in ("out_txn_count_total", "bal_mean_30d", "tenure_days", "days_since_last_any_txn", *values):
        x = table[name].astype(float).round(6)
        ks = max(abs((x[train] <= v).mean() - (x[scoring] <= v).mean()) for v in x)
        row = drift[name]
        assert (row.mean_train, row.mean_scoring, row.ks) == pytest.approx((table[name][train].mean(), table[name][scoring].mean(), ks))
        pairs = [(x[i], x[j]) for i, d, e in known if e for j, u, f in known if d < u or (d == u and not f)]
        c = np.mean([1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs])
        assert (signal[name].c_index, signal[name].strength) == pytest.approx((c, abs(c - 0.5)))


def test_segment_changes_mirror_when_swapped(spark, data_root):
    old = spark.createDataFrame([("a", "low"), ("b", "urgent"), ("c", "medium"), ("d", "low")], "ACCOUNT_ID string, segment string")
    new = spark.createDataFrame([("a", "medium"), ("b", "medium"), ("c", "medium"), ("e", "urgent")], "ACCOUNT_ID string, segment string")
    read = lambda x, y: {r.ACCOUNT_ID: r.change for r in monitoring.segment_changes(x, y).collect()}
    assert read(old, new) == {"a": "worse", "b": "better", "c": "same", "d": "lost", "e": "new"}
    assert read(new, old) == {"a": "better", "b": "worse", "c": "same", "d": "new", "e": "lost"}
    found = jobs.segment_changes(spark, f"{data_root}/sf0.001")
    assert found.where("new_segment IS NOT NULL").count() == final_scores(spark, f"{data_root}/sf0.001").count()


def test_signal_counts_pairs_of_all_blocks_without_repeating_rows(spark):
    """Made-up accounts with many equal values, cut into small blocks."""
    rng = random.Random(8)
    rows = [(str(i), rng.choice([0.0, 0.0, rng.random()]), float(rng.randint(0, 3)), float(rng.randint(0, 9)), rng.randint(0, 1)) for i in range(300)]
    table = spark.createDataFrame([r[:3] for r in rows], "ACCOUNT_ID string, a double, b double")
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows], "ACCOUNT_ID string, DURATION_DAYS double, EVENT_FLAG int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = {r.feature: r.c_index for r in monitoring.signal(table, ["a", "b"], labels, block=20).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for name, at in (("a", 1), ("b", 2)):
        pairs = [(x[at], y[at]) for x in rows if x[4] for y in rows if x[3] < y[3] or (x[3] == y[3] and not y[4])]
        assert found[name] == pytest.approx(sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in pairs) / len(pairs))
