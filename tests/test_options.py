"""Named options that correct behaviours of the original study, each against a direct restatement."""

from lapsewatch.config import DEFAULT
from lapsewatch.plans import features as fp
from lapsewatch.plans import scoring as sp
from lapsewatch.plans.reference_sql import reference_sql

from frames import assert_same, duck


def test_never_active_days(spark, data_root, tmp_path):
    import os

    base_dir = os.path.join(data_root, "sf0.001")
    for name in ("transfers", "dayend_balance", "kyc", "train_labels"):
        os.symlink(os.path.join(base_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    scoring = spark.read.parquet(os.path.join(base_dir, "scoring_accounts.parquet"))
    # A made-up account to score that never transferred anything.
    idle_id = spark.createDataFrame([("W-IDLE-0001",)], "ACCOUNT_ID string")
    scoring.unionByName(idle_id).write.parquet(str(tmp_path / "scoring_accounts.parquet"))
    folder = str(tmp_path)
    got = fp.txn_recency(spark, folder, DEFAULT.with_(never_active_days=999)).toPandas().set_index("ACCOUNT_ID")
    base = fp.txn_recency(spark, folder).toPandas().set_index("ACCOUNT_ID")
    totals = fp.txn_totals(spark, folder).toPandas().set_index("ACCOUNT_ID")
    for p in ("out", "in"):
        idle = totals[f"{p}_active_days_total"] == 0
        assert idle["W-IDLE-0001"]
        assert (got.loc[idle, f"{p}_days_since_last_txn"] == 999).all()
        assert (base.loc[idle, f"{p}_days_since_last_txn"] == 0).all()
        assert (got.loc[~idle, f"{p}_days_since_last_txn"] == base.loc[~idle, f"{p}_days_since_last_txn"]).all()


def test_carry_forward_balance(spark, sf01):
    cfg = DEFAULT.with_(carry_forward_balance=True)
    got = fp.balance_at_cutoff(spark, sf01, cfg).toPandas()
    expected = duck(sf01).sql(
        reference_sql("base_population").split("SELECT * FROM (")[0]
        + """SELECT p.ACCOUNT_ID, coalesce(l.b, 0) AS bal_last FROM pop p LEFT JOIN (
               SELECT ACCOUNT_ID, arg_max(b, struct_pack(d := d, b := b)) AS b FROM bal WHERE b IS NOT NULL GROUP BY ACCOUNT_ID
             ) l USING (ACCOUNT_ID)"""
    ).df()
    assert_same(got, expected)


def test_fixed_hazard_cap(spark, sf01):
    got = sp.clip_hazard(spark, sf01, DEFAULT.with_(fixed_hazard_cap=1.5)).toPandas()
    preds = duck(sf01).sql("SELECT ACCOUNT_ID, split, fold, model, risk FROM model_predictions WHERE model IN ('cox', 'rf')").df()
    merged = got.merge(preds, on=["ACCOUNT_ID", "split", "fold", "model"])
    assert len(merged) == len(preds) and (got.cap == 1.5).all()
    assert ((merged.clipped_risk - merged.risk.clip(lower=1e-8, upper=1.5)).abs() < 1e-12).all()


def test_censored_before_horizon_dropped(spark, sf01):
    from lapsewatch.plans import labels as lp

    cfg = DEFAULT.with_(censored_before_horizon="drop")
    got = lp.horizon_labels(spark, sf01, cfg).toPandas().set_index("ACCOUNT_ID")
    labels = lp._labels(spark, sf01).toPandas().set_index("ACCOUNT_ID")
    for h in DEFAULT.horizons:
        dropped = (labels.EVENT_FLAG == 0) & (labels.DURATION_DAYS <= h)
        assert got.loc[dropped[dropped].index, f"y_{h}"].isna().all()
        kept = labels[~dropped]
        assert (got.loc[kept.index, f"y_{h}"] == (kept.DURATION_DAYS > h).astype(int)).all()
    brier = sp.brier_score(spark, sf01, cfg).toPandas()
    expected = duck(sf01).sql(
        reference_sql("base_population").split("SELECT * FROM (")[0]
        + """SELECT p.model, h AS horizon, count(*) AS n,
                    avg(power(CAST(l.DURATION_DAYS > h AS DOUBLE) - CASE h WHEN 30 THEN surv_30 WHEN 60 THEN surv_60 ELSE surv_90 END, 2)) AS brier
             FROM model_predictions p JOIN labels l USING (ACCOUNT_ID) CROSS JOIN (VALUES (30), (60), (90)) AS hs(h)
             WHERE p.split = 'oof' AND NOT (l.EVENT_FLAG = 0 AND l.DURATION_DAYS <= h)
               AND (CASE h WHEN 30 THEN surv_30 WHEN 60 THEN surv_60 ELSE surv_90 END) IS NOT NULL
             GROUP BY p.model, h"""
    ).df()
    assert_same(brier[["model", "horizon", "n", "brier"]], expected)
