"""Plan shape of the main jobs, and the text-file stores."""

import os
import tempfile

import pytest

from lapsewatch.plans import features as fp
from lapsewatch.plans import scoring as sp
from lapsewatch.sources import stores
from lapsewatch.sources import tables as src


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fp.feature_table, fp.quiet_accounts, sp.final_scores, sp.concordance_index])
def test_plan_has_no_python_evaluation(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_transfer_filters_reach_the_scan(spark, sf01):
    plan = _plan(fp.txn_windows(spark, sf01))
    assert "PushedFilters: [IsNotNull(TRX_DATETIME), GreaterThanOrEqual(TRX_DATETIME,2024-01-01)" in plan
    assert "TRX_TYPE" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_labels_read_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="labels-csv-")
    path = os.path.join(folder, "train_labels.csv")
    # Made-up labels with a repeated row and an invalid flag.
    with open(path, "w") as fh:
        fh.write("ACCOUNT_ID,DURATION_DAYS,EVENT_FLAG\nW1,10,1\nW1,10,1\nW2,91,0\nW3,5,7\n")
    raw = src.read_table(spark, path, "train_labels", fmt="csv")
    got = sorted(tuple(r) for r in src.labels(raw).collect())
    assert got == [("W1", 10.0, 1), ("W2", 91.0, 0)]


def test_score_file_round_trip(spark):
    rows = [("A1", 0.25, 0.99, 0.95, 0.9), ("A2", 0.75, 0.9, 0.8, 0.7)]
    scores = spark.createDataFrame(rows, src.SCORES)
    path = os.path.join(tempfile.mkdtemp(prefix="scores-"), "scores_csv")
    stores.write_scores_csv(scores, path, single_file=True)
    back = stores.read_scores_csv(spark, path)
    assert back.columns == stores.SCORE_COLUMNS
    assert sorted(tuple(r) for r in back.collect()) == rows
