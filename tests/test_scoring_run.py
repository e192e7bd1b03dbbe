"""Scoring runs that stop and go on, and the score file to hand in. Rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT
from lapsewatch.plans import scoring
from lapsewatch.sources import stores
from lapsewatch.sources.tables import Tables

from frames import assert_same
CFG = DEFAULT.with_(risk_candidates=10, prob_candidates=6)


IDS = ["plain", "a,b", 'say "x"', "back\\slash", "two\nlines", "cr\rlf\r\n", "  outer ", "é", "", '"', "\\", "#x"]


def test_one_file_holds_every_score_under_one_header(spark, tmp_path):
    schema = "ACCOUNT_ID string, RISK_SCORE double, SURV_PROB_30D double, SURV_PROB_60D double, SURV_PROB_90D double"
    rows = [(a, (i + 1) / 7, 1 / 3, 1e-9, 5e-324) for i, a in enumerate(IDS)]
    path = str(tmp_path / "out" / "scores.csv")
    for part in (rows, rows[::-1][:-1]):
        stores.write_score_file(spark.createDataFrame(part, schema).repartition(5), path)
        back = stores.read_score_file(spark, path)
        assert back.columns == stores.SCORE_COLUMNS and sorted(map(tuple, back.collect())) == sorted(part)
        assert os.listdir(tmp_path / "out") == ["scores.csv"]
    with open(path, encoding="utf-8", newline="") as f:
        assert f.read().count("RISK_SCORE") == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_file_equals_the_final_scores(spark, data_root, tmp_path, folder):
    found = scoring.submission_file(spark, f"{data_root}/{folder}", path=str(tmp_path / "scores.csv"))
    assert_same(found.toPandas(), scoring.final_scores(spark, f"{data_root}/{folder}").toPandas())
