"""Check, report and merge jobs against their DuckDB restatements, plus bounds for approximate jobs."""

import math

import pytest
from lapsewatch.plans import scoring as sp

from frames import duck


def _ranks_ok(values, picked, q, slack):
    """``picked`` is one of ``values`` whose 1-based rank can lie within ``slack`` of ``q * n``."""
    vs = sorted(values)
    n = len(vs)
    lo = sum(1 for v in vs if v < picked) + 1
    hi = sum(1 for v in vs if v <= picked)
    return picked in vs and lo - slack <= q * n <= hi + slack


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_clip_hazard_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    out = sp.approx_clip_hazard(spark, data_dir).toPandas()
    preds = con.sql("SELECT ACCOUNT_ID, split, fold, model, risk FROM model_predictions WHERE model IN ('cox', 'rf')").df()
    assert len(out) == len(preds)
    for (model, split, fold), batch in preds.groupby(["model", "split", "fold"]):
        got = out[(out.model == model) & (out.split == split) & (out.fold == fold)]
        caps = got.cap.unique()
        assert len(caps) == 1
        n = len(batch)
        assert _ranks_ok(list(batch.risk), caps[0], 0.999, 0.001 * n + 1)
        merged = got.merge(batch, on=["ACCOUNT_ID", "split", "fold", "model"])
        expect = merged.risk.clip(lower=1e-8).clip(upper=caps[0])
        assert (abs(merged.clipped_risk - expect) <= 1e-12).all()
