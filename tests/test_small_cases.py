"""Hand-computed cases for the survival operators, on rows the tests build themselves."""

import math

import pytest
from pyspark.sql import functions as F

from lapsewatch.config import DEFAULT
from lapsewatch.functions.columns import normal_cdf
from lapsewatch.operators import curves, targets
from lapsewatch.operators.ranking import average_rank, exact_quantile

# Six made-up labelled accounts: (id, duration, event, risk), with tied durations and censoring.
SIX = [("a", 10.0, 1, 4.0), ("b", 20.0, 1, 2.0), ("c", 20.0, 1, 1.0), ("d", 20.0, 0, 2.0), ("e", 60.0, 1, 0.5), ("f", 91.0, 0, 0.5)]
SCHEMA = "ACCOUNT_ID string, DURATION_DAYS double, EVENT_FLAG int, risk double"


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, SCHEMA)


def test_breslow_and_survival(six):
    curve = curves.breslow_from(six.withColumn("g", F.lit(0)), ["g"]).orderBy("event_time").collect()
    cum = {r.event_time: r.cum_hazard for r in curve}
    assert cum[10.0] == pytest.approx(0.1)
    assert cum[20.0] == pytest.approx(0.433333, abs=1e-6)
    assert cum[60.0] == pytest.approx(1.433333, abs=1e-6)
    h = curves.hazard_at(
        curves.breslow_from(six.withColumn("model", F.lit("cox")).withColumn("fold", F.lit(0)), ["model", "fold"]), DEFAULT
    ).collect()
    at = {r.horizon: r.H0 for r in h}
    assert math.exp(-at[30]) == pytest.approx(0.648344, abs=1e-6)
    assert math.exp(-at[60]) == pytest.approx(0.238513, abs=1e-6)
    assert math.exp(-at[90]) == pytest.approx(0.238513, abs=1e-6)


def test_labels(six):
    y = {r.ACCOUNT_ID: r for r in targets.horizon_labels(six, DEFAULT).collect()}
    assert (y["d"].y_30, y["e"].y_30, y["e"].y_60) == (0, 1, 0)
    zero = six.sparkSession.createDataFrame([("z", 0.0, 0, 1.0)], SCHEMA)
    b = targets.aft_bounds(zero, DEFAULT).first()
    assert (b.y_lower, b.y_upper) == (1e-5, float("inf"))
    assert targets.cox_labels(zero, DEFAULT).first().cox_label == -1e-5


def test_cap_is_interpolated_quantile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "risk double")
    assert exact_quantile(df, "risk", [], 0.999, out="cap").first().cap == pytest.approx(9.984)


def test_normal_survival_at_horizons(spark):
    mu = math.log(60)
    row = spark.range(1).select(*[normal_cdf(F.lit((mu - math.log(h)) / 1.2)).alias(f"s{h}") for h in (30, 60, 90)]).first()
    assert (row.s30, row.s60, row.s90) == pytest.approx((0.718241, 0.5, 0.367724), abs=1e-6)


def test_monotone_survival(spark):
    df = spark.createDataFrame([(1.2, 0.7, 0.8), (0.4, 0.6, -0.1)], "a double, b double, c double")
    out = df.select(*curves.monotone([F.col("a"), F.col("b"), F.col("c")], ["p30", "p60", "p90"])).collect()
    assert [tuple(r) for r in out] == [(1.0, 0.7, 0.7), (0.4, 0.4, 0.0)]


def test_average_rank(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,)], "v double")
    got = sorted(r.r for r in average_rank(df, "v", [], "r").collect())
    assert got == [0.25, 0.625, 0.625, 1.0]


@pytest.mark.parametrize("split_rows", [0, 10_000])
def test_positions_with_and_without_ranges(spark, split_rows):
    from lapsewatch.operators.ranking import positions

    # Made-up rows: two groups, many ties, uneven weights.
    rows = [(g, float((i * 7) % 13), i % 4 + 1, i) for g in ("x", "y") for i in range(200 if g == "x" else 30)]
    df = spark.createDataFrame(rows, "g string, v double, w int, i int")
    got = positions(df, ["g"], F.col("v"), [F.col("v"), F.col("i")], out="p", weight=F.col("w"), n_ranges=4, split_rows=split_rows)
    got = {(r.g, r.i): r.p for r in got.collect()}
    for g in ("x", "y"):
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[3]))
        acc = 0
        for r in mine:
            assert got[(g, r[3])] == acc
            acc += r[2]


def test_folds_and_sample_do_not_depend_on_partitioning(spark, sf01):
    from lapsewatch.plans import labels as lp

    def run(n):
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            folds = sorted(tuple(r) for r in lp.stratified_folds(spark, sf01).collect())
            sample = sorted(tuple(r) for r in lp.search_sample(spark, sf01).collect())
            ranks = sorted(tuple(r) for r in average_rank(lp._labels(spark, sf01), "DURATION_DAYS", [], "r", n_ranges=n).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
        return folds, sample, ranks

    assert run(3) == run(17)


def test_fold_sizes_within_a_stratum_differ_by_at_most_one(spark, sf01):
    from lapsewatch.plans import labels as lp

    sizes = lp.stratified_folds(spark, sf01).groupBy("EVENT_FLAG", "fold").count().collect()
    for flag in (0, 1):
        counts = [r["count"] for r in sizes if r.EVENT_FLAG == flag]
        assert len(counts) == DEFAULT.folds and max(counts) - min(counts) <= 1
