"""Column expressions that run once or more per row of the largest tables."""

import datetime as dt

from pyspark.sql import functions as F

from lapsewatch.functions.columns import finite_or_zero, parse_event_time


def test_times_parse_without_rewriting_their_text(spark):
    texts = ["2024-02-29 23:59:59", "2024-02-29T23:59:59.25", "2024-02-30 10:00:00", "2024-02-29T25:00:00", "2024-02-29", "2024-02-29 10:00:00Z", " 2024-02-29 10:00:00", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_event_time(F.col("t")).alias("time"))
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()
    known = [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 2, 29, 23, 59, 59, 250_000)]
    assert [r.time for r in found.orderBy("i").collect()] == known + [None] * 6


def test_a_value_is_looked_at_twice_at_most(spark):
    """Features are nested ratios, so every further mention of a value multiplies the code."""
    rows = spark.createDataFrame([(v,) for v in (1.5, -2.0, float("nan"), float("inf"), float("-inf"), None)], "x double").coalesce(1)
    found = rows.select(finite_or_zero(F.col("x")).alias("finite"))
    assert [r.finite for r in found.collect()] == [1.5, -2.0, 0.0, 0.0, 0.0, 0.0]
    assert found._jdf.queryExecution().analyzed().toString().splitlines()[0].count("x#") == 2
