"""Exact global ranks and positions without gathering a group into one task.

A window with no partition (or partitioned only by a model name or a flag) sorts
the whole group in a single task. Instead, rows are cut into value ranges at
approximate quantiles (equal values always share a range), each range is ordered
by its own window task, and the small table of range totals gives every range
its starting offset. Results are exact; only the balance of the work depends on
the approximate cut points, which are collected once so that every step sees the
same ranges. Only groups larger than ``split_rows`` are cut; smaller groups are
ordered whole by one task each. So the collected cut points number at most
``(rows / split_rows) * ranges``, however many groups there are. The number of
ranges follows ``spark.sql.shuffle.partitions``, so it grows with the cluster's
configuration.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapsewatch.session import checkpointed


# Groups up to this many rows are ordered whole by a single task.
SPLIT_ROWS = 200_000


def _n_ranges(df: DataFrame, n_ranges: int | None) -> int:
    if n_ranges:
        return max(1, n_ranges)
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def positions(
    df: DataFrame,
    groups: Sequence[str],
    range_key: Column,
    order: Sequence[Column],
    out: str = "_pos",
    weight: Column | None = None,
    n_ranges: int | None = None,
    materialize: bool = True,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Add ``out``: the total ``weight`` (default 1 per row) of rows before this one in ``order``.

    ``range_key`` must be numeric and non-decreasing along ``order`` (for example the
    value itself, or a numeric prefix of a text key). With unit weights and a unique
    order this is the 0-based row position within the group.

    With ``materialize`` the input is checkpointed once, so the cut-point job and
    the final job read it instead of both recomputing an expensive upstream plan;
    pass False when the input is a cheap scan.
    """
    if not groups:
        out_df = positions(df.withColumn("_g", F.lit(0)), ["_g"], range_key, order, out, weight, n_ranges, materialize, split_rows)
        return out_df.drop("_g")
    b = _n_ranges(df, n_ranges)
    qs = [i / b for i in range(1, b)]
    w = weight if weight is not None else F.lit(1).cast("bigint")
    keyed = df.withColumn("_rk", range_key.cast("double")).withColumn("_w", w)
    if qs and materialize:
        keyed = checkpointed(keyed)
    rows = []
    if qs:
        # Sizes first: at most rows / split_rows groups are large enough to cut, and
        # only they get a quantile sketch.
        large = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > split_rows).select(*groups).collect()
        if large:
            names = df.sparkSession.createDataFrame([tuple(r) for r in large], keyed.select(*groups).schema)
            sketch = keyed.join(F.broadcast(names), list(groups), "left_semi").groupBy(*groups)
            rows = sketch.agg(F.percentile_approx("_rk", qs, 10000).alias("_cuts")).select(*groups, "_cuts").collect()
    if rows:
        # At most b - 1 cut points per large group, sent back as a local table.
        schema = keyed.select(*groups).schema.add("_cuts", T.ArrayType(T.DoubleType()))
        cuts = df.sparkSession.createDataFrame([tuple(r) for r in rows], schema)
        keyed = keyed.join(F.broadcast(cuts), list(groups), "left")
        keyed = keyed.withColumn("_range", F.coalesce(F.size(F.filter(F.col("_cuts"), lambda x: x < F.col("_rk"))), F.lit(0))).drop("_cuts")
    else:
        keyed = keyed.withColumn("_range", F.lit(0))
    totals = keyed.groupBy(*groups, "_range").agg(F.sum("_w").alias("_tot"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    # One row per group and range; adaptive execution broadcasts it when it is small.
    keyed = keyed.join(offsets, [*groups, "_range"], "left")
    running = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keyed.withColumn(out, F.col("_off") + F.sum("_w").over(running) - F.col("_w")).drop("_rk", "_w", "_range", "_off")


def average_rank(df: DataFrame, value: str, groups: Sequence[str], out: str, n_ranges: int | None = None) -> DataFrame:
    """Add ``out``: average 1-based rank of ``value`` within its group divided by the group size.

    Ties share the mean of their positions, so 10, 20, 20, 30 give 0.25, 0.625,
    0.625, 1. Rows with a NULL value get a NULL rank and do not count in ``n``.
    Equal values are first counted together, so a value repeated many times is
    one row in the ordering step.
    """
    if not groups:
        return average_rank(df.withColumn("_g", F.lit(0)), value, ["_g"], out, n_ranges).drop("_g")
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    placed = positions(counts, groups, v, [v], out="_below", weight=F.col("_c"), n_ranges=n_ranges)
    placed = placed.join(F.broadcast(sizes), list(groups), "left")
    ranks = placed.select(*groups, value, ((F.col("_below") + (F.col("_c") + 1) / 2) / F.col("_n")).alias(out))
    return df.join(ranks, [*groups, value], "left")


def exact_quantile(df: DataFrame, value: str, groups: Sequence[str], q: float, out: str = "quantile") -> DataFrame:
    """Per group, the ``q`` quantile of ``value`` with linear interpolation (see ``exact_quantiles``)."""
    return exact_quantiles(df, value, groups, {out: q})


def exact_quantiles(df: DataFrame, value: str, groups: Sequence[str], qs: dict[str, float]) -> DataFrame:
    """Per group, one column per entry of ``qs``: that quantile of ``value``, linearly interpolated.

    Position ``q * (n - 1)`` (from 0) of the sorted non-null values, interpolated
    between its two neighbours, as NumPy's default. Distinct values are counted
    first and placed by ``positions``, so no task sorts a whole group, and all
    quantiles come out of the same placement.
    """
    if not groups:
        return exact_quantiles(df.withColumn("_g", F.lit(0)), value, ["_g"], qs).drop("_g")
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    placed = positions(counts, groups, v, [v], out="_below", weight=F.col("_c"))
    placed = placed.join(F.broadcast(sizes), list(groups), "left")

    def holds(i):
        return (F.col("_below") <= i) & (i < F.col("_below") + F.col("_c"))

    aggs, outs = [], []
    for j, (name, q) in enumerate(qs.items()):
        pos = F.lit(q) * (F.col("_n") - 1)
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("_n") - 1)
        aggs += [F.max(F.when(holds(k), v)).alias(f"_lo{j}"), F.max(F.when(holds(k1), v)).alias(f"_hi{j}"), F.first(pos - k).alias(f"_f{j}")]
        outs.append((F.col(f"_lo{j}") + F.col(f"_f{j}") * (F.col(f"_hi{j}") - F.col(f"_lo{j}"))).alias(name))
    return placed.groupBy(*groups).agg(*aggs).select(*groups, *outs)
