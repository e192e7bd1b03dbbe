"""Checks on how models and activity signals hold up: survival curves, calibration, drift and signal."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.columns import named
from lapsewatch.operators.metrics import concordance
from lapsewatch.operators.population import KEY, Population
from lapsewatch.operators.ranking import average_rank, positions
from lapsewatch.session import checkpointed

D, E = "DURATION_DAYS", "EVENT_FLAG"


def kaplan_meier(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and distinct duration: accounts at risk, events, censored, and the survival so far.

    Rows are counted per duration first, so each window holds one row per day.
    """
    per = rows.groupBy(*groups, F.col(D).alias("duration")).agg(F.count_if(F.col(E) == 1).alias("events"), F.count_if(F.col(E) == 0).alias("censored"))
    by_group = Window.partitionBy(*groups)
    later = by_group.orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = by_group.orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per.withColumn("at_risk", F.sum(F.col("events") + F.col("censored")).over(later))
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(so_far)
    return at_risk.select(*groups, "duration", "at_risk", "events", "censored", survival.alias("survival"))


def survival_curves(labels: DataFrame, profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier curves of all labelled accounts and by profile value; ``missing`` without one."""
    years = F.greatest(F.floor(F.datediff(F.lit(as_of), F.col("ACCOUNT_OPEN_DATE")) / 365), F.lit(0)).cast("string")
    values = {"all": F.lit("all"), "ACCOUNT_TYPE": F.col("ACCOUNT_TYPE"), "GENDER": F.col("GENDER"), "REGION": F.col("REGION")}
    values["tenure_years"] = F.when(F.col("ACCOUNT_OPEN_DATE").isNotNull(), years)
    entries = [F.struct(F.lit(a).alias("attribute"), F.coalesce(v, F.lit("missing")).alias("value")) for a, v in values.items()]
    return kaplan_meier(labels.join(profiles, KEY, "left").select(D, E, F.inline(F.array(*entries))), ["attribute", "value"])


def _tenth(share: Column) -> Column:
    """1 to 10 from a normalised rank; rounding keeps exact tenths in the lower bin."""
    return F.ceil(F.round(10 * share, 9)).cast("int")


def calibration(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean predicted and observed survival per tenth of ``predictions`` (account, model, horizon, predicted)."""
    group = ["model", "horizon"]
    rows = predictions.join(labels, KEY).withColumn("_p", F.round("predicted", 12))
    binned = average_rank(rows, "_p", group, "_share").withColumn("bin", _tenth(F.col("_share")))
    means = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("accounts"), F.avg("predicted").alias("predicted"))
    curve = kaplan_meier(binned, [*group, "bin"]).where(F.col("duration") <= F.col("horizon"))
    observed = curve.groupBy(*group, "bin").agg(F.min("survival").alias("observed"))
    out = means.join(observed, [*group, "bin"], "left").withColumn("observed", F.coalesce("observed", F.lit(1.0)))
    return out.withColumn("gap", F.col("predicted") - F.col("observed"))


def activity_backtest(sides: DataFrame, pop: Population, cutoffs: list[dt.date], after: int = 30) -> DataFrame:
    """Per cutoff and tenth of accounts by falling activity, how many went silent afterwards.

    ``sides`` has one row per transfer and side: account, ``day`` and ``amt`` (NULL when not counted).
    """
    aggs, rows = [], []
    for i, c in enumerate(cutoffs):
        between = lambda first, last: (F.col("day") > F.lit(c + dt.timedelta(days=first))) & (F.col("day") <= F.lit(c + dt.timedelta(days=last)))
        aggs += [F.count(F.when(between(-w, 0), F.col("amt"))).alias(f"n{w}_{i}") for w in (7, 30)]
        aggs += [F.count(F.when(between(0, after), F.col("amt"))).alias(f"after_{i}"), F.count_if(between(0, after)).alias(f"any_{i}")]
        names = {"n_7": f"n7_{i}", "n_30": f"n30_{i}", "txn_after": f"after_{i}", "any": f"any_{i}"}
        rows.append(F.struct(F.lit(c).alias("cutoff"), *[F.col(v).alias(k) for k, v in names.items()]))
    seen = pop.aggregate(sides, [KEY], aggs).select(KEY, F.inline(F.array(*rows))).where("n_30 > 0")
    ranked = average_rank(seen.withColumn("_quiet", -(F.col("n_7") + 1) / (F.col("n_30") + 1)), "_quiet", ["cutoff"], "_share")
    out = ranked.groupBy("cutoff", _tenth(F.col("_share")).alias("decile")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("any") == 0).alias("churned"), F.sum("n_30").alias("txn_before"), F.sum("txn_after").alias("txn_after")
    )
    return out.select("cutoff", "decile", "accounts", "churned", (F.col("churned") / F.col("accounts")).alias("churn_rate"), "txn_before", "txn_after")


def drift(values: DataFrame) -> DataFrame:
    """Means and Kolmogorov-Smirnov distance of each feature between two groups.

    ``values`` has ``feature``, ``value``, ``in_train`` and ``in_scoring``. Equal values are
    counted first; running shares come from range-partitioned positions, so no task holds
    all accounts of a feature.
    """
    groups = ["train", "scoring"]
    means = values.groupBy("feature").agg(
        *[F.avg(F.when(F.col(f"in_{g}"), F.col("value"))).alias(f"mean_{g}") for g in groups], *[F.count_if(F.col(f"in_{g}")).alias(f"_n_{g}") for g in groups]
    )
    # Adding 0 makes -0 and 0 one value.
    rounded = F.round("value", 6) + F.lit(0.0)
    counts = values.groupBy("feature", rounded.alias("value")).agg(*[F.count_if(F.col(f"in_{g}")).alias(g) for g in groups])
    for g in groups:
        counts = positions(counts, ["feature"], F.col("value"), [F.col("value")], out=f"_below_{g}", weight=F.col(g))
    shares = counts.join(F.broadcast(means), "feature")  # one row per feature
    train, scoring = [F.try_divide(F.col(f"_below_{g}") + F.col(g), F.col(f"_n_{g}")) for g in groups]
    ks = shares.groupBy("feature").agg(F.max(F.abs(train - scoring)).alias("ks"))
    return means.join(ks, "feature").select("feature", "mean_train", "mean_scoring", "ks")


def pairs_within(rows: pd.DataFrame) -> pd.DataFrame:
    """Concordant and tied pairs of each ``feature`` among ``rows``, which are sorted by feature and value.

    Counts the pairs as ``metrics.concordance`` does, one bit level of the duration's rank at a
    time. A row counts as ``n`` accounts.
    """
    f, v, n, e = (rows[c].to_numpy() for c in ("feature", "value", "n", E))
    k = 2 * np.unique(rows[D], return_inverse=True)[1] + 1 - e
    names, at = np.unique(f, return_inverse=True)
    found = np.zeros((2, len(names)))
    for level in range(int(k.max()).bit_length()):
        prefix = at * (int(k.max()) + 1) + (k >> (level + 1))
        order = np.argsort(prefix, kind="stable")
        p, value, later = prefix[order], v[order], (k[order] >> level) & 1
        new = np.concatenate(([True], p[1:] != p[:-1]))
        starts = np.flatnonzero(new | np.concatenate(([True], value[1:] != value[:-1])))
        first = np.maximum.accumulate(np.where(new, np.arange(len(p)), 0))[starts]
        so_far = np.concatenate(([0], np.cumsum(n[order] * later)))
        churned = np.add.reduceat(n[order] * (e[order] == 1) * (1 - later), starts)
        same = np.add.reduceat(n[order] * later, starts)
        for out, pairs in zip(found, (churned * (so_far[starts] - so_far[first]), churned * same)):
            out += np.bincount(at[order][starts], weights=pairs, minlength=len(names))
    return pd.DataFrame({"feature": names, "concordant": found[0], "tied": found[1]})


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Sorted rows in blocks of about ``size`` that never part equal values of a feature."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch.assign(n=1))
        if sum(map(len, held)) < size:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = (rows["feature"] == rows["feature"].iloc[-1]) & (rows["value"] == rows["value"].iloc[-1])
        if not last.all():
            yield rows[~last]
        # However often the last value goes on, it is held once for every duration and flag.
        held = [rows[last].groupby(["feature", "value", D, E], as_index=False)["n"].sum()]
    if held:
        yield pd.concat(held, ignore_index=True)


def signal(table: DataFrame, features: list[str], labels: DataFrame, block: int = 500_000) -> DataFrame:
    """How well each of the ``features`` of ``table`` alone orders labelled accounts by time to churn.

    All values are sorted once over the cluster. Pairs within a block of neighbouring values are
    counted where the block lies; for pairs of different blocks it is enough to know how many
    accounts of each duration a block has.
    """
    # Adding 0 makes -0 and 0 one value.
    entries = [F.struct(F.lit(i).alias("feature"), (F.round(named(c).cast("double"), 6) + F.lit(0.0)).alias("value")) for i, c in enumerate(features)]
    known = table.join(labels.select(KEY, F.col(D).cast("double").alias(D), F.col(E).cast("int").alias(E)), KEY)
    values = known.select(D, E, F.inline(F.array(*entries))).repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _blocks(batches, block):
            if len(rows):
                held = rows.groupby(["feature", D, E], as_index=False)["n"].sum()
                held["block"] = held["feature"].map(rows.groupby("feature")["value"].min())
                yield held.assign(concordant=0.0, tied=0.0)
                yield pairs_within(rows).assign(**{D: 0.0, E: 0, "n": 0, "block": 0.0})

    counted = checkpointed(values.mapInPandas(count, f"feature int, block double, {D} double, {E} int, n bigint, concordant double, tied double"))
    within = counted.groupBy("feature").agg(F.sum("concordant").alias("_concordant"), F.sum("tied").alias("_tied"))
    between = concordance(counted.where("n > 0"), ["feature"], "block", weight="n").select("feature", "comparable", "concordant")
    c = F.when(F.col("comparable") > 0, (F.col("concordant") + F.col("_concordant") + 0.5 * F.col("_tied")) / F.col("comparable")).alias("c_index")
    found = between.join(within, "feature").select(F.col("feature").alias("_at"), c)
    names = table.sparkSession.createDataFrame([*enumerate(features)], "_at int, feature string")
    return names.join(found, "_at", "left").select("feature", "c_index", F.abs(F.col("c_index") - 0.5).alias("strength"))


def indicator_drift(table: DataFrame, indicators: DataFrame) -> DataFrame:
    """``drift`` of the sparse indicators of ``table`` (profile, in_train, in_scoring), without a row per zero.

    ``indicators`` has ``number`` and ``feature``. For values of 0 and 1 the distance is the
    difference of the means.
    """
    groups = ["train", "scoring"]
    sizes = table.agg(*[F.count_if(F.col(f"in_{g}")).alias(f"_n_{g}") for g in groups])
    held = table.select(F.explode("profile").alias("number"), "in_train", "in_scoring").groupBy("number").agg(*[F.count_if(F.col(f"in_{g}")).alias(f"_{g}") for g in groups])
    # The sizes are one row.
    rows = indicators.join(held, "number", "left").crossJoin(F.broadcast(sizes))
    means = rows.select("feature", *[F.try_divide(F.coalesce(f"_{g}", F.lit(0)), F.col(f"_n_{g}")).alias(f"mean_{g}") for g in groups])
    return means.withColumn("ks", F.abs(F.col("mean_train") - F.col("mean_scoring")))


def pair_leads(labels: DataFrame) -> DataFrame:
    """Per duration and event flag: in how many comparable pairs such an account churns first, less those in which it is the other one.

    ``pairs`` is the number of comparable pairs in which it churns first.
    """
    at = labels.groupBy(D).agg(F.count_if(F.col(E) == 1).alias("_churned"), F.count_if(F.col(E) == 0).alias("_censored"))
    before = positions(at, [], F.col(D), [F.col(D)], out="_earlier", weight=F.col("_churned"))
    before = positions(before, [], F.col(D), [F.col(D)], out="_sooner", weight=F.col("_churned") + F.col("_censored"))
    everyone = labels.agg(F.count(F.lit(1)).alias("_all"))  # one row
    later = F.col("_all") - F.col("_sooner") - F.col("_churned")
    churned = F.struct(F.lit(1).alias(E), (later - F.col("_earlier")).alias("lead"), later.alias("pairs"))
    censored = F.struct(F.lit(0).alias(E), (-F.col("_earlier") - F.col("_churned")).alias("lead"), F.lit(0).cast("bigint").alias("pairs"))
    return before.crossJoin(F.broadcast(everyone)).select(D, F.inline(F.array(churned, censored)))


def indicator_signal(table: DataFrame, indicators: DataFrame, labels: DataFrame) -> DataFrame:
    """``signal`` of the sparse indicators of ``table`` (profile).

    Pairs within an indicator's accounts cancel out in the sum of their leads, so what is left
    are its concordant pairs less its discordant ones.
    """
    leads = checkpointed(labels.select(KEY, D, F.col(E).cast("int").alias(E)).join(pair_leads(labels), [D, E]))
    held = table.select(KEY, F.explode("profile").alias("number")).join(leads, KEY).groupBy("number").agg(F.sum("lead").alias("_lead"))
    rows = indicators.join(held, "number", "left").crossJoin(F.broadcast(leads.agg(F.sum("pairs").alias("_pairs"))))  # one row
    c = F.when(F.col("_pairs") > 0, 0.5 + F.coalesce("_lead", F.lit(0)) / (2 * F.col("_pairs"))).alias("c_index")
    return rows.select("feature", c).withColumn("strength", F.abs(F.col("c_index") - 0.5))


SEVERITY = {"low": 0, "medium": 1, "urgent": 2}


def segment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new segment of every account with either, and the direction of the change."""
    both = old.select(KEY, F.col("segment").alias("old_segment")).join(new.select(KEY, F.col("segment").alias("new_segment")), KEY, "full")
    level = lambda c: F.coalesce(*[F.when(F.col(c) == name, F.lit(n)) for name, n in SEVERITY.items()])
    before, after = level("old_segment"), level("new_segment")
    change = F.when(before.isNull(), "new").when(after.isNull(), "lost").when(after > before, "worse").when(after < before, "better").otherwise("same")
    return both.select(KEY, "old_segment", "new_segment", change.alias("change"))
