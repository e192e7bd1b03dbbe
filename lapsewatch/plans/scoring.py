"""Jobs over stored model predictions: curves, metrics, blends and the final scores.

Predictions use the keyed layout (account, split, fold, model), so every step
matches rows by key. Each job takes the Spark session and the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.config import CURVE_MODELS, DEFAULT, RISK_MODELS, StudyConfig
from lapsewatch.operators import curves, ensemble, metrics, quality
from lapsewatch.operators.population import KEY
from lapsewatch.session import checkpointed
from lapsewatch.sources import stores
from lapsewatch.sources import tables as src


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.Tables(spark, data_dir).model_predictions


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.labels(src.Tables(spark, data_dir).train_labels)


def _oof_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _preds(spark, data_dir).where(F.col("split") == "oof").join(_labels(spark, data_dir), KEY, "inner")


def clip_hazard(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return curves.clip_hazard(_preds(spark, data_dir), cfg)


def approx_clip_hazard(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return curves.clip_hazard(_preds(spark, data_dir), cfg, approx=True)


def breslow_hazard(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    oof = _preds(spark, data_dir).where(F.col("split") == "oof")
    return curves.breslow_curves(oof, _labels(spark, data_dir), cfg)


def hazard_asof(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return curves.hazard_at(breslow_hazard(spark, data_dir, cfg), cfg)


def cox_survival(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return curves.cox_survival(_preds(spark, data_dir), hazard_asof(spark, data_dir, cfg), cfg)


def aft_survival(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return curves.aft_survival(_preds(spark, data_dir), cfg)


def model_risk(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return curves.model_risk(_preds(spark, data_dir), cfg)


def enforce_monotone(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return curves.enforce_monotone(_preds(spark, data_dir), cfg)


def rank_normalize(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    oof = _preds(spark, data_dir).where(F.col("split") == "oof")
    return ensemble.rank_normalize(oof).select(KEY, "model", "rank_risk")


def blend_risk(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    oof = _preds(spark, data_dir).where(F.col("split") == "oof")
    return ensemble.blend_risk(ensemble.ranks_wide(ensemble.rank_normalize(oof)), cfg.report_risk_weights)


def blend_survival(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    oof = _preds(spark, data_dir).where(F.col("split") == "oof")
    return ensemble.blend_survival(ensemble.surv_wide(oof, cfg), cfg.report_prob_weights, cfg)


def fold_average(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    test = _preds(spark, data_dir).where(F.col("split") == "test")
    return ensemble.fold_average(test, cfg)


def final_scores(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Scores for every scoring account with the report weights.

    Writes the score file and a run record to ``out_dir`` (by default a new folder beside
    the checkpoints) and returns the scores as computed.
    """
    t = src.Tables(spark, data_dir)
    weights = (cfg.report_risk_weights, cfg.report_prob_weights)
    out = out_dir or stores.scratch_path(spark, "scores")
    return write_scored(t.model_predictions, _labels(spark, data_dir), t.scoring_accounts, *weights, out, cfg)[0]


def submission_file(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT, path: str | None = None) -> DataFrame:
    """The final scores as one CSV file to hand in, checked and read back."""
    t = src.Tables(spark, data_dir)
    test = t.model_predictions.where("split = 'test'").join(t.scoring_accounts, KEY, "left_semi")
    scores = ensemble.final_scores(ensemble.fold_average(test, cfg), cfg.report_risk_weights, cfg.report_prob_weights, cfg)
    path = path or stores.scratch_path(spark, "submission") + ".csv"
    stores.write_score_file(scores, path)
    written = stores.read_score_file(spark, path)
    quality.assert_valid(quality.validate_scores(written, t.scoring_accounts))
    return written


def concordance_index(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    rows = _oof_labelled(spark, data_dir)
    return metrics.concordance(rows, ["model"]).select("model", "comparable", "concordant", "tied", "c_index")


def brier_score(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return metrics.brier_long(_oof_labelled(spark, data_dir), cfg).select("model", "horizon", "n", "brier")


def integrated_brier(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    rows = _oof_labelled(spark, data_dir).where(F.col("model").isin(*CURVE_MODELS))
    return metrics.integrated_brier(metrics.brier_long(rows, cfg), cfg)


def composite_score(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    rows = _oof_labelled(spark, data_dir).where(F.col("model").isin(*CURVE_MODELS))
    c = metrics.concordance(rows, ["model"]).select("model", "c_index")
    ibs = metrics.integrated_brier(metrics.brier_long(rows, cfg), cfg)
    joined = c.join(ibs, "model")
    return joined.select("model", "c_index", "ibs", metrics.composite(F.col("c_index"), F.col("ibs"), cfg.ibs_cap).alias("score"))


def validation_loss(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return metrics.validation_loss(_oof_labelled(spark, data_dir), cfg)


def fold_report(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """C-index per fold of the fixed report blend of ranks taken within that fold."""
    rows = _oof_labelled(spark, data_dir)
    ranked = ensemble.rank_normalize(rows, groups=("fold", "model"))
    wide = ensemble.ranks_wide(ranked, keys=(KEY, "fold"))
    blend = ensemble.blend_risk(wide, cfg.report_risk_weights, keys=(KEY, "fold"))
    scored = blend.join(_labels(spark, data_dir), KEY).withColumnRenamed("blend_risk", "risk")
    c = metrics.concordance(scored, ["fold"])
    n = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n"))
    return n.join(c, "fold").select("fold", "n", "c_index")


def prediction_store(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Write the predictions partitioned by split and model, reload them, and widen with labels."""
    path = stores.scratch_path(spark, "prediction_store")
    stores.write_predictions(_preds(spark, data_dir), path)
    return stores.predictions_wide(stores.read_predictions(spark, path), _labels(spark, data_dir))


def weight_search(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Scores of every risk and probability candidate on the search sample, winners flagged."""
    return search_weights(_preds(spark, data_dir), _labels(spark, data_dir), cfg).table


def blend_and_score(spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Search weights, score the accounts, write the score file and run record; return the scores."""
    t = src.Tables(spark, data_dir)
    out = stores.scratch_path(spark, "scores")
    scores, _ = blend_and_write(t.model_predictions, _labels(spark, data_dir), t.scoring_accounts, out, cfg)
    return scores


class SearchResult:
    def __init__(self, table: DataFrame, risk_weights: list[float], prob_weights: list[float]):
        self.table = table
        self.risk_weights = risk_weights
        self.prob_weights = prob_weights


def search_weights(preds: DataFrame, labels: DataFrame, cfg: StudyConfig) -> SearchResult:
    """Evaluate every candidate weight vector on the search sample and pick the winners.

    The composite score adds a function of the risk blend's C-index and a function
    of the probability blend's IBS, so each part is searched on its own:
    ``n_risk + n_prob`` evaluations instead of their product.
    """
    from lapsewatch.operators.targets import search_sample

    spark = preds.sparkSession
    oof = preds.where(F.col("split") == "oof")
    sample = search_sample(labels, cfg).cache()
    ranked = ensemble.ranks_wide(ensemble.rank_normalize(oof))
    risk_c = ensemble.weight_candidates(spark, len(RISK_MODELS), cfg.risk_candidates, cfg.seed, "risk")
    prob_c = ensemble.weight_candidates(spark, len(ensemble.PROB_SLOTS), cfg.prob_candidates, cfg.seed, "prob")
    risk_scores = ensemble.search_risk_weights_grouped(ranked, labels, sample, risk_c).cache()
    prob_scores = ensemble.search_prob_weights_grouped(ensemble.surv_wide(oof, cfg), labels, sample, prob_c, cfg).cache()
    risk_id, prob_id = ensemble.pick_best(risk_scores, prob_scores, cfg)
    # Each winner's line also shows the composite score that the two reach together.
    c_index, ibs = risk_scores.where(F.col("candidate") == risk_id).first().c_index, prob_scores.where(F.col("candidate") == prob_id).first().ibs
    pair_score = F.when(F.col("chosen"), metrics.composite(F.lit(c_index).cast("double"), F.lit(ibs).cast("double"), cfg.ibs_cap)).alias("pair_score")
    rw = [float(x) for x in risk_c.where(F.col("candidate") == risk_id).first().weights]
    pw = [float(x) for x in prob_c.where(F.col("candidate") == prob_id).first().weights]
    risk_part = risk_scores.join(risk_c, "candidate").select(
        F.lit("risk").alias("kind"), "candidate", "weights", "c_index", F.lit(None).cast("double").alias("ibs"), (F.col("candidate") == risk_id).alias("chosen")
    )
    prob_part = prob_scores.join(prob_c, "candidate").select(
        F.lit("prob").alias("kind"), "candidate", "weights", F.lit(None).cast("double").alias("c_index"), "ibs", (F.col("candidate") == prob_id).alias("chosen")
    )
    return SearchResult(risk_part.unionByName(prob_part).select("*", pair_score), rw, pw)


def write_scored(preds: DataFrame, labels: DataFrame, scoring_accounts: DataFrame, risk_weights, prob_weights, out_dir: str, cfg: StudyConfig):
    """Final scores under given weights, their score file and the run record. Returns (scores, record)."""
    spark = preds.sparkSession
    test = preds.where(F.col("split") == "test").join(scoring_accounts, KEY, "left_semi")
    scores = checkpointed(ensemble.final_scores(ensemble.fold_average(test, cfg), risk_weights, prob_weights, cfg))
    oof = preds.where(F.col("split") == "oof")
    ranked = ensemble.ranks_wide(ensemble.rank_normalize(oof))
    blend = ensemble.blend_risk(ranked, risk_weights).join(labels, KEY).withColumnRenamed("blend_risk", "risk")
    found = metrics.concordance(blend, []).first()
    c_index = found.c_index if found else None
    surv = ensemble.blend_survival(ensemble.surv_wide(oof, cfg), prob_weights, cfg).join(labels, KEY)
    sq = [F.pow(metrics.survived_past(h, cfg) - F.col(f"p{h}"), 2) for h in cfg.horizons]
    briers = list(surv.agg(*[F.avg(s) for s in sq]).first())
    ibs = sum(briers) / len(briers) if None not in briers else None
    score = None
    if c_index is not None and ibs is not None:
        score = 40 * max(0.0, (c_index - 0.5) / 0.5) + 30 * max(0.0, (cfg.ibs_cap - ibs) / cfg.ibs_cap)
    scores_path = f"{out_dir}/scores_csv"
    stores.write_scores_csv(scores, scores_path)
    record = {
        "risk_models": list(RISK_MODELS),
        "prob_models_per_horizon": ["cox", "rf", "aft", "h{h}"],
        "risk_weights": list(risk_weights),
        "prob_weights": list(prob_weights),
        "oof_c_index": c_index,
        "oof_ibs": ibs,
        "oof_score_estimate": score,
        "submission_path": scores_path,
    }
    stores.write_run_record(spark, record, f"{out_dir}/run_record")
    return scores, record


def blend_and_write(preds: DataFrame, labels: DataFrame, scoring_accounts: DataFrame, out_dir: str, cfg: StudyConfig):
    """Weight search, final scores, score file and run record. Returns (scores as read back, record)."""
    found = search_weights(preds, labels, cfg)
    _, record = write_scored(preds, labels, scoring_accounts, found.risk_weights, found.prob_weights, out_dir, cfg)
    return stores.read_scores_csv(preds.sparkSession, record["submission_path"]), record
