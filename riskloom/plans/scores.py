"""Reports over the log of deployed model scores, labelled from the applications.

The scored set is built once per job: usable scores joined to the label on
the applicant key. Every report then aggregates it by (model, split).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import calibration, fairness, metrics, policy, resampling
from riskloom.sources import tables
from riskloom.sources.tables import APPLICATIONS, BATCH_SCORES, KEY, SCORE_LOG
from riskloom.storage import run_folder


def scored(spark: SparkSession, base: str) -> DataFrame:
    return metrics.scored_set(tables.load(spark, base, SCORE_LOG), tables.load(spark, base, APPLICATIONS))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return policy.threshold_sweep(scored(spark, base))


def optimal_threshold(spark: SparkSession, base: str) -> DataFrame:
    return policy.optimal_threshold(policy.threshold_sweep(scored(spark, base)))


def risk_segment(spark: SparkSession, base: str) -> DataFrame:
    log = tables.load(spark, base, SCORE_LOG).select(KEY, "model", "prob")
    return policy.with_decisions(log)


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    return policy.segment_summary(scored(spark, base))


def portfolio_outcome(spark: SparkSession, base: str) -> DataFrame:
    return policy.portfolio_outcome(scored(spark, base))


def strategy_comparison(spark: SparkSession, base: str) -> DataFrame:
    return policy.strategy_comparison(scored(spark, base))


def decision_distribution(spark: SparkSession, base: str) -> DataFrame:
    return policy.decision_distribution(tables.load(spark, base, SCORE_LOG))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_curve(scored(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return metrics.roc_auc(scored(spark, base))


def ks_statistic(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ks_statistic(scored(spark, base))


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return metrics.pr_curve(scored(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return metrics.average_precision(scored(spark, base))


def confusion_at(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion_at(scored(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return metrics.classification_report(scored(spark, base))


def model_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return metrics.scorecard(scored(spark, base))


def evaluate_model(spark: SparkSession, base: str) -> DataFrame:
    return metrics.evaluate_model(scored(spark, base))


def calibration_table(spark: SparkSession, base: str) -> DataFrame:
    return metrics.calibration_table(scored(spark, base))


def swap_set(spark: SparkSession, base: str) -> DataFrame:
    return metrics.swap_set(scored(spark, base))


def decile_table(spark: SparkSession, base: str) -> DataFrame:
    return metrics.decile_table(scored(spark, base))


def decile_table_approx(spark: SparkSession, base: str) -> DataFrame:
    return metrics.decile_table(scored(spark, base), approximate=True)


def top_decile_capture(spark: SparkSession, base: str) -> DataFrame:
    return metrics.top_decile_capture(scored(spark, base))


def score_summary(spark: SparkSession, base: str) -> DataFrame:
    return metrics.score_summary(scored(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    return metrics.score_histogram(scored(spark, base))


def overfit_gap(spark: SparkSession, base: str) -> DataFrame:
    return metrics.overfit_gap(scored(spark, base))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    return metrics.compare_models(scored(spark, base))


def fairness_audit(spark: SparkSession, base: str) -> DataFrame:
    """Approval rates and wrong decisions of each model by gender, family status and age band."""
    return fairness.fairness_audit(scored(spark, base), tables.load(spark, base, APPLICATIONS))


def calibrate_batch_scores(spark: SparkSession, base: str) -> DataFrame:
    """The latest batch's scores as default probabilities, learned from the test sample of the score log."""
    batch = tables.read_raw(spark, base, BATCH_SCORES).select(KEY, "model", "prob")
    return calibration.calibrate(batch, scored(spark, base).where("split = 'test'"))


def model_gain_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Gains of each model over the baseline on the test sample, with 95 % intervals."""
    return resampling.gain_intervals(scored(spark, base).where("split = 'test'"))


def run_config_table(scored_set: DataFrame, split: str = "test") -> DataFrame:
    """Per model: cost-optimal cut-off under the approval floor, AUC and KS on ``split``."""
    test = scored_set.where(F.col("split") == split)
    thr = policy.optimal_threshold(policy.threshold_sweep(test, groups=["model"]), groups=["model"])
    summary = metrics.curve_summary(test, ["model"])
    return summary.join(thr.select("model", F.col("threshold").alias("optimal_threshold")), "model", "left").select(
        "model", "optimal_threshold", F.col("auc").alias("model_auc"), F.col("ks").alias("model_ks"))


def run_config(spark: SparkSession, base: str) -> DataFrame:
    """Writes the run configuration as a headed CSV file and reads it back."""
    cfg = run_config_table(scored(spark, base))
    out = os.path.join(run_folder(spark, "run_config"), "run_config.csv")
    cfg.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return spark.read.schema("model string, optimal_threshold double, model_auc double, model_ks double").option(
        "header", True).csv(out)
