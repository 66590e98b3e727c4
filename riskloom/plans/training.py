"""The training run and the reports on its models.

``train_models`` turns the four raw tables into two fitted pipelines (a
class-weighted logistic regression and boosted trees with early stopping),
evaluates them on the held-out side of the stratified split, picks the
cost-optimal cut-off and writes everything to a folder under the storage
root named after the inputs. Later jobs (scoring, reports, the round-trip
check) load those artefacts instead of refitting.

Intermediate tables are written as Parquet in that folder, which cuts the
lineage of the long training plan and lets a lost executor recompute from
the written files instead of from the raw tables.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from riskloom.functions.columns import utc_day
from riskloom.operators import boosting, cleaning, explaining, history, metrics, modeling, policy, splitting
from riskloom.operators.features import SERVING_FEATURES, serving_features
from riskloom.operators.ordering import top_k
from riskloom.sources import tables
from riskloom.sources.tables import (
    APPLICATION_DATES,
    APPLICATIONS,
    BUREAU,
    INSTALLMENTS,
    KEY,
    LABEL,
    NEW_APPLICATIONS,
    PREVIOUS,
)
from riskloom.storage import artefact_folder, input_fingerprint, run_folder

# Models are fitted in many short jobs: small tables get few parts, large ones as many as their rows fill.
ROWS_PER_SMALL_PART, SMALL_PARTS, ROWS_PER_PART = 2000, 64, 200_000
TRAINING_TABLES = [APPLICATIONS, BUREAU, PREVIOUS, INSTALLMENTS]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path).collect())


def feature_names(spark: SparkSession, root: str) -> list[str]:
    """What each place of the saved models' feature vectors stands for."""
    return json.loads(_read_text(spark, os.path.join(root, "features")))


def attached_applications(spark: SparkSession, base: str, table: str = APPLICATIONS) -> DataFrame:
    """An application table with the three history rollups attached (0 where none)."""
    apps = tables.load(spark, base, table)
    rollups = history.history_features(tables.load(spark, base, BUREAU), tables.load(spark, base, PREVIOUS),
                                       tables.load(spark, base, INSTALLMENTS))
    return history.attach_history(apps, rollups)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Fitted(NamedTuple):
    """Both classifiers, the stages that prepare cleaned rows for each, and how the trees were chosen."""

    scaled: list[Transformer]
    logistic: LogisticRegressionModel
    plain: list[Transformer]
    boosted: GBTClassificationModel
    best: int
    growth: list[tuple[int, float]]


def _through(stages: list[Transformer], df: DataFrame) -> DataFrame:
    for stage in stages:
        df = stage.transform(df)
    return df


def _parts(rows: int) -> int:
    return max(min(1 + rows // ROWS_PER_SMALL_PART, SMALL_PARTS), rows // ROWS_PER_PART)


def _fit_logistic(train: DataFrame, folder: str) -> tuple[list[Transformer], LogisticRegressionModel]:
    """Logistic regression: standardized inputs, balanced class weights."""
    scaled = modeling.vector_stages(train, standardize=True)
    # The fit passes over its rows a hundred times and more, so the scaled vectors are written once, in few parts.
    n = train.count()
    weighted = _through(scaled, splitting.with_weights(train, "balanced")).select(KEY, LABEL, "weight", "features")
    return scaled, modeling.logistic(float(n)).fit(_materialize(weighted.repartition(_parts(n), KEY), os.path.join(folder, "logistic_train")))


def _fit_both(train: DataFrame, grown_on: DataFrame, valid: DataFrame, folder: str) -> Fitted:
    """Fit the logistic regression on ``train``; grow trees on ``grown_on`` until ``valid`` shows no more gain.

    Both take many short jobs, so they run at the same time and fill each other's pauses.
    """
    with ThreadPoolExecutor(1) as beside:
        other = beside.submit(inheritable_thread_target(train.sparkSession)(_fit_logistic), train, folder)
        plain = modeling.vector_stages(train, standardize=False)
        # Boosted trees: positives weighted negatives / positives.
        parts = _parts(grown_on.count())
        rows = _materialize(_through(plain, splitting.with_weights(grown_on, "scale_pos")).select(KEY, LABEL, "weight", "features").repartition(parts, KEY),
                            os.path.join(folder, "boosted_train"))
        checked = _materialize(_through(plain, valid).select(KEY, LABEL, "features").repartition(parts, KEY), os.path.join(folder, "boosted_valid"))
        grown = boosting.grow(rows, checked, os.path.join(folder, "growth"))
        return Fitted(*other.result(), plain, *grown)


def _score_both(fitted: Fitted, staged: DataFrame) -> DataFrame:
    """(key, label, model, prob) of both models for cleaned rows."""
    parts = []
    for name, stages, model in (("logistic", fitted.scaled, fitted.logistic), ("boosted", fitted.plain, fitted.boosted)):
        scored = modeling.probability(_through([*stages, model], staged))
        parts.append(scored.select(KEY, LABEL, F.lit(name).alias("model"), "prob"))
    return parts[0].unionByName(parts[1])


def train_models(spark: SparkSession, base: str) -> str:
    """Fit both models on ``base``'s tables (or reuse an earlier fit of the same files)."""
    fp = input_fingerprint(spark, [tables.table_path(base, t) for t in TRAINING_TABLES])
    root = artefact_folder(spark, "training", fp)
    done = os.path.join(root, "summary")
    if _exists(spark, os.path.join(done, "_SUCCESS")):
        return root
    attached = attached_applications(spark, base)
    population = cleaning.drop_level(attached)
    split = _materialize(splitting.stratified_split(population.select(KEY, LABEL)), os.path.join(root, "split"))
    # Written once: the cleaning fit below reads it several times, and each read
    # would otherwise recompute the three history roll-ups and their joins.
    labelled = _materialize(attached.join(split.select(KEY, "split"), KEY, "inner"), os.path.join(root, "labelled"))
    train_raw = labelled.where(F.col("split") == "train").drop("split")
    test_raw = labelled.where(F.col("split") == "test").drop("split")

    clean = cleaning.fit_cleaning(train_raw)
    feats = modeling.FeatureModel(state=json.dumps({"profile": "full"}))
    staged_train = _materialize(feats.transform(clean.transform(train_raw)), os.path.join(root, "staged_train"))
    staged_test = _materialize(feats.transform(clean.transform(test_raw)), os.path.join(root, "staged_test"))

    both = _fit_both(staged_train, staged_train, staged_test, root)  # the test side stops the growth
    feature_list = cleaning.unique_names([*both.plain[0].features(), *clean.level_names()])

    def score_all() -> DataFrame:
        """Scores of both models on both sides, from the staged tables."""
        train_scores, test_scores = (_score_both(both, staged).withColumn("split", F.lit(side))
                                     for side, staged in (("train", staged_train), ("test", staged_test)))
        return _materialize(train_scores.unionByName(test_scores), os.path.join(root, "scores"))

    with ThreadPoolExecutor(1) as beside:  # saving the models takes many small jobs
        scored = beside.submit(inheritable_thread_target(spark)(score_all))
        logistic_pipe = PipelineModel(stages=[clean, feats, *both.scaled, both.logistic])
        logistic_pipe.write().overwrite().save(os.path.join(root, "logistic"))
        rows = [(i, float(a) if a is not None else None, i == both.best) for i, a in both.growth]
        spark.createDataFrame(rows, "iteration int, valid_auc double, is_best boolean").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(root, "best_iteration"))
        boosted_pipe = PipelineModel(stages=[clean, feats, *both.plain, both.boosted])
        boosted_pipe.write().overwrite().save(os.path.join(root, "boosted"))
        both.boosted.write().overwrite().save(os.path.join(root, "boosted_trees"))
        _write_text(spark, os.path.join(root, "features"), json.dumps(feature_list))
        scores = scored.result()

    test = scores.where(F.col("split") == "test")
    summary = metrics.curve_summary(scores, ["model", "split"])
    thr = policy.optimal_threshold(policy.threshold_sweep(test, groups=["model"]), groups=["model"])
    sizes = split.groupBy().agg(F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("n_train"),
                                F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("n_test")).first()
    trees = {"logistic": None, "boosted": int(both.boosted.getNumTrees)}
    s_test = summary.where(F.col("split") == "test").select("model", F.col("auc").alias("auc"), "ks")
    s_train = summary.where(F.col("split") == "train").select("model", F.col("auc").alias("auc_train"))
    out = s_test.join(s_train, "model").join(thr.select("model", F.col("threshold").alias("optimal_threshold")),
                                             "model", "left")
    out = out.select(
        "model", F.lit(int(sizes["n_train"])).cast("long").alias("n_train"),
        F.lit(int(sizes["n_test"])).cast("long").alias("n_test"),
        F.lit(len(feature_list)).cast("long").alias("n_features"),
        "auc", "ks", F.when(F.col("model") == "boosted", F.col("optimal_threshold")).alias("optimal_threshold"),
        "auc_train",
        F.when(F.col("model") == "boosted", F.lit(trees["boosted"])).cast("long").alias("n_trees"),
    )
    cfg = out.where(F.col("model") == "boosted").select(
        "optimal_threshold", F.col("auc").alias("model_auc"), F.col("ks").alias("model_ks"),
        F.col("n_features").cast("int"))
    cfg.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(root, "run_config"))
    out.coalesce(1).write.mode("overwrite").parquet(done)
    return root


def _summary(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(os.path.join(train_models(spark, base), "summary"))


def train_default_models(spark: SparkSession, base: str) -> DataFrame:
    return _summary(spark, base).select("model", "n_train", "n_test", "n_features", "auc", "ks", "optimal_threshold")


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    return _summary(spark, base).where(F.col("model") == "logistic").select(
        "n_train", "n_test", "n_features", "auc_train", F.col("auc").alias("auc_test"))


def fit_boosted(spark: SparkSession, base: str) -> DataFrame:
    return _summary(spark, base).where(F.col("model") == "boosted").select(
        "n_train", "n_test", "n_trees", "auc_train", F.col("auc").alias("auc_test"))


def best_iteration(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(os.path.join(train_models(spark, base), "best_iteration"))


def out_of_time_validation(spark: SparkSession, base: str, test_months: int = 6) -> DataFrame:
    """Train both models on the earlier application months and test them on each of the latest ones.

    Everything is fitted and chosen on the earlier months; a fifth of their rows
    decides the number of trees. Applicants without a date are left out. Without both
    classes in the earlier months there is no model and no row.
    """
    months = tables.read_raw(spark, base, APPLICATION_DATES).select(KEY, F.trunc(utc_day("applied_at"), "month").alias("test_month"))
    folder = run_folder(spark, "out_of_time")
    rows = _materialize(cleaning.drop_level(attached_applications(spark, base)), os.path.join(folder, "labelled"))
    dated = rows.select(KEY, LABEL).join(months.where("test_month IS NOT NULL"), KEY)
    first = dated.select("test_month").distinct().orderBy(F.desc("test_month")).limit(test_months).agg(F.min("test_month")).first()[0]
    early = dated.where(F.col("test_month") < F.lit(first)).select(KEY, LABEL)
    late = dated.where(F.col("test_month") >= F.lit(first))
    if early.select(LABEL).distinct().count() < 2:
        return spark.createDataFrame([], "model string, test_month date, n_train long, n long, defaults long, default_rate double, auc double, ks double")

    split = _materialize(splitting.stratified_split(early), os.path.join(folder, "split"))
    train_raw = rows.join(split.select(KEY, "split"), KEY)
    clean = cleaning.fit_cleaning(train_raw.drop("split"))
    feats = modeling.FeatureModel(state=json.dumps({"profile": "full"}))
    grown_on, chosen_on, test = (_materialize(feats.transform(clean.transform(df)), os.path.join(folder, name)) for name, df in (
        ("staged_train", train_raw.where("split = 'train'").drop("split")), ("staged_choice", train_raw.where("split = 'test'").drop("split")),
        ("staged_test", rows.join(late.select(KEY), KEY, "left_semi"))))
    both = _fit_both(grown_on.unionByName(chosen_on), grown_on, chosen_on, folder)
    scores = _materialize(_score_both(both, test).join(late.select(KEY, "test_month"), KEY), os.path.join(folder, "scores"))
    return metrics.curve_summary(scores, ["model", "test_month"]).select(
        "model", "test_month", F.lit(split.count()).cast("long").alias("n_train"), "n", "defaults", "default_rate", "auc", "ks")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    pop = cleaning.drop_level(tables.load(spark, base, APPLICATIONS)).select(KEY, LABEL)
    return splitting.stratified_split(pop)


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    return splitting.split_summary(stratified_split(spark, base))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    return splitting.class_weights(stratified_split(spark, base).where(F.col("split") == "train"))


def predict_proba(spark: SparkSession, base: str) -> DataFrame:
    root = train_models(spark, base)
    s = spark.read.parquet(os.path.join(root, "scores")).where((F.col("model") == "boosted") & (F.col("split") == "test"))
    return s.select(KEY, LABEL, "prob", F.when(F.col("prob") >= 0.5, 1).otherwise(0).alias("prediction"))


def top_coefficients(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    root = train_models(spark, base)
    model = PipelineModel.load(os.path.join(root, "logistic"))
    feats = feature_names(spark, root)
    coef = modeling.coefficient_table(spark, model.stages[-1].coefficients, feats)
    ranked = top_k(coef.withColumn("_abs", F.abs("coefficient")), "_abs", k, tie=["feature"])
    return ranked.select("feature", "coefficient",
                         F.when(F.col("coefficient") > 0, "raises risk").otherwise("lowers risk").alias("direction"),
                         F.col("rank").cast("int"))


def feature_importance(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    root = train_models(spark, base)
    path = os.path.join(root, "boosted")
    model = PipelineModel.load(path)
    feats = feature_names(spark, root)
    gains = model.stages[-1].featureImportances.toArray()
    names = spark.createDataFrame([(i, f, float(gains[i])) for i, f in enumerate(feats)],
                                  "feature_index int, feature string, gain double")
    splits = modeling.split_counts(spark, os.path.join(root, "boosted_trees"))
    ranked = top_k(names.join(splits, "feature_index", "inner"), "splits", k, tie=["feature"])
    return ranked.select("feature", F.col("splits").cast("long"), "gain", F.col("rank").cast("int"))


def model_roundtrip_check(spark: SparkSession, base: str) -> DataFrame:
    """Reload the saved boosted model and compare its test scores with those taken at training."""
    root = train_models(spark, base)
    before = spark.read.parquet(os.path.join(root, "scores")).where(
        (F.col("model") == "boosted") & (F.col("split") == "test")).select(KEY, LABEL, F.col("prob").alias("p0"))
    reloaded = PipelineModel.load(os.path.join(root, "boosted"))
    saved_feats = feature_names(spark, root)
    test_raw = spark.read.parquet(os.path.join(root, "labelled")).where(F.col("split") == "test").drop("split")
    after = modeling.probability(reloaded.transform(test_raw)).select(KEY, F.col("prob").alias("p1"))
    both = before.join(after, KEY, "inner")
    a0 = metrics.roc_auc(both.select(F.lit("m").alias("model"), LABEL, F.col("p0").alias("prob")), ["model"])
    a1 = metrics.roc_auc(both.select(F.lit("m").alias("model"), LABEL, F.col("p1").alias("prob")), ["model"])
    diff = both.agg(F.count(F.lit(1)).alias("n_test"), F.max(F.abs(F.col("p0") - F.col("p1"))).alias("max_abs_diff"),
                    F.lit("m").alias("model"))
    same = [*reloaded.stages[2].features(), *reloaded.stages[0].level_names()] == saved_feats
    return diff.join(a0.select("model", F.col("auc").alias("auc_before")), "model").join(
        a1.select("model", F.col("auc").alias("auc_after")), "model").select(
        "n_test", "auc_before", "auc_after", "max_abs_diff", F.lit(same).alias("same_features"))


def batch_score_applications(spark: SparkSession, base: str) -> DataFrame:
    """Score every new applicant with the saved boosted model and write the decisions table."""
    root = train_models(spark, base)
    model = PipelineModel.load(os.path.join(root, "boosted"))
    scored = modeling.probability(model.transform(attached_applications(spark, base, NEW_APPLICATIONS)),
                                  "default_probability")
    out = policy.with_decisions(scored.select(KEY, "default_probability"), "default_probability")
    path = run_folder(spark, "batch_decisions")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def explain_decisions(spark: SparkSession, base: str) -> DataFrame:
    """The five features that moved each new applicant's default probability most, from the saved boosted model."""
    root = train_models(spark, base)
    model = PipelineModel.load(os.path.join(root, "boosted"))
    scored = modeling.probability(model.transform(attached_applications(spark, base, NEW_APPLICATIONS)), "default_probability")
    leaves = explaining.read_leaves(spark, os.path.join(root, "boosted_trees"))
    return explaining.explain(scored, KEY, leaves, feature_names(spark, root))


def build_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned, engineered and history-enriched table the models are trained on."""
    attached = attached_applications(spark, base)
    clean = cleaning.fit_cleaning(attached)
    return modeling.FeatureModel(state=json.dumps({"profile": "full"})).transform(clean.transform(attached))


def prepare_features(spark: SparkSession, base: str) -> DataFrame:
    """Key, label and the assembled feature vector (missing and non-finite values as 0)."""
    table = build_feature_table(spark, base)
    return _through(modeling.vector_stages(table, standardize=False), table).select(KEY, LABEL, "features")


def align_features(spark: SparkSession, base: str) -> DataFrame:
    """New applicants with exactly the saved model's feature columns, in its order and coded as in training.

    The history of credits and repayments isn't attached here, so its columns are absent and become 0.
    """
    root = train_models(spark, base)
    clean, features, prepared, *_ = PipelineModel.load(os.path.join(root, "boosted")).stages
    rows = _through([clean, features, prepared], tables.load(spark, base, NEW_APPLICATIONS))
    names = feature_names(spark, root)
    return cleaning.align_features(cleaning.with_level_columns(rows, names[len(prepared.features()):]), names, keep=(KEY,))


def standardize_stats(spark: SparkSession, base: str) -> DataFrame:
    """Training-side mean and population std of the scoring-time features."""
    pop = cleaning.drop_level(tables.load(spark, base, APPLICATIONS))
    split = splitting.stratified_split(pop.select(KEY, LABEL))
    train = serving_features(pop.join(split.where(F.col("split") == "train").select(KEY), KEY, "inner"))
    stats = modeling.population_stats(train, SERVING_FEATURES)
    return spark.createDataFrame([(f, m, s) for f, (m, s) in zip(SERVING_FEATURES, stats)],
                                 "feature string, mean double, std double")
