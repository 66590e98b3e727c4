"""The training run: held-out quality, exact split sizes and a lossless save and reload."""

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskloom.plans import training
from riskloom.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    b = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(b):
        pytest.skip("sf0.01 absent")
    return b


def test_models_beat_chance_on_held_out_rows(spark, base):
    out = training.train_default_models(spark, base).toPandas().set_index("model")
    assert set(out.index) == {"logistic", "boosted"}
    apps = tables.load(spark, base, tables.APPLICATIONS)
    n = apps.where("CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA'").count()
    for m in out.index:
        assert out.loc[m, "n_test"] == math.ceil(0.2 * n - 1e-9)
        assert out.loc[m, "n_train"] + out.loc[m, "n_test"] == n
        assert out.loc[m, "auc"] > 0.6
        assert 0.0 <= out.loc[m, "ks"] <= 1.0
    assert math.isnan(out.loc["logistic", "optimal_threshold"]) or out.loc["logistic", "optimal_threshold"] is None


def test_boosted_trees_keep_up_with_the_baseline(spark, base):
    boosted, logistic = training.fit_boosted(spark, base).first(), training.fit_logistic(spark, base).first()
    assert boosted["auc_test"] > 0.6 and boosted["auc_test"] >= logistic["auc_test"] - 0.02
    growth = training.best_iteration(spark, base).toPandas().sort_values("iteration")
    best = growth.loc[growth["is_best"], "iteration"].tolist()
    assert best == [growth.loc[growth["valid_auc"].idxmax(), "iteration"]] == [boosted["n_trees"]]
    assert len(growth) == growth["iteration"].max() <= min(best[0] + 50, 1000)
    assert growth["valid_auc"].max() == pytest.approx(boosted["auc_test"])


def test_the_regression_passes_over_written_vectors_in_few_parts(spark, base):
    n = training.fit_logistic(spark, base).first()["n_train"]
    written = spark.read.parquet(os.path.join(training.train_models(spark, base), "logistic_train"))
    assert written.count() == n and len(written.inputFiles()) <= 1 + n // training.ROWS_PER_SMALL_PART


def test_aligned_features_are_those_the_model_sees(spark, base):
    root = training.train_models(spark, base)
    names = training.feature_names(spark, root)
    got = training.align_features(spark, base)
    assert got.columns == ["SK_ID_CURR", *names]
    model = PipelineModel.load(os.path.join(root, "boosted"))
    seen = model.transform(tables.load(spark, base, tables.NEW_APPLICATIONS)).select("SK_ID_CURR", "features")
    want = {r["SK_ID_CURR"]: tuple(r["features"].toArray()) for r in seen.collect()}
    assert {r[0]: r[1:] for r in map(tuple, got.collect())} == want


def test_saved_model_reproduces_scores(spark, base):
    row = training.model_roundtrip_check(spark, base).first()
    assert row["same_features"]
    assert abs(row["auc_before"] - row["auc_after"]) <= 1e-4
    assert row["max_abs_diff"] <= 1e-9


def test_batch_scores_cover_every_kept_new_applicant(spark, base):
    scored = training.batch_score_applications(spark, base)
    new = tables.load(spark, base, tables.NEW_APPLICATIONS).where("CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA'")
    assert scored.count() == new.count()
    assert scored.select("SK_ID_CURR").distinct().count() == scored.count()
    assert scored.where("default_probability < 0 OR default_probability > 1 OR default_probability IS NULL").count() == 0


def test_explanations_add_up_for_every_new_applicant(spark, base):
    got = training.explain_decisions(spark, base).toPandas()
    scored = training.batch_score_applications(spark, base).toPandas().set_index("SK_ID_CURR")["default_probability"]
    assert (got.groupby("SK_ID_CURR").size() == 5).all() and set(got["SK_ID_CURR"]) == set(scored.index)
    one = got.groupby("SK_ID_CURR").agg(base=("base_log_odds", "first"), shown=("contribution", "sum"), others=("other_contributions", "first"))
    want = (scored / (1 - scored)).map(math.log)
    assert ((one.sum(axis=1) - want).abs() < 1e-6).all()


def test_later_months_are_tested_with_models_of_earlier_ones(spark):
    small = os.path.join(data_root(), "sf0.001")
    got = training.out_of_time_validation(spark, small).toPandas()
    dates = tables.read_raw(spark, small, tables.APPLICATION_DATES).where("applied_at IS NOT NULL")
    known = tables.load(spark, small, tables.APPLICATIONS).where("CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA'").join(dates, tables.KEY).count()
    assert sorted(got.groupby("model").size()) == [6, 6]
    assert (got["n_train"] + got.groupby("model")["n"].transform("sum") == known).all()
    assert got["auc"].dropna().between(0, 1).all()
