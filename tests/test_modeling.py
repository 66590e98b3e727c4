"""Standardization statistics against numpy on built rows with odd values."""

import math
import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from riskloom.operators import boosting, modeling
from riskloom.operators.metrics import curve_summary
from riskloom.plans import training


def test_population_stats_match_numpy(spark):
    # Built rows: NULL, NaN and infinity count as 0; a constant column has std 0.
    rows = [(1.0, None, 5), (2.0, float("nan"), 5), (4.0, float("inf"), 5), (None, 3.0, 5), (-8.5, -1e6, 5)]
    df = spark.createDataFrame(rows, "a double, `b x` double, c int")
    got = modeling.population_stats(df, ["a", "b x", "c"])
    for j, (m, s) in enumerate(got):
        v = np.array([0.0 if (r[j] is None or not math.isfinite(r[j])) else float(r[j]) for r in rows])
        assert math.isclose(m, v.mean(), rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(s, v.std(), rel_tol=1e-12, abs_tol=1e-12)


def test_population_stats_of_no_columns(spark):
    assert modeling.population_stats(spark.range(3), []) == []


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, math.sin(i), math.cos(3 * i), int(math.sin(i) + math.cos(3 * i) ** 2 + 0.4 * math.sin(7 * i) > 0.6), 1.0 + i % 2) for i in range(1500)]
    return modeling.assembler(["a", "b"]).transform(spark.createDataFrame(made, "SK_ID_CURR long, a double, b double, TARGET long, weight double")).repartition(2)


def test_trees_grown_one_by_one_are_those_of_a_whole_fit(rows, tmp_path):
    tree = {"maxDepth": 3, "minInstancesPerNode": 20}
    grown, best, aucs = boosting.grow(rows, rows, str(tmp_path), patience=12, max_trees=12, params=tree, row_share=1.0)
    whole = GBTClassifier(labelCol="TARGET", weightCol="weight", maxIter=best, stepSize=0.05, lossType="logistic", **tree).fit(rows)
    assert grown.getNumTrees == best and len(aucs) == 12
    scores = [[r["prob"] for r in modeling.probability(m.transform(rows)).orderBy("SK_ID_CURR").select("prob").collect()] for m in (grown, whole)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    auc = curve_summary(modeling.probability(grown.transform(rows)).withColumn("model", F.lit("m")), ["model"]).first()["auc"]
    assert dict(aucs)[best] == pytest.approx(auc)


def test_growth_stops_when_patience_is_over(rows, tmp_path):
    _, best, aucs = boosting.grow(rows.where("SK_ID_CURR % 2 = 0"), rows.where("SK_ID_CURR % 2 = 1"), str(tmp_path), patience=3, max_trees=40,
                                  params={"maxDepth": 2})
    values = [a for _, a in aucs]
    assert [i for i, _ in aucs] == list(range(1, len(aucs) + 1))
    assert best == values.index(max(values)) + 1 and (len(aucs) == best + 3 or len(aucs) == 40)
    assert boosting.early_stopping([(1, 0.5), (2, 0.7), (3, 0.7), (4, 0.6), (5, 0.9)], patience=2) == (2, 4)


def test_no_tree_is_grown_after_the_last_one_that_counts(rows, tmp_path, monkeypatch):
    grown, grow_tree = [], boosting._grow_tree
    monkeypatch.setattr(boosting, "_grow_tree", lambda *args: grown.append(args[2]) or grow_tree(*args))
    _, _, aucs = boosting.grow(rows.where("SK_ID_CURR % 2 = 0"), rows.where("SK_ID_CURR % 2 = 1"), str(tmp_path), patience=3, max_trees=40, params={"maxDepth": 2})
    assert grown == list(range(len(aucs)))


def test_a_tree_takes_one_job_for_each_of_its_levels(spark, rows, tmp_path):
    jobs = []
    for trees in (2, 8):
        spark.sparkContext.setJobGroup(f"{trees} trees", "growth")
        boosting.grow(rows, rows, str(tmp_path / str(trees)), patience=trees, max_trees=trees, params={"maxDepth": 3})
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{trees} trees")))
    assert jobs[1] - jobs[0] <= 6 * 3


def test_trees_do_not_depend_on_how_the_rows_are_cut(rows, tmp_path):
    params = {"maxDepth": 4, "minInstancesPerNode": 10, "featureSubsetStrategy": "0.5"}
    grown = [boosting.grow(rows.repartition(n), rows, str(tmp_path / str(n)), patience=12, max_trees=12, params=params) for n in (1, 7)]
    assert grown[0][2] == grown[1][2] and grown[0][0].toDebugString.split("\n")[1:] == grown[1][0].toDebugString.split("\n")[1:]


def test_rows_are_counted_by_bin_for_flags_and_numbers():
    rng, bins = np.random.default_rng(5), np.array([2, 1, 7, 2, 32])
    codes = np.stack([rng.integers(0, b, 9000) for b in bins]).astype(np.uint8)
    rows = np.flatnonzero(rng.random(9000) < 0.8)
    slot, weight, target = rng.integers(0, 3, len(rows)), rng.integers(1, 9, len(rows)) / 4, rng.integers(-9, 9, len(rows)) / 4
    want = np.zeros((3, len(bins), 3, boosting.BINS))
    for i in range(len(bins)):
        for k, v in enumerate((weight, target, 1)):
            np.add.at(want[:, i, k], (slot, codes[i, rows]), v)
    got = boosting._padded(boosting._histograms(codes, rows, slot, 3, weight, target, bins), bins)
    assert np.array_equal(got, want)


def test_both_models_are_fitted_at_the_same_time(rows, tmp_path, monkeypatch):
    meeting = threading.Barrier(2, timeout=60)  # breaks if one fit waits for the end of the other
    monkeypatch.setattr(modeling, "logistic", lambda n: SimpleNamespace(fit=lambda df: (meeting.wait(), df.count())[1]))
    monkeypatch.setattr(training.boosting, "grow", lambda train, valid, folder: (meeting.wait(), train.count(), valid.count()))
    table = rows.drop("features", "weight")
    fitted = training._fit_both(table, table, table.where("TARGET = 1"), str(tmp_path))
    assert (fitted.logistic, fitted.best, fitted.growth) == (1500, 1500, table.where("TARGET = 1").count())
