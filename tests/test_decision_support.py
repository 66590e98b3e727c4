"""Calibration, gain intervals, roll rates, fairness and updated features on small built tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import calibration, metrics, repayment, resampling
from riskloom.operators.features import payment_deltas

SCORES = "SK_ID_CURR long, model string, prob double, TARGET long"


def best_monotone(rates, n):
    """Isotonic regression by its definition: the largest mean from an earlier start of the smallest mean to a later end."""
    def mean(i, j):
        return np.average(rates[i:j + 1], weights=n[i:j + 1])
    return [max(min(mean(i, k) for k in range(j, len(n))) for i in range(j + 1)) for j in range(len(n))]


def test_calibrated_scores_are_the_closest_that_never_fall(spark):
    rng = np.random.default_rng(4)
    probs, labels = rng.integers(1, 25, 200) / 100, rng.integers(0, 2, 200)
    made = [(i, "m", float(p), int(t)) for i, (p, t) in enumerate(zip(probs, labels))]
    made += [(i, "small", p, t) for i, (p, t) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0)])]
    ask = [(1, "m", 0.0), (2, "m", 0.9), *((3 + i, "m", float(p)) for i, p in enumerate(sorted(set(probs)))), (90, "small", 0.15), (91, "small", 0.3),
           (92, "small", None), (93, "unknown", 0.5), (94, "small", float("nan")), (95, None, 0.5)]
    got = {r["SK_ID_CURR"]: r["calibrated_prob"] for r in calibration.calibrate(
        spark.createDataFrame(ask, "SK_ID_CURR long, model string, prob double"), spark.createDataFrame(made, SCORES)).collect()}
    fitted = sorted(set(probs))
    want = best_monotone(np.array([labels[probs == p].mean() for p in fitted]), np.array([(probs == p).sum() for p in fitted]))
    assert [got[3 + i] for i in range(len(fitted))] == pytest.approx(want)
    assert (got[1], got[2]) == (pytest.approx(want[0]), pytest.approx(want[-1]))
    assert (got[90], got[91]) == pytest.approx((0.25, 0.5)) and [got[i] for i in (92, 93, 94, 95)] == [None] * 4 and len(got) == len(ask)


def test_gain_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(5)
    label = (rng.random(400) < 0.25).astype(int)
    old, new = (np.clip(np.round(0.2 + 0.1 * k * label + 0.12 * rng.normal(size=400), 4), 0, 1) for k in (1, 2))
    made = [(i, m, float(p[i]), int(label[i])) for m, p in (("logit_v1", old), ("gbm_v2", new)) for i in range(400)]
    df = spark.createDataFrame([*made, (900, "gbm_v2", 0.5, 1)], SCORES).repartition(3)
    got = {r["metric"]: r for r in resampling.gain_intervals(df).collect()}
    again = {r["metric"]: r for r in resampling.gain_intervals(df.repartition(5)).collect()}
    assert got == again

    def both(i):
        out = []
        for p in (new[i], old[i]):
            bad, good = p[label[i] == 1], p[label[i] == 0]
            cuts = np.unique(p)[:, None]
            out.append((np.mean((bad[:, None] > good) + (bad[:, None] == good) / 2), ((bad >= cuts).mean(axis=1) - (good >= cuts).mean(axis=1)).max()))
        return 100 * np.subtract(*out)

    draws = np.array([both(rng.integers(0, 400, 400)) for _ in range(1500)])
    for k, metric in enumerate(("auc", "ks")):
        low, high = np.quantile(draws[:, k], [0.025, 0.975])
        assert got[metric]["n"] == 400 and got[metric]["gain"] == pytest.approx(both(np.arange(400))[k])
        assert got[metric]["low"] == pytest.approx(low, abs=0.1 * (high - low)) and got[metric]["high"] == pytest.approx(high, abs=0.1 * (high - low))


def test_gains_of_one_class_are_unknown(spark):
    rows = [(i, m, 0.1 * i, 0) for i in range(5) for m in ("logit_v1", "gbm_v2")]
    got = resampling.gain_intervals(spark.createDataFrame(rows, SCORES)).collect()
    assert sorted(r["metric"] for r in got) == ["auc", "ks"]
    assert all((r["n"], r["gain"], r["low"], r["high"]) == (5, None, None, None) for r in got)


PAYMENTS = "SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"


def test_loans_roll_from_bucket_to_bucket(spark):
    rows = [(1, 1, n, -100.0, -100.0 + late if late is not None else None, 10.0, 10.0) for n, late in ((1, 3), (2, 40), (4, -2), (5, None), (None, 99))]
    rows += [(1, 1, 2, -100.0, -99.0, 1.0, 1.0), rows[0], (2, 1, 1, -50.0, -50.0, 1.0, 1.0), (2, 1, 2, -20.0, 75.0, 1.0, 1.0)]
    previous = spark.createDataFrame([(1, "Cash loans")], "SK_ID_PREV long, NAME_CONTRACT_TYPE string")
    got = repayment.roll_rates(spark.createDataFrame(rows, PAYMENTS), previous).collect()
    assert {tuple(r) for r in got} == {("Cash loans", "1-29", "30-59", 1, 1.0), ("Cash loans", "30-59", "on time", 1, 1.0),
                                       ("Cash loans", "on time", "unpaid or unknown", 1, 1.0), (None, "on time", "90+", 1, 1.0)}


def test_exact_gains_equal_the_model_comparison(spark):
    rows = [(i, m, ((i * k) % 17) / 17, int(i % 3 == 0)) for i in range(60) for m, k in (("logit_v1", 5), ("gbm_v2", 7))]
    df = spark.createDataFrame(rows, SCORES)
    want = metrics.compare_models(df.withColumn("split", F.lit("test"))).where("model = 'gbm_v2'").first()
    got = {r["metric"]: r["gain"] for r in resampling.gain_intervals(df, draws=20).collect()}
    assert (got["auc"], got["ks"]) == (pytest.approx(want["auc_gain"]), pytest.approx(want["ks_gain"]))
