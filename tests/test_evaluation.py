"""Evaluation, quotas, quantiles and binning on small built tables with known answers."""

import math

import numpy as np
import pytest

from riskloom.operators import binning, metrics, ordering, splitting

EXAMPLE = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", "mixed", p, t) for p, t in EXAMPLE]
    rows += [("m", "defaults", 0.7, 1), ("m", "defaults", 0.2, 1), ("m", "sound", 0.7, 0), ("m", "sound", 0.2, 0)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "SK_ID_CURR long, model string, split string, prob double, TARGET long")


def by_split(df):
    return {r["split"]: r for r in df.collect()}


def test_one_class_groups_do_not_hide_the_others(scored):
    auc, ks, ap = (by_split(f(scored)) for f in (metrics.roc_auc, metrics.ks_statistic, metrics.average_precision))
    assert auc["mixed"]["auc"] == pytest.approx(0.875)
    assert (ks["mixed"]["ks"], ks["mixed"]["threshold"]) == (pytest.approx(0.5), 0.9)
    assert ap["mixed"]["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    assert auc["defaults"]["auc"] is None and auc["sound"]["auc"] is None and ks["sound"]["ks"] is None
    assert ap["defaults"]["average_precision"] == 1.0 and ap["sound"]["average_precision"] is None
    assert by_split(metrics.scorecard(scored))["defaults"]["average_precision"] is None


def test_evaluate_model(scored):
    got = by_split(metrics.evaluate_model(scored))
    m = got["mixed"]
    assert [m[c] for c in ("n", "auc", "ks", "recall", "precision", "approval_rate")] == pytest.approx([4, 0.875, 0.5, 1, 2 / 3, 0.25])
    assert (got["sound"]["recall"], got["sound"]["precision"], got["sound"]["auc"]) == (0.0, 0.0, None)


def test_remainder_ties_go_to_the_larger_class():
    assert splitting.class_quotas({0: 1281, 1: 116}) == {0: 257, 1: 23}


def test_scores_on_a_decile_edge(spark):
    rows = [(i, "m", "test", i / 100, i % 2) for i in range(91)]
    table = metrics.decile_table(spark.createDataFrame(rows, "SK_ID_CURR long, model string, split string, prob double, TARGET long"))
    assert {r["decile"]: r["total"] for r in table.collect()} == {d: 10 if d == 10 else 9 for d in range(1, 11)}


@pytest.mark.parametrize("descending", [True, False])
def test_running_totals_do_not_depend_on_the_borders(spark, descending):
    values = [float(i) for i in range(1000)] + [1e12]
    df = spark.createDataFrame([(g, v, 1) for g in ("g", None) for v in values], "g string, v double, n long")
    want = {v: i + 1 for i, v in enumerate(sorted(values, reverse=descending))}
    for rows_per_range in (10**6, 300, 17):
        got = ordering.running_totals(df, ["g"], "v", ["n"], descending, rows_per_range=rows_per_range).collect()
        assert len(got) == 2002 and all(r["cum_n"] == want[r["v"]] for r in got)


def test_quantiles_match_numpy_on_skewed_values(spark):
    values = np.round(np.exp(np.random.default_rng(1).normal(size=30_000) * 3), 1)  # half of them are among few small values
    df = spark.createDataFrame([("many", float(v)) for v in values] + [("few", float(v)) for v in range(13)] + [("none", None)], "g string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.7, 0.99, 1.0]
    got = {(r["g"], r["q"]): r["quantile"] for r in ordering.exact_quantiles(df.repartition(5), ["g"], "v", qs).collect()}
    assert got == pytest.approx({(g, q): float(np.quantile(v, q)) for g, v in (("many", values), ("few", np.arange(13.0))) for q in qs})
    assert ordering.values_near_quantiles(df, ["g"], "v", qs).where("g = 'many'").count() < len(set(values)) / 10


def test_stability_index_of_known_shares(spark):
    train = spark.createDataFrame([("v", float(i % 2)) for i in range(100)], "variable string, value double")
    batch = spark.createDataFrame([("v", float(i % 5 > 1)) for i in range(100)], "variable string, value double")
    row = binning.stability_index(train, batch, ["variable"]).first()
    assert row["psi"] == pytest.approx(0.1 * math.log(0.6 / 0.5) - 0.1 * math.log(0.4 / 0.5))
    assert (row["n_train"], row["n_batch"]) == (100, 100)


def test_information_value_counts_missing_as_a_bin(spark):
    rows = [(t, None if i % 4 == 0 else float(i % 4), "same", "a" if t else "b") for i in range(40) for t in (0, 1) if t == 0 or i % 2]
    got = {r["feature"]: r for r in binning.information_value(spark.createDataFrame(rows, "TARGET long, x double, one string, two string"), "TARGET").collect()}
    assert got["one"]["bins"] == 1 and got["one"]["iv"] == 0 and got["one"]["missing_iv"] == 0
    assert got["x"]["bins"] == 4 and 0 < got["x"]["missing_iv"] < got["x"]["iv"]
    assert got["two"]["iv"] == pytest.approx(2 * (1 - 0.0001) * math.log(1 / 0.0001))
