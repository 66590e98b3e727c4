"""Profiles, audits, reports and feature tables with answers worked out in pandas or by hand."""

import json
import os

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import binning, features, metrics, profiling
from riskloom.operators.requests import parse_requests, reason_codes, request_features
from riskloom.plans import applicants, portfolio, profiles, training
from riskloom.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def raw(spark, base):
    return tables.read_raw(spark, base, tables.APPLICATIONS).toPandas()


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, 0, "XNA", 365243, 1.0), (2, 1, "a", -10, float("nan")), (3, 0, None, 365243, float("inf")), (4, 0, "a", None, None)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, kind string, DAYS_EMPLOYED long, x double")


def test_schema_profile(small):
    got = [tuple(r) for r in profiling.schema_profile(small).orderBy("position").collect()]
    assert got == [("SK_ID_CURR", "bigint", "key", 1, 4), ("TARGET", "bigint", "label", 2, 4), ("kind", "string", "categorical", 3, 4),
                   ("DAYS_EMPLOYED", "bigint", "numeric", 4, 4), ("x", "double", "numeric", 5, 4)]


def test_placeholders_and_odd_numbers_are_counted(small):
    assert {tuple(r) for r in profiling.sentinel_audit(small).collect()} == {("DAYS_EMPLOYED", "365243", 2, 50.0), ("kind", "XNA", 1, 25.0)}
    got = {r["column"]: tuple(r)[1:] for r in profiling.non_finite_audit(small).collect()}
    assert got == {"SK_ID_CURR": (0, 0, 0), "TARGET": (0, 0, 0), "DAYS_EMPLOYED": (0, 0, 1), "x": (1, 1, 1)}


def test_class_histogram_is_trimmed_per_class(spark):
    values = {0: [*range(100), 10_000], 1: [5, 5, 5]}
    df = spark.createDataFrame([(t, float(v)) for t, vs in values.items() for v in vs], "TARGET long, AMT_CREDIT double")
    got = profiling.class_histogram(df, bins=9).toPandas()
    sound, bad = got[got["TARGET"] == 0].sort_values("bin"), got[got["TARGET"] == 1]
    want, edges = np.histogram(np.arange(100), 9, (0, 99))  # the 99th percentile is 99, so only the largest value goes
    assert sound["n"].tolist() == want.tolist() and sound["lo"].tolist() == pytest.approx(edges[:-1])
    assert sound["density"].tolist() == pytest.approx(want / 100 / 11)
    assert bad[["n", "lo", "hi"]].to_numpy().tolist() == [[3, 5, 5]] and bad["density"].isna().all()


def test_cleaning_leaves_no_cell_missing(spark, base, raw):
    got = profiles.cleaning_audit(spark, base).toPandas().set_index("stage")
    kept = raw[raw["CODE_GENDER"] != "XNA"]
    assert got.loc["raw", "rows"] == len(raw) and got.loc["raw", "missing_cells"] == raw.isna().sum().sum()
    assert got.loc["clean", "rows"] == len(kept) and got.loc["clean", "missing_cells"] == 0
    assert got["default_rate"].tolist() == pytest.approx([raw["TARGET"].mean(), kept["TARGET"].mean()])


def test_approximate_summaries_have_a_bounded_rank_error(spark, base, raw):
    got = profiles.numeric_summary_approx(spark, base).toPandas().set_index("column")
    for column, row in got.iterrows():
        values = np.sort(raw[column].dropna())
        assert (row["count"], row["min"], row["max"]) == (len(values), values[0], values[-1]) and row["mean"] == pytest.approx(values.mean())
        for q in (25, 50, 75):
            low, high = (np.searchsorted(values, row[f"p{q}"], side) for side in ("left", "right"))
            assert low - 1 - 0.001 * len(values) <= q / 100 * len(values) <= high + 1 + 0.001 * len(values)


def test_ingested_applications_have_the_declared_types(spark, base, raw):
    got = applicants.ingest_applications(spark, base)
    types = dict(got.dtypes)
    assert all(types[c] == t.simpleString() for c, t in tables.APPLICATION_DECLARED.items())
    assert got.where("isnan(AMT_ANNUITY) OR isnan(EXT_SOURCE_1)").isEmpty()
    assert got.toPandas()["AMT_CREDIT"].sum() == pytest.approx(raw["AMT_CREDIT"].sum())


def test_csv_applications_keep_their_declared_types(spark, tmp_path):
    file = tmp_path / "applications.csv"
    file.write_text("TARGET,SK_ID_CURR,CODE_GENDER,AMT_CREDIT,DAYS_BIRTH,NEW_COLUMN\n0,1,,5,-9000,007\n1,2,M,,,x\n")
    got = tables.read_applications(spark, str(file), "csv")
    assert dict(got.dtypes) == {"TARGET": "bigint", "SK_ID_CURR": "bigint", "CODE_GENDER": "string", "AMT_CREDIT": "double", "DAYS_BIRTH": "bigint",
                                "NEW_COLUMN": "string"}
    assert sorted(map(tuple, got.collect())) == [(0, 1, None, 5.0, -9000, "007"), (1, 2, "M", None, None, "x")]


def test_declared_types_are_those_of_the_stored_table(spark, base):
    stored = tables.read_raw(spark, base, tables.APPLICATIONS).schema.fields
    assert {f.name: f.dataType for f in stored} == {f.name: tables.application_type(f.name) for f in stored}


SCORED = "SK_ID_CURR long, model string, split string, prob double, TARGET long"


def test_classification_report_by_hand(spark):
    rows = [(0.9, 1), (0.8, 0), (0.6, 1), (0.4, 1), (0.2, 0), (0.1, 0)]
    df = spark.createDataFrame([(i, "m", "test", p, t) for i, (p, t) in enumerate(rows)], SCORED)
    got = {r["label"]: (r["precision"], r["recall"], r["f1"], r["support"]) for r in metrics.classification_report(df).collect()}
    third = pytest.approx(2 / 3)
    assert got == {"0": (third, third, third, 3), "1": (third, third, third, 3), "accuracy": (None, None, third, 6), "macro avg": (third, third, third, 6),
                   "weighted avg": (third, third, third, 6)}


def test_calibration_and_approximate_deciles(spark):
    df = spark.createDataFrame([(i, "m", "test", i / 1000, int(i % 10 == 0)) for i in range(1000)], SCORED)
    got = metrics.calibration_table(df).toPandas().sort_values("decile")
    assert got["n"].tolist() == [100] * 10 and got["default_rate"].tolist() == pytest.approx([0.1] * 10)
    assert got["gap"].tolist() == pytest.approx([0.9495 - 0.1 * k - 0.1 for k in range(10)], abs=1.1e-3)
    rough = metrics.decile_table(df, approximate=True).toPandas()
    assert rough["total"].between(98, 102).all() and rough["total"].sum() == 1000


def test_reasons_follow_their_rules(spark):
    good = {"AMT_INCOME_TOTAL": 1e5, "AMT_CREDIT": 1e4, "AMT_ANNUITY": 900, "DAYS_EMPLOYED": -400, "EXT_SOURCE_1": 0.5, "EXT_SOURCE_2": 0.5, "EXT_SOURCE_3": 0.5}
    made = [good, good | {"AMT_CREDIT": 9e4}, good | {"AMT_CREDIT": 9e4, "EXT_SOURCE_1": 0.0}]
    parsed = request_features(parse_requests(spark.createDataFrame([(i, json.dumps(m)) for i, m in enumerate(made)], "request_id long, payload string")))
    high, low = "High credit relative to income", "Low external credit score"
    assert [r["why"] for r in parsed.orderBy("request_id").select(reason_codes(parsed).alias("why")).collect()] == [["No major risk signals"], [high], [high, low]]


def test_compact_features_follow_the_single_jobs(spark, base, raw):
    got = portfolio.compact_features(spark, base).toPandas().set_index("SK_ID_CURR")
    assert len(got) == (raw["CODE_GENDER"] != "XNA").sum() and len(got.columns) == 35 and not got.isna().any().any()
    full = raw.dropna(subset=["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]).set_index("SK_ID_CURR").index.intersection(got.index)
    one = applicants.score_row_stats(spark, base).toPandas().set_index("SK_ID_CURR").loc[full]
    assert np.allclose(got.loc[full, one.columns], one)


def test_correlations_of_engineered_features_are_ranked(spark, base):
    got = portfolio.engineered_correlation(spark, base).toPandas()
    assert sorted(got["feature"]) == sorted(portfolio.RANKED_FEATURES)
    assert got.sort_values("rank")["abs_corr"].is_monotonic_decreasing and got["abs_corr"].between(0, 1).all()


def test_the_feature_table_holds_what_its_parts_make(spark, base, raw):
    table = training.build_feature_table(spark, base)
    got = table.toPandas().set_index("SK_ID_CURR")
    assert len(got) == (raw["CODE_GENDER"] != "XNA").sum()
    assert np.allclose(got["CREDIT_TO_INCOME_RATIO"], got["AMT_CREDIT"] / (got["AMT_INCOME_TOTAL"] + 1))
    assert got["AMT_CREDIT"].max() <= np.nanquantile(raw.loc[raw["CODE_GENDER"] != "XNA", "AMT_CREDIT"], 0.99) + 1e-6
    assert set(features.SCORE_COLUMNS) <= set(got.columns) and {"BUREAU_LOAN_COUNT", "PREV_APPROVAL_RATE", "INST_COUNT"} <= set(got.columns)
    vectors = training.prepare_features(spark, base).toPandas().set_index("SK_ID_CURR")
    sizes = pd.Series({i: v.size for i, v in vectors["features"].items()})
    assert sizes.nunique() == 1 and set(vectors.index) == set(got.index)
    assert all(np.isfinite(v.toArray()).all() for v in vectors["features"])


def test_reports_on_the_fitted_models(spark, base):
    scored = training.predict_proba(spark, base).toPandas()
    assert scored["prob"].between(0, 1).all() and (scored["prediction"] == (scored["prob"] >= 0.5)).all()
    top = training.top_coefficients(spark, base).toPandas().sort_values("rank")
    assert len(top) == 20 and top["coefficient"].abs().is_monotonic_decreasing
    assert ((top["coefficient"] > 0) == (top["direction"] == "raises risk")).all()
    used = training.feature_importance(spark, base).toPandas().sort_values("rank")
    assert used["splits"].is_monotonic_decreasing and used["gain"].between(0, 1).all() and used["feature"].is_unique


@pytest.mark.parametrize("report", [
    lambda df: metrics.equal_width_histogram(df, ["kind"], "x", 4), lambda df: profiling.class_histogram(df, ["x"]),
    lambda df: binning.information_value(df, "TARGET")])
def test_rows_of_a_large_group_are_not_gathered_to_meet_its_bounds(spark, small, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report(small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
