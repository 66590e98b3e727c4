"""Fitted cleaning on built tables: level codes, indicators, imputation, and columns with very many levels."""

import pytest

from riskloom.operators import cleaning, features, history


def test_level_codes_follow_first_appearance_after_the_fill(spark):
    rows = [(1, None, "x"), (2, "b", "y"), (3, "a", "z"), (4, "a", "x")]
    levels = cleaning.imputed_levels(cleaning.level_stats(spark.createDataFrame(rows, "SK_ID_CURR long, two string, three string")))
    assert sorted(map(tuple, cleaning.binary_codes(levels).collect())) == [("two", "a", 0), ("two", "b", 1)]
    assert sorted(map(tuple, cleaning.indicator_levels(levels).collect())) == [
        ("three", "x", "three_x", True), ("three", "y", "three_y", False), ("three", "z", "three_z", False)]


def test_indicator_names(spark):
    rows = [(i, v) for i, v in enumerate(["a", "b: (c)", "B: (c)", " d/e-f ", "g,h"])]
    levels = cleaning.imputed_levels(cleaning.level_stats(spark.createDataFrame(rows, "SK_ID_CURR long, k string")))
    got = {r["level"]: r["indicator"] for r in cleaning.indicator_levels(levels).collect()}
    assert got == {v: cleaning.sanitize_name(f"k_{v}") for _, v in rows}
    twice = spark.createDataFrame([(1, "a"), (2, "x y"), (3, "x,y")], "SK_ID_CURR long, k string")
    with pytest.raises(ValueError, match="collide"):
        cleaning.indicator_levels(cleaning.imputed_levels(cleaning.level_stats(twice)))


def test_a_column_with_thousands_of_levels(spark):
    df = spark.range(5000).selectExpr("id AS SK_ID_CURR", "id % 2 AS TARGET", "IF(id = 7, NULL, concat('level ', id)) AS wide",
                                      "IF(id % 3 = 0, 'p', IF(id % 3 = 1, 'q', 'Q')) AS narrow")
    assert cleaning.indicator_levels(cleaning.imputed_levels(cleaning.level_stats(df))).where("column = 'wide'").count() == 4999
    clean = cleaning.fit_cleaning(df, drop=None)
    names = clean.level_names()
    assert len(names) == 4998 + 2 and names[-2:] == ["narrow_p", "narrow_q"]  # 'Q' and one level of the wide column come first
    slots = {r["SK_ID_CURR"]: [names[i] for i in r["category_levels"].indices] for r in clean.transform(df).collect()}
    for i, got in slots.items():
        want = [f"wide_level_{i}"] * (i not in (0, 7)) + [["narrow_p"], ["narrow_q"], []][i % 3]
        assert got == want


def test_medians_fill_after_the_caps(spark):
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in enumerate([1, 2, 3, None, 100])], "SK_ID_CURR long, AMT_CREDIT double")
    capped = cleaning.apply_caps(df, {"AMT_CREDIT": 4.0})
    row = cleaning.fit_medians(capped).first()
    assert (row["column"], row["n_missing"], row["median"], row["flag_column"]) == ("AMT_CREDIT", 1, 2.5, "AMT_CREDIT_MISSING")


def test_missing_flags_are_not_documents(spark):
    df = spark.createDataFrame([(1, 1, 0, 1)], "SK_ID_CURR long, FLAG_DOCUMENT_2 long, FLAG_DOCUMENT_3 long, FLAG_DOCUMENT_3_MISSING int")
    assert features.document_count(df).first()["TOTAL_DOCUMENTS_SUBMITTED"] == 1


def test_history_is_zero_for_applicants_without_any(spark):
    apps = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    rollup = spark.createDataFrame([(2, 5), (3, 9)], "SK_ID_CURR long, n long")
    assert sorted(map(tuple, history.attach_history(apps, [rollup]).collect())) == [(1, 0), (2, 5)]
