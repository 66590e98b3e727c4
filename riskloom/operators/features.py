"""Per-applicant engineered features: stateless projections over one row.

Each function adds columns with one ``select`` so that wide tables keep a
single projection per stage. ``ratio(a, b)`` is ``a / (b + 1)`` throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    age_band,
    finite_or_zero,
    nan_to_null,
    null_safe_sum,
    ratio,
    row_mean_std,
    sentinel_to_null,
    years_from_days,
)
from riskloom.sources.tables import KEY

SCORE_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# Weights of the blended external score (an absent score adds 0, no renormalising).
SCORE_WEIGHTS = {"EXT_SOURCE_1": 0.25, "EXT_SOURCE_2": 0.50, "EXT_SOURCE_3": 0.25}
ENQUIRY_COLUMNS = [f"AMT_REQ_CREDIT_BUREAU_{p}" for p in ("HOUR", "DAY", "WEEK", "MON", "QRT", "YEAR")]
RECENT_ENQUIRY_COLUMNS = ENQUIRY_COLUMNS[:3]
DOCUMENT_PREFIX = "FLAG_DOCUMENT"
# Ending of the 0/1 columns that say where a value was missing before it was filled.
MISSING_SUFFIX = "_MISSING"

# Day columns turned into years, with the names they get.
YEAR_COLUMNS = {
    "DAYS_BIRTH": "AGE_YEARS",
    "DAYS_EMPLOYED": "YEARS_EMPLOYED",
    "DAYS_REGISTRATION": "YEARS_REGISTRATION",
    "DAYS_ID_PUBLISH": "YEARS_ID_PUBLISH",
}


def _add(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    keep = [F.col(f"`{c}`") for c in df.columns if c not in new]
    return df.select(*keep, *[v.alias(k) for k, v in new.items()])


def burden_expressions(df: DataFrame) -> dict[str, Column]:
    return {
        "CREDIT_TO_INCOME_RATIO": ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "ANNUITY_TO_INCOME_RATIO": ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        "CREDIT_TO_GOODS_RATIO": ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
        "ANNUITY_TO_CREDIT_RATIO": ratio("AMT_ANNUITY", "AMT_CREDIT"),
        "INCOME_PER_PERSON": ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    }


def burden_ratios(df: DataFrame) -> DataFrame:
    """Credit and annuity burden relative to income, goods price and family size."""
    return _add(df, burden_expressions(df))


def years_expressions(df: DataFrame, drop_sentinel: bool = True) -> dict[str, Column]:
    out = {}
    for day, year in YEAR_COLUMNS.items():
        if day in df.columns:
            src = sentinel_to_null(day) if (day == "DAYS_EMPLOYED" and drop_sentinel) else nan_to_null(F.col(day).cast("double"))
            out[year] = years_from_days(src)
    return out


def days_to_years(df: DataFrame, drop: bool = True) -> DataFrame:
    """``abs(days) / 365`` for birth, employment, registration and ID publication.

    365243 in ``DAYS_EMPLOYED`` counts as missing. The day columns are dropped
    unless ``drop`` is false; no other day column is touched.
    """
    new = years_expressions(df)
    out = _add(df, new)
    if drop:
        out = out.drop(*[d for d in YEAR_COLUMNS if d in df.columns])
    return out


def employment_expressions(age: Column, employed: Column) -> dict[str, Column]:
    return {"EMPLOYED_TO_AGE_RATIO": ratio(employed, age), "AGE_STARTED_WORKING": age - employed}


def employment_features(df: DataFrame) -> DataFrame:
    """Share of life spent employed and the age at which work started (needs the year columns)."""
    return _add(df, employment_expressions(F.col("AGE_YEARS"), F.col("YEARS_EMPLOYED")))


def age_group(df: DataFrame, age_col: str = "AGE_YEARS") -> DataFrame:
    return _add(df, {"AGE_GROUP": age_band(age_col)})


def document_columns(df: DataFrame, prefix: str = DOCUMENT_PREFIX) -> list[str]:
    """The document flags; the 0/1 columns that cleaning adds for missing flags are not documents."""
    return [c for c in df.columns if c.startswith(prefix) and not c.endswith(MISSING_SUFFIX)]


def document_count(df: DataFrame, prefix: str = DOCUMENT_PREFIX) -> DataFrame:
    cols = document_columns(df, prefix)
    total = sum((F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in cols), F.lit(0).cast("long"))
    return _add(df, {"TOTAL_DOCUMENTS_SUBMITTED": total.cast("long")})


def social_default_rate(df: DataFrame) -> DataFrame:
    if "DEF_30_CNT_SOCIAL_CIRCLE" not in df.columns:
        return df
    return _add(df, {"SOCIAL_CIRCLE_DEFAULT_RATE": ratio("DEF_30_CNT_SOCIAL_CIRCLE", "OBS_30_CNT_SOCIAL_CIRCLE")})


def score_stat_expressions(df: DataFrame) -> dict[str, Column]:
    present = [c for c in SCORE_COLUMNS if c in df.columns]
    if len(present) < 2:
        return {}
    mean, lo, hi, std = row_mean_std(present)
    return {"EXT_SOURCE_MEAN": mean, "EXT_SOURCE_MIN": lo, "EXT_SOURCE_MAX": hi, "EXT_SOURCE_STD": std}


def score_row_stats(df: DataFrame) -> DataFrame:
    """Mean, min, max and sample std of the external scores of each row, missing ones skipped."""
    return _add(df, score_stat_expressions(df))


def score_weighted_expression(df: DataFrame) -> Column:
    terms = [nan_to_null(c) * F.lit(w) for c, w in SCORE_WEIGHTS.items() if c in df.columns]
    return sum(terms[1:], terms[0]) if terms else F.lit(0.0)


def score_weighted(df: DataFrame) -> DataFrame:
    return _add(df, {"EXT_SOURCE_WEIGHTED": score_weighted_expression(df)})


def enquiry_expressions(df: DataFrame) -> dict[str, Column]:
    present = [c for c in ENQUIRY_COLUMNS if c in df.columns]
    if len(present) < 3:
        return {}
    recent = [c for c in RECENT_ENQUIRY_COLUMNS if c in df.columns]
    return {"TOTAL_ENQUIRIES_YEAR": null_safe_sum(present), "RECENT_ENQUIRY_SPIKE": null_safe_sum(recent)}


def enquiry_features(df: DataFrame) -> DataFrame:
    return _add(df, enquiry_expressions(df))


def payment_deltas(installments: DataFrame) -> DataFrame:
    """Signed days late and amount short per instalment row."""
    delay = nan_to_null(F.col("DAYS_ENTRY_PAYMENT").cast("double")) - nan_to_null(F.col("DAYS_INSTALMENT").cast("double"))
    short = nan_to_null(F.col("AMT_INSTALMENT").cast("double")) - nan_to_null(F.col("AMT_PAYMENT").cast("double"))
    return _add(installments, {"PAYMENT_DELAY_DAYS": delay, "PAYMENT_SHORTFALL": short})


def application_features(df: DataFrame, profile: str = "full") -> DataFrame:
    """All application-level engineered features in one projection.

    ``full`` adds 17 columns, ``compact`` the 14 used by the lighter feature set.
    Expects the year columns of ``days_to_years``.
    """
    new: dict[str, Column] = {}
    new.update(burden_expressions(df))
    new.update(employment_expressions(F.col("AGE_YEARS"), F.col("YEARS_EMPLOYED")))
    new["AGE_GROUP"] = age_band("AGE_YEARS")
    docs = document_columns(df)
    new["TOTAL_DOCUMENTS_SUBMITTED"] = sum(
        (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in docs), F.lit(0.0)
    )
    if profile == "full" and "DEF_30_CNT_SOCIAL_CIRCLE" in df.columns:
        new["SOCIAL_CIRCLE_DEFAULT_RATE"] = ratio("DEF_30_CNT_SOCIAL_CIRCLE", "OBS_30_CNT_SOCIAL_CIRCLE")
    new.update(score_stat_expressions(df))
    new["EXT_SOURCE_WEIGHTED"] = score_weighted_expression(df)
    if profile == "full":
        new.update(enquiry_expressions(df))
    return _add(df, new)


# Columns of the scoring-time feature set, in order.
SERVING_FEATURES = [
    "AGE_YEARS",
    "YEARS_EMPLOYED",
    "CREDIT_TO_INCOME_RATIO",
    "ANNUITY_TO_INCOME_RATIO",
    "INCOME_PER_PERSON",
    "EMPLOYED_TO_AGE_RATIO",
    "CREDIT_TO_GOODS_RATIO",
    "EXT_SOURCE_MEAN",
    "EXT_SOURCE_STD",
]


def serving_expressions(columns: list[str]) -> dict[str, Column]:
    """The small scoring-time feature set, NULL / NaN / infinity zeroed.

    Without a family-size column income per person is the income; without a
    goods price the credit-to-goods ratio is the credit; without any score
    column the score mean and std are 0.
    """
    have = set(columns)
    age = years_from_days("DAYS_BIRTH") if "DAYS_BIRTH" in have else F.lit(None).cast("double")
    emp = years_from_days(sentinel_to_null("DAYS_EMPLOYED")) if "DAYS_EMPLOYED" in have else F.lit(None).cast("double")
    income = nan_to_null(F.col("AMT_INCOME_TOTAL").cast("double"))
    credit = nan_to_null(F.col("AMT_CREDIT").cast("double"))
    annuity = nan_to_null(F.col("AMT_ANNUITY").cast("double"))
    per_person = ratio(income, "CNT_FAM_MEMBERS") if "CNT_FAM_MEMBERS" in have else income
    to_goods = ratio(credit, "AMT_GOODS_PRICE") if "AMT_GOODS_PRICE" in have else credit
    scores = [c for c in SCORE_COLUMNS if c in have]
    if scores:
        mean, _, _, std = row_mean_std(scores)
    else:
        mean, std = F.lit(0.0), F.lit(0.0)
    raw = {
        "AGE_YEARS": age,
        "YEARS_EMPLOYED": emp,
        "CREDIT_TO_INCOME_RATIO": ratio(credit, income),
        "ANNUITY_TO_INCOME_RATIO": ratio(annuity, income),
        "INCOME_PER_PERSON": per_person,
        "EMPLOYED_TO_AGE_RATIO": ratio(emp, age),
        "CREDIT_TO_GOODS_RATIO": to_goods,
        "EXT_SOURCE_MEAN": mean,
        "EXT_SOURCE_STD": std,
    }
    return {k: finite_or_zero(v) for k, v in raw.items()}


def serving_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Key (and ``keep`` columns) plus the nine scoring-time features, none of them NULL."""
    exprs = serving_expressions(df.columns)
    head = [F.col(c) for c in ([KEY] if KEY in df.columns else []) + list(keep or [])]
    return df.select(*head, *[v.alias(k) for k, v in exprs.items()])
