"""Portfolio reports: vintages, stability and information of the variables, delinquency, compact features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import utc_day
from riskloom.operators import binning, cleaning, features, history, profiling, repayment
from riskloom.operators.ordering import running_totals
from riskloom.sources import tables
from riskloom.sources.tables import (
    APPLICATION_DATES,
    APPLICATIONS,
    BATCH_SCORES,
    BUREAU,
    INSTALLMENTS,
    KEY,
    LABEL,
    NEW_APPLICATIONS,
    PREVIOUS,
    SCORE_LOG,
)

# Variables whose distribution is watched between training and a scoring batch.
WATCHED = ["prob", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_EMPLOYED", "DAYS_BIRTH", "CNT_FAM_MEMBERS",
           "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# Engineered features ranked by their correlation with the label.
RANKED_FEATURES = ["CREDIT_TO_INCOME_RATIO", "ANNUITY_TO_INCOME_RATIO", "EXT_SOURCE_MEAN", "EXT_SOURCE_WEIGHTED", "EXT_SOURCE_MIN",
                   "EMPLOYED_TO_AGE_RATIO", "SOCIAL_CIRCLE_DEFAULT_RATE", "TOTAL_ENQUIRIES_YEAR", "BUREAU_DEBT_TO_CREDIT_RATIO",
                   "BUREAU_TOTAL_AMT_OVERDUE", "PREV_REFUSAL_RATE", "INST_LATE_PAYMENT_RATE", "INST_AVG_DELAY_DAYS"]


def utc_month(t: str | Column) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(utc_day(t), "month")


def vintage_default_rate(spark: SparkSession, base: str) -> DataFrame:
    """Default rate of labelled applicants by the month they applied; one row without a month for those without a date."""
    dates = tables.read_raw(spark, base, APPLICATION_DATES).select(KEY, utc_month("applied_at").alias("cohort_month"))
    apps = tables.load(spark, base, APPLICATIONS).select(KEY, LABEL)
    return apps.join(dates, KEY, "left").groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("applicants"), F.sum(LABEL).cast("long").alias("defaults")
    ).withColumn("default_rate", F.col("defaults") / F.col("applicants"))


def population_stability(spark: SparkSession, base: str) -> DataFrame:
    """Population stability index of scores and inputs between each model's training sample and a later batch."""
    def side(scores: DataFrame, applicants: str) -> DataFrame:
        joined = scores.select(KEY, "model", "prob").join(tables.load(spark, base, applicants).select(KEY, *WATCHED[1:]), KEY)
        return binning.unpivot(joined, WATCHED, ["model"], "variable")

    train = side(tables.load(spark, base, SCORE_LOG).where("split = 'train'"), APPLICATIONS)
    batch = side(tables.load(spark, base, BATCH_SCORES), NEW_APPLICATIONS)
    return binning.stability_index(train, batch, ["model", "variable"])


def information_value(spark: SparkSession, base: str) -> DataFrame:
    """Information value of every application column about the label, missing values being a bin of their own."""
    df = tables.load(spark, base, APPLICATIONS)
    return binning.information_value(df.drop(KEY), LABEL)


def delinquency_curves(spark: SparkSession, base: str) -> DataFrame:
    """Share of loans ever paid late up to each instalment number, among the loans that reach it, by product.

    Each loan is first reduced to its highest number and its first late one; the
    curves are then running sums over the numbers.
    """
    number = F.col("NUM_INSTALMENT_NUMBER")
    rows = tables.load(spark, base, INSTALLMENTS).where(number.isNotNull())
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT") > 0
    loans = rows.groupBy("SK_ID_PREV").agg(F.max(number).alias("last"), F.min(F.when(late, number)).alias("first_late"))
    kinds = tables.read_raw(spark, base, PREVIOUS).select("SK_ID_PREV", F.col("NAME_CONTRACT_TYPE").alias("product"))
    loans = loans.join(kinds, "SK_ID_PREV", "left")
    found = rows.select("SK_ID_PREV", number.alias("m")).distinct().join(kinds, "SK_ID_PREV", "left").select("product", "m").distinct()
    events = loans.select("product", F.inline(F.array(
        F.struct(F.col("last").alias("m"), F.lit(1).alias("ends"), F.col("first_late").isNotNull().cast("int").alias("late_ends"), F.lit(0).alias("turns")),
        F.struct(F.col("first_late").alias("m"), F.lit(0).alias("ends"), F.lit(0).alias("late_ends"), F.lit(1).alias("turns")))))
    events = events.where("m IS NOT NULL").unionByName(found.select("product", "m", *[F.lit(0).alias(c) for c in ("ends", "late_ends", "turns")]))
    # A null product is a group of its own, also in the joins of the running totals.
    at = events.groupBy(F.struct(F.col("product").isNull().alias("none"), F.coalesce("product", F.lit("")).alias("name")).alias("kind"), "m").agg(
        *[F.sum(c).alias(c) for c in ("ends", "late_ends", "turns")])
    up_to = running_totals(at, ["kind"], "m", ["ends", "late_ends", "turns"], descending=False)
    total = at.groupBy("kind").agg(F.sum("ends").alias("all"))
    return up_to.join(total, "kind").select(
        F.when(~F.col("kind.none"), F.col("kind.name")).alias("product"), F.col("m").cast("long").alias("instalment_number"),
        (F.col("all") - F.col("cum_ends") + F.col("ends")).cast("long").alias("loans"),
        (F.col("cum_turns") - F.col("cum_late_ends") + F.col("late_ends")).cast("long").alias("late_loans"),
    ).withColumn("late_share", F.col("late_loans") / F.col("loans"))


def _filled_applications(spark: SparkSession, base: str) -> DataFrame:
    """Applications without unknown genders, with day columns as years, capped, and missing numbers as medians.

    ``documents`` is counted before, on the flags as given.
    """
    apps = features.document_count(cleaning.drop_level(tables.load(spark, base, APPLICATIONS)))
    stage = features.days_to_years(apps.withColumnRenamed("TOTAL_DOCUMENTS_SUBMITTED", "documents"))
    capped = cleaning.apply_caps(stage, {r["column"]: r["cap"] for r in cleaning.fit_caps(stage).collect()})
    medians = {r["column"]: r["median"] for r in cleaning.fit_medians(capped).collect() if r["median"] is not None}
    return capped.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) if c in medians else F.col(c) for c in capped.columns])


def _rollups(spark: SparkSession, base: str, profile: str) -> list[DataFrame]:
    return history.history_features(tables.load(spark, base, BUREAU), tables.load(spark, base, PREVIOUS),
                                    tables.load(spark, base, INSTALLMENTS), profile)


def compact_features(spark: SparkSession, base: str) -> DataFrame:
    """The compact profile: 35 engineered features per cleaned applicant, for a smaller model."""
    df = features.application_features(_filled_applications(spark, base), "compact")
    own = [*features.burden_expressions(df), "EMPLOYED_TO_AGE_RATIO", "AGE_STARTED_WORKING", "AGE_GROUP", *features.score_stat_expressions(df),
           "EXT_SOURCE_WEIGHTED"]
    return history.attach_history(df.select(KEY, *own, F.col("documents").alias("TOTAL_DOCUMENTS_SUBMITTED")), _rollups(spark, base, "compact"))


def engineered_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Thirteen engineered features by their absolute correlation with the default label."""
    df = features.application_features(_filled_applications(spark, base), "full")
    own = [c for c in RANKED_FEATURES if c in df.columns]
    attached = history.attach_history(df.select(KEY, LABEL, *own), _rollups(spark, base, "full"))
    return profiling.target_correlation(attached.select(LABEL, *RANKED_FEATURES))


def roll_rates(spark: SparkSession, base: str) -> DataFrame:
    """How loans move between days-late buckets from one instalment to the next, by product."""
    return repayment.roll_rates(tables.load(spark, base, INSTALLMENTS), tables.load(spark, base, PREVIOUS))
