"""Per-applicant jobs over the application table: cleaning steps and engineered features.

Every job takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected. They are the building blocks a
data team runs one by one when inspecting or rebuilding the feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import age_band, years_from_days
from riskloom.operators import cleaning, features
from riskloom.sources import tables
from riskloom.sources.tables import APPLICATIONS, INSTALLMENTS, KEY, LABEL, NEW_APPLICATIONS
from riskloom.storage import run_folder


def _apps(spark: SparkSession, base: str) -> DataFrame:
    return tables.load(spark, base, APPLICATIONS)


def ingest_applications(spark: SparkSession, base: str) -> DataFrame:
    """Read applications under the declared schema (NaN -> NULL) and write them as a table."""
    df = tables.read_applications(spark, tables.table_path(base, APPLICATIONS))
    out = run_folder(spark, "ingested_applications")
    tables.write_table(df, out)
    return spark.read.parquet(out)


def drop_xna_gender(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_level(_apps(spark, base)).select(KEY, LABEL, "CODE_GENDER")


def employment_sentinel_to_null(spark: SparkSession, base: str) -> DataFrame:
    df = cleaning.employment_sentinel_to_null(_apps(spark, base))
    return df.select(KEY, "DAYS_EMPLOYED", F.when(F.col("DAYS_EMPLOYED").isNull(), 1).otherwise(0)
                     .alias("employment_missing"))


def days_to_years(spark: SparkSession, base: str) -> DataFrame:
    df = features.days_to_years(_apps(spark, base))
    return df.select(KEY, "AGE_YEARS", "YEARS_EMPLOYED", "YEARS_REGISTRATION", "YEARS_ID_PUBLISH")


def age_group(spark: SparkSession, base: str) -> DataFrame:
    age = years_from_days("DAYS_BIRTH")
    return _apps(spark, base).select(KEY, age.alias("AGE_YEARS"), age_band(age).alias("AGE_GROUP"))


def burden_ratios(spark: SparkSession, base: str) -> DataFrame:
    df = features.burden_ratios(_apps(spark, base))
    return df.select(KEY, *features.burden_expressions(df).keys())


def employment_features(spark: SparkSession, base: str) -> DataFrame:
    df = features.employment_features(features.days_to_years(_apps(spark, base)))
    return df.select(KEY, "AGE_YEARS", "YEARS_EMPLOYED", "EMPLOYED_TO_AGE_RATIO", "AGE_STARTED_WORKING")


def document_count(spark: SparkSession, base: str) -> DataFrame:
    return features.document_count(_apps(spark, base)).select(KEY, "TOTAL_DOCUMENTS_SUBMITTED")


def social_default_rate(spark: SparkSession, base: str) -> DataFrame:
    return features.social_default_rate(_apps(spark, base)).select(KEY, "SOCIAL_CIRCLE_DEFAULT_RATE")


def score_row_stats(spark: SparkSession, base: str) -> DataFrame:
    return features.score_row_stats(_apps(spark, base)).select(
        KEY, "EXT_SOURCE_MEAN", "EXT_SOURCE_MIN", "EXT_SOURCE_MAX", "EXT_SOURCE_STD")


def score_weighted(spark: SparkSession, base: str) -> DataFrame:
    return features.score_weighted(_apps(spark, base)).select(KEY, "EXT_SOURCE_WEIGHTED")


def enquiry_features(spark: SparkSession, base: str) -> DataFrame:
    return features.enquiry_features(_apps(spark, base)).select(KEY, "TOTAL_ENQUIRIES_YEAR", "RECENT_ENQUIRY_SPIKE")


def serving_features(spark: SparkSession, base: str) -> DataFrame:
    return features.serving_features(tables.load(spark, base, NEW_APPLICATIONS))


def payment_deltas(spark: SparkSession, base: str) -> DataFrame:
    df = features.payment_deltas(tables.load(spark, base, INSTALLMENTS))
    return df.select("SK_ID_PREV", KEY, "NUM_INSTALMENT_NUMBER", "PAYMENT_DELAY_DAYS", "PAYMENT_SHORTFALL")


def _cleaned_stage(spark: SparkSession, base: str) -> DataFrame:
    """Applications after the row filter, the sentinel and the year conversion."""
    return features.days_to_years(cleaning.drop_level(_apps(spark, base)))


def cap_outliers(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.fit_caps(_cleaned_stage(spark, base))


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    stage = _cleaned_stage(spark, base)
    caps = {r["column"]: r["cap"] for r in cleaning.fit_caps(stage).collect()}
    return cleaning.fit_medians(cleaning.apply_caps(stage, caps))


def impute_mode(spark: SparkSession, base: str) -> DataFrame:
    df = cleaning.drop_level(_apps(spark, base))
    stats = cleaning.level_stats(df).where(F.col("level").isNotNull() | (F.col("n") > 0))
    nulls = stats.where(F.col("level").isNull()).select("column", F.col("n").alias("n_missing"))
    return nulls.join(cleaning.level_modes(stats), "column", "left").select(
        "column", F.col("n_missing").cast("long"), "mode",
        F.concat(F.col("column"), F.lit(cleaning.MISSING_SUFFIX)).alias("flag_column"))


def _imputed_levels(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.imputed_levels(cleaning.level_stats(cleaning.drop_level(_apps(spark, base))))


def encode_binary(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.binary_codes(_imputed_levels(spark, base))


def one_hot_levels(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.indicator_levels(_imputed_levels(spark, base))


def clean_applications(spark: SparkSession, base: str) -> DataFrame:
    """All cleaning stages in order; the fitted statistics come from the same table."""
    df = _apps(spark, base)
    return cleaning.fit_cleaning(df).transform(df)
