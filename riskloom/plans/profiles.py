"""Profiles of the application table, read as stored (NaN counts as missing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning, profiling
from riskloom.sources import tables
from riskloom.sources.tables import APPLICATIONS


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_raw(spark, base, APPLICATIONS)


def schema_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.schema_profile(_raw(spark, base))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return profiling.class_balance(_raw(spark, base))


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.missing_profile(_raw(spark, base))


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    return profiling.numeric_summary(_raw(spark, base))


def numeric_summary_approx(spark: SparkSession, base: str) -> DataFrame:
    return profiling.numeric_summary(_raw(spark, base), approximate=True)


def class_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profiling.class_histogram(_raw(spark, base))


def age_summary(spark: SparkSession, base: str) -> DataFrame:
    return profiling.age_summary(_raw(spark, base))


def sentinel_audit(spark: SparkSession, base: str) -> DataFrame:
    return profiling.sentinel_audit(_raw(spark, base))


def target_correlation(spark: SparkSession, base: str) -> DataFrame:
    return profiling.target_correlation(_raw(spark, base))


def rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    return profiling.rate_by_category(_raw(spark, base))


def non_finite_audit(spark: SparkSession, base: str) -> DataFrame:
    return profiling.non_finite_audit(_raw(spark, base))


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows, missing cells and default rate before and after cleaning."""
    raw = _raw(spark, base)
    before = profiling.missing_cells(raw).select(F.lit("raw").alias("stage"), "*")
    clean = cleaning.fit_cleaning(tables.nan_free(raw)).transform(tables.nan_free(raw))
    after = profiling.missing_cells(clean).select(F.lit("clean").alias("stage"), "*")
    return before.unionByName(after)
