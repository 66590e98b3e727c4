"""Jobs over the history tables: rollups, their attachment, and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import age_band, years_from_days
from riskloom.operators import cleaning, history
from riskloom.sources import tables
from riskloom.sources.tables import APPLICATIONS, BUREAU, INSTALLMENTS, KEY, LABEL, NEW_APPLICATIONS, PREVIOUS


def bureau_rollup(spark: SparkSession, base: str) -> DataFrame:
    return history.bureau_rollup(tables.load(spark, base, BUREAU))


def previous_rollup(spark: SparkSession, base: str) -> DataFrame:
    return history.previous_rollup(tables.load(spark, base, PREVIOUS))


def installment_rollup(spark: SparkSession, base: str) -> DataFrame:
    return history.installment_rollup(tables.load(spark, base, INSTALLMENTS))


def _rollups(spark: SparkSession, base: str) -> list[DataFrame]:
    return history.history_features(
        tables.load(spark, base, BUREAU), tables.load(spark, base, PREVIOUS), tables.load(spark, base, INSTALLMENTS)
    )


def attach_history(spark: SparkSession, base: str) -> DataFrame:
    apps = tables.load(spark, base, APPLICATIONS).select(KEY, LABEL)
    return history.attach_history(apps, _rollups(spark, base))


def attach_history_new(spark: SparkSession, base: str) -> DataFrame:
    apps = tables.load(spark, base, NEW_APPLICATIONS).select(KEY)
    return history.attach_history(apps, _rollups(spark, base))


def default_rate_by_age_group(spark: SparkSession, base: str) -> DataFrame:
    """Default rate per age band and the share of late instalments in each band.

    Instalments are first rolled up per applicant (partial aggregation before
    the shuffle, so the bulk account costs one row per map task), then joined
    to the applicants and summed per band.
    """
    apps = cleaning.drop_level(tables.load(spark, base, APPLICATIONS))
    apps = apps.select(KEY, LABEL, age_band(years_from_days("DAYS_BIRTH")).alias("AGE_GROUP"))
    inst = tables.load(spark, base, INSTALLMENTS)
    late = (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")) > 0
    per_app = inst.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.when(late, 1).otherwise(0)).alias("_late"))
    joined = apps.join(per_app, on=KEY, how="left")
    agg = joined.groupBy("AGE_GROUP").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.sum(LABEL).cast("long").alias("defaults"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("payment_rows"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late_payments"),
    )
    return agg.select(
        "AGE_GROUP", "applicants", "defaults", (F.col("defaults") / F.col("applicants")).alias("default_rate"),
        "payment_rows", "late_payments",
        F.when(F.col("payment_rows") > 0, F.col("late_payments") / F.col("payment_rows")).alias("late_share"),
    )


def _coverage(name: str, df: DataFrame, applicants: DataFrame, loans: DataFrame | None) -> DataFrame:
    """The counts of one history table. Its rows are counted per key first, so that an applicant or
    loan with very many rows enters the joins as one row."""
    rows = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    met = rows.join(applicants, KEY, "full").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("labelled") & F.col("n").isNull()).alias("applicants_without_rows"),
        F.coalesce(F.sum(F.when(F.col("labelled").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    if loans is None:
        unknown = df.sparkSession.range(1).select(F.lit(None).cast("long").alias("unknown_loan_rows"))
    else:
        unknown = df.groupBy("SK_ID_PREV").agg(F.count(F.lit(1)).alias("n")).join(loans, "SK_ID_PREV", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_loan_rows"))
    return met.crossJoin(distinct).crossJoin(unknown).select(  # one row each
        F.lit(name).alias("table_name"), "rows", "applicants_without_rows", "orphan_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "unknown_loan_rows")


def history_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Applicants without history, orphan rows, unknown loans and repeated rows per history table."""
    known = tables.read_raw(spark, base, APPLICATIONS).select(KEY, F.lit(True).alias("labelled")).unionByName(
        tables.read_raw(spark, base, NEW_APPLICATIONS).select(KEY, F.lit(False).alias("labelled")))
    applicants = known.groupBy(KEY).agg(F.max("labelled").alias("labelled"))
    loans = tables.read_raw(spark, base, PREVIOUS).select("SK_ID_PREV").distinct()
    parts = [
        _coverage("bureau", tables.read_raw(spark, base, BUREAU), applicants, None),
        _coverage("previous_applications", tables.read_raw(spark, base, PREVIOUS), applicants, None),
        _coverage("installments", tables.read_raw(spark, base, INSTALLMENTS), applicants, loans),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
