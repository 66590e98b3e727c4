"""Whether decisions treat groups of applicants alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import DEFAULT_DECISION_THRESHOLD, age_band, years_from_days
from riskloom.operators.metrics import GROUPS, PROB
from riskloom.sources.tables import KEY, LABEL


def group_levels() -> dict[str, Column]:
    """The attributes that are compared, as text, from the columns of an application table."""
    return {"CODE_GENDER": F.col("CODE_GENDER"), "NAME_FAMILY_STATUS": F.col("NAME_FAMILY_STATUS"),
            "AGE_GROUP": age_band(years_from_days("DAYS_BIRTH")).cast("int").cast("string")}


def fairness_audit(scored: DataFrame, applications: DataFrame, threshold: float = DEFAULT_DECISION_THRESHOLD) -> DataFrame:
    """Approval rates and wrong decisions for every level of each attribute, per model and sample.

    ``relative_approval`` compares a level's approval rate with that of all other
    applicants. A missing attribute is the level NULL; a ratio to nothing is NULL.
    """
    levels = F.array(*[F.struct(F.lit(name).alias("attribute"), level.alias("level")) for name, level in group_levels().items()])
    approved, good = F.col(PROB) < threshold, F.col(LABEL) == 0
    each = scored.join(applications.select(KEY, levels.alias("levels")), KEY).select(
        *GROUPS, approved.alias("approved"), good.alias("good"), F.inline("levels"))
    counts = each.groupBy(*GROUPS, "attribute", "level").agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if("approved").alias("n_approved"), F.count_if("good").alias("n_good"),
        F.count_if(F.col("good") & ~F.col("approved")).alias("good_rejected"), F.count_if(~F.col("good") & F.col("approved")).alias("bad_approved"))
    sample = Window.partitionBy(*GROUPS, "attribute")  # a row for each level
    bad = F.col("applicants") - F.col("n_good")
    rate = F.col("n_approved") / F.col("applicants")
    others = F.try_divide(F.sum("n_approved").over(sample) - F.col("n_approved"), F.sum("applicants").over(sample) - F.col("applicants"))
    return counts.select(
        *GROUPS, "attribute", "level", "applicants", (bad / F.col("applicants")).alias("default_rate"), rate.alias("approval_rate"),
        F.try_divide("good_rejected", "n_good").alias("good_rejected_rate"), F.try_divide(F.col("bad_approved"), bad).alias("bad_approved_rate"),
        F.try_divide(rate, others).alias("relative_approval"))
