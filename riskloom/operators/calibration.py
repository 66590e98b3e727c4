"""Scores turned into default probabilities by isotonic regression on applicants with known outcome."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import is_missing
from riskloom.operators.metrics import PROB
from riskloom.sources.tables import KEY, LABEL


def calibrate(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``calibrated_prob`` to ``scores`` (key, model, prob), learned from ``labelled`` (model, prob, label).

    Each model has its own function: of all that never fall as the score rises, the one
    closest to the outcomes by least squares. It is linear between fitted scores
    and constant beyond the first and the last. Missing scores, and those of a model without
    labelled rows, get NULL.
    """
    counts = labelled.groupBy("model", PROB).agg(F.avg(F.col(LABEL).cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    models = [r["model"] for r in counts.select("model").distinct().collect()]  # a row for each deployed model
    usable = scores.where(~is_missing(PROB))
    parts = [scores.where(is_missing(PROB) | ~F.coalesce(F.col("model").isin(models), F.lit(False))).withColumn(
        "calibrated_prob", F.lit(None).cast("double"))]
    for model in models:
        fitted = IsotonicRegression(featuresCol=PROB, labelCol="rate", weightCol="n", predictionCol="calibrated_prob").fit(
            counts.where(F.col("model") == model))
        parts.append(fitted.transform(usable.where(F.col("model") == model)))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out.select(KEY, "model", PROB, "calibrated_prob")
