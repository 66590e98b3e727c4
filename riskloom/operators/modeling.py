"""Model pipelines: feature preparation stages, the two classifiers and their reports.

A fitted model is a ``PipelineModel`` whose stages hold everything learned
from the training rows: cleaning statistics, the ordered feature list, the
standardization statistics and the classifier. Scoring new rows is
``model.transform(df)``, the same plan in batch and in a stream.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import double_literal, finite_or_zero_sql, quoted
from riskloom.operators.cleaning import LEVELS, _StateParams, numeric_columns
from riskloom.operators.features import application_features
from riskloom.sources.tables import KEY, LABEL

FEATURES_COL = "features"
INVERSE_STRENGTH = 0.01
MAX_ITER_LOGISTIC = 1000


class FeatureModel(Transformer, _StateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the engineered application features of a profile (``full`` or ``compact``)."""

    @keyword_only
    def __init__(self, state: str = '{"profile": "full"}'):
        super().__init__()
        self._set(state=state)

    def _transform(self, df: DataFrame) -> DataFrame:
        return application_features(df, json.loads(self.getOrDefault(self.state))["profile"])


class PrepareModel(Transformer, _StateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Exactly the training feature columns, in order, as finite doubles (absent ones 0).

    Other columns pass through in front of them, so keys and labels survive.

    With standardization statistics it also centres and scales each column
    (population std; a column with std 0 stays 0).
    """

    @keyword_only
    def __init__(self, state: str = "{}"):
        super().__init__()
        self._set(state=state)

    def features(self) -> list[str]:
        return json.loads(self.getOrDefault(self.state))["features"]

    def _transform(self, df: DataFrame) -> DataFrame:
        s = json.loads(self.getOrDefault(self.state))
        feats = s["features"]
        scale = s.get("scale")
        have = set(df.columns)
        fset = set(feats)
        keep = [quoted(c) for c in df.columns if c not in fset]
        cols = []
        for i, c in enumerate(feats):
            x = finite_or_zero_sql(c) if c in have else "0.0D"
            if scale:
                mean, std = scale[i]
                x = "0.0D" if not std else f"(({x}) - {double_literal(mean)}) / {double_literal(std)}"
            cols.append(f"{x} AS {quoted(c)}")
        return df.selectExpr(*keep, *cols)


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric columns other than the key and the label, in table order."""
    return [c for c in numeric_columns(df) if c not in (KEY, LABEL)]


def population_stats(df: DataFrame, cols: list[str]) -> list[tuple[float, float]]:
    """Mean and population std of each column (non-finite values as 0).

    The columns are unpivoted to (index, value) inside the scan stage and grouped
    by index, so the aggregate has two functions however many columns there are;
    the result is one small row per column.
    """
    if not cols:
        return []
    pairs = ", ".join(f"named_struct('i', {i}, 'v', {finite_or_zero_sql(c)})" for i, c in enumerate(cols))
    long = df.selectExpr(f"inline(array({pairs}))")
    rows = long.groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    got = {int(r["i"]): (float(r["m"] or 0.0), float(r["s"] or 0.0)) for r in rows}
    return [got.get(i, (0.0, 0.0)) for i in range(len(cols))]


def prepare_stage(df: DataFrame, standardize: bool) -> PrepareModel:
    feats = feature_columns(df)
    state = {"features": feats}
    if standardize:
        state["scale"] = population_stats(df, feats)
    return PrepareModel(state=json.dumps(state))


def vector_stages(df: DataFrame, standardize: bool) -> list[Transformer]:
    """The stages that turn cleaned rows into ``features``: all numeric columns, then the level vector.

    Standardized levels are divided by their deviation but not centred, which would fill
    their zeros; the model's intercept takes up the difference.
    """
    prepared, levels = prepare_stage(df, standardize), []
    if LEVELS in df.columns and standardize:
        levels = [StandardScaler(inputCol=LEVELS, outputCol="scaled_levels", withMean=False).fit(df)]
    last = ["scaled_levels" if levels else LEVELS] if LEVELS in df.columns else []
    return [prepared, *levels, assembler([*prepared.features(), *last])]


def assembler(feats: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=feats, outputCol=FEATURES_COL, handleInvalid="keep")


def logistic(n_weight: float, c: float = INVERSE_STRENGTH, max_iter: int = MAX_ITER_LOGISTIC,
             weight_col: str = "weight") -> LogisticRegression:
    """L2 logistic regression whose penalty matches ``C`` on a summed weighted loss.

    MLlib averages the weighted loss, so ``regParam = 1 / (C * sum of weights)``.
    """
    return LogisticRegression(featuresCol=FEATURES_COL, labelCol=LABEL, weightCol=weight_col,
                              regParam=1.0 / (c * n_weight), elasticNetParam=0.0, standardization=False,
                              maxIter=max_iter, tol=1e-9)


def probability(df: DataFrame, out: str = "prob") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col("probability")).getItem(1))


def split_counts(spark, model_path: str) -> DataFrame:
    """``(feature_index, splits)``: inner nodes per feature over all trees of a saved ensemble."""
    nodes = spark.read.parquet(f"{model_path}/data")
    return nodes.where(F.col("nodeData.leftChild") >= 0).groupBy(
        F.col("nodeData.split.featureIndex").alias("feature_index")).agg(F.count(F.lit(1)).alias("splits"))


def coefficient_table(spark, coefficients, feats: list[str]) -> DataFrame:
    rows = [(f, float(c)) for f, c in zip(feats, coefficients.toArray())]
    return spark.createDataFrame(rows, "feature string, coefficient double")
