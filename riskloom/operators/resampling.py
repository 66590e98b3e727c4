"""Whether one model beats another by more than chance: resampled gains in AUC and KS.

Applicants with the same outcome and, to a thousandth, the same two scores can't be
told apart by a resample, so they are counted once and drawn together. A resample then costs the
same however many applicants there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.metrics import PROB, curve_summary
from riskloom.sources.tables import KEY, LABEL

GRID = 1000
DRAWS = 2000
INTERVAL = (0.025, 0.975)


def separation(score: np.ndarray, label: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """AUC (ties half) and KS of cells with a ``score`` from 0 to GRID, an outcome and a count; NaN for a single class."""
    bad, good = (np.bincount(score, times * (label == c), minlength=GRID + 1)[::-1] for c in (1, 0))
    if not bad.sum() or not good.sum():
        return np.nan, np.nan
    caught, lost = bad.cumsum() / bad.sum(), good.cumsum() / good.sum()
    seen = (bad + good) > 0
    return float(((caught - bad / bad.sum() / 2) * good).sum() / good.sum()), float((caught - lost)[seen].max())


def gain_intervals(scored: DataFrame, baseline: str = "logit_v1", draws: int = DRAWS) -> DataFrame:
    """(model, metric, n, gain, low, high): gains over ``baseline`` in points, with 95 % intervals.

    ``scored`` (key, model, prob, label) holds one row per applicant and model. Both models
    are judged on the applicants they have in common. The gain is exact; the interval comes
    from ``draws`` resamples of as many applicants, each drawn by its own seed, so reruns agree.
    All three are NULL where the sample has a single class.
    """
    spark = scored.sparkSession
    old = scored.where(F.col("model") == baseline).select(KEY, F.col(PROB).alias("old"))
    pairs = scored.where(F.col("model") != baseline).select(KEY, "model", LABEL, F.col(PROB).alias("new")).join(old, KEY)
    sides = pairs.select("model", LABEL, F.expr("inline(array(struct('new' AS side, new AS prob), struct('old' AS side, old AS prob)))"))
    exact = curve_summary(sides, ["model", "side"]).groupBy("model").agg(
        F.max("n").alias("n"), *[(100 * (F.max(F.when(F.col("side") == "new", F.col(m))) - F.max(F.when(F.col("side") == "old", F.col(m))))).alias(m)
                                 for m in ("auc", "ks")])

    def cell(score: str) -> Column:
        return F.least(F.greatest(F.floor(F.col(score) * GRID), F.lit(0)), F.lit(GRID)).cast("int").alias(score)

    # At most two million cells for a model, whatever the number of applicants.
    cells = pairs.groupBy("model", F.col(LABEL).cast("int").alias("label"), cell("new"), cell("old")).count().orderBy("model", "label", "new", "old").toPandas()
    shared = spark.sparkContext.broadcast(cells)

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for model, c in shared.value.groupby("model"):
                n, label, new, old = (c[k].to_numpy() for k in ("count", "label", "new", "old"))
                base = np.subtract(separation(new, label, n), separation(old, label, n))
                for seed in batch["id"]:
                    drawn = np.random.default_rng(int(seed)).multinomial(n.sum(), n / n.sum())
                    moved = np.subtract(separation(new, label, drawn), separation(old, label, drawn)) - base
                    rows += [(model, metric, 100 * m) for metric, m in zip(("auc", "ks"), moved) if not np.isnan(m)]
            yield pd.DataFrame(rows, columns=["model", "metric", "moved"])

    tasks = max(spark.sparkContext.defaultParallelism, 1)
    moved = spark.range(0, draws, 1, tasks).mapInPandas(resample, "model string, metric string, moved double").groupBy("model", "metric").agg(
        *[F.percentile("moved", F.lit(q)).alias(side) for side, q in zip(("low", "high"), INTERVAL)])
    gains = exact.select("model", "n", F.expr("inline(array(struct('auc' AS metric, auc AS gain), struct('ks' AS metric, ks AS gain)))"))
    return gains.join(moved, ["model", "metric"], "left").select(
        "model", "metric", "n", "gain", (F.col("gain") + F.col("low")).alias("low"), (F.col("gain") + F.col("high")).alias("high"))
