"""Variables cut into tenths, and what the bins say: stability between samples, information about a label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import quoted, sql_literal
from riskloom.operators.ordering import running_totals

PARTS = 10
LEAST_SHARE = 0.0001


def unpivot(df: DataFrame, cols: list[str], keep: list[str], name: str, kind: str = "DOUBLE") -> DataFrame:
    """(keep..., name, value): one row for each of ``cols``."""
    pairs = ", ".join(f"named_struct('{name}', {sql_literal(c)}, 'value', CAST({quoted(c)} AS {kind}))" for c in cols)
    return df.selectExpr(*map(quoted, keep), f"inline(array({pairs}))")


def tenths(df: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., edges): edge k is the smallest value that at least k tenths of the present values don't exceed."""
    counts = df.where("value IS NOT NULL").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, keys, "value", ["n"], descending=False).join(
        F.broadcast(counts.groupBy(*keys).agg(F.sum("n").alias("total"))), keys)
    edges = [F.min(F.when(F.col("cum_n") * PARTS >= F.col("total") * k, F.col("value"))) for k in range(1, PARTS)]
    return cum.groupBy(*keys).agg(F.array(*edges).alias("edges"))


def bin_of(value: Column, edges: str | Column = "edges") -> Column:
    """The number of edges below a value; -1 for a missing value, 0 where a variable has no edges."""
    below = F.coalesce(F.size(F.filter(edges, lambda e: e < value)), F.lit(0))
    return F.when(value.isNull(), F.lit(-1)).otherwise(below)


def _divergence(a: Column, b: Column) -> Column:
    a, b = F.greatest(a, F.lit(LEAST_SHARE)), F.greatest(b, F.lit(LEAST_SHARE))
    return (a - b) * F.log(a / b)


def stability_index(train: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Population stability index per key between two samples (keys..., value), cut at the tenths of ``train``."""
    edges = tenths(train, keys)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.join(F.broadcast(edges), keys, "left").groupBy(*keys, bin_of(F.col("value")).alias("bin")).agg(F.count(F.lit(1)).alias(name))

    both = counts(train, "t").join(counts(batch, "b"), [*keys, "bin"], "full").fillna(0, ["t", "b"])
    sizes = both.groupBy(*keys).agg(F.sum("t").alias("n_train"), F.sum("b").alias("n_batch")).where("n_train > 0 AND n_batch > 0")
    return both.join(sizes, keys).groupBy(*keys, "n_train", "n_batch").agg(
        F.sum(_divergence(F.col("b") / F.col("n_batch"), F.col("t") / F.col("n_train"))).alias("psi"))


def bin_shares(bins: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., n, shares) of counted bins (keys..., bin, n): the share of every bin, that of missing values first."""
    parts = [F.sum(F.when(F.col("bin") == b, F.col("n")).otherwise(0)) / F.sum("n") for b in range(-1, PARTS)]
    return bins.groupBy(*keys).agg(F.sum("n").alias("n"), F.array(*parts).alias("shares"))


def shares_distance(a: str, b: str) -> Column:
    """The population stability index between two columns of bin shares."""
    return F.aggregate(F.zip_with(a, b, _divergence), F.lit(0.0), lambda total, x: total + x)


def information_value(df: DataFrame, label: str) -> DataFrame:
    """(feature, bins, iv, missing_iv) of every column but the label.

    Numbers are cut at their tenths, texts have a bin each. All values are NULL
    when one of the two classes has no row.
    """
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name != label]
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != label]
    long = unpivot(df, numbers, [label], "feature")
    binned = long.join(F.broadcast(tenths(long, ["feature"])), "feature", "left").select(
        "feature", label, F.when(F.col("value").isNotNull(), bin_of(F.col("value")).cast("string")).alias("bin"))
    if texts:
        binned = binned.unionByName(unpivot(df, texts, [label], "feature", "STRING").withColumnRenamed("value", "bin"))
    bins = binned.groupBy("feature", "bin").agg(F.count_if(F.col(label) == 0).alias("good"), F.count_if(F.col(label) == 1).alias("bad"))
    sizes = bins.groupBy("feature").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    part = F.when((F.col("all_good") > 0) & (F.col("all_bad") > 0),
                  _divergence(F.try_divide("good", "all_good"), F.try_divide("bad", "all_bad")))
    return bins.join(sizes, "feature").withColumn("part", part).groupBy("feature").agg(
        F.count(F.lit(1)).alias("bins"), F.sum("part").alias("iv"),
        F.sum(F.when(F.col("bin").isNull(), F.col("part")).otherwise(part * 0)).alias("missing_iv"))
