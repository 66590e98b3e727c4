"""Exact-size stratified train/test split and class weights.

Which rows go to test depends only on the key, the class and the seed: rows
are ordered by ``xxhash64(key, seed)`` within their class and the first
``quota`` rows of each class are the test side. Ranking a whole class with a
window would put every row of a class in one task, so the hash range is cut
into 65,536 buckets: per (class, bucket) counts form a small table, a running
total over it finds the one bucket per class that the quota boundary falls
in, and only the rows of that bucket are ranked.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import KEY, LABEL

SEED = 42
TEST_SIZE = 0.2
HASH_BUCKET_BITS = 16


def class_quotas(counts: dict[int, int], test_size: float = TEST_SIZE) -> dict[int, int]:
    """Test rows per class: floor share, then one more for the largest remainders.

    The total is ``ceil(test_size * n)``; remainder ties go to the larger class.
    """
    share = Fraction(str(test_size))  # exact, so that equal remainders tie
    total = math.ceil(share * sum(counts.values()))
    base = {c: math.floor(share * k) for c, k in counts.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (base[c] - share * counts[c], -counts[c], c))
    for c in order[: max(left, 0)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str = KEY, label: str = LABEL, test_size: float = TEST_SIZE,
                     seed: int = SEED, split_col: str = "split") -> DataFrame:
    """Adds ``split`` = 'test' / 'train' with exact per-class test counts."""
    counts = {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}
    quotas = class_quotas(counts, test_size)
    spark = df.sparkSession
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()], f"{label} long, _quota long")

    h = F.xxhash64(F.col(key), F.lit(seed))
    shift = 64 - HASH_BUCKET_BITS
    hashed = df.withColumn("_h", h).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2 ** 63))), shift).cast("int"))
    # Per (class, bucket) counts: at most 2^16 rows per class, whatever the table size.
    buckets = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("_cum", F.sum("_n").over(w)).join(F.broadcast(quota_df), label, "inner")
    buckets = buckets.withColumn("_before", F.col("_cum") - F.col("_n"))
    boundary = buckets.where((F.col("_before") < F.col("_quota")) & (F.col("_cum") >= F.col("_quota"))).select(
        label, F.col("_b").alias("_bb"), F.col("_before").alias("_bbefore"), "_quota")
    marked = hashed.join(F.broadcast(quota_df), label, "inner").join(
        F.broadcast(boundary.drop("_quota")), label, "left")
    in_boundary = F.col("_b") == F.col("_bb")
    rank_w = Window.partitionBy(label, "_b").orderBy("_h", key)
    edge = marked.where(in_boundary).withColumn("_r", F.row_number().over(rank_w)).select(
        *df.columns, (F.col("_bbefore") + F.col("_r") <= F.col("_quota")).alias("_test"))
    rest = marked.where(~in_boundary | F.col("_bb").isNull()).select(
        *df.columns, (F.col("_bb").isNotNull() & (F.col("_b") < F.col("_bb"))).alias("_test"))
    return edge.unionByName(rest).withColumn(split_col, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def split_summary(split: DataFrame, label: str = LABEL, split_col: str = "split") -> DataFrame:
    return split.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("defaults")
    ).withColumn("default_rate", F.col("defaults") / F.col("n"))


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced (n / (2 n_c)) and positive-scaling (negatives / positives) weights per class."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_train"))
    every = Window.partitionBy()
    total = F.sum("n_train").over(every)
    neg = F.max(F.when(F.col(label) == 0, F.col("n_train"))).over(every)
    pos = F.max(F.when(F.col(label) == 1, F.col("n_train"))).over(every)
    return counts.select(
        label, "n_train",
        (total / (F.lit(2.0) * F.col("n_train"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, neg / pos).otherwise(F.lit(1.0)).alias("scale_pos_weight"),
    )


def with_weights(train: DataFrame, scheme: str = "balanced", label: str = LABEL, weight_col: str = "weight") -> DataFrame:
    """Attach the per-class weight of ``scheme`` to every training row (a two-row broadcast)."""
    w = class_weights(train, label).select(label, F.col(f"{scheme}_weight" if scheme == "balanced" else
                                                         "scale_pos_weight").alias(weight_col))
    return train.join(F.broadcast(w), label, "inner")
