"""Ordered building blocks: running totals, exact quantiles, quantile bins, top-k.

A running total over a sorted column is the one place where a naive window
(``Window.orderBy`` without ``partitionBy``) would move a whole table into a
single task. ``running_totals`` deals the rows to ranges of the ordering column, as many
as the number of rows asks for, sums within each range, and adds the totals of the
ranges before it. The range of every row is written down before it is used, so
both sums see the same borders.

Exact quantiles take two passes. A sketch brackets each wanted quantile between
two values of nearby rank; then only the values inside a bracket are told apart,
and all values between two brackets are one count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.storage import stored

ROWS_PER_RANGE = 1_000_000
SKETCH = 10_000  # a sketch is wrong by one rank in so many at most; smaller groups are ranked whole


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    descending: bool = True,
    prefix: str = "cum_",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over rows of the same key group ordered up to this row.

    ``order`` must be unique within a key group (aggregate first). With
    ``descending`` the total runs from the largest value down, so it counts the
    rows whose value is at least this row's.
    """
    rows = stored(df, "running_totals")
    ranges = 1 + rows.count() // rows_per_range
    if ranges > 1:
        rows = stored(rows.repartitionByRange(ranges, *keys, order).withColumn("_range", F.spark_partition_id()), "running_totals")
    else:
        rows = rows.withColumn("_range", F.lit(0))

    def up_to(last: int, by: list[str], column: str) -> Window:
        return Window.partitionBy(*by).orderBy(F.desc(column) if descending else F.asc(column)).rowsBetween(Window.unboundedPreceding, last)

    out = rows.select("*", *[F.sum(v).over(up_to(0, [*keys, "_range"], order)).alias(f"{prefix}{v}") for v in values])
    if ranges > 1:
        totals = rows.groupBy(*keys, "_range").agg(*[F.sum(v).alias(v) for v in values])
        before = totals.select(
            *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_range").alias("_of"),
            *[F.coalesce(F.sum(v).over(up_to(-1, keys, "_range")), F.lit(0)).alias(f"_before_{v}") for v in values])
        same = F.col("_range") == F.col("_of")
        for i, k in enumerate(keys):
            same &= F.col(k).eqNullSafe(F.col(f"_key_{i}"))
        out = out.join(before, same).withColumns({f"{prefix}{v}": F.col(f"{prefix}{v}") + F.col(f"_before_{v}") for v in values})
    return out.select(*df.columns, *[f"{prefix}{v}" for v in values])


def values_near_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """``(keys..., value, _n, _least)``: the distinct values around each quantile with their counts.

    All values between two such stretches are one row with their largest value, their
    smallest one as ``_least``, and their count, so ranks stay what they are.
    """
    v = F.col(value)
    present = df.where(v.isNotNull()).select(*keys, value)
    near = 3 / SKETCH  # more than the sketch can be wrong by, and a whole rank from SKETCH values on
    edges = [min(max(q + side * near, 0.0), 1.0) for side in (-1, 1) for q in qs]
    found = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"), F.percentile_approx(v, edges, SKETCH).alias("_edges"))
    brackets = stored(found.select(*keys, "_size", F.slice("_edges", 1, len(qs)).alias("_low"), F.slice("_edges", len(qs) + 1, len(qs)).alias("_high")),
                      "quantile_brackets")
    inside = (F.col("_size") < SKETCH) | F.exists(F.arrays_zip("_low", "_high"), lambda b: (b["_low"] <= v) & (v <= b["_high"]))
    placed = present.join(brackets, on=keys, how="inner").withColumn("_inside", inside)
    return placed.groupBy(
        *keys, F.when(F.col("_inside"), v).alias("_value"), F.when(~F.col("_inside"), F.size(F.filter("_high", lambda e: e < v))).alias("_between"),
    ).agg(F.max(v).alias(value), F.count(F.lit(1)).alias("_n"), F.min(v).alias("_least")).drop("_value", "_between")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Linear-interpolation quantiles per key group: ``(keys..., q, quantile)``.

    The quantile at ``q`` is ``x[j] + (p - j) * (x[j+1] - x[j])`` with
    ``p = (n - 1) * q`` over the ascending non-null values, the definition of
    SQL ``percentile`` and pandas ``quantile``. Groups with no value are absent.
    """
    cum = running_totals(values_near_quantiles(df, keys, value, qs), keys, value, ["_n"], descending=False, prefix="_cum")
    # The position (n - 1) * q is taken from whole numbers: 0.7 as a double would land just below it.
    exact = [Fraction(q).limit_denominator(10**6) for q in qs]
    qarr = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.lit(e.numerator).alias("up"), F.lit(e.denominator).alias("down"))
                     for q, e in zip(qs, exact)])
    totals = cum.groupBy(*keys).agg(F.max("_cum_n").alias("_total"))
    probes = (
        cum.join(totals, on=keys, how="inner")
        .withColumn("_at", F.explode(qarr))
        .withColumn("_q", F.col("_at.q"))
        .withColumn("_p", (F.col("_total") - 1) * F.col("_at.up") / F.col("_at.down"))
        .withColumn("_j0", F.floor("_p"))
        .withColumn("_j1", F.ceil("_p"))
        .withColumn("_start", F.col("_cum_n") - F.col("_n"))
    )
    hit0 = (F.col("_j0") >= F.col("_start")) & (F.col("_j0") < F.col("_cum_n"))
    hit1 = (F.col("_j1") >= F.col("_start")) & (F.col("_j1") < F.col("_cum_n"))
    v = F.when(F.col("_least") == F.col(value), F.col(value)).otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    picked = probes.where(hit0 | hit1).select(
        *keys,
        "_q",
        "_p",
        "_j0",
        F.when(hit0, v).alias("_x0"),
        F.when(hit1, v).alias("_x1"),
    )
    agg = picked.groupBy(*keys, "_q").agg(
        F.max("_x0").alias("_x0"), F.max("_x1").alias("_x1"), F.first("_p").alias("_p"), F.first("_j0").alias("_j0")
    )
    return agg.select(
        *keys,
        F.col("_q").alias("q"),
        (F.col("_x0") + (F.col("_p") - F.col("_j0")) * (F.col("_x1") - F.col("_x0"))).alias("quantile"),
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles of bounded rank error (about ``1 / accuracy`` of the count), one sketch per group."""
    arr = F.percentile_approx(value, [float(q) for q in qs], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(arr.alias("_qs"))
    return agg.select(
        *keys,
        F.posexplode(F.col("_qs")).alias("_i", "quantile"),
    ).select(*keys, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "quantile")


def quantile_bins(
    df: DataFrame,
    keys: list[str],
    value: str,
    q: int = 10,
    approximate: bool = False,
    accuracy: int = 10000,
    bin_col: str = "bin",
) -> DataFrame:
    """Right-closed bins 1..q at the group's quantile edges (the minimum falls in bin 1).

    Bin ``b`` holds ``e[b-1] < x <= e[b]``; equal values always share a bin.
    Groups whose edges are not strictly increasing are dropped, as a cut with
    an empty bin is undefined.
    """
    qs = [k / q for k in range(q + 1)]
    edges = (
        approx_quantiles(df, keys, value, qs, accuracy) if approximate else exact_quantiles(df, keys, value, qs)
    )
    per_group = edges.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("q", "quantile"))).alias("_e"))
    per_group = per_group.select(*keys, F.transform("_e", lambda s: s["quantile"]).alias("_edges"))
    strictly = F.forall(
        F.sequence(F.lit(1), F.lit(q)), lambda i: F.element_at("_edges", i + 1) > F.element_at("_edges", i)
    )
    per_group = per_group.where((F.size("_edges") == q + 1) & strictly)
    inner = F.slice("_edges", 2, q - 1)
    x = F.col(value)
    b = F.lit(1) + F.size(F.filter(inner, lambda e: e < x))
    return df.join(per_group, on=keys, how="inner").withColumn(bin_col, b.cast("int")).drop("_edges")


def top_k(df: DataFrame, by: Column | str, k: int, per: list[str] | None = None,
          tie: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The ``k`` largest rows by ``by`` (overall or per group), with a 1-based rank.

    Ties are broken by the ``tie`` columns ascending, so the result is stable.
    """
    by = F.col(by) if isinstance(by, str) else by
    order = [by.desc_nulls_last(), *[F.col(t).asc() for t in (tie or [])]]
    w = Window.partitionBy(*(per or [])).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
