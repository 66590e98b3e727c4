"""Profiles of the application table.

Each profile is a fixed number of scans whatever the number of columns:
per-column statistics come from one wide ``agg`` (one output row) or from a
long (column, value) form grouped by column, never from a loop of queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import EMPLOYMENT_SENTINEL, UNKNOWN_LEVEL, quoted, sql_literal, years_from_days
from riskloom.operators.cleaning import _long_numeric, numeric_columns, q, string_columns
from riskloom.operators.metrics import equal_width_histogram
from riskloom.operators.ordering import approx_quantiles, exact_quantiles, top_k
from riskloom.sources.tables import KEY, LABEL

SUMMARY_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH", "DAYS_EMPLOYED",
                   "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "CNT_FAM_MEMBERS", "CNT_CHILDREN"]
HISTOGRAM_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
                     "DAYS_EMPLOYED", "CNT_CHILDREN", "CNT_FAM_MEMBERS"]
CATEGORY_COLUMNS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE",
                    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE"]


def _is_missing(df: DataFrame, c: str):
    t = df.schema[c].dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return q(c).isNull() | F.isnan(q(c))
    return q(c).isNull()


def _missing_sql(df: DataFrame, c: str) -> str:
    """SQL text of ``_is_missing``."""
    t = df.schema[c].dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return f"({quoted(c)} IS NULL OR isnan({quoted(c)}))"
    return f"({quoted(c)} IS NULL)"


def _one_row_to_long(df: DataFrame, exprs: dict[str, list], names: list[str]) -> DataFrame:
    """Aggregate ``exprs`` (column -> list of aggregates, as Columns or SQL text) in one
    pass, then one row per column."""
    flat = []
    for i, (c, aggs) in enumerate(exprs.items()):
        for j, a in enumerate(aggs):
            flat.append(F.expr(f"{a} AS _{i}_{j}") if isinstance(a, str) else a.alias(f"_{i}_{j}"))
    row = df.agg(*flat)
    structs = [
        "named_struct('column', " + sql_literal(c) + "".join(
            f", {sql_literal(names[j])}, _{i}_{j}" for j in range(len(aggs))) + ")"
        for i, (c, aggs) in enumerate(exprs.items())
    ]
    return row.selectExpr(f"explode(array({', '.join(structs)})) AS _r").select("_r.*")


def schema_profile(df: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Type and role of each column in table order, with the row count."""
    meta = []
    for i, f in enumerate(df.schema.fields, start=1):
        role = "key" if f.name == key else "label" if f.name == label else (
            "categorical" if isinstance(f.dataType, T.StringType) else "numeric")
        meta.append(F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                             F.lit(role).alias("role"), F.lit(i).alias("position")))
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.explode(F.array(*meta)).alias("_m"), "n_rows").select(
        "_m.*", "n_rows")


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the window over those few rows gives the total.
    return counts.select(label, "n", (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("pct"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Columns with a missing value, most missing first (rank ties by name)."""
    cols = df.columns
    per = _one_row_to_long(df, {c: [f"CAST(sum(CASE WHEN {_missing_sql(df, c)} THEN 1 ELSE 0 END) AS BIGINT)",
                                    "count(1)"] for c in cols}, ["missing_count", "_n"])
    per = per.where(F.col("missing_count") > 0).select(
        "column", "missing_count", (F.col("missing_count") / F.col("_n")).alias("missing_pct"))
    return top_k(per, "missing_count", len(cols), tie=["column"])


def numeric_summary(df: DataFrame, cols: list[str] = SUMMARY_COLUMNS, approximate: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column over its non-missing values."""
    present = [c for c in cols if c in df.columns]
    long = _long_numeric(df, present).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qfun = (lambda d, k, v, qs: approx_quantiles(d, k, v, qs, accuracy)) if approximate else exact_quantiles
    qs = qfun(long, ["column"], "value", [0.25, 0.5, 0.75])
    piv = qs.groupBy("column").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("quantile"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("quantile"))).alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in present], "column string")
    out = names.join(moments, "column", "left").join(piv, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def class_histogram(df: DataFrame, cols: list[str] = HISTOGRAM_COLUMNS, label: str = LABEL, bins: int = 40,
                    trim: float = 0.99) -> DataFrame:
    """Per column and class: values up to the class's ``trim`` quantile in ``bins`` equal bins."""
    present = [c for c in cols if c in df.columns]
    long = df.select(
        q(label).alias(label),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("double").alias("value"))
                            for c in present])).alias("_kv"),
    ).select("_kv.column", label, "_kv.value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    p = exact_quantiles(long, ["column", label], "value", [trim]).select("column", label, F.col("quantile").alias("_p"))
    kept = long.join(F.broadcast(p), on=["column", label], how="inner").where(F.col("value") <= F.col("_p")).drop("_p")
    return equal_width_histogram(kept, ["column", label], "value", bins)


def age_summary(df: DataFrame) -> DataFrame:
    age = years_from_days("DAYS_BIRTH")
    return df.where(q("DAYS_BIRTH").isNotNull()).agg(
        F.min(age).alias("min_age"), F.max(age).alias("max_age"), F.avg(age).alias("mean_age"))


def sentinel_audit(df: DataFrame, sentinel: int = EMPLOYMENT_SENTINEL, level: str = UNKNOWN_LEVEL) -> DataFrame:
    """Rows holding the employment sentinel, and rows of each string column equal to the placeholder."""
    exprs = {"DAYS_EMPLOYED": [F.lit(str(sentinel)), F.sum(F.when(q("DAYS_EMPLOYED") == sentinel, 1).otherwise(0))]}
    for c in string_columns(df):
        exprs[c] = [F.lit(level), F.sum(F.when(q(c) == F.lit(level), 1).otherwise(0))]
    per = _one_row_to_long(df, {c: [*e, F.count(F.lit(1))] for c, e in exprs.items()}, ["sentinel", "n", "_rows"])
    per = per.withColumn("n", F.col("n").cast("long"))
    return per.where(F.col("n") > 0).select("column", "sentinel", "n",
                                            (F.lit(100.0) * F.col("n") / F.col("_rows")).alias("pct"))


def target_correlation(df: DataFrame, label: str = LABEL, exclude: tuple[str, ...] = (LABEL,)) -> DataFrame:
    """|Pearson r| of each numeric column with the label over the rows where the column is present.

    The table is unpivoted to (column, x, y) inside the scan stage and grouped by
    column, so the aggregate has four co-moment functions (``regr_sxy`` and
    friends, which skip NULL pairs and leave a constant column NULL) whatever the
    number of columns; partial aggregation leaves one row per column and task.
    """
    cols = [c for c in numeric_columns(df) if c not in exclude]
    pairs = ", ".join(
        f"named_struct('column', {sql_literal(c)}, 'x', CASE WHEN NOT {_missing_sql(df, c)} "
        f"THEN CAST({quoted(c)} AS DOUBLE) END)" for c in cols)
    long = df.selectExpr(f"CAST({quoted(label)} AS DOUBLE) AS _y", f"explode(array({pairs})) AS _kv").selectExpr(
        "_kv.column AS column", "_kv.x AS _x", "_y")
    per = long.groupBy("column").agg(
        F.expr("regr_sxy(_y, _x)").alias("sxy"), F.expr("regr_sxx(_y, _x)").alias("sxx"),
        F.expr("regr_syy(_y, _x)").alias("syy"), F.expr("regr_count(_y, _x)").alias("cnt"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    per = names.join(per, "column", "left")
    r = F.when((F.col("cnt") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.abs(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    out = per.select(F.col("column").alias("feature"), r.alias("abs_corr"))
    return top_k(out, "abs_corr", len(cols), tie=["feature"])


def rate_by_category(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS, label: str = LABEL, k: int = 8) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    long = df.select(
        q(label).alias(label),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).alias("level")) for c in present])).alias("_kv"),
    ).select("_kv.column", "_kv.level", label).where(F.col("level").isNotNull())
    agg = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"),
                                              F.avg(F.col(label).cast("double")).alias("default_rate"))
    return top_k(agg, "default_rate", k, per=["column"], tie=["level"]).drop("rank")


def non_finite_audit(df: DataFrame) -> DataFrame:
    """NaN, infinity and NULL counts of every numeric column (raw table, NaN not yet converted)."""
    exprs = {}
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.NumericType):
            continue
        c = q(f.name)
        frac = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        nan = F.sum(F.when(F.isnan(c), 1).otherwise(0)) if frac else F.lit(0)
        inf = F.sum(F.when(F.abs(c) == F.lit(float("inf")), 1).otherwise(0)) if frac else F.lit(0)
        exprs[f.name] = [nan.cast("long"), inf.cast("long"), F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("long")]
    return _one_row_to_long(df, exprs, ["n_nan", "n_inf", "n_null"])


def missing_cells(df: DataFrame) -> DataFrame:
    """Row count, missing cells over all columns and mean label, as one row."""
    miss = sum((F.when(_is_missing(df, c), 1).otherwise(0) for c in df.columns), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(miss).cast("long").alias("missing_cells"),
                  F.avg(F.col(LABEL).cast("double")).alias("default_rate"))
