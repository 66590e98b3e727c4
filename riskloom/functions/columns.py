"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation; nothing evaluates in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days in a year used to turn day offsets into years.
DAYS_PER_YEAR = 365

# Value of DAYS_EMPLOYED that marks "not employed" (pensioners and the like).
EMPLOYMENT_SENTINEL = 365243

# Placeholder the source system writes for an unknown category.
UNKNOWN_LEVEL = "XNA"

# Upper edges of the age bands (years); each band is closed on the right:
# (0, 27] -> 0, (27, 35] -> 1, (35, 45] -> 2, (45, 55] -> 3, (55, 100] -> 4.
AGE_BAND_EDGES = (0.0, 27.0, 35.0, 45.0, 55.0, 100.0)

# Risk tier cuts: LOW below the first, MEDIUM below the second, HIGH above.
BATCH_TIER_CUTS = (0.15, 0.35)
SERVING_TIER_CUTS = (0.30, 0.60)

# Probability at or above which an applicant is rejected.
DEFAULT_DECISION_THRESHOLD = 0.5


def quoted(name: str) -> str:
    """A column name as a SQL identifier (backticks doubled inside)."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(x: float) -> str:
    """A finite float as an exact SQL double literal."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def sql_literal(v) -> str:
    """A Python string, int, float or bool as SQL text of the literal ``F.lit`` would make.

    Strings travel as hex-encoded UTF-8, so no character needs escaping.
    """
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v) if -(2 ** 31) <= v < 2 ** 31 else f"{v}L"
    if isinstance(v, float):
        return double_literal(v)
    if isinstance(v, str):
        return f"CAST(X'{v.encode('utf-8').hex()}' AS STRING)"
    raise TypeError(f"no SQL literal for {type(v).__name__}")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_zero_sql(name: str) -> str:
    """SQL text of ``finite_or_zero`` over one named column.

    Wide stages build hundreds of these; one parsed expression per column is
    much cheaper to construct than a tree of Column calls, and Catalyst turns
    both into the same plan.
    """
    v = f"CAST({quoted(name)} AS DOUBLE)"
    return f"CASE WHEN {v} IS NULL OR isnan({v}) OR abs({v}) = CAST('Infinity' AS DOUBLE) THEN 0.0D ELSE {v} END"


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; every other value passes unchanged."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: str | Column, fractional: bool = True) -> Column:
    """True for NULL, and also for NaN when the column is fractional."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if fractional else c.isNull()


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / (b + 1)``: the smoothed ratio every engineered rate uses.

    NULL when an operand is NULL or when ``b = -1`` (no error under ANSI mode).
    """
    return F.try_divide(col(a).cast("double"), col(b).cast("double") + F.lit(1.0))


def finite_or_zero(c: str | Column) -> Column:
    """NULL, NaN and +/-infinity become 0.0."""
    if isinstance(c, str):
        return F.expr(finite_or_zero_sql(c))
    c = c.cast("double")
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def years_from_days(c: str | Column) -> Column:
    return F.abs(col(c).cast("double")) / F.lit(float(DAYS_PER_YEAR))


def sentinel_to_null(c: str | Column, sentinel=EMPLOYMENT_SENTINEL) -> Column:
    c = col(c).cast("double")
    return F.when(c == F.lit(float(sentinel)), F.lit(None).cast("double")).otherwise(c)


def utc_day(t: str | Column) -> Column:
    """A timestamp's date in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def age_band(age_years: str | Column, edges=AGE_BAND_EDGES) -> Column:
    """Band code 0.0, 1.0, ... for right-closed bands between ``edges``; NULL outside."""
    a = col(age_years)
    expr = None
    for i in range(len(edges) - 1):
        cond = (a > F.lit(edges[i])) & (a <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr.otherwise(F.lit(None).cast("double"))


def risk_tier(prob: str | Column, cuts=BATCH_TIER_CUTS) -> Column:
    """LOW below cuts[0], MEDIUM below cuts[1], HIGH otherwise; NULL for a missing score."""
    p = col(prob)
    low, high = cuts
    return (
        F.when(is_missing(p), F.lit(None).cast("string"))
        .when(p < F.lit(low), F.lit("LOW"))
        .when(p < F.lit(high), F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def decision(prob: str | Column, threshold: float = DEFAULT_DECISION_THRESHOLD) -> Column:
    """REJECT when the score reaches the threshold, APPROVE below; NULL for a missing score."""
    p = col(prob)
    return (
        F.when(is_missing(p), F.lit(None).cast("string"))
        .when(p >= F.lit(threshold), F.lit("REJECT"))
        .otherwise(F.lit("APPROVE"))
    )


def row_mean_std(cols: list[str]) -> tuple[Column, Column, Column, Column]:
    """Mean, min, max and sample std across columns of one row, skipping missing values.

    Returns NULLs when no value is present; the std is NULL below two values.
    """
    vals = [nan_to_null(c) for c in cols]
    k = sum((F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for v in vals), F.lit(0))
    s = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    mean = F.when(k > 0, s / k)
    sq = sum((F.when(v.isNotNull(), (v - mean) * (v - mean)).otherwise(F.lit(0.0)) for v in vals), F.lit(0.0))
    std = F.when(k > 1, F.sqrt(sq / (k - 1)))
    return mean, F.least(*vals), F.greatest(*vals), std


def null_safe_sum(cols: list[str]) -> Column:
    """Row sum where a missing term counts as 0."""
    return sum((F.coalesce(nan_to_null(c), F.lit(0.0)) for c in cols), F.lit(0.0))
