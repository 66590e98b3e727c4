"""Per-applicant rollups of the history tables and their attachment to applicants.

Each rollup is one ``groupBy(SK_ID_CURR).agg(...)``: Spark plans it as a
partial aggregate before the shuffle and a final one after, so the shuffle
carries one row per applicant and map task, whatever the skew of the table
(one bulk account may own a tenth of all instalments). Conditional counts
are ``count_if`` style sums, never per-group Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import nan_to_null, ratio
from riskloom.operators.features import payment_deltas
from riskloom.sources.tables import KEY


@dataclass(frozen=True)
class Measure:
    """One output column of a rollup: ``kind`` is count, count_if, sum, mean or max."""

    name: str
    kind: str
    source: str | None = None
    predicate: Callable[[], Column] | None = None
    cast: str | None = None

    def column(self) -> Column:
        src = F.col(self.source) if self.source else None
        if self.kind == "count":
            c = F.count(src)
        elif self.kind == "count_if":
            c = F.sum(F.when(self.predicate(), 1).otherwise(0))
        elif self.kind == "sum":
            # A sum of nothing is 0, so a later ratio sees a number.
            c = F.coalesce(F.sum(nan_to_null(src)), F.lit(0))
        elif self.kind == "mean":
            c = F.avg(nan_to_null(src))
        elif self.kind == "max":
            c = F.max(src if self.cast == "long" else nan_to_null(src))
        else:
            raise ValueError(f"unknown measure kind {self.kind}")
        if self.kind in ("count", "count_if"):
            c = c.cast("long")
        elif self.cast:
            c = c.cast(self.cast)
        return c.alias(self.name)


def rollup_history(df: DataFrame, measures: list[Measure],
                   derived: dict[str, Callable[[], Column]] | None = None, key: str = KEY) -> DataFrame:
    """Group by ``key``, compute the measures, then add ratios of them."""
    out = df.groupBy(key).agg(*[m.column() for m in measures])
    if derived:
        out = out.select("*", *[v().alias(k) for k, v in derived.items()])
    return out


def partial_rollup(df: DataFrame, measures: list[Measure], key: str = KEY) -> DataFrame:
    """One row per ``key`` from which, with those of other rows, the measures of all rows follow.

    Every measure keeps its column, but a mean is kept as its sum and its number of values.
    """
    columns = []
    for m in measures:
        if m.kind == "mean":
            value = nan_to_null(F.col(m.source))
            columns += [F.sum(value).cast("double").alias(f"{m.name}_SUM"), F.count(value).alias(f"{m.name}_N")]
        else:
            columns.append(m.column())
    return df.groupBy(key).agg(*columns)


def merge_partials(partials: DataFrame, measures: list[Measure], key: str = KEY) -> DataFrame:
    """One partial row per ``key`` from several."""
    columns = []
    for m in measures:
        names = [f"{m.name}_SUM", f"{m.name}_N"] if m.kind == "mean" else [m.name]
        columns += [(F.max(n) if m.kind == "max" else F.sum(n)).cast(partials.schema[n].dataType).alias(n) for n in names]
    return partials.groupBy(key).agg(*columns)


def finish_rollup(partials: DataFrame, measures: list[Measure],
                  derived: dict[str, Callable[[], Column]] | None = None, key: str = KEY) -> DataFrame:
    """The table that ``rollup_history`` makes of all rows behind the partial ones."""
    out = partials.select(key, *[F.try_divide(f"{m.name}_SUM", f"{m.name}_N").alias(m.name) if m.kind == "mean" else m.name for m in measures])
    return out.select("*", *[v().alias(k) for k, v in (derived or {}).items()])


def _is(col: str, value: str) -> Callable[[], Column]:
    return lambda: F.col(col).eqNullSafe(F.lit(value))


BUREAU_MEASURES = [
    Measure("BUREAU_LOAN_COUNT", "count", "SK_ID_BUREAU"),
    Measure("BUREAU_ACTIVE_LOANS", "count_if", predicate=_is("CREDIT_ACTIVE", "Active")),
    Measure("BUREAU_CLOSED_LOANS", "count_if", predicate=_is("CREDIT_ACTIVE", "Closed")),
    Measure("BUREAU_AVG_DAYS_CREDIT", "mean", "DAYS_CREDIT"),
    Measure("BUREAU_MAX_DAYS_CREDIT", "max", "DAYS_CREDIT", cast="long"),
    Measure("BUREAU_AVG_CREDIT_ENDDATE", "mean", "DAYS_CREDIT_ENDDATE"),
    Measure("BUREAU_TOTAL_AMT_CREDIT", "sum", "AMT_CREDIT_SUM", cast="double"),
    Measure("BUREAU_AVG_AMT_CREDIT", "mean", "AMT_CREDIT_SUM"),
    Measure("BUREAU_TOTAL_AMT_DEBT", "sum", "AMT_CREDIT_SUM_DEBT", cast="double"),
    Measure("BUREAU_TOTAL_AMT_OVERDUE", "sum", "AMT_CREDIT_SUM_OVERDUE", cast="double"),
    Measure("BUREAU_AVG_DAYS_OVERDUE", "mean", "CREDIT_DAY_OVERDUE"),
    Measure("BUREAU_MAX_DAYS_OVERDUE", "max", "CREDIT_DAY_OVERDUE", cast="long"),
    Measure("BUREAU_COUNT_PROLONGED", "sum", "CNT_CREDIT_PROLONG", cast="long"),
]
BUREAU_DERIVED = {
    "BUREAU_DEBT_TO_CREDIT_RATIO": lambda: ratio("BUREAU_TOTAL_AMT_DEBT", "BUREAU_TOTAL_AMT_CREDIT"),
    "BUREAU_ACTIVE_LOAN_RATIO": lambda: ratio("BUREAU_ACTIVE_LOANS", "BUREAU_LOAN_COUNT"),
}

PREVIOUS_MEASURES = [
    Measure("PREV_APPLICATION_COUNT", "count", "SK_ID_PREV"),
    Measure("PREV_APPROVED_COUNT", "count_if", predicate=_is("NAME_CONTRACT_STATUS", "Approved")),
    Measure("PREV_REFUSED_COUNT", "count_if", predicate=_is("NAME_CONTRACT_STATUS", "Refused")),
    Measure("PREV_AVG_AMT_CREDIT", "mean", "AMT_CREDIT"),
    Measure("PREV_MAX_AMT_CREDIT", "max", "AMT_CREDIT", cast="double"),
    Measure("PREV_AVG_AMT_ANNUITY", "mean", "AMT_ANNUITY"),
    Measure("PREV_AVG_DAYS_DECISION", "mean", "DAYS_DECISION"),
    Measure("PREV_AVG_DAYS_LAST_DUE", "mean", "DAYS_LAST_DUE"),
    Measure("PREV_COUNT_CONSUMER_LOANS", "count_if", predicate=_is("NAME_CONTRACT_TYPE", "Consumer loans")),
    Measure("PREV_COUNT_CASH_LOANS", "count_if", predicate=_is("NAME_CONTRACT_TYPE", "Cash loans")),
    Measure("PREV_COUNT_REVOLVING", "count_if", predicate=_is("NAME_CONTRACT_TYPE", "Revolving loans")),
]
PREVIOUS_DERIVED = {
    "PREV_APPROVAL_RATE": lambda: ratio("PREV_APPROVED_COUNT", "PREV_APPLICATION_COUNT"),
    "PREV_REFUSAL_RATE": lambda: ratio("PREV_REFUSED_COUNT", "PREV_APPLICATION_COUNT"),
}

INSTALLMENT_MEASURES = [
    Measure("INST_COUNT", "count", "SK_ID_PREV"),
    Measure("INST_AVG_DELAY_DAYS", "mean", "PAYMENT_DELAY_DAYS"),
    Measure("INST_MAX_DELAY_DAYS", "max", "PAYMENT_DELAY_DAYS", cast="double"),
    Measure("INST_COUNT_LATE_PAYMENTS", "count_if", predicate=lambda: F.col("PAYMENT_DELAY_DAYS") > 0),
    Measure("INST_AVG_SHORTFALL", "mean", "PAYMENT_SHORTFALL"),
    Measure("INST_MAX_SHORTFALL", "max", "PAYMENT_SHORTFALL", cast="double"),
    Measure("INST_TOTAL_SHORTFALL", "sum", "PAYMENT_SHORTFALL", cast="double"),
]
INSTALLMENT_DERIVED = {"INST_LATE_PAYMENT_RATE": lambda: ratio("INST_COUNT_LATE_PAYMENTS", "INST_COUNT")}

# Columns of the lighter feature set that each rollup keeps.
COMPACT_COLUMNS = {
    "bureau": ["BUREAU_LOAN_COUNT", "BUREAU_ACTIVE_LOANS", "BUREAU_TOTAL_AMT_CREDIT", "BUREAU_TOTAL_AMT_DEBT",
               "BUREAU_TOTAL_AMT_OVERDUE", "BUREAU_AVG_DAYS_OVERDUE", "BUREAU_MAX_DAYS_OVERDUE",
               "BUREAU_DEBT_TO_CREDIT_RATIO"],
    "previous": ["PREV_APPLICATION_COUNT", "PREV_APPROVED_COUNT", "PREV_REFUSED_COUNT", "PREV_AVG_AMT_CREDIT",
                 "PREV_APPROVAL_RATE", "PREV_REFUSAL_RATE"],
    "installments": ["INST_COUNT", "INST_AVG_DELAY_DAYS", "INST_MAX_DELAY_DAYS", "INST_COUNT_LATE_PAYMENTS",
                     "INST_AVG_SHORTFALL", "INST_TOTAL_SHORTFALL", "INST_LATE_PAYMENT_RATE"],
}


def bureau_rollup(bureau: DataFrame) -> DataFrame:
    """External credit history per applicant: 15 columns."""
    return rollup_history(bureau, BUREAU_MEASURES, BUREAU_DERIVED)


def previous_rollup(previous: DataFrame) -> DataFrame:
    """Earlier applications per applicant: 13 columns."""
    return rollup_history(previous, PREVIOUS_MEASURES, PREVIOUS_DERIVED)


def installment_rollup(installments: DataFrame) -> DataFrame:
    """Repayment behaviour per applicant over signed delays and shortfalls: 8 columns."""
    return rollup_history(payment_deltas(installments), INSTALLMENT_MEASURES, INSTALLMENT_DERIVED)


def attach_history(df: DataFrame, rollups: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join each rollup on ``key`` and set every NULL in the joined columns to 0.

    The row count of ``df`` is kept, as every rollup has one row per key. The
    three rollups share the key, so after the first join the others reuse
    its hash partitioning (or are broadcast when AQE measures them small).
    """
    out = df
    joined: list[str] = []
    for r in rollups:
        cols = [c for c in r.columns if c != key]
        joined.extend(cols)
        out = out.join(r, on=key, how="left")
    fill = [F.coalesce(F.col(c), F.lit(0)).cast(out.schema[c].dataType).alias(c) for c in joined]
    return out.select(*[F.col(f"`{c}`") for c in df.columns], *fill)


def history_features(bureau: DataFrame, previous: DataFrame, installments: DataFrame,
                     profile: str = "full") -> list[DataFrame]:
    rollups = [bureau_rollup(bureau), previous_rollup(previous), installment_rollup(installments)]
    if profile == "compact":
        names = ["bureau", "previous", "installments"]
        rollups = [r.select(KEY, *COMPACT_COLUMNS[n]) for r, n in zip(rollups, names)]
    return rollups
