"""Decision economics over a scored table: cut-off sweeps, tiers and portfolio value.

``prob >= t`` rejects. tp/fp are defaults/non-defaults rejected, fn/tn those
approved. All results come from one scan of the scored rows aggregated into
small per-group tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import BATCH_TIER_CUTS, decision, risk_tier
from riskloom.operators.metrics import GROUPS, PROB
from riskloom.sources.tables import LABEL

# Cost of approving an applicant who then defaults, and of rejecting one who would have repaid.
COST_MISSED_DEFAULT = 500_000
COST_WRONG_REJECTION = 15_000

# Cut-offs k / 100 for k = 1 .. 98.
SWEEP_STEPS = 98

# Portfolio economics: loan size, annual rate, term in years, share recovered on default.
LOAN_AMOUNT = 500_000.0
ANNUAL_RATE = 0.12
TERM_YEARS = 3
RECOVERY_RATE = 0.40

# Recommended action per risk tier.
TIER_ACTIONS = (("LOW", "Auto approve"), ("MEDIUM", "Conditional approve"), ("HIGH", "Reject"))


def _grid_cell(prob, steps: int = SWEEP_STEPS):
    """The largest k in 0..steps with k / 100 <= prob, found by exact comparison.

    ``floor(prob * 100)`` alone misplaces scores such as 0.29 (0.29 * 100 is
    28.999...), so the estimate is corrected against the decimal cut-offs.
    """
    p = F.col(prob)
    k = F.floor(p * F.lit(100.0)).cast("int")
    k = F.when((k + 1) / F.lit(100.0) <= p, k + 1).when(k / F.lit(100.0) > p, k - 1).otherwise(k)
    return F.greatest(F.lit(0), F.least(k, F.lit(steps)))


def threshold_sweep(
    scored: DataFrame,
    cost_fn: int = COST_MISSED_DEFAULT,
    cost_fp: int = COST_WRONG_REJECTION,
    steps: int = SWEEP_STEPS,
    groups: list[str] = GROUPS,
) -> DataFrame:
    """Confusion counts, loss, approval rate, recall and precision at t = k/100, k = 1..steps.

    Each row falls in one grid cell (the number of cut-offs it reaches), so the
    scan yields at most ``steps + 1`` counts per group and class; the sweep is a
    running total over that small table.
    """
    cells = scored.groupBy(*groups, _grid_cell(PROB, steps).alias("k")).agg(
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(LABEL) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    grid = cells.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.lit(steps)))
    )
    g = grid.join(cells, on=[*groups, "k"], how="left").fillna(0, subset=["pos", "neg"])
    w = Window.partitionBy(*groups).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
    tp, fp = F.col("tp").cast("long"), F.col("fp").cast("long")
    fn, tn = (F.col("P") - tp).cast("long"), (F.col("N") - fp).cast("long")
    n = F.col("P") + F.col("N")
    loss = fn * F.lit(cost_fn).cast("long") + fp * F.lit(cost_fp).cast("long")
    return g.select(
        *groups,
        (F.col("k") / F.lit(100.0)).alias("threshold"),
        tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"),
        loss.alias("total_loss"),
        ((tn + fn) / n).alias("approval_rate"),
        F.when(tp + fn == 0, F.lit(0.0)).otherwise(tp / (tp + fn)).alias("recall"),
        F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp)).alias("precision"),
    )


def optimal_threshold(
    sweep: DataFrame, min_approval: float = 0.70, baseline: float = 0.50, groups: list[str] = GROUPS
) -> DataFrame:
    """Least-loss cut-off among those approving at least ``min_approval``, lowest on ties.

    Also the saving over the ``baseline`` cut-off and the unconstrained optimum.
    Groups where no cut-off qualifies have no row.
    """
    best = F.min_by(F.struct("threshold", "total_loss", "approval_rate"), F.struct("total_loss", "threshold"))
    agg = sweep.groupBy(*groups).agg(
        F.min_by(
            F.struct("threshold", "total_loss", "approval_rate"),
            F.when(F.col("approval_rate") >= min_approval, F.struct("total_loss", "threshold")),
        ).alias("_c"),
        F.max(F.when(F.abs(F.col("threshold") - F.lit(baseline)) < 1e-12, F.col("total_loss"))).alias("_base"),
        best.alias("_u"),
        F.max(F.when(F.col("approval_rate") >= min_approval, 1).otherwise(0)).alias("_any"),
    )
    return agg.where(F.col("_any") == 1).select(
        *groups,
        F.col("_c.threshold").alias("threshold"),
        F.col("_c.total_loss").alias("total_loss"),
        F.col("_c.approval_rate").alias("approval_rate"),
        (F.col("_base") - F.col("_c.total_loss")).cast("long").alias("loss_saved"),
        F.col("_u.threshold").alias("unconstrained_threshold"),
    )


def with_decisions(df: DataFrame, prob: str = PROB, cuts=BATCH_TIER_CUTS, threshold: float = 0.5) -> DataFrame:
    """Attach ``risk_segment`` and ``decision``; the two are independent of each other."""
    return df.withColumn("risk_segment", risk_tier(prob, cuts)).withColumn("decision", decision(prob, threshold))


def segment_summary(scored: DataFrame, cuts=BATCH_TIER_CUTS, groups: list[str] = GROUPS) -> DataFrame:
    """Size, defaults and share of each risk tier; all three tiers appear, empty ones as NULLs."""
    t = scored.withColumn("segment", risk_tier(PROB, cuts))
    agg = t.groupBy(*groups, "segment").agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col(LABEL)).cast("long").alias("defaults")
    )
    totals = t.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col(LABEL)).alias("_defs"))
    tiers = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(a).alias("action")) for s, a in TIER_ACTIONS])
    frame = totals.select(*groups, "_rows", "_defs", F.explode(tiers).alias("_t")).select(
        *groups, "_rows", "_defs", "_t.segment", "_t.action"
    )
    out = frame.join(agg, on=[*groups, "segment"], how="left")
    return out.select(
        *groups, "segment", "count", "defaults",
        (F.col("defaults") / F.col("count")).alias("default_rate"),
        (F.lit(100.0) * F.col("count") / F.col("_rows")).alias("pct_portfolio"),
        F.when(F.col("_defs") > 0, F.lit(100.0) * F.col("defaults") / F.col("_defs")).alias("pct_defaults"),
        "action",
    )


def _outcome_counts(scored: DataFrame, threshold: float, groups: list[str]) -> DataFrame:
    rej = F.col(PROB) >= F.lit(threshold)
    pos = F.col(LABEL) == 1

    def cnt(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return scored.groupBy(*groups).agg(
        cnt(~rej & ~pos).alias("tn"), cnt(rej & ~pos).alias("fp"), cnt(~rej & pos).alias("fn"), cnt(rej & pos).alias("tp")
    )


def _net(tn, fn, fp, loan, rate, years, recovery):
    revenue = tn * F.lit(loan * rate * years)
    loss = fn * F.lit(loan * (1.0 - recovery))
    opportunity = fp * F.lit(loan * rate / 12.0)
    return revenue, loss, opportunity, revenue - loss - opportunity


def portfolio_outcome(
    scored: DataFrame, threshold: float = 0.5, loan: float = LOAN_AMOUNT, rate: float = ANNUAL_RATE,
    years: int = TERM_YEARS, recovery: float = RECOVERY_RATE, groups: list[str] = GROUPS,
) -> DataFrame:
    c = _outcome_counts(scored, threshold, groups)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    revenue, loss, opp, net = _net(tn.cast("double"), fn.cast("double"), fp.cast("double"), loan, rate, years, recovery)
    approved = tn + fn
    return c.select(
        *groups, approved.alias("approved"), (tp + fp).alias("rejected"),
        F.when(approved > 0, fn / approved).alias("bad_rate_approved"),
        revenue.alias("revenue"), loss.alias("default_loss"), opp.alias("opportunity_cost"), net.alias("net"),
    )


def strategy_comparison(
    scored: DataFrame, threshold: float = 0.5, loan: float = LOAN_AMOUNT, rate: float = ANNUAL_RATE,
    years: int = TERM_YEARS, recovery: float = RECOVERY_RATE, groups: list[str] = GROUPS,
) -> DataFrame:
    """Approve-everyone against lending by the model.

    ``value_of_model`` (losses avoided minus opportunity cost) is the figure the
    business case quotes; ``net_difference`` is the plain difference of the two
    nets. They differ because revenue counts the whole term while a wrong
    rejection is charged one month of interest.
    """
    c = _outcome_counts(scored, threshold, groups)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    *_, model_net = _net(tn, fn, fp, loan, rate, years, recovery)
    *_, all_net = _net(tn + fp, fn + tp, F.lit(0.0), loan, rate, years, recovery)
    avoided = tp * F.lit(loan * (1.0 - recovery))
    opp = fp * F.lit(loan * rate / 12.0)
    return c.select(
        *groups, all_net.alias("approve_all_net"), model_net.alias("model_net"), avoided.alias("losses_avoided"),
        opp.alias("opportunity_cost"), (avoided - opp).alias("value_of_model"),
        (model_net - all_net).alias("net_difference"),
    )


def decision_distribution(scored_rows: DataFrame, prob: str = PROB, per: str = "model") -> DataFrame:
    """Rows per decision and per risk tier (NULL included) for each value of ``per``."""
    d = with_decisions(scored_rows.select(per, prob), prob)
    long = d.select(
        per,
        F.explode(
            F.array(
                F.struct(F.lit("decision").alias("dimension"), F.col("decision").alias("value")),
                F.struct(F.lit("risk_segment").alias("dimension"), F.col("risk_segment").alias("value")),
            )
        ).alias("_d"),
    ).select(per, "_d.dimension", "_d.value")
    return long.groupBy(per, "dimension", "value").agg(F.count(F.lit(1)).alias("n"))
