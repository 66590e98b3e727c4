"""Model evaluation over a scored table ``(group columns..., prob, TARGET)``.

Positive means default and ``prob >= t`` predicts a default. Every curve and
area is computed from one aggregate per distinct score: class counts per
(group, score), then running totals from the highest score down (see
``ordering.running_totals``). The scored rows themselves are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import decision, is_missing
from riskloom.operators.ordering import quantile_bins, running_totals
from riskloom.sources.tables import KEY, LABEL

GROUPS = ["model", "split"]
PROB = "prob"


def scored_set(score_log: DataFrame, applications: DataFrame) -> DataFrame:
    """Logged scores with a usable probability, labelled from the applications.

    Rows whose score is NULL or NaN, or whose applicant is unknown, are left out.
    """
    scores = score_log.where(~is_missing(PROB)).select(KEY, "model", "split", PROB)
    labels = applications.select(KEY, F.col(LABEL).cast("long").alias(LABEL))
    return scores.join(labels, on=KEY, how="inner")


def score_counts(scored: DataFrame, groups: list[str] = GROUPS, prob: str = PROB) -> DataFrame:
    """One row per (group, distinct score) with positive and negative counts."""
    pos = F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long")
    return scored.groupBy(*groups, prob).agg(pos.alias("pos"), (F.count(F.lit(1)) - pos).cast("long").alias("neg"))


def cumulative_counts(scored: DataFrame, groups: list[str] = GROUPS, prob: str = PROB) -> DataFrame:
    """Per (group, distinct score t): pos, neg, tp/fp = rows at or above t, P, N."""
    counts = score_counts(scored, groups, prob)
    cum = running_totals(counts, groups, prob, ["pos", "neg"], descending=True)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, on=groups, how="inner").withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp"})


def roc_curve(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    c = cumulative_counts(scored, groups)
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return c.select(
        *groups,
        F.col(PROB).alias("threshold"),
        F.when(ok, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(ok, F.col("fp") / F.col("N")).alias("fpr"),
    )


def _auc_terms(c: DataFrame) -> DataFrame:
    """Adds the per-score contribution to the AUC and the TPR - FPR gap."""
    return c.withColumn("_auc_term", F.col("neg") * (F.col("tp") - F.col("pos") * 0.5)).withColumn(
        "_gap", F.try_divide("tp", "P") - F.try_divide("fp", "N")
    ).withColumn("_prec", F.col("tp") / (F.col("tp") + F.col("fp")))


def curve_summary(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    """AUC, Gini, KS with its threshold, and average precision per group, in one aggregate.

    AUC counts ties one half; KS is the signed maximum of TPR - FPR over all
    distinct scores, the highest score winning a tie; average precision is
    the step sum of recall increments times precision. A group of one class has no
    AUC and no KS; it has an average precision if that class is the defaults.
    """
    c = _auc_terms(cumulative_counts(scored, groups))
    agg = c.groupBy(*groups).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum("_auc_term").alias("_auc_sum"),
        F.max(F.struct(F.col("_gap"), F.col(PROB))).alias("_ks"),
        F.sum(F.col("pos") * F.col("_prec")).alias("_ap_sum"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    auc = F.when(ok, F.col("_auc_sum") / (F.col("P") * F.col("N")))
    n = F.col("P") + F.col("N")
    ap = F.try_divide("_ap_sum", "P")
    return agg.select(
        *groups,
        n.alias("n"),
        F.col("P").alias("defaults"),
        (F.col("P") / n).alias("default_rate"),
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.when(ok, F.col("_ks._gap")).alias("ks"),
        F.when(ok, F.col(f"_ks.{PROB}")).alias("ks_threshold"),
        ap.alias("average_precision"),
        F.try_divide(ap, F.col("P") / n).alias("lift"),
    )


def scorecard(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    """``curve_summary`` with every quality figure NULL for a group of one class."""
    s = curve_summary(scored, groups)
    return s.select(*[F.when(F.col("auc").isNotNull(), F.col(c)).alias(c) if c in ("average_precision", "lift") else c for c in s.columns])


def evaluate_model(scored: DataFrame, threshold: float = 0.5, groups: list[str] = GROUPS) -> DataFrame:
    """AUC and KS beside recall, precision and approval rate at one cut-off, per group."""
    positive, rejected = F.col(LABEL) == 1, F.col(PROB) >= threshold
    at = scored.groupBy(*groups).agg(
        F.count_if(rejected & positive).alias("_tp"), F.count_if(rejected & ~positive).alias("_fp"),
        F.count_if(~rejected & positive).alias("_fn"), F.count_if(~rejected).alias("_approved"))
    return curve_summary(scored, groups).join(at, groups).select(
        *groups, "n", "auc", "ks",
        F.coalesce(F.try_divide("_tp", F.col("_tp") + F.col("_fn")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide("_tp", F.col("_tp") + F.col("_fp")), F.lit(0.0)).alias("precision"),
        (F.col("_approved") / F.col("n")).alias("approval_rate"))


def roc_auc(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    return curve_summary(scored, groups).select(*groups, "auc", "gini")


def ks_statistic(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    return curve_summary(scored, groups).select(*groups, "ks", F.col("ks_threshold").alias("threshold"))


def pr_curve(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    c = cumulative_counts(scored, groups)
    return c.select(
        *groups,
        F.col(PROB).alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def average_precision(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    s = curve_summary(scored, groups)
    return s.select(*groups, "average_precision", F.col("default_rate").alias("base_rate"), "lift")


def confusion_at(scored: DataFrame, thresholds=(0.3, 0.5, 0.7), groups: list[str] = GROUPS) -> DataFrame:
    """Confusion counts at fixed thresholds: one scan, one counting aggregate per threshold."""
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    rej = F.col(PROB) >= F.col("threshold")
    pos = F.col(LABEL) == 1

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = scored.select(*groups, PROB, LABEL, t).groupBy(*groups, "threshold").agg(
        cnt(~rej & ~pos).alias("tn"), cnt(rej & ~pos).alias("fp"), cnt(~rej & pos).alias("fn"), cnt(rej & pos).alias("tp")
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(
        *groups, "threshold", "tn", "fp", "fn", "tp",
        (tp / (tp + fp + F.lit(1e-9))).alias("precision"),
        (tp / (tp + fn + F.lit(1e-9))).alias("recall"),
    )


def classification_report(scored: DataFrame, threshold: float = 0.5, groups: list[str] = GROUPS) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    c = confusion_at(scored, (threshold,), groups)

    def safe(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    base = c.select(
        *groups,
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (F.col("tn") + F.col("fp")).alias("s0"), (F.col("tp") + F.col("fn")).alias("s1"),
        safe(tn + tp, tn + fp + fn + tp).alias("acc"),
    )
    f0 = safe(F.lit(2.0) * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = safe(F.lit(2.0) * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    base = base.withColumn("f0", f0).withColumn("f1", f1).withColumn("n", F.col("s0") + F.col("s1"))
    w0 = F.col("s0") / F.col("n")
    w1 = F.col("s1") / F.col("n")
    rows = F.array(
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), (F.col("p0") * w0 + F.col("p1") * w1).alias("precision"),
                 (F.col("r0") * w0 + F.col("r1") * w1).alias("recall"), (F.col("f0") * w0 + F.col("f1") * w1).alias("f1"),
                 F.col("n").alias("support")),
    )
    return base.select(*groups, F.explode(rows).alias("r")).select(
        *groups, "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support")
    )


def decile_table(scored: DataFrame, groups: list[str] = GROUPS, approximate: bool = False) -> DataFrame:
    """Gains table: ten score bands at the group's deciles, decile 1 the riskiest."""
    binned = quantile_bins(scored, groups, PROB, 10, approximate=approximate, bin_col="_bin")
    d = binned.withColumn("decile", (F.lit(11) - F.col("_bin")).cast("int"))
    agg = d.groupBy(*groups, "decile").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col(LABEL)).cast("long").alias("defaults"),
        F.min(PROB).alias("min_prob"),
        F.max(PROB).alias("max_prob"),
    )
    w = Window.partitionBy(*groups).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*groups)
    out = agg.withColumn("default_rate", F.col("defaults") / F.col("total")).withColumn(
        "cum_defaults", F.sum("defaults").over(w).cast("long")
    ).withColumn("_P", F.sum("defaults").over(wall))
    return out.select(
        *groups, "decile", "total", "defaults", "min_prob", "max_prob", "default_rate", "cum_defaults",
        F.when(F.col("_P") > 0, F.lit(100.0) * F.col("cum_defaults") / F.col("_P")).alias("cum_default_pct"),
    )


def calibration_table(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    """Mean predicted and observed default rate per score decile; a positive gap overstates the risk."""
    binned = quantile_bins(scored, groups, PROB, 10, bin_col="_bin")
    agg = binned.groupBy(*groups, (F.lit(11) - F.col("_bin")).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(PROB).alias("mean_prob"), F.avg(F.col(LABEL).cast("double")).alias("default_rate"))
    return agg.withColumn("gap", F.col("mean_prob") - F.col("default_rate"))


def swap_set(scored: DataFrame, baseline: str = "logit_v1", candidate: str = "gbm_v2", threshold: float = 0.5) -> DataFrame:
    """Applicants and default rate per pair of decisions of two models, among applicants that both have scored."""
    both = scored.where(F.col("model").isin(baseline, candidate)).groupBy(KEY, "split").agg(
        F.max(F.when(F.col("model") == baseline, F.col(PROB))).alias("_old"),
        F.max(F.when(F.col("model") == candidate, F.col(PROB))).alias("_new"), F.max(LABEL).alias(LABEL)).dropna(subset=["_old", "_new"])
    agg = both.groupBy("split", decision("_old", threshold).alias("baseline_decision"), decision("_new", threshold).alias("candidate_decision")).agg(
        F.count(F.lit(1)).alias("applicants"), F.sum(LABEL).cast("long").alias("defaults"))
    return agg.withColumn("default_rate", F.col("defaults") / F.col("applicants")).withColumn(
        "share", F.col("applicants") / F.sum("applicants").over(Window.partitionBy("split")))  # four rows a split at most


def top_decile_capture(scored: DataFrame, k: int = 2, groups: list[str] = GROUPS) -> DataFrame:
    d = decile_table(scored, groups)
    agg = d.groupBy(*groups).agg(
        F.sum(F.when(F.col("decile") <= k, F.col("defaults")).otherwise(0)).alias("_top"),
        F.sum("defaults").alias("_P"),
    )
    return agg.select(
        *groups,
        F.when(F.col("_P") > 0, F.lit(100.0) * F.col("_top") / F.col("_P")).alias("capture_pct"),
        F.lit(10.0 * k).alias("random_pct"),
    )


def score_summary(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(PROB).alias("min_prob"),
        F.max(PROB).alias("max_prob"),
        F.avg(PROB).alias("mean_prob"),
        F.avg(F.col(LABEL).cast("double")).alias("default_rate"),
    )


def equal_width_histogram(df: DataFrame, keys: list[str], value: str, bins: int) -> DataFrame:
    """Density histogram of ``value`` per key group over the group's own [min, max].

    Bin b (1..bins) holds lo <= x < hi and the last bin also holds the maximum;
    every bin appears, empty ones with n = 0. A group with min = max gets one row
    with lo = hi = min and a NULL density.
    """
    x = F.col(value)
    clean = df.where(x.isNotNull())
    bounds = clean.groupBy(*keys).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.count(F.lit(1)).alias("_total"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((x - F.col("_lo")) / width).cast("int") + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = clean.join(F.broadcast(bounds), on=keys, how="inner").groupBy(*keys, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = bounds.withColumn(
        "bin", F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
    )
    out = grid.join(counts, on=[*keys, "bin"], how="left")
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    degenerate = F.col("_hi") == F.col("_lo")
    lo = F.when(degenerate, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * w)
    hi = F.when(degenerate, F.col("_hi")).otherwise(
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        *keys, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"), n.alias("n"),
        F.when(degenerate, F.lit(None).cast("double")).otherwise(n / (F.col("_total") * w)).alias("density"),
    )


def score_histogram(scored: DataFrame, bins: int = 50, groups: list[str] = GROUPS) -> DataFrame:
    return equal_width_histogram(scored, [*groups, LABEL], PROB, bins)


def overfit_gap(scored: DataFrame) -> DataFrame:
    """Train AUC minus test AUC per model, labelled none (< 0.01), slight (< 0.03) or significant."""
    a = roc_auc(scored, ["model", "split"])
    p = a.groupBy("model").agg(
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("auc_train"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("auc_test"),
    )
    gap = F.col("auc_train") - F.col("auc_test")
    verdict = F.when(gap.isNull(), F.lit(None).cast("string")).when(gap < 0.01, "none").when(gap < 0.03, "slight").otherwise(
        "significant"
    )
    return p.select("model", "auc_train", "auc_test", gap.alias("gap"), verdict.alias("verdict"))


def compare_models(scored: DataFrame, baseline: str = "logit_v1", split: str = "test") -> DataFrame:
    """Test AUC and KS per model with gains over the baseline model in percentage points."""
    s = curve_summary(scored.where(F.col("split") == split), ["model"]).select("model", "auc", "ks")
    # One row per model: the baseline's values are spread by a window over those few rows.
    every = Window.partitionBy()
    out = s.withColumn("_bauc", F.max(F.when(F.col("model") == baseline, F.col("auc"))).over(every)).withColumn(
        "_bks", F.max(F.when(F.col("model") == baseline, F.col("ks"))).over(every)
    )
    return out.select(
        "model", "auc", "ks",
        (F.lit(100.0) * (F.col("auc") - F.col("_bauc"))).alias("auc_gain"),
        (F.lit(100.0) * (F.col("ks") - F.col("_bks"))).alias("ks_gain"),
    )
