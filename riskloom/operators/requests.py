"""Scoring requests: payload validation, reason codes and the request scorer.

A request's payload is a JSON object carrying nine numbers. Validation is one
built-in JSON parse per payload, so it runs without Python; retries are exact copies of a
request and are removed by request id before anything is counted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import SERVING_TIER_CUTS, decision, risk_tier
from riskloom.operators.features import serving_expressions
from riskloom.operators.modeling import probability

REQUIRED_FIELDS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_EMPLOYED",
                   "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# Optional fields and the value an absent one takes.
OPTIONAL_DEFAULTS = {"DAYS_BIRTH": -12000.0, "CNT_FAM_MEMBERS": 1.0}
REQUEST_FIELDS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_EMPLOYED", "DAYS_BIRTH",
                  "CNT_FAM_MEMBERS", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# A number written as text: optional minus, digits, optional fraction and exponent.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Reason rules in order: (feature, comparison, cut, message).
REASON_RULES = [
    ("CREDIT_TO_INCOME_RATIO", ">", 0.5, "High credit relative to income"),
    ("EXT_SOURCE_MEAN", "<", 0.4, "Low external credit score"),
]
NO_REASON = "No major risk signals"


def with_json_fields(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the keys of a text that is one JSON object and nothing else, with their values as text; NULL for any other text.

    The JSON functions stop reading where the first value ends. Inside an array whose
    last element holds a hash of the text, which the text can't foresee, anything
    behind the object breaks the array or changes its elements.
    """
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(',{"end":"'), mark, F.lit('"}]')), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    whole = (F.size(out) == 2) & (F.try_element_at(F.get(out, F.lit(1)), F.lit("end")) == mark)
    return df.withColumn(out, listed).withColumn(out, F.when(whole, F.get(out, F.lit(0))))


def parse_requests(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``valid``, ``errors`` and the nine typed fields (NULL on invalid rows).

    ``errors`` lists, sorted, 'not an object' or 'missing F', 'null F' and
    'not a number F' for each expected field F; it is empty for a valid row.
    """
    parsed = with_json_fields(df, payload, "_fields")
    is_object = F.col("_fields").isNotNull()
    errors: list[Column] = [F.when(~is_object, F.lit("not an object"))]
    values = {}
    for f in REQUEST_FIELDS:
        present = F.map_contains_key("_fields", F.lit(f))
        raw = F.try_element_at("_fields", F.lit(f))
        numeric = raw.rlike(NUMBER_PATTERN)
        if f not in OPTIONAL_DEFAULTS:
            errors.append(F.when(~present, F.lit(f"missing {f}")))
        errors.append(F.when(present & raw.isNull(), F.lit(f"null {f}")))
        errors.append(F.when(~numeric, F.lit(f"not a number {f}")))
        value = F.when(numeric, raw.try_cast("double"))
        if f in OPTIONAL_DEFAULTS:
            value = F.when(~present, F.lit(OPTIONAL_DEFAULTS[f])).otherwise(value)
        values[f] = value
    err = F.array_sort(F.array_distinct(F.array_compact(F.array(*errors))))
    out = parsed.withColumn("errors", err).withColumn("valid", F.size("errors") == 0)
    return out.select(
        *[c for c in df.columns if c not in values],
        "valid", "errors",
        *[F.when(F.col("valid"), v).alias(k) for k, v in values.items()],
    )


def reason_codes(df: DataFrame, rules=REASON_RULES, fallback: str = NO_REASON) -> Column:
    """Messages of the rules that fire, in rule order; ``[fallback]`` when none does.

    A rule on an absent column does not fire.
    """
    fired = []
    for col, op, cut, msg in rules:
        if col not in df.columns:
            continue
        c = F.col(col)
        cond = c > F.lit(cut) if op == ">" else c < F.lit(cut)
        fired.append(F.when(cond, F.lit(msg)))
    hits = F.array_compact(F.array(*fired)) if fired else F.array().cast("array<string>")
    return F.when(F.size(hits) > 0, hits).otherwise(F.array(F.lit(fallback)))


def request_features(parsed: DataFrame) -> DataFrame:
    """The scoring-time features of each parsed request (no goods price in a request)."""
    exprs = serving_expressions(REQUEST_FIELDS)
    return parsed.select("*", *[v.alias(k) for k, v in exprs.items()])


def score_requests(parsed: DataFrame, model: PipelineModel, threshold: float = 0.5,
                   cuts=SERVING_TIER_CUTS) -> DataFrame:
    """Probability, decision, tier and reasons for each parsed request; NULLs for invalid ones.

    Tier and decision are taken before the probability is rounded to 4 places.
    """
    feats = request_features(parsed)
    feats = feats.withColumn("_reasons", reason_codes(feats))
    scored = probability(model.transform(feats), "_p")
    valid = F.col("valid")
    return scored.select(
        "request_id", "valid",
        F.when(valid, F.round(F.col("_p"), 4)).alias("default_probability"),
        F.when(valid, decision("_p", threshold)).alias("decision"),
        F.when(valid, risk_tier("_p", cuts)).alias("risk_level"),
        F.when(valid, F.col("_reasons")).alias("key_drivers"),
    )


def validation_counts(requests: DataFrame, by: str = "channel") -> DataFrame:
    """Per channel: rows, distinct requests, valid / invalid requests, repeated rows."""
    per_request = requests.groupBy(by, "request_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col("valid").cast("int")).alias("_valid"))
    return per_request.groupBy(by).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("_valid").cast("long").alias("valid_requests"),
    ).select(
        by, "rows", "requests", "valid_requests", (F.col("requests") - F.col("valid_requests")).alias("invalid_requests"),
        (F.col("rows") - F.col("requests")).alias("duplicate_rows"),
        ((F.col("requests") - F.col("valid_requests")) / F.col("requests")).alias("invalid_share"),
    )
