"""Cleaning of the application table: fitted statistics and their projection.

The steps run in a fixed order, which is part of their meaning: rows with the
unknown gender go first, the employment sentinel becomes missing, day offsets
become years, caps are fitted after that, medians after the caps, and string
levels after the modes are filled.

Fitting is a handful of aggregations whose results are small (one value per
column, one row per category level); applying is a single ``select``. The
fitted state is a JSON document held by ``CleaningModel``, a pipeline stage
that is saved and loaded with the model it feeds.
"""

from __future__ import annotations

import json
import re

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import (
    EMPLOYMENT_SENTINEL,
    UNKNOWN_LEVEL,
    quoted,
    sentinel_to_null,
    sql_literal,
)
from riskloom.operators.features import MISSING_SUFFIX, YEAR_COLUMNS, years_expressions
from riskloom.operators.ordering import approx_quantiles, exact_quantiles
from riskloom.sources.tables import KEY, LABEL

CAP_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
CAP_QUANTILE = 0.99

# The sparse vector with a 0/1 slot for every level of every category column with more than two levels.
LEVELS = "category_levels"

# Characters of a column name replaced by "_" (whitespace runs are replaced too).
_NAME_SPECIALS = re.compile(r"[\[\]{}<>(),:\"']")
_NAME_SPACES = re.compile(r"\s+")


def q(name: str) -> Column:
    return F.expr(quoted(name))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def drop_level(df: DataFrame, column: str = "CODE_GENDER", value: str = UNKNOWN_LEVEL) -> DataFrame:
    """Drop rows whose ``column`` is exactly ``value``; NULLs are kept."""
    return df.where(~q(column).eqNullSafe(F.lit(value)))


def employment_sentinel_to_null(df: DataFrame, column: str = "DAYS_EMPLOYED",
                                sentinel: int = EMPLOYMENT_SENTINEL) -> DataFrame:
    cols = [sentinel_to_null(column, sentinel).alias(column) if c == column else q(c) for c in df.columns]
    return df.select(*cols)


def sanitize_name(name: str) -> str:
    """Brackets, braces, angles, parentheses, commas, colons and quotes -> "_";
    whitespace runs -> "_"; leading and trailing "_" stripped."""
    s = _NAME_SPECIALS.sub("_", name)
    s = _NAME_SPACES.sub("_", s)
    return s.strip("_")


def sanitized(name: Column) -> Column:
    """``sanitize_name`` as a column expression."""
    marked = F.regexp_replace(name, _NAME_SPECIALS.pattern, "_")
    return F.regexp_replace(F.regexp_replace(marked, r"(?U)\s+", "_"), "^_+|_+$", "")


def unique_names(names: list[str]) -> list[str]:
    """Column names that stay apart when case is ignored: a later one gets a number. Equal names are an error."""
    if len(set(names)) < len(names):
        raise ValueError(f"column names collide after sanitizing: {sorted({n for n in names if names.count(n) > 1})[:5]}")
    seen: set[str] = set()
    out = []
    for n in names:
        new, i = n, 2
        while new.lower() in seen:
            new, i = f"{n}_{i}", i + 1
        seen.add(new.lower())
        out.append(new)
    return out


def _long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column, value)``: the listed columns unpivoted, values as doubles."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, value double")
    pairs = ", ".join(f"named_struct('column', {sql_literal(c)}, 'value', CAST({quoted(c)} AS DOUBLE))" for c in cols)
    return df.selectExpr(f"inline(array({pairs}))")


def fit_caps(df: DataFrame, cols: list[str] = CAP_COLUMNS, quantile: float = CAP_QUANTILE,
             approximate: bool = False) -> DataFrame:
    """The upper cap of each column and how many values exceed it: ``(column, cap, n_capped)``.

    The cap is the interpolated quantile of the non-missing values; a column
    without values gets a NULL cap and 0.
    """
    present = [c for c in cols if c in df.columns]
    long = _long_numeric(df, present)
    qfun = approx_quantiles if approximate else exact_quantiles
    caps = qfun(long, ["column"], "value", [quantile]).select("column", F.col("quantile").alias("cap"))
    names = df.sparkSession.createDataFrame([(c,) for c in present], "column string")
    withcap = names.join(caps, on="column", how="left")
    counts = long.join(caps, on="column", how="inner").groupBy("column").agg(
        F.sum(F.when(F.col("value") > F.col("cap"), 1).otherwise(0)).cast("long").alias("n_capped")
    )
    return withcap.join(counts, on="column", how="left").select(
        "column", "cap", F.coalesce("n_capped", F.lit(0)).cast("long").alias("n_capped")
    )


def apply_caps(df: DataFrame, caps: dict[str, float | None]) -> DataFrame:
    """Values above the cap become the cap; NULLs stay NULL."""
    out = []
    for c in df.columns:
        cap = caps.get(c)
        if cap is not None:
            out.append(F.when(q(c) > F.lit(cap), F.lit(cap)).otherwise(q(c)).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def null_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """NULL count of every column in one aggregate (the result is one small row)."""
    if not cols:
        return {}
    row = df.selectExpr(*[f"sum(CASE WHEN {quoted(c)} IS NULL THEN 1 ELSE 0 END) AS c{i}"
                          for i, c in enumerate(cols)]).first()
    return {c: int(row[f"c{i}"] or 0) for i, c in enumerate(cols)}


def fit_medians(df: DataFrame, exclude: tuple[str, ...] = (LABEL,), approximate: bool = False) -> DataFrame:
    """``(column, n_missing, median, flag_column)`` for numeric columns with a missing value."""
    cols = [c for c in numeric_columns(df) if c not in exclude]
    missing = null_counts(df, cols)
    with_missing = [c for c in cols if missing[c] > 0]
    spark = df.sparkSession
    frame = spark.createDataFrame([(c, missing[c]) for c in with_missing], "column string, n_missing long")
    if not with_missing:
        return frame.select("column", "n_missing", F.lit(None).cast("double").alias("median"),
                            F.lit("").alias("flag_column"))
    qfun = approx_quantiles if approximate else exact_quantiles
    med = qfun(_long_numeric(df, with_missing), ["column"], "value", [0.5]).select(
        "column", F.col("quantile").alias("median")
    )
    return frame.join(med, on="column", how="left").select(
        "column", "n_missing", "median", F.concat(F.col("column"), F.lit(MISSING_SUFFIX)).alias("flag_column")
    )


def level_stats(df: DataFrame, cols: list[str] | None = None, order_by: str = KEY) -> DataFrame:
    """One row per (string column, level incl. NULL): rows and the smallest ``order_by`` value."""
    cols = string_columns(df) if cols is None else cols
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, level string, n long, first long")
    long = df.select(
        q(order_by).alias("_o"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).alias("level")) for c in cols])).alias("_kv"),
    ).select("_o", "_kv.column", "_kv.level")
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"), F.min("_o").alias("first"))


def level_modes(stats: DataFrame) -> DataFrame:
    """(column, mode): the most frequent level of each column, the smallest on ties."""
    return stats.where(F.col("level").isNotNull()).groupBy("column").agg(
        F.min_by("level", F.struct((-F.col("n")).alias("neg_n"), F.col("level"))).alias("mode"))


def imputed_levels(stats: DataFrame) -> DataFrame:
    """(column, level, first, levels): the levels after missing values took the mode, and how many the column has.

    Missing rows join the mode's level, which can move its first appearance earlier.
    """
    filled = stats.join(level_modes(stats), "column").groupBy("column", F.coalesce("level", "mode").alias("level")).agg(F.min("first").alias("first"))
    return filled.join(filled.groupBy("column").agg(F.count(F.lit(1)).alias("levels")), "column")


def binary_codes(levels: DataFrame) -> DataFrame:
    """(column, level, code) of the columns with one or two levels, coded by first appearance."""
    order = Window.partitionBy("column").orderBy("first", "level")
    return levels.where("levels <= 2").select("column", "level", (F.row_number().over(order) - 1).alias("code"))


def indicator_levels(levels: DataFrame) -> DataFrame:
    """(column, level, indicator, dropped) of the columns with more than two levels; the first level gets no column.

    Two indicators of equal name are an error.
    """
    wide = levels.where("levels > 2")
    least = wide.groupBy("column").agg(F.min("level").alias("least"))
    out = wide.join(least, "column").select(
        "column", "level", sanitized(F.concat_ws("_", "column", "level")).alias("indicator"), (F.col("level") == F.col("least")).alias("dropped"))
    twice = out.where("NOT dropped").groupBy("indicator").count().where("count > 1").first()
    if twice:
        raise ValueError(f"column names collide after sanitizing: {twice['indicator']!r}")
    return out


def collect_levels(stats: DataFrame) -> dict[str, list[tuple]]:
    """(level, n, first) of every level by column, as the fitted encoding needs them."""
    levels: dict[str, list[tuple]] = {}
    for r in stats.collect():
        levels.setdefault(r["column"], []).append((r["level"], int(r["n"]), r["first"]))
    return levels


def modes_from_levels(levels: dict[str, list[tuple]]) -> dict[str, tuple[int, str | None]]:
    """Per column with NULLs: (null count, most frequent level, smallest on ties)."""
    out = {}
    for c, rows in levels.items():
        nulls = sum(n for lv, n, _ in rows if lv is None)
        if nulls == 0:
            continue
        cands = [(lv, n) for lv, n, _ in rows if lv is not None]
        mode = min(cands, key=lambda t: (-t[1], t[0].encode("utf-8")))[0] if cands else None
        out[c] = (nulls, mode)
    return out


def encodings_from_levels(levels: dict[str, list[tuple]], modes: dict[str, tuple[int, str | None]]) -> dict:
    """Binary codes (<= 2 levels, by first appearance) and one-hot levels (> 2 levels).

    Levels are those after the mode fill: NULL rows join the mode's level,
    which can move its first appearance earlier.
    """
    binary, onehot = {}, {}
    for c, rows in levels.items():
        first: dict[str, object] = {}
        null_first = None
        for lv, _, f in rows:
            if lv is None:
                null_first = f
            else:
                first[lv] = f
        mode = modes.get(c, (0, None))[1]
        if mode is not None and null_first is not None:
            first[mode] = min(first[mode], null_first)
        if not first:
            continue
        if len(first) <= 2:
            order = sorted(first, key=lambda lv: (first[lv], lv.encode("utf-8")))
            binary[c] = order
        else:
            onehot[c] = sorted(first, key=lambda lv: lv.encode("utf-8"))
    return {"binary": binary, "onehot": onehot}


class _StateParams(Params):
    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)


class CleaningModel(Transformer, _StateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted cleaning statistics as one projection (plus the row filter)."""

    @keyword_only
    def __init__(self, state: str = "{}"):
        super().__init__()
        self._set(state=state)

    def get_state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def level_names(self) -> list[str]:
        """What each slot of the level vector stands for; the first level of a column has none."""
        return unique_names([sanitize_name(f"{c}_{lv}") for c, levels in self.get_state()["onehot"].items() for lv in levels[1:]])

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.get_state()
        df = align_input(df, s["input_schema"])
        if s.get("drop_level"):
            column, value = s["drop_level"]
            df = drop_level(df, column, value)
        years = years_expressions(df)
        # The year columns are derived first, so every later expression names a column.
        df = df.select(*[q(c) for c in df.columns if c not in YEAR_COLUMNS], *[v.alias(k) for k, v in years.items()])
        medians = {c: m for c, m in s["medians"]}
        modes = {c: m for c, m in s["modes"]}
        flags: list[str] = []
        base = [self._column(c, s["caps"], medians, modes, s["binary"], flags) for c in df.columns]
        out = df.selectExpr(*base, *flags)
        kept = [c for c in out.columns if c not in s["onehot"]]
        out = with_level_vector(out, s["onehot"]).select(*map(q, kept), *([LEVELS] if s["onehot"] else []))
        return out.toDF(*unique_names([sanitize_name(c) for c in out.columns]))

    @staticmethod
    def _column(name, caps, medians, modes, binary, flags):
        """SQL text of one cleaned column; a missing flag is appended if it has one."""
        expr = quoted(name)
        if caps.get(name) is not None:
            cap = sql_literal(caps[name])
            expr = f"CASE WHEN {expr} > {cap} THEN {cap} ELSE {expr} END"
        if name in medians:
            flags.append(f"CASE WHEN ({expr}) IS NULL THEN 1 ELSE 0 END AS {quoted(name + MISSING_SUFFIX)}")
            if medians[name] is not None:
                expr = f"coalesce(CAST({expr} AS DOUBLE), {sql_literal(float(medians[name]))})"
        if name in modes:
            flags.append(f"CASE WHEN ({expr}) IS NULL THEN 1 ELSE 0 END AS {quoted(name + MISSING_SUFFIX)}")
            if modes[name] is not None:
                expr = f"coalesce({expr}, {sql_literal(modes[name])})"
        if name in binary:
            levels = binary[name]
            code = f"WHEN ({expr}) = {sql_literal(levels[0])} THEN 0"
            if len(levels) > 1:
                code += f" WHEN ({expr}) = {sql_literal(levels[1])} THEN 1"
            return f"CASE {code} ELSE CAST(NULL AS INT) END AS {quoted(name)}"
        return f"{expr} AS {quoted(name)}"


def with_level_vector(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Add ``category_levels``: a sparse vector with a slot for each level of each column but its first.

    A row holds one entry for each column, however many levels there are. The first level, and one
    that isn't listed, has no entry.
    """
    if not levels:
        return df
    index, vector = ([f"_{kind}_{i}" for i in range(len(levels))] for kind in ("index", "vector"))
    indexed = df
    for i, (column, known) in enumerate(levels.items()):
        indexed = StringIndexerModel.from_labels(known[1:], inputCol=column, outputCol=index[i], handleInvalid="keep").transform(indexed)
    # "keep" gives all other levels the last index, and the encoder leaves the last one out.
    encoded = OneHotEncoder(inputCols=index, outputCols=vector, dropLast=True).fit(indexed).transform(indexed)
    return VectorAssembler(inputCols=vector, outputCol=LEVELS).transform(encoded)


def with_level_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """The level vector as 0/1 columns, one for each of its slots' ``names``."""
    spread = df.withColumn("_slots", vector_to_array(LEVELS))
    return spread.select(*[q(c) for c in df.columns if c != LEVELS], *[F.get("_slots", F.lit(i)).alias(n) for i, n in enumerate(names)])


def align_input(df: DataFrame, schema_json: str | None) -> DataFrame:
    """Give a table the columns the statistics were fitted on: absent numeric ones as 0,
    absent strings as NULL, extra columns dropped."""
    if not schema_json:
        return df
    schema = T.StructType.fromJson(json.loads(schema_json))
    have = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name in have:
            out.append(q(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.lit(0).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def fit_cleaning(df: DataFrame, approximate: bool = False,
                 drop: tuple[str, str] | None = ("CODE_GENDER", UNKNOWN_LEVEL)) -> CleaningModel:
    """Fit caps, medians, modes and level encodings on ``df`` in the cleaning order."""
    input_schema = df.schema.json()
    stage = drop_level(df, *drop) if drop else df
    stage = stage.select(
        *[q(c) for c in stage.columns if c not in YEAR_COLUMNS],
        *[v.alias(k) for k, v in years_expressions(stage).items()],
    )
    caps_df = fit_caps(stage, approximate=approximate)
    caps = {r["column"]: r["cap"] for r in caps_df.collect()}
    capped = apply_caps(stage, caps)
    med = fit_medians(capped, approximate=approximate)
    medians = [(r["column"], r["median"]) for r in med.collect()]
    levels = collect_levels(level_stats(capped))
    modes = modes_from_levels(levels)
    enc = encodings_from_levels(levels, modes)
    state = {
        "input_schema": input_schema,
        "drop_level": list(drop) if drop else None,
        "caps": caps,
        "medians": medians,
        "modes": [(c, m) for c, (_, m) in modes.items()],
        "binary": enc["binary"],
        "onehot": enc["onehot"],
    }
    return CleaningModel(state=json.dumps(state))


def align_features(df: DataFrame, feature_columns: list[str], strict: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly ``feature_columns`` in that order (absent ones 0.0), after the ``keep`` columns."""
    have = set(df.columns)
    missing = [c for c in feature_columns if c not in have]
    if strict and missing:
        raise ValueError(f"feature columns missing: {missing[:10]}")
    cols = [q(c) for c in keep if c in have]
    cols += [q(c).cast("double").alias(c) if c in have else F.lit(0.0).alias(c) for c in feature_columns]
    return df.select(*cols)
