"""SQL-text column helpers build the same values as the Column API."""

import math

from pyspark.sql import functions as F

from riskloom.functions.columns import finite_or_zero, finite_or_zero_sql, quoted, sql_literal


def test_string_literals_round_trip(spark):
    odd = ["plain", "it's", 'say "hi"', "back\\slash", "tab\there", "100%_done", "ünïcødé ✓", "", "`tick`"]
    row = spark.range(1).selectExpr(*[f"{sql_literal(v)} AS c{i}" for i, v in enumerate(odd)]).first()
    assert [row[f"c{i}"] for i in range(len(odd))] == odd


def test_number_literals_keep_type_and_value(spark):
    vals = [0, -7, 2 ** 40, 0.1, -1e-300, 123456789.123456789, True]
    df = spark.range(1).selectExpr(*[f"{sql_literal(v)} AS c{i}" for i, v in enumerate(vals)])
    ref = spark.range(1).select(*[F.lit(v).alias(f"c{i}") for i, v in enumerate(vals)])
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in ref.schema.fields]
    assert list(df.first()) == list(ref.first())


def test_finite_or_zero_text_matches_columns(spark):
    rows = [(1.5,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),), (-2.0,)]
    df = spark.createDataFrame(rows, "`odd name` double")
    got = [r[0] for r in df.selectExpr(f"{finite_or_zero_sql('odd name')} AS v").collect()]
    want = [r[0] for r in df.select(finite_or_zero(F.col("`odd name`").cast("double")).alias("v")).collect()]
    assert got == want == [1.5, 0.0, 0.0, 0.0, 0.0, -2.0]
    assert not any(math.isnan(v) for v in got)


def test_quoted_names_with_backticks(spark):
    df = spark.createDataFrame([(1,)], "`a``b` int")
    assert df.selectExpr(quoted("a`b")).first()[0] == 1
