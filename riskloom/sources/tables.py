"""Reading and writing the credit tables.

Tables live as Parquet files ``<base>/<name>.parquet``. ``load`` turns every
NaN into NULL on entry, so downstream operators only need SQL null rules.
Column pruning and predicate pushdown reach the Parquet scan because every
step after the read is declarative.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import nan_to_null

APPLICATIONS = "applications"
NEW_APPLICATIONS = "new_applications"
BUREAU = "bureau"
PREVIOUS = "previous_applications"
INSTALLMENTS = "installments"
SCORE_LOG = "score_log"
SCORE_REQUESTS = "score_requests"
APPLICATION_DATES = "application_dates"
BATCH_SCORES = "batch_scores"

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Declared types of the application columns every job relies on. Other
# columns pass through with the type they were written with.
APPLICATION_REQUIRED = {KEY: T.LongType(), LABEL: T.LongType()}
APPLICATION_DECLARED = {
    KEY: T.LongType(),
    LABEL: T.LongType(),
    "CODE_GENDER": T.StringType(),
    "NAME_CONTRACT_TYPE": T.StringType(),
    "AMT_INCOME_TOTAL": T.DoubleType(),
    "AMT_CREDIT": T.DoubleType(),
    "AMT_ANNUITY": T.DoubleType(),
    "AMT_GOODS_PRICE": T.DoubleType(),
    "DAYS_BIRTH": T.LongType(),
    "DAYS_EMPLOYED": T.LongType(),
    "DAYS_ID_PUBLISH": T.LongType(),
    "DAYS_REGISTRATION": T.DoubleType(),
    "CNT_CHILDREN": T.LongType(),
    "CNT_FAM_MEMBERS": T.DoubleType(),
    "EXT_SOURCE_1": T.DoubleType(),
    "EXT_SOURCE_2": T.DoubleType(),
    "EXT_SOURCE_3": T.DoubleType(),
    "AMT_REQ_CREDIT_BUREAU_YEAR": T.DoubleType(),
}


# Types of the other columns when applications come as text: named columns, then endings and beginnings of names.
TEXT_COLUMNS = ["FLAG_OWN_CAR", "FLAG_OWN_REALTY", "OCCUPATION_TYPE", "ORGANIZATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
                "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE", "FONDKAPREMONT_MODE"]
WHOLE_NUMBERS = ("FLAG_", "REGION_RATING_", "HOUR_", "REG_", "LIVE_")
NUMBERS = ("AMT_", "DAYS_", "CNT_", "EXT_SOURCE_", "OWN_CAR_AGE", "REGION_POPULATION_", "OBS_", "DEF_")


def application_type(column: str) -> T.DataType:
    """The declared type of an application column; one that nothing is known of is text."""
    if column in APPLICATION_DECLARED or column in TEXT_COLUMNS:
        return APPLICATION_DECLARED.get(column, T.StringType())
    if column.startswith(WHOLE_NUMBERS):
        return T.LongType()
    return T.DoubleType() if column.startswith(NUMBERS) or column.endswith(("_AVG", "_MODE", "_MEDI")) else T.StringType()


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table exactly as stored, NaN included."""
    return spark.read.parquet(table_path(base, name))


def nan_free(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every floating-point column, keeping order and names."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table with NaN turned into NULL."""
    return nan_free(read_raw(spark, base, name))


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    fractional = (T.FloatType, T.DoubleType, T.DecimalType)
    if isinstance(declared, T.LongType):
        return isinstance(actual, integral)
    if isinstance(declared, T.DoubleType):
        return isinstance(actual, integral + fractional)
    if isinstance(declared, T.StringType):
        return isinstance(actual, T.StringType)
    return actual == declared


def enforce_schema(df: DataFrame, declared: dict, required: dict) -> DataFrame:
    """Cast declared columns to their declared types; reject missing or incompatible ones.

    Integral columns become bigint and fractional ones double; undeclared columns
    keep their type. Raises ``ValueError`` when a required column is absent or a
    declared column has an incompatible type.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in required:
        if name not in fields:
            raise ValueError(f"required column {name} is missing")
    out = []
    for f in df.schema.fields:
        want = declared.get(f.name)
        c = F.col(f"`{f.name}`")
        if want is not None:
            if not _compatible(f.dataType, want):
                raise ValueError(f"column {f.name} has type {f.dataType.simpleString()}, "
                                 f"declared {want.simpleString()}")
            c = c.cast(want)
        elif isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType)):
            c = c.cast(T.LongType())
        elif isinstance(f.dataType, T.FloatType):
            c = c.cast(T.DoubleType())
        out.append(c.alias(f.name))
    return nan_free(df.select(*out))


def read_applications(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an application table from ``path`` (Parquet or headed CSV) under the declared schema."""
    if fmt == "csv":
        names = spark.read.csv(path, header=True).columns
        schema = T.StructType([T.StructField(c, application_type(c)) for c in names])
        df = spark.read.schema(schema).csv(path, header=True, mode="FAILFAST")
    else:
        df = spark.read.format(fmt).load(path)
    return enforce_schema(df, APPLICATION_DECLARED, APPLICATION_REQUIRED)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)
