"""Loading deliveries of headed CSV files into tables of declared types, with a quarantine for lines that don't fit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE = "_line"


def load_delivery(spark: SparkSession, paths: list[str], schema: T.StructType, folder: str) -> DataFrame:
    """Load CSV files into ``folder``/table and the lines that don't fit ``schema`` into ``folder``/quarantine.

    The types are those of ``schema``, never inferred. An empty field is missing;
    other text stays as it is, line breaks within quotes included. A line that
    doesn't fit is set aside whole. Returns one row: loaded_rows, rejected_rows,
    missing_cells (NULLs in the loaded rows) and text_chars (characters of all loaded strings).
    """
    declared = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema.fields), T.StructField(LINE, T.StringType())])
    lines = spark.read.schema(declared).csv(
        paths, header=True, multiLine=True, quote='"', escape='"', nullValue="", mode="PERMISSIVE", columnNameOfCorruptRecord=LINE)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    fits = lines.where(F.col(LINE).isNull()).select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if c in texts else F.col(f"`{c}`") for c in schema.names])
    table, quarantine = os.path.join(folder, "table"), os.path.join(folder, "quarantine")
    fits.write.parquet(table)
    lines.where(F.col(LINE).isNotNull()).write.parquet(quarantine)

    loaded = spark.read.schema(schema).parquet(table)
    missing = sum((F.col(f"`{c}`").isNull().cast("long") for c in schema.names), F.lit(0))
    chars = sum((F.coalesce(F.char_length(F.col(f"`{c}`")), F.lit(0)) for c in texts), F.lit(0))
    rejected = spark.read.schema(declared).parquet(quarantine).agg(F.count(F.lit(1)).alias("rejected_rows"))
    report = loaded.agg(F.count(F.lit(1)).alias("loaded_rows"), F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias("missing_cells"),
                        F.coalesce(F.sum(chars), F.lit(0)).cast("long").alias("text_chars"))
    return report.crossJoin(rejected).select("loaded_rows", "rejected_rows", "missing_cells", "text_chars")  # one row each
