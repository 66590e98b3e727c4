"""Intermediate tables of one run, kept in the folder that all executors share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage import run_folder


class Scratch:
    """Writes tables under a folder of its own, so that a lost executor costs no recomputation."""

    def __init__(self, spark: SparkSession, kind: str) -> None:
        self.spark = spark
        self.root = run_folder(spark, kind)
        self._n = 0

    def path(self, name: str) -> str:
        self._n += 1
        return os.path.join(self.root, f"{self._n}-{name}")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
