"""From raw documents to token files: filter by quality, drop near duplicates and benchmark leaks, mix, encode.

Each stage takes the documents its predecessor kept and returns those that go
on, with the columns of ``documents``; the last one returns what the token
files hold of each document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import decontamination, mixing, quality_model, simhash, token_files
from riskloom.llm.scratch import Scratch
from riskloom.sources.tables import read_raw


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality_model.keep_good(docs, read_raw(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.keep_clean(docs, read_raw(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that each source meets its share."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and what they hold of each."""
    path = Scratch(spark, "corpus-tokens").path("blocks")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
    ("token-ID output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing each result before the next stage reads it."""
    docs, scratch = read_raw(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
