"""The text jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import (
    collocations,
    decontamination,
    fuzzy_lines,
    lexical_search,
    mixing,
    passages,
    quality_model,
    quality_rules,
    repeated_bytes,
    secrets,
    sharding,
    simhash,
    token_files,
)
from riskloom.llm.scratch import Scratch
from riskloom.sources.tables import read_raw


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_raw(spark, base, "documents"), shingle_words=3, max_bits=2)


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words a training mix takes from every document so that each source meets its target share."""
    return mixing.mixture_plan(read_raw(spark, base, "documents")).drop("source", "copies")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard, of 24 with equal counts, and the slot in it that every document goes to."""
    return sharding.assign_shards(read_raw(spark, base, "documents"), shards=24)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    return quality_rules.judge(read_raw(spark, base, "documents"), read_raw(spark, base, "labels"))


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and report what the files hold of each."""
    path = Scratch(spark, "token-files").path("blocks")
    token_files.write_token_files(read_raw(spark, base, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score, from a classifier trained on the labelled documents that are not held out."""
    return quality_model.score_documents(read_raw(spark, base, "documents"), read_raw(spark, base, "labels"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark passages that documents hold."""
    return decontamination.find_leaks(read_raw(spark, base, "documents"), read_raw(spark, base, "benchmark"))


def repeated_byte_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    return repeated_bytes.remove_repeated(read_raw(spark, base, "documents"), length=200).drop("kept")


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines to drop from every document because an earlier line says the same, or nearly."""
    return fuzzy_lines.similar_lines(read_raw(spark, base, "documents"), least=0.8)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """The passages of 50 words or more that documents share with an earlier document, exactly or nearly."""
    return passages.repeated_passages(read_raw(spark, base, "documents"), words=50, similarity=0.8)


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document: counts by kind, and the places of all spans."""
    return secrets.secret_report(read_raw(spark, base, "documents"))


def collocations_by_language(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.mine_phrases(read_raw(spark, base, "documents"), least=100, longest=5, top=2000)


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(read_raw(spark, base, "documents"), read_raw(spark, base, "benchmark"), k=50)
