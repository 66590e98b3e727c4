"""Mixing sources to target weights by repeating and thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 16


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight`` to a table of sources: the given weights in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _extra_copy(key: Column, rate: Column, draw: Column) -> Column:
    """Whether a document gets one more copy: a coin seeded by its key, with the rate's fraction as probability."""
    return F.shiftrightunsigned(F.xxhash64(key, draw), 11) / F.lit(float(1 << 53)) < rate - F.floor(rate)


def _copies(key: Column, rate: Column, draw: Column) -> Column:
    return (F.floor(rate) + _extra_copy(key, rate, draw).cast("int")).cast("int")


def source_rates(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """How often each source's documents are to be repeated.

    ``share`` times the words of all documents are dealt to the sources by
    weight. No source gets more than ``most`` times its own words; what it can't
    take is dealt again to the others.

    Returns the sources (source, weight, source_size, target, rate, draw) and the
    documents without their texts (doc_id, source, key, size). The fraction of a
    rate is settled by coins. Of a few series of coins, each source uses the one
    (``draw``) that takes it nearest to its target, which matters for small sources.
    """
    sized = scratch.keep(docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64("doc_id", "text").alias("key"),
        word_count().alias("size")), "sizes")
    per_source = scratch.keep(
        cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "sources")

    total = (per_source.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, -1.0
    while level != before:  # a target is weight * level, or the source's limit; the level only rises
        full = F.col("source_size") * most <= F.col("weight") * level
        taken, open_weight = per_source.agg(
            F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight")))).first()
        before = level
        if open_weight:
            level = max(level, (total - (taken or 0.0)) / open_weight)
    rated = per_source.withColumn("target", F.least(F.col("weight") * level, F.col("source_size") * most)) \
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))

    drawn = sized.join(rated.select(F.col("source").alias("from"), "rate"), F.col("source").eqNullSafe(F.col("from"))) \
        .groupBy("source").agg(*[F.sum(F.when(_extra_copy(F.col("key"), F.col("rate"), F.lit(i)), F.col("size")).otherwise(0)).alias(f"d{i}") for i in range(DRAWS)])
    error = [F.struct(F.abs(F.floor("rate") * F.col("source_size") + F.col(f"d{i}") - F.col("target")), F.lit(i).alias("draw"))
             for i in range(DRAWS)]
    chosen = rated.join(drawn.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))) \
        .select("source", "weight", "source_size", "target", "rate", F.array_min(F.array(*error))["draw"].alias("draw"))
    return scratch.keep(chosen, "rates"), sized


def mixture_plan(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What the mix takes of each document, without the texts.

    Returns doc_id, size (words), source_size, target (both of its source), taken
    (words, repeats counted), source and copies. Null texts have size 0; a null
    source is a source of its own. Repeated rows are counted, and all get the same
    number of copies. An empty table gives an empty plan.
    """
    rates, sized = source_rates(docs, weights, share, most, Scratch(docs.sparkSession, "mixing"))
    rates = rates.withColumnRenamed("source", "from")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("from"))).withColumn(
        "copies", _copies(F.col("key"), F.col("rate"), F.col("draw"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: every document as often as ``mixture_plan`` says, with its columns as they are."""
    rates, _ = source_rates(docs, weights, share, most, Scratch(docs.sparkSession, "mixing"))
    rates = rates.select(F.struct("source", "rate", "draw").alias("__mix"))
    joined = docs.join(rates, docs["source"].cast("string").eqNullSafe(F.col("__mix.source")))
    times = _copies(F.xxhash64(docs["doc_id"], docs["text"]), F.col("__mix.rate"), F.col("__mix.draw"))
    return joined.where(times > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), times))).drop("__mix", "__copy")
