"""Near-duplicate lines by MinHash: one line of each group of similar lines stays.

Lines are compared by their sets of eight-byte grams, in lower case and with
single spaces. Signatures are cut into bands; lines that agree in a band are
candidates, and are linked when the exact Jaccard similarity of their grams is
high enough. Linked lines form groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.grams import ODD, SIZE, grams, mixed
from riskloom.llm.scratch import Scratch

BANDS, ROWS = 9, 4
#: A mask and an odd factor for each hash function; 32 bits are enough for the grams of one line.
SEEDS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * ODD)
MASKS, FACTORS = (SEEDS >> np.uint64(32)).astype(np.uint32), SEEDS.astype(np.uint32) | np.uint32(1)
SMALL_BUCKET = 32
CHUNK_BYTES = 1 << 16
WORD = re.compile(rb"[0-9a-z\x80-\xff]")


def normal_lines(text: str | None) -> list[bytes]:
    return [b" ".join(x.split()) for x in (text or "").encode("utf-8", "replace").lower().split(b"\n")]


def band_keys(lines: list[bytes]) -> np.ndarray:
    """The keys of each line's bands; every line has at least eight bytes."""
    sizes = np.array(list(map(len, lines)), np.int64)
    n = sizes - SIZE + 1
    inside = np.arange(n.sum()) + np.repeat(np.arange(len(lines)) * (SIZE - 1), n)
    hashes, firsts = (mixed(grams(b"".join(lines))[inside] * ODD) >> np.uint64(32)).astype(np.uint32), n.cumsum() - n
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        for i in range(band * ROWS, (band + 1) * ROWS):
            keys[:, band] = keys[:, band] * ODD + np.minimum.reduceat((hashes ^ MASKS[i]) * FACTORS[i], firsts)
        keys[:, band] = mixed(keys[:, band] + SEEDS[band])
    return keys.view(np.int64)


def _read_lines(docs: DataFrame) -> DataFrame:
    """(id, place, line, keys): each line by its hash, with band keys where a batch has it first and it has eight bytes or more."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in batches:
            seen.clear()
            ids, places, hashes, keys, held, size = [], [], [], [], [], 0

            def flush() -> pa.RecordBatch:
                made = iter(band_keys(held).tolist() if held else [])
                out = pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(hashes, pa.int64()),
                     pa.array([next(made) if k else None for k in keys], pa.list_(pa.int64()))], names=["id", "place", "line", "keys"])
                for x in (ids, places, hashes, keys, held):
                    x.clear()
                return out

            for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                for place, line in enumerate(normal_lines(text.as_py())):
                    if len(line) < SIZE and not WORD.search(line):
                        continue
                    h = xxhash.xxh3_64_intdigest(line) - (1 << 63)
                    new = len(line) >= SIZE and h not in seen
                    if new:
                        seen.add(h)
                        held.append(line)
                        size += len(line)
                    ids.append(doc)
                    places.append(place)
                    hashes.append(h)
                    keys.append(new)
                    if size >= CHUNK_BYTES:
                        yield flush()
                        size = 0
            yield flush()

    return docs.mapInArrow(each, "id long, place int, line long, keys array<long>")


def _candidates(lines: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of different lines with a common band, a < b, and the lines of large buckets.

    All pairs of a small bucket are candidates. In a larger one each line first meets
    the first and the next one in an order of the bucket's own, which links most of a
    group; ``_rare_pairs`` finds what is still apart.
    """
    bucket = Window.partitionBy("key")
    filed = lines.where("keys IS NOT NULL").select("line", F.explode("keys").alias("key")).distinct().withColumn("turn", F.xxhash64("line", "key"))
    order = bucket.orderBy("turn", "line")
    met = filed.withColumn("first", F.first("line").over(order)).withColumn("next", F.lead("line").over(order)) \
        .withColumn("n", F.count("*").over(bucket))
    met = scratch.keep(met.where("n > 1").select("key", "line", "first", "next", "n"), "buckets")
    small = met.where(F.col("n") <= SMALL_BUCKET).select("key", "line")
    pairs = small.alias("x").join(small.alias("y"), "key").select(F.col("x.line").alias("a"), F.col("y.line").alias("b"))
    large = met.where(F.col("n") > SMALL_BUCKET)
    for other in ("first", "next"):
        pairs = pairs.unionByName(large.select(F.least("line", other).alias("a"), F.greatest("line", other).alias("b")))
    return pairs.where("a < b").distinct(), large.select("line").distinct()


def _rare_pairs(texts: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of lines (line, group, bytes) of different groups, among them all with a similarity of ``least`` or more.

    With the grams of each line ordered from the rarest on, similar lines have one in
    common before the last ``least`` of them, and enough of them from the first common one on.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            own = [np.unique(grams(x)).view(np.int64) for x in batch.column(2).to_pylist()]
            sizes = np.array(list(map(len, own)), np.int64)
            columns = [np.repeat(c, sizes) for c in (batch.column(0).to_numpy(), batch.column(1).to_numpy(), sizes)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate(own))], names=["line", "group", "size", "gram"])

    listed = scratch.keep(texts.select("line", "group", "bytes").mapInArrow(each, "line long, group long, size long, gram long"), "grams")
    times = listed.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    ordered = listed.join(times, "gram").groupBy("line", "group", "size").agg(F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("common"))
    # Grams of one line only are the rarest: they come before the common ones.
    early = ordered.withColumn("n", F.expr(f"int(size(common) - ceil({least} * size - 1e-6) + 1)")).where("n > 0") \
        .select("line", "group", "size", F.size("common").alias("all"), F.posexplode(F.slice("common", F.lit(1), F.col("n"))).alias("place", "at")) \
        .select("line", "group", "size", F.col("at.gram").alias("gram"), (F.col("all") - F.col("place")).alias("left"))
    return early.alias("x").join(early.alias("y"), "gram").where(
        f"x.line < y.line AND x.group <> y.group AND least(x.left, y.left) >= {least / (1 + least)} * (x.size + y.size) - 1e-6") \
        .select(F.col("x.line").alias("a"), F.col("y.line").alias("b")).distinct()


def _line_texts(docs: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, bytes) of the wanted lines, each read from the first document that has it."""
    at = lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.min(F.struct("id", "place")).alias("at"))
    listed = at.groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("line", "at.place")).alias("lines"))  # as many as the text has

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, found in zip(b.column(0), b.column(1).to_pylist()):
                own = normal_lines(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([r["line"] for r in found], pa.int64()), pa.array([own[r["place"]] for r in found], pa.binary())],
                                                 names=["line", "bytes"])

    return docs.join(listed, "id").select("text", "lines").mapInArrow(each, "line long, bytes binary")


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sets of grams have a Jaccard similarity of ``least`` or more."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            pairs = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            sets = {line: set(grams(line).tolist()) for line in {x for pair in pairs for x in pair}}
            keep = []
            for x, y in pairs:
                both = len(sets[x] & sets[y])
                keep.append(both >= least * (len(sets[x]) + len(sets[y]) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x, y = (texts.select(F.col("line").alias(end), F.col("bytes").alias(f"{end}_bytes")) for end in "ab")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "a_bytes", "b_bytes").mapInArrow(each, "a long, b long")


def _merged(groups: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The groups (line, group) after those that the links (a, b) between lines join have become one."""
    ends = [groups.select(F.col("line").alias(end), F.col("group").alias(f"{end}_group")) for end in "ab"]
    between = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    joined = connected_components(between, scratch)
    return scratch.keep(groups.join(joined, F.col("group") == F.col("node"), "left").select("line", F.coalesce("component", "group").alias("group")), "groups")


def similar_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Find the lines that repeat an earlier line, exactly or nearly.

    Of each group of lines linked by a similarity of ``least`` or more, the first
    stays: that of the smallest doc_id, and there the first line. Lines of fewer
    than eight bytes are only compared for equality, and those without a letter or
    digit, such as blank lines and brackets, always stay. Returns doc_id,
    n_lines, n_dropped and dropped (numbers of the lines to drop, from 0, ascending)
    for every document; null texts have no lines. Documents without a doc_id, and
    rows that repeat a doc_id with another text, are told apart by their texts; equal rows
    share one result.
    """
    scratch = Scratch(docs.sparkSession, "fuzzy-lines")
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = named.withColumn("id", F.coalesce("doc_id", F.xxhash64("text")))
    lines = scratch.keep(_read_lines(texts.select("id", "text")), "lines")
    pairs, crowded = _candidates(lines, scratch)
    pairs = scratch.keep(pairs, "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    bytes_of = scratch.keep(_line_texts(texts.select("id", "text"), lines, ends), "texts")

    # First one pair for each line; of the others, only those that may still join two groups.
    tried = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    groups = _merged(bytes_of.select("line", F.col("line").alias("group")), _similar(tried, bytes_of, least), scratch)
    apart = pairs.join(groups.toDF("a", "ga"), "a").join(groups.toDF("b", "gb"), "b").where("ga <> gb").select("a", "b").join(tried, ["a", "b"], "left_anti")
    groups = _merged(groups, _similar(apart, bytes_of, least), scratch)
    grouped = bytes_of.join(crowded, "line", "left_semi").join(groups, "line").select("line", "group", "bytes")
    groups = _merged(groups, _similar(_rare_pairs(grouped, least, scratch), bytes_of, least), scratch)

    placed = lines.select("id", "place", "line").join(groups, "line", "left").select("id", "place", F.coalesce("group", "line").alias("group"))
    first = placed.groupBy("group").agg(F.min(F.struct("id", "place")).alias("first"))
    dropped = placed.join(first, "group").where("struct(id, place) <> first").groupBy("id").agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    counts = texts.select("doc_id", "id", F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines"))
    return counts.join(dropped, "id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
