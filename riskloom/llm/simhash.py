"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Two fingerprints are linked when they differ in at most ``max_bits`` bits. The
tables are built so that none of these pairs can be missed: each of the 64 bit
positions gets a vector of ``max_bits + 1`` bits, and every non-zero vector v
gives one table, which compares the positions whose vector has an odd inner
product with v. Up to ``max_bits`` differing positions always have a common v
that is orthogonal to all of them, so the pair agrees in that table's key.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.scratch import Scratch

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: lowers A-Z and splits at ASCII white space
    if not words:
        return 0
    digest, n = xxhash.xxh64_digest, max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        some = [b" ".join(words[i:i + shingle_words]) for i in range(at, min(n, at + (1 << 16)))]
        hashes = np.frombuffer(b"".join([digest(s, HASH_SEED) for s in some]), np.uint8)
        ones += np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fp"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(each, "doc_id long, fp long")


def covering_masks(max_bits: int) -> list[int]:
    """The bit masks of the tables, as signed 64-bit integers: 2 ** (max_bits + 1) - 1 of them."""
    size = 1 << (max_bits + 1)
    masks = []
    for v in range(1, size):
        mask = sum(1 << i for i in range(BITS) if (i % size & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _balls(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint with every value at most ``radius`` (0, 1 or more) bits away, and that distance."""
    near = prints.select("node", "fp", F.col("fp").alias("z"), F.lit(-1).alias("last"), F.lit(0).alias("far"))
    out = near
    for _ in range(radius):
        near = near.selectExpr("node", "fp", "z", "far", f"explode(sequence(last + 1, {BITS})) AS bit").where(f"bit < {BITS}") \
            .selectExpr("node", "fp", "z ^ shiftleft(1L, bit) AS z", "bit AS last", "far + 1 AS far")
        out = out.unionByName(near)
    return out.select("node", "z", "far")


def _links_by_midpoint(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect exactly what pairs within ``max_bits`` bits connect, without listing the pairs.

    Two fingerprints are that close exactly when some value z lies within half the
    distance of both. All that meet at one z are tied to the smallest of them, so
    the rows grow with the fingerprints, not with the square of a dense group.
    """
    short, long = max_bits // 2, max_bits - max_bits // 2
    ball = _balls(prints, long)
    hub = ball.where(F.col("far") <= short).groupBy("z").agg(F.min("node").alias("hub"))
    return ball.join(hub, "z").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def links(prints: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints (node, fp) at most ``max_bits`` bits apart.

    Members of a table's bucket are compared pair by pair while the bucket holds
    fewer members than a fingerprint has midpoints; members of larger buckets are
    linked through midpoints. Both ways are exact.
    """
    masks = covering_masks(max_bits)
    full = sum(comb(BITS, i) for i in range(max_bits - max_bits // 2 + 1))
    keys = ", ".join(f"struct({i} AS t, fp & {m}L AS k)" for i, m in enumerate(masks))
    filed = prints.selectExpr("node", "fp", f"inline(array({keys}))")
    sizes = filed.groupBy("t", "k").agg(F.count("*").alias("n")).where("n > 1")
    shared = scratch.keep(filed.join(sizes, ["t", "k"]), "buckets")
    few = shared.where(F.col("n") <= full)
    pairs = few.alias("x").join(few.alias("y"), ["t", "k"]).where(
        f"x.node < y.node AND bit_count(x.fp ^ y.fp) <= {max_bits}").selectExpr("x.node AS a", "y.node AS b")
    crowded = shared.where(F.col("n") > full).select("node", "fp").distinct()
    return pairs.unionByName(_links_by_midpoint(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others.

    Returns one row per document: doc_id, fingerprint (16 lowercase hex digits)
    and component_id, the smallest doc_id of its group, itself included. Null and
    wordless texts have fingerprint zero and are linked like any other. Repeated
    rows stay. A document without a doc_id joins the group of equal fingerprints,
    and has a null component_id where no document of that fingerprint has an id.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(fingerprints(docs, shingle_words), "fingerprints")
    nodes = scratch.keep(prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct")
    groups = connected_components(links(nodes, max_bits, scratch), scratch)
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without their near duplicates: of each group, the one with the smallest doc_id stays.

    Columns stay as they are. Of repeated rows with one doc_id a single one stays;
    documents without a doc_id cannot be told apart and stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__kept")).distinct()
    named = docs.join(kept, docs["doc_id"] == kept["__kept"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
