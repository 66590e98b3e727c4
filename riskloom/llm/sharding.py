"""Shards of equal size from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import json
from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch

LEAST_CELLS_BITS = 12


def ring(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """The virtual nodes of all shards as (cell, shard), clockwise. A new shard adds nodes and moves none."""
    return sorted((xxhash.xxh64_intdigest(f"{s}/{v}") % cells, s) for s in range(shards) for v in range(virtual_nodes))


def deal(counts: dict[int, int], nodes: list[tuple[int, int]], rooms: list[int]) -> list[dict[str, int]]:
    """Which shard takes which keys of each cell, with at most ``rooms[s]`` keys for shard s.

    The keys of a cell belong to the next virtual node clockwise. Keys that find
    its shard full go on clockwise to the next node whose shard has room. Returns
    runs of a cell's keys: ``cell``, ranks ``low`` to ``high`` (excluded), their
    ``shard`` and the slot of the first one there.
    """
    room, runs = list(rooms), []

    def give(cell: int, low: int, n: int, shard: int) -> None:
        runs.append({"cell": cell, "low": low, "high": low + n, "shard": shard, "slot": rooms[shard] - room[shard]})
        room[shard] -= n

    over = []
    for cell in sorted(counts):
        shard = nodes[bisect_left(nodes, (cell, -1)) % len(nodes)][1]
        n = min(counts[cell], room[shard])
        if n:
            give(cell, 0, n, shard)
        if n < counts[cell]:
            over.append((cell, n))
    free = [x for x in nodes if room[x[1]]]
    for cell, low in over:
        while low < counts[cell]:
            shard = free[bisect_left(free, (cell, -1)) % len(free)][1]
            n = min(counts[cell] - low, room[shard])
            give(cell, low, n, shard)
            low += n
            if not room[shard]:
                free = [x for x in free if x[1] != shard]
    return runs


def assign_shards(docs: DataFrame, shards: int = 24, virtual_nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """Place every document in one of ``shards`` shards.

    A document's place on the ring follows from its doc_id. No shard takes more
    than (1 + slack) times the mean count; without slack the counts differ by one
    at most, the lower shards being the larger ones. More slack moves fewer
    documents when shards are added.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law
    ("rows"), shard, slot (the place in the shard, gapless from 0) and grown_shard
    (always null: where a document goes when a shard is added depends on the
    counts). A null text counts as empty; documents without a doc_id are placed by
    their text. Repeated rows each take a slot of their own.
    """
    bits = max(LEAST_CELLS_BITS, (4 * shards * virtual_nodes - 1).bit_length())
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = Scratch(docs.sparkSession, "sharding").keep(docs.select(
        F.col("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        place.alias("place"), F.shiftrightunsigned(place, 64 - bits).cast("int").alias("cell")), "keys")

    counts = {r["cell"]: r["count"] for r in keyed.groupBy("cell").count().collect()}  # a row for each cell at most
    total = sum(counts.values())
    even = [total // shards + (s < total % shards) for s in range(shards)]
    runs = deal(counts, ring(shards, virtual_nodes, 1 << bits), [max(n, int((1 + slack) * total / shards)) for n in even])
    shape = "array<struct<cell:int,low:long,high:long,shard:int,slot:long>>"
    dealt = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(runs)), shape))) \
        .withColumnsRenamed({"cell": "of", "slot": "first"})

    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32")) - 1)
    return ranked.join(F.broadcast(dealt), F.expr("cell = of AND rank >= low AND rank < high")).select(  # cells + shards rows at most
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (F.col("first") + F.col("rank") - F.col("low")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
