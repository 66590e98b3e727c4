"""Removal of byte strings that occur more than once in a collection.

Every place from which a full string (of 200 bytes, say) starts is induced from
a sample of places, the anchors: of the 32-byte grams within the string, the
leftmost one with the least hash. Equal strings have their anchor at the same
distance, so only strings with equal anchor grams need comparing. Consecutive
places with one anchor form a run.

1. Runs are brought together by anchor gram. Runs of equal content repeat as a
   whole. Runs that share a gram with another run but differ around it go on.
2. The contents of those few runs meet again by gram, and are compared string by
   string. The runs of a gram with more than one lot of them are dealt to
   several tasks, whose strings are then compared by their hashes.
3. The strings found are cut from the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.grams import ODD, grams, mixed
from riskloom.llm.scratch import Scratch

GRAM = 32
PLACE_BITS = 24
TOGETHER = 50_000
LOT = 2_000


def _hashes(raw: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place on; ``length`` is a multiple of eight."""
    n = len(raw) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = mixed(grams(raw) * ODD)
    out = eight[:n].copy()
    for j in range(8, length, 8):
        out *= ODD
        out += eight[j:j + n]
    return mixed(out)


def runs(raw: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """The runs of a text: first place, number of places, hash of the anchor gram, hash of the content.

    Very long texts are read in pieces; a run cut at their borders is still compared by its gram.
    """
    step = (1 << PLACE_BITS) - length
    for start in range(0, max(0, len(raw) - length + 1), step):
        piece = raw[start:start + step + length - 1]
        hashes, low = _hashes(piece, GRAM), np.uint64((1 << PLACE_BITS) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, have = length - GRAM + 1, 1
        while have < width:  # the least of ``have`` grams from each place on
            more = min(have, width - have)
            least = np.minimum(least[:-more], least[more:])
            have += more
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        for s, e, g in zip(first.tolist(), [*first[1:].tolist(), len(anchor)], hashes[anchor[first]].view(np.int64).tolist()):
            yield start + s, e - s, g, xxhash.xxh3_64_intdigest(piece[s:e + length - 1]) - (1 << 63)


def _to_spans(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places as spans: first place and number of places."""
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return places[first], np.diff(np.append(first, len(places)))


def _merge_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Settle runs (owner, first, n, gram, content) that have equal content within one lot of texts.

    The first of them stays, to meet the runs of other lots. The others are joined
    to long spans, each with a gram of its own, so that many copies of a text become
    few rows that spread over all tasks. Returns the rows and which are known to be repeated.
    """
    _, one, which, times = np.unique(rows[:, 4], return_index=True, return_inverse=True, return_counts=True)
    known = times[which] > 1
    stays = ~known
    stays[one] = True
    more = rows[~stays]
    goes_on = (more[1:, 0] == more[:-1, 0]) & (more[1:, 1] == more[:-1, 1] + more[:-1, 2])
    begins = np.flatnonzero(np.append(True, ~goes_on)) if len(more) else np.zeros(0, np.int64)
    spans = more[begins]
    if len(spans):
        spans[:, 2] = np.add.reduceat(more[:, 2], begins)
        spans[:, 3] = mixed((spans[:, 4] + spans[:, 0] * 1_000_003).view(np.uint64) * ODD).view(np.int64)
    return np.concatenate([rows[stays], spans]), np.concatenate([known[stays], np.ones(len(spans), bool)])


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, LOT):
                some = b.slice(at, LOT)
                found = [np.array(list(runs((t.as_py() or "").encode("utf-8", "replace"), length)), np.int64).reshape(-1, 4) for t in some.column(2)]
                owner = np.repeat(np.arange(len(found)), list(map(len, found)))
                rows, known = _merge_copies(np.column_stack([owner, np.concatenate(found)]))
                owner = pa.array(rows[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(owner), some.column(1).take(owner), *(pa.array(c) for c in rows.T[1:]), pa.array(known)],
                    names=["id", "mark", "first", "n", "gram", "content", "known"])

    return docs.mapInArrow(each, "id long, mark long, first long, n long, gram long, content long, known boolean")


def _cut_contents(docs: DataFrame, unclear: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs in ``unclear``, from the texts they lie in."""
    listed = unclear.groupBy("id", "mark").agg(F.collect_list(F.struct("first", "n", "gram", "split")).alias("runs"))  # as many as the text is long

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, mark, text, found in zip(*[c.to_pylist() if i != 2 else c for i, c in enumerate(b.columns)]):
                raw = text.as_py().encode("utf-8", "replace")
                rows = [(doc, mark, r["first"], r["gram"], r["split"], raw[r["first"]:r["first"] + r["n"] + length - 1]) for r in found]
                kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["id", "mark", "first", "gram", "split", "bytes"])

    return docs.join(listed, ["id", "mark"]).select("id", "mark", "text", "runs") \
        .mapInArrow(each, "id long, mark long, first long, gram long, split boolean, bytes binary")


def _compare(contents: DataFrame, length: int) -> DataFrame:
    """Spans of the strings that occur twice among runs with equal grams.

    Runs come in order of their grams and are compared in lots of whole grams. Of a
    gram that is split, or has more runs than a lot takes, each lot also reports every
    string once, with its hash, for a comparison between the lots.
    """

    def lot(rows: list[pa.RecordBatch], whole: bool) -> pa.RecordBatch:
        t = pa.Table.from_batches(rows).combine_chunks()
        parts = t["bytes"].to_pylist()
        sizes = np.array(list(map(len, parts)), np.int64)
        n = sizes - length + 1
        owner = np.repeat(np.arange(len(n)), n)
        offset = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
        hashes = _hashes(b"".join(parts), length)[(sizes.cumsum() - sizes)[owner] + offset]
        _, one, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        place = owner * (1 << 40) + offset  # spans never join two runs
        first, count = _to_spans(place[times[which] > 1])
        keys = [None] * len(first)
        one = one[t["split"].to_numpy()[owner[one]]] if whole else one
        first, count = np.append(first, place[one]), np.append(count, np.ones(len(one), np.int64))
        keys += hashes[one].view(np.int64).tolist()
        of = first >> 40
        columns = [t[c].to_numpy()[of] for c in ("id", "mark", "first")]
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(columns[0]), pa.array(columns[1]),
                                           pa.array(columns[2] + (first & ((1 << 40) - 1))), pa.array(count)], names=["key", "id", "mark", "first", "n"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, split = [], 0, False
        for b in batches:
            held.append(b)
            rows += b.num_rows
            if rows < TOGETHER:
                continue
            keys = np.concatenate([x.column(3).to_numpy() for x in held])
            end = int(np.searchsorted(keys, keys[-1]))  # the last gram may go on in the next batch
            t = pa.Table.from_batches(held).combine_chunks()
            if end:
                yield lot(t.slice(0, end).to_batches(), not split)
                held, split = t.slice(end).to_batches(), False
            else:
                yield lot(held, False)
                held, split = [], True
            rows = sum(x.num_rows for x in held)
        if held:
            yield lot(held, not split)

    ordered = contents.repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(each, "key long, id long, mark long, first long, n long")


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes found at another place too, in any text.

    ``length`` is a multiple of eight and at least 64. Strings are judged on the
    texts as given, and never cross texts. Returns one row per document: doc_id,
    n_bytes, n_removed, n_spans (removed pieces), kept_sha256 and kept (the
    remaining bytes). Null counts as empty; of repeated rows, each is a repetition
    of the other. Shorter texts stay whole.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("mark"),
                        F.col("text").cast("string").alias("text"), F.col("doc_id"))
    gram, same = Window.partitionBy("gram"), Window.partitionBy("gram", "content")
    met = _find_runs(texts.select("id", "mark", "text"), length) \
        .withColumn("differ", F.min("content").over(gram) != F.max("content").over(gram)) \
        .withColumn("times", F.count("*").over(same)).withColumn("place", F.row_number().over(same.orderBy("id", "mark", "first")))
    met = met.withColumn("unclear", F.expr("differ AND place = 1")).withColumn("parts", F.ceil(F.count_if("unclear").over(gram) / TOGETHER))
    met = scratch.keep(met.where("times > 1 OR known OR differ").selectExpr(
        "id", "mark", "first", "n", "if(parts > 1, xxhash64(gram, pmod(content, parts)), gram) AS gram", "parts > 1 AS split",
        "times > 1 OR known AS repeated", "unclear"), "runs")

    contents = _cut_contents(texts.select("id", "mark", "text"), met.where("unclear"), length)
    compared = scratch.keep(_compare(contents, length), "compared")
    between = compared.where("key IS NOT NULL").withColumn("times", F.count("*").over(Window.partitionBy("key"))).where("times > 1")
    spans = met.where("repeated").select("id", "mark", "first", "n").unionByName(
        compared.where("key IS NULL").select("id", "mark", "first", "n")).unionByName(between.select("id", "mark", "first", "n"))
    listed = spans.distinct().groupBy("id", "mark").agg(F.collect_list(F.struct("first", "n")).alias("spans"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, spans in zip(b.column(1), b.column(2)):
                raw, end, kept, removed = (text.as_py() or "").encode("utf-8", "replace"), 0, [], 0
                for s, n in sorted((s["first"], s["n"]) for s in spans.as_py() or []):
                    if s > end or not removed:
                        kept.append(raw[end:s])
                        removed += 1
                    end = max(end, s + n + length - 1)
                kept = b"".join([*kept, raw[end:]])
                rows.append((len(raw), len(raw) - len(kept), removed, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(listed, ["id", "mark"], "left").select(F.col("doc_id").cast("long"), "text", "spans") \
        .mapInArrow(each, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
