"""Near-duplicate passages between documents, found by compact windows.

A text is a sequence of five-word shingles. For one hash function, every stretch
of it has a least shingle; the stretches with the same one, at the same place,
form a compact window: all that lie between two bounds and include the place.
The windows are the nodes of the Cartesian tree over the hashes, and those wide
enough for a passage are few. Similar passages have the same least shingle under
most hash functions, so their windows meet, and the documents are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.grams import ODD, mixed
from riskloom.llm.scratch import Scratch

SHINGLE = 5
FUNCTIONS = 3
SEEDS = mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * ODD)
PLACE_BITS = 24
GAP = 12
MARGIN = 100
SIDE = 11


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of the five-word shingles of a text."""
    n = len(words) - SHINGLE + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = hashes[:n].copy()
    for j in range(1, SHINGLE):
        out = out * ODD + hashes[j:j + n]
    return mixed(out)


def compact_windows(row: np.ndarray, least: int, seed: np.uint64) -> list[tuple[int, int, int, int]]:
    """(signature, low, place, high) of every compact window of at least ``least`` shingles, in order of place.

    The place is the least shingle of some stretch of ``least`` shingles, and a
    window ends before the next smaller one on either side; those are places of
    wider windows, so one stack over the places finds all bounds.
    """
    windows = []
    step = (1 << PLACE_BITS) - least
    for start in range(0, max(0, len(row) - least + 1), step):
        part = row[start:start + step + least - 1]
        values, low = mixed(part ^ seed), np.uint64((1 << PLACE_BITS) - 1)
        keys, have = (values & ~low) | np.arange(len(part), dtype=np.uint64), 1
        while have < least:
            more = min(have, least - have)
            keys = np.minimum(keys[:-more], keys[more:])
            have += more
        keys = np.unique(keys)
        keys = keys[np.argsort(keys & low)]
        places, order = (keys & low).astype(np.int64).tolist(), keys.tolist()
        lows, highs, open_ = [0] * len(places), [len(part) - 1] * len(places), []
        for i, key in enumerate(order):
            while open_ and order[open_[-1]] > key:
                highs[open_.pop()] = places[i] - 1
            lows[i] = places[open_[-1]] + 1 if open_ else 0
            open_.append(i)
        signatures = values[places].view(np.int64).tolist()
        windows += [(s, start + a, start + p, start + b) for s, a, p, b in zip(signatures, lows, places, highs)]
    return windows


def stretch_hashes(row: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of ``row`` between the given bounds; equal stretches have equal ones, wherever they stand."""
    powers = np.cumprod(np.full(len(row), ODD))
    back = np.cumprod(np.full(len(row) + 1, pow(int(ODD), -1, 1 << 64), np.uint64))
    sums = np.append(np.uint64(0), (row * powers).cumsum())
    return mixed((sums[ends] - sums[begins]) * back[begins])


def shared_starts(places: np.ndarray, before: np.ndarray, after: np.ndarray, least: int, n: int) -> np.ndarray:
    """Where stretches of ``least`` shingles start that lie in one of the given windows for every hash function; ``n`` can be starts."""
    first, last = places - np.minimum(before, least - 1), places + np.minimum(after - least + 1, 0)
    steps = np.bincount(np.clip(first, 0, n), minlength=n + 1) - np.bincount(np.clip(last + 1, 0, n), minlength=n + 1)
    return np.flatnonzero(steps.cumsum()[:n] >= FUNCTIONS)


def settle_shared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tell which windows (signature, content, doc_id, place, before, after) of one lot another document of the lot shares.

    Of windows with equal content, those of the first document keep their signature,
    to meet the windows of other lots. The others are settled and get a signature of
    their own, so that a passage with very many copies spreads over all tasks.
    Returns the rows, which are shared, and which are settled.
    """
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    differ = rows[1:, :2] != rows[:-1, :2]
    bounds = [np.flatnonzero(np.append(True, d))[:len(rows)] for d in (differ[:, 0], differ.any(axis=1))]
    times = [np.diff(np.append(b, len(rows))) for b in bounds]
    shared = np.repeat(np.minimum.reduceat(rows[:, 2], bounds[0]) != np.maximum.reduceat(rows[:, 2], bounds[0]), times[0])
    settled = np.repeat(rows[bounds[1], 2], times[1]) != rows[:, 2]
    own = (rows[:, 0] + rows[:, 2] * 1_000_003 + rows[:, 3])[settled]
    rows[settled, 0] = mixed(own.view(np.uint64) * ODD).view(np.int64)
    return rows, shared, settled


def run_starts(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (in y, in x) of equal numbers that no equal pair precedes, ordered by diagonal; numbers count from 0."""
    base = int(max(x.max(initial=0), y.max(initial=0))) + 3
    keys = x * base + np.append(base - 1, x[:-1])  # by number, then by the one before it; nothing precedes both firsts
    order = keys.argsort(kind="stable")
    keys, own = keys[order], y * base + np.append(base - 2, y[:-1])
    bounds = [np.searchsorted(keys, k) for k in (y * base, own, own + 1, (y + 1) * base)]
    found = []
    for low, high in (bounds[:2], bounds[2:]):
        n = high - low
        found.append((np.repeat(np.arange(len(y)), n), order[np.arange(n.sum()) + np.repeat(low - n.cumsum() + n, n)]))
    i, j = (np.concatenate(c) for c in zip(*found))
    by = np.lexsort((i, j - i))
    return i[by], j[by]


def common_passages(x: np.ndarray, y: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of ``y`` that ``x`` has too: first shingle and count in y, the same in x, and their Jaccard similarity.

    Every longest run of equal shingles counts, wherever else its shingles occur. Runs
    are joined over small gaps as long as the joined passages stay similar. Of the
    copies of a passage in ``x``, the first one is returned.
    """
    if np.array_equal(x, y):
        return [(0, len(y), 0, len(x), 1.0)] if len(y) >= least else []
    _, numbers = np.unique(np.concatenate([x, y]), return_inverse=True)
    p, q = numbers[:len(x)], numbers[len(x):]
    starts, places = run_starts(p, q)
    ends, _ = run_starts(p[::-1], q[::-1])  # the same diagonals, backwards
    ends = len(y) - ends[::-1]
    order = np.lexsort((places, starts))

    def alike(a: int, b: int, c: int, d: int) -> float:
        mine, other = set(q[a:b].tolist()), set(p[c:d].tolist())
        return len(mine & other) / len(mine | other)

    ending: dict[int, list[tuple[int, int, int, int]]] = {}  # joined runs by where they end in y
    for a, b, c in zip(starts[order].tolist(), ends[order].tolist(), places[order].tolist()):
        now, last = (a, b, c, c + b - a), None
        while now != last:
            last = now
            for r in (r for k in range(-1, 2) for r in ending.get(now[0] // GAP + k, ())):
                if r[0] < now[0] and r[1] < now[1] and r[2] < now[2] and r[3] < now[3] and abs(now[0] - r[1]) <= GAP and abs(now[2] - r[3]) <= GAP \
                        and alike(r[0], now[1], r[2], now[3]) >= similarity:
                    ending[r[1] // GAP].remove(r)
                    now = (r[0], now[1], r[2], now[3])
                    break
        ending.setdefault(now[1] // GAP, []).append(now)
    out, reached = [], 0
    for a, b, c, d in sorted((r for rs in ending.values() for r in rs), key=lambda r: (r[0], -r[1], r[2])):
        if min(b - a, d - c) >= least and b > reached:
            out.append((a, b - a, c, d - c, alike(a, b, c, d)))
            reached = b
    return out


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Find passages of at least ``words`` words that an earlier document has too, exactly or nearly.

    Windows of equal content are tied to the first document, by doc_id, that has them.
    Only that one's are taken apart, where other contents share their signature: each
    stretch of ``words`` words is tied to the first document that has it, so no exact
    copy is missed. For near copies, each window that other documents share is tied to the first document with
    the same ``SIDE`` shingles before its place, and to the first with the same ones
    after it. A near copy has several such places, and an earlier text that is merely
    similar differs around some of them. So the pairs grow with the documents and not
    with the square of a passage's copies, and a passage that is common to thousands
    of documents is reported for each of them. Returns one row per passage: doc_id,
    first_word, n_words, match_doc_id, match_first_word, match_n_words and
    similarity (Jaccard, of five-word shingles). Documents without a doc_id, with
    short texts or without text give no rows. Repeated rows count once. Of documents
    that tie for a passage, the smallest doc_id is the first. Texts may be of any length.
    """
    least = words - SHINGLE + 1
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [np.zeros((0, 6), np.int64)]
                for doc, text in zip(batch.column(0).slice(at, 500).to_pylist(), batch.column(1).slice(at, 500)):
                    row = shingles(split_words(text.as_py()))
                    found = [compact_windows(row, least, seed) for seed in SEEDS]
                    if found[0]:
                        signature, low, place, high = np.array(sum(found, []), np.int64).T
                        content, n = np.zeros(len(low), np.int64), len(found[0])  # one function is enough for exact copies
                        content[:n] = stretch_hashes(row, low[:n], high[:n] + 1).view(np.int64) | 1
                        rows.append(np.column_stack([signature, content, np.full(len(low), doc), place, place - low, high - place]))
                made, shared, settled = settle_shared(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(made.T, [pa.int64()] * 3 + [pa.int32()] * 3)), pa.array(shared), pa.array(settled)],
                                                 names=["signature", "content", "doc_id", "place", "before", "after", "shared", "settled"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each document may share with others, with first and last place: windows, stretches of some, and the shingles beside all shared places."""
        for batch in batches:
            listed = batch.column(2)
            ends = listed.value_lengths().to_numpy().cumsum()
            fields = [np.split(c.to_numpy(zero_copy_only=False), ends[:-1]) for c in listed.flatten().flatten()]
            for doc, text, place, before, after, whole, apart in zip(batch.column(0).to_pylist(), batch.column(1), *fields):
                row = shingles(split_words(text.as_py()))
                n = max(0, len(row) - least + 1)
                low, high = place - before, place + after + 1
                open_ = np.subtract(*(np.bincount(np.clip(at[apart], 0, len(row)), minlength=len(row) + 1) for at in (low, high - least + 1)))
                starts = shared_starts(place, before, after, least, n)
                starts = starts[open_.cumsum()[starts] > 0]
                sides = np.append(place, place - SIDE + 1)
                begins = np.concatenate([low[whole], starts, sides])
                past = np.concatenate([high[whole], starts + least, sides + SIDE])
                inside = (begins >= 0) & (past <= len(row))
                begins, past = begins[inside], past[inside]
                made = stretch_hashes(row, begins, past).view(np.int64)
                order = made.argsort()
                made, begins, past = made[order], begins[order].astype(np.int32), past[order].astype(np.int32)
                first = np.flatnonzero(np.append(True, made[1:] != made[:-1]))[:len(made)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[first]), pa.array(np.full(len(first), doc)), pa.array(np.minimum.reduceat(begins, first)), pa.array(np.maximum.reduceat(past, first))],
                    names=["stretch", "doc_id", "place", "last"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The piece of each later document that may be in the earlier one."""
        for batch in batches:
            for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                own, rows = split_words(text.as_py()), []
                for m in found:
                    low = max(0, m["low"] - MARGIN)
                    rows.append((m["a"], max(0, m["a_low"] - MARGIN), m["a_high"] + MARGIN, doc, low, b" ".join(own[low:m["high"] + MARGIN])))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(zip(*rows))],
                                                 names=["a", "a_low", "a_high", "b", "b_low", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, last, own = [pa.int64()] * 6 + [pa.float64()], None, []
        for batch in batches:
            rows = []
            for text, a, low, high, b, b_low, piece in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
                if a != last:  # rows of one earlier document come together
                    last, own = a, split_words(text.as_py())
                rows += [(b, b_low + i, n + SHINGLE - 1, a, low + j, m + SHINGLE - 1, s) for i, n, j, m, s in common_passages(
                    shingles(own[low:high]), shingles(piece.split()), least, similarity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)], names=names)

    names = ["doc_id", "first_word", "n_words", "match_doc_id", "match_first_word", "match_n_words", "similarity"]
    windows = texts.mapInArrow(read, "signature long, content long, doc_id long, place int, before int, after int, shared boolean, settled boolean")
    scratch, alike, equal = Scratch(docs.sparkSession, "passages"), Window.partitionBy("signature"), Window.partitionBy("signature", "content")
    shared = windows.withColumn("first", F.min("doc_id").over(equal)) \
        .withColumn("others", F.min("doc_id").over(alike) != F.max("doc_id").over(alike)).withColumn("contents", F.min("content").over(alike) != F.max("content").over(alike)) \
        .where("shared OR others").withColumn("whole", F.expr("content <> 0")).withColumn("apart", F.expr("contents AND NOT settled AND doc_id = first")) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("place", "before", "after", "whole", "apart")).alias("windows"))  # fewer than its words
    parts = scratch.keep(texts.join(shared, "doc_id").select("doc_id", "text", "windows").mapInArrow(stretches, "stretch long, doc_id long, place int, last int"), "stretches")
    firsts = parts.groupBy("stretch").agg(F.min(F.struct("doc_id", "place", "last")).alias("found"), F.max("doc_id").alias("end")).where("found.doc_id <> end").drop("end")
    pairs = scratch.keep(
        parts.join(firsts, "stretch").where("found.doc_id <> doc_id")
        .groupBy(F.col("doc_id").alias("b"), F.col("found.doc_id").alias("a")).agg(
            F.min("place").alias("low"), F.max("last").alias("high"), F.min("found.place").alias("a_low"), F.max("found.last").alias("a_high")), "pairs")
    listed = pairs.groupBy(F.col("b").alias("doc_id")).agg(F.collect_list(F.struct("a", "low", "high", "a_low", "a_high")).alias("found"))  # fewer than its windows
    pieces = texts.join(listed, "doc_id").select("doc_id", "text", "found") \
        .mapInArrow(cut, "a long, a_low long, a_high long, b long, b_low long, piece binary")
    return texts.join(pieces, F.col("doc_id") == F.col("a")).select("text", "a", "a_low", "a_high", "b", "b_low", "piece").mapInArrow(
        compare, ", ".join(f"{n} {'double' if n == 'similarity' else 'long'}" for n in names)).distinct()
