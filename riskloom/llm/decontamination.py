"""Benchmark passages in documents, found by q-gram counts and confirmed by banded alignment.

A passage of L characters that was copied with at most e edits still shares
L - q + 1 - q * e of its q-grams with the copy, and all of them lie on at most
e + 1 neighbouring diagonals (place in the document minus place in the passage).
Counting shared q-grams in overlapping bands of diagonals therefore misses no
copy; only bands that reach the bound are aligned. Short passages need shorter
q-grams for the bound to say anything, so q follows from the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.grams import ODD, SIZE, grams

CHARACTERS_PER_EDIT = 10
BLOCK_CHARS = 4_000_000
PIECE = 1_000_000  # characters of a text that are searched at once
FILTER_BITS = 22


def normal_characters(text: str | None) -> np.ndarray:
    """The code points of a text in lower case, with one space for each run of white space."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), np.uint32)


def codes(characters: np.ndarray) -> bytes:
    """A byte for each character. Different ones may share it, so equal characters are never told apart, which is what a filter needs."""
    return (characters ^ (characters >> 8)).astype(np.uint8).tobytes()


class Passages:
    """An index of the q-grams of some passages, for one q of at most eight."""

    def __init__(self, q: int, ids: list[int], texts: list[np.ndarray]) -> None:
        self.ids, self.texts, self.q = ids, texts, q
        self.mask = np.uint64((1 << (8 * q)) - 1)
        size = np.array([len(t) for t in texts], np.int64)
        self.edits = size // CHARACTERS_PER_EDIT
        self.least = size - q + 1 - q * self.edits
        every = np.concatenate([self._grams(codes(t)) for t in texts])
        order = every.argsort(kind="stable")
        counts = size - q + 1
        self.item = np.repeat(np.arange(len(size)), counts)[order]
        self.place = (np.arange(len(every)) - np.repeat(counts.cumsum() - counts, counts))[order]
        self.longest = int(size.max()) + 2
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.grams * ODD >> np.uint64(64 - FILTER_BITS)] = True

    def _grams(self, text: bytes) -> np.ndarray:
        return grams(text + bytes(SIZE - self.q)) & self.mask

    def bands(self, text: bytes) -> list[tuple[int, int]]:
        """The (passage, band) pairs whose shared q-grams reach the bound; band b of width w covers diagonals b * w to (b + 2) * w."""
        here = self._grams(text)
        at = np.flatnonzero(self.seen[here * ODD >> np.uint64(64 - FILTER_BITS)])
        if not len(at):
            return []
        k = np.searchsorted(self.grams, here[at])
        same = self.grams[np.minimum(k, len(self.grams) - 1)] == here[at]
        at, k = at[same], k[same]
        times = self.times[k]
        post = np.repeat(self.first[k] - times.cumsum() + times, times) + np.arange(times.sum())
        item = self.item[post]
        band = (np.repeat(at, times) - self.place[post]) // (self.edits[item] + 1)
        span = len(text) + 2 * self.longest
        keys = np.concatenate([item * span + band + self.longest, item * span + band - 1 + self.longest])
        many, which, n = np.unique(keys, return_inverse=True, return_counts=True)
        some = np.flatnonzero((n >= self.least[many // span])[which])
        if not len(some):
            return []
        # Repetitive text meets the same q-gram again and again: each place of the passage counts once.
        places = np.unique(which[some] * self.longest + np.tile(self.place[post], 2)[some]) // self.longest
        many = many[np.bincount(places, minlength=len(many)) >= self.least[many // span]]
        return list(zip((many // span).tolist(), (many % span - self.longest).tolist()))

    def align(self, text: np.ndarray, item: int, band: int) -> tuple[int, int]:
        """The fewest edits that turn the passage into a piece of ``text`` within the band, and where that piece ends."""
        passage, edits = self.texts[item], int(self.edits[item])
        low, width = band * (edits + 1) - edits, 2 * (edits + 1) + 2 * edits
        window = np.zeros(len(passage) + width, np.uint32)
        start, stop = max(low, 0), min(low + len(window), len(text))
        window[start - low:max(stop, start) - low] = text[start:stop]
        steps, row = np.arange(width), np.zeros(width, np.int64)
        for i, c in enumerate(passage):
            row = np.minimum(row + (window[i:i + width] != c), np.append(row[1:], len(passage)) + 1)
            row = np.minimum.accumulate(row - steps) + steps
        best = int(row.argmin())
        return int(row[best]), low + len(passage) + best

    def find(self, text: np.ndarray) -> dict[int, tuple[int, int]]:
        """For each passage that the text holds: the fewest edits, and the end of that piece.

        Long texts are searched piece by piece; a copy lies whole in one of two overlapping ones.
        """
        found: dict[int, tuple[int, int]] = {}
        for at in range(0, max(len(text) - 2 * self.longest, 1), PIECE):
            piece = text[at:at + PIECE + 2 * self.longest]
            for item, band in self.bands(codes(piece)):
                if found.get(item, (1,))[0]:
                    edits, end = self.align(piece, item, band)
                    if edits <= self.edits[item]:
                        found[item] = min((edits, at + end), found.get(item, (edits, at + end)))
        return found


def index_passages(ids: list[int], texts: list[str]) -> list[Passages]:
    """Indexes of all passages of eight characters or more, by the longest q that suits their length."""
    by_q: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for item, text in zip(ids, map(normal_characters, texts)):
        if len(text) >= SIZE:
            rows = by_q.setdefault(min(SIZE, len(text) // (len(text) // CHARACTERS_PER_EDIT + 1)), ([], []))
            rows[0].append(item)
            rows[1].append(text)
    return [Passages(q, *rows) for q, rows in by_q.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark passages that documents hold, whole and with up to a tenth of their characters edited.

    Case and the amount of white space don't count. Returns one row per document
    and passage: doc_id, item_id, edits and end (the place in the normalised text
    where the closest copy ends; the first of equally close ones). Null, empty and clean
    texts give no row, nor do passages of fewer than eight characters. A repeated row has
    its own results, and other columns are ignored. Texts of any length are searched whole.
    The passages are searched for in blocks of bounded size, one pass over the
    documents for each.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).distinct().orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def each(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            indexes = index_passages(*shared.value)
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    characters = normal_characters(text.as_py())
                    rows += [(doc, index.ids[item], edits, end) for index in indexes for item, (edits, end) in index.find(characters).items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, [pa.int64()] * 2 + [pa.int32()] * 2)],
                                                 names=["doc_id", "item_id", "edits", "end"])

        found.append(narrow.mapInArrow(each, "doc_id long, item_id long, edits int, end int"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, columns as they are, that hold no benchmark passage. Rows are told apart by their texts, so they need no ``doc_id``."""
    text = F.xxhash64(F.col("text").cast("string"))
    leaks = find_leaks(docs.select(text.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("__leak")).distinct()
    return docs.join(leaks, text == leaks["__leak"], "left_anti")
