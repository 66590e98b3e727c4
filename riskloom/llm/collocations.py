"""Phrases whose words occur together far more often than apart, counted exactly over all texts.

A phrase can only be frequent if its parts are. Words are counted first; then, length
by length, the phrases whose two parts of one word less are both frequent become
candidates. Each candidate list is a double-array trie, sent to all tasks in blocks of
bounded size. A task moves the trie states of all its text positions forward together,
one word at a time, and counts the states that end a phrase; the counts of all tasks
are summed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import tries
from riskloom.llm.grams import ODD, grams, mixed
from riskloom.llm.scratch import Scratch

CHUNK = 1 << 20  # bytes of text that are worked on at once
TOGETHER = 600_000  # distinct entries that a task sums before it passes them on
FILTER_BITS = 24
BLOCK = 500_000  # phrases in one trie
VECTOR = 4096  # counts that travel in one row
LONG = 64  # bytes of a word that are hashed together with those of other words

_END = re.compile(rb"[.,;:!?\x0a-\x0d]")
ENDS = bytes(c in b".,;:!?\x0a\x0b\x0c\x0d" for c in range(256))  # these end a piece of text
GAPS = bytes(ENDS[c] or c in b" \t" for c in range(256))  # these end a word
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def read_words(raw: bytes, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, piece, edges) of every word, A-Z in lower case; the language is a part of each hash.

    Words of one piece have no punctuation between them. Word i lies between edges 2i and 2i + 1.
    """
    edges = np.flatnonzero(np.diff(np.frombuffer(raw.translate(GAPS), bool), prepend=True, append=True))
    start, size = edges[::2], edges[1::2] - edges[::2]
    lower = raw.lower() + bytes(8)
    eight = grams(lower)
    keys = mixed(eight[start] & FIRST_BYTES[np.minimum(size, 8)])
    for done in range(8, LONG, 8):
        more = np.flatnonzero(size > done)
        if not len(more):
            break
        keys[more] = mixed(keys[more] * ODD + (eight[start[more] + done] & FIRST_BYTES[np.minimum(size[more] - done, 8)]))
    for i in np.flatnonzero(size > LONG).tolist():
        keys[i] ^= np.uint64(xxhash.xxh3_64_intdigest(lower[edges[2 * i] + LONG:edges[2 * i + 1]]))
    seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    after = start.searchsorted(np.flatnonzero(np.frombuffer(raw.translate(ENDS), bool)))  # the first word behind each end
    return mixed(keys + size.astype(np.uint64) * ODD + seed), np.bincount(after, minlength=len(start) + 1)[:-1].cumsum(), edges


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of a batch by language, joined or cut at punctuation to about the size of a chunk."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        raw, at = (text.as_py() or "").encode("utf-8", "replace"), 0
        while len(raw) - at > CHUNK:
            cut = _END.search(raw, at + CHUNK)
            stop = cut.end() if cut else len(raw)
            yield lang, raw[at:stop]
            at = stop
        waiting.setdefault(lang, []).append(raw[at:])
        size[lang] = size.get(lang, 0) + len(raw) - at
        if size[lang] > CHUNK:
            yield lang, b"\n".join(waiting.pop(lang))
            size[lang] = 0
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the keys, where each distinct one starts in it, and how often it occurs."""
    order = keys.argsort()
    found = keys[order]
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))[:len(keys)]
    return order, starts, np.diff(np.append(starts, len(keys)))


def _added_up(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up ``n``, the last column, of rows with the same ``key``, the first one, as far as they come near each other."""

    def summed() -> pa.RecordBatch:
        table = pa.concat_batches(parts)
        parts.clear()
        order, starts, _ = _distinct(table["key"].to_numpy())
        n = np.add.reduceat(table["n"].to_numpy()[order], starts)
        return pa.RecordBatch.from_arrays([*(c.take(pa.array(order[starts])) for c in table.columns[:-1]), pa.array(n)], schema=table.schema)

    def rows() -> Iterator[pa.RecordBatch]:
        for i in range(0, parts[0].num_rows, 100_000):
            yield parts[0].slice(i, 100_000)

    parts, waiting = [], 0
    for part in found:
        if part.num_rows:
            parts.append(part)
            waiting += part.num_rows
        if waiting > TOGETHER:
            parts = [summed()]
            waiting = parts[0].num_rows
            if waiting > TOGETHER // 2:
                yield from rows()
                parts, waiting = [], 0
    if parts:
        parts = [summed()]
        yield from rows()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, raw in _chunks(batch):
                keys, _, edges = read_words(raw, lang)
                if len(keys):
                    order, starts, times = _distinct(keys)
                    first = order[starts]
                    between = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(raw.lower())])
                    yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.repeat(lang, len(first)), between.take(pa.array(2 * first)), pa.array(times)],
                                                     names=["key", "lang", "word", "n"])

    return _added_up(counted())


def _phrase_keys(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the phrase of ``length`` words from every word on."""
    keys = words
    for i in range(1, length):
        keys = mixed(keys[:-1] * ODD + words[i:])
    return keys


def _pair_counter(filter_bits: Broadcast, length: int) -> Callable:
    """Counts the phrases of ``length`` words whose two longest parts may be frequent, as (prefix, last word, n)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(np.frombuffer(filter_bits.value, np.uint8), bitorder="little").view(bool)

        def counted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang, raw in _chunks(batch):
                    words, piece, _ = read_words(raw, lang)
                    if len(words) < length:
                        continue
                    shorter = _phrase_keys(words, length - 1)
                    may = frequent[shorter >> np.uint64(64 - FILTER_BITS)]
                    at = np.flatnonzero(may[:-1] & may[1:] & (piece[:1 - length] == piece[length - 1:]))
                    prefix, last = shorter[at], words[at + length - 1]
                    keys = mixed(prefix * ODD + last)
                    order, starts, times = _distinct(keys)
                    first = order[starts]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c[first].view(np.int64)) for c in (keys, prefix, last)), pa.array(times)],
                                                     names=["key", "prefix", "last", "n"])

        for rows in _added_up(counted()):
            yield rows.select(["prefix", "last", "n"])

    return each


def _with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prefix, last = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(mixed(prefix * ODD + last).view(np.int64)), *batch.columns[:2]], names=["key", "prefix", "last"])


def _filter(phrases: DataFrame) -> bytes:
    """A bit for each hash range that a phrase falls in: of fixed size, whatever the number of phrases."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    one = F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
    rows = phrases.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.tobytes()


def _trie_counter(shared: Broadcast, longest: int) -> Callable:
    """Counts the phrases of a broadcast trie, whose values number them from 1: (part, counts), a vector for each part of the numbers."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = tries.Trie(*shared.value)
        counts = np.zeros(-(-int(trie.value.max() + 1) // VECTOR) * VECTOR, np.int64)
        for batch in batches:
            for lang, raw in _chunks(batch):
                words, piece, _ = read_words(raw, lang)
                codes = trie.codes(words)
                at = np.flatnonzero(codes >= 0)
                states = trie.step(np.zeros(len(at), np.int64), codes[at])
                for i in range(1, longest):
                    on = (states >= 0) & (at + i < len(words))
                    at, states = at[on], states[on]
                    same = piece[at] == piece[at + i]
                    at, states = at[same], states[same]
                    states = trie.step(states, codes[at + i])
                    counts += np.bincount(trie.value[states[states >= 0]], minlength=len(counts))
        parts = counts.reshape(-1, VECTOR)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "counts"])

    return each


def _sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the vectors of each part: (number, a)."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    for part, counts in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(VECTOR) + part * VECTOR), pa.array(counts)], names=["number", "a"])


def _count_by_trie(texts: DataFrame, candidates: DataFrame, longest: int) -> DataFrame:
    """(lang, phrase, a): how often each candidate phrase occurs."""
    spark = texts.sparkSession
    blocks = 1 + candidates.count() // BLOCK
    found = []
    for b in range(blocks):  # the phrases of one first word share a block
        rows = candidates.where(F.pmod(F.element_at("words", 1), F.lit(blocks)) == b)
        block = rows.select("key", *[F.coalesce(F.get("words", F.lit(i)), F.lit(0)) for i in range(longest)]).toArrow()
        if block.num_rows:
            keys = block.column(0).to_numpy()
            words = np.column_stack([c.to_numpy() for c in block.columns[1:]]).view(np.uint64)
            shared = spark.sparkContext.broadcast(tuple(tries.build(words, np.arange(1, len(keys) + 1))))
            counts = texts.mapInArrow(_trie_counter(shared, longest), "part int, counts binary").repartition("part").mapInArrow(
                _sum_vectors, "number long, a long").where("a > 0")
            names = spark.createDataFrame(pa.table({"number": np.arange(1, len(keys) + 1), "key": keys}))
            found.append(rows.join(counts.join(names, "number"), "key").select("lang", "phrase", "a"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All words with their counts, and all phrases of 2 to ``longest`` words that occur ``least`` times or more.

    Both have (lang, phrase, a); the phrases are written with single spaces.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    words = scratch.keep(texts.mapInArrow(_count_words, "key long, lang string, word binary, n long").groupBy("lang", "word", "key").agg(
        F.sum("n").alias("a")).select("lang", F.col("word").cast("string").alias("phrase"), "a", "key"), "words")
    known = words.where(F.col("a") >= least).select("key", "lang", "phrase", F.array("key").alias("words"))
    last_words = known.select(F.col("key").alias("last"), F.col("phrase").alias("word"))
    levels = []
    for length in range(2, longest + 1):
        seen = docs.sparkSession.sparkContext.broadcast(_filter(known))
        pairs = texts.mapInArrow(_pair_counter(seen, length), "prefix long, last long, n long").groupBy("prefix", "last").agg(
            F.sum("n").alias("n")).where(F.col("n") >= least)
        keyed = pairs.select("prefix", "last").mapInArrow(_with_key, "key long, prefix long, last long")
        known = scratch.keep(keyed.join(known.withColumnRenamed("key", "prefix"), "prefix").join(last_words, "last").select(
            "key", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("words", F.array("last")).alias("words")), f"phrases-{length}")
        if known.isEmpty():
            break
        levels.append(known)
    if not levels:
        return words.select("lang", "phrase", "a"), words.select("lang", "phrase", "a").limit(0)
    candidates = levels[0]
    for more in levels[1:]:
        candidates = candidates.unionByName(more)
    counts = _count_by_trie(texts, candidates, longest).where(F.col("a") >= least)
    return words.select("lang", "phrase", "a"), scratch.keep(counts, "counted")


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, pieces into words at spaces
    and tabs; A-Z count as lower case. A phrase is 2 to ``longest`` words in a row that
    occur ``a`` times, at least ``least``. It is cut in two where its parts, with ``l`` and ``r``
    occurrences among ``n`` words, explain it best; the score, 1000 a n / (l r) rounded down,
    says how much more often they meet than by chance. A phrase that only occurs
    within a longer one is left out. Equal scores go to the more frequent phrase, then
    to the first in byte order. Texts without a language form the language ``und``. Null
    and empty texts have no words, repeated rows count each time, other columns are
    ignored, and texts of any length are read whole.
    """
    words, phrases = count_phrases(docs, least, longest)
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    listed = phrases.withColumn("words", F.split("phrase", " "))
    known = words.where(F.col("a") >= least).unionByName(phrases)
    cut = listed.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.expr("slice(words, 1, k)"), " ").alias("left"),
        F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("right"))
    parts = cut.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]).join(F.broadcast(sizes), "lang")
    # Products of three counts pass 64 bits; whole decimals hold them exactly.
    score = F.expr("(CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(18,0)) * 1000BD) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = parts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("best")).select("lang", "phrase", "best.*")

    inside = F.expr("""transform(filter(flatten(transform(sequence(1, size(words)), i -> transform(sequence(2, size(words)), s -> struct(i, s)))),
                                        p -> p.s < size(words) AND p.i + p.s <= size(words) + 1), p -> array_join(slice(words, p.i, p.s), ' '))""")
    longer = listed.where("size(words) > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR within < a").drop("within")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
