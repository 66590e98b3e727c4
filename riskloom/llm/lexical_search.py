"""Ranked lexical search: every document against a set of queries, as products of dense matrices.

The terms of the queries make a compact vocabulary. Documents become columns of whole-number
impacts of these terms, queries rows of whole-number weights, and the product of a
tile of each gives the scores of many pairs at once. All sums of a tile stay below 2^53,
where float64 is exact, and the tiles are added as 64-bit integers, so scores don't depend
on the order of the work, and equal scores are true ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch

# Terms are runs of letters and digits; every byte of a character beyond ASCII belongs to a term.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
LENGTH_SHARE = 50  # how much a document's length counts, in hundredths
QUERY_BYTES = 200_000  # text of the queries that one pass over the documents searches for
TERMS, DOCUMENTS = 1024, 1024  # size of a tile; 1024 products of a weight and an impact stay below 2^53
SPREAD = 64


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences count in a document whose relative length is ``length`` hundredths."""
    return 1_000_000_000 * times // (1000 * times + 20 * length)


class Best:
    """The ``k`` best documents of every query so far: highest scores first, then smallest ids."""

    def __init__(self, k: int) -> None:
        self.k, self.parts, self.waiting = k, [], 0
        self.bar: np.ndarray | int = 1  # the lowest score that can still enter, by query

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each query and a column for each of ``docs``."""
        bar = self.bar if isinstance(self.bar, int) else self.bar[:, None]
        query, column = np.nonzero(scores >= bar)
        self.parts.append((query, scores[query, column], docs[column]))
        self.waiting += len(query)
        if self.waiting > 1_000_000:
            self.shrink(len(scores))

    def shrink(self, queries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, score, doc = (np.concatenate(c) for c in zip(*self.parts))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.bar = np.ones(queries, np.int64)
        last = place == self.k - 1
        self.bar[query[last]] = score[last]
        self.parts, self.waiting = [(query[keep], score[keep], doc[keep])], 0
        return self.parts[0]


def _postings(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, length, terms, times): how many terms each text has, and which ones of the vocabulary, how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(shared.value)}
        for batch in batches:
            length, which, times = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                counts = Counter(number[t] for t in found if t in number)
                length.append(len(found))
                which.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(length, pa.int64()), pa.array(which, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                names=["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        each, "doc_id long, length long, terms array<int>, times array<long>")


def _scores(postings: DataFrame, queries: list[list[int]], weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents of every query in each partition."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        row = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
        term = np.array([t for q in queries for t in q], np.int64)
        tiles = []
        for first in range(0, len(weights), TERMS):
            tile, here = np.zeros((len(queries), min(TERMS, len(weights) - first))), (term >= first) & (term < first + TERMS)
            tile[row[here], term[here] - first] = weights[term[here]]
            tiles.append(tile)
        best = Best(k)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                doc, length = part.column(0).to_numpy(zero_copy_only=False), part.column(1).to_numpy()
                which, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                column = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                relative = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // total
                value = impact(times, relative[column])
                scores = np.zeros((len(queries), part.num_rows), np.int64)
                for i, tile in enumerate(tiles):
                    here = which // TERMS == i
                    if here.any():
                        impacts = np.zeros((tile.shape[1], part.num_rows))
                        impacts[which[here] - i * TERMS, column[here]] = value[here]
                        scores += (tile @ impacts).astype(np.int64)
                best.add(scores, doc)
        if best.parts:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in best.shrink(len(queries))], names=["query", "score", "doc_id"])

    return postings.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(each, "query long, score long, doc_id long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item's text: (item_id, rank, doc_id, score), rank 1 the best.

    A document's score adds, over the item's terms, the term's weight, which falls with
    the number of documents that hold it, times its impact, which grows with its share of
    the document. Only scores above 0 count; equal ones are ordered by ``doc_id``. Rows of
    one ``item_id`` are one item with the terms of all; null and empty texts have no terms
    and no results. A document without ``doc_id`` counts in the statistics and is never
    returned; a repeated row is returned each time. Other columns are ignored. Whole texts
    are searched, however long. The items are searched for in blocks of bounded size, with
    one pass over the documents for each.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexical-search")
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = []
    for b in range(blocks):
        by_item: dict[int | None, set[bytes]] = {}
        for r in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toLocalIterator():
            by_item.setdefault(r["item_id"], set()).update(terms(r["text"]))
        ids, vocabulary = list(by_item), sorted(set().union(*by_item.values()))
        postings = scratch.keep(_postings(docs, vocabulary), "postings")
        documents, total = postings.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not documents:
            continue
        holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each term of the block
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
        number = {t: i for i, t in enumerate(vocabulary)}
        best = _scores(postings, [sorted(number[t] for t in by_item[i]) for i in ids], weights, documents, total, k)
        names = spark.createDataFrame(list(enumerate(ids)), "query long, item_id long")
        found.append(best.join(F.broadcast(names), "query"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    # Many partitions have k rows for each item: the best of a part of them go on to the last ranking.
    order = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).orderBy(*order)
    some = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
