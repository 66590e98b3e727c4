"""A text-quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

A text is read as runs of letters, runs of digits and runs of marks. Its
features are the single tokens and the pairs of neighbours, hashed into a fixed
number of slots; a feature's value is its share of all features of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18
BIAS = 0.05
ROWS_PER_LEARNER = 2500
KEEP_SCORE = 0.3
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
DITTO, EDGE = 1, 2
_PAIR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def slots(text: str | None) -> np.ndarray:
    """The slot of every n-gram of a text, repeats included.

    A token equal to the one before it counts as a ditto mark, so that repetition
    is one feature whatever is repeated; marks for start and end let short texts show.
    """
    tokens = TOKEN.findall((text or "").encode("utf-8", "replace"))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    read = np.concatenate([[np.uint64(EDGE)], hashes, [np.uint64(EDGE)]])
    read[1:][read[1:] == read[:-1]] = DITTO
    grams = np.concatenate([read * _MIX, (read[:-1] * _PAIR ^ read[1:]) * _MIX])
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def train_ftrl(texts: list[str], labels: list[int], passes: int = 3, rate: float = 20.0, ridge: float = 1e-3, lasso: float = 1e-4) -> np.ndarray:
    """Learn the weights of all slots, and the bias behind them, in ``passes`` over the texts."""
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) <= lasso, 0.0, (np.sign(z[i]) * lasso - z[i]) / ((0.1 + np.sqrt(n[i])) / rate + ridge))

    rows = [np.unique(slots(t), return_counts=True) for t in texts]
    rows = [(np.append(i, 1 << SLOT_BITS), np.append(c / c.sum(), BIAS)) for i, c in rows]
    for _ in range(passes):
        for (i, x), y in zip(rows, labels):
            w = weights(i)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[i] += slope - (np.sqrt(n[i] + slope**2) - np.sqrt(n[i])) / rate * w
            n[i] += slope**2
    return weights(slice(None))


def held_out() -> Column:
    """Whether a document's label is kept for measuring: the CRC-32 of its doc_id is divisible by 5. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, quality 0 or 1) on a sample of about ``most_rows`` documents.

    Labels of held-out documents are never used.
    The sample is chosen by a hash of the ids and split among learners of at least
    2500 rows each, whose weights are averaged. Labels that are null, or repeated with another value, are
    settled by the smallest. Without labels, all weights are zero and all scores 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    total = known.count()
    part, learners = min(1.0, most_rows / max(1, total)), max(1, min(total, most_rows) // ROWS_PER_LEARNER)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")  # most_rows at most

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort(rows["place"].to_numpy(), kind="stable")]
        weights = train_ftrl(rows["text"].tolist(), rows["quality"].tolist())
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()]})

    learnt = sample.select("text", "quality", F.xxhash64(F.lit(7), "doc_id").alias("place")) \
        .groupBy(F.pmod("place", F.lit(learners))).applyInPandas(learn, "weights binary").collect()
    return np.mean([np.frombuffer(r["weights"], "<f4") for r in learnt] or [np.zeros((1 << SLOT_BITS) + 1)], axis=0)


def scorer(docs: DataFrame, weights: np.ndarray) -> Callable[[str], Column]:
    """A function that turns the name of a text column into its score column, 0 to 1; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            dots = np.array([w[slots(t)].mean() + BIAS * w[-1] for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-dots)))

    return F.pandas_udf(score, "double")


def score_documents(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Score every document; higher means that label 1 is likelier.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.3). Null and
    empty texts get the score of a text without words.
    """
    score = scorer(docs, train(docs, labels, most_rows))
    return docs.select("doc_id", held_out().alias("held_out"), score(F.col("text").cast("string")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """The documents, columns as they are, that the classifier trained on ``labels`` does not reject."""
    score = scorer(docs, train(docs, labels, most_rows))
    return docs.where(score(F.col("text").cast("string")) >= KEEP_SCORE)
