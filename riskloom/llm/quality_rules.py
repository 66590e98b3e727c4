"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import boosting
from riskloom.llm.scratch import Scratch

SYMBOLS = "#*$%&|<>"
WINDOW = 5
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]
#: What the trees see, and which way each feature may move the verdict: more symbols, repeats or marks never help.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "upper_case": 0, "marks": -1}
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[ord("A"):ord("Z") + 1] = 1
_BYTE_KINDS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words))
    runs, n = ids, len(ids)
    for i in range(1, WINDOW):  # runs[k] numbers the distinct windows of i + 1 words
        _, runs = np.unique(runs[:n - i] * len(index) + ids[i:], return_inverse=True)
    twice = np.bincount(runs)[runs] > 1
    covered = np.zeros(n + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.add.at(covered, np.flatnonzero(twice) + WINDOW, -1)
    return int((covered.cumsum() > 0).sum())


def statistics(text: str | None) -> list[int]:
    """The statistics of one whole text, in the order of ``STATS``; all 0 for null."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    kinds = np.bincount(_BYTE_KINDS[np.frombuffer(raw, np.uint8)], minlength=3)
    return [len(words), len(text) - len(raw) + sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), int(kinds[1]), int(kinds[2])]


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.array([statistics(t.as_py()) for t in b.column(1)], np.int64).reshape(-1, len(STATS))
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, rows.T)], names=["doc_id", *STATS])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(each, "doc_id long, " + ", ".join(f"{s} long" for s in STATS))


def features(stats: np.ndarray) -> np.ndarray:
    """Rows of ``STATS`` as rows of ``FEATURES``."""
    n, chars, symbols, dup, repeat, lines, upper, marks = stats.astype(float).T
    per = lambda a, b: a / np.maximum(b, 1)
    return np.stack([n, per(chars, n), per(symbols, n), per(dup, lines), per(repeat, n), per(upper, chars), per(marks, n)], axis=1)


def train(stats: DataFrame, labels: DataFrame, most_rows: int) -> boosting.Trees:
    """Fit the trees on about ``most_rows`` labelled documents, chosen by a hash of their ids."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    part = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    rows = np.array(stats.join(chosen, "doc_id").orderBy("doc_id", *STATS).select(*STATS, "quality").collect(), np.int64)
    rows = rows.reshape(-1, len(STATS) + 1)
    return boosting.fit(features(rows[:, :-1]), rows[:, -1] > 0, list(FEATURES.values()))


def judge(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, least_score: float = 0.5) -> DataFrame:
    """Decide for every document whether its statistics let it stay.

    ``labels`` (doc_id, quality 0 or 1) trains the trees on a sample of about
    ``most_rows`` rows; all documents are judged. A document fails the base rules
    with fewer than 10 words or with more than 20 % of its words in repeated
    five-word windows. The others are kept when the trees score them at
    ``least_score`` or more.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score. Null and empty texts have zero statistics and
    fail. Repeated rows get equal results. Without labels, the base rules decide.
    """
    stats = Scratch(docs.sparkSession, "quality-rules").keep(document_statistics(docs), "statistics")
    trees = train(stats, labels, most_rows)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = np.stack([b.column(s).to_numpy(zero_copy_only=False) for s in STATS], axis=1)
            failed = (rows[:, 0] < 10) | (100 * rows[:, 4] > 20 * rows[:, 0])
            score = trees.score(features(rows))
            yield pa.RecordBatch.from_arrays([*b.columns[:6], *map(pa.array, (failed, ~failed & (score >= least_score), score))],
                                             names=[*b.schema.names[:6], "base_failed", "kept", "score"])

    return stats.mapInArrow(each, "doc_id long, " + ", ".join(f"{s} long" for s in STATS[:5])
                            + ", base_failed boolean, kept boolean, score double")
