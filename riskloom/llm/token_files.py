"""Token files: documents as token ids in Simple-8b blocks, in order of doc_id.

The files are Parquet tables with one row per block, so that Spark's commit
protocol keeps them whole when executors are lost, on any file system. A block
holds up to ``BLOCK`` whole documents: their ids, lengths and first words, and
the packed words, from which one document or all of them can be decoded.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import simple8b

BLOCK = 256
CACHED_WORDS = 700_000
END = 1
#: Of the characters up to U+00FF: lower-case letters, and runs of what is neither letter, digit nor white space, before white space.
LATIN_WORD = "[a-z\u00df-\u00f6\u00f8-\u00ff]+"
STOPS = r"[\x00-\x08\x0e-\x1f!-/:-@\[-`{-\x84\x86-\x9f\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7]+(?=[ \n])"
BLOCKS = "part int, before long, n_ids long, doc_ids array<long>, lengths array<long>, firsts array<long>, words binary"


def is_latin(text: str) -> bool:
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class WordTokenizer(dict):
    """Token ids of whole texts; holds the ids of each distinct word, as bytes, once it has met it.

    For tokenizers that never join characters across white space, as those with a
    splitter that drops it: a text's ids are then its words' ids in a row. If trial
    texts show that it makes no difference, Latin texts are first put in lower case
    with the stops behind words set apart, which leaves far fewer distinct words,
    and words of letters go straight to the library's merge model.
    """

    TRIALS = ["A zebra thIng. Don't!", "\u00c9l\u00e8ve, stra\u00dfe; \u00f1o\n\u00fcber!! q... b*** ..a x"]

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.whole = Tokenizer.from_str(definition)
        self.merge = self.whole.model.tokenize
        self.special = [t.content.lower() for t in self.whole.get_added_tokens_decoder().values()]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level models write as themselves
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.apart, self.plain = re.compile(STOPS).sub, re.compile(LATIN_WORD).fullmatch
        wanted = [i for t in self.TRIALS for i in [*self.whole.encode(t, add_special_tokens=False).ids, END]]
        if self.encode(self.TRIALS)[0].tolist() != wanted:
            self.apart, self.plain = None, lambda word: None
            self.clear()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if not word:
            ids = [END]
        elif self.plain(text):
            ids = [t.id for t in self.merge(text if text.isascii() else word.decode("latin-1").translate(self.letters))]
        else:
            ids = self.whole.encode(text, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def _words(self, text: str) -> list[bytes]:
        """The words of a text, and an empty one that stands for its end."""
        if self.apart and is_latin(text):
            low = text.lower()
            if not any(s in low for s in self.special):
                text = self.apart(r" \g<0>", low)
        return [*text.encode("utf-8", "replace").split(), b""]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``END``, and the number of ids of each."""
        if len(self) > CACHED_WORDS:
            self.clear()
        ids = [b"".join(map(self.__getitem__, self._words(t or ""))) for t in texts]
        return np.frombuffer(b"".join(ids), "<u4"), np.array(list(map(len, ids)), np.int64) // 4


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the ids of all documents to ``path``, in ascending order of doc_id over the files.

    Each document ends with id 1. Null and empty texts consist of that id alone.
    Documents without a doc_id come first; repeated rows are written each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": Path(tokenizer_file).read_text(encoding="utf-8")})

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value  # a Python worker keeps this object from task to task, and so the words learnt
        tokenizer = kept["tokenizer"] if "tokenizer" in kept else WordTokenizer(kept["definition"])
        kept["tokenizer"], part, before = tokenizer, TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                ids, lengths = tokenizer.encode(some.column(1).to_pylist())
                words, firsts = simple8b.encode(ids, lengths)
                row = {"part": part, "before": before, "n_ids": len(ids), "doc_ids": some.column(0).to_pylist(), "lengths": lengths,
                       "firsts": firsts, "words": words.astype("<u8").tobytes()}
                before += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema=shape)

    many = pa.list_(pa.int64())
    shape = pa.schema({"part": pa.int32(), "before": pa.int64(), "n_ids": pa.int64(), "doc_ids": many, "lengths": many, "firsts": many,
                       "words": pa.binary()})
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(each, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the documents of token files.

    Returns one row per document: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy(F.col("part").alias("of")).agg(F.sum("n_ids").alias("n"))  # a row for each file
    starts = parts.select("of", (F.sum("n").over(Window.orderBy("of")) - F.col("n")).alias("base"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.array(row["firsts"], np.int64), lengths).astype("<u4")
                ends = lengths.cumsum()
                sums = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["first_id"] + ends - lengths),
                                                  pa.array(lengths), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = blocks.join(F.broadcast(starts), F.col("part") == F.col("of"))
    return placed.select((F.col("base") + F.col("before")).alias("first_id"), "doc_ids", "lengths", "firsts", "words") \
        .mapInArrow(each, "doc_id long, start long, n_tokens long, ids_crc32 long")
