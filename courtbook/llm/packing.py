"""Pack documents of tokens into as few training sequences of fixed length as best fit finds."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from courtbook.llm.columns import return_free_memory, text_slices
from courtbook.llm.word_bpe import WordBpe
from courtbook.session import materialize

END_OF_DOCUMENT = b"\0\0\0\0"

#: A size class is numbered in so many shares, so that a class with a third of all pieces is no one task's work.
SHARES = 256

#: Stretches of text whose ids a task remembers.
REMEMBERED = 500_000


class LibraryBpe(WordBpe):
    """An encoder whose words are merged by the library's model, which is faster for words that are new."""

    def __init__(self, path: str, max_entries: int = REMEMBERED):
        super().__init__(path, max_entries)
        self.tokenize = self.library.model.tokenize

    def merge(self, word: bytes) -> list[int]:
        symbols = word.decode("latin-1")  # A to Z stand for themselves
        return [token.id for token in self.tokenize(symbols if word.isalpha() else symbols.translate(self.letters))]


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[int, bytes]]:
    """``doc_id`` and packed ids of each text."""
    bpe = LibraryBpe(vocabulary)
    for part in text_slices(batches):
        yield from zip(part["doc_id"].to_pylist(), (bpe.encode(text or "") for text in part["text"].to_pylist()))
    bpe = part = None
    return_free_memory()


def token_pieces(documents: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """The ids of each document and a final 0, cut every ``length`` ids.

    Returns ``doc_id, piece, start, length, ids`` (packed as little-endian uint32). A null or empty
    text is a piece that holds only the final 0; a repeated row is a document of its own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((doc_id, k // (4 * length), k // 4, len(part) // 4, part)
                  for doc_id, ids in encoded(batches, vocabulary)
                  for k in range(0, len(ids) + 4, 4 * length)
                  for part in [(ids + END_OF_DOCUMENT)[k:k + 4 * length]])
        while rows := list(islice(pieces, 1000)):
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


def best_fit(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Match size classes of pieces with size classes of gaps, largest pieces first.

    ``counts`` has the number of pieces of each length. Each step takes the longest pieces left and
    their successor among the gaps, the smallest that holds them. Equal pieces and equal gaps are
    interchangeable, so they are matched by rank, a whole run at a time; then the gaps shrink and the
    next step begins. Returns for each length the rows (first rank, sequence of that rank, offset);
    later ranks up to the next row take the following sequences. Its size depends on the capacity
    only, not on the number of pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids -> runs of sequences (first, number)
    sizes: list[int] = []  # the sizes in use, sorted
    sequences = 0
    plan = {}
    for length in sorted(counts, reverse=True):
        rank, left, runs = 0, counts[length], []
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                size, opened = capacity, -(-left // (capacity // length))
                first, number = sequences, opened
                sequences += opened
            else:
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    sizes.pop(at)
            used = min(left, number)
            runs.append((rank, first, capacity - size))
            for free, run in ((size - length, (first, used)), (size, (first + used, number - used))):
                if free and run[1]:
                    if not gaps[free]:
                        insort(sizes, free)
                    gaps[free].append(run)
            rank, left = rank + used, left - used
        plan[length] = np.array(runs, np.int64)
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, given by ``length`` (1 to ``capacity``).

    Pieces are ordered by ``doc_id, piece`` within their length. ``pieces`` is read twice, so it
    should be a stored table.
    """
    numbered = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES)))
    shares = numbered.groupBy("length", "share").count()
    lengths = {row["length"]: row["n"] for row in shares.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = [(length, runs.tolist()) for length, runs in best_fit(lengths, capacity).items()]
    plan = pieces.sparkSession.createDataFrame(plan, "length long, runs array<array<long>>")

    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    numbered = (numbered.withColumn("rank", F.row_number().over(within) - 1).join(shares, ["length", "share"])
                .withColumn("rank", F.col("rank") + F.col("before")).select(*pieces.columns, "rank"))

    # The plan has at most a row per length; a piece takes the last run that starts at or before its rank.
    placed = numbered.join(F.broadcast(plan), "length").withColumn(
        "run", F.element_at(F.filter("runs", lambda run: F.get(run, 0) <= F.col("rank")), -1))
    return placed.select(*pieces.columns, (F.get("run", 1) + F.col("rank") - F.get("run", 0)).alias("sequence_id"), F.get("run", 2).alias("offset"))


def packed_documents(documents: DataFrame, vocabulary: str, length: int = 2048) -> DataFrame:
    """Tokenise, cut and pack documents: the pieces with their ids, sequence and offset."""
    return pack(materialize(token_pieces(documents, vocabulary, length), "pieces"), length)
