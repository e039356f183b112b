"""Encode whole texts to vocabulary ids and decode them again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.llm.columns import text_slices
from courtbook.llm.word_bpe import word_bpe


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's ids packed as little-endian uint32; a null text has none."""
    return documents.select("doc_id", "text").mapInArrow(lambda batches: encoded(batches, vocabulary), "doc_id long, ids binary")


def decode(ids: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text``, the vocabulary strings of the ids that ``encode`` returned."""
    return ids.select("doc_id", "ids").mapInArrow(lambda batches: decoded(batches, vocabulary), "doc_id long, text string")


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    bpe = word_bpe(vocabulary)
    for part in text_slices(batches):
        ids = [bpe.encode(text or "") for text in part["text"].to_pylist()]
        yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])


def decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    bpe = word_bpe(vocabulary)
    for part in text_slices(batches, "ids"):
        texts = [bpe.decode(ids or b"") for ids in part["ids"].to_pylist()]
        yield pa.record_batch([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])
