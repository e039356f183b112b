"""Token counts under a unigram vocabulary, without keeping the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from courtbook.llm.columns import text_slices

WORD_START = "▁"


class UnigramCounts(dict):
    """Maps words to the number of pieces in their likeliest segmentation.

    Distinct words are scored in sorted order, which walks their trie depth first: the forward
    scores of a prefix stay on a stack and serve every word that continues it. A character that no
    piece covers counts as one token for each of its bytes.
    """

    def __init__(self, scores: dict[str, float], max_entries: int = 1_000_000):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores))
        self.unknown = min(scores.values()) - 10
        self.max_entries = max_entries

    def add(self, words: set[str]) -> None:
        if len(self) + len(words) > self.max_entries:
            self.clear()
        scores, longest = self.scores, self.longest
        previous = ""
        forward = [(0.0, 0)]  # for each prefix: the best score, and the pieces it takes
        for word in sorted(words - self.keys()):
            text = WORD_START + word
            shared = 0
            for a, b in zip(previous, text):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                score, pieces = forward[end - 1]
                best = score + self.unknown, pieces + len(text[end - 1].encode("utf-8", "replace"))
                for start in range(max(0, end - longest), end):
                    if (weight := scores.get(text[start:end])) is not None:
                        score, pieces = forward[start]
                        if score + weight > best[0]:
                            best = score + weight, pieces + 1
                forward.append(best)
            previous = text
            self[word] = forward[-1][1]


def rank_scores(model: str) -> dict[str, float]:
    """Log-probabilities of a stored vocabulary's pieces by Zipf's law, from their order in the file."""
    pieces = SentencePieceProcessor(model_file=model)
    plain = [k for k in range(pieces.get_piece_size())
             if not (pieces.is_unknown(k) or pieces.is_control(k) or pieces.is_byte(k) or pieces.is_unused(k))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {pieces.id_to_piece(k): -math.log(rank) - total for rank, k in enumerate(plain, 1)}


@lru_cache(maxsize=1)
def unigram_counts(model: str) -> UnigramCounts:
    """The counts of a vocabulary file, kept for the life of a worker process."""
    return UnigramCounts(rank_scores(model))


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row; words are what white space separates.

    A null or empty text has 0 of both; repeated rows are counted each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = unigram_counts(model)
        for part in text_slices(batches):
            texts = [(text or "").split() for text in part["text"].to_pylist()]
            counts.add(set().union(*texts))
            tokens = [sum(map(counts.__getitem__, words)) for words in texts]
            yield pa.record_batch([part["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                                  ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
