"""Byte-pair encoding and decoding of whole texts with a stored vocabulary.

The vocabulary file is in the JSON format of the ``tokenizers`` library. Its own normaliser and
pre-tokeniser cut a text into words; merging the symbols of a word happens here.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from tokenizers import Tokenizer

#: Unicode white space, by which the stored pre-tokeniser always separates words. Python's own
#: ``str.split`` also splits at the four information separators, which count as ordinary text here.
_BREAKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Latin text (but for the dotted capital I) is in normal form already and lower-cases letter by letter.
_LATIN = re.compile("[\0-\u012f\u0131-\u024f]*")


def stretches(text: str) -> list[str]:
    """The parts of a text between white space; no token reaches from one into the next."""
    return _BREAKS.split(text) if _SEPARATORS.search(text) else text.split()


class WordBpe(dict):
    """Maps stretches of text without white space to their ids, packed as little-endian uint32.

    Each stretch, and each word in it, is encoded on first use; at most ``max_entries`` are remembered.
    """

    def __init__(self, path: str, max_entries: int = 1_000_000):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        vocabulary = model["vocab"]
        self.max_entries = max_entries
        self.library = Tokenizer.from_file(path)
        self.split = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

        # Printed Latin-1 characters stand for their own byte, code points from 256 on for the others.
        printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        self.letters = "".join(chr(x if x in printed else next(others)) for x in range(0x100))
        self.inner = [vocabulary[x] for x in self.letters]
        self.final = [vocabulary[x + (model["end_of_word_suffix"] or "")] for x in self.letters]

        self.size = len(vocabulary)
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocabulary[left] * self.size + vocabulary[right]] = rank
            self.merged.append(vocabulary[left + right])

        self.specials = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.find_specials = re.compile("|".join(map(re.escape, self.specials)) or "(?!)").finditer
        self.strings = [""] * (1 + max([*vocabulary.values(), *self.specials.values()]))
        for token, number in [*vocabulary.items(), *self.specials.items()]:
            self.strings[number] = token

    def encode(self, text: str) -> bytes:
        """All ids of a text, packed."""
        return b"".join(map(self.__getitem__, stretches(text)))

    def decode(self, packed: bytes) -> str:
        """The vocabulary strings of packed ids, one space between them as the file sets no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def __missing__(self, stretch: str) -> bytes:
        if stretch.isalpha() and _LATIN.fullmatch(stretch):
            word = stretch.lower()
            packed = self.get(word) or self._remember(word, self._merged(word))
            return packed if word == stretch else self._remember(stretch, packed)
        parts, at = [], 0
        for special in self.find_specials(stretch):
            parts += self._words(stretch[at:special.start()])
            parts.append(struct.pack("<I", self.specials[special[0]]))
            at = special.end()
        return self._remember(stretch, b"".join(parts + self._words(stretch[at:])))

    def _words(self, stretch: str) -> list[bytes]:
        if not stretch:
            return []
        if _LATIN.fullmatch(stretch):
            words = self.split(stretch.lower())
        else:
            normal = self.library.normalizer.normalize_str(stretch)
            words = [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return [self.get(word) or self._remember(word, self._merged(word)) for word in words]

    def _remember(self, stretch: str, packed: bytes) -> bytes:
        if len(stretch) <= 100:
            if len(self) >= self.max_entries:
                self.clear()
            self[stretch] = packed
        return packed

    def _merged(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: its symbols form a doubly linked list and a heap holds the possible merges.

        The merge of lowest rank, leftmost first, comes next. Entries whose symbols have changed
        since they were pushed are skipped.
        """
        symbols = [self.inner[x] for x in word[:-1]]
        symbols.append(self.final[word[-1]])
        end, size, rank_of = len(symbols), self.size, self.ranks.get
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap = [rank << 32 | k for k in range(end - 1)
                if (rank := rank_of(symbols[k] * size + symbols[k + 1])) is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, k = entry >> 32, entry & 0xFFFFFFFF
            n = after[k]
            if n >= end or symbols[k] < 0 or rank_of(symbols[k] * size + symbols[n]) != rank:
                continue
            merged = self.merged[rank]
            symbols[k], symbols[n] = merged, -1
            after[k] = n = after[n]
            before[n] = k
            if n < end and (rank := rank_of(merged * size + symbols[n])) is not None:
                heappush(heap, rank << 32 | k)
            p = before[k]
            if p >= 0 and (rank := rank_of(symbols[p] * size + merged)) is not None:
                heappush(heap, rank << 32 | p)
        return [x for x in symbols if x >= 0]


@lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, kept for the life of a worker process."""
    return WordBpe(path)
