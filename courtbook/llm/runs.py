"""Find runs of words that repeat periodically, through a grammar of each text.

Re-Pair replaces the most frequent pair of symbols by a new one until none repeats, so that a passage
that occurs many times becomes one symbol. Every run crosses the middle of exactly one smallest symbol
that holds it. Runs are therefore looked for once per symbol, around its middle, and then carried to
all places where the symbol occurs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtbook.llm.columns import text_slices, utf8, word_sequences, words

LEAST_LENGTH = 12
_WORD = re.compile("[^\x20\x09-\x0D]+")


def repair(symbols: list[int], fresh: int) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """The symbols that are left when no pair repeats, and the pair behind each new symbol.

    New symbols are numbered from ``fresh``. A doubly linked list holds the sequence and a heap the
    pairs by frequency; entries whose count has changed are put back with the new one.
    """
    end = len(symbols)
    symbols, after, before = [*symbols, -1], [*range(1, end + 1), end], [*range(-1, end)]
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(end - 1):
        places[symbols[i], symbols[i + 1]].add(i)
    heap = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapify(heap)
    rules = {}
    while heap:
        count, pair = heappop(heap)
        at = places[pair]
        if len(at) != -count:
            if len(at) > 1:
                heappush(heap, (-len(at), pair))
            continue
        del places[pair]
        touched = set()
        replaced = 0
        for i in sorted(at):
            j = after[i]
            if (symbols[i], symbols[j]) != pair:  # overlaps the place before, as in a a a
                continue
            p, n = before[i], after[j]
            if p >= 0:
                places[symbols[p], symbols[i]].discard(p)
                places[symbols[p], fresh].add(p)
                touched.add((symbols[p], fresh))
            if n < end:
                places[symbols[j], symbols[n]].discard(j)
                places[fresh, symbols[n]].add(i)
                touched.add((fresh, symbols[n]))
                before[n] = i
            symbols[i], symbols[j], after[i] = fresh, -1, n
            replaced += 1
        if replaced:
            rules[fresh] = pair
            fresh += 1
        for new in touched:
            if len(places[new]) > 1:
                heappush(heap, (-len(places[new]), new))
    left, i = [], 0
    while i < end:
        left.append(symbols[i])
        i = after[i]
    return left, rules


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many symbols of two sequences agree from the start."""
    size, most = 16, min(len(a), len(b))
    while True:
        differs = a[:min(size, most)] != b[:min(size, most)]
        if differs.any():
            return int(differs.argmax())
        if size >= most:
            return most
        size *= 8


def crossing_runs(text: np.ndarray, middle: int) -> list[tuple[int, int, int]]:
    """``start, end, period`` of the runs in ``text`` that have symbols on both sides of ``middle``.

    At least one period of such a run lies on one side. With the period p to the right, the symbols from
    the middle on agree with those p further, and the symbols before both agree backwards. Periods are
    tried in order; within a run, multiples of its period add nothing.
    """
    found = []
    for side in (1, -1):
        whole = text[::side]
        at = middle if side == 1 else len(text) - middle
        right, left = whole[at:], whole[:at][::-1]
        periods = np.flatnonzero(right == left[0]) + 1
        while len(periods):
            p, periods = int(periods[0]), periods[1:]
            ahead = _agreement(left, right[:p][::-1])
            if ahead == p:
                ahead += _agreement(left[p:], left)
            end = p + _agreement(right[p:], right)
            if ahead + end >= max(LEAST_LENGTH, 2 * p):
                start, stop = at - ahead, at + end
                found.append((start, stop, p) if side == 1 else (len(text) - stop, len(text) - start, p))
            if ahead + end >= 2 * p:
                periods = periods[(periods % p != 0) | (periods > end)]
    return found


def stretch_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """All ``start, length, period`` of the runs in a sequence: at least 12 symbols and two periods long,
    with their smallest period, and as long as this period lasts."""
    numbers, text = np.unique(symbols, return_inverse=True)
    left, rules = repair(text.tolist(), len(numbers))
    fresh = len(numbers) + len(rules)
    while len(left) > 1:  # what is left has no repeats; it is joined in pairs, as a balanced tree
        pairs = list(zip(left[::2], left[1::2]))
        rules |= {fresh + i: pair for i, pair in enumerate(pairs)}
        left = [*range(fresh, fresh + len(pairs)), *left[2 * len(pairs):]]
        fresh += len(pairs)
    size, start = dict.fromkeys(range(len(numbers)), 1), {left[0]: [0]}
    for symbol, (a, b) in rules.items():
        size[symbol] = size[a] + size[b]
    runs = {}
    for symbol in reversed(rules):
        a, b = rules[symbol]
        at = start.pop(symbol)
        start.setdefault(a, []).extend(at)
        start.setdefault(b, []).extend([x + size[a] for x in at])
        if size[symbol] < LEAST_LENGTH:
            continue
        for low, high, period in crossing_runs(text[at[0]:at[0] + size[symbol]], size[a]):
            for x in at:
                s, e = x + low, x + high
                # A run that goes on beyond the symbol is found as a whole in a larger one.
                if (s == 0 or text[s - 1] != text[s - 1 + period]) and (e == len(text) or text[e] != text[e - period]):
                    runs[s, e] = min(period, runs.get((s, e), period))
    return [(s, e - s, period) for (s, e), period in sorted(runs.items())]


def repeated_stretches(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``text, start, end`` of all stretches of words that lie in six words which occur twice in the text.

    A run has at least six words in common with itself one period further, so it lies in one stretch.
    """
    half = LEAST_LENGTH // 2
    grams, gram_bounds = word_sequences(hashes, bounds, half)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(gram_bounds))
    order = np.lexsort((grams, text))
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(grams), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = (bounds[:-1][text] + np.arange(len(grams)) - gram_bounds[:-1][text])[twice]
    if not len(at):
        return
    text = text[twice]
    new = np.flatnonzero((at[1:] > at[:-1] + half) | (text[1:] != text[:-1])) + 1
    for first, last in zip(np.append(0, new), np.append(new, len(at)) - 1):
        yield int(text[first]), int(at[first] - bounds[text[first]]), int(at[last] + half - bounds[text[first]])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every document.

    ``runs`` are all ``start, length, period`` in words, by start and period. ``collapsed`` has the
    words joined by one space without those that a run repeats after its first period. A null text
    has no words; repeated rows each have their result. A task holds one slice of texts at a time, and
    a single text takes about a hundred times its bytes at most.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, bounds = utf8(batch["text"])
            hashes, word_bounds = words(data, bounds, exact=True)
            runs = [[] for _ in range(len(batch))]
            for text, start, end in repeated_stretches(hashes, word_bounds):
                if end - start >= LEAST_LENGTH:
                    stretch = hashes[word_bounds[text] + start:word_bounds[text] + end]
                    runs[text] += [(start + s, length, period) for s, length, period in stretch_runs(stretch)]
            collapsed = []
            for text, found in zip(batch["text"].to_pylist(), runs):
                kept = _WORD.findall(text or "")
                for start, length, period in found:
                    kept[start + period:start + length] = [None] * (length - period)
                collapsed.append(" ".join(word for word in kept if word is not None))
            found = [[{"start": s, "length": n, "period": p} for s, n, p in sorted(x, key=lambda run: (run[0], run[2]))] for x in runs]
            yield pa.record_batch([batch["doc_id"], pa.array(found, RUNS), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
