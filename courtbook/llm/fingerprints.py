"""SimHash fingerprints of documents, and the search for near ones."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from courtbook.llm.columns import mix, text_slices, utf8, word_sequences, words

BITS = 128

#: Fingerprints that are compared in the time it takes to send one to another task.
COMPARED = 2000

#: For each value of a byte, a byte for each of its bits, to count eight votes in one addition.
VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def simhash(texts: pa.Array) -> np.ndarray:
    """128-bit fingerprints as 16 bytes a text.

    The terms are pairs of neighbouring words. Each bit of a term's hash votes for or against that
    bit of the fingerprint, as often as the term occurs. A text without words has no bit set.
    """
    terms, bounds = word_sequences(*words(*utf8(texts)), 2)
    out = np.zeros((len(texts), BITS), bool)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        lanes = VOTES[np.stack([terms, mix(terms + np.uint64(1))], axis=1).view(np.uint8)]
        starts = np.union1d(bounds[full], np.arange(0, len(terms), 255))
        partial = np.add.reduceat(lanes, starts, axis=0).view(np.uint8)  # a byte counts to 255
        for_bit = np.add.reduceat(partial, np.searchsorted(starts, bounds[full]), axis=0, dtype=np.int32)
        out[full] = 2 * for_bit > np.diff(bounds)[full, None]
    return np.packbits(out, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits of two arrays of fingerprints."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def fingerprint(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (hexadecimal) of every row; a null text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.record_batch([part["doc_id"], pa.array([x.tobytes().hex() for x in simhash(part["text"])], pa.string())],
                                  ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint string")


def map_with_next(documents: DataFrame, compute: Callable[[pa.RecordBatch, list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``compute`` to batches of ``doc_id, text`` and the text of each row's next document.

    Documents follow each other by descending ``doc_id`` (null last), repeated ids by text; the first
    follows the last. Ids are cut into ranges at ids that occur, and the rows at the head of a range
    are also sent to the range before it, so texts are shuffled once.
    """
    rows = documents.select(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("at"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = max(256, documents.count() // 100_000)
    cuts = rows.agg(F.percentile_approx("at", [k / ranges for k in range(1, ranges)], 10 * ranges).alias("at"), F.max("at").alias("last")).first()
    heads = np.array(sorted({*(cuts["at"] or []), cuts["last"] or 0}), np.int64)

    @F.pandas_udf("long")
    def range_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(heads, at.to_numpy()))

    is_head = F.col("at") == F.element_at(F.lit(heads.tolist()), (F.col("range") + 1).cast("int"))
    own = F.struct(F.lit(False).alias("guest"), F.col("range"))
    before = F.struct(F.lit(True).alias("guest"), F.pmod(F.col("range") + 1, F.lit(len(heads)).cast("long")).alias("range"))
    dealt = (rows.withColumn("range", range_of("at"))
             .withColumn("place", F.explode(F.when(is_head, F.array(own, before)).otherwise(F.array(own))))
             .select("place.range", "place.guest", "at", "doc_id", "text")
             .repartition("range").sortWithinPartitions("range", "guest", F.desc("at"), "text"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in text_slices(batches):
            if held is not None:
                part = pa.concat_batches([held, part])
            held = part.slice(len(part) - 1)
            texts = part["text"].to_pylist()
            kept = ~part["guest"].to_numpy(zero_copy_only=False)[:-1]
            if kept.any():
                following = [text for text, own in zip(texts[1:], kept) if own]
                yield compute(part.slice(0, len(part) - 1).filter(pa.array(kept)).select(["doc_id", "text"]), following)

    return dealt.mapInArrow(walk, schema)


def radius_of(similarity: float, length: int = 5) -> int:
    """The number of bits within which texts with this share of common ``length``-word shingles stay.

    An edited word changes ``length`` shingles but only two pairs of words, whose cosine gives the
    chance that a bit differs. Two standard deviations are added to the mean.
    """
    edited = (1 - similarity) / (1 + similarity) / length
    chance = math.acos(max(0.0, 1 - 2 * edited)) / math.pi
    return math.ceil(BITS * chance + 2 * math.sqrt(BITS * chance * (1 - chance)))


def block_plan(radius: int, rows: int) -> list[tuple[int, int, np.ndarray]]:
    """First bit, end and probes of blocks such that near fingerprints meet in at least one of them.

    The probes of a block are all changes of up to so many of its bits. If two fingerprints differed in
    more bits than that in every block, they would differ in more than ``radius`` in all. Of the
    numbers of blocks, the one that takes the least work for ``rows`` fingerprints is chosen.
    """
    def layout(n: int) -> list[tuple[int, int, int]]:
        return [(k * BITS // n, (k + 1) * BITS // n, (radius + 1 + n - 1 - k) // n - 1) for k in range(n)]

    def work(n: int) -> float:
        return sum(sum(math.comb(end - start, m) for m in range(changed + 1)) * (1 + rows / 2 ** (end - start) / COMPARED)
                   for start, end, changed in layout(n))

    return [(start, end, np.array([sum(1 << x for x in bits) for m in range(changed + 1) for bits in combinations(range(end - start), m)], np.int64))
            for start, end, changed in layout(min(range(4, max(4, min(radius + 1, BITS)) + 1), key=work))]


def near_counts(fingerprints: DataFrame, radius: int = radius_of(0.8)) -> DataFrame:
    """For each distinct ``fingerprint``, ``n_near``: the other rows within ``radius`` bits of it.

    Fingerprints meet where they are alike in a block of bits, and all that meet are compared. A pair
    counts in the first block in which it is alike.
    """
    distinct = fingerprints.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(F.count("*").alias("copies"))
    rows = distinct.count()
    plan = block_plan(radius, rows)
    masks = np.zeros((len(plan), BITS), bool)
    for k, (start, end, _) in enumerate(plan):
        masks[k, start:end] = True
    masks = np.packbits(masks, axis=1).view(np.uint64)
    changed = [int(probes[-1]).bit_count() if len(probes) else -1 for _, _, probes in plan]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unpackbits(utf8(batch["print"])[0].reshape(-1, BITS // 8), axis=1)
            for k, (start, end, probes) in enumerate(plan):
                keys = bits[:, start:end] @ (1 << np.arange(end - start))
                step = max(1, (1 << 18) // max(1, len(probes)))
                for first in range(0, len(keys) if len(probes) else 0, step):
                    own = keys[first:first + step]
                    sent = batch.take(pa.array(np.repeat(np.arange(first, first + len(own)), len(probes))))
                    place = (own[:, None] ^ probes).ravel() + (k << 32)
                    yield pa.record_batch([*sent.columns, pa.array(place), pa.array(np.tile(probes == 0, len(own)))],
                                          ["print", "copies", "place", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in _places(batches):
            block = met["place"][0].as_py() >> 32
            home = met["home"].to_numpy(zero_copy_only=False)
            guests = utf8(met["print"])[0].view(np.uint64).reshape(-1, 2)
            homes, copies = guests[home], met["copies"].to_numpy()[home]
            near = np.zeros(len(guests), np.int64)
            width = 1 << 14
            for left in range(0, len(homes), width):
                high, low = np.ascontiguousarray(homes[left:left + width].T)
                step = max(1, (1 << 18) // len(high))
                for first in range(0, len(guests), step):
                    some = guests[first:first + step]
                    guest, other = np.nonzero(np.bitwise_count(some[:, :1] ^ high) + np.bitwise_count(some[:, 1:] ^ low) <= radius)
                    for earlier in range(block):
                        differing = np.bitwise_count((some[guest] ^ homes[left + other]) & masks[earlier]).sum(axis=1)
                        guest, other = guest[differing > changed[earlier]], other[differing > changed[earlier]]
                    np.add.at(near, first + guest, copies[left + other])
            found = np.flatnonzero(near)
            yield pa.record_batch([met["print"].take(pa.array(found)), pa.array(near[found])], ["print", "n"])

    sent = distinct.select(F.unhex("fingerprint").alias("print"), "copies").mapInArrow(probe, "print binary, copies long, place long, home boolean")
    found = sent.repartition(max(256, rows // 1000), "place").sortWithinPartitions("place").mapInArrow(compare, "print binary, n long")
    return found.groupBy("print").agg((F.sum("n") - 1).alias("n_near")).select(F.lower(F.hex("print")).alias("fingerprint"), "n_near")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one ``place`` at a time, from batches that are sorted by it."""
    held, last = [], None
    for batch in batches:
        place = batch["place"].to_numpy()
        edges = np.flatnonzero(np.diff(place, prepend=place[:1] - 1, append=place[-1:] + 1))
        for start, end in zip(edges, edges[1:]):
            if held and place[start] != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = place[start]
    if held:
        yield pa.concat_batches(held)
