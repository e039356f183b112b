"""Exact join of documents whose sets of word n-grams are alike, and the groups that its links form."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from courtbook.llm.columns import HASHED_BYTES, text_slices, utf8, word_sequences, words
from courtbook.llm.components import connected_components
from courtbook.llm.sieve import may_be_among
from courtbook.session import materialize, release

#: The most frequent n-grams, whose counts order all sets and estimate costs. A fixed number, so that
#: every task can hold them.
COUNTED = 200_000

def gram_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a text with fewer words is one n-gram."""
    grams, bounds = word_sequences(*words(*utf8(texts)), length)
    for start, end in zip(bounds, bounds[1:]):
        ordered = np.sort(grams[start:end])
        yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if end > start else ordered


def frequent_grams(documents: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTED`` most frequent n-grams (sorted) and how often each occurs.

    Tasks count some millions of n-grams at a time and leave out those met once, so counts may fall short.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches, limit=HASHED_BYTES):
            held.append(word_sequences(*words(*utf8(part["text"])), length)[0])
            size += len(held[-1])
            if size > 2_000_000:
                yield repeated(held)
                held, size = [], 0
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(held)
        held.clear()
        grams.sort()
        again, counts = np.unique(grams[1:][grams[1:] == grams[:-1]], return_counts=True)
        return pa.record_batch([pa.array(again.view(np.int64)), pa.array(counts + 1)], ["gram", "n"])

    counts = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.where("n > 8").orderBy(F.desc("n"), "gram").limit(COUNTED).collect()
    grams = np.array([row["gram"] for row in top], np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.array([row["n"] for row in top], np.int64)[order]


def signatures(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """What the join needs of each document.

    ``digest`` names its set of ``n`` n-grams. All sets are in one order, rare n-grams first. Two sets
    that are alike share at least ``matches`` n-grams of ``prefix``, the first of that order; it is
    longer, and asks for more matches, the more candidates its n-grams promise. ``parity`` has a bit
    for each residue of n-grams, set if an odd number has it: each difference of two sets changes one.
    """
    known = documents.sparkSession.sparkContext.broadcast(frequent_grams(documents, length))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = known.value
        for part in text_slices(batches, limit=HASHED_BYTES):
            rows = []
            for grams in gram_sets(part["text"], length):
                n = len(grams)
                cost = np.zeros(n, np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    cost = np.where(frequent[at] == grams, counts[at], 0)
                needed = -(-percent * n // 100)
                ordered = np.argsort(cost, kind="stable")
                first = ordered[:n - needed + 1] if n else ordered
                matches = max(1, min(needed, 1 + len(first) // 4, math.isqrt(len(first) + int(cost[first].sum()))))
                parity = np.packbits(np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1)
                rows.append((n, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), matches,
                             parity.view(np.int64), grams[ordered[:n - needed + matches if n else 0]].view(np.int64)))
            kinds = (pa.int32(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.record_batch([part["doc_id"], *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
                                  ["doc_id", "n", "digest", "matches", "parity", "prefix"])

    schema = "doc_id long, n int, digest binary, matches int, parity array<long>, prefix array<long>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def may_be_alike(percent: int) -> Column:
    """Whether sizes and parities of the sets ``a`` and ``b`` allow so much likeness."""
    different = sum((F.bit_count(F.col("a.parity")[k].bitwiseXOR(F.col("b.parity")[k])) for k in range(4)), F.lit(0))
    sizes = F.col("a.n") + F.col("b.n")
    return (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & ((100 + percent) * different <= (100 - percent) * sizes)


def verified(pairs: DataFrame, sets: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` of set numbers whose n-grams are alike, compared in full."""
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    asked = asked.join(sets.select("node", "doc_id", "digest"), "node")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [(node, grams.tobytes()) for node, digest, grams in
                     zip(part["node"].to_pylist(), part["digest"].to_pylist(), gram_sets(part["text"], length))
                     if hashlib.blake2b(grams.tobytes(), digest_size=16).digest() == digest]
            if found:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.binary()))], ["node", "grams"])

    texts = documents.select(F.col("doc_id").alias("id"), "text").where(may_be_among(F.col("doc_id"), asked.select("doc_id")))
    texts = texts.join(asked, F.col("id").eqNullSafe(F.col("doc_id")))
    grams = materialize(texts.select("node", "digest", "text").mapInArrow(fetch, "node long, grams binary").dropDuplicates(["node"]), "grams")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "grams_b"):
            alike = []
            for a, b in zip(part["grams_a"], part["grams_b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                alike.append(100 * both >= percent * (len(a) + len(b) - both))
            yield part.select(["a", "b"]).filter(pa.array(alike))

    with_b = pairs.join(grams.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b")
    with_both = with_b.join(grams.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a")
    links = materialize(with_both.select("a", "b", "grams_a", "grams_b").mapInArrow(compare, "a long, b long"), "links")
    release(grams)
    return links


def near_duplicate_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Two documents link if their sets of ``length``-word n-grams (words separated by ASCII white space,
    A-Z lower-cased) share ``percent`` % of their union. The component is the smallest id that links
    reach. A text without words has an empty set and stays alone, like a null text. Repeated rows are
    documents with the same set.

    Equal sets count as one. First each set is compared with one other only, typical of most n-grams
    that it shares, which joins most groups of copies; then all pairs that are still apart are compared.
    """
    signed = materialize(signatures(documents, length, percent), "signatures")
    sets = materialize(signed.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(x).alias(x) for x in ("n", "matches", "parity", "prefix")))
        .withColumn("node", F.monotonically_increasing_id()), "sets")

    places = sets.select("node", "n", "matches", F.posexplode("prefix").alias("at", "gram"))
    shared = sets.select(F.explode("prefix").alias("gram")).groupBy("gram").count().where("count > 1").select("gram")
    places = materialize(places.join(shared, "gram"), "places")
    facts = sets.select("node", "n", "parity")

    def plausible(pairs: DataFrame) -> DataFrame:
        """Pairs with what is known of both sets, without those whose sizes or parities rule them out."""
        a, b = (facts.select(F.col("node").alias(x), F.struct("n", "parity").alias(f"{x}_set")) for x in "ab")
        joined = pairs.join(a, "a").join(b, "b")
        fits = joined.select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("a_set").alias("a"), F.col("b_set").alias("b"))
        return fits.where(may_be_alike(percent)).select(F.col("x").alias("a"), F.col("y").alias("b"))

    leaders = places.groupBy("gram").agg(F.min(F.struct("at", "node")).alias("leader"))
    typical = (places.join(leaders, "gram").where("leader.node != node").groupBy("node", "leader.node").count().toDF("b", "a", "n")
               .groupBy("b").agg(F.max(F.struct("n", "a")).alias("most")).select("most.a", "b"))
    links = verified(materialize(plausible(typical), "pairs"), sets, documents, length, percent)
    groups = connected_components(links)

    grouped = places.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = grouped.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("gram")
    grouped = grouped.join(apart, "gram").join(facts.select("node", "parity"), "node")
    fits = (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component")) & may_be_alike(percent)
    rest = (grouped.alias("a").join(grouped.alias("b"), (F.col("a.gram") == F.col("b.gram")) & fits)
            .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
            .agg(F.count("*").alias("found"), F.min(F.least("a.matches", "b.matches")).alias("asked")).where("found >= asked"))
    rest = materialize(rest.select("a", "b"), "pairs")
    release(places)
    if not rest.isEmpty():
        more = verified(rest, sets, documents, length, percent)
        groups = connected_components(links.union(more))

    named = sets.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    members = signed.select("doc_id", "n", "digest").join(named, "digest", "left")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
