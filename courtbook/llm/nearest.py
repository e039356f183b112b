"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024


def usable_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each component x as floor(scale * x).

    Vectors that are null, empty or hold a null or a value that is not finite are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of a partition gathered in rows of up to ``rows``, by their number of components."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, values = held.pop(size)
            return pa.record_batch([pa.array([size]), pa.array([np.array(ids, "<i8").tobytes()]),
                                    pa.array([np.array(values, "<f8").tobytes()])], ["size", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist()):
                ids, values = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                values.append(vector)
                if len(ids) == rows:
                    yield block(len(vector))
        for size in list(held):
            yield block(size)

    return vectors.mapInArrow(gather, "size long, ids binary, vectors binary")


def block_top(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
              pivots: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best of a block for each query, as (query, vector, score); ties go to smaller ids.

    Each pivot bounds the distance of query and vector from below by the difference of their own
    distances to it. The largest bound gives the most that the inner product can be. Candidates are
    evaluated in the order of that bound until it falls below the k-th best score.
    """
    to_pivots = lambda x: np.sqrt(np.maximum(0, (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T))
    table, query_table = to_pivots(vectors), to_pivots(queries)
    norms, query_norms = (vectors * vectors).sum(1), (queries * queries).sum(1)
    for query_id, query, distances, norm in zip(query_ids, queries, query_table, query_norms):
        apart = np.abs(table - distances).max(axis=1)
        most = np.nan_to_num((norm + norms - apart * apart) / 2 + 1e-6 * (1 + norm + norms), nan=np.inf)
        order = np.argsort(-most)
        best: list[tuple[int, int]] = []
        at, step = 0, 16 * k
        while at < len(order) and (len(best) < k or most[order[at]] >= -best[-1][0]):
            chosen = order[at:at + step]
            chosen = chosen[ids[chosen] != query_id]
            scores = exact_products(vectors[chosen], query)
            best = sorted([*best, *zip((-x for x in scores), ids[chosen].tolist())])[:k]
            at, step = at + step, 4 * step
        yield from ((int(query_id), vec_id, -score) for score, vec_id in best)


def exact_products(vectors: np.ndarray, query: np.ndarray) -> list[int]:
    """Integer inner products: in floating point where all sums fit it exactly, else as whole numbers.

    What doesn't fit 64 bits becomes the largest or smallest value that does.
    """
    if not len(vectors) or np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2 ** 53:
        return (vectors @ query).astype(np.int64).tolist()
    whole = [int(x) for x in query]
    return [max(-2 ** 63, min(2 ** 63 - 1, sum(int(x) * y for x, y in zip(row, whole)))) for row in vectors]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 16) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product to each query.

    Both tables have ``vec_id, vector``. A query's candidates are all vectors with another id and as
    many components; of queries with the same id, the first counts. The pivots are vectors taken in
    hash order. Each block of queries meets each block of vectors, and a block returns only its best.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    pivot_rows = {size: np.array([row["vector"] for row in chosen if len(row["vector"]) == size]) for size in {len(row["vector"]) for row in chosen}}
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = blocks(queries, QUERY_ROWS).toDF("query_size", "query_ids", "queries")
    pairs = blocks(vectors, BLOCK_ROWS).crossJoin(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if (size := row["size"]) != row["query_size"]:
                    continue
                own, asked = (np.frombuffer(row[x], "<f8").reshape(-1, size) for x in ("vectors", "queries"))
                ids, query_ids = (np.frombuffer(row[x], "<i8") for x in ("ids", "query_ids"))
                found = list(block_top(ids, own, query_ids, asked, pivot_rows.get(size, own[:1]), k))
                if found:
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
