"""Exact top-k inner-product search with a pivot table.

Inner products become Euclidean distances when every vector gets one more
component that brings it to the greatest norm of the table. The table then
keeps each vector's distances to many pivots. In Euclidean space these
distances fix where a vector lies relative to the pivots, which gives the
greatest lower bound on the distance of a query and a candidate that the
table allows (never below the triangle bound of any single pivot). Candidates
are evaluated in the order of that bound, and a query stops when the next
bound shows that nothing better can follow, so the result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.llm.vectors import finite_vectors, search_blocks

# Pivots are picked among this many vectors.
PIVOT_POOL = 1024


def choose_pivots(pool: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of ``pool``, each as far as possible from the span of those before."""
    chosen, rest = [0], pool - pool[0]
    least = 1e-3 * max(1e-300, float(np.sqrt((rest**2).sum(1).max())))
    while len(chosen) < count:
        height = np.sqrt((rest**2).sum(1))
        if height.max() <= least:
            break
        far = int(height.argmax())
        chosen.append(far)
        direction = rest[far] / height[far]
        rest = rest - np.outer(rest @ direction, direction)
    return pool[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivot table: squared distances of each vector to each pivot."""
    squared = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.maximum(squared, 0)


def pivot_positions(table: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Positions that the distances in ``table`` imply; ``between``: the pivots' own table.

    The last coordinate is the distance from the pivots' span. The distance
    of two positions is the greatest lower bound on that of their vectors.
    """
    gram = (between[0, 1:, None] + between[0, None, 1:] - between[1:, 1:]) / 2
    along = (table[:, :1] + between[0, 1:] - table[:, 1:]) / 2
    inside = np.linalg.solve(np.linalg.cholesky(gram), along.T).T if len(gram) else along
    return np.column_stack([inside, np.sqrt(np.maximum(table[:, 0] - (inside**2).sum(1), 0))])


def lift(vectors: np.ndarray, norm2: float) -> np.ndarray:
    """Vectors with one more component that brings each squared norm to ``norm2``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(norm2 - (vectors**2).sum(1), 0))])


def best_by_bound(bound: np.ndarray, score, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best, evaluated from the highest ``bound`` down.

    Stops at the first bound below the k-th best score so far. Ties go to the
    smaller position. Positions with a bound of minus infinity take no part.
    """
    lowest = np.finfo(float).min
    first = np.argpartition(-bound, min(64, len(bound) - 1))[:64]
    first = first[bound[first] >= lowest]
    found, scores = first, score(first)
    kth = lowest if len(scores) < k else np.partition(scores, -k)[-k]
    rest = np.setdiff1d(np.flatnonzero(bound >= kth), first, assume_unique=True)
    rest, size = rest[np.argsort(-bound[rest])], 64
    while len(rest) and bound[rest[0]] >= kth:
        found, scores = np.append(found, rest[:size]), np.append(scores, score(rest[:size]))
        rest, size = rest[size:], 2 * size
        kth = lowest if len(scores) < k else np.partition(scores, -k)[-k]
    best = np.lexsort((found, -scores))[:k]
    return found[best], scores[best]


def search_by_bounds(query_ids, queries, ids, vectors, pivots, norm2, k):
    """The ``k`` best candidates of each query in one pair of blocks."""
    between = pivot_distances(pivots, pivots)
    there = pivot_positions(pivot_distances(lift(vectors, norm2), pivots), between)
    here = pivot_positions(pivot_distances(np.column_stack([queries, np.zeros(len(queries))]), pivots), between)
    there2, here2, queries2 = (there**2).sum(1), (here**2).sum(1), (queries**2).sum(1)
    own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    # Doubles serve for the bounds, which leave room for rounding; products of whole numbers can outgrow them.
    whole, whole_queries = vectors.astype(np.int64), queries.astype(np.int64)
    out = []
    for begin in range(0, len(queries), 128):
        part = slice(begin, begin + 128)
        nearest2 = there2 + here2[part, None] - 2 * here[part] @ there.T
        # At a distance of d or more, the inner product is at most (|q|^2 + norm2 - d^2) / 2.
        most = (queries2[part, None] + norm2 - nearest2) / 2 + 1e-7 * (norm2 + queries2[part, None] + 1)
        for i, bound in enumerate(most, begin):
            if ids[own[i]] == query_ids[i]:
                bound[own[i]] = -np.inf
            at, scores = best_by_bound(bound, lambda rows: whole[rows] @ whole_queries[i], k)
            out.append((np.full(len(at), i), at, scores))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 48, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` highest integer inner products for each row for which ``is_query`` holds.

    Every component ``x`` counts as ``floor(scale * x)``. Candidates are all
    other rows. Returns ``query_id, rank, vec_id, score``, ties to the smaller
    ``vec_id``; a query with fewer than ``k`` candidates gets them all.

    Vectors that are null or hold null, NaN or infinite components take no
    part. Copies of a vector under other ids are candidates like any other; a
    repeated id counts once. Shorter vectors count as padded with zeros. An
    empty table gives an empty result. Other columns are ignored. Scores are
    exact as long as the squared norms stay below 2**63.
    """
    queries = finite_vectors(vectors.filter(is_query), id_col, vector_col)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    queries, rows = queries.withColumn("vector", whole), finite_vectors(vectors, id_col, vector_col).withColumn("vector", whole)
    norm2 = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(norm2)).first()
    width, longest = width or 0, longest or 0.0
    pool = np.zeros((1, width))
    for i, row in enumerate(sample := rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_POOL).collect()):
        pool = np.zeros((len(sample), width)) if i == 0 else pool
        pool[i, : len(row.vector)] = row.vector
    table = choose_pivots(lift(pool, longest), pivots)
    return search_blocks(queries, rows, width, k, lambda *blocks: search_by_bounds(*blocks, table, longest, k), "long")
