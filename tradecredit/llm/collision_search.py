"""Approximate nearest neighbours by counting collisions on single projections.

Vectors are scaled so that the largest inner product is the smallest
Euclidean distance, and projected onto random directions. The projections of
a block on each direction form one sorted array. A query opens a window
around its own projection in every array and counts how many windows a vector
falls into. Vectors with enough collisions are verified by their exact inner
product. While the ``k`` best verified vectors lie beyond the current radius,
the windows are widened (virtual rehashing: the arrays stay as they are) and
only the newly covered entries are counted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradecredit.llm.vectors import finite_vectors, search_blocks

# Radii tried in turn, as distances between vectors of norm 1 at most; the last covers everything.
RADII = (0.6, 1.15, 1.3, 1.45, np.inf)

# The share of vectors at the very edge of the searched radius that may lack the collisions to be verified.
MISSED = 0.01


def directions(width: int, count: int, seed: int) -> np.ndarray:
    """``count`` random unit directions, orthogonal within each run of ``width``."""
    normal = np.random.default_rng(seed).standard_normal((-(-count // width), width, width))
    return np.linalg.qr(normal)[0].transpose(1, 0, 2).reshape(width, -1)[:, :count]


def sure_reach(onto: np.ndarray, enough: int, seed: int) -> float:
    """Half the window at which vectors a distance of 1 apart have ``enough`` collisions, up to a rest of ``MISSED``."""
    apart = np.random.default_rng(seed).standard_normal((1 << 14, len(onto)))
    apart /= np.sqrt((apart**2).sum(1))[:, None]
    return float(np.quantile(np.partition(np.abs(apart @ onto), enough - 1, axis=1)[:, enough - 1], 1 - MISSED))


def search_by_collisions(query_ids, queries, ids, vectors, longest, k, projections, share, seed):
    """The ``k`` nearest found for each query in one pair of blocks."""
    onto = directions(vectors.shape[1] + 1, projections, seed)
    enough = max(1, int(np.ceil(share * projections)))
    reach = sure_reach(onto, enough, seed)
    scaled = vectors / longest
    lifted = np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))])
    unit = queries / np.sqrt((queries**2).sum(1))[:, None]
    there, here = (lifted @ onto).T, np.column_stack([unit, np.zeros(len(unit))]) @ onto
    order = np.argsort(there, axis=1)
    there = np.take_along_axis(there, order, 1)
    own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    quick, quick_unit = scaled.astype(np.float32), unit.astype(np.float32)
    out = []
    for i, query in enumerate(queries):
        counts, verified = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
        if ids[own[i]] == query_ids[i]:
            verified[own[i]] = True
        found, scores = np.empty(0, np.int64), np.empty(0, np.float32)
        low = high = [int(np.searchsorted(a, h)) for a, h in zip(there, here[i])]
        kth, radius = np.inf, RADII[0]
        while True:
            width = radius * reach
            new_low = [int(np.searchsorted(a, h - width)) for a, h in zip(there, here[i])]
            new_high = [int(np.searchsorted(a, h + width, "right")) for a, h in zip(there, here[i])]
            spans = zip(order, new_low, low, high, new_high)
            counts += np.bincount(np.concatenate([part for o, a, b, c, d in spans for part in (o[a:b], o[c:d])]), minlength=len(ids))
            low, high = new_low, new_high
            fresh = np.flatnonzero((counts >= enough) & ~verified)
            verified[fresh] = True
            found, scores = np.append(found, fresh), np.append(scores, quick[fresh] @ quick_unit[i])
            if len(scores) >= k:
                kth = np.sqrt(max(0.0, 2 - 2 * float(np.partition(scores, -k)[-k]))) + 1e-6
            if radius >= min(kth, RADII[-1]):
                break
            # No wider than the k-th distance: whatever could still replace a found vector lies within it.
            radius = min(kth, next(r for r in RADII if r > radius))
        if len(scores) > k:
            found = found[scores >= np.partition(scores, -k)[-k] - 1e-5]
        # Summed row by row, so copies of a vector get the very same score.
        scores = (vectors[found] * query).sum(1)
        best = np.lexsort((found, -scores))[:k]
        out.append((np.full(len(best), i), found[best], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest_by_collisions(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    projections: int = 32,
    share: float = 0.6,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Approximately the ``k`` largest inner products for each row for which ``is_query`` holds.

    Every row is indexed. ``share`` of the ``projections`` must collide before
    a vector is verified; a lower share verifies more and finds more. Returns
    ``query_id, rank, vec_id, score`` with exact scores in double precision,
    ties to the smaller ``vec_id``; a query with fewer than ``k`` candidates
    gets them all.

    Vectors that are null, zero, or hold null, NaN or infinite components take
    no part. Copies of a vector under other ids are candidates like any other;
    a repeated id counts once. Shorter vectors count as padded with zeros. An
    empty table gives an empty result. Other columns are ignored.
    """
    not_zero = F.exists("vector", lambda x: x != 0)
    queries = finite_vectors(vectors.filter(is_query), id_col, vector_col).filter(not_zero)
    rows = finite_vectors(vectors, id_col, vector_col).filter(not_zero)
    norm2 = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.sqrt(F.max(norm2))).first()

    def search(*blocks):
        return search_by_collisions(*blocks, longest, k, projections, share, seed)

    return search_blocks(queries, rows, width or 0, k, search, "double")
