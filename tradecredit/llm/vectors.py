"""Searching a stated set of query vectors against a whole table, block by block.

Both sides are cut into blocks of a fixed number of cells. Every pair of a
query block and a candidate block is one group, so a task holds two blocks
whatever the size of the tables. Each pair yields its own best rows, and a
ranking window (which Spark pre-limits before its shuffle) merges them.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numbers in one block of vectors: 8,192 rows of 64 components.
BLOCK_CELLS = 1 << 19

Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows whose vector has only finite components."""
    vector = F.col(vector_col).cast("array<double>")
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.filter(usable).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))


def _arrays(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of vectors, by id; a repeated id counts once."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.chunk(0) if vectors.num_chunks else pa.array([], pa.list_(pa.float64()))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(ids), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*matrix.T[::-1], ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return ids[order], np.ascontiguousarray(matrix[order])


def search_blocks(queries: DataFrame, candidates: DataFrame, width: int, k: int, search: Search, score_type: str) -> DataFrame:
    """The ``k`` best rows of ``candidates`` for each row of ``queries``.

    ``search(query_ids, query_vectors, ids, vectors)`` returns the best pairs
    of one pair of blocks as ``(query position, candidate position, score)``.
    Shorter vectors count as padded with zeros to ``width``.
    """
    rows = max(64, BLOCK_CELLS // max(1, width))
    n_queries, n_candidates = queries.count(), candidates.count()
    query_blocks, blocks = max(1, ceil(n_queries / rows)), max(1, ceil(n_candidates / rows))

    def side(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), F.lit(count)).alias(own)
        return df.select("id", "vector", own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            (query_ids, query_vectors), (ids, vectors) = _arrays(left, width), _arrays(right, width)
            q, c, score = search(query_ids, query_vectors, ids, vectors)
            out = {"query_id": query_ids[q], "vec_id": ids[c], "score": score}
        number = pa.int64() if score_type == "long" else pa.float64()
        return pa.table({n: pa.array(v, number if n == "score" else pa.int64()) for n, v in out.items()})

    pair = ("query_block", "block")
    found = (
        side(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*pair)
        .cogroup(side(candidates, "block", blocks, "query_block", query_blocks).groupBy(*pair))
        .applyInArrow(best, f"query_id long, vec_id long, score {score_type}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
