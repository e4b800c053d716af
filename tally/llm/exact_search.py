"""Exact top-k inner-product search with block-at-a-time pruning.

Components are scaled to whole numbers, so scores are exact. The vectors
of a shard, in id order, form blocks of neighbouring ids. A block keeps
its forward index (its rows) and the largest and smallest weight of each
term. A query takes the blocks in the order of their summed term maxima,
scores a block through its forward index, and stops when the next bound
is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.hard_negatives import whole_scores
from tally.llm.vectors import best_matches, dealt, matrix, repeated, usable_vectors

BLOCK_ROWS = 256
SHARD_ROWS = 1 << 14
BATCH_QUERIES = 1 << 12
_EXACT = float(1 << 53)  # sums of whole doubles are exact below
_LARGEST = float((1 << 63) - 1024)  # the largest double that is a 64-bit integer


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_blocks(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows with other ids than its own; values are whole numbers."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    most, least = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    large = float(np.abs(rows).max()) * float(np.abs(queries).max()) * rows.shape[1] >= _EXACT
    if large:  # scores come from whole numbers, and bounds get room for what rounding may take from them
        bounds += 1e-9 * (np.abs(queries) @ np.maximum(np.abs(most), np.abs(least)).T)
        rows, queries = (np.clip(x, -_LARGEST, _LARGEST).astype(np.int64) for x in (rows, queries))
    # With repeated ids, so many rows hold k ids at least.
    wanted = k * int(np.unique(ids, return_counts=True)[1].max())
    out = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        best_ids, best = np.empty(0, np.int64), np.empty(0, rows.dtype)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == wanted and bound[b] < best[-1]:
                break
            block = slice(starts[b], starts[b] + BLOCK_ROWS)
            scores = whole_scores(query[None], rows[block])[0] if large else rows[block] @ query
            others = ids[block] != query_id
            near = others & (scores >= best[-1]) if len(best) == wanted else others
            if near.any():
                best_ids, best = _best(np.append(best_ids, ids[block][near]), np.append(best, scores[near]), wanted)
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(out)


def exact_top_k(
    table: DataFrame, is_query: Callable, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` largest inner products of each query.

    ``is_query`` maps the id column to the condition that a row is a query;
    a query is compared with every row of another id. Each component x counts
    as floor(scale * x). Ties go to the smaller id. See
    :func:`tally.llm.vectors.usable_vectors` for rows that take no part; in
    vectors of different lengths the missing components are 0. Scores beyond
    64 bits count as the largest or smallest that fit.
    """
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(scale)).cast("double"))
    rows = usable_vectors(table, id_col, vector_col).withColumn("vector", whole)
    queries, batches = dealt(rows.where(is_query(F.col("vec_id"))), "batch", BATCH_QUERIES)
    shared, shards = dealt(rows, "shard", SHARD_ROWS)
    left = repeated(queries, "shard", shards).groupBy("shard", "batch")
    right = repeated(shared, "batch", batches).groupBy("shard", "batch")

    def cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(map(len, held["vector"]))
        d, q = matrix(held["vector"], width), matrix(asked["vector"], width)
        return search_blocks(held["vec_id"].to_numpy(), d, asked["vec_id"].to_numpy(), q, k)

    found = left.cogroup(right).applyInPandas(cell, "query_id bigint, vec_id bigint, score bigint")
    return best_matches(found, k)
