"""Approximate nearest neighbours by a robust-pruned directed graph.

Each shard of vectors gets graphs of its own, one for vectors of about the
same length. A greedy search from the
shard's central vector proposes neighbours for a vector; relaxed distance
pruning keeps a proposal only if no kept neighbour is clearly closer to
it, so the edges point in different directions. Queries run a beam search
over every shard, and the best of all shards are merged.

The nearest vectors are those with the largest inner product. One more
component gives all vectors of a graph the same length, which makes the
largest inner product the smallest distance. That component must stay small
for the search to find its way, so lengths in a graph differ little. A query
leaves out graphs whose vectors are too short to reach its best matches.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.vectors import best_matches, dealt, matrix, repeated, usable_vectors
from tally.session import materialize

DEGREE = 32
BEAM = 96
BUILD_BEAM = 48
RELAX = 1.2
LENGTH_RATIO = 1.2  # of the longest to the shortest vector of a graph
SHARD_ROWS = 1 << 13
BATCH_QUERIES = 1 << 12
_TOGETHER = 512  # searches that run in step
_DISTANCES = 1 << 22  # held at a time


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, and their distances.

    ``edges`` has the neighbours of each node, filled up with -1, and so has
    the result where fewer nodes were reached. All queries take a step at a
    time: each expands its nearest node that is not yet expanded.
    """
    n, rows = len(queries), np.arange(len(queries))
    norms = (points**2).sum(axis=1)
    nodes = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    nodes[:, 0], done[:, 0] = start, False
    far[:, 0] = norms[start] - 2 * queries @ points[start]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for -1
    seen[:, start] = seen[:, -1] = True
    active = rows
    while len(active):
        at = np.where(done[active], np.inf, far[active]).argmin(axis=1)
        done[active, at] = True
        near = edges[nodes[active, at]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        distance = norms[near] - 2 * np.matmul(points[near], queries[active][:, :, None])[:, :, 0]
        distance[~new] = np.inf
        all_far = np.concatenate([far[active], distance], axis=1)
        keep = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, keep, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], axis=1), keep, axis=1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], axis=1), keep, axis=1) | np.isinf(far[active])
        active = active[~done[active].all(axis=1)]
    nodes[np.isinf(far)] = -1
    return nodes, far


def robust_prune(points: np.ndarray, of: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` neighbours for each node in ``of`` from its row of proposals (-1: none).

    Distances are taken among the proposals of a few nodes at a time, the
    nodes with most proposals first, so memory does not grow with the graph.
    """
    kept = np.full((len(of), degree), -1)
    widths = proposed.shape[1] - (proposed[:, ::-1] >= 0).argmax(axis=1)
    order, at = np.argsort(-widths, kind="stable"), 0
    while at < len(order):
        width = widths[order[at]]
        now = order[at : at + max(1, _DISTANCES // width**2)]
        kept[now] = _prune(points, of[now], proposed[now, :width], degree, relax)
        at += len(now)
    return kept


def _prune(points: np.ndarray, of: np.ndarray, proposed: np.ndarray, degree: int, relax: float) -> np.ndarray:
    near = points[proposed] - points[of][:, None]
    to_own = (near**2).sum(axis=2)
    among = to_own[:, :, None] + to_own[:, None] - 2 * near @ near.transpose(0, 2, 1)
    to_own[(proposed < 0) | (proposed == of[:, None])] = np.inf
    kept, rows = np.full((len(of), degree), -1), np.arange(len(of))
    open_to = to_own.copy()
    for i in range(degree):
        pick = open_to.argmin(axis=1)
        some = np.isfinite(open_to[rows, pick])
        if not some.any():
            break
        kept[some, i] = proposed[rows, pick][some]
        open_to[relax**2 * among[rows, pick] <= to_own] = np.inf
        open_to[rows, pick] = np.inf
    return kept


def _add_reverse(points: np.ndarray, edges: np.ndarray, sources: np.ndarray, relax: float) -> None:
    """Let the neighbours of ``sources`` point back, pruning those that then have too many."""
    degree = edges.shape[1]
    made = edges[sources]
    pairs = np.stack([made.ravel(), np.repeat(sources, degree)], axis=1)
    pairs = pairs[pairs[:, 0] >= 0]
    pairs = pairs[~(edges[pairs[:, 0]] == pairs[:, 1:]).any(axis=1)]
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    to, first, n = np.unique(pairs[:, 0], return_index=True, return_counts=True)
    if not len(to):
        return
    added = np.full((len(to), n.max()), -1)
    added[np.repeat(np.arange(len(to)), n), np.arange(len(pairs)) - np.repeat(first, n)] = pairs[:, 1]
    both = np.concatenate([edges[to], added], axis=1)
    both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
    full = (both >= 0).sum(axis=1) > degree
    edges[to[~full]] = both[~full, :degree]
    edges[to[full]] = robust_prune(points, to[full], both[full], degree, relax)


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """The neighbours of each point, filled up with -1, and the node searches start from."""
    n = len(points)
    random = np.random.default_rng(n)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = np.full((n, degree), -1)
    edges[:, : degree // 4] = random.integers(0, n, (n, degree // 4))
    edges[edges == np.arange(n)[:, None]] = -1
    for factor in (1.0, relax):
        order = random.permutation(n)
        for at in range(0, n, _TOGETHER):
            now = order[at : at + _TOGETHER]
            proposed, _ = beam_search(points, edges, start, points[now], beam)
            edges[now] = robust_prune(points, now, np.concatenate([proposed, edges[now]], axis=1), degree, factor)
            _add_reverse(points, edges, now, factor)
    return edges, start


def index_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """The stored graphs of all shards, a row for each distinct vector, and their number.

    ``rows`` has (vec_id, vector). Equal vectors of a shard are one node with
    all of their ids, in order. Graph 0 of a shard has its longest vectors.
    """
    shared, shards = dealt(rows, "shard", SHARD_ROWS)

    def build(key: tuple, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("vec_id")
        full = matrix(held["vector"], max(map(len, held["vector"])))
        distinct, which = np.unique(full, axis=0, return_inverse=True)
        ids = held["vec_id"].groupby(which.ravel()).apply(list)
        ids = np.array([*ids, None], object)[:-1]  # lists as elements, also where all are of one size
        size = lengths(distinct)
        graph = np.floor((np.log(size.max()) - np.log(size)) / np.log(LENGTH_RATIO)).astype(int)
        out = []
        for number in np.unique(graph):
            own = graph == number
            edges, start = build_graph(_same_length(distinct[own]))
            out.append(pd.DataFrame({
                "shard": key[0], "graph": number, "node": np.arange(own.sum()), "start": start, "ids": ids[own], "vector": list(distinct[own]), "edges": list(edges.astype(np.int32))}))
        return pd.concat(out)

    schema = "shard int, graph int, node int, start int, ids array<bigint>, vector array<double>, edges array<int>"
    return materialize(shared.groupBy("shard").applyInPandas(build, schema), "vector-graphs"), shards


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths of non-zero vectors, without overflow of their squares."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.linalg.norm(vectors / largest[:, None], axis=1)


def _same_length(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / lengths(vectors).max()
    return np.concatenate([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))[:, None]], axis=1).astype(np.float32)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest_neighbors(table: DataFrame, is_query: Callable, k: int = 20, beam: int = BEAM, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query.

    ``is_query`` maps the id column to the condition that a row is a query;
    its own id is no candidate. The score is the inner product in double
    precision, larger is nearer, ties go to the smaller id. See
    :func:`tally.llm.vectors.usable_vectors` for rows that take no part, all-zero
    vectors among them; in vectors of different lengths the missing
    components are 0. A wider beam finds more of the true neighbours.
    """
    rows = usable_vectors(table, id_col, vector_col, zeros=False)
    graphs, shards = index_vectors(rows)
    queries, batches = dealt(rows.where(is_query(F.col("vec_id"))), "batch", BATCH_QUERIES)
    left = repeated(queries, "shard", shards).groupBy("shard", "batch")
    right = repeated(graphs, "batch", batches).groupBy("shard", "batch")

    def cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        graphs = []
        for _, one in held.sort_values("node").groupby("graph"):  # the longest vectors first
            vectors = np.stack(one["vector"])
            graphs.append((vectors, _same_length(vectors), np.stack(one["edges"]), int(one["start"].iloc[0]), one["ids"].to_list(), lengths(vectors).max()))
        out = []
        for at in range(0, len(asked), _TOGETHER):
            part = asked.iloc[at : at + _TOGETHER]
            query_ids, exact = part["vec_id"].to_numpy(), matrix(part["vector"], graphs[0][0].shape[1])
            # A query whose components all lie beyond this shard's vectors scores 0 with each of them.
            size = np.where(exact.any(axis=1), lengths(np.where(exact.any(axis=1, keepdims=True), exact, 1)), 0)
            aimed = np.pad(exact / np.where(size > 0, size, 1)[:, None], ((0, 0), (0, 1))).astype(np.float32)
            best = [(np.empty(0, np.int64), np.empty(0))] * len(part)
            for vectors, points, edges, start, ids, longest in graphs:
                reach = size * longest * (1 + 1e-9)
                asking = np.array([i for i, (_, scores) in enumerate(best) if len(scores) < k or reach[i] >= scores[-1]], int)
                if not len(asking):
                    continue
                found, _ = beam_search(points, edges, start, aimed[asking], max(beam, k + 1))
                for i, nodes in zip(asking, found):
                    nodes = nodes[nodes >= 0]
                    scores = np.array([(vectors[n] * exact[i]).sum() for n in nodes])
                    # So many ids of equal vectors are enough, the query's own among them.
                    near = [ids[n][: k + 1] for n in nodes]
                    named, scores = np.concatenate(near), np.repeat(scores, [len(x) for x in near])
                    other = named != query_ids[i]
                    best[i] = _best(np.concatenate([best[i][0], named[other]]), np.concatenate([best[i][1], scores[other]]), k)
            out += [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, (ids, scores) in zip(query_ids, best)]
        return pd.concat(out)

    found = left.cogroup(right).applyInPandas(cell, "query_id bigint, vec_id bigint, score double")
    return best_matches(found, k)
