"""Mining hard negatives: vectors of another label that are almost as near as a positive.

Scores are inner products of whole numbers, worked out for tiles of anchors
and candidates by Strassen's recursive multiplication. A first pass over the
grid of tiles keeps each anchor's best rows of its own label, the positives.
Their scores set the windows for a second pass, which keeps the best rows of
other labels in each window. Both passes keep a few rows per tile, and such
short lists merge to the lists of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.vectors import dealt, repeated, usable_vectors
from tally.session import materialize

SHARD_ROWS = 1 << 14
BATCH_ANCHORS = 1 << 12
TILE = 512, 4096  # anchors and candidates multiplied at a time
LEAF = 32  # matrices with a side of at most this length are multiplied directly
_MOST = (1 << 63) - 1


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product with seven instead of eight products of halves at each level.

    Odd sides are filled up with zeros. int64 sums wrap around on the way, which
    leaves every result right that fits in 64 bits.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), a.dtype)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


def whole_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of int64 rows; what does not fit in 64 bits becomes the nearest that does."""
    scores = strassen(anchors, rows.T)
    safe = isqrt(_MOST // max(1, anchors.shape[1]))
    wide_anchors, wide_rows = ((x > safe).any(axis=1) | (x < -safe).any(axis=1) for x in (anchors, rows))

    def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.clip(strassen(a.astype(object), b.T.astype(object)), -_MOST, _MOST).astype(np.int64)

    if wide_anchors.any():
        scores[wide_anchors] = exact(anchors[wide_anchors], rows)
    if wide_rows.any():
        scores[:, wide_rows] = exact(anchors, rows[wide_rows])
    return scores


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores, highest first, ties in order of place."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def _whole_rows(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        part = np.asarray(vector, np.int64)[:width]
        row[: len(part)] = part
    return np.maximum(out, -_MOST)


def _tiles(asked: pd.DataFrame, held: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame, np.ndarray]]:
    """Parts of both sides with their scores; candidates stand in the order of their ids."""
    held = held.sort_values("vec_id", kind="stable")
    width = max(held["vector"].map(len).max(), asked["vector"].map(len).max()) if len(held) and len(asked) else 0
    for i in range(0, len(asked) if width else 0, TILE[0]):
        some = asked.iloc[i : i + TILE[0]]
        anchors = _whole_rows(some["vector"], width)
        for j in range(0, len(held), TILE[1]):
            part = held.iloc[j : j + TILE[1]]
            yield some, part, whole_scores(anchors, _whole_rows(part["vector"], width))


def _grid(anchors: DataFrame, batches: int, rows: DataFrame, shards: int, cell: Callable, schema: str) -> DataFrame:
    """``cell`` applied to every batch of anchors with every shard of rows."""
    left = repeated(anchors, "shard", shards).groupBy("shard", "batch")
    return left.cogroup(repeated(rows, "batch", batches).groupBy("shard", "batch")).applyInPandas(cell, schema)


def _merged(lists: DataFrame, by: list[str], id_col: str, score_col: str, k: int) -> DataFrame:
    """The first ``k`` of all lists with the same ``by``, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.col(score_col).desc(), id_col)
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, is_anchor: Callable, positives: int = 5, negatives: int = 5, scale: float = 256.0,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the ``positives`` nearest other rows of its label.
    For each, up to ``negatives`` rows of other labels are returned that score
    at most as high as the positive and at least four fifths of that, best
    first. ``is_anchor`` maps the id column to the condition that a row is an
    anchor; every other row is a candidate. Each component x counts as
    floor(scale * x), and ties go to the smaller id.

    Rows with a null id or label take no part, nor do the vectors that
    :func:`tally.llm.vectors.usable_vectors` leaves out; in vectors of
    different lengths the missing components are 0. Repeated rows count once,
    and of rows with one id but other content the one with the smallest label
    and vector counts. Scores beyond 64 bits count as the largest or smallest
    that fit. An empty table gives no rows; further columns play no part.
    """
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(scale)).cast("bigint"))
    labelled = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label")).where("label IS NOT NULL")
    rows = usable_vectors(labelled, "id", "v", keep=["label"]).select("vec_id", F.struct("label", whole.alias("vector")).alias("row"))
    rows = materialize(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    anchors, batches = dealt(rows.where(is_anchor(F.col("vec_id"))), "batch", BATCH_ANCHORS)
    candidates, shards = dealt(rows, "shard", SHARD_ROWS)

    def near_positives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, part, scores in _tiles(asked, held):
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            for anchor, label, row in zip(some["vec_id"], some["label"], scores):
                at = _first(row, (labels == label) & (ids != anchor), positives)
                found += zip([anchor] * len(at), ids[at], row[at])
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    best = _grid(anchors, batches, candidates, shards, near_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = _merged(best, ["anchor_id"], "positive_id", "positive_score", positives)
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # Stored, as the second pass copies each anchor to every shard.
    asked = materialize(anchors.join(windows, "vec_id"), "anchor-windows")

    def near_negatives(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, part, scores in _tiles(asked, held):
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            for anchor, label, pairs, row in zip(some["vec_id"], some["label"], some["positives"], scores):
                others = labels != label
                for positive, top in ((p["positive_id"], p["positive_score"]) for p in pairs):
                    at = _first(row, others & (row <= top) & (row >= top - top // 5), negatives)
                    found += zip([anchor] * len(at), [positive] * len(at), ids[at], [top] * len(at), row[at])
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    mined = _grid(asked, batches, candidates, shards, near_negatives, schema)
    return _merged(mined, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
