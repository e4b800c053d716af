"""Dealing vectors and queries out in blocks of bounded size.

A search of many queries over many vectors is a grid: vectors are dealt
to shards and queries to batches by hashed id, and each cell of the grid
searches one shard for one batch. Both have a set mean size, so a task's
memory does not grow with the tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, zeros: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """(vec_id, vector) and the columns ``keep`` of the rows that can take part in a search.

    Left out are null ids, null and empty vectors, vectors that hold null or
    non-finite components and, without ``zeros``, all-zero vectors.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *keep)
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
    return rows if zeros else rows.where(F.exists("vector", lambda x: x != 0))


def dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """``rows`` with a number in ``name``, about ``size`` rows to each; how many there are."""
    n = max(1, -(-rows.count() // size))
    return rows.withColumn(name, F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(n)).cast("int")), n


def repeated(rows: DataFrame, name: str, n: int) -> DataFrame:
    """Each row once for every number below ``n``."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def matrix(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Rows of ``width`` components; shorter vectors are filled with zeros."""
    rows = [np.asarray(v, np.float64)[:width] for v in vectors]
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def best_matches(found: DataFrame, k: int, score: Column | str = "score") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best, ties to the smaller vec_id.

    An id that stands for several vectors counts with its best score.
    """
    once = found.groupBy("query_id", "vec_id").agg(F.max(score).alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
