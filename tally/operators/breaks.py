"""Histograms whose bars follow the clusters of the values.

Equi-width bars cut through clusters and leave bars between them empty.
Natural breaks put the bar edges where the values leave gaps: of all ways
to cut the range, the one with the least spread inside the bars.

Values are first counted in many narrow bars by Spark, which leaves a
bounded number of rows per group, however many values it has. The best
cuts between those are then found exactly, by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.histograms import assign_bars, check_n_bars, min_max

NARROW_BARS = 1000


def best_cuts(at: np.ndarray, n: np.ndarray, parts: int) -> np.ndarray:
    """The part, from 0, of each of the ascending places ``at``, which hold ``n`` values each.

    Parts are runs of places. Together they have the least sum of squared
    distances of values to the mean of their part. There are ``parts`` of
    them, or as many as there are places if these are fewer.
    """
    size, parts = len(at), min(parts, len(at))
    weight, first, second = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * at, n * at**2))
    # spread[i, j]: of the places from i up to, but not including, j
    count = weight - weight[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = (second - second[:, None]) - (first - first[:, None]) ** 2 / count
    spread[count <= 0] = np.inf
    best, starts = spread[0], []
    for _ in range(1, parts):
        total = best[:, None] + spread
        starts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    part, end = np.zeros(size, np.int64), size
    for number in range(parts - 1, 0, -1):
        start = starts[number - 1][end]
        part[start:end] = number
        end = start
    return part


def natural_breaks(df: DataFrame, col: str, n_bars: int, by: Sequence[str], narrow_bars: int = NARROW_BARS) -> DataFrame:
    """by…, bar, lo, hi, n: each group's finite values in the ``n_bars`` bars with the least spread inside.

    Values within one of ``narrow_bars`` equal parts of the group's range are
    not told apart, so they share a bar; lo and hi are a bar's own smallest
    and largest value. Groups with fewer occupied parts than ``n_bars`` have
    a bar for each. Null, NaN and infinite values are skipped, and so are
    groups without others and groups with a null key.
    """
    parts = check_n_bars(n_bars)
    x = df.select(*by, F.col(col).cast("double").alias("x"))
    placed = assign_bars(x, "x", min_max(x, "x", by), narrow_bars, by, cap=True, bar="place", keep_unbounded=False)
    narrow = placed.where("place IS NOT NULL").groupBy(*by, "place").agg(
        (F.min("x") + 0.0).alias("lo"), (F.max("x") + 0.0).alias("hi"), F.count(F.lit(1)).alias("n"))

    def cut(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("place")
        held["bar"] = best_cuts(held["place"].to_numpy(float), held["n"].to_numpy(float), parts)
        return held.groupby([*by, "bar"], as_index=False).agg(lo=("lo", "min"), hi=("hi", "max"), n=("n", "sum"))

    schema = narrow.select(*by, F.lit(0).cast("bigint").alias("bar"), "lo", "hi", "n").schema
    return narrow.groupBy(*by).applyInPandas(cut, schema)
