"""How far the values of each step in time differ from all earlier ones."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import materialize


def _earlier(x: np.ndarray, step: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, those of earlier steps that are below it and those up to it; ``x`` is sorted.

    The steps before one are a few spans whose lengths are powers of 2, each
    the left half of a span that also holds the step. So one running count per
    length is enough, however many steps there are.
    """
    below, upto = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    for level in range(int(step.max()).bit_length()):
        order = np.argsort(step >> (level + 1), kind="stable")
        span, value, right = (step >> (level + 1))[order], x[order], ((step >> level) & 1)[order] == 1
        running = np.concatenate([[0], np.cumsum(np.where(right, 0, c[order]))])
        new_span = np.concatenate([[True], span[1:] != span[:-1]])
        starts = np.flatnonzero(new_span | np.concatenate([[True], value[1:] != value[:-1]]))
        ends = np.append(starts[1:], len(x))
        offset = running[np.flatnonzero(new_span)][np.cumsum(new_span) - 1]
        below[order[right]] += (np.repeat(running[starts], ends - starts) - offset)[right]
        upto[order[right]] += (np.repeat(running[ends], ends - starts) - offset)[right]
    return below, upto


def _range_shifts(key: tuple, values: pa.Table, days: pa.Table) -> pa.Table:
    """The largest difference that each day has within one range of a dataset's values."""
    day, before, total = (days[name].to_numpy() for name in ("day", "before", "total"))
    by_day = np.argsort(day)
    day, before, total = day[by_day], before[by_day], total[by_day]
    x = values["x"].to_numpy()
    by_value = np.argsort(x)
    x, c, step = x[by_value], values["c"].to_numpy()[by_value], np.searchsorted(day, values["day"].to_numpy()[by_value])

    in_day = np.argsort(step, kind="stable")
    sums = np.cumsum(c[in_day])
    first = np.searchsorted(step[in_day], step[in_day])  # where each value's day begins
    upto = np.empty_like(sums)
    upto[in_day] = sums - (sums - c[in_day])[first]
    upto += before[step]
    past_below, past_upto = (n + (np.cumsum(before) - before)[step] for n in _earlier(x, step, c))
    past = np.cumsum(total) - total

    later = past[step] > 0
    step, upto, c, past_below, past_upto = step[later], upto[later], c[later], past_below[later], past_upto[later]
    gap = np.maximum(np.abs((upto - c) / total[step] - past_below / past[step]), np.abs(upto / total[step] - past_upto / past[step]))
    shift = np.zeros(len(day))
    np.maximum.at(shift, step, gap)
    seen = np.unique(step)
    return pa.table({"dataset": pa.array([key[0].as_py()] * len(seen), pa.string()), "day": day[seen], "n": total[seen], "earlier": past[seen], "shift": shift[seen]})


def value_shifts(counts: DataFrame, range_rows: int = 500_000) -> DataFrame:
    """(dataset, day, n, earlier, shift) of counted values (dataset, day, x, c), day as a number.

    ``shift`` is the largest difference, over all x, between the share of the
    day's values up to x and that of the values of all earlier days. A
    dataset's first day gives no row. ``counts`` is read twice and should be stored.

    Values are cut into ranges of about ``range_rows`` rows, so a large
    dataset covers many of them. What each day has in the ranges before is one
    small row, and a range needs no other range's values.
    """
    n = max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(counts.count() / range_rows))
    counts = counts.where("dataset IS NOT NULL")
    ranged = materialize(counts.repartitionByRange(n, "dataset", "x").withColumn("range", F.spark_partition_id()), "value-ranges")
    here = materialize(ranged.groupBy("dataset", "range", "day").agg(F.sum("c").alias("here")), "range-days")
    days = here.groupBy("dataset", "day").agg(F.sum("here").alias("total"))
    earlier = Window.partitionBy("dataset", "day").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    days = here.select("dataset", "range").distinct().join(days, "dataset").join(here, ["dataset", "range", "day"], "left").select(
        "dataset", "range", "day", "total", F.coalesce(F.sum("here").over(earlier), none).alias("before"))
    found = ranged.groupBy("dataset", "range").cogroup(days.groupBy("dataset", "range")).applyInArrow(
        _range_shifts, "dataset string, day bigint, n bigint, earlier bigint, shift double")
    return found.groupBy("dataset", "day").agg(F.max("n").alias("n"), F.max("earlier").alias("earlier"), F.max("shift").alias("shift"))
