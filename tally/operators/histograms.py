"""Equi-width histograms: bounds, bar labels, bar counts.

Each operator takes an optional list of grouping columns ``by`` so one
plan bins many number lists at once. Bounds are a partial/final
aggregate (a few bytes per group leave each task), joined back to the
values by group. For global bounds the join is against one row, which
Spark broadcasts; per-group bounds hold one row per group and AQE
chooses at run time, from the measured size of that aggregate, between
a broadcast and a shuffle join whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import bar_index, bar_index_float32, is_finite, unsigned_zero

PRECISIONS = ("double", "float32")


def check_n_bars(n_bars) -> int:
    """The bar count as an int; ValueError unless it is an integer >= 1."""
    if isinstance(n_bars, bool) or not isinstance(n_bars, int) or n_bars < 1:
        raise ValueError(f"n_bars must be an integer >= 1, got {n_bars!r}")
    return n_bars


def check_precision(precision: str) -> str:
    if precision not in PRECISIONS:
        raise ValueError(f"precision must be one of {PRECISIONS}, got {precision!r}")
    return precision


def _value(col: Column | str, precision: str) -> Column:
    x = F.col(col) if isinstance(col, str) else col
    return x.cast("float") if precision == "float32" else x.cast("double")


def min_max(
    df: DataFrame,
    col: Column | str,
    by: Sequence[str] = (),
    precision: str = "double",
    lo: str = "lo",
    hi: str = "hi",
) -> DataFrame:
    """Smallest and largest finite value, per group of ``by`` or overall.

    Null, NaN and infinite values are skipped; -0.0 is reported as 0.0.
    Groups (or the whole input) without a finite value give no row. One
    pass: partial min/max in every task, then a final merge.
    """
    check_precision(precision)
    x = _value(col, precision)
    vals = df.select(*by, x.alias("__x")).where(is_finite("__x"))
    out = vals.groupBy(*by).agg(
        unsigned_zero(F.min("__x")).alias(lo), unsigned_zero(F.max("__x")).alias(hi)
    )
    if precision == "float32":
        out = out.select(*by, F.col(lo).cast("float").alias(lo), F.col(hi).cast("float").alias(hi))
    return out.where(F.col(lo).isNotNull())


def _attach_bounds(df: DataFrame, bounds: DataFrame, by: Sequence[str], keep_all: bool, tell_apart: Sequence[str]) -> DataFrame:
    """Join each row to its group's (lo, hi).

    Rows whose group has no bounds (including a null group key) get null
    bounds when ``keep_all``, else are dropped.
    """
    b = bounds.select(*by, F.col("lo").alias("__lo"), F.col("hi").alias("__hi"))
    how = "left" if keep_all else "inner"
    if not by:
        # One row of bounds: a nested-loop join against a broadcast single row.
        return df.join(F.broadcast(b), on=F.lit(True), how=how)
    return spread_join(df, b, by, how, tell_apart)


SPREAD = 32  # parts that each key of a large side is dealt into


def spread_join(df: DataFrame, per_key: DataFrame, by: Sequence[str], how: str = "inner", tell_apart: Sequence[str] = ()) -> DataFrame:
    """Join ``df`` with ``per_key`` (one small row per key), each key in ``SPREAD`` parts.

    A key with a large share of all rows then reaches many tasks, and what
    follows does not inherit a partitioning by the key alone. The small rows
    are copied to every part.

    Rows are dealt in the order of a scan, which is the same when a lost task
    is repeated. The order after a shuffle need not be: name the columns that
    ``tell_apart`` a key's rows where ``df`` comes from one, and rows are dealt
    by these.
    """
    copies = per_key.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    place = F.xxhash64(*tell_apart) if tell_apart else F.monotonically_increasing_id()
    parts = df.withColumn("__part", F.pmod(place, F.lit(SPREAD)).cast("int"))
    return parts.join(copies, [*by, "__part"], how).drop("__part")


def assign_bars(
    df: DataFrame,
    col: Column | str,
    bounds: DataFrame,
    n_bars: int,
    by: Sequence[str] = (),
    precision: str = "double",
    cap: bool = False,
    bar: str = "bar",
    keep_unbounded: bool = True,
    tell_apart: Sequence[str] = (),
) -> DataFrame:
    """Add the zero-based bar of ``col`` against ``bounds`` (columns by…, lo, hi).

    Every input row is kept (unless ``keep_unbounded`` is false, which
    drops rows of groups without bounds). Null, NaN and infinite values,
    and rows of groups without bounds, get a null bar. In double precision the bar is
    floor((x - lo) * n / (hi - lo)) with the maximum in bar n - 1; values
    outside the bounds get bars below 0 or from n up unless ``cap``. In
    float32 precision values and bounds are 32-bit floats and the bar is
    computed as floor((x - lo) / ((hi - lo) / n)) rounding every step.
    ``tell_apart`` is needed for rows from a shuffle (see :func:`spread_join`).
    """
    n = check_n_bars(n_bars)
    check_precision(precision)
    x = _value(col, precision)
    joined = _attach_bounds(df.withColumn("__x", x), bounds, by, keep_unbounded, tell_apart)
    lo, hi = F.col("__lo"), F.col("__hi")
    if precision == "float32":
        b = bar_index_float32(F.col("__x"), lo, hi, n)
    else:
        b = bar_index(F.col("__x"), lo.cast("double"), hi.cast("double"), n, cap)
    b = F.when(is_finite("__x") & lo.isNotNull(), b).cast("bigint")
    return joined.withColumn(bar, b).drop("__x", "__lo", "__hi")


def sum_bar_counts(df: DataFrame, by: Sequence[str] = (), bar: str = "bar", n: str = "n") -> DataFrame:
    """Merge partial histograms: sum the counts ``n`` per bar (64-bit)."""
    return df.groupBy(*by, bar).agg(F.sum(n).cast("bigint").alias(n))


def count_bars(labelled: DataFrame, by: Sequence[str] = (), bar: str = "bar", n: str = "n") -> DataFrame:
    """Rows per non-null bar (and group), counted with map-side partial counts."""
    return labelled.where(F.col(bar).isNotNull()).groupBy(*by, bar).agg(F.count(F.lit(1)).alias(n))


def histogram_with_bounds(
    df: DataFrame,
    col: Column | str,
    bounds: DataFrame,
    n_bars: int,
    by: Sequence[str] = (),
    precision: str = "double",
) -> DataFrame:
    """Counts per bar against supplied bounds, keeping out-of-range bars."""
    labelled = assign_bars(
        df.select(*by, _value(col, precision).alias("__v")), "__v", bounds, n_bars, by, precision, keep_unbounded=False
    )
    return count_bars(labelled, by)


def histogram(
    df: DataFrame,
    col: Column | str,
    n_bars: int,
    by: Sequence[str] = (),
    precision: str = "double",
) -> DataFrame:
    """Equi-width histogram over the data's own range, per group of ``by``.

    Bounds are the finite minimum and maximum. In double precision bars
    are capped at n - 1, so every finite value lands in 0..n-1; in
    float32 precision the 32-bit arithmetic is kept uncapped. Empty bars
    are left out, as are groups without finite values.
    """
    n = check_n_bars(n_bars)
    check_precision(precision)
    vals = df.select(*by, _value(col, precision).alias("__v"))
    bounds = min_max(vals, "__v", by, precision)
    labelled = assign_bars(vals, "__v", bounds, n, by, precision, cap=(precision == "double"), keep_unbounded=False)
    return count_bars(labelled, by)
