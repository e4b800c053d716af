"""Histogram operators on small number lists and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.operators.histograms import assign_bars, histogram, histogram_with_bounds, min_max, sum_bar_counts


def xs(spark, values, typ="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def bars(df):
    return sorted((r["bar"], r["n"]) for r in df.collect())


def test_integers_five_four_one_bars(spark):
    d = xs(spark, list(range(1, 11)), "int")
    assert bars(histogram(d, "x", 5)) == [(0, 2), (1, 2), (2, 2), (3, 2), (4, 2)]
    assert bars(histogram(d, "x", 4)) == [(0, 3), (1, 2), (2, 2), (3, 3)]
    assert bars(histogram(d, "x", 1)) == [(0, 10)]


def test_reals_leave_empty_bars_out(spark):
    d = xs(spark, [2.3, 5.9, 7.5, 3.2, 6.7, 9.8, 11.0])
    assert bars(histogram(d, "x", 5)) == [(0, 2), (2, 3), (4, 2)]


def test_min_max_true_maximum_of_negative_lists(spark):
    d = xs(spark, [-10.0, -8.0, -6.0])
    assert [tuple(r) for r in min_max(d, "x").collect()] == [(-10.0, -6.0)]
    assert bars(histogram(d, "x", 2)) == [(0, 1), (1, 2)]


def test_min_max_skips_null_nan_infinite_and_unsigns_zero(spark):
    d = xs(spark, [None, float("nan"), float("inf"), -0.0, 3.0])
    r = min_max(d, "x").collect()[0]
    assert (r.lo, r.hi) == (0.0, 3.0)
    assert str(r.lo) == "0.0"


def test_empty_input_gives_no_rows(spark):
    d = xs(spark, [])
    assert min_max(d, "x").count() == 0
    assert histogram(d, "x", 5).count() == 0


def test_boundary_values_multiply_first(spark):
    # (1 - 0) * 14 / 2 = 7 exactly; dividing first would round down to 6.
    d = xs(spark, [0.0, 1.0, 2.0])
    assert (7, 1) in bars(histogram(d, "x", 14))
    assert (6, 1) in bars(histogram(d, "x", 14, precision="float32"))
    d = xs(spark, [0.0, 9.0, 18.0])
    assert (7, 1) in bars(histogram(d, "x", 14))
    assert (7, 1) in bars(histogram(d, "x", 14, precision="float32"))


def test_float32_loses_precision_near_two_to_the_24(spark):
    d = xs(spark, [16777216.0, 16777217.0])
    assert bars(histogram(d, "x", 2)) == [(0, 1), (1, 1)]
    assert bars(histogram(d, "x", 2, precision="float32")) == [(1, 2)]


def test_out_of_range_bars_are_kept_against_bounds(spark):
    d = xs(spark, [-3.0, 0.0, 9.0, 10.0, 11.0, 25.0])
    bounds = spark.createDataFrame([(0.0, 10.0)], "lo double, hi double")
    assert bars(histogram_with_bounds(d, "x", bounds, 5)) == [(-2, 1), (0, 1), (4, 2), (5, 1), (12, 1)]


def test_cap_keeps_rounded_values_in_last_bar(spark):
    d = xs(spark, [-1e17, 0.0, 1.0])
    assert bars(histogram(d, "x", 5)) == [(0, 1), (4, 2)]
    d = xs(spark, [-1e8, 0.0, 1.0])
    assert (4, 2) in bars(histogram(d, "x", 5))


def test_constant_column_goes_to_last_bar(spark):
    assert bars(histogram(xs(spark, [7.0, 7.0, 7.0]), "x", 5)) == [(4, 3)]


@pytest.mark.parametrize("n", [0, -1, 2.5, True, None])
def test_bar_count_must_be_positive_integer(spark, n):
    with pytest.raises(ValueError):
        histogram(xs(spark, [1.0]), "x", n)


def test_non_finite_values_get_null_bar_and_are_not_counted(spark):
    d = xs(spark, [1.0, 2.0, None, float("nan"), float("inf")])
    assert bars(histogram(d, "x", 2)) == [(0, 1), (1, 1)]
    lab = assign_bars(d, "x", min_max(d, "x"), 2, cap=True)
    assert sorted([r.bar for r in lab.collect()], key=lambda b: (b is None, b)) == [0, 1, None, None, None]


def test_partial_counts_sum_in_64_bits(spark):
    parts = spark.createDataFrame([(3, 2_000_000_000), (3, 2_000_000_000)], "bar bigint, n int")
    assert [tuple(r) for r in sum_bar_counts(parts).collect()] == [(3, 4_000_000_000)]


def test_grouped_histograms_are_independent(spark):
    rows = [("a", float(v)) for v in range(1, 11)] + [("b", 7.0), ("b", 7.0)]
    d = spark.createDataFrame(rows, "g string, x double")
    got = sorted(tuple(r) for r in histogram(d, "x", 5, by=["g"]).collect())
    assert got == [("a", 0, 2), ("a", 1, 2), ("a", 2, 2), ("a", 3, 2), ("a", 4, 2), ("b", 4, 2)]


def test_counts_sum_to_finite_values(spark):
    d = spark.range(1000).select((F.rand(7) * 1e6 - 5e5).alias("x"))
    total = histogram(d, "x", 13).agg(F.sum("n")).first()[0]
    assert total == 1000


def test_reversed_bounds_raise_and_equal_bounds_leave_other_values_unbinned(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    d = xs(spark, [1.0, 5.0])
    rev = spark.createDataFrame([(5.0, 1.0)], "lo double, hi double")
    with pytest.raises((PySparkException, Py4JJavaError), match="lo > hi"):
        histogram_with_bounds(d, "x", rev, 5).collect()
    same = spark.createDataFrame([(5.0, 5.0)], "lo double, hi double")
    lab = assign_bars(d, "x", same, 5)
    assert sorted((r.x, r.bar) for r in lab.collect()) == [(1.0, None), (5.0, 4)]


def test_rows_from_a_shuffle_keep_their_part_in_any_order(spark):
    from pyspark.sql import functions as F

    from tally.operators.histograms import spread_join
    rows = [("k", i) for i in range(500)]
    keys = spark.createDataFrame([("k", 1)], "key string, w int")

    def parts(ordered):
        joined = spread_join(spark.createDataFrame(ordered, "key string, x int"), keys.hint("merge"), ["key"], tell_apart=["x"])
        return {r.x: r.p for r in joined.withColumn("p", F.spark_partition_id()).collect()}

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert parts(rows) == parts(rows[::-1])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
