"""Natural breaks against every possible way to cut small lists."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tally.operators.breaks import best_cuts, natural_breaks
from tally.plans import numbers
from tests.test_runners import _lines


def spread(places, counts):
    total = sum(counts)
    mean = Fraction(sum(p * n for p, n in zip(places, counts)), total)
    return sum(n * (p - mean) ** 2 for p, n in zip(places, counts))


def runs(size, cuts):
    edges = [0, *cuts, size]
    return list(zip(edges, edges[1:]))


@pytest.mark.parametrize("seed", range(20))
def test_no_other_cuts_have_less_spread(seed):
    rng = np.random.default_rng(seed)
    size, parts = int(rng.integers(1, 11)), int(rng.integers(1, 6))
    at = sorted(rng.choice(1000, size, replace=False).tolist())
    n = rng.integers(1, 50, size).tolist()
    got = best_cuts(np.array(at, float), np.array(n, float), parts).tolist()
    least = min(sum(spread(at[a:b], n[a:b]) for a, b in runs(size, cuts)) for cuts in combinations(range(1, size), min(parts, size) - 1))
    found = [i for i in range(1, size) if got[i] != got[i - 1]]
    assert got == sorted(got) and set(got) == set(range(min(parts, size)))
    assert sum(spread(at[a:b], n[a:b]) for a, b in runs(size, found)) == least


def test_bars_follow_clusters(spark):
    near = [("a", x) for x in (0.0, 1.0, 2.0, 50.0, 51.0, 100.0)] * 3
    odd = [("a", None), ("a", float("nan")), ("a", float("inf")), ("one", -0.0), ("one", 0.0), ("none", None), (None, 1.0),
           ("wide", -1e308), ("wide", 1e308), ("two", 1.0), ("two", 2.0)]
    df = spark.createDataFrame(near + odd, "k string, v double")
    got = sorted(tuple(r) for r in natural_breaks(df, "v", 3, ["k"]).collect())
    assert got == [("a", 0, 0.0, 2.0, 9), ("a", 1, 50.0, 51.0, 6), ("a", 2, 100.0, 100.0, 3), ("one", 0, 0.0, 0.0, 2),
                   ("two", 0, 1.0, 1.0, 1), ("two", 1, 2.0, 2.0, 1), ("wide", 0, -1e308, -1e308, 1), ("wide", 1, 1e308, 1e308, 1)]
    assert natural_breaks(df.limit(0), "v", 3, ["k"]).count() == 0


def test_bars_of_number_lists_skip_bad_lines(spark, tmp_out):
    rows = [("d", "f", x) for x in ("1", " 2\r", "N/A", "90", "NaN", "+91.5")]
    lines = _lines(spark, rows)
    assert sorted(tuple(r) for r in numbers.natural_break_bars(lines, 2).collect()) == [("d", 0, 1.0, 2.0, 2), ("d", 1, 90.0, 91.5, 2)]
    bad = numbers.run_natural_break_histogram(lines, f"{tmp_out}/out", 2)
    assert [r.line for r in bad.collect()] == ["N/A"]
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/out/bars").collect()) == ["0\t2", "1\t2"]
