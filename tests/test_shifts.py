"""Shifts between days against a count over all pairs of values."""

from __future__ import annotations

import random

import pytest

from tally.operators.shifts import value_shifts


def brute_force(rows):
    out = {}
    for dataset, day in {(r[0], r[1]) for r in rows}:
        now = [(x, c) for d, t, x, c in rows if d == dataset and t == day]
        past = [(x, c) for d, t, x, c in rows if d == dataset and t < day]
        if past:
            n, earlier = sum(c for _, c in now), sum(c for _, c in past)
            out[dataset, day] = n, earlier, max(
                abs(sum(c for x, c in now if x <= at) / n - sum(c for x, c in past if x <= at) / earlier) for at, _ in now + past)
    return out


@pytest.mark.parametrize("range_rows", [7, 1000])
def test_shifts_across_ranges_equal_brute_force(spark, range_rows):
    rng = random.Random(5)
    rows = {(d, day, float(rng.randint(0, 12))): rng.randint(1, 4) for d, days in (("a", 11), ("b", 3), ("c", 1)) for day in range(100, 100 + days) for _ in range(9)}
    rows = [(*key, c) for key, c in rows.items()]
    counts = spark.createDataFrame(rows, "dataset string, day bigint, x double, c bigint")
    got = {(r.dataset, r.day): (r.n, r.earlier, r["shift"]) for r in value_shifts(counts, range_rows).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
