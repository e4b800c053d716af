"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tally.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<double>, label int, row string"


def brute_force(rows, step, k=5):
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows}
    found = set()
    for a, (v, label) in whole.items():
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, (w, m) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            found |= {(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(near)}
    return found


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 64, 90), (33, 65, 129), (100, 7, 100)])
def test_recursive_products_are_exact(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    a, b = rng.integers(-(1 << 28), 1 << 28, (m, k)), rng.integers(-(1 << 28), 1 << 28, (k, n))
    assert (hn.strassen(a, b) == a @ b).all()


def test_scores_beyond_64_bits_become_the_nearest_that_fit():
    rows = np.array([[1 << 62, 1], [-(1 << 62), 1], [3, 4]])
    top = (1 << 63) - 1
    assert hn.whole_scores(rows, rows).tolist() == [[top, -top, (3 << 62) + 4 if (3 << 62) + 4 <= top else top], [-top, top, -top], [top, -top, 25]]


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hn, "SHARD_ROWS", 100)
    monkeypatch.setattr(hn, "BATCH_ANCHORS", 10)
    rng = np.random.default_rng(5)
    v = (rng.normal(size=(400, 40)) + 0.5) * scale
    v[50:120] = v[50]  # a common vector, so that scores tie
    rows = [(i, [float(x) for x in r], int(rng.integers(3)) if i % 3 else 1, "x") for i, r in enumerate(v)]
    odd = [(500, None, 1, ""), (510, [], 1, ""), (520, rows[0][1], None, ""), (530, [float("nan")] * 40, 1, ""), (None, rows[0][1], 1, ""), *rows[:30]]
    got = [tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), lambda i: i % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 300
    assert set(got) == brute_force(rows, 10)


def test_empty_table_and_single_label(spark):
    rows = spark.createDataFrame([(i, [1.0], 1, "") for i in range(5)], SCHEMA)
    assert hn.hard_negatives(rows.limit(0), lambda i: i % 2 == 0).count() == 0
    assert hn.hard_negatives(rows, lambda i: i % 2 == 0).count() == 0
