"""Near-equal sets and shared phrases against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tally.operators import phrases
from tally.operators.phrases import shared_phrases
from tally.operators.similar_sets import near_equal_sets


@pytest.mark.parametrize("at_least", [(9, 10), (1, 2), (3, 7)])
def test_no_similar_pair_is_missed(spark, at_least):
    num, den = at_least
    rng = random.Random(num)
    sets = {"common": set(range(30)), "one": {1}, "one too": {1}}
    for i in range(40):
        base = sets[rng.choice(sorted(sets))] if i % 2 else set(rng.sample(range(2000), rng.randint(1, 120)))
        kept = {v for v in base if rng.random() > 0.06} | {rng.randrange(2000) for _ in range(rng.randint(0, 4))}
        sets[f"s{i}"] = kept or {0}
    for i in range(5):
        sets[f"copy{i}"] = set(sets["s0"])
    want = set()
    for a in sets:
        for b in sets:
            shared, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and den * shared >= num * either:
                want.add((a, b, len(sets[a]), len(sets[b]), shared, shared / either))
    rows = [(s, float(v)) for s, values in sets.items() for v in values] + [("one", 1.0), ("none", None), (None, 1.0)]
    got = near_equal_sets(spark.createDataFrame(rows, "name string, x double"), "name", "x", at_least).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len(want) > 10


def test_a_share_must_be_below_one(spark):
    with pytest.raises(ValueError):
        near_equal_sets(spark.createDataFrame([], "name string, x double"), "name", "x", (1, 1))


def test_phrases_are_as_long_as_documents_share_them(spark, monkeypatch):
    rng = random.Random(6)
    passage = "these eight words stand in several of them"
    docs = [" ".join(rng.choice("abcd") for _ in range(25)) + (f" {passage} " if i % 3 == 0 else " ") + "x x x" for i in range(12)]
    counts = defaultdict(lambda: [set(), 0])
    for i, doc in enumerate(docs):
        w = doc.split()
        for n in range(2, 15):
            for j in range(len(w) - n + 1):
                phrase = tuple(w[j : j + n])
                counts[phrase][0].add(i)
                counts[phrase][1] += 1
    often = {p: (len(d), n) for p, (d, n) in counts.items() if len(d) >= 4}
    covered = {(part, d) for p, (d, _) in often.items() for part in (p[1:], p[:-1])}
    want = {(" ".join(p), len(p), d, n) for p, (d, n) in often.items() if (p, d) not in covered}
    words = spark.createDataFrame([(i, j, w) for i, doc in enumerate(docs) for j, w in enumerate(doc.split())], "doc int, pos long, word string")
    got = [tuple(r) for r in shared_phrases(words, 4).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(passage in r[0] for r in got)
    with monkeypatch.context() as small:  # phrases that go on from one block of positions to the next
        small.setattr(phrases, "BLOCK", 3)
        assert {tuple(r) for r in shared_phrases(words, 4).collect()} == want
    assert shared_phrases(words.limit(0), 2).count() == 0
