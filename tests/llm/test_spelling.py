"""Spelling variants against brute force, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tally.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts, ratio=5):
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("part_words", [1 << 16, 40])
def test_variants_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(2)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(5, 10))) for _ in range(250)]
    stems += ["station", "sation", "staation", "statioon", "aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 3000, "b" * 3001]
    texts = [" ".join([w.upper() if w.isascii() and i % 3 == 0 else w] * int(5 ** rng.uniform(0.5, 4))) for i, w in enumerate(stems)]
    texts += [None, "", "short words only, 12345678", texts[0], "station " * 4000]
    texts += ["harbours " * 500, "harbour " * 80, "harbur " * 12]  # a chain of forms
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    want = brute_force(texts)
    assert len(got) == len(want) and set(got) == want
    assert any(w[1] and w[1] != w[2] for w in want)


def test_no_words(spark):
    docs = spark.createDataFrame([("few",), (None,)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
