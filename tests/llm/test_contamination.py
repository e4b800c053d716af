"""Benchmark passages in documents against a search of every window, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tally.llm import contamination

WORD = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    w, hit, named = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        n = min(window, len(v))
        windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if v else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                named.add("" if item is None else str(item))
    return len(w), len(hit), sorted(named)


def texts(seed):
    """Few different words, so that passages and parts of passages repeat by chance."""
    rng = random.Random(seed)
    letters = "abcdé"

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(letters).upper() if rng.random() < 0.1 else rng.choice(letters) for _ in range(n))

    items = [(i, text(rng.randint(11, 20))) for i in range(15)] + [(15, text(7)), (16, text(10)), (None, text(9)), (3, text(12)), (17, None), (18, " -- ")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    docs += [(60 + i, f"{text(5)} {t} {text(5)}") for i, (_, t) in enumerate(items[:10])]
    long = " ".join(["x y z"] * 9000 + [items[0][1]] + ["y"] * 9000)
    return items, [*docs, *docs[:5], (None, items[1][1]), (90, None), (91, ""), (92, long), (93, long)]


@pytest.mark.parametrize("window,gram,broadcast", [(10, 5, 1 << 20), (8, 8, 0), (4, 1, 0)])
def test_hits_equal_a_search_of_every_window(spark, monkeypatch, window, gram, broadcast):
    monkeypatch.setattr(contamination, "BROADCAST_RUNS", broadcast)
    items, docs = texts(window)
    docs_table = spark.createDataFrame([(i, t, "x", "x") for i, t in docs], "doc_id bigint, text string, words string, key string")
    items_table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, window string")
    found = contamination.contamination(docs_table, items_table, window, gram).collect()
    got = sorted(((r.doc_id, (r.n_words, r.n_hit, r["items"])) for r in found), key=str)
    assert got == sorted(((i, expected(t, items, window)) for i, t in docs), key=str)
    for r in found:
        assert r.n_hit == len({i for s in r.spans for i in range(s.first, s.first + s.length)})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert contamination.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], [])]


def test_lists_of_places_are_not_broadcast(spark):
    words = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, words), (2, "other words"), (3, words)], "doc_id long, text string")
    found = contamination.contamination(docs, spark.createDataFrame([("a", words)], "item_id string, text string"))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.n_hit for r in found.collect()} == {1: 12, 2: 0, 3: 12}
