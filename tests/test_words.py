"""Word splitting, counting, runs and stream positions."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.text import awk_compare_key
from tally.operators.ordering import sorted_positions
from tally.operators.words import count_runs, split_words, top_words, word_count, word_stream


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def words_of(spark, text):
    return [r.word for r in split_words(docs(spark, [text]), "text", keep=("doc_id",)).orderBy("pos").collect()]


def test_split_words_separators(spark):
    assert words_of(spark, "  a\tb  a \nB a,") == ["a", "b", "a", "B", "a,"]
    assert words_of(spark, "a\xa0b") == ["a\xa0b"]  # a no-break space does not separate
    assert words_of(spark, " \t") == []
    assert words_of(spark, "") == []


def test_null_text_gives_no_words(spark):
    d = spark.createDataFrame([(1, None)], "doc_id bigint, text string")
    assert split_words(d, "text", keep=("doc_id",)).count() == 0


def test_word_count_and_runs(spark):
    w = split_words(docs(spark, ["a a b a"]), "text", keep=("doc_id",))
    assert sorted(tuple(r) for r in word_count(w).collect()) == [("a", 3), ("b", 1)]
    runs = sorted((r.word, r.start_pos, r.n) for r in count_runs(w, by=["doc_id"]).collect())
    assert runs == [("a", 0, 2), ("a", 3, 1), ("b", 2, 1)]


def test_numeric_looking_words_compare_as_text(spark):
    w = split_words(docs(spark, ["1 1.0"]), "text", keep=("doc_id",))
    assert count_runs(w, by=["doc_id"]).count() == 2
    merged = count_runs(w, by=["doc_id"], key=awk_compare_key("word")).collect()
    assert [(r.word, r.n) for r in merged] == [("1", 2)]


def brute_runs(seq):
    out, i = [], 0
    while i < len(seq):
        j = i
        while j < len(seq) and seq[j] == seq[i]:
            j += 1
        out.append((seq[i], i, j - i))
        i = j
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c"]), max_size=40), min_size=1, max_size=4),
       st.integers(min_value=1, max_value=6))
def test_runs_across_blocks_match_brute_force(spark, streams, block):
    rows = [(d, p, w) for d, seq in enumerate(streams) for p, w in enumerate(seq)]
    df = spark.createDataFrame(rows, "doc bigint, pos bigint, word string")
    got = sorted(tuple(r) for r in count_runs(df, by=["doc"], block_words=block).collect())
    exp = sorted((d, w, s, n) for d, seq in enumerate(streams) for (w, s, n) in brute_runs(seq))
    assert got == exp


def test_stream_positions_across_lines_and_blocks(spark):
    rng = random.Random(2)
    rows, expected = [], []
    line_id = 0
    for doc in ["d1", "d2"]:
        pos = 0
        for line_no in range(1, 30):
            ws = [rng.choice(["x", "y", "zz"]) for _ in range(rng.randrange(0, 4))]
            text = (" " * rng.randrange(0, 2)) + "  ".join(ws)
            rows.append((line_id, doc, line_no, text))
            line_id += 1
            for w in ws:
                expected.append((doc, pos, w))
                pos += 1
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "line_id bigint, doc string, line_no int, text string")
    got = sorted(tuple(r) for r in word_stream(df, "doc", "line_no", "text", tiebreak="line_id", block_lines=4).collect())
    assert got == sorted(expected)


def test_top_words_ranks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    got = [tuple(r) for r in top_words(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_sorted_positions_are_dense_and_in_binary_order(spark):
    words = ["b", "a", "Z", "é", "10", "9", "ab"] + [f"w{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = [r.word for r in sorted_positions(df, [F.col("word")], partitions=5).orderBy("pos").collect()]
    assert got == sorted(words, key=lambda s: s.encode("utf-8"))
    pos = [r.pos for r in sorted_positions(df, [F.col("word")], partitions=5).collect()]
    assert sorted(pos) == list(range(len(words)))


def test_word_count_is_independent_of_partitioning(spark):
    texts = [" ".join(random.Random(i).choice("abcde") for _ in range(30)) for i in range(20)]
    d = docs(spark, texts)
    one = Counter({r.word: r.n for r in word_count(split_words(d.coalesce(1), "text")).collect()})
    many = Counter({r.word: r.n for r in word_count(split_words(d.repartition(7), "text")).collect()})
    assert one == many == Counter(" ".join(texts).split())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "1", "1.0"]), max_size=30), min_size=1, max_size=4))
def test_runs_inside_rows_match_brute_force(spark, streams):
    from tally.operators.words import count_runs_per_row

    d = docs(spark, [" ".join(seq) for seq in streams])
    got = sorted(tuple(r) for r in count_runs_per_row(d, "text", keep=("doc_id",)).collect())
    exp = sorted((i, w, s, n) for i, seq in enumerate(streams) for (w, s, n) in brute_runs(seq))
    assert got == exp
    merged = count_runs_per_row(d, "text", keep=("doc_id",), key=awk_compare_key)
    norm = [["1" if w in ("1", "1.0") else w for w in seq] for seq in streams]
    assert sorted((r.doc_id, r.start_pos, r.n) for r in merged.collect()) == sorted(
        (i, s, n) for i, seq in enumerate(norm) for (_w, s, n) in brute_runs(seq))


def test_legacy_counter_reports_empty_documents_and_numeric_merges(spark):
    from tally.plans.text import awk_word_runs

    rows = [(0, "blank.txt", 1, "   "), (1, "nums.txt", 1, "1 1.0 +1"), (2, "nums.txt", 2, "one")]
    lines = spark.createDataFrame(rows, "line_id bigint, doc string, line_no int, line string")
    got = sorted(tuple(r) for r in awk_word_runs(lines).collect())
    assert got == [("blank.txt", "", 0, 1), ("nums.txt", "1", 0, 3), ("nums.txt", "one", 3, 1)]
