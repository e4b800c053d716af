"""Text-file loaders and writers."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tally.sources.files import read_bounds, read_edges, read_integers, read_lines, read_reals
from tally.sources.writers import write_bounds, write_lines, write_pairs, write_sorted

ERRORS = (PySparkException, Py4JJavaError)


def put(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)
    return folder


def test_read_lines_handles_bom_and_line_ends(spark, tmp_out):
    d = put(f"{tmp_out}/in", "a.txt", "﻿1\r\n2\r3\n\n4".encode("utf-8"))
    assert [r.line for r in read_lines(spark, d).collect()] == ["1", "2", "3", "", "4"]


@pytest.mark.parametrize("bad", ["2.3", " 5", "", "2147483648", "7.0"])
def test_strict_integers_reject_and_quote(spark, tmp_out, bad):
    d = put(f"{tmp_out}/ints", "a.txt", f"1\n{bad}\n3\n".encode())
    with pytest.raises(ERRORS, match="malformed integer line"):
        read_integers(spark, d).collect()
    assert sorted(r.x for r in read_integers(spark, d, on_error="drop").collect()) == [1, 3]


def test_strict_integers_accept_sign_and_zeros(spark, tmp_out):
    d = put(f"{tmp_out}/ints", "a.txt", b"+7\n007\n-2147483648\n")
    assert sorted(r.x for r in read_integers(spark, d).collect()) == [-2147483648, 7, 7]


def test_reals_fail_on_malformed_and_drop_mode(spark, tmp_out):
    d = put(f"{tmp_out}/reals", "a.txt", b"2. 3\n5.9\n122\n3.2\n")
    with pytest.raises(ERRORS, match="2. 3"):
        read_reals(spark, d).collect()
    assert sorted(r.x for r in read_reals(spark, d, on_error="drop").collect()) == [3.2, 5.9, 122.0]
    d2 = put(f"{tmp_out}/reals2", "a.txt", b" 1.5e3 \n\t-2\n.5\n")
    assert sorted(r.x for r in read_reals(spark, d2).collect()) == [-2.0, 0.5, 1500.0]


def test_edge_lines(spark, tmp_out):
    d = put(f"{tmp_out}/e", "a.txt", b"A B C\nA  B\n A B\nA B \r\n")
    assert sorted(tuple(r) for r in read_edges(spark, d).collect()) == [("", "A"), ("A", ""), ("A", "B"), ("A", "B")]
    for bad in [b"A\n", b"A \n", b"\n", b"A\tB\n"]:
        d = put(f"{tmp_out}/bad{len(bad)}{bad[0]}", "a.txt", b"X Y\n" + bad)
        with pytest.raises(ERRORS, match="malformed edge line"):
            read_edges(spark, d).collect()


def test_bounds_round_trip_and_errors(spark, tmp_out):
    b = spark.createDataFrame([(-994.28, 1.0e7)], "lo double, hi double")
    write_bounds(b, f"{tmp_out}/b")
    assert [r.line for r in read_lines(spark, f"{tmp_out}/b").collect()] == ["1\t-994.28 1.0E7"]
    assert [tuple(r) for r in read_bounds(spark, f"{tmp_out}/b").collect()] == [(-994.28, 1.0e7)]
    put(f"{tmp_out}/two", "a.txt", b"1\t1.0 2.0\n1\t1.0 3.0\n")
    with pytest.raises(ERRORS, match="exactly one line"):
        read_bounds(spark, f"{tmp_out}/two").collect()
    os.makedirs(f"{tmp_out}/zero")
    with pytest.raises(ERRORS):
        read_bounds(spark, f"{tmp_out}/zero").collect()
    put(f"{tmp_out}/comma", "a.txt", b"1\t1,0 2,0\n")
    with pytest.raises(ERRORS, match="malformed bounds"):
        read_bounds(spark, f"{tmp_out}/comma").collect()


def test_writers_replace_output_and_refuse_their_input(spark, tmp_out):
    src = put(f"{tmp_out}/words", "a.txt", b"a\nb\n")
    df = read_lines(spark, src)
    out = f"{tmp_out}/out"
    write_pairs(df.selectExpr("line AS k", "1 AS v"), "k", "v", out)
    write_pairs(df.selectExpr("line AS k", "2 AS v"), "k", "v", out)
    assert sorted(r.line for r in read_lines(spark, out).collect()) == ["a\t2", "b\t2"]
    with pytest.raises(ValueError, match="refusing"):
        write_lines(df, src)
    with pytest.raises(ValueError, match="refusing"):
        write_lines(df, tmp_out)
    assert sorted(r.line for r in read_lines(spark, src).collect()) == ["a", "b"]


def test_pairs_are_not_quoted(spark, tmp_out):
    df = spark.createDataFrame([('say "hi", \\ok', 3)], "k string, v bigint")
    write_pairs(df, "k", "v", f"{tmp_out}/q", sep=" ")
    assert [r.line for r in read_lines(spark, f"{tmp_out}/q").collect()] == ['say "hi", \\ok 3']


def test_write_sorted_uses_numeric_order(spark, tmp_out):
    df = spark.createDataFrame([(10, 1), (2, 5), (33, 2)], "bar bigint, n bigint")
    write_sorted(df, "bar", "n", f"{tmp_out}/s")
    text = spark.read.text(f"{tmp_out}/s", wholetext=True).collect()
    assert [r.value for r in text] == ["2\t5\n10\t1\n33\t2\n"]
