"""Job runners that write their outputs: folders, order, replacement, refresh."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tally.plans import graph, numbers


def number_table(spark, rows):
    """Made-up number lines for the test: (dataset, file, line_no, line, landed_at)."""
    data = [(i, d, f, n, line, None, ts) for i, (d, f, n, line, ts) in enumerate(rows)]
    schema = ("line_id bigint, dataset string, file string, line_no int, line string, "
              "written_at timestamp, landed_at timestamp")
    return spark.createDataFrame(data, schema)


def test_histogram_flow_runner_writes_bounds_bars_and_failures(spark, tmp_out):
    import datetime as dt
    t = dt.datetime(2026, 4, 1)
    rows = [("good", "a.txt", i + 1, str(v), t) for i, v in enumerate(range(1, 11))]
    rows += [("bad", "a.txt", 1, "2. 3", t), ("bad", "b.txt", 1, "5", t)]
    src = f"{tmp_out}/in"
    number_table(spark, rows).write.parquet(src)
    nl = spark.read.parquet(src)
    failed = numbers.run_histogram_flow(nl, f"{tmp_out}/out").collect()
    assert [(r.dataset, r.first_bad_file, r.first_bad_line_no) for r in failed] == [("bad", "a.txt", 1)]
    bounds = spark.read.text(f"{tmp_out}/out/bounds/dataset=good").collect()
    assert [r.value for r in bounds] == ["1\t1.0 10.0"]
    assert os.listdir(f"{tmp_out}/out/bounds").count("dataset=bad") == 0
    bars = spark.read.text(f"{tmp_out}/out/bars/dataset=good").collect()
    assert [r.value for r in bars] == ["0\t2", "1\t2", "2\t2", "3\t2", "4\t2"]
    # A rerun replaces the folders and leaves the same output.
    numbers.run_histogram_flow(nl, f"{tmp_out}/out")
    assert [r.value for r in spark.read.text(f"{tmp_out}/out/bars/dataset=good").collect()] == [r.value for r in bars]
    with pytest.raises(ValueError, match="refusing"):
        numbers.run_histogram_flow(nl, tmp_out)


def files_below(folder):
    """Path and time of change of every file that holds rows."""
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_refresh_recomputes_only_datasets_with_new_files(spark, tmp_out):
    import datetime as dt
    early, late = dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 3)
    rows = [("a", "1.txt", 1, "1", early), ("a", "1.txt", 2, "9", early),
            ("b", "1.txt", 1, "5", early), ("b", "1.txt", 2, "6", early)]
    first = number_table(spark, rows)
    out = f"{tmp_out}/hist"
    fresh = numbers.refresh_histograms(first, out)
    assert sorted(r.dataset for r in fresh.collect()) == ["a", "b"]
    written = files_below(out)
    later = number_table(spark, rows + [("b", "2.txt", 1, "100", late)])
    fresh = numbers.refresh_histograms(later, out)
    assert [r.dataset for r in fresh.collect()] == ["b"]
    bars = {(r.dataset, r.bar): (r.n, r.refreshed) for r in numbers.read_histograms(spark, out).collect()}
    assert bars == {("a", 0): (1, False), ("a", 4): (1, False), ("b", 0): (2, True), ("b", 4): (1, True)}
    # What the first run wrote is still there, and nothing new is written without new files.
    now = files_below(out)
    assert written.items() <= now.items()
    assert numbers.refresh_histograms(later, out).count() == 0
    assert files_below(out) == now


def test_friends_runner_writes_one_line_per_walk(spark, tmp_out):
    lines = ["A B", "A C", "B C", "C D", "C H", "lonely", "A B"]
    src = f"{tmp_out}/follows"
    spark.createDataFrame(
        [(i, "f.txt", i + 1, line, None) for i, line in enumerate(lines)],
        "line_id bigint, file string, line_no int, line string, landed_at timestamp",
    ).write.parquet(src)
    fl = spark.read.parquet(src)
    bad = graph.run_friends_of_friends(fl, f"{tmp_out}/job").collect()
    assert [r.line for r in bad] == ["lonely"]
    pairs = sorted(r.value for r in spark.read.text(f"{tmp_out}/job/pairs").collect())
    # A→B appears twice, so the walks through B count twice.
    assert pairs == sorted(["A\tC", "A\tC", "A\tD", "A\tH", "B\tD", "B\tH"])
    with pytest.raises(ValueError, match="refusing"):
        graph.run_friends_of_friends(fl, tmp_out)


def test_suggestions_leave_out_self_and_known(spark):
    e = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "C"), ("B", "A"), ("C", "D")], "src string, dst string")
    got = sorted(tuple(r) for r in graph.suggestions(e).collect())
    assert got == [("A", "D", 1), ("B", "D", 1)]


def test_calc_numbers_and_bounds_runners(spark, tmp_out):
    import datetime as dt
    t = dt.datetime(2026, 4, 1)
    src = f"{tmp_out}/in"
    number_table(spark, [("a", "1.txt", i + 1, str(v), t) for i, v in enumerate([-3, 0, 9, 10, 11, 25])]).write.parquet(src)
    nl = spark.read.parquet(src)
    bl = spark.createDataFrame(
        [(0, "a", "part-r-00000", 1, "1\t0.0 10.0", t), (1, "z", "part-r-00000", 1, "1\t1.0", t)],
        "line_id bigint, dataset string, file string, line_no int, line string, written_at timestamp",
    )
    rejected = numbers.run_calc_numbers(nl, bl, f"{tmp_out}/calc").collect()
    assert [r.dataset for r in rejected] == ["z"]
    bars = [r.value for r in spark.read.text(f"{tmp_out}/calc/bars/dataset=a").collect()]
    assert bars == ["-2\t1", "0\t1", "4\t2", "5\t1", "12\t1"]
    numbers.run_num_min_max(nl, f"{tmp_out}/mm")
    assert [r.value for r in spark.read.text(f"{tmp_out}/mm/dataset=a").collect()] == ["1\t-3.0 25.0"]


def test_strict_integer_load_quotes_the_bad_line(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    rows = [("d", "f.txt", 1, "7"), ("d", "f.txt", 2, "7.0")]
    nl = spark.createDataFrame(rows, "dataset string, file string, line_no int, line string")
    with pytest.raises((PySparkException, Py4JJavaError), match="f.txt:2: '7.0'"):
        numbers.strict_integer_load(nl).collect()


def test_text_runners(spark, tmp_out):
    from tally.plans import text

    src = f"{tmp_out}/text"
    rows = [(0, "d1", 1, "b a a", None, None), (1, "d1", 2, "a c", None, None), (2, "d2", 1, "1 1.0", None, None)]
    spark.createDataFrame(rows, "line_id bigint, doc string, line_no int, line string, written_at timestamp, "
                                "landed_at timestamp").write.parquet(src)
    tl = spark.read.parquet(src)
    text.run_word_count_sorted(tl, f"{tmp_out}/sorted")
    assert [r.value for r in spark.read.text(f"{tmp_out}/sorted", wholetext=True).collect()] == ["1 1\n1.0 1\na 3\nb 1\nc 1\n"]
    text.run_word_runs(tl, f"{tmp_out}/runs")
    assert [r.value for r in spark.read.text(f"{tmp_out}/runs/doc=d1").collect()] == ["b 1", "a 3", "c 1"]
    text.run_word_count(tl, f"{tmp_out}/wc")
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/wc").collect()) == ["1 1", "1.0 1", "a 3", "b 1", "c 1"]


def test_lenient_runner_quarantines_skipped_lines(spark, tmp_out):
    import datetime as dt
    t = dt.datetime(2026, 4, 1)
    rows = [("a", "1.txt", 1, "1", t), ("a", "1.txt", 2, "N/A", t), ("a", "1.txt", 3, "11", t)]
    src = f"{tmp_out}/in"
    number_table(spark, rows).write.parquet(src)
    nl = spark.read.parquet(src)
    bad = numbers.run_histogram_drop_bad_lines(nl, f"{tmp_out}/out").collect()
    assert [(r.file, r.line_no, r.line) for r in bad] == [("1.txt", 2, "N/A")]
    assert [r.value for r in spark.read.text(f"{tmp_out}/out/bars/dataset=a").collect()] == ["0\t1", "9\t1"]


def _lines(spark, rows):
    """(dataset, file, line) made up for the tests, as a number_lines table."""
    import datetime as dt
    t = dt.datetime(2026, 4, 1)
    full = [(i, d, f, i, line, t, t) for i, (d, f, line) in enumerate(rows, 1)]
    return spark.createDataFrame(full, "line_id bigint, dataset string, file string, line_no int, line string, written_at timestamp, landed_at timestamp")


def _bounds(spark, rows):
    import datetime as dt
    full = [(i, d, "part-r-00000", 1, line, dt.datetime(2026, 4, 1)) for i, (d, line) in enumerate(rows, 1)]
    return spark.createDataFrame(full, "line_id bigint, dataset string, file string, line_no int, line string, written_at timestamp")


def test_binning_job_refuses_to_overwrite_its_bounds(spark, tmp_out):
    _bounds(spark, [("a", "1\t0.0 4.0")]).write.parquet(f"{tmp_out}/bars")
    stored = spark.read.parquet(f"{tmp_out}/bars")
    with pytest.raises(ValueError, match="refusing"):
        numbers.run_calc_numbers(_lines(spark, [("a", "f", "1")]), stored, tmp_out)
    assert stored.count() == 1


def test_binning_job_reports_datasets_without_bounds(spark, tmp_out):
    lines = _lines(spark, [("a", "f", "1"), ("b", "f", "1")])
    rejected = numbers.run_calc_numbers(lines, _bounds(spark, [("a", "1\t0.0 4.0")]), tmp_out)
    assert [tuple(r) for r in rejected.collect()] == [("b", 0)]


def test_refresh_drops_bars_of_a_dataset_that_now_fails(spark, tmp_out):
    rows = [("a", "f1", "1"), ("a", "f1", "2"), ("007", "f1", "3"), ("007", "f1", "4")]
    numbers.refresh_histograms(_lines(spark, rows), tmp_out)
    numbers.refresh_histograms(_lines(spark, [*rows, ("a", "f2", "not a number")]), tmp_out)
    assert {r.dataset for r in numbers.read_histograms(spark, tmp_out).collect()} == {"007"}


def test_refresh_redoes_what_a_stopped_run_left_without_manifest(spark, tmp_out):
    rows = [("a", "f1", "1"), ("a", "f1", "2")]
    numbers.refresh_histograms(_lines(spark, rows), tmp_out)
    stopped = spark.createDataFrame([("a", 0, 99)], "dataset string, bar bigint, n bigint")
    stopped.write.parquet(f"{tmp_out}/bars/run=stopped")
    assert {(r.bar, r.n) for r in numbers.read_histograms(spark, tmp_out).collect()} == {(0, 1), (4, 1)}
    later = _lines(spark, [*rows, ("a", "f2", "2")])
    assert numbers.refresh_histograms(later, tmp_out).count() == 1
    assert {(r.bar, r.n) for r in numbers.read_histograms(spark, tmp_out).collect()} == {(0, 1), (4, 2)}


def test_price_histogram_runner_writes_one_file_in_bar_order(spark, tmp_out):
    from tally.plans import shared
    prices = spark.createDataFrame([(float(v),) for v in range(24)], "l_extendedprice double").repartition(6)
    shared.run_price_histogram(prices, f"{tmp_out}/bars")
    (name,) = [f for f in os.listdir(f"{tmp_out}/bars") if f.startswith("part-")]
    with open(f"{tmp_out}/bars/{name}") as f:
        lines = f.read().splitlines()
    assert [int(line.split("\t")[0]) for line in lines] == list(range(12))
    assert sum(int(line.split("\t")[1]) for line in lines) == 24


def test_document_word_and_bounds_runners_replace_output_but_not_input(spark, tmp_out):
    from tally.plans import shared, text
    spark.createDataFrame([("b a b",), ("",), (None,)], "text string").write.parquet(f"{tmp_out}/in/docs")
    docs = spark.read.parquet(f"{tmp_out}/in/docs")
    for _ in range(2):
        text.run_document_word_count(docs, f"{tmp_out}/words")
    assert sorted(r.value for r in spark.read.text(f"{tmp_out}/words").collect()) == ["a\t1", "b\t2"]
    with pytest.raises(ValueError, match="refusing"):
        text.run_document_word_count(docs, f"{tmp_out}/in")
    shared.run_customer_bounds(spark.createDataFrame([(2.5,), (-1.0,)], "c_acctbal double"), f"{tmp_out}/bounds")
    assert [r.value for r in spark.read.text(f"{tmp_out}/bounds").collect()] == ["1\t-1.0 2.5"]


def test_equal_count_runner_reports_failed_datasets(spark, tmp_out):
    rows = [("ok", "a", i, str(v), None) for i, v in enumerate([1, 1, 1, 1, 1, 1, 2, 3, 4, 1000])] + [("bad", "a", 1, "x", None)]
    failed = numbers.run_equal_count_histogram(number_table(spark, rows), f"{tmp_out}/out").collect()
    assert [(r.dataset, r.first_bad_line_no) for r in failed] == [("bad", 1)]
    bars = [r.value for r in spark.read.text(f"{tmp_out}/out/bars/dataset=ok").collect()]
    assert bars == ["0\t6", "3\t2", "4\t2"]


def test_strict_load_quotes_the_first_bad_line(spark):
    rows = [("d", "b", 1, "worse", None), ("d", "a", 2, "7.5", None), ("d", "a", 1, "7", None), ("d", "a", 3, "bad", None)]
    with pytest.raises(Exception, match="d a:2: '7.5'"):
        numbers.strict_integer_load(number_table(spark, rows).repartition(4)).collect()
    good = numbers.strict_integer_load(number_table(spark, rows[2:3])).collect()
    assert [r.x for r in good] == [7]


def test_requests_fail_like_the_binning_job_on_bounds_of_one_value(spark):
    rows = [("same", "a", 1, "5", None), ("same", "a", 2, "5.0", None), ("same", "a", 3, "NaN", None),
            ("more", "a", 1, "5", None), ("more", "a", 2, "6", None)]
    nl = number_table(spark, rows)
    bl = spark.createDataFrame([("same", "1\t5.0 5.0"), ("more", "1\t5.0 5.0")], "dataset string, line string")
    rq = spark.createDataFrame([(1, "same", 4, "double", "saved"), (2, "more", 4, "double", "saved"), (3, "more", 2, None, None)],
                               "request_id bigint, dataset string, n_bars int, precision string, bounds string")
    got = sorted(tuple(r) for r in numbers.request_bars(rq, nl, bl).collect())
    assert got == [(1, "same", 3, 2), (3, "more", 0, 1), (3, "more", 1, 1)]
    assert sorted(tuple(r) for r in numbers.saved_bounds_bars(nl, bl, 4).collect()) == [("same", 3, 2)]
