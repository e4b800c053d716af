"""Plan checks: built-in expressions only, pruned scans, no cartesian products."""

from __future__ import annotations

import os

import pytest

from tally.plans import graph, numbers, shared, text
from tests.conftest import data_dir

QUERIES = [
    (numbers, "histogram_flow"), (numbers, "calc_numbers"), (numbers, "histogram_request_batch"),
    (numbers, "dataset_validation_report"), (graph, "friends_of_friends_job"), (graph, "order_graph_fof"),
    (graph, "fof_reach_per_person"), (graph, "follow_neighbor_lists"), (text, "word_count_job"),
    (text, "word_runs_job"), (text, "split_text_lines"), (text, "documents_count_runs"),
    (shared, "lineitem_price_histogram"), (shared, "customer_balance_bars"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_udf_or_cartesian_product(spark, module, name):
    plan = plan_text(getattr(module, name)(spark, os.path.join(data_dir(), "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    df = shared.lineitem_price_histogram(spark, os.path.join(data_dir(), "sf0.01"))
    plan = plan_text(df)
    assert "ReadSchema: struct<l_extendedprice:double>" in plan


def test_number_scan_reads_two_columns(spark):
    df = numbers.histogram_flow(spark, os.path.join(data_dir(), "sf0.01"))
    assert "ReadSchema: struct<dataset:string,line:string>" in plan_text(df)


def test_word_runs_have_no_unpartitioned_window(spark):
    df = text.word_runs_job(spark, os.path.join(data_dir(), "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
