"""Every query with a DuckDB statement matches it at sf0.01 (names and row multisets)."""

from __future__ import annotations

import os

import pytest

from tally.plans import graph, numbers, shared, text
from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duck_rows

TABLES = [
    "number_lines", "bound_lines", "follow_lines", "text_lines", "histogram_requests",
    "lineitem", "customer", "orders", "part", "documents", "delivery_lines",
]
CASES = [(m, name) for m in (numbers, graph, text, shared) for name in sorted(m.ORACLE_SQL)]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, sf001, module, name):
    cols, rows = duck_rows(sf001, module.ORACLE_SQL[name], TABLES)
    df = getattr(module, name)(spark, sf001)
    assert_same_bag(df, rows, cols)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql_on_odd_rows(spark, module, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_dir(), "odd")
    cols, rows = duck_rows(folder, module.ORACLE_SQL[name], TABLES)
    df = getattr(module, name)(spark, folder)
    assert_same_bag(df, rows, cols)
