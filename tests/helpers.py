"""Comparison helpers for DataFrames against expected rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duck_rows(folder: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_bag(df, expected_rows, columns=None, limit_diff: int = 5):
    if columns is not None:
        assert list(df.columns) == list(columns), (df.columns, columns)
    got = spark_bag(df)
    exp = bag(expected_rows)
    if got != exp:
        missing = list((exp - got).items())[:limit_diff]
        extra = list((got - exp).items())[:limit_diff]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got, {sum(exp.values())} expected; missing {missing}; extra {extra}"
        )
