"""Number-list jobs checked against plain numpy/pandas computations."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from tally.plans import numbers
from tally.sources.tables import load_table
from tests.conftest import data_dir

NUM = re.compile(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)")


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    return line.strip(" \t\r")


def py_value(line: str):
    t = clean(line)
    return float(t.replace("Infinity", "inf")) if NUM.fullmatch(t) else None


def f32_bar(x, lo, hi, n):
    x, lo, hi = np.float32(x), np.float32(lo), np.float32(hi)
    if x == hi:
        return n - 1
    with np.errstate(all="ignore"):
        w = np.float32(np.float32(hi - lo) / np.float32(n))
        r = np.float32(np.float32(x - lo) / w)
    if math.isnan(r):
        return 0
    f = math.floor(float(r)) if math.isfinite(r) else (2**31 - 1 if r > 0 else -(2**31))
    return max(-(2**31), min(2**31 - 1, f))


def dbl_bar(x, lo, hi, n, cap):
    if x == hi:
        return n - 1
    if not hi > lo:
        return None
    b = math.floor((x - lo) * n / (hi - lo))
    return min(b, n - 1) if cap else b


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    nl = load_table(spark, folder, "number_lines").select("dataset", "line").toPandas()
    nl["v"] = nl["line"].map(py_value)
    nl["ok"] = nl["line"].map(lambda s: NUM.fullmatch(clean(s)) is not None)
    nl["t"] = nl["line"].map(clean)
    bl = load_table(spark, folder, "bound_lines").select("dataset", "line").toPandas()
    rq = load_table(spark, folder, "histogram_requests").toPandas()
    return folder, nl, bl, rq


def saved_bounds(bl):
    out = {}
    for ds, g in bl.groupby("dataset"):
        if len(g) != 1:
            continue
        line = g["line"].iloc[0]
        line = line[:-1] if line.endswith("\r") else line
        if "\t" not in line:
            continue
        f = line.split("\t", 1)[1].split(" ")
        if len(f) < 2:
            continue
        t1, t2 = clean(f[0]), clean(f[1])
        if not (NUM.fullmatch(t1) and NUM.fullmatch(t2)):
            continue
        lo, hi = float(t1.replace("Infinity", "inf")), float(t2.replace("Infinity", "inf"))
        if math.isfinite(lo) and math.isfinite(hi) and lo <= hi:
            out[ds] = (lo, hi, t1, t2)
    return out


def test_request_batch_matches_direct_computation(spark, tables):
    folder, nl, bl, rq = tables
    sb = saved_bounds(bl)
    clean_ds = set(nl.groupby("dataset")["ok"].all().loc[lambda s: s].index)
    expected = {}
    for r in rq.itertuples():
        prec = (r.precision.strip(" ").lower() if isinstance(r.precision, str) else "double")
        bnd = (r.bounds.strip(" ").lower() if isinstance(r.bounds, str) else "own")
        if pd.isna(r.n_bars) or r.n_bars < 1 or prec not in ("double", "float32") or bnd not in ("own", "saved"):
            continue
        if r.dataset not in clean_ds or (bnd == "saved" and r.dataset not in sb):
            continue
        n = int(r.n_bars)
        g = nl[nl["dataset"] == r.dataset]
        if prec == "double":
            xs = [v for v in g["v"] if v is not None and math.isfinite(v)]
            if not xs:
                continue
            lo, hi = (min(xs), max(xs)) if bnd == "own" else sb[r.dataset][:2]
            bars = [dbl_bar(x, lo, hi, n, cap=(bnd == "own")) for x in xs]
        else:
            xs = [np.float32(t) if NUM.fullmatch(t) and "N" not in t and "I" not in t else None for t in g["t"]]
            with np.errstate(over="ignore"):
                xs = [x for x in xs if x is not None and np.isfinite(x)]
            if not xs:
                continue
            lo, hi = (min(xs), max(xs)) if bnd == "own" else (np.float32(sb[r.dataset][2]), np.float32(sb[r.dataset][3]))
            bars = [f32_bar(x, lo, hi, n) for x in xs]
        for b in bars:
            if b is not None:
                expected[(r.request_id, r.dataset, b)] = expected.get((r.request_id, r.dataset, b), 0) + 1
    got = {(r.request_id, r.dataset, r.bar): r.n for r in numbers.histogram_request_batch(spark, folder).collect()}
    assert got == expected


def test_float32_flow_matches_numpy(spark, tables):
    folder, nl, _, _ = tables
    expected = {}
    for ds, g in nl.groupby("dataset"):
        if not g["ok"].all():
            continue
        with np.errstate(over="ignore"):
            xs = [np.float32(t.replace("Infinity", "inf")) for t in g["t"]]
        xs = [x for x in xs if np.isfinite(x)]
        if not xs:
            continue
        lo, hi = min(xs), max(xs)
        for x in xs:
            k = (ds, f32_bar(x, lo, hi, 5))
            expected[k] = expected.get(k, 0) + 1
    got = {(r.dataset, r.bar): r.n for r in numbers.histogram_flow_float32(spark, folder).collect()}
    assert got == expected


def test_request_validation_reasons(spark, tables):
    folder, _, _, rq = tables
    v = numbers.request_validation(spark, folder).toPandas()
    assert len(v) == len(rq) and v["request_id"].is_unique
    assert (v["valid"] == v["reason"].isna()).all()
    assert v.loc[v["valid"], "precision"].isin(["double", "float32"]).all()
    assert v.loc[~v["valid"], ["precision", "bounds"]].isna().all().all()


def test_legacy_flow_fails_datasets_a_java_integer_parser_rejects(spark):
    rows = [("ints", "3"), ("ints", "-4"), ("ints", "10"), ("neg", "-5"), ("neg", "-1"),
            ("real", "2.5"), ("real", "3"), ("pad", " 5"), ("arabic", "٣"), ("arabic", "4")]
    nl = spark.createDataFrame(rows, "dataset string, line string")
    got = sorted(tuple(r) for r in numbers.legacy_histogram(nl, 5).collect())
    # neg: the maximum starts at the smallest positive float, so the width
    # is (1.4e-45 + 5) / 5 = 1 and -1 lands in bar 4, not in the last bar
    # by being the maximum.
    assert {d for d, _, _ in got} == {"ints", "neg"}
    assert [r for r in got if r[0] == "ints"] == [("ints", 0, 1), ("ints", 2, 1), ("ints", 4, 1)]
    assert [r for r in got if r[0] == "neg"] == [("neg", 0, 1), ("neg", 4, 1)]
