"""Queries without a SQL statement, checked at sf0.01 by round trips and brute force."""

from __future__ import annotations

import os
from collections import defaultdict, deque

from tally.plans import graph, numbers, shared
from tally.sources.tables import follow_edges, load_table
from tests.conftest import data_dir
from tests.test_graph import exact_ranks


def folder() -> str:
    return os.path.join(data_dir(), "sf0.01")


def test_bounds_lines_read_back_exactly(spark):
    lines = {r.dataset: r.line for r in numbers.bounds_file_lines(spark, folder()).collect()}
    bounds = {r.dataset: (r.lo, r.hi) for r in numbers.num_min_max(spark, folder()).collect()}
    assert set(lines) == set(bounds)
    for ds, line in lines.items():
        key, rest = line.split("\t", 1)
        lo, hi = rest.split(" ")
        assert key == "1" and (float(lo), float(hi)) == bounds[ds]
    (line,) = [r.line for r in shared.customer_bounds_line(spark, folder()).collect()]
    (mm,) = shared.customer_balance_min_max(spark, folder()).collect()
    assert tuple(float(v) for v in line.split("\t")[1].split(" ")) == (mm.lo, mm.hi)


def test_hop_distances_from_hub_match_breadth_first_search(spark):
    pairs = [tuple(r) for r in follow_edges(load_table(spark, folder(), "follow_lines")).collect()]
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    dist, todo = {graph.HUB: 0}, deque([graph.HUB])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    got = {r.node: r.hops for r in graph.follow_distance_from_hub(spark, folder()).collect()}
    assert got == dist


def test_approximate_reach_within_five_percent(spark):
    exact = {r.person: r.reach for r in graph.fof_reach_per_person(spark, folder()).collect()}
    approx = {r.person: r.reach for r in graph.approx_fof_reach(spark, folder()).collect()}
    assert set(approx) == set(exact)
    worst = max(abs(approx[p] - exact[p]) / exact[p] for p in exact)
    assert worst <= 0.05, worst


def test_influence_of_the_follow_list_matches_the_linear_system(spark):
    small = os.path.join(data_dir(), "sf0.001")
    want = exact_ranks([tuple(r) for r in follow_edges(load_table(spark, small, "follow_lines")).collect()])
    got = {r.node: r["rank"] for r in graph.follow_influence(spark, small).collect()}
    assert set(got) == set(want)
    assert max(abs(got[n] / want[n] - 1) for n in want) < 0.01
