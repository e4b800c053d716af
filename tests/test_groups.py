"""Connected groups, communities and core numbers against brute force on small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tally.operators import groups
from tally.plans.graph import run_follow_communities
from tally.session import checkpoint_dir

EDGE = "src string, dst string"


def modularity(edges, group):
    links = {(a, b) for a, b in edges if a != b}
    weight = Counter(group[n] for link in links for n in link)
    inside = sum(group[a] == group[b] for a, b in links)
    return inside / len(links) - sum((w / 2 / len(links)) ** 2 for w in weight.values())


def all_groupings(nodes):
    if not nodes:
        yield {}
        return
    for rest in all_groupings(nodes[1:]):
        used = sorted(set(rest.values()))
        for g in [*used, len(used)]:
            yield {**rest, nodes[0]: g}


def peeled(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].discard(a)
        near[b].discard(b)
        if a != b:
            near[a].add(b)
            near[b].add(a)
    sizes, core, k = {n: len(v) for n, v in near.items()}, {}, 0
    while near:
        least = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[least]))
        core[least] = k
        for other in near.pop(least):
            near[other].discard(least)
    return {(n, sizes[n], core[n]) for n in core}


@pytest.mark.parametrize("seed", [1, 2])
def test_communities_come_near_the_best_grouping(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i}" for i in range(8)]
    edges = [(a, b) for a in nodes for b in nodes if rng.random() < (0.6 if (a < "n4") == (b < "n4") else 0.1)] + [("alone", "alone")]
    rows = groups.communities(spark.createDataFrame(edges * 2 + [(None, "n1")], EDGE)).collect()
    group = {r.node: r.community for r in rows}
    used = sorted({n for e in edges for n in e} - {"alone"})
    assert group["alone"] == "alone" and set(group) == {*used, "alone"}
    assert modularity(edges, group) >= 0.95 * max(modularity(edges, {**g, "alone": -1}) for g in all_groupings(used))
    members = Counter(group.values())
    assert all(r.members == members[r.community] and r.community == min(n for n in group if group[n] == r.community) for r in rows)


def test_rings_of_friends_are_found_around_a_hub(spark):
    rings = [[f"r{i}-{j}" for j in range(8)] for i in range(12)]
    edges = [(a, b) for ring in rings for a in ring for b in ring if a != b] + [("hub", ring[0]) for ring in rings]
    rows = groups.communities(spark.createDataFrame(edges, EDGE)).collect()
    found = {r.node: r.community for r in rows}
    assert all(len({found[n] for n in ring}) == 1 for ring in rings)
    assert len({found[ring[0]] for ring in rings}) == 12


def test_communities_of_no_links(spark):
    assert groups.communities(spark.createDataFrame([], EDGE)).count() == 0
    assert [tuple(r) for r in groups.communities(spark.createDataFrame([("a", "a")], EDGE)).collect()] == [("a", "a", 1)]


def test_community_job_writes_lines_and_refuses_its_input(spark, tmp_out):
    lines = spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(["a b", "b a", "lonely", "c d"])], "line_id int, file string, line_no int, line string")
    for _ in range(2):  # the second run replaces the output of the first
        assert [r.line for r in run_follow_communities(lines, f"{tmp_out}/out").collect()] == ["lonely"]
    written = sorted(r.value for r in spark.read.text(f"{tmp_out}/out/communities").collect())
    assert written == ["a\ta", "b\ta", "c\tc", "d\tc"]
    lines.write.parquet(f"{tmp_out}/in/lines")
    with pytest.raises(ValueError):
        run_follow_communities(spark.read.parquet(f"{tmp_out}/in/lines"), f"{tmp_out}/in")


def test_core_numbers_equal_peeling(spark):
    rng = random.Random(4)
    edges = [(f"n{int(40 * rng.random() ** 2)}", f"n{rng.randrange(40)}") for _ in range(220)]
    edges += [("hub", f"leaf{i}") for i in range(60)] + [("self", "self"), ("", "hub"), *edges[:20]]
    got = groups.core_numbers(spark.createDataFrame([*edges, ("x", None)], EDGE)).collect()
    assert {tuple(r) for r in got} == peeled(edges)
    assert groups.core_numbers(spark.createDataFrame([], EDGE)).count() == 0


@pytest.mark.parametrize("few_nodes", [0, 12])
def test_core_numbers_do_not_depend_on_when_few_nodes_change(spark, few_nodes):
    rng = random.Random(5)
    edges = [(f"n{int(50 * rng.random() ** 2)}", f"n{rng.randrange(50)}") for _ in range(200)] + [(f"c{i}", f"c{i + 1}") for i in range(8)]
    assert {tuple(r) for r in groups.core_numbers(spark.createDataFrame(edges, EDGE), few_nodes=few_nodes).collect()} == peeled(edges)


def test_core_number_rounds_write_only_what_changes(spark):
    def tables():
        return {path for path in Path(checkpoint_dir(spark).removeprefix("file:")).iterdir() if path.name.startswith("tally-")}

    ring, chain = [(f"r{i}", f"r{(i + 1) % 3000}") for i in range(3000)], [(f"c{i}", f"c{i + 1}") for i in range(24)]
    before = tables()
    cores = {r.node: r.core for r in groups.core_numbers(spark.createDataFrame(ring + chain, EDGE)).collect()}
    assert set(cores.values()) == {1, 2} and cores["c12"] == 1
    # A chain settles from its ends, one node a round; the ring is not written again each time.
    assert sum(pq.read_table(path).num_rows for path in tables() - before) < 10 * len(cores)


def test_core_number_rounds_read_links_once_and_drop_settled_ones(spark, monkeypatch):
    store, read = groups.materialize, []

    def counted(df, name):
        read.append(sum(pq.read_metadata(file.removeprefix("file:")).num_rows for file in df.inputFiles()))
        return store(df, name)

    monkeypatch.setattr(groups, "materialize", counted)
    # A strip settles from its ends, one node a round; the leaves of the star are settled from the first round on.
    strip = [(f"s{i}", f"s{i + n}") for i in range(60) for n in (1, 2)]
    edges = strip + [("hub", f"leaf{i}") for i in range(3000)]
    assert {tuple(r) for r in groups.core_numbers(spark.createDataFrame(edges, EDGE)).collect()} == peeled(edges)
    assert len(read) > 40 and sum(read) < 20 * len(edges)


def test_components_name_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, 50), (50, 70), (8, 8)]
    got = dict(tuple(r) for r in groups.connected_components(spark.createDataFrame(chain, "a int, b int")).collect())
    assert got == {**{i: 0 for i in range(31)}, 50: 50, 70: 50, 100: 50}
