"""Graph operators on a small follow list, multigraph cases and skew splitting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest

from tally.operators import graph as g


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def walk_pairs(df):
    return Counter(tuple(r) for r in df.collect())


def brute_walks(pairs):
    out = Counter()
    for a, b in pairs:
        for c, d in pairs:
            if b == c:
                out[(a, d)] += 1
    return out


FRIENDS = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "D"), ("C", "H")]


def test_small_follow_list(spark):
    e = edges(spark, FRIENDS)
    assert walk_pairs(g.friends_of_friends(e)) == Counter(
        {("A", "C"): 1, ("A", "D"): 1, ("A", "H"): 1, ("B", "D"): 1, ("B", "H"): 1}
    )
    d = g.edge_directions(e).collect()
    assert len(d) == 10 and sum(r.outgoing for r in d) == 5
    lists = {r.node: (r.out_nodes, r.in_nodes) for r in g.neighbor_lists(e).collect()}
    assert lists == {
        "A": (["B", "C"], []),
        "B": (["C"], ["A"]),
        "C": (["D", "H"], ["A", "B"]),
        "D": ([], ["C"]),
        "H": ([], ["C"]),
    }


def test_multigraph_cases(spark):
    cases = [
        ([("A", "B"), ("A", "C"), ("B", "D"), ("C", "D")], {("A", "D"): 2}),
        ([("A", "B"), ("B", "A")], {("A", "A"): 1, ("B", "B"): 1}),
        ([("A", "A")], {("A", "A"): 1}),
        ([("A", "B"), ("A", "B"), ("B", "C")], {("A", "C"): 2}),
        ([("A", "B"), ("C", "B")], {}),
    ]
    for pairs, expected in cases:
        assert walk_pairs(g.friends_of_friends(edges(spark, pairs))) == Counter(expected), pairs
        counts = {(r.person, r.fof): r.walks for r in g.fof_walk_counts(edges(spark, pairs)).collect()}
        assert counts == expected


def test_null_ends_are_dropped(spark):
    e = edges(spark, [("A", "B"), ("B", None), (None, "C"), ("B", "C")])
    assert walk_pairs(g.friends_of_friends(e)) == Counter({("A", "C"): 1})


def test_hot_middle_nodes_are_salted_without_changing_results(spark):
    rng = random.Random(3)
    pairs = [(f"u{rng.randrange(60)}", "hub") for _ in range(400)]
    pairs += [("hub", f"v{rng.randrange(30)}") for _ in range(40)]
    pairs += [(f"v{rng.randrange(30)}", "hub2") for _ in range(30)] + [("hub2", f"w{i}") for i in range(300)]
    pairs += [(f"x{rng.randrange(50)}", f"x{rng.randrange(50)}") for _ in range(200)]
    e = edges(spark, pairs)
    expected = brute_walks(pairs)
    salted = g.two_hop_paths(e, side_rows=5)
    got = Counter()
    for r in salted.collect():
        got[(r.person, r.fof)] += r.walks
    assert got == expected
    assert walk_pairs(g.friends_of_friends(e, side_rows=5)) == expected


def test_degrees_reach_and_hub_load(spark):
    rng = random.Random(5)
    pairs = [(f"n{rng.randrange(20)}", f"n{rng.randrange(20)}") for _ in range(150)]
    e = edges(spark, pairs)
    walks = brute_walks(pairs)
    reach = {r.person: (r.walks, r.reach) for r in g.fof_reach(e).collect()}
    exp = defaultdict(lambda: [0, 0])
    for (a, _c), w in walks.items():
        exp[a][0] += w
        exp[a][1] += 1
    assert reach == {k: tuple(v) for k, v in exp.items()}
    approx = {r.person: r.reach for r in g.approx_fof_reach(e).collect()}
    assert set(approx) == set(reach)
    assert all(abs(approx[p] - reach[p][1]) <= 0.05 * reach[p][1] for p in approx)
    load = {r.node: r.walks for r in g.hub_walk_load(e).collect()}
    indeg, outdeg = Counter(b for _, b in pairs), Counter(a for a, _ in pairs)
    assert load == {n: indeg[n] * outdeg[n] for n in indeg if outdeg[n]}
    assert sum(load.values()) == sum(walks.values())


def test_hop_distances_match_breadth_first_search(spark):
    rng = random.Random(11)
    pairs = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(70)]
    e = edges(spark, pairs)
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    dist, todo = {"n0": 0}, deque(["n0"])
    while todo:
        u = todo.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                todo.append(v)
    got = {r.node: r.hops for r in g.hop_distances(e, "n0").collect()}
    assert got == dist


def test_start_without_edges_is_present(spark):
    got = g.hop_distances(edges(spark, [("A", "B")]), "Z").collect()
    assert [tuple(r) for r in got] == [("Z", 0)]


def test_large_reaches_use_the_sketch_within_five_percent(spark):
    # p0..p4 follow m0..m4; each middle follows a range of 3000 handles, overlapping.
    pairs = [(f"p{i}", f"m{j}") for i in range(5) for j in range(i + 1)]
    pairs += [(f"m{j}", f"c{k}") for j in range(5) for k in range(j * 1000, j * 1000 + 3000)]
    e = edges(spark, pairs)
    exact = {f"p{i}": 3000 + 1000 * i for i in range(5)}
    got = {r.person: r.reach for r in g.approx_fof_reach(e).collect() if r.person.startswith("p")}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact), got


def test_default_thresholds_split_a_real_hub(spark):
    from pyspark.sql import functions as F

    followers = spark.range(250_000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("src"),
                                            F.lit("hub").alias("dst"))
    outs = spark.createDataFrame([("hub", "x"), ("hub", "y"), ("hub", "z"), ("u1", "hub")], "src string, dst string")
    e = followers.unionByName(outs)
    hot = g.two_hop_paths(e)
    by_mid = {r.mid: r.w for r in hot.groupBy("mid").agg(F.sum("walks").alias("w")).collect()}
    # 250,001 edges into the hub times 3 out of it; u1 also walks hub <- u1 -> hub.
    assert by_mid["hub"] == 250_001 * 3
    assert g.friends_of_friends(e).count() == sum(by_mid.values())


def test_repeated_edges_give_every_walk(spark):
    from pyspark.sql import functions as F

    pairs = spark.createDataFrame([("A", "B", 3000), ("B", "C", 50)], "src string, dst string, n int")
    repeated = pairs.select("src", "dst", F.explode(F.sequence(F.lit(1), "n"))).drop("col")
    got = g.friends_of_friends(repeated, side_rows=100).groupBy("person", "fof").count().collect()
    assert [tuple(r) for r in got] == [("A", "C", 150_000)]


def test_empty_names_count_in_approximate_reach(spark):
    e = edges(spark, [("A", "B"), ("B", ""), ("B", "C")])
    assert {r.person: r.reach for r in g.approx_fof_reach(e).collect()} == {"A": 2.0}


def test_ties_of_a_small_circle(spark):
    e = [("A", "B"), ("A", "C"), ("B", "C"), ("A", "B"), ("C", "C"), ("D", "A"), ("B", "A"), ("C", "B")]
    got = {tuple(r) for r in g.circle_ties(spark.createDataFrame(e, "src string, dst string")).collect()}
    assert got == {("A", 2, 2), ("B", 2, 1), ("C", 1, 0), ("D", 1, 0)}


def exact_ranks(edges, damping=0.85):
    """PageRank by solving its linear system."""
    import numpy as np
    nodes = sorted({n for e in edges for n in e})
    at = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        m[at[b], at[a]] += 1
    sent = m.sum(axis=0)
    m = np.where(sent > 0, m / np.maximum(sent, 1), 1 / len(nodes))
    r = np.linalg.solve(np.eye(len(nodes)) - damping * m, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, r))


def test_page_rank_matches_the_linear_system(spark):
    # A closed pair, a self-loop, repeats, a hub, an empty name and ends without outgoing edges.
    edges = [("x", "y"), ("y", "x"), ("x", "x"), ("a", "hub"), ("b", "hub"), ("b", "hub"), ("b", "a"), ("hub", "end"), ("", "hub")]
    edges += [("hub", f"n{i}") for i in range(20)] + [(f"n{i}", "hub") for i in range(0, 20, 2)]
    want = exact_ranks(edges)
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r["rank"] for r in g.page_rank(df, part_edges=4).collect()}
    assert set(got) == set(want)
    assert max(abs(got[n] / want[n] - 1) for n in want) < 0.01
    assert abs(sum(got.values()) - 1) < 1e-9


def test_page_rank_and_ties_of_no_edges(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert g.page_rank(none).count() == 0
    assert g.circle_ties(none).count() == 0


def rows_joined(monkeypatch, run):
    """How many rows the two-hop joins of ``run`` give in all."""
    join, sizes = g.two_hop_join, []

    def counted(*args, **kwargs):
        rows = join(*args, **kwargs)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(g, "two_hop_join", counted)
    return run(), sum(sizes)


def test_exact_reach_makes_no_row_per_walk_through_a_hub(spark, monkeypatch):
    e = edges(spark, [(f"f{i}", "hub") for i in range(300)] + [("hub", f"t{i}") for i in range(300)] + [("f0", "t0"), ("t0", "t1"), ("t0", "new")])
    got, rows = rows_joined(monkeypatch, lambda: {r.person: (r.walks, r.reach) for r in g.fof_reach(e).collect()})
    assert got == {"f0": (302, 301), "hub": (2, 2)} | {f"f{i}": (300, 300) for i in range(1, 300)}
    assert rows < 1000  # 90,000 walks lead through the hub


def test_exact_reach_reads_the_edges_once_to_find_large_nodes(spark, monkeypatch):
    store, read = g.materialize, []

    def counted(df, name):
        if name == "large-nodes":
            read.append(sum(pq.read_metadata(file.removeprefix("file:")).num_rows for file in df.inputFiles()))
        return store(df, name)

    monkeypatch.setattr(g, "materialize", counted)
    e = edges(spark, [("q", f"p{i}") for i in range(10)] + [(f"p{i}", f"t{i + j}") for i in range(10) for j in range(100)])
    assert [tuple(r) for r in g.fof_reach(e).collect()] == [("q", 1000, 109)]
    assert len(read) == 2 and sum(read) < 1100


def test_estimated_reach_makes_no_row_per_walk_through_a_hub(spark, monkeypatch):
    e = edges(spark, [(f"f{i}", "hub") for i in range(300)] + [("hub", f"t{i}") for i in range(300)])
    got, rows = rows_joined(monkeypatch, lambda: [r.reach for r in g.approx_fof_reach(e).collect()])
    assert len(got) == 300 and all(abs(reach - 300) <= 15 for reach in got)
    assert rows < 1000


def planned(monkeypatch, run):
    """The plans of all tables that ``run`` stores, by name."""
    store, plans = g.materialize, []

    def noted(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return store(df, name)

    monkeypatch.setattr(g, "materialize", noted)
    run()
    return plans


def test_neighbor_counts_are_not_copied_for_every_node(spark, monkeypatch):
    e = edges(spark, [("A", "B"), ("B", "C"), ("A", "C")])
    plans = planned(monkeypatch, lambda: g.circle_ties(e).collect())
    assert not any("sequence(0, 31" in plan or "[0,1,2,3" in plan for _, plan in plans)


def test_ranks_are_not_broadcast_in_every_round(spark, monkeypatch):
    e = edges(spark, [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C")])
    rounds = [plan for name, plan in planned(monkeypatch, lambda: g.page_rank(e).collect()) if name == "ranks"]
    assert rounds and not any("BroadcastHashJoin" in plan for plan in rounds)


@pytest.mark.parametrize("unknown_only", [False, True])
def test_walks_through_a_hub_are_counted_without_being_shuffled(spark, unknown_only):
    # Made up: everyone follows the hub, which follows everyone; some also know each other.
    names = ["", *[f"p{i}" for i in range(60)]]
    edges = [e for n in names for e in ((n, "hub"), ("hub", n))] + [(names[i], names[i * 7 % 61]) for i in range(61)] * 2
    df = spark.createDataFrame(edges, "src string, dst string")
    want = Counter((a, d) for a, b in edges for c, d in edges if b == c)
    if unknown_only:
        want = {pair: n for pair, n in want.items() if pair[0] != pair[1] and pair not in set(edges)}
    counts = g.fof_walk_counts(df, unknown_only=unknown_only, cell_walks=500)
    assert {(r.person, r.fof): r.walks for r in counts.collect()} == want
    # The cells' tasks finish the counts: no exchange by person and friend of friend.
    assert "hashpartitioning(person" not in counts._jdf.queryExecution().executedPlan().toString()
