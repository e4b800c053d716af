"""Directed-graph operators over an edge list (src, dst).

Edges form a multigraph: a repeated edge counts once per occurrence.
Most operators first collapse repeats into (src, dst, c) with a
partial/final aggregate, so repeated lines cost one shuffled row per
task instead of one per line.

The two-hop join is where skew bites: a middle node B pairs every edge
into B with every edge out of B, all under the join key B. Nodes with many
edges are cut into parts on both sides, and each pair of parts is joined
under a key of its own.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.histograms import spread_join
from tally.session import checkpoint_dir, materialize


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges with both ends present, as columns src and dst."""
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def edge_multiplicity(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct edges with their number of occurrences c."""
    return _edges(edges, src, dst).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))


def edge_directions(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge seen from both ends: (src, true, dst) and (dst, false, src).

    One scan and a generator; no shuffle.
    """
    e = _edges(edges, src, dst)
    both = F.array(
        F.struct(F.col("src").alias("node"), F.lit(True).alias("outgoing"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), F.lit(False).alias("outgoing"), F.col("src").alias("other")),
    )
    return e.select(F.inline(both))


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """in_degree and out_degree of every node at either end of an edge."""
    e = _edges(edges, src, dst)
    out_d = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return out_d.join(in_d, "node", "full").select(
        "node",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def neighbor_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per node: edges out and in, and distinct neighbours each way.

    Repeated edges are collapsed first, so every row left is one neighbour
    seen from either end and both counts come from a single aggregate.
    """
    none = F.lit(0).cast("bigint")
    both = F.array(
        F.struct(F.col("src").alias("node"), F.col("c").alias("o"), none.alias("i")),
        F.struct(F.col("dst").alias("node"), none.alias("o"), F.col("c").alias("i")),
    )
    return edge_multiplicity(edges, src, dst).select(F.inline(both)).groupBy("node").agg(
        F.sum("o").alias("out_degree"),
        F.sum("i").alias("in_degree"),
        F.count_if(F.col("o") > 0).alias("out_neighbors"),
        F.count_if(F.col("i") > 0).alias("in_neighbors"),
    )


def hub_walk_load(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per middle node: in_degree, out_degree and walks = their product.

    Only nodes that both follow and are followed carry walks. The sum of
    walks is the total number of two-hop walks, computed without
    materialising any of them.
    """
    d = degrees(edges, src, dst)
    return d.where((F.col("in_degree") > 0) & (F.col("out_degree") > 0)).select(
        "node", "in_degree", "out_degree", (F.col("in_degree") * F.col("out_degree")).alias("walks")
    )


def neighbor_lists(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per node: out_nodes and in_nodes, one entry per edge, sorted.

    Repeated edges travel through the shuffle once with their count and
    are expanded inside the final list. Strings sort in binary order.
    """
    m = edge_multiplicity(edges, src, dst)

    def lists(node: str, other: str, name: str) -> DataFrame:
        pairs = F.sort_array(F.collect_list(F.struct(F.col(other).alias("o"), F.col("c").alias("c"))))
        return m.groupBy(F.col(node).alias("node")).agg(
            F.flatten(F.transform(pairs, lambda s: F.array_repeat(s["o"], s["c"].cast("int")))).alias(name)
        )

    empty = F.array().cast("array<string>")
    out_l = lists("src", "dst", "out_nodes")
    in_l = lists("dst", "src", "in_nodes")
    return out_l.join(in_l, "node", "full").select(
        "node",
        F.coalesce("out_nodes", empty).alias("out_nodes"),
        F.coalesce("in_nodes", empty).alias("in_nodes"),
    )


def two_hop_join(first: DataFrame, second: DataFrame, side_rows: int = 4096, second_sizes: DataFrame | None = None) -> DataFrame:
    """Paths (person, mid, fof, c1, c2, walks) joining collapsed edges A→B of
    ``first`` with B→C of ``second`` (both src, dst, c).

    walks = c1 · c2 = c(A→B) · c(B→C). A middle node's paths are a grid of
    its rows on either side. Both sides are dealt into parts of about
    ``side_rows`` rows, and each pair of parts is a key of its own, so no
    task gets more than a bounded piece of a node's paths. The copies this
    takes are few beside the paths themselves. ``second_sizes`` (src, rows) has
    the rows of each src in ``second``, if they were counted before.
    """
    # Rows each node has on either side of the join, in one aggregate.
    sizes = second.select("src", F.lit(1).alias("rows")) if second_sizes is None else second_sizes
    ends = first.select(F.col("dst").alias("mid"), F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        sizes.select(F.col("src").alias("mid"), F.lit(0).alias("i"), F.col("rows").alias("o"))
    )
    parts = [F.ceil(F.sum(c) / F.lit(side_rows)).cast("int").alias(n) for c, n in (("i", "parts_in"), ("o", "parts_out"))]
    # Stored, so that its size is known when the joins with it are planned.
    large = materialize(ends.groupBy("mid").agg(*parts).where("parts_in > 1 OR parts_out > 1"), "large-nodes")

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        # Numbered before the join, in the order of the scan: a repeated task deals its rows alike.
        cells = side.withColumn("__id", F.monotonically_increasing_id()).join(large, "mid", "left").withColumn(
            own, F.pmod("__id", F.greatest(F.coalesce(own, F.lit(1)), F.lit(1))).cast("int")).drop("__id")
        return cells.withColumn(other, F.explode(F.sequence(F.lit(0), F.greatest(F.coalesce(other, F.lit(1)), F.lit(1)) - 1)))

    a = cut(first.select(F.col("src").alias("person"), F.col("dst").alias("mid"), F.col("c").alias("c1")),
            "parts_in", "parts_out")
    b = cut(second.select(F.col("src").alias("mid"), F.col("dst").alias("fof"), F.col("c").alias("c2")),
            "parts_out", "parts_in")
    return a.join(b, ["mid", "parts_in", "parts_out"]).select(
        "person", "mid", "fof", "c1", "c2", (F.col("c1") * F.col("c2")).cast("bigint").alias("walks")
    )


def two_hop_paths(edges: DataFrame, src: str = "src", dst: str = "dst", **skew) -> DataFrame:
    """Distinct two-hop paths (person, mid, fof) with walks = c(person→mid) · c(mid→fof).

    A skew-safe self-join of the collapsed edge list on the middle node;
    see the module notes for how hot middle nodes are split.
    """
    m = materialize(edge_multiplicity(edges, src, dst), "edges")
    return two_hop_join(m, m, **skew)


def friends_of_friends(edges: DataFrame, src: str = "src", dst: str = "dst", **skew) -> DataFrame:
    """Every directed two-hop walk A→B→C as one row (person A, fof C).

    Nothing is deduplicated or filtered: self-pairs, pairs that are also
    edges and walks through repeated edges all stay. The row count is the
    sum over nodes of in-degree × out-degree.
    """
    # First edges stay as they are and only second ones are collapsed, so no
    # single row stands for the product of two counts.
    second = materialize(edge_multiplicity(edges, src, dst), "edges")
    first = _edges(edges, src, dst).withColumn("c", F.lit(1).cast("bigint"))
    p = two_hop_join(first, second, **skew)
    return p.select("person", "fof", F.explode(F.sequence(F.lit(1).cast("bigint"), "c2")).alias("__k")).drop("__k")


def fof_walk_counts(edges: DataFrame, src: str = "src", dst: str = "dst", unknown_only: bool = False,
                    cell_walks: int = 1_000_000, **skew) -> DataFrame:
    """One row per distinct (person, fof) with walks = number of two-hop walks.

    With ``unknown_only``, pairs that are an edge and those of a person with
    themself are left out.

    A hub with many edges both ways pairs up everyone around it, which is far
    more walks than edges. So people are dealt into groups, and so are the
    friends of friends; each pair of groups is a cell of about ``cell_walks``
    walks that one task counts. A hub's edges are copied to their cells and
    paired up there, and only the walks of other nodes are shuffled.
    """
    m = materialize(edge_multiplicity(edges, src, dst), "edges")
    ends = F.array(F.struct(F.col("dst").alias("mid"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                   F.struct(F.col("src").alias("mid"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    sizes = m.select(F.inline(ends)).groupBy("mid").agg((F.sum("i").cast("double") * F.sum("o")).alias("paths"), F.count(F.lit(1)).alias("edges"))
    sizes = materialize(sizes.where("paths > 0"), "node-paths")
    side = ceil(sqrt((sizes.agg(F.sum("paths")).first()[0] or 0) / cell_walks))  # groups of people
    # No more hubs than cells, so their names are a small table.
    hubs = materialize(sizes.where((F.col("paths") > cell_walks) & (F.col("paths") > F.col("edges") * side)).select("mid"), "hubs")

    others = m.join(hubs.withColumnRenamed("mid", "dst"), "dst", "left_anti").select("src", "dst", "c")
    walks = two_hop_join(others, m, **skew).select("person", "fof", "walks")
    if unknown_only:  # an edge is a row without walks
        walks = walks.unionByName(m.select(F.col("src").alias("person"), F.col("dst").alias("fof"), F.lit(None).cast("bigint").alias("walks")))
    first, second = hub_edges(m, hubs, "dst"), hub_edges(m, hubs, "src")
    return sum_walks(walks, None if hubs.isEmpty() else (first, second), side, unknown_only)


def hub_edges(edges: DataFrame, hubs: DataFrame, end: str) -> DataFrame:
    """The collapsed edges whose ``end`` is a hub; none of their walks was counted before."""
    return edges.join(hubs.withColumnRenamed("mid", end), end, "left_semi").select("src", "dst", "c", F.lit(0).cast("bigint").alias("done"))


def sum_walks(walks: DataFrame, hub_ends: tuple[DataFrame, DataFrame] | None, side: int, unknown_only: bool = False) -> DataFrame:
    """(person, fof, walks): the given walks per pair, and those through hubs.

    ``hub_ends`` are the edges into hubs and out of them (src, dst, c, done).
    Of the c · c walks of two edges, done · done are left out. People are dealt
    into ``side`` groups, and so are the friends of friends.
    """
    pair = ["person", "fof"]
    if hub_ends is not None:
        pair = ["cell", *pair]
        walks = _by_cell(walks.withColumn("cell", _group("person", side) * side + _group("fof", side)), side)
        walks = walks.unionByName(_hub_walks(*hub_ends, side))
    if unknown_only:
        walks = walks.where("person <> fof")
    counts = walks.groupBy(*pair).agg(F.sum("walks").cast("bigint").alias("walks"), F.count_if(F.col("walks").isNull()).alias("known"))
    return (counts.where("known = 0") if unknown_only else counts).select("person", "fof", "walks")


def _group(name: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(groups)).cast("int")


def _by_cell(rows: DataFrame, side: int) -> DataFrame:
    return rows.repartition(side * side, "cell")


def _hub_walks(first: DataFrame, second: DataFrame, side: int) -> DataFrame:
    """(cell, person, fof, walks) of the paths through hubs, paired up in the task of their cell."""
    def copied(rows: DataFrame, mid: str, end: str, cell: Column) -> DataFrame:
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(side - 1))))
        return rows.select(cell.alias("cell"), F.col(mid).alias("mid"), F.lit(mid == "dst").alias("first"), F.struct(F.col(end).alias("name"), "c", "done").alias("end"))

    followers = copied(first, "dst", "src", _group("src", side) * side + F.col("other"))
    followed = copied(second, "src", "dst", F.col("other") * side + _group("dst", side))
    lists = _by_cell(followers.unionByName(followed), side).groupBy("cell", "mid").agg(
        F.collect_list(F.when(F.col("first"), F.col("end"))).alias("followers"), F.collect_list(F.when(~F.col("first"), F.col("end"))).alias("followed"))
    paths = lists.select("cell", "followed", F.explode("followers").alias("a")).select("cell", "a", F.explode("followed").alias("b"))
    walks = F.col("a.c") * F.col("b.c") - F.col("a.done") * F.col("b.done")
    return paths.select("cell", F.col("a.name").alias("person"), F.col("b.name").alias("fof"), walks.alias("walks")).where("walks > 0")


def fof_reach(edges: DataFrame, src: str = "src", dst: str = "dst", **skew) -> DataFrame:
    """Per person with a walk: walks and reach = distinct friends of friends.

    Those are everyone on the lists of the person's friends. The longest of
    these lists is only counted; of the others, the names that it does not
    hold are counted too. So a node with many edges both ways, which would
    pair up everyone around it, costs little more than its edges.
    """
    m = materialize(edge_multiplicity(edges, src, dst), "edges")
    sizes = materialize(m.groupBy("src").agg(F.count(F.lit(1)).alias("dst"), F.sum("c").alias("c")), "list-sizes")
    lists = materialize(two_hop_join(m, sizes, **skew).select("person", "mid", F.col("fof").alias("size"), "walks"), "friend-lists")
    longest = materialize(lists.groupBy("person").agg(
        F.max(F.struct("size", "mid")).alias("longest"), F.sum("walks").cast("bigint").alias("walks")), "longest-lists")

    others = lists.select("person", "mid").join(longest.select("person", "longest"), "person").where(F.col("mid") != F.col("longest.mid"))
    others = materialize(others.select(
        F.struct("person", F.col("longest.mid").alias("longest")).alias("src"), F.col("mid").alias("dst"), F.lit(1).alias("c")), "other-lists")
    names = two_hop_join(others, m, second_sizes=sizes.select("src", F.col("dst").alias("rows")), **skew).select("person.person", F.col("person.longest").alias("src"), F.col("fof").alias("dst"))
    more = names.join(m.select("src", "dst"), ["src", "dst"], "left_anti").distinct().groupBy("person").agg(F.count(F.lit(1)).alias("more"))
    return longest.join(more, "person", "left").select(
        "person", "walks", (F.col("longest.size") + F.coalesce("more", F.lit(0))).cast("bigint").alias("reach"))


def approx_fof_reach(edges: DataFrame, src: str = "src", dst: str = "dst", log_registers: int = 14, **skew) -> DataFrame:
    """Per person with a walk: distinct friends of friends, estimated.

    Everyone's list of friends becomes one sketch, and a person's sketch is
    the union of their friends' sketches. So a walk is never a row, however
    many lead through a hub. Names are hashed first, which counts an empty
    name too. The estimate's relative error is about 1 / sqrt(2^log_registers),
    and small reaches are exact but for hash collisions.
    """
    m = materialize(edge_multiplicity(edges, src, dst), "edges")
    sketches = materialize(m.groupBy("src").agg(F.hll_sketch_agg(F.xxhash64("dst"), log_registers).alias("dst"), F.lit(1).alias("c")), "sketches")
    return two_hop_join(m, sketches, **skew).groupBy("person").agg(
        F.hll_sketch_estimate(F.hll_union_agg("fof")).cast("double").alias("reach"))


def hop_distances(
    edges: DataFrame,
    start,
    src: str = "src",
    dst: str = "dst",
    max_hops: int | None = None,
) -> DataFrame:
    """Least number of edges from ``start`` to every node reachable from it.

    Breadth-first search as repeated joins: each round joins the newest
    frontier to the distinct edge list and keeps the ends not yet seen.
    The edge list and every frontier are written to the session's
    checkpoint folder, which cuts the lineage between rounds and lets a
    lost executor be recovered from files rather than recomputed. The
    loop runs one small action per round (is the new frontier empty?);
    no node list passes through the driver.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = materialize(_edges(edges, src, dst).distinct(), "bfs-edges")
    node_type = e.schema["src"].dataType
    frontier = spark.range(1).select(F.lit(start).cast(node_type).alias("node"))
    visited = frontier.select("node", F.lit(0).alias("hops"))
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        reached = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
        )
        reached = materialize(reached, f"bfs-frontier-{hops}")
        if reached.isEmpty():
            break
        # Every part of ``visited`` is a written frontier, so its
        # plan is a union of file scans that never recomputes a round.
        visited = visited.unionByName(reached.select("node", F.lit(hops).alias("hops")))
        frontier = reached
    return visited


_FORTH, _BACK = 1, 2  # bits of a pair's links, seen from its first node


def _turned(links: Column) -> Column:
    """The links of a pair seen from its other node."""
    return F.when(links == _FORTH, _BACK).when(links == _BACK, _FORTH).otherwise(links)


def circle_ties(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per node with a friend: friends, and ties = friends who are friends of friends of the node.

    B is a friend of A when an edge leads from A to B; ties counts the
    ordered pairs (B, C) of A's friends with an edge from B to C. Repeated
    edges and self-loops add nothing.

    Every tie lies in a triangle. Each triangle is found once, from its node
    with the fewest neighbours: seen from there, no node has more than about
    sqrt(2 · edges) neighbours to pair up, however large a hub it is.
    """
    e = _edges(edges, src, dst).where("src <> dst")
    first = F.col("src") < F.col("dst")
    pairs = e.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.bit_or(F.when(first, _FORTH).otherwise(_BACK)).alias("links")
    )
    pairs = materialize(pairs, "linked-pairs")
    size = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("size"))
    # Joined like edges, so that only a hub's size is copied to several tasks.
    size = materialize(size.select(F.col("node").alias("src"), F.col("size").alias("dst"), F.lit(1).alias("c")), "neighbor-counts")
    sized = materialize(two_hop_join(pairs.select(F.struct("b", "links").alias("src"), F.col("a").alias("dst"), F.lit(1).alias("c")), size).select(
        F.struct(F.col("mid").alias("a"), F.col("fof").alias("size_a"), "person.links").alias("src"), F.col("person.b").alias("dst"), F.lit(1).alias("c")), "sized-pairs")
    sized = two_hop_join(sized, size).select("person.*", F.col("mid").alias("b"), F.col("fof").alias("size_b"))
    a_is_low = F.col("size_a") <= F.col("size_b")  # a sorts before b, which settles equal sizes
    ranked = materialize(sized.select(
        F.when(a_is_low, F.col("a")).otherwise(F.col("b")).alias("low"),
        F.when(a_is_low, F.col("b")).otherwise(F.col("a")).alias("high"),
        F.when(a_is_low, F.col("links")).otherwise(_turned(F.col("links"))).alias("c"),
    ), "ranked-pairs")

    corners = two_hop_join(
        ranked.select(F.col("high").alias("src"), F.col("low").alias("dst"), "c"),
        ranked.select(F.col("low").alias("src"), F.col("high").alias("dst"), "c"),
    ).where(F.col("person") < F.col("fof"))
    triangles = corners.join(pairs, (F.col("person") == F.col("a")) & (F.col("fof") == F.col("b")))

    def ties(node: str, to_one: Column, to_other: Column, between: Column) -> Column:
        return F.struct(F.col(node).alias("person"),
                        F.when(to_one & to_other, F.bit_count(between)).otherwise(0).alias("ties"))

    def has(links: str, bit: int) -> Column:
        return F.col(links).bitwiseAND(F.lit(bit)) > 0

    found = triangles.select(F.inline(F.array(
        ties("mid", has("c1", _FORTH), has("c2", _FORTH), F.col("links")),
        ties("person", has("c1", _BACK), has("links", _FORTH), F.col("c2")),
        ties("fof", has("c2", _BACK), has("links", _BACK), F.col("c1")),
    ))).groupBy("person").agg(F.sum("ties").alias("ties"))
    ends = F.array(F.struct(F.col("a").alias("person"), has("links", _FORTH).alias("follows")),
                   F.struct(F.col("b").alias("person"), has("links", _BACK).alias("follows")))
    friends = pairs.select(F.inline(ends)).where("follows").groupBy("person").agg(F.count(F.lit(1)).alias("friends"))
    return friends.join(found, "person", "left").select(
        "person", "friends", F.coalesce("ties", F.lit(0)).cast("bigint").alias("ties")
    )


def page_rank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    accuracy: float = 0.005,
    part_edges: int = 100_000,
) -> DataFrame:
    """(node, rank): PageRank of every node, each within ``accuracy`` of its true value.

    Ranks sum to 1. A repeated edge counts once per occurrence and nodes
    without outgoing edges share their rank evenly among all nodes. That even
    share only scales the ranks, so the iteration solves y = 1 + damping · A y
    over the real edges and divides by the sum at the end. It stops once no
    y changes by more than ``accuracy``, which bounds the distance of each y
    from its limit by ``accuracy`` times that limit.

    Each round is written to the checkpoint folder. Nodes with more than
    ``part_edges`` outgoing neighbours are cut into parts, so no task gets
    all edges of a hub. Only a few totals per round reach the driver.
    """
    links = materialize(edge_multiplicity(edges, src, dst), "links")
    sizes = materialize(neighbor_degrees(edges, src, dst).select(
        "node", "out_degree", F.ceil(F.col("out_neighbors") / part_edges).cast("int").alias("parts")), "link-sizes")
    weighted = spread_join(links, sizes.withColumnRenamed("node", "src"), ["src"]).select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst",
        (F.col("c") * damping / F.col("out_degree")).alias("weight"))
    weighted = materialize(weighted, "weighted-links")

    ranks = sizes.select("node", "parts", F.lit(1.0).alias("y"))
    scale = 1.0
    while True:
        now = ranks.withColumn("y", F.col("y") * scale)
        senders = now.where("parts > 0").select(
            F.col("node").alias("src"), "y", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        # Ranks stored in a small file can be many rows: broadcast in every round, they would fill the driver.
        received = weighted.join(senders.hint("merge"), ["src", "part"]).select(
            F.col("dst").alias("node"), F.lit(0).alias("parts"), (F.col("weight") * F.col("y")).alias("y"), F.lit(0.0).alias("old"))
        own = now.select("node", "parts", F.lit(1.0).alias("y"), F.col("y").alias("old"))
        ranks = materialize(received.unionByName(own).groupBy("node").agg(
            F.max("parts").alias("parts"), F.sum("y").alias("y"), F.sum("old").alias("old")), "ranks")
        seen = ranks.agg(
            F.count(F.lit(1)).alias("nodes"), F.sum("y").alias("total"),
            F.sum(F.when(F.col("parts") > 0, F.col("y")).otherwise(0.0)).alias("sent"),
            F.max(F.abs(F.col("y") - F.col("old"))).alias("change")).first()
        if not seen["nodes"] or seen["change"] <= accuracy:
            return ranks.select("node", (F.col("y") / F.lit(seen["total"]).cast("double")).alias("rank"))
        # The true y has total = nodes + damping · sent: start the next round from there.
        scale = seen["nodes"] / (seen["total"] - damping * seen["sent"])
