"""Groups of nodes in a graph: connected ones, communities, and the dense core.

All three repeat joins of a link table with one small row per node until
nothing changes. Each round is written to the checkpoint folder, so lineage
stays short. A node with a large share of all links is no single row: its links
are joined one by one, and counted as a stream of small rows or added up in part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import materialize


def _both_ways(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(a, b) of every edge between different nodes, from both of its ends; edges count once."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b").distinct()
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _nodes(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return e.select(F.explode(F.array(src, dst)).alias("node")).distinct()


def _mark(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); root is the smallest node reachable.

    Each round first hangs every larger neighbour of a node on the smallest
    node it knows, then does the same with the smaller neighbours, until
    every component is a star. Rounds grow with the logarithm of the number
    of nodes. Links are stored after each round, so lineage stays short.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = _mark(links)
    while before[0]:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("a", "b", "m")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m"))
        links = materialize(small.where("a != b").distinct(), "links")
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


# ------------------------------------------------------------ communities

ROUNDS = 15  # of moves before the groups are merged into nodes


def _settle(links: DataFrame, state: DataFrame, total: float, restless_share: float) -> DataFrame:
    """Move nodes to the neighbouring group that raises modularity most, until few still want to.

    ``links`` (a, b, w, degree of a) and ``state`` (node, group, degree). A
    random half of the nodes may move in each round: if all moved at once, two
    neighbours would swap groups for ever.
    """
    nodes = state.count()
    for n in range(ROUNDS):
        weights = state.groupBy("group").agg(F.sum("degree").alias("weight"))
        near = links.join(state.select(F.col("node").alias("b"), "group"), "b").select(
            F.col("a").alias("node"), "group", "w", "degree", F.lit(False).alias("own"))
        own = state.select("node", "group", F.lit(0.0).alias("w"), "degree", F.lit(True).alias("own"))
        seen = near.unionByName(own).groupBy("node", "group").agg(
            F.sum("w").alias("w"), F.max("degree").alias("degree"), F.max("own").alias("own"))
        others = F.col("weight") - F.when(F.col("own"), F.col("degree")).otherwise(0.0)
        choice = F.struct((F.col("w") - F.col("degree") * others / (2 * total)).alias("gain"), "own", "group")
        best = seen.join(weights, "group").groupBy("node").agg(
            F.max(choice).alias("best"), F.max(F.when(F.col("own"), choice)).alias("now"), F.max("degree").alias("degree"))
        wants = F.col("best.gain") > F.col("now.gain") + 1e-9
        may = F.pmod(F.xxhash64("node", F.lit(n)), F.lit(2)) == 0
        state = materialize(best.select(
            "node", F.when(wants & may, F.col("best.group")).otherwise(F.col("now.group")).alias("group"), "degree", wants.alias("restless")), "moves")
        if state.where("restless").count() <= restless_share * nodes:
            break
    return state.select("node", "group", "degree")


def _merge(links: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph of groups: their links and, as its state, every group on its own."""
    groups = materialize(state.groupBy(F.col("group").alias("node")).agg(F.sum("degree").alias("degree")), "groups")
    of = state.select("node", "group")
    ends = links.join(of.toDF("a", "group_a"), "a").join(of.toDF("b", "group_b"), "b").where("group_a <> group_b")
    merged = ends.groupBy(F.col("group_a").alias("a"), F.col("group_b").alias("b")).agg(F.sum("w").alias("w"))
    merged = materialize(merged.join(groups.withColumnRenamed("node", "a"), "a"), "group-links")
    return merged, groups.select("node", F.col("node").alias("group"), "degree")


def communities(edges: DataFrame, src: str = "src", dst: str = "dst", min_gain: float = 0.002) -> DataFrame:
    """(node, community, members): groups that are linked within far more than by chance.

    Two nodes are linked with weight 1 for each direction that has an edge;
    repeated edges and self-loops add nothing. Nodes move between groups as
    long as that raises modularity, groups are then merged into nodes of a
    smaller graph that is treated alike, and the single nodes move once more
    from where they ended. That is repeated until modularity rises by less
    than ``min_gain``. Groups are connected: one that is not is split, which
    raises modularity further. A community is named by its smallest node;
    nodes without links are alone. Edges with a null end are left out.
    """
    pairs = _both_ways(edges, src, dst).groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("w"))
    pairs = materialize(pairs, "weighted-pairs")
    degrees = pairs.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("degree"))
    state = materialize(degrees.select("node", F.col("node").alias("group"), "degree"), "degrees")
    links = materialize(pairs.join(state.select(F.col("node").alias("a"), "degree"), "a"), "weighted-links")
    total = (pairs.agg(F.sum("w")).first()[0] or 0.0) / 2

    best = -1.0
    while total:
        state = _settle(links, state, total, restless_share=0.005)
        group_links, groups = _merge(links, state)
        while True:
            settled = _settle(group_links, groups, total, restless_share=0.0)
            if settled.where("node <> group").isEmpty():
                break
            moved = settled.select(F.col("node").alias("group"), F.col("group").alias("to"))
            state = materialize(state.join(moved, "group").select("node", F.col("to").alias("group"), "degree"), "moved-nodes")
            group_links, groups = _merge(group_links, settled)
        between = (group_links.agg(F.sum("w")).first()[0] or 0.0) / 2
        by_chance = groups.agg(F.sum(F.pow(F.col("degree") / (2 * total), 2))).first()[0]
        now = 1 - between / total - by_chance
        if now - best < min_gain:
            break
        best = now

    of = state.select("node", "group")
    inside = pairs.where("a < b").join(of.toDF("a", "group"), "a").join(of.toDF("b", "group_b"), "b").where("group = group_b")
    roots = connected_components(inside.select("a", "b"))
    named = _nodes(edges, src, dst).join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("community"))
    named = materialize(named, "communities")
    return named.join(named.groupBy("community").agg(F.count(F.lit(1)).alias("members")), "community").select("node", "community", "members")


# ------------------------------------------------------------ core numbers


FEW_NODES = 300_000  # that changed in a round, from which only their neighbours are looked at
DROP_EVERY = 4  # rounds, after which links that can change nothing more are dropped


def _standing(near: DataFrame, *keep: str) -> DataFrame:
    """(id, keep…, core, links) from the neighbours' values (id, keep…, at): the largest k that k neighbours reach, and all their number."""
    counts = near.groupBy("id", *keep, "at").agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("id").orderBy(F.col("at").desc())
    # Of the neighbours at ``at`` or above, as many as ``at`` count at most.
    return counts.withColumn("k", F.least("at", F.sum("n").over(down))).groupBy("id", *keep).agg(F.max("k").alias("core"), F.sum("n").alias("links"))


def _from_both(pairs: DataFrame, **values: tuple[str, str]) -> DataFrame:
    """(id, b, values…): pairs of neighbours (a, b), each seen from both of its ends. A value names the columns of b and of a that hold it."""
    def seen(a: str, b: str, side: int) -> Column:
        return F.struct(F.col(a).alias("id"), F.col(b).alias("b"), *[F.col(columns[side]).alias(name) for name, columns in values.items()])

    return pairs.select(F.inline(F.array(seen("a", "b", 0), seen("b", "a", 1))))


def _updated(rows: DataFrame, node: str, value: str, falls: DataFrame) -> DataFrame:
    """``rows`` with the ``value`` that ``node`` has after ``falls`` (id, core)."""
    now = falls.select(F.col("id").alias(node), F.col("core").alias("now"))
    return rows.join(now, node, "left").withColumn(value, F.coalesce("now", value)).drop("now")


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst", few_nodes: int = FEW_NODES) -> DataFrame:
    """(node, neighbors, core): how deep each node sits in the dense core of the graph.

    ``core`` is the largest k for which some set of nodes contains the node and
    gives each member at least k neighbours inside the set. Directions,
    repeated edges and self-loops play no part; edges with a null end are left
    out.

    Every node starts from its number of neighbours. In each round it takes the
    largest k for which k of its neighbours still stand at k or more; when no
    node changes, these are the core numbers. Most rounds change few nodes: once
    that are no more than ``few_nodes``, only nodes that lost a neighbour they
    counted on are looked at again, and only what changed is written.
    """
    names = materialize(_nodes(edges, src, dst).select("node", F.monotonically_increasing_id().alias("id")), "node-ids")
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where("src <> dst").distinct()
    pairs = pairs.join(names.toDF("src", "a"), "src").join(names.toDF("dst", "b"), "dst")
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "neighbors")
    sizes = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbors")), "neighbor-counts")

    cores, changed = sizes.select("id", F.col("neighbors").alias("core")), None
    while changed is None or changed > few_nodes:
        near = _from_both(pairs).join(cores.select(F.col("id").alias("b"), F.col("core").alias("at")), "b").select("id", "at")
        # Dealt by node first, the rows need no further shuffle.
        reach = _standing(near.repartition("id")).join(cores.select("id", F.col("core").alias("was")), "id")
        cores = materialize(reach.select("id", "was", F.least("core", "was").alias("core"), "links"), "cores")
        changed = cores.where("core < was").count()

    if changed:
        cores = _settle_cores(pairs, cores.select("id", F.col("was").alias("core")), cores.where("core < was"), few_nodes)
    none = F.lit(0).cast("bigint")
    return names.join(sizes.join(cores.select("id", "core"), "id"), "id", "left").select(
        "node", F.coalesce("neighbors", none).alias("neighbors"), F.coalesce("core", none).alias("core"))


def _settle_cores(pairs: DataFrame, cores: DataFrame, fell: DataFrame, few_nodes: int) -> DataFrame:
    """(id, core) of all nodes, from ``cores`` and the nodes that ``fell`` from there (id, was, core, links) on, until none does.

    The links of the nodes looked at in a round are stored. They also tell who
    counted on the nodes that fell, so each round reads the other links once.

    No node falls below the lowest value that one fell to in the last round, so
    nodes at that value are settled. Every few rounds, links among settled nodes
    and all links of lower ones are dropped.
    """
    def sent(rows: DataFrame, count: int) -> DataFrame:
        """Few rows are sent to those they are joined with, which then need no shuffle."""
        return F.broadcast(rows) if count <= few_nodes else rows

    ends = pairs.join(cores.toDF("a", "own"), "a").join(cores.toDF("b", "at"), "b")
    ends = materialize(ends.select("a", "own", "b", "at"), "standing-neighbors")
    near = _from_both(ends, at=("at", "own"))
    falls, changed = [fell], 0  # since these links were stored
    rounds, settled = 0, 1
    while True:
        count, low, links = fell.agg(F.count(F.lit(1)), F.min("core"), F.sum("links")).first()
        if not count:
            return _updated(cores, "id", "core", _lowest(falls))
        changed += count
        # A node looks again only if a neighbour fell from its own value or above to below it.
        lost = _updated(near.select("id", "b", "at").join(sent(fell, count), "id"), "b", "at", sent(fell, count))
        lost = lost.where("was >= at AND at > core").select(F.col("b").alias("id"), F.col("at").alias("own")).distinct()
        if links > few_nodes:  # the nodes can be far fewer
            lost = materialize(lost, "lost-neighbors")
            links = lost.count()

        rounds += 1
        if rounds % DROP_EVERY == 0:
            now = materialize(_lowest(falls), "falls")
            if low > settled:
                ends = _updated(_updated(ends, "a", "own", sent(now, changed)), "b", "at", sent(now, changed))
                ends = ends.where((F.least("own", "at") >= low) & (F.greatest("own", "at") > low))
                ends = materialize(ends.select("a", "own", "b", "at"), "standing-neighbors")
                cores = materialize(_updated(cores, "id", "core", now), "cores")
                now, changed, settled = fell, count, low
            falls = [now]

        near = _from_both(ends, at=("at", "own")).join(sent(lost, links), "id")
        near = materialize(_updated(near, "b", "at", sent(_lowest(falls), changed)), "neighbors-looked-at")
        fell = _standing(near, "own").where("core < own").select("id", F.col("own").alias("was"), "core", "links")
        fell = materialize(fell, "falls")
        falls.append(fell)


def _lowest(falls: list[DataFrame]) -> DataFrame:
    """(id, core) of all nodes that fell, with the last value each fell to."""
    return reduce(DataFrame.unionByName, [f.select("id", "core") for f in falls]).groupBy("id").agg(F.min("core").alias("core"))
