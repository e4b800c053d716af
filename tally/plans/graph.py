"""Graph jobs: the follow list (table follow_lines) and the order graph.

The follow list holds one directed edge per valid line; all files form
one graph. The order graph has one edge per order, from the customer to
the order key modulo the number of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import graph as g
from tally.operators import groups
from tally.operators.histograms import histogram
from tally.sources.tables import follow_edges, follow_quarantine, load_table, parse_follows
from tally.sources.writers import check_not_input, pairs_line, write_pairs

HUB = "kestrel.prime"


def _follow(spark: SparkSession, folder: str) -> DataFrame:
    return follow_edges(load_table(spark, folder, "follow_lines"))


def order_graph_edges(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Edges (src, dst) of the order graph, as decimal strings.

    src is the order's customer key; dst is the order key modulo the
    number of customer rows, with the sign of the order key. The one-row
    customer count is broadcast to the order scan.
    """
    n = customer.agg(F.count(F.lit(1)).alias("__n"))
    o = orders.where(F.col("o_custkey").isNotNull()).select("o_custkey", "o_orderkey")
    return o.crossJoin(F.broadcast(n)).select(
        F.col("o_custkey").cast("string").alias("src"),
        F.when(F.col("__n") > 0, F.col("o_orderkey") % F.col("__n")).cast("string").alias("dst"),
    )


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_graph_edges(load_table(spark, folder, "orders"), load_table(spark, folder, "customer"))


def follow_edge_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Every follow edge from both ends."""
    return g.edge_directions(_follow(spark, folder))


def follow_neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per handle: who it follows and who follows it, repeats kept, sorted."""
    return g.neighbor_lists(_follow(spark, folder))


def follower_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """10-bar histogram of in-degrees over every handle in the graph."""
    d = g.degrees(_follow(spark, folder))
    return histogram(d, "in_degree", 10)


def fof_reach_per_person(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: two-hop walks and distinct friends of friends."""
    return g.fof_reach(_follow(spark, folder))


def approx_fof_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: estimated distinct friends of friends (within a few percent)."""
    return g.approx_fof_reach(_follow(spark, folder))


def hub_walk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per middle handle: in-degree, out-degree and walks through it."""
    return g.hub_walk_load(_follow(spark, folder))


def neighbor_degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per handle: edges out and in, and distinct neighbours each way."""
    return g.neighbor_degrees(_follow(spark, folder))


def friend_circle_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: friends, and how many of them are friends of one another."""
    return g.circle_ties(_follow(spark, folder))


def follow_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Per handle: its influence, as being followed by influential handles counts for more."""
    return g.page_rank(_follow(spark, folder))


def follow_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Per handle: how deep it sits in the dense core of the network, whatever its number of followers."""
    return groups.core_numbers(_follow(spark, folder))


def follow_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Per handle of the second network: the group that follows one another more than others."""
    return groups.communities(follow_edges(load_table(spark, folder, "circle_lines")))


def follow_distance_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Hop distance of every handle reachable from the hub handle."""
    return g.hop_distances(_follow(spark, folder), HUB)


def friends_of_friends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (person, fof) pairs of the follow list with their walk counts."""
    return g.fof_walk_counts(_follow(spark, folder))


def suggestions(edges: DataFrame) -> DataFrame:
    """Friends of friends a person does not follow yet: (person, fof, walks).

    The person themself is left out. Known pairs are told apart where the
    walks are counted, so the counts are not joined with them.
    """
    return g.fof_walk_counts(edges, unknown_only=True)


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, handles two hops away that they do not follow yet, with walk counts."""
    return suggestions(_follow(spark, folder))


def parse_follow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every follow line split into follower and followed, or marked bad."""
    return parse_follows(load_table(spark, folder, "follow_lines"))


def follow_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Follow lines that are not edges, with their origin."""
    return follow_quarantine(load_table(spark, folder, "follow_lines"))


def order_graph_fof(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-hop walk of the order graph, one row per walk."""
    return g.friends_of_friends(_orders(spark, folder))


def order_graph_edge_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Both ends of every order-graph edge."""
    return g.edge_directions(_orders(spark, folder))


def order_graph_neighbor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing and incoming neighbour lists of the order graph."""
    return g.neighbor_lists(_orders(spark, folder))


def run_friends_of_friends(follow_lines: DataFrame, out_dir: str) -> DataFrame:
    """The friends job with its outputs under ``out_dir``.

    ``pairs/`` gets one person<TAB>fof line per walk and ``quarantine/``
    the lines that are not edges; both folders are replaced, and a
    folder holding the input is refused. Returns the quarantine.
    """
    check_not_input(follow_lines, out_dir)
    root = out_dir.rstrip("/")
    walks = g.friends_of_friends(follow_edges(follow_lines))
    walks.select(pairs_line("person", "fof").alias("value")).write.mode("overwrite").text(f"{root}/pairs")
    bad = follow_quarantine(follow_lines)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return bad


def run_follow_communities(follow_lines: DataFrame, out_dir: str) -> DataFrame:
    """The grouping job with its outputs under ``out_dir``.

    ``communities/`` gets one node<TAB>community line per handle and
    ``quarantine/`` the lines that are not edges; both folders are replaced,
    and a folder holding the input is refused. Returns the quarantine.
    """
    check_not_input(follow_lines, out_dir)
    root = out_dir.rstrip("/")
    write_pairs(groups.communities(follow_edges(follow_lines)), "node", "community", f"{root}/communities")
    bad = follow_quarantine(follow_lines)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return bad


def run_follow_influence(follow_lines: DataFrame, out_dir: str) -> DataFrame:
    """The influence job with its outputs under ``out_dir``.

    ``ranks/`` gets one node<TAB>rank line per handle and ``quarantine/``
    the lines that are not edges; both folders are replaced, and a folder
    holding the input is refused. Returns the quarantine.
    """
    check_not_input(follow_lines, out_dir)
    root = out_dir.rstrip("/")
    write_pairs(g.page_rank(follow_edges(follow_lines)), "node", "rank", f"{root}/ranks")
    bad = follow_quarantine(follow_lines)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return bad


# ------------------------------------------------------------ DuckDB SQL
# Statements of what the queries above return, over the tables registered
# as views under their own names.

FOLLOW_EDGES_SQL = r"""
parsed AS (
  SELECT line_id, file, line_no, line, string_split(rtrim(regexp_replace(line, '\r$', ''), ' '), ' ') AS f
  FROM follow_lines),
pf AS (SELECT line_id, file, line_no, line, len(f) >= 2 AS valid,
              CASE WHEN len(f) >= 2 THEN f[1] END AS src, CASE WHEN len(f) >= 2 THEN f[2] END AS dst FROM parsed),
edges AS (SELECT src, dst FROM pf WHERE valid)"""
ORDER_EDGES_SQL = """
edges AS (SELECT o_custkey::VARCHAR AS src, (o_orderkey % (SELECT count(*) FROM customer))::VARCHAR AS dst
          FROM orders WHERE o_custkey IS NOT NULL)"""


def _directions(edges_sql: str) -> str:
    return f"""WITH {edges_sql}
SELECT src AS node, true AS outgoing, dst AS other FROM edges
UNION ALL SELECT dst, false, src FROM edges"""


def _neighbors(edges_sql: str) -> str:
    return f"""WITH {edges_sql},
ends AS (SELECT src AS node, dst AS o, NULL AS i FROM edges UNION ALL SELECT dst, NULL, src FROM edges)
SELECT node, coalesce(list_sort(list(o) FILTER (WHERE o IS NOT NULL)), []) AS out_nodes,
       coalesce(list_sort(list(i) FILTER (WHERE i IS NOT NULL)), []) AS in_nodes
FROM ends GROUP BY node"""


ORACLE_SQL = {
    "follow_edge_directions": _directions(FOLLOW_EDGES_SQL),
    "order_graph_edge_directions": _directions(ORDER_EDGES_SQL),
    "follow_neighbor_lists": _neighbors(FOLLOW_EDGES_SQL),
    "order_graph_neighbor_lists": _neighbors(ORDER_EDGES_SQL),
    "order_graph_fof": f"""WITH {ORDER_EDGES_SQL}
SELECT a.src AS person, b.dst AS fof FROM edges a JOIN edges b ON a.dst = b.src""",
    "friends_of_friends_job": f"""WITH {FOLLOW_EDGES_SQL}
SELECT a.src AS person, b.dst AS fof, count(*) AS walks FROM edges a JOIN edges b ON a.dst = b.src GROUP BY ALL""",
    "fof_reach_per_person": f"""WITH {FOLLOW_EDGES_SQL},
w AS (SELECT a.src AS person, b.dst AS fof, count(*) AS walks FROM edges a JOIN edges b ON a.dst = b.src GROUP BY ALL)
SELECT person, sum(walks)::BIGINT AS walks, count(*) AS reach FROM w GROUP BY person""",
    "hub_walk_load": f"""WITH {FOLLOW_EDGES_SQL},
i AS (SELECT dst AS node, count(*) AS in_degree FROM edges GROUP BY 1),
o AS (SELECT src AS node, count(*) AS out_degree FROM edges GROUP BY 1)
SELECT node, in_degree, out_degree, in_degree * out_degree AS walks FROM i JOIN o USING (node)""",
    "neighbor_degree_summary": f"""WITH {FOLLOW_EDGES_SQL},
ends AS (SELECT src AS node, dst AS o, NULL AS i FROM edges UNION ALL SELECT dst, NULL, src FROM edges)
SELECT node, count(o) AS out_degree, count(i) AS in_degree,
       count(DISTINCT o) AS out_neighbors, count(DISTINCT i) AS in_neighbors FROM ends GROUP BY node""",
    "friend_circle_ties": f"""WITH {FOLLOW_EDGES_SQL},
f AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
t AS (SELECT ab.src AS person, count(*) AS ties
      FROM f ab JOIN f bc ON ab.dst = bc.src JOIN f ac ON ac.src = ab.src AND ac.dst = bc.dst GROUP BY 1)
SELECT src AS person, count(*) AS friends, coalesce(min(ties), 0) AS ties
FROM f LEFT JOIN t ON f.src = t.person GROUP BY src""",
    "follower_count_histogram": f"""WITH {FOLLOW_EDGES_SQL},
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
d AS (SELECT node, (SELECT count(*) FROM edges e WHERE e.dst = nodes.node)::DOUBLE AS x FROM nodes),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM d)
SELECT least(CASE WHEN x = hi THEN 9 ELSE floor((x - lo) * 10 / (hi - lo)) END, 9)::BIGINT AS bar, count(*) AS n
FROM d, b GROUP BY 1""",
    "parse_follow_lines": f"""WITH {FOLLOW_EDGES_SQL} SELECT line_id, src, dst, valid FROM pf""",
    "follow_suggestions": f"""WITH {FOLLOW_EDGES_SQL}
SELECT a.src AS person, b.dst AS fof, count(*) AS walks FROM edges a JOIN edges b ON a.dst = b.src
WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = a.src AND e.dst = b.dst) GROUP BY ALL""",
    "follow_line_quarantine": f"""WITH {FOLLOW_EDGES_SQL} SELECT line_id, file, line_no, line FROM pf WHERE NOT valid""",
}
