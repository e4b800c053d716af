"""tally: line-oriented batch analytics on Spark.

Equi-width histograms of number lists, friends-of-friends over follow
lists, and word splitting, counting and run counting over text, each
expressed as lazy DataFrame transformations so that Catalyst plans them
and Spark distributes them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
