"""All pairs of sets that are nearly equal, without comparing all pairs.

Sets as similar as asked for share a value among the first few of each, in
any order that is the same for all sets. Values are ordered from rare to
common, so few sets meet at a value. Each pair that meets is then compared in
full, so no pair is missed and none is returned by mistake.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import materialize


def _first_values(members: DataFrame, num: int, den: int) -> DataFrame:
    """(id, value, size): of each set, the first values in the common order, and a few more.

    No set is sorted: values fall into steps of the order, and a set gives all
    its values up to the step that holds the last one needed.
    """
    common = members.groupBy("value").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("often"))
    step = F.col("often") * 4096 + F.pmod(F.xxhash64("value"), F.lit(4096))
    placed = materialize(members.join(common, "value").select("id", "value", "size", step.alias("step")), "placed-members")
    counts = placed.groupBy("id", "size", "step").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("id").orderBy("step")) - F.col("n")
    # A similar set misses at most size - ceil(size * num / den) of the values.
    needed = F.col("size") - F.ceil(F.col("size") * num / F.lit(den)) + 1
    steps = counts.withColumn("before", before).where(F.col("before") < needed).select("id", "step")
    return placed.join(steps, ["id", "step"], "left_semi").select("id", "value", "size")


def _similar(shared: Column, a: Column, b: Column, num: int, den: int) -> Column:
    return den * shared >= num * (a + b - shared)


def near_equal_sets(members: DataFrame, set_col: str, value_col: str, at_least: tuple[int, int] = (9, 10)) -> DataFrame:
    """(set_a, set_b, size_a, size_b, shared, similarity) of all pairs of similar sets, set_a < set_b.

    ``members`` has a row for each value of each set; repeats add nothing, and
    rows with a null set or value are left out. Similarity is the number of
    shared values over the number in either set, and ``at_least`` is the least
    that counts, as a fraction below 1.

    Equal sets are compared once for all of them: they are told by their size
    and two 64-bit checksums of their values.
    """
    num, den = at_least
    if not 0 < num < den:
        raise ValueError("at_least must be a fraction between 0 and 1")
    rows = members.select(F.col(set_col).alias("set"), F.col(value_col).alias("value")).where("set IS NOT NULL AND value IS NOT NULL")
    rows = materialize(rows.distinct(), "set-members")
    h = F.xxhash64("value")
    sums = materialize(rows.groupBy("set").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(h).alias("x"), F.sum(F.xxhash64(h).cast("decimal(38,0)")).alias("s")), "set-sums")
    ids = sums.groupBy("size", "x", "s").agg(F.min("set").alias("id"))
    sets = materialize(sums.join(ids, ["size", "x", "s"]).select("set", "id", "size"), "sets")
    distinct = materialize(rows.join(sets.where("set = id").select("set", "id", "size"), "set").select("id", "value", "size"), "distinct-sets")

    def band(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) / log(den / num)).cast("int")

    # Sets meet at a value only if neither is too large for the other.
    first = _first_values(distinct, num, den)
    most = F.floor(F.col("size") * den / F.lit(num))
    small = first.select("value", F.col("id").alias("a"), F.col("size").alias("size_a"), F.explode(F.sequence(band(F.col("size")), band(most))).alias("band"))
    large = first.select("value", F.col("id").alias("b"), F.col("size").alias("size_b"), band(F.col("size")).alias("band"))
    ordered = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    met = small.join(large, ["value", "band"]).where(ordered & (den * F.col("size_a") >= num * F.col("size_b")))
    met = materialize(met.select("a", "b", "size_a", "size_b").distinct(), "met-sets")
    values = distinct.select("id", "value")
    both = met.join(values.withColumnRenamed("id", "a"), "a").join(values.withColumnRenamed("id", "b"), ["b", "value"])
    near = both.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    near = near.where(_similar(F.col("shared"), F.col("size_a"), F.col("size_b"), num, den))

    # Back from distinct sets to all sets, equal ones included.
    named = sets.select("set", "id")
    pairs = near.join(named.toDF("set_a", "a"), "a").join(named.toDF("set_b", "b"), "b").select("set_a", "set_b", "size_a", "size_b", "shared")
    equal = sets.toDF("set_a", "id", "size_a").join(named.toDF("set_b", "id"), "id").where("set_a < set_b").select(
        "set_a", "set_b", "size_a", F.col("size_a").alias("size_b"), F.col("size_a").alias("shared"))
    turned = F.col("set_a") > F.col("set_b")

    def either(a: str, b: str) -> Column:
        return F.when(turned, F.col(b)).otherwise(F.col(a)).alias(a)

    return pairs.unionByName(equal).select(
        either("set_a", "set_b"), either("set_b", "set_a"), either("size_a", "size_b"), either("size_b", "size_a"), "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity"))
