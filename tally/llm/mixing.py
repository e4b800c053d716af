"""Mixing sources to target weights by capped water-filling.

Each source has a weight and a size in words. A budget of words is dealt
out by weight, no source gets more than ``max_epochs`` times its size,
and what a full source cannot take is dealt again over the others by
weight. A source's target then becomes whole passes over all of its
documents plus one partial pass over a seeded random part of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.texts import WORD
from tally.session import materialize

_SLOTS = 1 << 12  # slots of the seeded order in which a partial pass takes documents


def word_total(text_col: str = "text") -> Column:
    """Number of words in the text; null: 0."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """``sizes`` (one row per source) with the weights dealt in turn, by code point, null last."""
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[at % len(weights)])


def water_fill(sizes: DataFrame, budget: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    ``budget`` is a multiple of the sum of all sizes. With the sources in
    the order in which they fill up (cap / weight), the level of the water
    is the budget left beside the full ones over the weights left, taken
    where the first source stays below its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything, filling = Window.partitionBy(), Window.orderBy(F.col("__cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(budget)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    onward = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sizes.withColumn("__cap", cap).withColumn("__level", left / onward)
    open_level = F.max(F.when(F.col("__level") * F.col("weight") <= F.col("__cap"), F.col("__level"))).over(everything)
    target = F.least("__cap", F.coalesce(open_level * F.col("weight"), F.col("__cap")))
    return levels.withColumn("target", target).drop("__cap", "__level")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, copies) of every row.

    ``copies`` is how often the mix repeats the document and ``taken`` the
    words that makes. The partial pass takes a source's documents in a
    seeded order of hashed ids until the next one would overshoot the target
    by more than it closes the gap, so reruns agree. Rows that repeat an id
    share its place in that order. Null is a source like any other; a source
    without words has target 0 and each of its documents is taken once per
    whole pass of the largest cap.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = materialize(
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).alias("source"), word_total(text_col).alias("size"))
        .withColumn("place", place).withColumn("slot", F.pmod("place", F.lit(_SLOTS))), "sizes")
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    sizes = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = water_fill(cycled_weights(sizes, weights), budget, max_epochs)
    plan = plan.withColumn("passes", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(max_epochs)))
    plan = materialize(plan.withColumn("part", F.col("target") - F.col("passes") * F.col("source_size")), "targets")

    # Slots that fit whole, then the one in which the partial pass ends.
    running = Window.partitionBy("source").orderBy("slot")
    ends = slots.withColumn("end", F.sum("words").over(running)).join(plan.select(F.col("source").alias("s"), "part"), F.col("source").eqNullSafe(F.col("s")))
    last = ends.where("end > part").groupBy("source").agg(F.min_by(F.struct("slot", (F.col("part") - F.col("end") + F.col("words")).alias("room")), "slot").alias("last"))
    plan = materialize(plan.join(last.select(F.col("source").alias("s"), "last.*"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "partial-passes")

    at = plan.select(F.col("source").alias("s"), F.col("slot").alias("last_slot"), "room", "source_size", "target", "passes", "part")
    joined = rows.join(at, F.col("source").eqNullSafe(F.col("s")))
    inside = joined.where("slot = last_slot")
    upto = Window.partitionBy("source").orderBy("place", "doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("extra", ((F.col("part") > 0) & (2 * F.sum("size").over(upto) - F.col("size") <= 2 * F.col("room"))).cast("int"))
    outside = joined.where("last_slot IS NULL OR slot != last_slot").withColumn(
        "extra", ((F.col("part") > 0) & (F.col("last_slot").isNull() | (F.col("slot") < F.col("last_slot")))).cast("int"))
    copies = (F.col("passes") + F.col("extra")).cast("int")
    return inside.unionByName(outside).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * copies).cast("bigint").alias("taken"), copies.alias("copies"))


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it; options as in :func:`mix`.

    Rows without an id count as one document in the seeded order.
    """
    copies = mix(docs, id_col=id_col, source_col=source_col, **options)
    # One number for all rows of an id and source, which share a place in the order.
    times = materialize(copies.groupBy("doc_id", "source").agg(F.max("copies").alias("copies")), "copies")
    times = times.select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), "copies")
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = F.col("row")[id_col].eqNullSafe(F.col("__id")) & F.col("row")[source_col].eqNullSafe(F.col("__source"))
    taken = row.join(times.where("copies > 0"), same)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
