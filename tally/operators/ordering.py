"""Positions and running totals in sort order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task. Here the rows are range-partitioned and sorted in parallel; each
row's id encodes (partition, place in partition); per-partition counts
(one row per partition) give each partition's offset; and the position
is offset + place. The sorted frame is written to the checkpoint folder
first, so the partition boundaries drawn by sampling are fixed once and
the offsets always describe the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def sorted_positions(df: DataFrame, order: list[Column], pos: str = "pos", partitions: int | None = None) -> DataFrame:
    """``df`` with ``pos`` = 0-based place in the total order ``order``.

    Ties must not occur in ``order`` for positions to be reproducible.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("__id", F.monotonically_increasing_id()), "sorted")
    part = F.shiftrightunsigned(F.col("__id"), _LOCAL_BITS)
    local = F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, broadcast to every task.
    offsets = counts.select("__part", F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off"))
    out = ranged.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return out.withColumn(pos, (F.col("__off") + local).cast("bigint")).drop("__id", "__part", "__off")


def totals_before(df: DataFrame, by: Sequence[str], order: str, weight: str, partitions: int | None = None) -> DataFrame:
    """``df`` with before = the sum of ``weight`` over the rows of its ``by`` group that
    sort before it on ``order``, and total = the sum over the whole group.

    Rows are range-partitioned on group and order, so a large group covers
    several ranges. Each range sums its own rows; the ranges' totals (one row
    per range and group in it) give what came before. ``order`` must not hold
    ties within a group.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *by, order).withColumn("__range", F.spark_partition_id())
    ranged = materialize(ranged, "ranges")
    group = Window.partitionBy(*by)
    earlier = (Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*by, "__range").agg(F.sum(weight).alias("__sum")).select(
        *[F.col(c).alias(f"__{c}") for c in by],
        F.col("__range").alias("__in"),
        F.coalesce(F.sum("__sum").over(group.orderBy("__range").rowsBetween(*earlier)), F.lit(0)).alias("__offset"),
        F.sum("__sum").over(group).alias("total"),
    )
    within = Window.partitionBy(*by, "__range").orderBy(order).rowsBetween(*earlier)
    same = F.col("__range") == F.col("__in")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    out = ranged.withColumn("__local", F.coalesce(F.sum(weight).over(within), F.lit(0))).join(ranges, same)
    return out.select(*df.columns, (F.col("__offset") + F.col("__local")).alias("before"), "total")
