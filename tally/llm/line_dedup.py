"""Removing boilerplate lines by their frequency within a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import materialize


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\v\f"))


def _key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate_lines(docs: DataFrame, ratio: float = 0.01, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(host, line_key, pages, host_pages) of the lines that over ``ratio`` of a host's other pages have.

    The page that a line is judged on does not count: a line that no other
    page has is never boilerplate, however small the host. Pages of the same
    text are one page, so that copies of a whole page do not make its own lines
    boilerplate. A line counts once per page, without the white space around
    it; blank lines do not count. Null is a host too.
    """
    keys = F.transform(F.filter(_lines(F.col(text_col)), lambda x: _bare(x) != ""), _key)
    pages = docs.select(F.col(host_col).alias("host"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("page"), F.array_distinct(keys).alias("keys"))
    seen = pages.select("host", "page", F.explode("keys").alias("line_key")).groupBy("host", "line_key").agg(F.countDistinct("page").alias("pages"))
    totals = materialize(pages.groupBy("host").agg(F.countDistinct("page").alias("host_pages")), "host-pages")
    totals = totals.withColumnRenamed("host", "h")
    often = seen.where("pages > 1").join(totals, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    return often.where(F.col("pages") - 1 > ratio * (F.col("host_pages") - 1))


def drop_boilerplate(
    docs: DataFrame, ratio: float = 0.01, text_col: str = "text", host_col: str = "source",
    dropped_col: str | None = None,
) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of the text.

    Every such line goes, however much of the page it is. Rows without such
    lines or with null texts keep their text unchanged.
    ``dropped_col`` names a column for the number of lines dropped; it takes
    the place of a column of that name in ``docs``.
    """
    found = materialize(boilerplate_lines(docs, ratio, text_col, host_col), "boilerplate")
    # A page has few lines over the ratio, so a host's list is at most its mean lines per page over the ratio.
    lists = materialize(found.groupBy("host").agg(F.collect_list("line_key").alias("keys")), "boilerplate-lists")
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = row.join(lists, F.col("row")[host_col].eqNullSafe(F.col("host")), "left")
    text = F.col("row")[text_col]
    kept = F.filter(_lines(text), lambda x: ~F.coalesce(F.array_contains("keys", _key(x)), F.lit(False)))
    left = joined.withColumn("kept", F.when(F.col("keys").isNotNull() & text.isNotNull(), kept))
    left = left.withColumn("use", F.coalesce(F.col("kept").isNotNull() & (F.size("kept") < F.size(_lines(text))), F.lit(False)))
    clean = F.when(F.col("use"), F.array_join("kept", "\n")).otherwise(text)
    out = [clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != dropped_col]
    if dropped_col:
        out.append(F.when(F.col("use"), F.size(_lines(text)) - F.size("kept")).otherwise(0).alias(dropped_col))
    return left.select(*out)
