"""Loaders for text files: lines, strict integers, reals, edges, bounds.

Each loader scans a file, a folder or a glob with Spark's text source
(one row per line; the byte-order mark at the start of a file and the
line ends are dropped) and parses with built-in expressions. Malformed
lines either fail the job with the line quoted (``on_error='fail'``) or
are dropped (``on_error='drop'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numbers import clean_number_text, drop_trailing_cr, is_finite, is_number_text, strict_integer
from tally.functions.text import edge_fields

ON_ERROR = ("fail", "drop")


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def read_lines(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """One row per line of the text files at ``path``: column ``line``.

    Lines end at ``line_sep``; by default at LF, CRLF or a lone CR.
    """
    return spark.read.text(path, lineSep=line_sep).withColumnRenamed("value", "line")


def _apply(lines: DataFrame, valid: Column, columns: dict[str, Column], what: str, on_error: str) -> DataFrame:
    _check_on_error(on_error)
    if on_error == "drop":
        return lines.where(valid).select(*[c.alias(n) for n, c in columns.items()])
    fail = F.raise_error(F.concat(F.lit(f"malformed {what} line: '"), F.col("line"), F.lit("'")))
    out = []
    for name, c in columns.items():
        # Every output column carries the check, so pruning any of them
        # cannot skip it.
        out.append(F.when(valid, c).otherwise(fail).alias(name))
    return lines.select(*out)


def parse_integer_lines(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Strict 32-bit integers, one per line: column ``x int``.

    Only an optional sign and ASCII digits are accepted; padding,
    decimals, exponents, blank lines and out-of-range values are
    malformed.
    """
    # Spark's text reader has dropped a byte-order mark at a file's start; any other is malformed.
    value, valid = strict_integer("line", F.lit(0))
    return _apply(lines, valid, {"x": value}, "integer", on_error)


def parse_real_lines(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Reals, one per line: column ``x double``, the nearest double.

    Surrounding spaces, tabs and CRs, a leading sign, a missing integer
    or fraction part and exponents are accepted, as are NaN and Infinity.
    """
    clean = clean_number_text("line")
    return _apply(lines, is_number_text(clean), {"x": clean.try_cast("double")}, "number", on_error)


def parse_edge_lines(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Edges ``follower followed``: columns src, dst (strings).

    Split on single spaces after dropping one trailing CR; fields after
    the second are ignored; fewer than two fields is malformed.
    """
    src, dst, valid = edge_fields("line")
    return _apply(lines, valid, {"src": src, "dst": dst}, "edge", on_error)


def bounds_from_line(line: Column) -> tuple[Column, Column, Column]:
    """(lo, hi, ok) of a saved bounds line ``key<TAB>lo<SPACE>hi``.

    One trailing CR is ignored. The text after the first tab is split on
    single spaces; fields 1 and 2 must be valid finite numbers with
    lo <= hi. The key before the tab is not checked. For wide plans use
    :func:`with_bounds` instead, which evaluates each part once.
    """
    t1, t2, has_tab = _bounds_texts(line)
    return _bounds_from_texts(t1, t2, has_tab)


def _bounds_texts(line: Column) -> tuple[Column, Column, Column]:
    body = drop_trailing_cr(line)
    tab = F.instr(body, "\t")
    fields = F.split(F.substr(body, tab + 1), " ", -1)
    return clean_number_text(F.get(fields, 0)), clean_number_text(F.get(fields, 1)), tab > 0


def _bounds_from_texts(t1: Column, t2: Column, has_tab: Column) -> tuple[Column, Column, Column]:
    lo, hi = t1.try_cast("double"), t2.try_cast("double")
    ok = F.coalesce(
        has_tab & is_number_text(t1) & is_number_text(t2) & is_finite(lo) & is_finite(hi) & (lo <= hi),
        F.lit(False),
    )
    return F.when(ok, lo), F.when(ok, hi), ok


def with_bounds(df: DataFrame, line: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}lo``, ``{prefix}hi``, ``{prefix}ok`` (and the two cleaned
    field texts ``{prefix}t1``, ``{prefix}t2``) parsed from bounds line ``line``.

    Staged projections keep each regular expression evaluated once per
    row and the generated code small.
    """
    t1, t2, has_tab = _bounds_texts(F.col(line))
    staged = df.withColumns({f"{prefix}t1": t1, f"{prefix}t2": t2, f"{prefix}tab": has_tab})
    lo, hi, ok = _bounds_from_texts(F.col(f"{prefix}t1"), F.col(f"{prefix}t2"), F.col(f"{prefix}tab"))
    return staged.withColumns({f"{prefix}lo": lo, f"{prefix}hi": hi, f"{prefix}ok": ok}).drop(f"{prefix}tab")


def read_integers(spark: SparkSession, path, on_error: str = "fail") -> DataFrame:
    """Strict integer file loader; see :func:`parse_integer_lines`."""
    return parse_integer_lines(read_lines(spark, path), on_error)


def read_reals(spark: SparkSession, path, on_error: str = "fail") -> DataFrame:
    """Real-number file loader; see :func:`parse_real_lines`."""
    return parse_real_lines(read_lines(spark, path), on_error)


def read_edges(spark: SparkSession, path, on_error: str = "fail") -> DataFrame:
    """Edge-list file loader; see :func:`parse_edge_lines`."""
    return parse_edge_lines(read_lines(spark, path), on_error)


def read_bounds(spark: SparkSession, path) -> DataFrame:
    """The one (lo, hi) row of a saved bounds folder.

    Fails unless the folder holds exactly one line and that line is a
    valid bounds line. The check is one global count over the few lines
    of the folder, evaluated lazily with the result.
    """
    lines = read_lines(spark, path)
    one = lines.agg(F.count(F.lit(1)).alias("__n"), F.max("line").alias("line"))
    parsed = with_bounds(one, "line", "__")
    bad_count = F.raise_error(F.concat(F.lit("bounds folder must hold exactly one line, found "), F.col("__n").cast("string")))
    bad_line = F.raise_error(F.concat(F.lit("malformed bounds line: '"), F.col("line"), F.lit("'")))
    checked = parsed.withColumn("__check", F.when(F.col("__n") != 1, bad_count).when(~F.col("__ok"), bad_line))
    return checked.select(
        F.when(F.col("__check").isNull(), F.col("__lo")).alias("lo"),
        F.when(F.col("__check").isNull(), F.col("__hi")).alias("hi"),
    )
