"""Text writers: bounds lines, key/value lines, lines in key order.

Writers replace the output folder, as the jobs they serve always have,
but refuse a folder that holds any file the DataFrame reads: Spark
would otherwise delete the input before reading it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_input(df: DataFrame, path: str) -> None:
    """ValueError when ``path`` is, or contains, a file that ``df`` reads."""
    files = df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        there = files.load(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    held = set(there).intersection(df.inputFiles())
    if held:
        raise ValueError(f"refusing to overwrite {path}: it holds input file {min(held)}")


def write_lines(lines: DataFrame, path: str, source: DataFrame | None = None) -> None:
    """Write a one-column string DataFrame as text, replacing ``path``."""
    check_not_input(source if source is not None else lines, path)
    lines.write.mode("overwrite").text(path)


def bounds_line(lo: Column, hi: Column, key: str = "1") -> Column:
    """``key<TAB>lo<SPACE>hi`` with numbers in a form that reads back exactly."""
    return F.concat(F.lit(key), F.lit("\t"), lo.cast("double").cast("string"), F.lit(" "), hi.cast("double").cast("string"))


def write_bounds(bounds: DataFrame, path: str) -> None:
    """Save a one-row (lo, hi) frame as the single line ``1<TAB>lo<SPACE>hi``."""
    lines = bounds.select(bounds_line(F.col("lo"), F.col("hi")).alias("value")).coalesce(1)
    write_lines(lines, path, bounds)


def pairs_line(key: Column | str, value: Column | str, sep: str = "\t") -> Column:
    """Unquoted ``key<sep>value`` text."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat_ws(sep, k.cast("string"), v.cast("string"))


def write_pairs(df: DataFrame, key: str, value: str, path: str, sep: str = "\t") -> None:
    """Write unquoted key/value lines (no CSV quoting or escaping)."""
    write_lines(df.select(pairs_line(key, value, sep).alias("value")), path, df)


def write_sorted(df: DataFrame, key: str, value: str, path: str, sep: str = "\t", num_files: int = 1) -> None:
    """Write key/value lines in ascending key order.

    One file is sorted by the task that writes it, which spills to disk
    where it must. With several, each holds one range of keys and the file
    names follow the key order.
    """
    parts = df.repartition(1) if num_files == 1 else df.repartitionByRange(num_files, F.col(key))
    lines = parts.sortWithinPartitions(F.col(key).asc_nulls_first()).select(pairs_line(key, value, sep).alias("value"))
    write_lines(lines, path, df)
