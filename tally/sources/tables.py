"""Parsers for tables that hold text-file lines with their origin.

``number_lines``: dataset, file, line_no, line, written_at, landed_at.
``bound_lines``: dataset, file, line_no, line, written_at.
``follow_lines``: file, line_no, line, landed_at.
``text_lines``: doc, line_no, line, written_at, landed_at.
Every table has a unique ``line_id``. Parsing adds columns and never
drops or reorders rows, so quarantine and reports are filters and
aggregates over the parsed table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.functions.numbers import (
    clean_number_text,
    float32_value,
    is_finite,
    is_number_text,
    number_value,
    strict_integer,
    unsigned_zero,
)
from tally.functions.text import drop_trailing_cr, edge_fields
from tally.sources.files import with_bounds


def load_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """The Parquet table ``name`` in ``folder``.

    A small table can arrive as fewer scan partitions than the cluster has
    cores (a single Parquet row group is read by one task). For jobs whose
    per-row work is heavy (splitting long texts into words), ``spread``
    deals such a table round-robin over the default parallelism; a large
    table, whose scan already has at least that many partitions, is left
    as it is. Column pruning and filters still reach the scan. Light
    per-row work is faster without the extra exchange, hence the default.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        try:
            target = spark.sparkContext.defaultParallelism
            partitions = df.rdd.getNumPartitions()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            return df
        if partitions < target:
            df = df.repartition(target)
    return df


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    Any other failure to read is an error.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def parse_numbers(number_lines: DataFrame) -> DataFrame:
    """Add ``valid`` and ``x`` (nearest double, -0.0, NaN and ±Infinity kept)."""
    clean = clean_number_text("line")
    return number_lines.withColumn("valid", is_number_text(clean)).withColumn("x", number_value(clean))


def number_values(number_lines: DataFrame, precision: str = "double") -> DataFrame:
    """dataset, file, line_no, landed_at, bad and x for every number line.

    ``x`` is null for bad lines and, in double precision, -0.0 becomes 0.0.
    In float32 precision ``x`` is the nearest 32-bit float to the text.
    """
    clean = clean_number_text("line")
    valid = is_number_text(clean)
    x = float32_value(clean) if precision == "float32" else unsigned_zero(number_value(clean))
    return number_lines.select(
        "line_id", "dataset", "file", "line_no", "landed_at", (~valid).alias("bad"), x.alias("x")
    )


def parse_integers(number_lines: DataFrame) -> DataFrame:
    """line_id, x (strict 32-bit integer or null) and valid."""
    value, valid = strict_integer("line", "line_no")
    return number_lines.select("line_id", value.alias("x"), valid.alias("valid"))


def number_quarantine(number_lines: DataFrame) -> DataFrame:
    """Every bad number line with its origin, exactly as stored."""
    return number_lines.where(~is_number_text(clean_number_text("line"))).select(
        "line_id", "dataset", "file", "line_no", "line"
    )


def dataset_checks(number_lines: DataFrame) -> DataFrame:
    """Per dataset: lines, bad_lines, finite, nonfinite and its first bad line.

    The first bad line is the smallest (file, line_no) among bad lines.
    Lines are first counted per (dataset, file) with fixed-width buffers,
    which hash-aggregate map-side; the string comparison for the first
    bad file then runs over that per-file table only.
    """
    v = number_values(number_lines)
    per_file = v.groupBy("dataset", "file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_lines"),
        F.count(F.when(is_finite("x"), 1)).alias("finite"),
        F.count(F.when(~F.col("bad") & ~is_finite("x"), 1)).alias("nonfinite"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("__first_bad"),
    )
    first_bad = F.min(F.when(F.col("__first_bad").isNotNull(), F.struct("file", F.col("__first_bad").alias("line_no"))))
    agg = per_file.groupBy("dataset").agg(
        F.sum("lines").alias("lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.sum("finite").alias("finite"),
        F.sum("nonfinite").alias("nonfinite"),
        first_bad.alias("__fb"),
    )
    return agg.select(
        "dataset",
        "lines",
        "bad_lines",
        "finite",
        "nonfinite",
        F.col("__fb.file").alias("first_bad_file"),
        F.col("__fb.line_no").alias("first_bad_line_no"),
    )


def parse_follows(follow_lines: DataFrame) -> DataFrame:
    """line_id, src, dst and valid for every follow line."""
    src, dst, valid = edge_fields("line")
    return follow_lines.select("line_id", src.alias("src"), dst.alias("dst"), valid.alias("valid"))


def follow_edges(follow_lines: DataFrame) -> DataFrame:
    """The valid follow lines as edges (src, dst), one per line."""
    src, dst, valid = edge_fields("line")
    return follow_lines.where(valid).select(src.alias("src"), dst.alias("dst"))


def follow_quarantine(follow_lines: DataFrame) -> DataFrame:
    """Follow lines with fewer than two fields, with their origin."""
    _, _, valid = edge_fields("line")
    return follow_lines.where(~valid).select("line_id", "file", "line_no", "line")


def saved_bounds(bound_lines: DataFrame) -> DataFrame:
    """Per dataset: lines, lo, hi and accepted.

    A bounds file is accepted when it holds exactly one line and that
    line is a valid bounds line (see :func:`tally.sources.files.bounds_from_line`).
    lo32 and hi32 read the same texts as nearest 32-bit floats.
    """
    per = bound_lines.groupBy("dataset").agg(F.count(F.lit(1)).alias("lines"), F.max("line").alias("__line"))
    per = with_bounds(per, "__line", "__")
    accepted = (F.col("lines") == 1) & F.col("__ok")
    return per.select(
        "dataset",
        "lines",
        F.when(accepted, F.col("__lo")).alias("lo"),
        F.when(accepted, F.col("__hi")).alias("hi"),
        accepted.alias("accepted"),
        F.when(accepted, F.col("__t1").try_cast("float")).alias("lo32"),
        F.when(accepted, F.col("__t2").try_cast("float")).alias("hi32"),
    )


def accepted_bounds(bound_lines: DataFrame) -> DataFrame:
    """dataset, lo, hi (and lo32, hi32: the same texts as 32-bit floats)
    of the accepted bounds files only."""
    return saved_bounds(bound_lines).where("accepted").select("dataset", "lo", "hi", "lo32", "hi32")


def text_of_lines(text_lines: DataFrame) -> DataFrame:
    """line_id, doc, line_no and text = the line without one trailing CR."""
    return text_lines.select("line_id", "doc", "line_no", drop_trailing_cr("line").alias("text"))
