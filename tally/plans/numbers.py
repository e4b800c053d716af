"""Histogram jobs over number lists stored as lines (table number_lines).

A dataset is one number list (one input folder of one or more files).
Every job bins all datasets in one plan: bounds and validity are
aggregated per dataset in one pass, joined back by dataset, and bars
are counted with map-side partial counts, so even a dataset holding a
large share of all lines is spread over every task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.numbers import (
    bar_index,
    bar_index_float32,
    clean_number_text,
    is_finite,
    is_number_text,
    strict_integer,
)
from tally.operators.breaks import natural_breaks
from tally.operators.histograms import assign_bars, check_n_bars, count_bars, histogram, min_max, spread_join
from tally.operators.ordering import totals_before
from tally.operators.shifts import value_shifts
from tally.operators.similar_sets import near_equal_sets
from tally.sources.tables import (
    accepted_bounds,
    dataset_checks,
    load_table,
    number_quarantine,
    number_values,
    parse_integers,
    parse_numbers,
    read_if_written,
    saved_bounds,
)
from tally.session import checkpoint_dir, materialize
from tally.sources.writers import bounds_line, check_not_input


# ---------------------------------------------------------------- own range


def dataset_bounds(number_lines: DataFrame, precision: str = "double") -> DataFrame:
    """Bounds of every dataset that has no bad line and a finite value.

    dataset, lo, hi; one aggregate pass that also counts bad lines.
    """
    v = number_values(number_lines, precision)
    stats = v.groupBy("dataset").agg(
        F.count(F.when(F.col("bad"), 1)).alias("__bad"),
        F.min(F.when(is_finite("x"), F.col("x"))).alias("lo"),
        F.max(F.when(is_finite("x"), F.col("x"))).alias("hi"),
    )
    return stats.where((F.col("__bad") == 0) & F.col("lo").isNotNull()).select("dataset", "lo", "hi")


def own_range_bars(number_lines: DataFrame, n_bars: int = 5, precision: str = "double", tell_apart: tuple[str, ...] = ()) -> DataFrame:
    """dataset, bar, n: each clean dataset binned over its own range.

    Datasets with a bad line give no rows. Double precision caps bars at
    n - 1; float32 precision keeps the 32-bit arithmetic uncapped. Lines that
    come from a shuffle need columns that ``tell_apart`` them.
    """
    n = check_n_bars(n_bars)
    bounds = dataset_bounds(number_lines, precision)
    v = number_values(number_lines, precision).where(is_finite("x")).select("dataset", "x", *tell_apart)
    lab = assign_bars(v, "x", bounds, n, by=["dataset"], precision=precision, cap=(precision == "double"), keep_unbounded=False, tell_apart=tell_apart)
    return count_bars(lab, ["dataset"])


def histogram_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Bounds then 5 equal-width bars per dataset, failing datasets with bad lines."""
    return own_range_bars(load_table(spark, folder, "number_lines"), 5)


def histogram_flow_float32(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-bar histogram job in 32-bit float arithmetic, uncapped."""
    return own_range_bars(load_table(spark, folder, "number_lines"), 5, precision="float32")


def num_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean dataset with a finite value: lo and hi."""
    return dataset_bounds(load_table(spark, folder, "number_lines"))


def bounds_lines(number_lines: DataFrame) -> DataFrame:
    """Per clean dataset: the saved bounds line 1<TAB>lo<SPACE>hi."""
    b = dataset_bounds(number_lines)
    return b.select("dataset", bounds_line(F.col("lo"), F.col("hi")).alias("line"))


def bounds_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The bounds line the binning job reads, per dataset."""
    return bounds_lines(load_table(spark, folder, "number_lines"))


def histogram_drop_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """10 bars per dataset over its own range, skipping bad lines."""
    v = number_values(load_table(spark, folder, "number_lines")).where(~F.col("bad"))
    return histogram(v, "x", 10, by=["dataset"])


def number_line_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every number line with its 5-bar bar over its dataset's range (bad lines skipped)."""
    v = number_values(load_table(spark, folder, "number_lines"))
    bounds = min_max(v.where(~F.col("bad")), "x", by=["dataset"])
    lab = assign_bars(v.select("line_id", "dataset", "x"), "x", bounds, 5, by=["dataset"], cap=True)
    return lab.select("line_id", "dataset", "bar")


def equal_count_bars(number_lines: DataFrame, n_bars: int = 5) -> DataFrame:
    """dataset, bar, lo, hi, n: each clean dataset cut into bars of near-equal count.

    A value's bar is floor(n_bars · L / N) for the L smaller ones among the
    dataset's N finite values, so equal values share a bar. Values are counted
    first, which leaves one row per distinct value to put in order.
    """
    n = check_n_bars(n_bars)
    v = number_values(number_lines).where(F.col("bad") | is_finite("x"))
    # Bad lines stay as one row of no weight, to fail their dataset at the end.
    values = v.groupBy("dataset", "x").agg(F.count("x").alias("c"))
    placed = totals_before(values, ["dataset"], "x", "c")
    bars = placed.withColumn("bar", F.when(F.col("c") > 0, F.expr(f"({n} * before) div total")))
    bars = bars.groupBy("dataset", "bar").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("c").cast("bigint").alias("n"))
    failed = F.count_if(F.col("bar").isNull()).over(Window.partitionBy("dataset")) > 0
    return bars.withColumn("__failed", failed).where(~F.col("__failed")).drop("__failed")


def equal_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """5 bars of near-equal count per dataset, failing datasets with bad lines."""
    return equal_count_bars(load_table(spark, folder, "number_lines"), 5)


def natural_break_bars(number_lines: DataFrame, n_bars: int = 5) -> DataFrame:
    """dataset, bar, lo, hi, n: each dataset cut where its values leave gaps, bad lines skipped."""
    return natural_breaks(number_values(number_lines).where(~F.col("bad")), "x", n_bars, ["dataset"])


def natural_break_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """5 bars per dataset with the least spread inside each, for lists with clusters of values."""
    return natural_break_bars(load_table(spark, folder, "number_lines"), 5)


def daily_ranges(number_lines: DataFrame) -> DataFrame:
    """Per dataset and landing day: the day's range, the range so far, and whether it widened.

    Bad lines are skipped. Lines without a landing time count as one day
    before all others. The running range covers one row per day.
    """
    v = number_values(number_lines)
    days = min_max(v.select("dataset", utc_day(v, "landed_at").alias("day"), "x"), "x", by=["dataset", "day"])
    by_day = Window.partitionBy("dataset").orderBy("day")
    so_far = days.select("*", F.min("lo").over(by_day).alias("range_lo"), F.max("hi").over(by_day).alias("range_hi"))
    widened = (F.col("range_lo") < F.lag("range_lo").over(by_day)) | (F.col("range_hi") > F.lag("range_hi").over(by_day))
    return so_far.withColumn("widened", F.coalesce(widened, F.lit(False)))


def dataset_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's range per landing day, and the days on which its range widened."""
    return daily_ranges(load_table(spark, folder, "number_lines"))


# -------------------------------------------------------------- saved bounds


def daily_shifts(number_lines: DataFrame) -> DataFrame:
    """dataset, day, n, earlier, shift: how far each day's values differ from all earlier ones.

    ``shift`` is the largest difference, over all x, between the share of the
    day's values up to x and that of the earlier values (0 to 1). Bad lines,
    NaN and infinite values are skipped, as are lines without a landing time.
    A dataset's first day has nothing to compare with and gives no row.

    Each value is stored once per day, and a large dataset is put in order by
    many tasks (see :func:`tally.operators.shifts.value_shifts`).
    """
    v = number_values(number_lines).where(is_finite("x")).select("dataset", F.unix_date(utc_day(number_lines, "landed_at")).cast("bigint").alias("day"), "x")
    counts = materialize(v.where("day IS NOT NULL").groupBy("dataset", "day", "x").agg(F.count(F.lit(1)).alias("c")), "daily-values")
    return value_shifts(counts).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def dataset_shift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's values differ from all earlier values of their dataset."""
    return daily_shifts(load_table(spark, folder, "number_lines"))


def far_lines(number_lines: DataFrame) -> DataFrame:
    """line_id, dataset, x, low, high: lines whose value lies far outside the rest of their list.

    That is over one and a half times the distance between the quartiles away
    from the nearer one. A quartile is the smallest value that a quarter (or
    three quarters) of the list's finite values do not exceed.
    """
    v = number_values(number_lines).where(is_finite("x")).select("line_id", "dataset", "x")
    placed = totals_before(v.groupBy("dataset", "x").agg(F.count(F.lit(1)).alias("c")), ["dataset"], "x", "c")

    def quartile(nth: int) -> Column:
        return F.min(F.when(4 * (F.col("before") + F.col("c")) >= nth * F.col("total"), F.col("x")))

    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fences = placed.groupBy("dataset").agg(quartile(1).alias("q1"), quartile(3).alias("q3")).select(
        "dataset", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    return spread_join(v, fences, ["dataset"]).where("x < low OR x > high").select("line_id", "dataset", "x", "low", "high")


def outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that would stretch the histogram of their number list."""
    return far_lines(load_table(spark, folder, "number_lines"))


def near_equal_lists(number_lines: DataFrame, at_least: tuple[int, int] = (9, 10)) -> DataFrame:
    """dataset_a, dataset_b, values_a, values_b, shared, similarity of lists with nearly the same distinct values.

    Bad lines, NaN and infinite values are skipped. File order, repeats and
    notation (7, 7.0) play no part, so a list delivered again under another
    name is found even when some of its values were replaced.
    """
    values = number_values(number_lines).where(is_finite("x")).select("dataset", "x")
    return near_equal_sets(values, "dataset", "x", at_least).toDF("dataset_a", "dataset_b", "values_a", "values_b", "shared", "similarity")


def near_equal_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Number lists that were delivered twice: pairs that share nine in ten of their values."""
    return near_equal_lists(load_table(spark, folder, "delivery_lines"))


def _saved_bound_counts(
    number_lines: DataFrame,
    bound_lines: DataFrame,
    n_bars: int,
    extra: dict[str, Column],
    fail_on_bad: bool,
) -> DataFrame:
    """Counts per (dataset, extra…, bar) against accepted saved bounds.

    One scan: lines are joined to their dataset's bounds, labelled and
    counted together with flags for bad lines and values that cannot be
    binned (lo = hi and a different value). Failing datasets are then
    removed using that small aggregate only.
    """
    n = check_n_bars(n_bars)
    v = number_values(number_lines)
    v = v.select("dataset", "bad", "x", *[c.alias(k) for k, c in extra.items()])
    bounds = accepted_bounds(bound_lines)
    lab = spread_join(v, bounds, ["dataset"]).withColumn(
        "bar", F.when(is_finite("x"), bar_index(F.col("x"), F.col("lo"), F.col("hi"), n, cap=False))
    )
    unbinnable = is_finite("x") & F.col("bar").isNull()
    keys = ["dataset", *extra, "bar"]
    agg = lab.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("bad").cast("int")).alias("__bad"),
        F.max(unbinnable.cast("int")).alias("__unb"),
    )
    fail = F.col("__unb") + (F.col("__bad") if fail_on_bad else F.lit(0))
    failed = F.max(fail).over(Window.partitionBy("dataset")) > 0
    return agg.withColumn("__failed", failed).where(~F.col("__failed") & F.col("bar").isNotNull()).drop(
        "__bad", "__unb", "__failed"
    )


def saved_bounds_bars(number_lines: DataFrame, bound_lines: DataFrame, n_bars: int = 5) -> DataFrame:
    """dataset, bar, n against saved bounds, uncapped; datasets with bad lines fail."""
    return _saved_bound_counts(number_lines, bound_lines, n_bars, {}, fail_on_bad=True).select("dataset", "bar", "n")


def calc_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Binning job: 5 bars per dataset against its saved bounds file."""
    return saved_bounds_bars(load_table(spark, folder, "number_lines"), load_table(spark, folder, "bound_lines"))


def daily_saved_bounds_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and UTC landing day: 5 bars against saved bounds, bad lines skipped."""
    nl = load_table(spark, folder, "number_lines")
    out = _saved_bound_counts(nl, load_table(spark, folder, "bound_lines"), 5, {"day": utc_day(nl, "landed_at")},
                              fail_on_bad=False)
    return out.select("dataset", "day", "bar", "n")


def merged_file_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file 5-bar histograms against saved bounds, merged per dataset."""
    nl = load_table(spark, folder, "number_lines")
    per_file = _saved_bound_counts(nl, load_table(spark, folder, "bound_lines"), 5, {"file": F.col("file")},
                                   fail_on_bad=False)
    return per_file.groupBy("dataset", "bar").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("files")
    )


def utc_day(df: DataFrame, ts: str) -> Column:
    """UTC calendar date of column ``ts`` of ``df``.

    Zone-less timestamps are taken as UTC wall-clock times; instants are
    converted without depending on the session time zone.
    """
    if df.schema[ts].dataType.typeName() == "timestamp_ntz":
        return F.to_date(F.col(ts))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def bounds_coverage(number_lines: DataFrame, bound_lines: DataFrame) -> DataFrame:
    """Per dataset with accepted saved bounds: how its values fall against them.

    dataset, saved lo and hi, the values' own finite min and max, and the
    finite values below, inside and above the saved range (bad lines
    skipped). One pass over the lines joined to the per-dataset bounds.
    """
    v = number_values(number_lines).where(~F.col("bad") & is_finite("x")).select("dataset", "x")
    b = accepted_bounds(bound_lines).select("dataset", "lo", "hi")
    j = spread_join(v, b, ["dataset"])
    agg = j.groupBy("dataset").agg(
        F.first("lo").alias("saved_lo"),
        F.first("hi").alias("saved_hi"),
        F.min("x").alias("own_lo"),
        F.max("x").alias("own_hi"),
        F.count(F.when(F.col("x") < F.col("lo"), 1)).alias("below"),
        F.count(F.when((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")), 1)).alias("inside"),
        F.count(F.when(F.col("x") > F.col("hi"), 1)).alias("above"),
    )
    return agg


def saved_bounds_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How each dataset's values fall below, inside and above its saved bounds."""
    return bounds_coverage(load_table(spark, folder, "number_lines"), load_table(spark, folder, "bound_lines"))


# ------------------------------------------------------------ line loaders


def parse_real_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every number line as one double, with valid = false for bad lines."""
    p = parse_numbers(load_table(spark, folder, "number_lines"))
    return p.select("line_id", "x", "valid")


def parse_integer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every number line as a strict 32-bit integer, or null and valid = false."""
    return parse_integers(load_table(spark, folder, "number_lines"))


def number_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bad number lines with their origin."""
    return number_quarantine(load_table(spark, folder, "number_lines"))


def dataset_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: lines, bad lines, finite and non-finite values, first bad line."""
    return dataset_checks(load_table(spark, folder, "number_lines"))


def parse_bound_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: its saved bounds, accepted or rejected."""
    return saved_bounds(load_table(spark, folder, "bound_lines")).select("dataset", "lines", "lo", "hi", "accepted")


# ----------------------------------------------------------------- requests

REQUEST_PRECISIONS = ("double", "float32")
REQUEST_BOUNDS = ("own", "saved")


def request_inputs(number_lines: DataFrame, bound_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What serving histogram requests needs from the lines, in one pass.

    ``values``: (dataset, valid, x, xf, c), the distinct parsed values of
    each dataset with their counts (bad lines collapse into one row per
    dataset, valid = false), with x the nearest double and xf the nearest
    32-bit float to the text. ``bounds``: the saved bounds per dataset
    (see :func:`tally.sources.tables.saved_bounds`). Both are far smaller
    than the lines when values repeat, and a long-running service can
    materialize them once, with what :func:`dataset_ranges` makes of them.
    """
    t = clean_number_text("line")
    values = (
        number_lines.select("dataset", t.alias("__t"))
        .select(
            "dataset",
            is_number_text("__t").alias("valid"),
            F.when(is_number_text("__t"), F.col("__t").try_cast("double") + F.lit(0)).alias("x"),
            F.when(is_number_text("__t"), F.col("__t").try_cast("float") + F.lit(0)).alias("xf"),
        )
        .groupBy("dataset", "valid", "x", "xf")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return values, saved_bounds(bound_lines)


def dataset_ranges(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """What requests ask of a dataset as a whole, one row each.

    ``clean``: no line is bad. ``accepted``: saved bounds exist and can be
    used. ``own`` and ``saved`` hold the finite range of the values and the
    saved bounds, as doubles (lo, hi) and as 32-bit floats (lof, hif).
    """
    x, xf = F.when(F.col("valid") & is_finite("x"), F.col("x")), F.when(F.col("valid") & is_finite("xf"), F.col("xf"))
    own = F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"), F.min(xf).alias("lof"), F.max(xf).alias("hif"))
    lists = values.groupBy("dataset").agg((F.min(F.col("valid").cast("int")) == 1).alias("clean"), own.alias("own"))
    saved = F.struct("lo", "hi", F.col("lo32").alias("lof"), F.col("hi32").alias("hif"))
    return lists.join(bounds.select("dataset", "accepted", F.when(F.col("accepted"), saved).alias("saved")), "dataset", "left")


def validate_requests_with(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """request_id, valid, precision, bounds, reason, against prepared :func:`dataset_ranges`."""
    prec = F.coalesce(F.lower(F.trim("precision")), F.lit("double"))
    bnd = F.coalesce(F.lower(F.trim("bounds")), F.lit("own"))
    lists = ranges.select("dataset", F.col("clean").alias("__clean"), F.col("accepted").alias("__accepted"))
    r = (
        requests.select("request_id", "dataset", "n_bars", prec.alias("__p"), bnd.alias("__b"))
        .join(lists, "dataset", "left")
    )
    reason = (
        F.when(F.col("n_bars").isNull(), F.lit("n_bars is missing"))
        .when(F.col("n_bars") < 1, F.concat(F.lit("n_bars must be at least 1, got "), F.col("n_bars").cast("string")))
        .when(~F.col("__p").isin(*REQUEST_PRECISIONS), F.concat(F.lit("unknown precision '"), F.col("__p"), F.lit("'")))
        .when(~F.col("__b").isin(*REQUEST_BOUNDS), F.concat(F.lit("unknown bounds choice '"), F.col("__b"), F.lit("'")))
        .when(F.col("__clean").isNull(), F.concat(F.lit("no such dataset '"), F.col("dataset"), F.lit("'")))
        .when(~F.col("__clean"), F.lit("dataset has bad lines"))
        .when((F.col("__b") == "saved") & ~F.coalesce(F.col("__accepted"), F.lit(False)),
              F.lit("saved bounds missing or rejected"))
    )
    valid = reason.isNull()
    return r.select(
        "request_id",
        valid.alias("valid"),
        F.when(valid, F.col("__p")).alias("precision"),
        F.when(valid, F.col("__b")).alias("bounds"),
        reason.alias("reason"),
    )


def validate_requests(requests: DataFrame, number_lines: DataFrame, bound_lines: DataFrame) -> DataFrame:
    """request_id, valid, precision, bounds, reason for every request.

    Parameters are trimmed of spaces and lower-cased; null precision
    means double and null bounds means own. Datasets are looked up in a
    per-dataset summary (one row per dataset), not in the lines.
    """
    return validate_requests_with(requests, dataset_ranges(*request_inputs(number_lines, bound_lines)))


def request_parameters(requests: DataFrame, ranges: DataFrame) -> DataFrame:
    """(request_id, dataset, n_bars, precision, bounds, lo, hi, lof, hif): valid requests with the range to bin against."""
    checked = validate_requests_with(requests, ranges).where("valid").select("request_id", "precision", "bounds")
    asked = requests.select("request_id", "dataset", "n_bars").join(checked, "request_id")
    limits = F.when(F.col("bounds") == "own", F.col("own")).otherwise(F.col("saved"))
    asked = asked.join(ranges.select("dataset", "own", "saved"), "dataset").withColumn("limits", limits)
    asked = asked.select("request_id", "dataset", "n_bars", "precision", "bounds", "limits.*")
    return asked.where(F.col("lo").isNotNull() | F.col("lof").isNotNull())


def request_bars_with(params: DataFrame, values: DataFrame) -> DataFrame:
    """request_id, dataset, bar, n for every valid request, from its parameters and the prepared values.

    Requests are reduced to distinct parameter sets, and each set bins
    its dataset's distinct values: a dataset asked for by many requests
    is never binned once per line and request. Repeated requests share
    the work and keep their own ids. As in the binning job, saved bounds
    with lo = hi give no rows when the dataset holds another finite value
    (32-bit arithmetic gives such values the outermost bars instead).
    """
    vals = values.where(F.col("valid") & (is_finite("x") | is_finite("xf"))).select("dataset", "x", "xf", "c")
    is_own = F.col("bounds") == "own"
    j = spread_join(vals, params.drop("request_id").distinct(), ["dataset"], tell_apart=["x", "xf"])
    n = F.col("n_bars")
    nd = n.cast("double")
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    dbl = F.when(x == hi, n - 1).when(hi > lo, F.floor((x - lo) * nd / (hi - lo)))
    dbl = F.when(is_own, F.least(dbl, (n - 1).cast("bigint"))).otherwise(dbl)
    dbl = F.when(is_finite("x"), dbl)
    f32 = F.when(is_finite("xf") & F.col("lof").isNotNull(), _float32_bar_dynamic(F.col("xf"), F.col("lof"), F.col("hif"), n))
    bar = F.when(F.col("precision") == "float32", f32).otherwise(dbl).cast("bigint")
    # Finite values beside bounds with lo = hi have no bar: such a set of parameters fails.
    unbinnable = (F.col("precision") == "double") & is_finite("x") & F.col("bar").isNull()
    combo = ["dataset", "n_bars", "precision", "bounds"]
    binned = (
        j.withColumn("bar", bar)
        .where(F.col("bar").isNotNull() | unbinnable)
        .groupBy(*combo, "bar")
        .agg(F.sum("c").cast("bigint").alias("n"))
    )
    failed = F.count_if(F.col("bar").isNull()).over(Window.partitionBy(*combo)) > 0
    binned = binned.withColumn("__failed", failed).where(~F.col("__failed")).drop("__failed")
    return params.select("request_id", *combo).join(binned, combo).select("request_id", "dataset", "bar", "n")


def request_bars(requests: DataFrame, number_lines: DataFrame, bound_lines: DataFrame) -> DataFrame:
    """request_id, dataset, bar, n for every valid request (see :func:`request_bars_with`)."""
    values, bounds = request_inputs(number_lines, bound_lines)
    return request_bars_with(request_parameters(requests, dataset_ranges(values, bounds)), values)


def _float32_bar_dynamic(xf: Column, lof: Column, hif: Column, n: Column) -> Column:
    """32-bit bar with a per-row bar count; same arithmetic as bar_index_float32."""
    nf = n.cast("float")
    diff = (xf - lof).cast("float")
    width = F.try_divide((hif - lof).cast("float"), nf).cast("float")
    ieee = (
        F.when(width != 0, F.try_divide(diff, width).cast("float"))
        .when(diff > 0, F.lit(float("inf")).cast("float"))
        .when(diff < 0, F.lit(float("-inf")).cast("float"))
        .otherwise(F.lit(float("nan")).cast("float"))
    )
    as_int = F.least(F.greatest(F.floor(ieee.cast("double")), F.lit(-(2**31)).cast("bigint")), F.lit(2**31 - 1).cast("bigint"))
    return F.when(xf == hif, (n - 1).cast("bigint")).otherwise(as_int)


def histogram_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid histogram request with its own parameters."""
    return request_bars(
        load_table(spark, folder, "histogram_requests"),
        load_table(spark, folder, "number_lines"),
        load_table(spark, folder, "bound_lines"),
    )


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each histogram request can run, with normalised parameters or a reason."""
    return validate_requests(
        load_table(spark, folder, "histogram_requests"),
        load_table(spark, folder, "number_lines"),
        load_table(spark, folder, "bound_lines"),
    )


# ----------------------------------------------------------------- refresh

REFRESH_CUTOFF = "2026-05-01 00:00:00"  # landing times carry no zone


def refreshed_datasets(number_lines: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Datasets holding a file that ``seen_files`` (dataset, file) does not list."""
    files = number_lines.select("dataset", "file").distinct()
    return files.join(seen_files.select("dataset", "file"), ["dataset", "file"], "left_anti").select("dataset").distinct()


MANIFEST = "dataset string, file string, run string, nth bigint"


def refresh_histograms(number_lines: DataFrame, out_dir: str, n_bars: int = 5) -> DataFrame:
    """Bring saved histograms in ``out_dir`` up to date, recomputing only refreshed datasets.

    Each run writes the bars of the datasets with unseen files to a folder of
    its own, ``out_dir``/bars/run=<id>, and then adds these datasets and their
    files to ``out_dir``/manifest. What earlier runs wrote stays as it is. A run
    that stops before its manifest rows are there leaves bars that nothing
    names, and the next one recomputes the same datasets. Returns the refreshed
    datasets; :func:`read_histograms` gives the current bars.
    """
    spark = number_lines.sparkSession
    check_not_input(number_lines, out_dir)
    root = out_dir.rstrip("/")
    seen = read_if_written(spark, f"{root}/manifest")
    if seen is None:
        seen = spark.createDataFrame([], MANIFEST)
    fresh = materialize(refreshed_datasets(number_lines, seen), "refreshed")
    if fresh.isEmpty():
        return fresh
    run, nth = uuid.uuid4().hex, (seen.agg(F.max("nth")).first()[0] or 0) + 1
    lines = number_lines.join(fresh, "dataset", "left_semi")
    own_range_bars(lines, n_bars, tell_apart=("line_id",)).write.parquet(f"{root}/bars/run={run}")
    files = lines.select("dataset", "file").distinct()
    files.withColumns({"run": F.lit(run), "nth": F.lit(nth).cast("bigint")}).write.mode("append").parquet(f"{root}/manifest")
    return fresh


def read_histograms(spark: SparkSession, out_dir: str) -> DataFrame:
    """dataset, bar, n, refreshed: the current bars, and whether the last run with new files wrote them."""
    root = out_dir.rstrip("/")
    manifest = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    last = manifest.agg(F.max("nth").alias("last"))  # one row
    current = manifest.groupBy("dataset").agg(F.max(F.struct("nth", "run")).alias("at")).crossJoin(F.broadcast(last))
    current = current.select("dataset", "at.run", (F.col("at.nth") == F.col("last")).alias("refreshed"))
    bars = spark.read.schema("dataset string, bar bigint, n bigint, run string").parquet(f"{root}/bars")
    return bars.join(current, ["dataset", "run"]).select("dataset", "bar", "n", "refreshed")


def histogram_refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms after a restart; the last complete run saw files landed before 2026-05-01."""
    lines = load_table(spark, folder, "number_lines")
    out = f"{checkpoint_dir(spark).rstrip('/')}/tally-histograms-{uuid.uuid4().hex}"
    refresh_histograms(lines.where(F.col("landed_at") < F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")), out)
    refresh_histograms(lines, out)
    return read_histograms(spark, out)


# ------------------------------------------------------------- job runners


def _write_dataset_lines(lines: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Write (dataset, line, order…) as text, one folder per dataset, replacing ``path``.

    Lines of a dataset are range-partitioned and sorted on ``order``, so
    a dataset's files, read in name order, hold its lines in that order;
    a large dataset still spreads over many tasks.
    """
    if order:
        lines = lines.repartitionByRange("dataset", *order).sortWithinPartitions("dataset", *order)
    lines.select("dataset", "line").write.mode("overwrite").partitionBy("dataset").text(path)


def _bar_lines(bars: DataFrame, key: str = "dataset") -> DataFrame:
    return bars.select(
        F.col(key).alias("dataset"), "bar", F.concat_ws("\t", F.col("bar").cast("string"), F.col("n").cast("string")).alias("line")
    )


def run_num_min_max(number_lines: DataFrame, out_dir: str) -> DataFrame:
    """Save each clean dataset's bounds line as the only line of ``out_dir``/dataset=<name>.

    Replaces ``out_dir`` (refusing one that holds the input) and returns
    the datasets that failed, with their first bad line.
    """
    check_not_input(number_lines, out_dir)
    _write_dataset_lines(bounds_lines(number_lines), out_dir)
    return dataset_checks(number_lines).where(F.col("bad_lines") > 0)


def run_histogram_flow(number_lines: DataFrame, out_dir: str, n_bars: int = 5, precision: str = "double") -> DataFrame:
    """Run the histogram job and save its outputs under ``out_dir``.

    Writes ``bounds/dataset=<name>`` (the one line 1<TAB>lo<SPACE>hi),
    ``bars/dataset=<name>`` (bar<TAB>n lines in ascending bar order) and
    ``failed/`` (datasets with bad lines and their first bad line). Every
    folder is replaced, so a rerun after a stop leaves the same output; a
    folder holding the input is refused. Returns the failure report.
    """
    check_not_input(number_lines, out_dir)
    root = out_dir.rstrip("/")
    b = dataset_bounds(number_lines, precision)
    _write_dataset_lines(b.select("dataset", bounds_line(F.col("lo"), F.col("hi")).alias("line")), f"{root}/bounds")
    _write_dataset_lines(_bar_lines(own_range_bars(number_lines, n_bars, precision)), f"{root}/bars", ["bar"])
    failed = dataset_checks(number_lines).where(F.col("bad_lines") > 0)
    failed.write.mode("overwrite").parquet(f"{root}/failed")
    return failed


def run_equal_count_histogram(number_lines: DataFrame, out_dir: str, n_bars: int = 5) -> DataFrame:
    """The equal-count job with outputs: ``bars/dataset=<name>`` (bar<TAB>n lines
    in ascending bar order) and ``failed/`` (datasets with bad lines and their
    first bad line). Replaces both folders, refuses one that holds the input,
    and returns the failure report."""
    check_not_input(number_lines, out_dir)
    root = out_dir.rstrip("/")
    _write_dataset_lines(_bar_lines(equal_count_bars(number_lines, n_bars)), f"{root}/bars", ["bar"])
    failed = dataset_checks(number_lines).where(F.col("bad_lines") > 0)
    failed.write.mode("overwrite").parquet(f"{root}/failed")
    return failed


def run_histogram_drop_bad_lines(number_lines: DataFrame, out_dir: str, n_bars: int = 10) -> DataFrame:
    """The lenient histogram job with outputs: ``bars/dataset=<name>`` in
    ascending bar order over each dataset's own range, bad lines skipped,
    and ``quarantine/`` holding the skipped lines with their origin.
    Returns the quarantine."""
    check_not_input(number_lines, out_dir)
    root = out_dir.rstrip("/")
    v = number_values(number_lines).where(~F.col("bad"))
    return _write_lenient_bars(histogram(v, "x", n_bars, by=["dataset"]), number_lines, root)


def run_natural_break_histogram(number_lines: DataFrame, out_dir: str, n_bars: int = 5) -> DataFrame:
    """The natural-break job with the outputs of :func:`run_histogram_drop_bad_lines`."""
    check_not_input(number_lines, out_dir)
    return _write_lenient_bars(natural_break_bars(number_lines, n_bars), number_lines, out_dir.rstrip("/"))


def _write_lenient_bars(bars: DataFrame, number_lines: DataFrame, root: str) -> DataFrame:
    _write_dataset_lines(_bar_lines(bars), f"{root}/bars", ["bar"])
    bad = number_quarantine(number_lines)
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return bad


def run_calc_numbers(number_lines: DataFrame, bound_lines: DataFrame, out_dir: str, n_bars: int = 5) -> DataFrame:
    """The binning job with outputs: ``bars/dataset=<name>`` in ascending bar
    order and ``rejected/`` (datasets whose bounds file is missing or not
    exactly one valid line). Returns the rejected datasets with the number
    of their bounds lines."""
    check_not_input(number_lines, out_dir)
    check_not_input(bound_lines, out_dir)
    root = out_dir.rstrip("/")
    _write_dataset_lines(_bar_lines(saved_bounds_bars(number_lines, bound_lines, n_bars)), f"{root}/bars", ["bar"])
    bounds = saved_bounds(bound_lines).select("dataset", "lines", "accepted")
    rejected = number_lines.select("dataset").distinct().join(bounds, "dataset", "full").where(~F.coalesce("accepted", F.lit(False)))
    rejected = rejected.select("dataset", F.coalesce("lines", F.lit(0)).alias("lines"))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return rejected


def run_request_batch(requests: DataFrame, number_lines: DataFrame, bound_lines: DataFrame, out_dir: str) -> DataFrame:
    """Run every valid request; save ``bars/request=<id>`` as bar<TAB>n lines in
    ascending bar order and ``rejected/`` with reasons. Returns the rejections."""
    for table in (requests, number_lines, bound_lines):
        check_not_input(table, out_dir)
    root = out_dir.rstrip("/")
    bars = request_bars(requests, number_lines, bound_lines)
    lines = _bar_lines(bars.withColumn("request", F.col("request_id").cast("string")), key="request")
    (
        lines.repartitionByRange("dataset", "bar").sortWithinPartitions("dataset", "bar")
        .select(F.col("dataset").alias("request"), "line")
        .write.mode("overwrite").partitionBy("request").text(f"{root}/bars")
    )
    rejected = validate_requests(requests, number_lines, bound_lines).where(~F.col("valid")).select("request_id", "reason")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return rejected


def strict_integer_load(number_lines: DataFrame) -> DataFrame:
    """(dataset, file, line_no, x) with every line a strict 32-bit integer.

    The load fails if any line is malformed, quoting the first one by
    dataset, file and line number. It is looked up before any row is passed on.
    """
    value, valid = strict_integer("line", "line_no")
    text = F.format_string("malformed integer line in %s %s:%d: '%s'", "dataset", "file", "line_no", "line")
    first_bad = number_lines.where(~valid).agg(F.min_by(text, F.struct("dataset", "file", "line_no")).alias("__bad"))
    x = F.when(F.col("__bad").isNull(), value).otherwise(F.raise_error(F.col("__bad")))
    return number_lines.crossJoin(F.broadcast(first_bad)).select("dataset", "file", "line_no", x.alias("x"))


# ------------------------------------------------------- legacy reproduction

# Unicode decimal digits that a Java integer parser accepts besides ASCII:
# Arabic-Indic, Extended Arabic-Indic and full-width digits, zero to nine.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
EXTENDED_ARABIC_INDIC_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
FULLWIDTH_DIGITS = "０１２３４５６７８９"
FLOAT_MIN_VALUE = 1.4e-45  # smallest positive 32-bit float, the legacy maximum's start


def legacy_histogram(number_lines: DataFrame, n_bars: int = 5) -> DataFrame:
    """The legacy two-job histogram flow per dataset, faults included.

    Job 1 parses each line as a Java integer (no padding; Unicode decimal
    digits accepted); any other line fails the job and the dataset gives
    no output. Its minimum is the 32-bit float minimum, its maximum
    starts from the smallest positive float, so lists of negative numbers
    report 1.4E-45. Job 2 re-reads the lines as floats (ASCII only, so
    lines with other digits fail it) and bins with 32-bit arithmetic,
    floor((x - min) / ((max - min) / n)), uncapped, the maximum going to
    bar n - 1. Counts wrap at 32 bits.
    """
    n = check_n_bars(n_bars)
    ascii_digits = F.translate(
        "line", ARABIC_INDIC_DIGITS + EXTENDED_ARABIC_INDIC_DIGITS + FULLWIDTH_DIGITS, "0123456789" * 3
    )
    as_int = F.when(ascii_digits.rlike(r"^[+-]?[0-9]+\z"), ascii_digits.try_cast("int"))
    job2_ok = F.regexp_replace("line", r"^[\x00- ]+|[\x00- ]+\z", "").rlike(r"^[+-]?[0-9]+\z")
    v = number_lines.select("dataset", as_int.alias("v"), job2_ok.alias("ok2"))
    stats = v.groupBy("dataset").agg(
        F.count(F.when(F.col("v").isNull(), 1)).alias("__bad1"),
        F.count(F.when(~F.col("ok2"), 1)).alias("__bad2"),
        F.min(F.col("v").cast("float")).alias("lo"),
        F.greatest(F.max(F.col("v").cast("float")), F.lit(FLOAT_MIN_VALUE).cast("float")).alias("hi"),
    )
    bounds = stats.where((F.col("__bad1") == 0) & (F.col("__bad2") == 0) & F.col("lo").isNotNull()).select(
        "dataset", "lo", "hi"
    )
    lab = spread_join(v, bounds, ["dataset"]).select(
        "dataset", bar_index_float32(F.col("v").cast("float"), F.col("lo"), F.col("hi"), n).alias("bar")
    )
    counts = lab.groupBy("dataset", "bar").agg(F.count(F.lit(1)).alias("__n"))
    wrapped = F.pmod(F.col("__n") + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
    return counts.select("dataset", F.col("bar").cast("int").alias("bar"), wrapped.cast("int").alias("n"))


def legacy_histogram_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the legacy flow's 5-bar output, reproduced with its faults."""
    return legacy_histogram(load_table(spark, folder, "number_lines"), 5)


# ------------------------------------------------------------ DuckDB SQL
# Statements of what the queries above return, over the tables registered
# as views under their own names.

_CLEAN = r"regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^[ \t\r]+|[ \t\r]+$', '', 'g')"
_VALID = r"regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')"
NUMBER_VALUES_SQL = f"""
v AS (
  SELECT line_id, dataset, file, line_no, landed_at, NOT {_VALID} AS bad,
         CASE WHEN {_VALID} THEN CASE WHEN TRY_CAST(t AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(t AS DOUBLE) END END AS x
  FROM (SELECT *, {_CLEAN} AS t FROM number_lines)
)"""
SAVED_BOUNDS_SQL = f"""
bl AS (SELECT dataset, count(*) AS lines, max(line) AS line FROM bound_lines GROUP BY dataset),
bs AS (SELECT dataset, lines, instr(b, chr(9)) > 0 AS has_tab,
              string_split(substr(b, instr(b, chr(9)) + 1), ' ') AS f
       FROM (SELECT *, regexp_replace(line, '\\r$', '') AS b FROM bl)),
bt AS (SELECT dataset, lines, has_tab,
              regexp_replace(regexp_replace(f[1], '^' || chr(65279), ''), '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t1,
              regexp_replace(regexp_replace(f[2], '^' || chr(65279), ''), '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t2
       FROM bs),
bv AS (SELECT dataset, lines,
              coalesce(lines = 1 AND has_tab
                AND {_VALID.replace('(t,', '(t1,')} AND {_VALID.replace('(t,', '(t2,')}
                AND isfinite(TRY_CAST(t1 AS DOUBLE)) AND isfinite(TRY_CAST(t2 AS DOUBLE))
                AND TRY_CAST(t1 AS DOUBLE) <= TRY_CAST(t2 AS DOUBLE), false) AS accepted,
              TRY_CAST(t1 AS DOUBLE) AS lo0, TRY_CAST(t2 AS DOUBLE) AS hi0
       FROM bt),
sb AS (SELECT dataset, lo0 AS lo, hi0 AS hi FROM bv WHERE accepted)"""

OUTLIERS_SQL = f"""WITH {NUMBER_VALUES_SQL},
f AS (SELECT line_id, dataset, x FROM v WHERE isfinite(x)),
q AS (SELECT dataset, quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3 FROM f GROUP BY dataset),
b AS (SELECT dataset, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT line_id, dataset, x, low, high FROM f JOIN b USING (dataset) WHERE x < low OR x > high"""
SHIFTS_SQL = f"""WITH {NUMBER_VALUES_SQL},
f AS (SELECT dataset, CAST(landed_at AS DATE) AS day, x FROM v WHERE isfinite(x)),
d AS (SELECT dataset, day, count(*) AS n FROM f GROUP BY ALL),
e AS (SELECT dataset, day, n, sum(n) OVER (PARTITION BY dataset ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::BIGINT AS earlier FROM d),
c AS (SELECT e.dataset, e.day, n, earlier, f.x, count(*) FILTER (WHERE f.day = e.day) AS now, count(*) FILTER (WHERE f.day < e.day) AS past
      FROM e JOIN f ON f.dataset = e.dataset AND f.day <= e.day WHERE earlier > 0 GROUP BY ALL),
s AS (SELECT dataset, day, n, earlier, sum(now) OVER w AS now, sum(past) OVER w AS past FROM c WINDOW w AS (PARTITION BY dataset, day ORDER BY x))
SELECT dataset, day, n, earlier, max(abs(now / n - past / earlier)) AS shift FROM s GROUP BY ALL"""
NEAR_EQUAL_SQL = f"""WITH {NUMBER_VALUES_SQL.replace('FROM number_lines', 'FROM delivery_lines')},
d AS (SELECT DISTINCT dataset, x FROM v WHERE isfinite(x)),
n AS (SELECT dataset, count(*) AS size FROM d GROUP BY dataset),
p AS (SELECT a.dataset AS a, b.dataset AS b, count(*) AS shared FROM d a JOIN d b ON a.x = b.x AND a.dataset < b.dataset GROUP BY ALL)
SELECT p.a AS dataset_a, p.b AS dataset_b, na.size AS values_a, nb.size AS values_b, shared,
       shared / (na.size + nb.size - shared) AS similarity
FROM p JOIN n na ON na.dataset = p.a JOIN n nb ON nb.dataset = p.b WHERE 10 * shared >= 9 * (na.size + nb.size - shared)"""


def _own_range_sql(n: int, skip_bad: bool) -> str:
    bad_rule = "" if skip_bad else "WHERE NOT anybad"
    return f"""WITH {NUMBER_VALUES_SQL},
b AS (SELECT dataset, min(x) FILTER (WHERE isfinite(x)) AS lo, max(x) FILTER (WHERE isfinite(x)) AS hi,
             bool_or(bad) AS anybad FROM v GROUP BY dataset),
ok AS (SELECT * FROM b {bad_rule})
SELECT v.dataset, least(CASE WHEN x = hi THEN {n - 1} ELSE floor((x - lo) * {n} / (hi - lo)) END, {n - 1})::BIGINT AS bar,
       count(*) AS n
FROM v JOIN ok USING (dataset) WHERE isfinite(x) AND lo IS NOT NULL GROUP BY ALL"""


def _saved_sql(extra: str, fail_on_bad: bool) -> str:
    bad = "OR bool_or(bad)" if fail_on_bad else ""
    return f"""WITH {NUMBER_VALUES_SQL}, {SAVED_BOUNDS_SQL},
j AS (SELECT v.*, lo, hi,
             CASE WHEN x = hi THEN 4 WHEN hi > lo THEN floor((x - lo) * 5 / (hi - lo))::BIGINT END AS bar
      FROM v JOIN sb USING (dataset)),
failed AS (SELECT dataset FROM j GROUP BY dataset
           HAVING bool_or(isfinite(x) AND bar IS NULL) {bad})
SELECT dataset{extra}, bar, count(*) AS n FROM j
WHERE isfinite(x) AND dataset NOT IN (SELECT dataset FROM failed) GROUP BY ALL"""


ORACLE_SQL = {
    "dataset_shift_by_day": SHIFTS_SQL,
    "outlier_lines": OUTLIERS_SQL,
    "near_equal_datasets": NEAR_EQUAL_SQL,
    "histogram_flow": _own_range_sql(5, skip_bad=False),
    "histogram_drop_bad_lines": _own_range_sql(10, skip_bad=True),
    "equal_count_histogram": f"""WITH {NUMBER_VALUES_SQL},
ok AS (SELECT dataset FROM v GROUP BY dataset HAVING NOT bool_or(bad)),
r AS (SELECT dataset, x, rank() OVER (PARTITION BY dataset ORDER BY x) - 1 AS smaller,
             count(*) OVER (PARTITION BY dataset) AS total
      FROM v JOIN ok USING (dataset) WHERE isfinite(x))
SELECT dataset, (5 * smaller) // total AS bar, min(x) AS lo, max(x) AS hi, count(*) AS n FROM r GROUP BY ALL""",
    "dataset_drift_by_day": f"""WITH {NUMBER_VALUES_SQL},
d AS (SELECT dataset, CAST(landed_at AS DATE) AS day, min(x) AS lo, max(x) AS hi FROM v WHERE isfinite(x) GROUP BY ALL),
r AS (SELECT *, min(lo) OVER w AS range_lo, max(hi) OVER w AS range_hi FROM d
      WINDOW w AS (PARTITION BY dataset ORDER BY day NULLS FIRST))
SELECT *, coalesce(range_lo <> lag(range_lo) OVER w OR range_hi <> lag(range_hi) OVER w, false) AS widened
FROM r WINDOW w AS (PARTITION BY dataset ORDER BY day NULLS FIRST)""",
    "num_min_max": f"""WITH {NUMBER_VALUES_SQL}
SELECT dataset, min(x) FILTER (WHERE isfinite(x)) AS lo, max(x) FILTER (WHERE isfinite(x)) AS hi
FROM v GROUP BY dataset HAVING NOT bool_or(bad) AND count(*) FILTER (WHERE isfinite(x)) > 0""",
    "calc_numbers": _saved_sql("", fail_on_bad=True),
    "saved_bounds_coverage": f"""WITH {NUMBER_VALUES_SQL}, {SAVED_BOUNDS_SQL}
SELECT dataset, min(lo) AS saved_lo, min(hi) AS saved_hi, min(x) AS own_lo, max(x) AS own_hi,
       count(*) FILTER (WHERE x < lo) AS below, count(*) FILTER (WHERE x >= lo AND x <= hi) AS inside,
       count(*) FILTER (WHERE x > hi) AS above
FROM v JOIN sb USING (dataset) WHERE NOT bad AND isfinite(x) GROUP BY dataset""",
    "daily_saved_bounds_histograms": _saved_sql(", CAST(landed_at AS DATE) AS day", fail_on_bad=False),
    "merged_file_histograms": "SELECT dataset, bar, sum(n)::BIGINT AS n, count(*) AS files FROM ("
    + _saved_sql(", file", fail_on_bad=False)
    + ") GROUP BY dataset, bar",
    "number_line_quarantine": f"""SELECT line_id, dataset, file, line_no, line
FROM (SELECT *, {_CLEAN} AS t FROM number_lines) WHERE NOT {_VALID}""",
    "parse_real_lines": f"""SELECT line_id, CASE WHEN {_VALID} THEN TRY_CAST(t AS DOUBLE) END AS x, {_VALID} AS valid
FROM (SELECT *, {_CLEAN} AS t FROM number_lines)""",
    "parse_integer_lines": r"""SELECT line_id, CASE WHEN ok THEN TRY_CAST(s AS INTEGER) END AS x,
       coalesce(ok AND TRY_CAST(s AS INTEGER) IS NOT NULL, false) AS valid
FROM (SELECT *, regexp_full_match(s, '[+-]?[0-9]+') AS ok FROM (
  SELECT line_id, CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
                       ELSE regexp_replace(line, '\r$', '') END AS s FROM number_lines))""",
    "dataset_validation_report": f"""WITH {NUMBER_VALUES_SQL}
SELECT dataset, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
       count(*) FILTER (WHERE isfinite(x)) AS finite, count(*) FILTER (WHERE NOT bad AND NOT isfinite(x)) AS nonfinite,
       min(file) FILTER (WHERE bad) AS first_bad_file,
       min(line_no) FILTER (WHERE bad AND file = (SELECT min(file) FROM v v2 WHERE v2.dataset = v.dataset AND v2.bad))
         AS first_bad_line_no
FROM v GROUP BY dataset""",
    "parse_bound_lines": f"""WITH {SAVED_BOUNDS_SQL}
SELECT dataset, lines, CASE WHEN accepted THEN lo0 END AS lo, CASE WHEN accepted THEN hi0 END AS hi, accepted FROM bv""",
    "number_line_bars": f"""WITH {NUMBER_VALUES_SQL},
b AS (SELECT dataset, min(x) FILTER (WHERE isfinite(x)) AS lo, max(x) FILTER (WHERE isfinite(x)) AS hi FROM v GROUP BY dataset)
SELECT line_id, dataset,
       CASE WHEN isfinite(x) THEN least(CASE WHEN x = hi THEN 4 ELSE floor((x - lo) * 5 / (hi - lo)) END, 4)::BIGINT END AS bar
FROM v JOIN b USING (dataset)""",
    "histogram_refresh_after_stop": "WITH h AS (" + _own_range_sql(5, skip_bad=False) + """),
r AS (SELECT DISTINCT dataset FROM number_lines WHERE landed_at >= TIMESTAMP '2026-05-01')
SELECT h.*, h.dataset IN (SELECT dataset FROM r) AS refreshed FROM h""",
}
