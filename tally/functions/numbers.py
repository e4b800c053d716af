"""Parsing number text and computing equi-width bar indexes.

Every function returns a Column built from Spark built-ins, so the
parsing and binning stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number line, once a leading byte-order mark and surrounding spaces,
# tabs and carriage returns are removed: a decimal with optional sign,
# fraction and exponent, or a signed NaN / Infinity.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"
# A strict 32-bit integer line: optional sign and ASCII digits only.
STRICT_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

BOM = "\ufeff"
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def drop_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    line = _c(line)
    return F.when(F.endswith(line, F.lit("\r")), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def drop_leading_bom(text: Column | str) -> Column:
    """The text without a byte-order mark at its very start."""
    text = _c(text)
    return F.when(F.startswith(text, F.lit(BOM)), F.substr(text, F.lit(2))).otherwise(text)


def clean_number_text(line: Column | str) -> Column:
    """Drop a leading byte-order mark, then surrounding spaces, tabs and CRs.

    Built from prefix and trim functions (linear, no regular expression),
    since the cleaned text is referenced by every parse step.
    """
    return F.trim(drop_leading_bom(line), F.lit(" \t\r"))


def is_number_text(clean: Column | str) -> Column:
    """True when cleaned text is a valid number (NaN and infinities included)."""
    return F.coalesce(_c(clean).rlike(NUMBER_PATTERN), F.lit(False))


def number_value(clean: Column | str) -> Column:
    """Nearest double to valid cleaned text; null for invalid text.

    Overflowing magnitudes become infinities and -0 stays -0.0.
    """
    clean = _c(clean)
    return F.when(is_number_text(clean), clean.try_cast("double"))


def float32_value(clean: Column | str) -> Column:
    """Nearest 32-bit float to valid cleaned text; null for invalid text."""
    clean = _c(clean)
    return F.when(is_number_text(clean), clean.try_cast("float"))


def is_finite(x: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite.

    Spark orders NaN above every number, so one comparison of the
    magnitude against infinity excludes NaN and both infinities while
    referencing ``x`` once (it is often a wide parse expression).
    """
    return F.coalesce(F.abs(_c(x)) < F.lit(float("inf")), F.lit(False))


def unsigned_zero(x: Column | str) -> Column:
    """Map -0.0 to 0.0 (IEEE addition of +0 does exactly that), so that
    both print and group alike; other values are unchanged."""
    return _c(x) + F.lit(0)


def strict_integer(line: Column | str, line_no: Column | str | None = None) -> tuple[Column, Column]:
    """(value, valid) of a strict 32-bit integer line.

    One trailing CR is ignored, and a byte-order mark when it starts the
    first line of a file (``line_no`` = 1, or always when no line number
    is given). Padding, decimals, exponents and out-of-range values make
    the line invalid.
    """
    text = drop_trailing_cr(line)
    if line_no is None:
        text = drop_leading_bom(text)
    else:
        text = F.when(_c(line_no) == 1, drop_leading_bom(text)).otherwise(text)
    shaped = F.coalesce(text.rlike(STRICT_INTEGER_PATTERN), F.lit(False))
    value = F.when(shaped, text.try_cast("int"))
    return value, value.isNotNull()


def bar_index(x: Column, lo: Column, hi: Column, n_bars: int, cap: bool) -> Column:
    """Zero-based equi-width bar of ``x`` over [lo, hi] in doubles.

    The maximum joins the last bar; otherwise the bar is
    floor((x - lo) * n / (hi - lo)), multiplying before dividing so that
    values on a boundary land in the upper bar. With ``cap`` the result
    is limited to n - 1 (used over a group's own range, where rounding
    could otherwise push a value just under the maximum into bar n).
    Without it, values outside [lo, hi] get bars below 0 or from n up.
    Null when lo = hi and x differs from them (jobs treat such a list as
    failed); bounds with lo > hi raise an error.
    """
    n = int(n_bars)
    reversed_bounds = F.raise_error(
        F.concat(F.lit("bounds have lo > hi: "), lo.cast("string"), F.lit(" > "), hi.cast("string"))
    ).cast("bigint")
    raw = (
        F.when(lo > hi, reversed_bounds)
        .when(x == hi, F.lit(n - 1).cast("bigint"))
        .when(hi > lo, F.floor((x - lo) * F.lit(float(n)) / (hi - lo)))
    )
    return F.least(raw, F.lit(n - 1).cast("bigint")) if cap else raw


def bar_index_float32(x: Column, lo: Column, hi: Column, n_bars: int) -> Column:
    """Bar in 32-bit float arithmetic: floor((x - lo) / ((hi - lo) / n)).

    Each subtraction and division is rounded to 32 bits, as a Java
    program computing in ``float`` would, and the floor is converted to a
    32-bit integer the way Java's ``(int)`` cast does (saturating, NaN to
    0). No cap is applied, so rounding may give bar n.
    """
    n = int(n_bars)
    xf, lof, hif = x.cast("float"), lo.cast("float"), hi.cast("float")
    diff = (xf - lof).cast("float")
    width = F.try_divide((hif - lof).cast("float"), F.lit(float(n)).cast("float")).cast("float")
    ieee = (
        F.when(width != 0, F.try_divide(diff, width).cast("float"))
        .when(diff > 0, F.lit(float("inf")).cast("float"))
        .when(diff < 0, F.lit(float("-inf")).cast("float"))
        .otherwise(F.lit(float("nan")).cast("float"))
    )
    as_int = F.least(
        F.greatest(F.floor(ieee.cast("double")), F.lit(INT_MIN).cast("bigint")),
        F.lit(INT_MAX).cast("bigint"),
    )
    return F.when(xf == hif, F.lit(n - 1).cast("bigint")).otherwise(as_int)
