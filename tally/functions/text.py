"""Column expressions for text lines, words and edge lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.numbers import drop_trailing_cr

# Word separators: space, tab and newline only. Every other character,
# other kinds of whitespace and punctuation included, belongs to a word.
WORD_PATTERN = r"[^ \t\n]+"

# Text that an awk program treats as a number when comparing fields:
# optional blanks, sign, decimal digits with optional point and exponent.
AWK_NUMBER_PATTERN = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col




def words_of(text: Column | str) -> Column:
    """Array of the words of ``text``: maximal runs of non-separators.

    Null text gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(_c(text), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def edge_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """(src, dst, valid) of a follow line.

    One trailing CR is dropped and the rest split on single spaces, with
    trailing empty fields dropped; fields 1 and 2 are the ends and later
    fields are ignored. A line with fewer than two fields is not an edge;
    a doubled or leading space gives an empty name, which is a name.
    """
    body = F.rtrim(drop_trailing_cr(line), F.lit(" "))
    fields = F.split(body, " ", -1)
    valid = F.coalesce(F.size(fields) >= 2, F.lit(False))
    src = F.when(valid, F.get(fields, 0))
    dst = F.when(valid, F.get(fields, 1))
    return src, dst, valid


def awk_compare_key(word: Column | str) -> Column:
    """Key under which an awk ``!=`` treats two fields as equal.

    Fields that look numeric compare as numbers (so '1' equals '1.0' and
    '-0' equals '0'); all others compare as strings.
    """
    word = _c(word)
    as_number = word.try_cast("double")
    numeric = F.coalesce(word.rlike(AWK_NUMBER_PATTERN), F.lit(False)) & as_number.isNotNull()
    normal = F.when(as_number == 0, F.lit(0.0)).otherwise(as_number)
    return F.when(numeric, F.concat(F.lit("n:"), normal.cast("string"))).otherwise(
        F.concat(F.lit("s:"), word)
    )
