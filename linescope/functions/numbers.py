"""Typed conversion of measure text, with the same rules for every source format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linescope.functions.text import strip_ws

# Cell texts that loggers and spreadsheet exports write for "no value". They are
# matched exactly: case-sensitive and without stripping.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?inf(inity)?$"


def is_missing(cell: Column) -> Column:
    """True when a cell is null or holds one of the exact missing-value tokens."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def text_or_null(cell: Column) -> Column:
    """The cell text exactly as written, or null when it is missing."""
    return F.when(~is_missing(cell), cell)


def to_number(cell: Column) -> Column:
    """Read measure text as a double; bad text becomes null.

    A decimal with optional sign, fraction and exponent is read as written; `inf` and
    `infinity` (any case, optional sign) give infinities. Anything else, including
    `12d`, `1,5` and `-`, is null. The regex guard matters: Spark's own cast would
    accept Java suffixes such as `12d`. Plain decimals, by far the most cells, are read
    first; no missing-value token looks like a number.
    """
    s = strip_ws(cell)
    infinite = F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))
        .when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(s.rlike(INFINITY_PATTERN), infinite)
    )


def read_number(cell: Column) -> Column:
    """The same as `to_number`, faster where nearly all cells are plain decimals.

    Such a cell is one that Spark's cast can read and that begins and ends like a decimal. This leaves out
    whatever else the cast reads: white space around a number, `12d`, `0x1p3`, `NaN` and infinities. Only the
    other cells are matched with patterns, by an array function, as that keeps the generated code small.
    """
    begins = (cell >= "+") & (cell < ":")
    ends = F.substring(cell, -1, 1).between(".", "9")
    plain = F.when(begins & ends & ~cell.contains("x") & ~cell.contains("X"), cell.try_cast("double"))
    other = F.when(cell.isNotNull(), F.get(F.transform(F.array(cell), to_number), F.lit(0)))
    return F.coalesce(plain, other)


def is_infinite(value: Column) -> Column:
    return F.coalesce(F.abs(value) == F.lit(float("inf")), F.lit(False))


def truncate(value: Column) -> Column:
    """Whole number toward zero (10.9 -> 10, -1.7 -> -1); null stays null."""
    return value.try_cast("long")


def plain_decimal(value: Column) -> Column:
    """The shortest decimal text that reads back as `value`, written without an exponent."""
    text = value.cast("string")
    return F.when(text.contains("E"), F.call_function("format_number", value, F.lit("0." + "#" * 340))).otherwise(text)
