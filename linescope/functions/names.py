"""Names derived from archive member paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linescope.functions.text import strip_ws

# Extensions of the members that are machine logs.
LOG_EXTENSIONS = (".csv", ".xlsx", ".xls")
CSV_EXTENSIONS = (".csv",)
SPREADSHEET_EXTENSIONS = (".xlsx", ".xls")


def file_name(member_path: Column) -> Column:
    """The path after its last `/`: the whole path without one, empty for a folder entry."""
    return F.substring_index(member_path, "/", -1)


def file_ext(name: Column) -> Column:
    """Lower-case extension with its dot, from the last dot.

    Leading dots do not start an extension: `.notes` has none, `._a.csv` has `.csv`.
    """
    return F.lower(F.regexp_extract(name, r"(?s)^.*[^.].*(\.[^.]*)$", 1))


def machine_name(name: Column) -> Column:
    """Machine of a log: the last ` - ` piece of the file name without its extension.

    `.csv`, then `.xlsx`, then `.xls` are removed wherever they occur, case-sensitively,
    then white space is stripped: `Plant 3 - Line 2 - EXT-04.csv` gives `EXT-04` and
    `x - EXT-03.CSV` keeps `EXT-03.CSV`.
    """
    last = F.element_at(F.split(name, " - ", -1), -1)
    for ext in LOG_EXTENSIONS:
        last = F.replace(last, F.lit(ext), F.lit(""))
    return strip_ws(last)
