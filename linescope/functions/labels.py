"""Display text of the report: durations, counts, times and targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linescope.functions.numbers import plain_decimal
from linescope.functions.timestamps import format_wall_clock


def duration_hm(seconds: Column) -> Column:
    """`4h 05m`, or `21m` under an hour; rounded down. Null or negative gives `0m`.

    Hours do not wrap at 24 (90000 s is `25h 00m`).
    """
    h = F.floor(seconds / 3600)
    m = F.floor((seconds - h * 3600) / 60)
    return (
        F.when(seconds.isNull() | (seconds < 0), F.lit("0m"))
        .when(h > 0, F.format_string("%dh %02dm", h, m))
        .otherwise(F.format_string("%dm", m))
    )


def duration_minutes(seconds: Column) -> Column:
    """Whole minutes rounded up, always plural: 1261 s gives `22 minutes`."""
    return F.format_string("%d minutes", F.ceil(seconds / 60))


def row_count_label(rows: Column) -> Column:
    """A reading count shown the way the report labels it: `35 minutes`.

    The number counts readings, not clock time; it equals minutes only for logs that
    write one reading a minute.
    """
    return F.format_string("%d minutes", rows)


def target_label(target: Column) -> Column:
    """`N/A` for no target, `80` for a whole target, else the shortest decimal (`41.5`)."""
    return (
        F.when(target.isNull(), F.lit("N/A"))
        .when(target == F.floor(target), F.format_string("%.0f", target))
        .otherwise(plain_decimal(target))
    )


def wall_clock_text(ts: Column) -> Column:
    return format_wall_clock(ts)
