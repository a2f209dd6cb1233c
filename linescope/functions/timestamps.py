"""Wall-clock timestamp parsing for machine logs.

Logs write times in many layouts. The accepted layouts are tried in a fixed order and
the first valid date-time wins, with year-day-month first, so `2024-03-04 10:00:00` is
3 April while `2024-03-13 10:00:00` is 13 March. Everything is built from native
expressions and casts to `timestamp_ntz`, so no session time zone or daylight-saving
rule can shift a value.

The ordered layouts (d, M, H, m, s accept one or two digits):

    yyyy-d-M H:m:s, yyyy-d-M H:m, d-M-yyyy H:m:s, yyyy-M-d H:m:s, yyyy-M-d H:m,
    M-d-yyyy H:m:s, M-d-yyyy H:m, d-M-yyyy H:m, M-d-yyyy h:m:s AM/PM,
    d-M-yyyy h:m:s AM/PM, M-d-yyyy, d-M-yyyy, then ISO-8601 date or date-time with
    `T` or a space and an optional fraction of a second.

Before matching, white space is stripped from both ends and every `/` becomes `-`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linescope.functions.numbers import MISSING_TOKENS
from linescope.functions.text import strip_ws

# Shape families, tested in this order. Every family reads its parts as a year plus
# two day/month fields (a, b) and an optional time, and tries the two day/month
# readings in the order its layouts give.
_YEAR_FIRST = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?$"
_YEAR_LAST_TIME = r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}(:\d{1,2})?$"
_YEAR_LAST_AMPM = r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2} ?[AaPp][Mm]$"
_YEAR_LAST_DATE = r"^\d{1,2}-\d{1,2}-\d{4}$"
_ISO = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"

# The layout of most logs, written in full. Such text needs neither stripping nor a family.
_USUAL = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Family codes.
_F_YEAR_FIRST, _F_LAST_TIME, _F_LAST_AMPM, _F_LAST_DATE, _F_ISO = 1, 2, 3, 4, 5


def is_missing_time(raw: Column) -> Column:
    """Null, an exact missing token, blank after stripping, or `nan`/`nat` in any case."""
    s = F.lower(strip_ws(raw))
    return raw.isNull() | raw.isin(*MISSING_TOKENS) | s.isin("", "nan", "nat")


def _normalized(raw: Column) -> Column:
    return F.replace(strip_ws(raw), F.lit("/"), F.lit("-"))


def _family(n: Column) -> Column:
    return (
        F.when(n.rlike(_YEAR_FIRST), F.lit(_F_YEAR_FIRST))
        .when(n.rlike(_YEAR_LAST_TIME), F.lit(_F_LAST_TIME))
        .when(n.rlike(_YEAR_LAST_AMPM), F.lit(_F_LAST_AMPM))
        .when(n.rlike(_YEAR_LAST_DATE), F.lit(_F_LAST_DATE))
        .when(n.rlike(_ISO), F.lit(_F_ISO))
    )


def _full_day(n: Column, family: Column) -> Column:
    """The text with its hour on a 24-hour clock: 12 AM is hour 0, 12 PM is hour 12."""
    hour = F.regexp_extract(n, r" (\d+):", 1).try_cast("int")
    later = F.when(n.rlike("[Pp][Mm]$"), 12).otherwise(0)
    clock = F.when(hour.between(1, 12), hour % 12 + later).cast("string")
    written = F.concat(F.substring_index(n, " ", 1), F.lit(" "), clock, F.regexp_extract(n, r":\d+:\d+", 0))
    return F.when(family == _F_LAST_AMPM, written).otherwise(n)


def _as_written(n: Column, family: Column) -> Column:
    """The first valid reading of text of a known family, following the family's layout order.

    The date is put in year-month-day order as text, once for each of its two readings, and
    Spark's own cast then judges it. That keeps the generated code small and fast.
    """
    def dated(order: str) -> Column:
        return F.regexp_replace(n, r"^(\d+)-(\d+)-(\d+)", order)

    # Day before month for year-first logs and for year-last logs with seconds; month before
    # day for year-last logs without seconds, with AM/PM, and for bare dates.
    year_first, day_first = family == _F_YEAR_FIRST, (family == _F_LAST_TIME) & n.rlike(":.*:")
    first = F.when(year_first, dated("$1-$3-$2")).when(day_first, dated("$3-$2-$1")).otherwise(dated("$3-$1-$2"))
    second = F.when(year_first, n).when(day_first, dated("$3-$1-$2")).otherwise(dated("$3-$2-$1"))
    iso = F.when(family == _F_ISO, n.try_cast("timestamp_ntz"))
    return iso.when(family.isNotNull(), F.coalesce(first.try_cast("timestamp_ntz"), second.try_cast("timestamp_ntz")))


def parse_timestamp(raw: Column) -> Column:
    """Parse log timestamp text to `timestamp_ntz`; null when missing or unparseable.

    For whole tables prefer `with_timestamp`, which computes the shared parts once.
    """
    n = _normalized(raw)
    family = _family(n)
    return _as_written(_full_day(n, family), family)


def with_timestamp(df, raw: str, out: str):
    """Add column `out`, the parsed timestamp of text column `raw`.

    The normalised text, its shape family and its 24-hour form are separate projections so
    that each is computed once per row. Text that stands for a missing time has no family,
    so it gives null. Text in the usual layout skips these steps: its day and month change
    places by position, and it is read as written only if that gives no date.
    """
    text, swapped = F.col(raw), F.col("_tsu")
    day_first = F.concat(
        F.substring(text, 1, 5), F.substring(text, 9, 2), F.lit("-"), F.substring(text, 6, 2), F.substring(text, 11, 9)
    )
    step = df.select("*", F.when(text.rlike(_USUAL), day_first).alias("_tsu"))
    step = step.select("*", F.when(swapped.isNull(), _normalized(text)).alias("_tsn"))
    step = step.select("*", _family(F.col("_tsn")).alias("_tsf"))
    step = step.select("*", _full_day(F.col("_tsn"), F.col("_tsf")).alias("_tsc"))
    usual = F.coalesce(swapped.try_cast("timestamp_ntz"), text.try_cast("timestamp_ntz"))
    other = _as_written(F.col("_tsc"), F.col("_tsf"))
    return step.select(*df.columns, F.when(swapped.isNotNull(), usual).otherwise(other).alias(out))


def is_violation(raw: Column, ts: Column) -> Column:
    """A present timestamp cell that matches no accepted layout."""
    return ts.isNull() & ~is_missing_time(raw)


def production_date(ts: Column) -> Column:
    """The production day of a reading: the calendar date six hours earlier."""
    return F.to_date(ts - F.expr("INTERVAL 6 HOURS"))


def micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock value, without any time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def from_micros(us: Column) -> Column:
    """The wall-clock value of such a number."""
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def format_wall_clock(ts: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss`, fractions dropped, with no time-zone conversion."""
    return F.substring(ts.cast("string"), 1, 19)
