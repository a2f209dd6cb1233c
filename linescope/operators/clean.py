"""Cleaning: accepted log lines to typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.functions import numbers, timestamps
from linescope.functions.text import strip_ws
from linescope.operators.ingest import Ingest, accepted_lines

VIOLATION_REASON = "unparseable timestamp"

READING_COLUMNS = (
    "file_id", "machine", "row_no", "ts", "speed", "screw_rpm", "compound", "thickness",
    "diameter", "operator", "production_date", "int_diameter", "int_speed", "int_rpm",
)


def typed_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of parsed lines that have a timestamp.

    Compound and operator keep their text exactly as written (case, spaces, Unicode);
    a missing cell becomes null. Readings without a diameter are kept here; the zone
    logic drops them. Repeated lines and equal timestamps stay as separate rows.
    """
    return lines.filter(F.col("ts").isNotNull()).select(
        "file_id", "machine", "row_no", "ts", "speed", "screw_rpm",
        numbers.text_or_null(F.col("compound")).alias("compound"),
        "thickness", "diameter",
        numbers.text_or_null(F.col("operator")).alias("operator"),
        timestamps.production_date(F.col("ts")).alias("production_date"),
        numbers.truncate(F.col("diameter")).alias("int_diameter"),
        numbers.truncate(F.col("speed")).alias("int_speed"),
        numbers.truncate(F.col("screw_rpm")).alias("int_rpm"),
    )


def clean_readings(ing: Ingest, verdicts: DataFrame) -> DataFrame:
    """Readings of every accepted member (rejected members contribute nothing)."""
    return typed_readings(accepted_lines(ing, verdicts))


def timestamp_rows(ing: Ingest) -> DataFrame:
    """Timestamp text and parse result of every line of a member with a usable header."""
    return ing.lines.filter(F.col("header_ok")).select("file_id", "row_no", "ts_raw", "ts", "violation")


def timestamp_violations(ing: Ingest) -> DataFrame:
    """Every present timestamp that matches no accepted layout, with its line number."""
    members = ing.members.select("file_id", "file_name")
    return (
        ing.lines.filter(F.col("violation"))
        .join(members, "file_id")
        .select(
            "file_id", "file_name", "row_no",
            (F.col("row_no") + 2).alias("line_no"),
            strip_ws(F.col("ts_raw")).alias("value"),
            F.lit(VIOLATION_REASON).alias("reason"),
        )
    )


# The same from `readings`, for checking: the swapped time is read from text with its parts exchanged.
MISREAD_DATES_SQL = """
WITH swapped AS (
  SELECT *, CASE WHEN day(ts) <= 12 THEN strptime(strftime(ts, '%Y-%d-%m %H:%M:%S.%f'), '%Y-%m-%d %H:%M:%S.%f') ELSE ts END AS other FROM readings
),
spans AS (
  SELECT file_id, min(machine) AS machine, count(*) AS readings, count(*) FILTER (ts <> other) AS exchangeable,
         epoch(max(ts)) - epoch(min(ts)) AS span_seconds, epoch(max(other)) - epoch(min(other)) AS swapped_span_seconds
  FROM swapped GROUP BY file_id
)
SELECT *, CASE WHEN swapped_span_seconds < span_seconds THEN 'misread' WHEN swapped_span_seconds > span_seconds THEN 'as_read' ELSE 'undecided' END AS verdict
FROM spans
"""


def misread_dates(readings: DataFrame) -> DataFrame:
    """For each file, whether its day and month were probably swapped on reading.

    Day is read before month. In a log written month first that scatters the readings over
    months. So each file is also timed with day and month exchanged, where the day can be a month: if
    its readings then lie closer together, it was misread.
    """
    ts = F.col("ts")
    exchanged = F.make_date(F.year(ts), F.dayofmonth(ts), F.month(ts))
    moved = (F.unix_date(exchanged) - F.unix_date(F.to_date(ts))).cast("long") * 86_400_000_000
    at = timestamps.micros(ts)
    other = at + F.when(F.dayofmonth(ts) <= 12, moved).otherwise(0)
    spans = readings.select("file_id", "machine", at.alias("at"), other.alias("other")).groupBy("file_id").agg(
        F.min("machine").alias("machine"),
        F.count("*").alias("readings"),
        F.count_if(F.col("at") != F.col("other")).alias("exchangeable"),
        ((F.max("at") - F.min("at")) / 1_000_000).alias("span_seconds"),
        ((F.max("other") - F.min("other")) / 1_000_000).alias("swapped_span_seconds"),
    )
    closer = F.col("swapped_span_seconds") - F.col("span_seconds")
    return spans.withColumn("verdict", F.when(closer < 0, "misread").when(closer > 0, "as_read").otherwise("undecided"))


def drop_null_timestamp_counts(ing: Ingest, verdicts: DataFrame) -> DataFrame:
    """Per accepted member: lines, lines kept with a timestamp, and lines dropped."""
    return (
        accepted_lines(ing, verdicts)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("ts").alias("kept"))
        .select("file_id", "lines", "kept", (F.col("lines") - F.col("kept")).alias("dropped"))
    )
