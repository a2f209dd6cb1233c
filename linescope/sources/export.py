"""CSV export of the reports.

Files are written with a header line and no index column. Fields containing a comma,
quote or line break are quoted with `"`, a quote inside doubled, and leading and
trailing spaces are kept, so any text survives a round trip through a CSV reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linescope.functions.numbers import plain_decimal

# The header line of an exported report, in column order.
EXPORT_HEADERS = (
    "Machine", "Operator", "Compound", "Diameter", "Diameter Duration", "RPM",
    "Target Screw RPM", "RPM Duration", "Speed", "Speed Duration", "Thickness",
    "Start Date & Time", "End Date & Time", "Duration (Hours & Minutes)", "Duration (Minutes)",
)
REPORT_COLUMNS = (
    "machine", "operator", "compound", "diameter", "diameter_duration", "rpm",
    "target_screw_rpm", "rpm_duration", "speed", "speed_duration", "thickness",
    "start_date_time", "end_date_time", "duration_hours_minutes", "duration_minutes",
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "emptyValue": "",
    "nullValue": "",
}


def _thickness_text(thickness):
    """Shortest decimal that reads back; whole values keep `.0` (`1.5`, `2.0`)."""
    return F.when(thickness == F.floor(thickness), F.format_string("%.1f", thickness)).otherwise(plain_decimal(thickness))


def export_frame(report: DataFrame) -> DataFrame:
    """The report as text columns, with the header line as the row of position 0."""
    spark = report.sparkSession
    cols = []
    for name in REPORT_COLUMNS:
        c = F.col(name)
        cols.append((_thickness_text(c) if name == "thickness" else c.cast("string")).alias(name))
    body = report.select(F.col("position").cast("long"), *cols)
    header = spark.createDataFrame(
        [(0, *EXPORT_HEADERS)], ", ".join(["position bigint"] + [f"{n} string" for n in REPORT_COLUMNS])
    )
    return header.unionByName(body)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report as CSV: one header line, then the rows in position order.

    The header is written as the first record (position 0) of a range-sorted write,
    so the part files are in report order, the work stays spread over tasks, and an
    empty report still yields its header line. `path` must not exist yet.
    """
    options = {**CSV_OPTIONS, "header": "false"}
    (
        export_frame(report)
        .orderBy("position")
        .drop("position")
        .write.mode("errorifexists")
        .options(**options)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back as text, numbering data lines from 1.

    Each part file is read whole by one task (`multiLine`), so the order within a file
    is kept; line numbers are file offsets (a running sum over the small per-file
    counts) plus the position within the file.
    """
    schema = ", ".join(f"{n} string" for n in REPORT_COLUMNS)
    df = (
        spark.read.schema(schema)
        .options(**{**CSV_OPTIONS, "header": "false", "multiLine": "true", "mode": "FAILFAST"})
        .csv(path)
        .select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    )
    in_file = F.row_number().over(Window.partitionBy("_file").orderBy("_id"))
    ranked = df.withColumn("_n", in_file)
    counts = ranked.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_file",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranked.join(F.broadcast(offsets), "_file").select(
        (F.col("_offset") + F.col("_n") - 1).cast("long").alias("line_no"), *REPORT_COLUMNS
    )
    return numbered.filter(F.col("line_no") >= 1)
