"""Ingest: from the archive listing and raw log lines to conformed, validated lines.

A log member is decoded, its header is matched to the seven required measures, and
every line exposes those seven cells under fixed names. A member that cannot be used
is rejected whole with the first reason that applies, in this order:

    undecodable       the member has no readable header
    empty             it has no data line
    missing_column    a required measure has no matching header label
    ambiguous_column  two labels match one required measure
    bad_timestamp     a present timestamp matches no accepted layout
    infinite_value    a speed, screw RPM or diameter cell is infinite

Other members go on. Work is keyed by `file_id`; the member-level tables are small
(one row per member) and are broadcast when a count proves them so, while line-level
work never gathers one file into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linescope.functions import names, numbers, timestamps
from linescope.functions.text import strip_ws
from linescope.session import broadcast_if, row_bound, spread

# The seven required measures, as spelled in log headers, and the column each maps to.
REQUIRED_MEASURES = ("Timestamp", "Speed", "Screw rpm", "Comound", "Thickness", "Diameter", "Operator")
RAW_COLUMNS = ("ts_raw", "speed_raw", "screw_rpm_raw", "compound", "thickness_raw", "diameter_raw", "operator")
# A header labelled with the correct spelling is accepted for the compound measure
# when no label uses the log's usual misspelling.
COMPOUND_FALLBACK = "Compound"

STATUS_READ = "Read Successfully"
STATUS_FAILED = "Failed"
# Rejection reasons, in the order they are checked.
REASONS = ("undecodable", "empty", "missing_column", "ambiguous_column", "bad_timestamp", "infinite_value")
# Reasons counted as errors by the ingest summary.
ERROR_REASONS = ("undecodable", "bad_timestamp", "infinite_value")
# What verdicts and readings need of a parsed line.
PARSED_COLUMNS = (
    "file_id", "row_no", "machine", "header_ok", "compound", "operator",
    "ts", "speed", "screw_rpm", "thickness", "diameter", "violation", "infinite",
)


def _key(label: str) -> str:
    return label.lower().replace(" ", "")


def _label_key(label: Column) -> Column:
    return F.lower(F.replace(strip_ws(label), F.lit(" "), F.lit("")))


def _count_equal(keys: Column, key: str) -> Column:
    """Number of header label keys equal to `key`."""
    return F.size(F.filter(keys, lambda k: k == F.lit(key)))


def file_name_parts(log_files: DataFrame) -> DataFrame:
    """Base name and lower-case extension of every archive member."""
    fn = names.file_name(F.col("member_path"))
    return log_files.select("file_id", fn.alias("file_name"), names.file_ext(fn).alias("ext"))


def is_log(member_path: str, is_dir: str) -> Column:
    """Whether a member is a machine log: a file with a log's extension, outside resource-fork folders."""
    path = F.col(member_path)
    return ~F.col(is_dir) & ~path.contains("__MACOSX") & names.file_ext(names.file_name(path)).isin(*names.LOG_EXTENSIONS)


def log_members(log_files: DataFrame) -> DataFrame:
    """Archive members that are machine logs: files with a CSV or spreadsheet extension.

    Folder entries and resource-fork copies (paths containing `__MACOSX`) are left out,
    as are nested archives and text files. Undecodable logs are still listed.
    """
    fn = names.file_name(F.col("member_path"))
    ext = names.file_ext(fn)
    return (
        log_files.filter(is_log("member_path", "is_dir"))
        .select(
            "file_id", "archive", "member_path", "member_no", "uploaded_at", "sheet", "header",
            fn.alias("file_name"), ext.alias("ext"),
            names.machine_name(fn).alias("machine"),
        )
    )


def match_headers(members: DataFrame) -> DataFrame:
    """Add, per member, where each required measure sits in its header.

    A label matches a measure when both, with every space removed and lower-cased, are
    equal. Adds `pos_<column>` (1-based, 0 when absent), `header_reason` (undecodable,
    missing_column, ambiguous_column or null) and `columns_found`.
    """
    keys = F.transform("header", _label_key)
    cols = []
    counts = []
    for measure, column in zip(REQUIRED_MEASURES, RAW_COLUMNS):
        key = _key(measure)
        count = _count_equal(keys, key)
        pos = F.array_position(keys, F.lit(key))
        if measure == "Comound":
            alt = _key(COMPOUND_FALLBACK)
            alt_count = _count_equal(keys, alt)
            pos = F.when(count > 0, pos).otherwise(F.array_position(keys, F.lit(alt)))
            count = F.when(count > 0, count).otherwise(alt_count)
        counts.append(count)
        cols.append(pos.alias(f"pos_{column}"))
        cols.append(count.alias(f"n_{column}"))
    out = members.select("*", *cols)
    n = [F.col(f"n_{c}") for c in RAW_COLUMNS]
    missing = F.lit(False)
    ambiguous = F.lit(False)
    for c in n:
        missing = missing | (c == 0)
        ambiguous = ambiguous | (c > 1)
    reason = (
        F.when(F.col("header").isNull(), F.lit("undecodable"))
        .when(missing, F.lit("missing_column"))
        .when(ambiguous, F.lit("ambiguous_column"))
    )
    found = F.when(
        F.col("header").isNull(), F.create_map().cast("map<string,boolean>")
    ).otherwise(
        F.map_from_arrays(
            F.array(*[F.lit(m) for m in REQUIRED_MEASURES]), F.array(*[c > 0 for c in n])
        )
    )
    return out.select(
        *members.columns,
        *[F.col(f"pos_{c}") for c in RAW_COLUMNS],
        reason.alias("header_reason"),
        found.alias("columns_found"),
    )


@dataclass
class Ingest:
    """The intermediate tables of one ingest, sharing one member listing."""

    members: DataFrame  # eligible log members with header positions
    lines: DataFrame  # one row per line of a decodable member, cells parsed
    small_members: bool  # the member listing was proven small enough to broadcast


def parse_lines(log_files: DataFrame, log_rows: DataFrame) -> Ingest:
    """Decode every line of every decodable log member into typed cells.

    `log_rows` is joined to the member listing on `file_id`; the listing is broadcast
    when it is proven small. Lines of members whose header lacks a measure keep null
    cells: they are counted but never parsed.
    """
    members = match_headers(log_members(log_files))
    small = row_bound(log_files)
    decodable = members.filter(F.col("header").isNotNull()).select(
        "file_id", "machine", (F.col("header_reason").isNull()).alias("header_ok"),
        *[F.col(f"pos_{c}") for c in RAW_COLUMNS],
    )
    joined = spread(log_rows).join(broadcast_if(decodable, small), "file_id")

    def cell(column: str) -> Column:
        pos = F.col(f"pos_{column}")
        return F.when(F.col("header_ok") & (pos > 0), F.get(F.col("cells"), pos - 1))

    raw = joined.select(
        "file_id", "row_no", "machine", "header_ok",
        *[cell(c).alias(c) for c in RAW_COLUMNS],
    )
    measures = ("speed", "screw_rpm", "thickness", "diameter")
    typed = timestamps.with_timestamp(raw, "ts_raw", "ts").select(
        "*", *[numbers.read_number(F.col(f"{m}_raw")).alias(m) for m in measures]
    )
    parsed = F.struct(
        "ts", "speed", "screw_rpm", "thickness", "diameter",
        (F.col("header_ok") & timestamps.is_violation(F.col("ts_raw"), F.col("ts"))).alias("violation"),
        (
            numbers.is_infinite(F.col("speed"))
            | numbers.is_infinite(F.col("screw_rpm"))
            | numbers.is_infinite(F.col("diameter"))
        ).alias("infinite"),
    )
    # The parsed values leave through a one-element generator. Later filters on them
    # (a timestamp or a diameter is present) then stay above it; without it Catalyst
    # copies the whole parse into the broadcast-join condition and runs it twice.
    lines = typed.select(
        "file_id", "row_no", "machine", "header_ok", *RAW_COLUMNS, F.inline(F.array(parsed))
    )
    return Ingest(members=members, lines=lines, small_members=small)


def file_verdicts(ing: Ingest) -> DataFrame:
    """One row per log member: line count, first rejection reason, and production days.

    The aggregate is partial (map-side), so a file of any size costs one small row per
    task and production day before the shuffle.
    """
    day = F.when(F.col("header_ok"), timestamps.production_date(F.col("ts")))
    flags = [F.bool_or(c).alias(c) for c in ("violation", "infinite")]
    days = ing.lines.groupBy("file_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n_rows"), *flags)
    stats = days.groupBy("file_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.bool_or("violation").alias("any_violation"),
        F.bool_or("infinite").alias("any_infinite"),
        F.sort_array(F.collect_set("day")).alias("dates"),
    )
    v = ing.members.join(stats, "file_id", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    reason = (
        F.when(F.col("header").isNull(), F.lit("undecodable"))
        .when(n_rows == 0, F.lit("empty"))
        .when(F.col("header_reason").isNotNull(), F.col("header_reason"))
        .when(F.col("any_violation"), F.lit("bad_timestamp"))
        .when(F.col("any_infinite"), F.lit("infinite_value"))
    )
    return v.select(
        "file_id", "archive", "member_path", "member_no", "uploaded_at", "file_name", "ext",
        "machine", "sheet", "header", "columns_found",
        F.when(F.col("header").isNull(), F.lit(0).cast("long")).otherwise(n_rows).alias("n_rows"),
        reason.alias("reason"),
        F.col("dates"),
    )


def accepted_files(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("reason").isNull()).select("file_id")


def accepted_lines(ing: Ingest, verdicts: DataFrame) -> DataFrame:
    """Lines of accepted members only (a semi-join on the small accepted-file list)."""
    ok = broadcast_if(accepted_files(verdicts), ing.small_members)
    return ing.lines.join(ok, "file_id", "left_semi")


def conformed_lines(ing: Ingest, verdicts: DataFrame) -> DataFrame:
    """The seven required cells of every accepted line, as written, plus the machine."""
    return accepted_lines(ing, verdicts).select("file_id", "row_no", "machine", *RAW_COLUMNS)


def file_audit(verdicts: DataFrame) -> DataFrame:
    """One audit row per log member: status, reason, line count, columns and days."""
    ok = F.col("reason").isNull()
    return verdicts.select(
        "file_id", "file_name", "ext",
        F.when(ok, F.lit(STATUS_READ)).otherwise(F.lit(STATUS_FAILED)).alias("status"),
        "reason",
        "n_rows",
        "columns_found",
        F.when(ok, F.coalesce(F.col("dates"), F.array().cast("array<date>")))
        .otherwise(F.array().cast("array<date>"))
        .alias("production_dates"),
    )


def ingest_summary(verdicts: DataFrame) -> DataFrame:
    """Per archive: members, CSV and spreadsheet members read, errors and rejections."""
    decodable = F.col("header").isNotNull()
    return verdicts.groupBy("archive").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(decodable & F.col("ext").isin(*names.CSV_EXTENSIONS)).alias("csv_read"),
        F.count_if(decodable & F.col("ext").isin(*names.SPREADSHEET_EXTENSIONS)).alias("excel_read"),
        F.count_if(F.col("reason").isin(*ERROR_REASONS)).alias("failed_files"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_files"),
    )


def rejected_files(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("reason").isNotNull()).select("file_id", "file_name", "reason")
