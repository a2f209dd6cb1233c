"""Named queries over a folder of landed tables.

Every function takes a Spark session and the folder holding the landed tables
(`log_files`, `log_rows`, `target_master`, `target_cells`, `target_edits`, one parquet
each) and returns a DataFrame. Queries that write tables (stores, exports) write
under a fresh folder inside the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.functions import labels, names
from linescope.functions.text import compound_key as key_of, strip_ws
from linescope.operators import clean as clean_ops
from linescope.operators import ingest as ingest_ops
from linescope.operators import reports as report_ops
from linescope.operators import targets as target_ops
from linescope.operators import drift, utilisation
from linescope.operators import zones as zone_ops
from linescope.plans import readings_store, uploads
from linescope.plans.pipeline import LinePipeline
from linescope.sources import export, tables
from linescope.session import broadcast_if, fresh_folder, row_bound, stored
from linescope.streaming.readings_stream import LogStream

# Report parameters used by the filter queries below.
EXAMPLE_DATE_FROM = "2023-07-01"
EXAMPLE_DATE_TO = "2023-12-31"
EXAMPLE_MACHINES = ("EXT-07", "EXT-12")


def _p(spark: SparkSession, folder: str) -> LinePipeline:
    return LinePipeline(spark, folder)


# -- archive listing and decoding ---------------------------------------------


def scan_zip_members(spark: SparkSession, folder: str) -> DataFrame:
    m = ingest_ops.log_members(tables.log_files(spark, folder))
    return m.select("file_id", "archive", "member_path", "member_no", "file_name", "ext")


def file_name_parts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.file_name_parts(tables.log_files(spark, folder))


def machine_name(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.log_members(tables.log_files(spark, folder)).select("file_id", "machine")


def _scan_logs(spark: SparkSession, folder: str, exts: tuple[str, ...], with_sheet: bool) -> DataFrame:
    members = ingest_ops.log_members(tables.log_files(spark, folder)).filter(
        F.col("ext").isin(*exts) & F.col("header").isNotNull()
    )
    cols = ["file_id", F.transform("header", strip_ws).alias("header")]
    if with_sheet:
        cols.insert(1, "sheet")
    small = row_bound(tables.log_files(spark, folder))
    rows = tables.log_rows(spark, folder).join(broadcast_if(members.select(*cols), small), "file_id")
    out = ["file_id", "row_no", *(["sheet"] if with_sheet else []), F.size("cells").alias("n_cells"), "header", "cells"]
    return rows.select(*out)


def scan_csv_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _scan_logs(spark, folder, names.CSV_EXTENSIONS, with_sheet=False)


def scan_excel_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _scan_logs(spark, folder, names.SPREADSHEET_EXTENSIONS, with_sheet=True)


def conform_headers(spark: SparkSession, folder: str) -> DataFrame:
    lines = _p(spark, folder).ingest.lines
    return lines.filter(F.col("header_ok")).select("file_id", "row_no", *ingest_ops.RAW_COLUMNS)


def reject_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.rejected_files(_p(spark, folder).verdicts)


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.file_audit(_p(spark, folder).verdicts)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_ops.ingest_summary(_p(spark, folder).verdicts)


def file_production_dates(spark: SparkSession, folder: str) -> DataFrame:
    v = _p(spark, folder).verdicts
    return v.filter(F.col("reason").isNull() & (F.size("dates") > 0)).select(
        "file_id", F.size("dates").alias("n_dates"), F.col("dates").alias("production_dates")
    )


def archive_arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return report_ops.archive_arrival_latency(p.log_files, p.verdicts)


def ingest_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the conformed lines and the file audit of all archives; return the lines."""
    from linescope.plans import jobs

    lines, _ = jobs.run_ingest(spark, folder, fresh_folder(spark, "ingest-run"))
    return lines


def ingest_zip_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the uploaded archives into a fresh readings store; return their readings."""
    store = fresh_folder(spark, "uploads-store")
    uploads.ingest_uploads(spark, tables.read_table(spark, folder, tables.ZIP_UPLOADS), store)
    return uploads.uploaded_readings(spark, store)


# -- timestamps and measures ---------------------------------------------------


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.timestamp_rows(_p(spark, folder).ingest)


def timestamp_violations(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.timestamp_violations(_p(spark, folder).ingest)


def strict_timestamp_check(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    v = clean_ops.timestamp_violations(p.ingest).join(
        p.ingest.members.select("file_id", "archive", "member_no"), "file_id"
    )
    return (
        v.orderBy("archive", "member_no", "row_no")
        .limit(1)
        .select("archive", "file_id", "file_name", "row_no", "line_no", "value", "reason")
    )


def drop_null_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return clean_ops.drop_null_timestamp_counts(p.ingest, p.verdicts)


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    lines = _p(spark, folder).ingest.lines
    return lines.filter(F.col("header_ok")).select("file_id", "row_no", "speed", "screw_rpm", "thickness", "diameter")


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all files into a fresh readings store and return its readings."""
    store = fresh_folder(spark, "readings-store")
    readings_store.merge(spark, tables.log_files(spark, folder), tables.log_rows(spark, folder), store)
    return readings_store.read_readings(spark, store)


def truncate_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).readings.select("file_id", "row_no", "int_diameter", "int_speed", "int_rpm")


def drop_null_diameter(spark: SparkSession, folder: str) -> DataFrame:
    r = _p(spark, folder).readings.filter(F.col("int_diameter").isNotNull())
    return r.select(
        "file_id", "row_no", "machine", "ts", "speed", "screw_rpm", "compound", "thickness",
        "diameter", "operator", "int_diameter", "int_speed", "int_rpm",
    )


def production_date(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).readings.select("file_id", "row_no", "ts", "production_date")


def order_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).zoned_readings.select("file_id", "row_no", "ts", "seq")


# -- zones ----------------------------------------------------------------------


def change_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).zoned_readings.select("file_id", "row_no", "seq", *zone_ops.FLAG_NAMES, "changed")


def zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).zoned_readings.select("file_id", "row_no", "seq", "zone_id")


def _measures(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).measures


def zone_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).select("file_id", "zone_id", "machine", "zone_rows", "zone_start", "zone_end")


def gate_zone_rows(spark: SparkSession, folder: str) -> DataFrame:
    return zone_bounds(spark, folder).filter(zone_ops.passes_row_gate())


def running_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.has_running()).select("file_id", "zone_id", "zone_rows", "running_rows")


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return zone_ops.reading_gaps(_p(spark, folder).readings)


def diameter_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.has_running()).select(
        "file_id", "zone_id", "running_rows", "running_seconds"
    )


def gate_diameter_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.passes_diameter_gate()).select(
        "file_id", "zone_id", "running_rows", "running_seconds"
    )


def dominant_rpm(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.has_running()).select("file_id", "zone_id", "dominant_rpm", "rpm_rows")


_RPM_COLUMNS = ("file_id", "zone_id", "dominant_rpm", "rpm_rows", "rpm_seconds", "rpm_start", "rpm_end")
_SPEED_COLUMNS = ("file_id", "zone_id", "dominant_speed", "speed_rows", "speed_seconds", "speed_start", "speed_end")


def rpm_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.has_running()).select(*_RPM_COLUMNS)


def gate_rpm_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.passes_rpm_gate()).select(*_RPM_COLUMNS)


def dominant_speed(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.has_running()).select(
        "file_id", "zone_id", "dominant_rpm", "dominant_speed", "speed_rows"
    )


def speed_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.has_running()).select(*_SPEED_COLUMNS)


def gate_speed_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.passes_speed_gate()).select(*_SPEED_COLUMNS)


def zone_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return _measures(spark, folder).filter(zone_ops.passes_speed_gate()).select(
        "file_id", "zone_id", "operator", "compound", "thickness", "int_diameter"
    )


def zone_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of steady zones and return it."""
    return stored(_p(spark, folder).zone_table, "zone-table")


def union_files(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    m = broadcast_if(p.ingest.members.select("file_id", "archive", "ext"), p.ingest.small_members)
    return p.zone_table.join(m, "file_id").select(
        "file_id", "zone_id", "archive", "ext", "machine", "zone_start", "zone_end"
    )


# -- targets ------------------------------------------------------------------------


def load_targets(spark: SparkSession, folder: str) -> DataFrame:
    return target_ops.load_targets(tables.target_master(spark, folder))


def compound_key(spark: SparkSession, folder: str) -> DataFrame:
    stored = tables.target_master(spark, folder).select("compound")
    logged = _p(spark, folder).readings.select("compound")
    both = stored.unionByName(logged).filter(F.col("compound").isNotNull()).distinct()
    return both.select("compound", key_of(F.col("compound")).alias("compound_key"))


def dedupe_targets(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).target_keys


def join_targets(spark: SparkSession, folder: str) -> DataFrame:
    z = _p(spark, folder).zone_table
    return z.select("file_id", "zone_id", "compound", key_of(F.col("compound")).alias("compound_key"), "target_rpm")


def target_label(spark: SparkSession, folder: str) -> DataFrame:
    z = _p(spark, folder).zone_table
    return z.select("file_id", "zone_id", "target_rpm", labels.target_label(F.col("target_rpm")).alias("target_label"))


def scan_target_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return target_ops.scan_target_workbooks(tables.target_cells(spark, folder))


def clean_imported_targets(spark: SparkSession, folder: str) -> DataFrame:
    rows = target_ops.scan_target_workbooks(tables.target_cells(spark, folder))
    return target_ops.clean_imported_targets(rows)


def import_target_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Import each workbook into a store that starts with the target master; return what each left there."""
    from linescope.plans import jobs

    cells = tables.target_cells(spark, folder)
    master = load_targets(spark, folder).filter("valid")
    return jobs.import_workbooks(spark, cells, master, fresh_folder(spark, "target-master"))


def clean_edited_targets(spark: SparkSession, folder: str) -> DataFrame:
    return target_ops.clean_edited_targets(tables.target_edits(spark, folder))


# -- reports --------------------------------------------------------------------------


def duration_hm(spark: SparkSession, folder: str) -> DataFrame:
    z = _p(spark, folder).zone_table
    return z.select("file_id", "zone_id", "running_seconds", labels.duration_hm(F.col("running_seconds")).alias("duration_hm"))


def duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    z = _p(spark, folder).zone_table
    return z.select(
        "file_id", "zone_id", "running_seconds", labels.duration_minutes(F.col("running_seconds")).alias("duration_minutes")
    )


def row_count_labels(spark: SparkSession, folder: str) -> DataFrame:
    z = _p(spark, folder).zone_table
    return z.select(
        "file_id", "zone_id",
        labels.row_count_label(F.col("running_rows")).alias("diameter_duration"),
        labels.row_count_label(F.col("rpm_rows")).alias("rpm_duration"),
        labels.row_count_label(F.col("speed_rows")).alias("speed_duration"),
    )


def format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    z = _p(spark, folder).zone_table
    bounds = ("zone_start", "zone_end", "rpm_start", "rpm_end", "speed_start", "speed_end")
    return z.select("file_id", "zone_id", *[labels.wall_clock_text(F.col(b)).alias(f"{b}_text") for b in bounds])


def report_columns(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.report_columns(_p(spark, folder).zone_table)


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    z = _p(spark, folder).zone_table
    return report_ops.with_positions(z, report_ops.REPORT_ORDER).select(
        "position", "file_id", "zone_id", "int_diameter", "machine", "dominant_rpm"
    )


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).comparison_report()


def below_target_report(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).below_target_report()


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    z = report_ops.filter_date_range(_p(spark, folder).zone_table, EXAMPLE_DATE_FROM, EXAMPLE_DATE_TO)
    return z.select("file_id", "zone_id", "machine", "zone_start")


def filter_machines(spark: SparkSession, folder: str) -> DataFrame:
    z = report_ops.filter_machines(_p(spark, folder).zone_table, list(EXAMPLE_MACHINES))
    return z.select("file_id", "zone_id", "machine")


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.date_bounds(_p(spark, folder).zone_table)


def machine_list(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.machine_list(_p(spark, folder).zone_table)


def duration_windows(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.duration_windows(_p(spark, folder).zone_table)


def machine_daily_runtime(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.machine_daily_runtime(_p(spark, folder).zone_table)


def setting_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Where screw RPM or line speed left its usual value within a steady zone and stayed away."""
    return drift.setting_drift(_p(spark, folder).readings)


def misread_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, whether its day and month were probably swapped on reading."""
    return clean_ops.misread_dates(_p(spark, folder).readings)


def machine_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return utilisation.machine_utilisation(_p(spark, folder).readings)


def line_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Every standstill of every machine."""
    return utilisation.line_stops(_p(spark, folder).readings)


def daily_runtime_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Add all archives to fresh daily totals; return which machine days each late archive restated."""
    from linescope.plans import jobs

    p = _p(spark, folder)
    return jobs.add_daily_runtime(spark, p.zone_table, p.log_files, fresh_folder(spark, "daily-runtime"))


def compound_target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return report_ops.compound_target_attainment(p.zone_table, p.target_keys)


def unmatched_compounds(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    zones = p.zone_table.withColumn("compound_key", key_of(F.col("compound")))
    return target_ops.unmatched_compounds(zones, p.target_keys)


def diameter_cross_machine(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.diameter_cross_machine(_p(spark, folder).zone_table)


def operator_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.operator_zone_summary(_p(spark, folder).zone_table)


def dropped_zones(spark: SparkSession, folder: str) -> DataFrame:
    return zone_ops.dropped_zones(_measures(spark, folder))


def changeover_times(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.changeover_times(_p(spark, folder).zone_table)


def best_settings(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.best_settings(_p(spark, folder).zone_table)


def zones_by_target_in_force(spark: SparkSession, folder: str) -> DataFrame:
    master = target_ops.dedupe_targets(load_targets(spark, folder))
    return report_ops.zones_by_target_in_force(zone_table(spark, folder), master, tables.target_edits(spark, folder))


def _export(spark: SparkSession, report: DataFrame) -> DataFrame:
    path = fresh_folder(spark, "report-csv")
    export.write_report_csv(report, path)
    return export.read_report_csv(spark, path)


def export_comparison_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, _p(spark, folder).comparison_report())


def export_below_target_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _export(spark, _p(spark, folder).below_target_report())


# -- jobs -------------------------------------------------------------------------------


def upload_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job into a fresh output folder and return its comparison report."""
    from linescope.plans import jobs

    out = fresh_folder(spark, "upload-run")
    result = jobs.run_upload(spark, folder, out)
    return result.comparison


def upsert_readings_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every archive, batch by batch in upload order, into a fresh readings store."""
    store = fresh_folder(spark, "readings-store")
    readings_store.merge_archives(spark, folder, store, fresh_folder(spark, "delivered-lines"))
    return readings_store.read_readings(spark, store)


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all landed lines into a fresh readings store and return its readings."""
    stream = LogStream(spark, folder, fresh_folder(spark, "stream-readings"))
    stream.run()
    return stream.readings()


def stream_zone_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all landed lines into fresh readings and zones; write and return the zone table."""
    stream = LogStream(spark, folder, fresh_folder(spark, "stream-zones"), with_zones=True)
    stream.run()
    return stored(stream.zone_table(tables.target_master(spark, folder)), "zone-table")
