"""Batch jobs that write tables: the upload run, the ingest run and target imports.

Every job writes through Spark's commit protocol, so a lost executor only retries its
tasks. Run outputs go to new folders and are never removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.operators import clean, ingest, reports, targets
from linescope.operators.zones import DEFAULT_PARAMS, ZoneParams
from linescope.plans import readings_store
from linescope.plans.pipeline import LinePipeline
from linescope.sources import export, target_store

RAW_LINES_SCHEMA = "file_id bigint, row_no bigint, " + "".join(f"{c} string, " for c in ingest.RAW_COLUMNS) + "machine string"

DAILY_SCHEMA = "archive string, machine string, production_date date, uploaded_at timestamp_ntz, zones bigint, seconds double"


class StrictTimestampError(RuntimeError):
    """A timestamp cell matched no accepted layout while running in strict mode."""


@dataclass
class UploadResult:
    audit: DataFrame
    summary: DataFrame
    zones: DataFrame
    comparison: DataFrame
    below_target: DataFrame
    folder: str


def first_violation(p: LinePipeline) -> DataFrame:
    """The first timestamp violation in archive order, as a one-row table (or none)."""
    v = clean.timestamp_violations(p.ingest).join(
        p.ingest.members.select("file_id", "archive", "member_no"), "file_id"
    )
    return v.orderBy("archive", "member_no", "row_no").limit(1).select(
        "archive", "file_id", "file_name", "row_no", "line_no", "value", "reason"
    )


def check_strict(p: LinePipeline) -> None:
    """Fail the run on the first malformed timestamp, naming file, line and value."""
    row = first_violation(p).first()
    if row is not None:
        raise StrictTimestampError(
            f"malformed timestamp in {row['file_name']} at line {row['line_no']}: {row['value']!r}"
        )


def run_upload(
    spark: SparkSession,
    folder: str,
    out: str,
    target_master: DataFrame | None = None,
    strict: bool = False,
    params: ZoneParams = DEFAULT_PARAMS,
    date_from=None,
    date_to=None,
    machines=None,
) -> UploadResult:
    """The whole run: archives in, zones against the stored targets, reports out.

    Writes under `out`: `file_audit`, `ingest_summary`, `zone_table` (parquet) and the
    two CSV exports `comparison_csv` and `below_target_csv`. `out` must be a new folder:
    a run never removes earlier output. Rejected files never stop the run. In strict
    mode a malformed timestamp stops it before anything is written.
    """
    p = LinePipeline(spark, folder, params=params, target_master=target_master)
    if strict:
        check_strict(p)
    p.store_verdicts()
    audit_path, summary_path, zones_path = f"{out}/file_audit", f"{out}/ingest_summary", f"{out}/zone_table"
    ingest.file_audit(p.verdicts).write.mode("errorifexists").parquet(audit_path)
    ingest.ingest_summary(p.verdicts).write.mode("errorifexists").parquet(summary_path)
    p.zone_table.write.mode("errorifexists").parquet(zones_path)
    zones = spark.read.parquet(zones_path)
    comparison = reports.comparison_report(zones, date_from, date_to, machines)
    below = reports.below_target_report(zones, date_from, date_to, machines)
    export.write_report_csv(comparison, f"{out}/comparison_csv")
    export.write_report_csv(below, f"{out}/below_target_csv")
    return UploadResult(
        audit=spark.read.parquet(audit_path),
        summary=spark.read.parquet(summary_path),
        zones=zones,
        comparison=comparison,
        below_target=below,
        folder=out,
    )


def run_ingest(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Land the conformed raw lines of accepted members and the file audit.

    `raw_lines` is partitioned by machine. `out` must be a new folder; a rerun into a new
    folder over the same archives gives the same rows and audit.
    """
    p = LinePipeline(spark, folder)
    p.store_verdicts()
    lines = ingest.conformed_lines(p.ingest, p.verdicts)
    readings_store.write_by_machine(lines, f"{out}/raw_lines")
    ingest.file_audit(p.verdicts).write.mode("errorifexists").parquet(f"{out}/file_audit")
    raw_lines = readings_store.read_by_machine(spark, f"{out}/raw_lines", RAW_LINES_SCHEMA)
    return raw_lines.select(*lines.columns), spark.read.parquet(f"{out}/file_audit")


def add_daily_runtime(spark: SparkSession, zones: DataFrame, log_files: DataFrame, store: str) -> DataFrame:
    """Add the zones of new archives to the stored machine days; return how each archive restated them.

    The store keeps what each archive added, and an archive that is already there is not added
    again. So a rerun changes nothing, and it does not matter how many archives one run takes.
    """
    stored = readings_store.read_or_empty(spark, store, DAILY_SCHEMA)
    added = reports.archive_daily_runtime(zones, log_files)
    added.join(stored.select("archive").distinct(), "archive", "left_anti").write.mode("append").parquet(store)
    return reports.daily_runtime_restatements(spark.read.schema(DAILY_SCHEMA).parquet(store))


# -- target master -----------------------------------------------------------------


def import_workbook(spark: SparkSession, cells: DataFrame, workbook_id: int, store: str) -> bool:
    """Replace the stored master with a workbook's clean rows; an empty import changes nothing."""
    rows = targets.clean_imported_targets(targets.scan_target_workbooks(cells.filter(F.col("workbook_id") == workbook_id)))
    if rows.isEmpty():
        return False
    target_store.replace_master(spark, rows, store)
    return True


def import_workbooks(spark: SparkSession, cells: DataFrame, master: DataFrame, store: str) -> DataFrame:
    """Store `master`, then import every workbook in turn; return the master that each one left.

    Workbooks without a clean row leave the master as it was, and are not listed. Each is one
    upload by hand, so they are few.
    """
    target_store.replace_master(spark, master, store)
    ids = [r[0] for r in cells.select("workbook_id").distinct().orderBy("workbook_id").collect()]
    left = spark.createDataFrame([], f"workbook_id bigint, {target_store.MASTER_SCHEMA}")
    for workbook_id in ids:
        if import_workbook(spark, cells, workbook_id, store):
            now = target_store.read_master(spark, store)
            left = left.unionByName(now.withColumn("workbook_id", F.lit(workbook_id).cast("long")))
    return left


def seed_master(spark: SparkSession, cells: DataFrame, store: str, workbook_id: int | None = None) -> bool:
    """Store a first master: a workbook's clean rows, even if there are none, else the default targets.

    A master that is already stored, even an empty one, stays as it is.
    """
    if target_store.current_version(spark, store):
        return False
    if workbook_id is None:
        rows = spark.createDataFrame([(i, *t) for i, t in enumerate(targets.DEFAULT_TARGETS)], target_store.MASTER_SCHEMA)
    else:
        mine = cells.filter(F.col("workbook_id") == workbook_id)
        rows = targets.clean_imported_targets(targets.scan_target_workbooks(mine))
    target_store.replace_master(spark, rows, store)
    return True


def apply_grid_saves(spark: SparkSession, edits: DataFrame, store: str) -> None:
    """Write each grid save, in time order, as the whole stored master.

    The saves are few (one per click of the save button); each is a full replacement
    written through the versioned store, including an empty save.
    """
    order = [
        r[0]
        for r in edits.select("edit_id", "saved_at").distinct().orderBy("saved_at", "edit_id").collect()
    ]
    cleaned = targets.clean_edited_targets(edits)
    for edit_id in order:
        save = cleaned.filter(F.col("edit_id") == edit_id).select(
            F.col("new_position").alias("position"), "compound", "target_rpm"
        )
        target_store.replace_master(spark, save, store)
