"""Access to the landed tables, by folder.

Archives land as two tables: `log_files`, one row per archive member with its header
cells, and `log_rows`, one row per data line with its cells as text. Senders declare line
counts in `log_line_counts`, one row per stretch of a member. `zip_uploads` holds whole
archives in bytes. The target tables are `target_master` (the stored master), `target_cells`
(cells of uploaded workbooks) and `target_edits` (saved states of the editing grid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_FILES = "log_files"
LOG_ROWS = "log_rows"
LOG_LINE_COUNTS = "log_line_counts"
ZIP_UPLOADS = "zip_uploads"
TARGET_MASTER = "target_master"
TARGET_CELLS = "target_cells"
TARGET_EDITS = "target_edits"

LOG_ROWS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_FILES)


def log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_ROWS)


def log_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_LINE_COUNTS)


def target_master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGET_MASTER)


def target_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGET_CELLS)


def target_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGET_EDITS)
