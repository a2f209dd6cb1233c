"""The front door: uploaded archives to a store of readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.functions import names
from linescope.operators import ingest
from linescope.plans import readings_store
from linescope.session import broadcast_if, row_bound, spread, stored
from linescope.sources import archives

ARCHIVES_SCHEMA = "archive_id bigint, archive string, uploaded_at timestamp_ntz, problem string, members bigint"
FILES_SCHEMA = "file_id bigint, archive_id bigint, member_path string"


@dataclass
class UnpackedLogs:
    """Uploaded archives in the shape of landed ones."""

    archives: DataFrame  # one row per archive: its members, or the problem that makes it unreadable
    log_files: DataFrame  # one row per log member, as in the landed listing, with `archive_id`
    log_rows: DataFrame  # one row per data line


def unpack(uploads: DataFrame) -> UnpackedLogs:
    """Cut the log members out of every archive, then decode each in a task of its own.

    Both steps are written once, so a lost executor repeats only its own members. `file_id` is
    made of the archive's id and the member's place in it, and is the same in every run.
    """
    members = stored(archives.archive_members(spread(uploads)), "archive-members")
    listed = members.groupBy("archive_id", "archive", "uploaded_at").agg(F.max("problem").alias("problem"), F.count("member_no").alias("members"))
    file_id = F.shiftleft("archive_id", archives.MEMBER_BITS) + F.col("member_no")
    logs = members.where("problem is null").where(ingest.is_log("member_path", "is_dir")).select(
        "*", file_id.alias("file_id"), names.file_ext(names.file_name(F.col("member_path"))).alias("ext")
    )
    lines = stored(archives.member_lines(spread(logs)), "member-lines")
    notes = lines.where(F.col("row_no") < 0).groupBy("file_id").agg(
        F.max(F.when(F.col("row_no") == archives.HEADER_ROW, F.col("cells"))).alias("header"),
        F.bool_or(F.col("row_no") == archives.BROKEN_ROW).alias("broken"),
    )
    log_files = logs.join(notes, "file_id", "left").select(
        "file_id", "archive_id", "archive", "member_path", "member_no", "is_dir", "uploaded_at",
        F.lit(None).cast("string").alias("sheet"), F.when(~F.col("broken"), F.col("header")).alias("header"),
    )
    return UnpackedLogs(listed, log_files, lines.where(F.col("row_no") >= 0))


def ingest_uploads(spark: SparkSession, uploads: DataFrame, store: str) -> None:
    """Merge the readings of uploaded archives into `store`, with an audit row per log member.

    An archive that is merged again replaces what it left before. An unreadable one adds no
    readings and is listed by `unreadable_archives`; so are the others' members by their audit.
    """
    logs = unpack(uploads)
    log_files = stored(logs.log_files, "unpacked-files")
    readings_store.merge(spark, log_files, logs.log_rows, store)
    log_files.select("file_id", "archive_id", "member_path").write.mode("append").parquet(f"{store}/uploaded_files")
    logs.archives.write.mode("append").parquet(f"{store}/archives")


def unreadable_archives(spark: SparkSession, store: str) -> DataFrame:
    """Each uploaded archive that could not be read, with its problem."""
    return readings_store.read_or_empty(spark, f"{store}/archives", ARCHIVES_SCHEMA).where("problem is not null").drop("members").distinct()


def _by_member(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """`rows` with the archive and path of each member in place of `file_id`."""
    files = readings_store.read_or_empty(spark, f"{store}/uploaded_files", FILES_SCHEMA).distinct()
    files = broadcast_if(files, row_bound(files))
    return rows.join(files, "file_id").select("archive_id", "member_path", *[c for c in rows.columns if c != "file_id"])


def uploaded_readings(spark: SparkSession, store: str) -> DataFrame:
    """The current readings of all uploaded archives."""
    return _by_member(spark, store, readings_store.read_readings(spark, store))


def uploaded_audit(spark: SparkSession, store: str) -> DataFrame:
    """The current audit of every log member of all uploaded archives."""
    return _by_member(spark, store, readings_store.read_audit(spark, store))
