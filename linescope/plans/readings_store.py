"""A store of readings, zones and file audits that stays current as logs arrive.

Every merge writes its files' readings, and on request their steady zones, as a new batch
of their own. Only then does it list those files as belonging to the batch, under a number
higher than any before. Readers take each file from the batch that lists it last. So a
merge may be repeated or stop half-way: it never doubles a file, and rows of an unlisted
batch are never read. A file that a later batch rejects, or stores under another machine,
loses its earlier rows. Nothing is ever overwritten or deleted.

Layout: `readings/batch=…/machine=…`, `zones/batch=…` and the list of files, `files`.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.operators import ingest
from linescope.operators.clean import READING_COLUMNS
from linescope.operators.zones import DEFAULT_PARAMS, ZoneParams
from linescope.plans.pipeline import LinePipeline, steady_table
from linescope.session import broadcast_if, row_bound
from linescope.sources import tables

READINGS_SCHEMA = (
    "file_id bigint, row_no bigint, ts timestamp_ntz, speed double, screw_rpm double, compound string, "
    "thickness double, diameter double, operator string, production_date date, int_diameter bigint, "
    "int_speed bigint, int_rpm bigint, machine string"
)
ZONES_SCHEMA = (
    "file_id bigint, zone_id bigint, machine string, operator string, compound string, thickness double, "
    "int_diameter bigint, zone_rows bigint, zone_start timestamp_ntz, zone_end timestamp_ntz, "
    "running_rows bigint, running_seconds double, dominant_rpm bigint, rpm_rows bigint, rpm_seconds double, "
    "rpm_start timestamp_ntz, rpm_end timestamp_ntz, dominant_speed bigint, speed_rows bigint, "
    "speed_seconds double, speed_start timestamp_ntz, speed_end timestamp_ntz, production_date date"
)
FILES_SCHEMA = (
    "file_id bigint, file_name string, ext string, status string, reason string, n_rows bigint, "
    "columns_found map<string,boolean>, production_dates array<date>, batch string, number bigint, through bigint"
)
AUDIT_COLUMNS = (
    "file_id", "file_name", "ext", "status", "reason", "n_rows", "columns_found", "production_dates",
)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`, or one without rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_by_machine(df: DataFrame, path: str) -> None:
    """Write a new table partitioned by machine; a machine's rows share few files, a busy one's several."""
    df.hint("rebalance", F.col("machine")).write.partitionBy("machine").parquet(path)


def read_by_machine(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read such a table back; a folder name cannot hold an empty machine, which returns as null."""
    return spark.read.schema(schema).parquet(path).withColumn("machine", F.coalesce("machine", F.lit("")))


def merge(
    spark: SparkSession,
    log_files: DataFrame,
    log_rows: DataFrame,
    store: str,
    through: int | None = None,
    with_zones: bool = False,
    params: ZoneParams = DEFAULT_PARAMS,
) -> None:
    """Replace all that is stored of the members in `log_files` by what `log_rows` says now.

    `log_rows` must hold every line of those members. `through` is the caller's own mark of
    how far its input went, and is stored with each file.
    """
    p = LinePipeline(spark, log_files=log_files, log_rows=log_rows, params=params)
    p.store_verdicts()
    batch = uuid.uuid4().hex
    readings_path = f"{store}/readings/batch={batch}"
    write_by_machine(p.readings.select(*READING_COLUMNS), readings_path)
    if with_zones:
        p.readings = read_by_machine(spark, readings_path, READINGS_SCHEMA)
        steady_table(p.measures, params).write.parquet(f"{store}/zones/batch={batch}")
    latest = read_or_empty(spark, f"{store}/files", FILES_SCHEMA).agg(F.max("number")).first()[0]
    ingest.file_audit(p.verdicts).select(
        *AUDIT_COLUMNS,
        F.lit(batch).alias("batch"),
        F.lit((latest or 0) + 1).cast("long").alias("number"),
        F.lit(through).cast("long").alias("through"),
    ).write.mode("append").parquet(f"{store}/files")


def current_files(spark: SparkSession, store: str) -> DataFrame:
    """Each file as its latest batch lists it."""
    files = read_or_empty(spark, f"{store}/files", FILES_SCHEMA)
    last = F.max_by(F.struct(*files.columns), F.struct("number", "batch"))
    return files.groupBy("file_id").agg(last.alias("f")).select("f.*")


def read_audit(spark: SparkSession, store: str) -> DataFrame:
    return current_files(spark, store).select(*AUDIT_COLUMNS)


def _current(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    files = current_files(spark, store).filter(F.col("status") == ingest.STATUS_READ).select("file_id", "batch")
    files = broadcast_if(files, row_bound(files))
    return read_or_empty(spark, f"{store}/{name}", f"{schema}, batch string").join(
        files, ["file_id", "batch"], "left_semi"
    )


def read_readings(spark: SparkSession, store: str) -> DataFrame:
    """The current readings of all files."""
    rows = _current(spark, store, "readings", READINGS_SCHEMA)
    return rows.withColumn("machine", F.coalesce("machine", F.lit(""))).select(*READING_COLUMNS)


def read_zones(spark: SparkSession, store: str) -> DataFrame:
    """The current steady zones of all files, without targets."""
    return _current(spark, store, "zones", ZONES_SCHEMA).drop("batch")


def merge_archives(spark: SparkSession, folder: str, store: str, lines: str, deliveries: int = 3) -> None:
    """Merge all landed archives in order of upload, in about `deliveries` batches.

    The lines are first dealt by delivery into the new folder `lines`, so that each merge
    reads its own and the landed table is read once, however many deliveries there are.
    """
    files = tables.log_files(spark, folder)
    day = F.unix_date(F.to_date("uploaded_at"))
    shares = [i / deliveries for i in range(1, deliveries)]
    edges = sorted(set(files.agg(F.percentile_approx(day, shares)).first()[0] or [])) if shares else []
    delivery = F.lit(0)
    for edge in edges:
        delivery = delivery + (day > edge).cast("int")
    files = files.withColumn("delivery", delivery)
    listed = broadcast_if(files.select("file_id", "delivery"), row_bound(files))
    tables.log_rows(spark, folder).join(listed, "file_id").write.partitionBy("delivery").parquet(lines)
    dealt = spark.read.schema(f"{tables.LOG_ROWS_SCHEMA}, delivery int").parquet(lines)
    for i in range(len(edges) + 1):
        mine = F.col("delivery") == i
        merge(spark, files.filter(mine).drop("delivery"), dealt.filter(mine).drop("delivery"), store)
