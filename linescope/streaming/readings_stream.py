"""Continuous ingest of log lines with Structured Streaming.

Lines arrive in any order and batching. One bad line rejects its whole file, so a file is
published once all its lines are there: when as many distinct lines have arrived as its
sender declared, else when the input is drained. Lines that come later replace what was
published of their file, and of no other.

Under the output folder, `lines` keeps what arrived and `arrivals` counts it per file, both
by micro-batch; `store` is the readings store that readers see. A micro-batch that runs
again after a stop adds copies of its lines, which collapse when a file is published. The
stream's own checkpoint records which input was consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.operators import ingest, targets
from linescope.plans import readings_store
from linescope.plans.pipeline import ZONE_TABLE_COLUMNS
from linescope.session import broadcast_if, row_bound, stored
from linescope.sources import tables

ARRIVALS_SCHEMA = "file_id bigint, n_lines bigint, epoch bigint"


class LogStream:
    """One output folder and the landed tables that feed it."""

    def __init__(self, spark: SparkSession, folder: str, out: str, with_zones: bool = False,
                 files_per_batch: int = 1000):
        self.spark = spark
        self.folder = folder
        self.out = out
        self.store = f"{out}/store"
        self.with_zones = with_zones
        self.files_per_batch = files_per_batch

    def run(self) -> None:
        """Take in all lines that have landed since the last run, and publish their files."""
        source = (
            self.spark.readStream.schema(tables.LOG_ROWS_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            # The pattern finds a table that is one file as well as a folder of part files.
            .parquet(f"{self.folder.rstrip('/')}/{tables.LOG_ROWS}*")
        )
        query = (
            source.writeStream.foreachBatch(self.take_in)
            .option("checkpointLocation", f"{self.out}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.publish_rest()

    def take_in(self, batch: DataFrame, epoch: int) -> None:
        """Keep a micro-batch's lines and publish the files that they complete."""
        lines = f"{self.out}/lines/epoch={epoch}"
        batch.write.mode("append").parquet(lines)
        counts = self.spark.read.schema(tables.LOG_ROWS_SCHEMA).parquet(lines).groupBy("file_id")
        counts.agg(F.count_distinct("row_no").alias("n_lines")).write.mode("append").parquet(
            f"{self.out}/arrivals/epoch={epoch}"
        )
        declared = tables.log_line_counts(self.spark, self.folder).distinct().groupBy("file_id").agg(
            F.sum("line_count").alias("declared")
        )
        # The counts may hold copies of a line, so they only say which files can be complete.
        likely = self.arrivals().filter((F.col("last_epoch") == epoch)).join(declared, "file_id")
        likely = stored(likely.filter("n_lines >= declared").select("file_id", "declared"), "likely-files")
        exact = self.lines_of(likely).groupBy("file_id").agg(F.count_distinct("row_no").alias("n"))
        self.publish(exact.join(likely, "file_id").filter("n >= declared").select("file_id"), epoch)

    def arrivals(self) -> DataFrame:
        """Per file, at least the number of its distinct lines, and the last micro-batch with any."""
        counts = readings_store.read_or_empty(self.spark, f"{self.out}/arrivals", ARRIVALS_SCHEMA)
        once = counts.groupBy("file_id", "epoch").agg(F.max("n_lines").alias("n_lines"))
        return once.groupBy("file_id").agg(F.sum("n_lines").alias("n_lines"), F.max("epoch").alias("last_epoch"))

    def lines_of(self, files: DataFrame) -> DataFrame:
        lines = readings_store.read_or_empty(self.spark, f"{self.out}/lines", tables.LOG_ROWS_SCHEMA)
        ids = files.select("file_id")
        return lines.join(broadcast_if(ids, row_bound(ids)), "file_id", "left_semi")

    def publish(self, files: DataFrame, epoch: int) -> None:
        """Publish `files` from all of their lines up to the micro-batch `epoch`."""
        files = stored(files, "files-to-publish")
        if files.isEmpty():
            return
        members = tables.log_files(self.spark, self.folder).join(files, "file_id", "left_semi")
        lines = self.lines_of(files).dropDuplicates(["file_id", "row_no"])
        readings_store.merge(self.spark, members, lines, self.store, through=epoch, with_zones=self.with_zones)

    def publish_rest(self) -> None:
        """Publish files that were never published, or had lines since."""
        arrived = self.arrivals().select("file_id", "last_epoch")
        latest = arrived.agg(F.max("last_epoch")).first()[0]
        published = readings_store.current_files(self.spark, self.store).select("file_id", "through")
        rest = (
            ingest.log_members(tables.log_files(self.spark, self.folder)).select("file_id")
            .join(arrived, "file_id", "left")
            .join(published, "file_id", "left")
            .filter(F.col("through").isNull() | (F.col("last_epoch") > F.col("through")))
        )
        self.publish(rest.select("file_id"), -1 if latest is None else latest)

    def readings(self) -> DataFrame:
        return readings_store.read_readings(self.spark, self.store)

    def audit(self) -> DataFrame:
        return readings_store.read_audit(self.spark, self.store)

    def zone_table(self, target_master: DataFrame) -> DataFrame:
        """The published steady zones with the targets of `target_master`."""
        keys = targets.dedupe_targets(targets.load_targets(target_master))
        zones = readings_store.read_zones(self.spark, self.store)
        return targets.join_targets(zones, keys).select(*ZONE_TABLE_COLUMNS)
