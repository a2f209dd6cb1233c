"""The whole line-log analysis as one plan, built on first use.

`LinePipeline` wires the operators together over a folder of landed tables. Each
property builds its DataFrame on first use and reuses it, so a caller asking for
several results gets plans that share their inputs. Building the zone results runs jobs
of its own, which write the summary of runs behind them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linescope.functions.timestamps import production_date
from linescope.operators import clean, ingest, reports, targets, zones
from linescope.session import COMPILED_METHOD, METHOD_BYTES, SCAN_BYTES, SMALL_SCAN, setting, stored
from linescope.sources import tables

ZONE_TABLE_COLUMNS = (
    "file_id", "zone_id", "machine", "operator", "compound", "thickness", "int_diameter",
    "zone_rows", "zone_start", "zone_end", "running_rows", "running_seconds", "dominant_rpm",
    "rpm_rows", "rpm_seconds", "rpm_start", "rpm_end", "dominant_speed", "speed_rows",
    "speed_seconds", "speed_start", "speed_end", "production_date", "target_rpm",
)


def steady_table(measures: DataFrame, params: zones.ZoneParams) -> DataFrame:
    """Steady zones with their production day."""
    steady = zones.steady_zones(measures, params)
    return steady.withColumn("production_date", production_date(F.col("zone_start"))).select(*ZONE_TABLE_COLUMNS[:-1])


def zone_table(measures: DataFrame, target_keys: DataFrame, params: zones.ZoneParams) -> DataFrame:
    """Steady zones with their production day and compound target."""
    return targets.join_targets(steady_table(measures, params), target_keys).select(*ZONE_TABLE_COLUMNS)


class LinePipeline:
    """Ingest, clean, segment and report the logs landed in one folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 params: zones.ZoneParams = zones.DEFAULT_PARAMS,
                 target_master: DataFrame | None = None,
                 log_files: DataFrame | None = None,
                 log_rows: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.params = params
        self._target_master = target_master
        self._log_files = log_files
        self._log_rows = log_rows

    # -- ingest -------------------------------------------------------------
    @cached_property
    def log_files(self) -> DataFrame:
        if self._log_files is not None:
            return self._log_files
        return tables.log_files(self.spark, self.folder)

    @cached_property
    def log_rows(self) -> DataFrame:
        if self._log_rows is not None:
            return self._log_rows
        return tables.log_rows(self.spark, self.folder)

    @cached_property
    def ingest(self) -> ingest.Ingest:
        with setting(self.spark, SCAN_BYTES, SMALL_SCAN):
            return ingest.parse_lines(self.log_files, self.log_rows)

    @cached_property
    def verdicts(self) -> DataFrame:
        return ingest.file_verdicts(self.ingest)

    @cached_property
    def parsed(self) -> ingest.Ingest:
        """The same ingest with its parsed lines written; parsing is most of the work on a line."""
        lines = self.ingest.lines.select(*ingest.PARSED_COLUMNS)
        with setting(self.spark, SCAN_BYTES, SMALL_SCAN), setting(self.spark, METHOD_BYTES, COMPILED_METHOD):
            return replace(self.ingest, lines=stored(lines, "parsed-lines"))

    def store_verdicts(self) -> None:
        """Write the parsed lines and the verdicts once, so that no later step parses a line again for them."""
        if "parsed" not in self.__dict__:
            self.verdicts = stored(ingest.file_verdicts(self.parsed), "file-verdicts")

    @cached_property
    def readings(self) -> DataFrame:
        self.store_verdicts()
        return clean.clean_readings(self.parsed, self.verdicts)

    # -- targets ------------------------------------------------------------
    @cached_property
    def target_master(self) -> DataFrame:
        if self._target_master is not None:
            return self._target_master
        return tables.target_master(self.spark, self.folder)

    @cached_property
    def loaded_targets(self) -> DataFrame:
        return targets.load_targets(self.target_master)

    @cached_property
    def target_keys(self) -> DataFrame:
        return targets.dedupe_targets(self.loaded_targets)

    # -- zones --------------------------------------------------------------
    @cached_property
    def zone_stats(self) -> zones.ZoneStats:
        return zones.zone_stats(self.readings, self.params)

    @cached_property
    def measures(self) -> DataFrame:
        return zones.zone_measures(self.zone_stats)

    @cached_property
    def zone_table(self) -> DataFrame:
        return zone_table(self.measures, self.target_keys, self.params)

    @cached_property
    def zoned_readings(self) -> DataFrame:
        rows, _ = zones.zoned_readings(self.readings, self.params)
        return rows

    # -- reports ------------------------------------------------------------
    def comparison_report(self, date_from=None, date_to=None, machines=None) -> DataFrame:
        return reports.comparison_report(self.zone_table, date_from, date_to, machines)

    def below_target_report(self, date_from=None, date_to=None, machines=None) -> DataFrame:
        return reports.below_target_report(self.zone_table, date_from, date_to, machines)
