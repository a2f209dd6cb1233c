"""Reports over the steady-zone table: filters, ordering, display columns, summaries.

The comparison report puts zones of equal diameter next to each other across
machines; the below-target report keeps the zones whose dominant whole RPM is
strictly under the compound's target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linescope.functions import labels
from linescope.functions.text import compound_key
from linescope.operators.targets import clean_edited_targets
from linescope.session import broadcast_if, row_bound, stored

REPORT_ORDER = ("int_diameter", "machine", "dominant_rpm", "file_id", "zone_id")
# The five duration columns of the report and the window behind each.
DURATION_MEASURES = (
    ("diameter_duration", "zone_start", "zone_end"),
    ("rpm_duration", "rpm_start", "rpm_end"),
    ("speed_duration", "speed_start", "speed_end"),
    ("duration_hours_minutes", "zone_start", "zone_end"),
    ("duration_minutes", "zone_start", "zone_end"),
)


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order `order` (which must be unique).

    A range-partitioned sort spreads the rows over tasks; each row's index within its
    sorted partition comes from `monotonically_increasing_id`, and partition offsets
    are a running sum over the per-partition counts, a table with one row per task.
    No step gathers the rows into one task. The sorted rows are written once and both the
    counts and the positions come from that copy: a second sort could cut its partitions
    elsewhere.
    """
    ids = stored(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "sorted-rows")
    ids = ids.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_idx", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return ids.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_idx") + 1).cast("long").alias(name), *df.columns
    )


def report_columns(zones: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fifteen display columns of every zone, after the columns in `keep`, `file_id` and `zone_id`."""
    return zones.select(
        *keep,
        "file_id", "zone_id", "machine", "operator", "compound",
        F.col("int_diameter").alias("diameter"),
        labels.row_count_label(F.col("running_rows")).alias("diameter_duration"),
        F.col("dominant_rpm").alias("rpm"),
        labels.target_label(F.col("target_rpm")).alias("target_screw_rpm"),
        labels.row_count_label(F.col("rpm_rows")).alias("rpm_duration"),
        F.col("dominant_speed").alias("speed"),
        labels.row_count_label(F.col("speed_rows")).alias("speed_duration"),
        "thickness",
        labels.wall_clock_text(F.col("zone_start")).alias("start_date_time"),
        labels.wall_clock_text(F.col("zone_end")).alias("end_date_time"),
        labels.duration_hm(F.col("running_seconds")).alias("duration_hours_minutes"),
        labels.duration_minutes(F.col("running_seconds")).alias("duration_minutes"),
    )


def date_bounds(zones: DataFrame) -> DataFrame:
    """Default report range: earliest production day and latest production day + 1."""
    return zones.agg(
        F.min("production_date").alias("date_from"),
        F.date_add(F.max("production_date"), 1).alias("date_to"),
    )


def machine_list(zones: DataFrame) -> DataFrame:
    """Distinct machines with a steady zone, ranked in code-point order."""
    return with_positions(zones.select("machine").distinct(), ["machine"], "rank").select("rank", "machine")


def in_date_range(date_from: dt.date | str | Column, date_to: dt.date | str | Column) -> Column:
    """Zone starts between 00:00:00 on `date_from` and 23:59:59 on `date_to` (calendar time)."""
    lo = F.to_timestamp_ntz(F.concat(F.lit(date_from).cast("date").cast("string"), F.lit(" 00:00:00")))
    hi = F.to_timestamp_ntz(F.concat(F.lit(date_to).cast("date").cast("string"), F.lit(" 23:59:59")))
    return (F.col("zone_start") >= lo) & (F.col("zone_start") <= hi)


def filter_date_range(zones: DataFrame, date_from, date_to) -> DataFrame:
    """Keep zones whose calendar start lies in the range; readings are never cut."""
    return zones.filter(in_date_range(date_from, date_to))


def filter_machines(zones: DataFrame, machines: Sequence[str] | None) -> DataFrame:
    """Keep zones of the chosen machines (exact text); None keeps all, [] keeps none."""
    if machines is None:
        return zones
    if len(machines) == 0:
        return zones.limit(0)
    return zones.filter(F.col("machine").isin(list(machines)))


def selected_zones(zones: DataFrame, date_from=None, date_to=None, machines=None) -> DataFrame:
    """Zones in a date range and machine set; missing dates default to the date bounds."""
    # The default range, from the earliest production day to the latest one plus a
    # day, holds every zone start: a start's production day is its date or the day
    # before. So a missing bound needs no filter on that side.
    z = zones
    if date_from is not None:
        lo = F.to_timestamp_ntz(F.concat(F.lit(date_from).cast("date").cast("string"), F.lit(" 00:00:00")))
        z = z.filter(F.col("zone_start") >= lo)
    if date_to is not None:
        hi = F.to_timestamp_ntz(F.concat(F.lit(date_to).cast("date").cast("string"), F.lit(" 23:59:59")))
        z = z.filter(F.col("zone_start") <= hi)
    return filter_machines(z, machines)


def comparison_report(zones: DataFrame, date_from=None, date_to=None, machines=None) -> DataFrame:
    """Zones in range, ordered by diameter, machine and RPM, with the display columns."""
    return report_columns(with_positions(selected_zones(zones, date_from, date_to, machines), REPORT_ORDER), ["position"])


def is_below_target() -> Column:
    return F.col("target_rpm").isNotNull() & (F.col("dominant_rpm") < F.col("target_rpm"))


def below_target_report(zones: DataFrame, date_from=None, date_to=None, machines=None) -> DataFrame:
    """Rows of the comparison report whose dominant whole RPM is strictly below target."""
    kept = selected_zones(zones, date_from, date_to, machines).filter(is_below_target())
    return report_columns(with_positions(kept, REPORT_ORDER), ["position"])


def duration_windows(zones: DataFrame) -> DataFrame:
    """Five rows per zone: each duration column's text and the time window behind it."""
    shown = report_columns(zones, ["zone_start", "zone_end", "rpm_start", "rpm_end", "speed_start", "speed_end"])
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"), F.col(m).alias("value"),
                F.col(s).alias("window_start"), F.col(e).alias("window_end"),
            )
            for m, s, e in DURATION_MEASURES
        ]
    )
    return shown.select("file_id", "zone_id", F.inline(entries))


def machine_daily_runtime(zones: DataFrame) -> DataFrame:
    """Per machine and production day of zone start: zones, runtimes, zones below target."""
    return zones.groupBy("machine", "production_date").agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum("running_seconds").alias("running_seconds"),
        F.sum("speed_seconds").alias("speed_seconds"),
        F.count_if(is_below_target()).alias("below_target"),
    )


def archive_daily_runtime(zones: DataFrame, log_files: DataFrame) -> DataFrame:
    """What the zones of each archive's own files add to every machine day."""
    members = log_files.select("file_id", "archive")
    uploads = log_files.groupBy("archive").agg(F.max("uploaded_at").alias("uploaded_at"))
    added = (
        zones.join(broadcast_if(members, row_bound(members)), "file_id")
        .groupBy("archive", "machine", "production_date")
        .agg(F.count(F.lit(1)).alias("zones"), F.sum("running_seconds").alias("seconds"))
    )
    return added.join(uploads, "archive").select("archive", "machine", "production_date", "uploaded_at", "zones", "seconds")


def daily_runtime_restatements(added: DataFrame) -> DataFrame:
    """The totals of each machine day before and after every archive that added to it, in order of upload.

    `added` comes from `archive_daily_runtime`. A window holds one row per archive with zones of
    that machine and day.
    """
    w = Window.partitionBy("machine", "production_date").orderBy("uploaded_at", "archive")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    zones_before = F.coalesce(F.sum("zones").over(earlier), F.lit(0))
    return added.select(
        "archive", "machine", "production_date", "uploaded_at",
        zones_before.alias("zones_before"),
        F.coalesce(F.sum("seconds").over(earlier), F.lit(0.0)).alias("seconds_before"),
        F.sum("zones").over(so_far).alias("zones_after"),
        F.sum("seconds").over(so_far).alias("seconds_after"),
        (zones_before > 0).alias("restated"),
    )


def compound_target_attainment(zones: DataFrame, targets: DataFrame) -> DataFrame:
    """Per compound key: zones below, at and above target, and zones without one."""
    has = F.col("target_rpm").isNotNull()
    per_key = zones.groupBy(compound_key(F.col("compound")).alias("compound_key")).agg(
        F.count(F.lit(1)).alias("zones"),
        F.count_if(has & (F.col("dominant_rpm") < F.col("target_rpm"))).alias("below"),
        F.count_if(has & (F.col("dominant_rpm") == F.col("target_rpm"))).alias("at"),
        F.count_if(has & (F.col("dominant_rpm") > F.col("target_rpm"))).alias("above"),
        F.count_if(~has).alias("no_target"),
    )
    t = targets.select("compound_key", "target_rpm")
    t = broadcast_if(t, row_bound(t))
    return per_key.join(t, "compound_key", "left").select(
        "compound_key", "target_rpm", "zones", "below", "at", "above", "no_target"
    )


def diameter_cross_machine(zones: DataFrame) -> DataFrame:
    """Per whole diameter and machine: zones, RPM and speed ranges, running time."""
    return zones.groupBy("int_diameter", "machine").agg(
        F.count(F.lit(1)).alias("zones"),
        F.min("dominant_rpm").alias("min_rpm"),
        F.max("dominant_rpm").alias("max_rpm"),
        F.min("dominant_speed").alias("min_speed"),
        F.max("dominant_speed").alias("max_speed"),
        F.sum("running_seconds").alias("running_seconds"),
    )


def operator_zone_summary(zones: DataFrame) -> DataFrame:
    """Per operator (exact text): zones, distinct machines, running time, zones below target."""
    return zones.groupBy("operator").agg(
        F.count(F.lit(1)).alias("zones"),
        F.count_distinct("machine").alias("machines"),
        F.sum("running_seconds").alias("running_seconds"),
        F.count_if(is_below_target()).alias("below_target"),
    )


def archive_arrival_latency(log_files: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per archive, the seconds from the end of its last production day to its upload.

    Negative when the upload came before that day had ended, at 06:00 on the next calendar
    day; null for an archive without accepted readings.
    """
    uploads = log_files.groupBy("archive").agg(F.max("uploaded_at").alias("uploaded_at"))
    last = F.max(F.when(F.col("reason").isNull(), F.array_max("dates"))).alias("last_production_date")
    days = verdicts.groupBy("archive").agg(last)
    day_end = F.timestamp_add("HOUR", F.lit(30), F.col("last_production_date").cast("timestamp_ntz"))
    delay = F.timestamp_diff("MICROSECOND", day_end, F.col("uploaded_at")) / F.lit(1_000_000.0)
    return uploads.join(days, "archive", "left").select("archive", "uploaded_at", "last_production_date", delay.alias("delay_seconds"))


def changeover_times(zones: DataFrame) -> DataFrame:
    """Each change from one steady zone of a file to the next: the settings that differ and the time between.

    The window over a file holds one row per steady zone. Each of those ran for over twenty
    minutes, so even a file that never ends has few.
    """
    w = Window.partitionBy("file_id").orderBy("zone_id")
    settings = {"compound": "compound", "diameter": "int_diameter", "operator": "operator", "thickness": "thickness"}
    later = F.lead(F.struct("zone_id", "zone_start", *settings.values())).over(w)
    pairs = zones.withColumn("next", later).filter(F.col("next").isNotNull())
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"next.{c}")), F.lit(name)) for name, c in settings.items()]
    pause = F.timestamp_diff("MICROSECOND", F.col("zone_end"), F.col("next.zone_start")) / F.lit(1_000_000.0)
    return pairs.select(
        "file_id", F.col("zone_id").alias("from_zone_id"), F.col("next.zone_id").alias("to_zone_id"), "machine",
        F.col("compound").alias("from_compound"), F.col("next.compound").alias("to_compound"),
        F.col("int_diameter").alias("from_diameter"), F.col("next.int_diameter").alias("to_diameter"),
        F.array_compact(F.array(*changed)).alias("changed"), pause.alias("change_seconds"),
    )


def best_settings(zones: DataFrame) -> DataFrame:
    """Per product (compound, diameter and thickness), the zone that held the highest steady speed.

    Ties go to the longer time at that speed, then to the lower file and zone number.
    """
    order = F.struct("dominant_speed", "speed_seconds", -F.col("file_id"), -F.col("zone_id"))
    best = F.max_by(F.struct("machine", "dominant_rpm", "dominant_speed", "speed_seconds", "file_id", "zone_id"), order)
    product = (compound_key(F.col("compound")).alias("compound_key"), "int_diameter", "thickness")
    per_machine = zones.groupBy(*product, "machine").agg(
        best.alias("best"), F.count(F.lit(1)).alias("zones")
    )
    again = F.struct("best.dominant_speed", "best.speed_seconds", -F.col("best.file_id"), -F.col("best.zone_id"))
    return (
        per_machine.groupBy("compound_key", "int_diameter", "thickness")
        .agg(F.max_by("best", again).alias("best"), F.sum("zones").alias("zones"), F.count("machine").alias("machines"))
        .select("compound_key", "int_diameter", "thickness", "best.*", "zones", "machines")
    )


def zones_by_target_in_force(zones: DataFrame, master_keys: DataFrame, edits: DataFrame) -> DataFrame:
    """Every zone against the target that was in force when it started.

    A save of the editing grid replaces the whole master from its time on; before the first
    one, the stored master (`master_keys`, one row per compound key) holds. Each save is
    listed under every day it was in force on, so zones find theirs by an equal day.
    `zones` is read twice and should be a written table.
    """
    saves = edits.groupBy("edit_id").agg(F.max("saved_at").alias("since"))
    # Saves are few: one per click of the save button.
    until = F.lead("since").over(Window.orderBy("since", "edit_id"))
    last_day = F.broadcast(zones.agg(F.to_date(F.max("zone_start")).alias("last_day")))
    spans = saves.withColumn("until", until).join(last_day, F.to_date("since") <= F.col("last_day"))
    end = F.least(F.to_date("until"), F.col("last_day"))  # the least of the two skips a missing `until`
    days = spans.select("edit_id", "since", "until", F.explode(F.sequence(F.to_date("since"), end)).alias("day"))
    z = zones.select(
        "file_id", "zone_id", "machine", "compound", "zone_start", "dominant_rpm",
        compound_key(F.col("compound")).alias("compound_key"),
    )
    days = days.withColumnRenamed("day", "save_day")
    in_force = (
        (F.to_date(z["zone_start"]) == F.col("save_day"))
        & (z["zone_start"] >= F.col("since"))
        & (F.col("until").isNull() | (z["zone_start"] < F.col("until")))
    )
    z = z.join(broadcast_if(days, row_bound(days)), in_force, "left").drop("since", "until", "save_day")
    rows = clean_edited_targets(edits).groupBy("edit_id", compound_key(F.col("compound")).alias("compound_key"))
    saved = rows.agg(F.max_by("target_rpm", "new_position").alias("saved_rpm"))
    master = master_keys.select("compound_key", F.col("target_rpm").alias("master_rpm"))
    z = z.join(broadcast_if(saved, row_bound(saved)), ["edit_id", "compound_key"], "left")
    z = z.join(broadcast_if(master, row_bound(master)), "compound_key", "left")
    target = F.when(F.col("edit_id").isNull(), F.col("master_rpm")).otherwise(F.col("saved_rpm"))
    return z.withColumn("target_rpm", target).select(
        "file_id", "zone_id", "machine", "compound", "zone_start", "dominant_rpm", "edit_id", "target_rpm",
        F.coalesce(F.col("dominant_rpm") < F.col("target_rpm"), F.lit(False)).alias("below"),
    )
