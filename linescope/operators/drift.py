"""Where a setting leaves its usual value within a steady zone, by cumulative sums."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linescope.operators.zones import DEFAULT_PARAMS, ZoneParams, steady_zones, subset_readings
from linescope.session import stored

#: What is followed in each zone, in the order of the sums below.
KINDS = (("rpm", "up"), ("rpm", "down"), ("speed", "up"), ("speed", "down"))
BLOCK = ("file_id", "zone_id", "block")


@dataclass(frozen=True)
class DriftParams:
    slack: int = 1  # a reading this far from the usual value, or nearer, doesn't add to a sum
    limit: int = 20  # a drift's sum must exceed this somewhere
    block_rows: int = 4096  # readings of one zone that are put in order together


def _paths(rows: DataFrame, params: DriftParams) -> DataFrame:
    """For each reading and kind the plain sum `path` of its block so far, and the `low` point of that sum."""
    steps = F.array(*(sign * F.col(c) - params.slack for c in ("off_rpm", "off_speed") for sign in (1, -1)))
    so_far = Window.partitionBy(*BLOCK, "kind").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    stepped = rows.select("*", F.posexplode(steps).alias("kind", "step"))
    return stepped.withColumn("path", F.sum("step").over(so_far)).withColumn("low", F.min("path").over(so_far))


def _carried(rows: DataFrame, params: DriftParams) -> DataFrame:
    """For each block the four sums that the readings before it lead to, as `carried`.

    A sum that never falls below 0 is the plain sum less its lowest point so far, or less 0. Both combine
    from block to block, so this sees one row per block and kind.
    """
    zone = Window.partitionBy("file_id", "zone_id", "kind").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _paths(rows, params).groupBy(*BLOCK, "kind").agg(F.sum("step").alias("total"), F.min("path").alias("low"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum("total").over(zone), F.lit(0)))
    lowest = F.least(F.lit(0), F.coalesce(F.min(F.col("before") + F.col("low")).over(zone), F.lit(0)))
    sums = blocks.select(*BLOCK, "kind", (F.col("before") - lowest).alias("sum"))
    return sums.groupBy(*BLOCK).agg(F.sort_array(F.collect_list(F.struct("kind", "sum")))["sum"].alias("carried"))


def drifts(rows: DataFrame, params: DriftParams | None = None) -> DataFrame:
    """The drifts in readings that lie `off_rpm` and `off_speed` from what is usual in their zone.

    For each measure and direction a sum starts at 0 in every zone. Each reading adds how far it is off in
    that direction, less the slack, and the sum never falls below 0. A drift is a stretch of readings with
    a sum above 0 that exceeds the limit somewhere. `rows` also has `file_id`, `zone_id`, `seq`, `row_no` and `ts`.

    Zones are cut into blocks of readings, so that a long one is shared by many tasks. Only stretches that
    exceed the limit or reach over an edge of their block are put together per zone.
    """
    params = params or DriftParams()
    rows = rows.withColumn("block", F.floor(F.col("seq") / params.block_rows))
    begun = rows.join(_carried(rows, params), [*BLOCK])
    carried = F.col("carried")[F.col("kind")]
    total = F.greatest(carried + F.col("path"), F.col("path") - F.col("low"))
    in_block = Window.partitionBy(*BLOCK, "kind").orderBy("seq")
    summed = (
        _paths(begun, params)
        .withColumn("sum", total)
        .withColumn("rest_at", F.max(F.when(F.col("sum") == 0, F.col("seq"))).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("goes_on", F.lead("seq").over(in_block).isNull())
        .withColumn("came_on", F.col("rest_at").isNull() & (carried > 0))
    )
    parts = summed.where("sum > 0").groupBy(*BLOCK, "kind", "rest_at", "came_on").agg(
        F.min(F.struct("seq", "row_no", "ts")).alias("first"),
        F.max(F.struct("sum", (-F.col("seq")).alias("earlier"), "ts")).alias("top"),
        F.max("goes_on").alias("goes_on"),
    )
    parts = parts.where(F.col("came_on") | F.col("goes_on") | (F.col("top.sum") > params.limit))
    in_zone = Window.partitionBy("file_id", "zone_id", "kind").orderBy("first.seq")
    whole = parts.withColumn("drift", F.sum((~F.col("came_on")).cast("long")).over(in_zone))
    found = whole.groupBy("file_id", "zone_id", "kind", "drift").agg(F.min("first").alias("first"), F.max("top").alias("top"))
    names = F.array(*(F.struct(F.lit(m).alias("measure"), F.lit(d).alias("direction")) for m, d in KINDS))[F.col("kind")]
    return found.where(F.col("top.sum") > params.limit).select(
        "file_id", "zone_id", names["measure"].alias("measure"), names["direction"].alias("direction"),
        F.col("first.row_no").alias("row_no"), F.col("first.ts").alias("drift_start"), F.col("top.ts").alias("drift_end"),
        F.col("top.sum").alias("peak"),
    )


def setting_drift(readings: DataFrame, params: DriftParams | None = None, zone_params: ZoneParams = DEFAULT_PARAMS) -> DataFrame:
    """The drifts of screw RPM and line speed among the running readings of all steady zones."""
    found = subset_readings(readings, zone_params)
    usual = steady_zones(found.measures, zone_params).select("file_id", "zone_id", "dominant_rpm", "dominant_speed")
    rows = found.rows.join(usual, ["file_id", "zone_id"]).select(
        "file_id", "zone_id", "seq", "row_no", "ts",
        (F.col("int_rpm") - F.col("dominant_rpm")).alias("off_rpm"), (F.col("int_speed") - F.col("dominant_speed")).alias("off_speed"),
    )
    return drifts(stored(rows, "readings-off-usual"), params)
