"""Logs that were delivered more than once, wholly or in part, found by the readings they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.session import stored

#: What makes two readings the same; names, machines and line numbers don't.
READING_VALUES = ("ts", "speed", "screw_rpm", "compound", "thickness", "diameter", "operator")

# The same result from a view `readings` with a column `log`, for checking.
SHARED_READINGS_SQL = """
WITH r AS (SELECT DISTINCT log, ts, speed, screw_rpm, compound, thickness, diameter, operator FROM readings),
n AS (SELECT log, count(*) AS readings FROM r GROUP BY log),
s AS (
  SELECT a.log, b.log AS other_log, count(*) AS shared
  FROM r a JOIN r b ON a.log < b.log AND a.ts = b.ts AND a.speed IS NOT DISTINCT FROM b.speed
    AND a.screw_rpm IS NOT DISTINCT FROM b.screw_rpm AND a.compound IS NOT DISTINCT FROM b.compound
    AND a.thickness IS NOT DISTINCT FROM b.thickness AND a.diameter IS NOT DISTINCT FROM b.diameter
    AND a.operator IS NOT DISTINCT FROM b.operator
  GROUP BY ALL
)
SELECT s.log, other_log, x.readings, y.readings, shared FROM s JOIN n x ON x.log = s.log JOIN n y ON y.log = other_log
"""


def shared_readings(readings: DataFrame) -> DataFrame:
    """Every pair of logs with a reading in common, and how many each has and both share.

    `readings` names its log in the column `log`. Readings are gathered by value, each with the set
    of logs that hold it. Copied logs hold thousands of readings in the same set, so the sets are
    counted before any pair is made: pairs arise per set, never per reading.
    """
    holders = readings.groupBy(*READING_VALUES).agg(F.array_sort(F.collect_set("log")).alias("logs"))
    sets = stored(holders.groupBy("logs").agg(F.count(F.lit(1)).alias("readings")), "reading-holders")
    each = sets.select(F.explode("logs").alias("log"), "readings").groupBy("log").agg(F.sum("readings").alias("log_readings"))
    later = F.expr("slice(logs, place + 2, size(logs))")
    pairs = sets.where(F.size("logs") > 1).select("*", F.posexplode("logs").alias("place", "log")).select(
        "log", F.explode(later).alias("other_log"), "readings"
    )
    shared = pairs.groupBy("log", "other_log").agg(F.sum("readings").alias("shared_readings"))
    others = each.select(F.col("log").alias("other_log"), F.col("log_readings").alias("other_readings"))
    return shared.join(each, "log").join(others, "other_log").select("log", "other_log", "log_readings", "other_readings", "shared_readings")
