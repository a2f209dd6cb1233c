"""How long each machine ran, stood idle or was not logged, per production day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linescope.functions.timestamps import from_micros, micros
from linescope.operators.zones import is_running
from linescope.session import stored

DAY_SECONDS = 86400
SECOND = 1_000_000

# The same result from `readings`, for checking: every stretch between two edges of the day's
# intervals is looked up in all of them. Takes the cap on a reading's time as 300 seconds.
MACHINE_UTILISATION_SQL = """
WITH held AS (
  SELECT machine, ts AS a, CASE WHEN later - ts <= INTERVAL 300 SECOND THEN later ELSE ts END AS b, running
  FROM (SELECT machine, ts, coalesce(diameter > 0 AND speed > 0 AND screw_rpm > 0, false) AS running,
               lead(ts) OVER (PARTITION BY file_id ORDER BY ts, row_no) AS later
        FROM readings) r
),
days AS (
  SELECT DISTINCT machine, production_date, production_date + INTERVAL 6 HOUR AS a, production_date + INTERVAL 30 HOUR AS b
  FROM readings
),
parts AS (
  SELECT machine, production_date, greatest(h.a, d.a) AS a, least(h.b, d.b) AS b, running
  FROM days d JOIN held h USING (machine) WHERE h.a < d.b AND h.b > d.a AND h.b > h.a
),
edges AS (
  SELECT machine, production_date, a AS t FROM parts UNION SELECT machine, production_date, b FROM parts
),
stretches AS (
  SELECT machine, production_date, t AS a, lead(t) OVER (PARTITION BY machine, production_date ORDER BY t) AS b FROM edges
),
states AS (
  SELECT s.machine, s.production_date, s.a, s.b, bool_or(running) AS running
  FROM stretches s JOIN parts p ON p.machine = s.machine AND p.production_date = s.production_date AND p.a <= s.a AND p.b >= s.b
  GROUP BY ALL
),
sums AS (
  SELECT machine, production_date, coalesce(sum(seconds) FILTER (running), 0) AS running, coalesce(sum(seconds) FILTER (NOT running), 0) AS idle
  FROM days LEFT JOIN (SELECT machine, production_date, running, epoch(b) - epoch(a) AS seconds FROM states) s USING (machine, production_date)
  GROUP BY ALL
)
SELECT machine, production_date, running AS running_seconds, idle AS idle_seconds, 86400 - running - idle AS unlogged_seconds FROM sums
"""


def _day_start(day: Column) -> Column:
    """Microseconds of 06:00 on `day`, where a production day begins."""
    return (F.unix_date(day).cast("long") * DAY_SECONDS + 6 * 3600) * SECOND


def held_spans(readings: DataFrame, cap_seconds: int = 300) -> DataFrame:
    """Per file and production day, the spans over which it says that its machine runs or stands idle.

    A reading holds until the next one of its file, or for no time if that is more than
    `cap_seconds` away. The work is cut by day, so that no file is one task; the readings of a
    day's first minutes also close the day before. Neighbouring readings that say the same become
    one span, so later steps see changes rather than readings.
    """
    cap = cap_seconds * SECOND
    r = readings.select(
        "machine", "file_id", "row_no", micros(F.col("ts")).alias("start"), "production_date",
        is_running().alias("running"), F.lit(False).alias("ahead"),
    )
    early = r.where(F.col("start") - _day_start(F.col("production_date")) < cap)
    ahead = early.withColumn("production_date", F.date_sub("production_date", 1)).withColumn("ahead", F.lit(True))
    w = Window.partitionBy("file_id", "production_date").orderBy("start", "row_no")
    later = F.lead("start").over(w)
    held = r.unionByName(ahead).withColumn("end", F.when(later - F.col("start") <= cap, later).otherwise(F.col("start")))
    new = F.coalesce((F.lag("end").over(w) < F.col("start")) | (F.lag("running").over(w) != F.col("running")), F.lit(True))
    spans = held.withColumn("new", new.cast("long")).withColumn("span", F.sum("new").over(w)).where(~F.col("ahead"))
    return spans.groupBy("file_id", "production_date", "machine", "span", "running").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def _daily_spans(readings: DataFrame, cap_seconds: int) -> DataFrame:
    """`held_spans` cut at 06:00: `machine`, `running`, `production_date`, `start` and `end`."""
    edge = _day_start(F.date_add("production_date", 1))
    same_day = F.struct("production_date", "start", F.least("end", edge).alias("end"))
    next_day = F.struct(F.date_add("production_date", 1).alias("production_date"), edge.alias("start"), "end")
    cut = F.inline(F.when(F.col("end") > edge, F.array(same_day, next_day)).otherwise(F.array(same_day)))
    return held_spans(readings, cap_seconds).select("machine", "running", cut)


def machine_utilisation(readings: DataFrame, cap_seconds: int = 300) -> DataFrame:
    """Running, idle and unlogged seconds of every machine and production day with a reading.

    A moment counts as running if any file of the machine says so, else as idle if any says so.
    Overlapping logs, or one delivered twice, count once. The three times sum to a whole day.
    """
    spans = _daily_spans(readings, cap_seconds)
    # Running spans count twice: towards the running time and towards the logged time.
    kinds = spans.select("machine", "production_date", "start", "end", F.explode(F.when(F.col("running"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("running"))
    # Copies of a log share their starts and meet here, before the sweep.
    longest = kinds.groupBy("machine", "production_date", "running", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("machine", "production_date", "running").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), "start")))
    sums = longest.withColumn("fresh", fresh).groupBy("machine", "production_date").agg(
        F.coalesce(F.sum(F.when(F.col("running"), F.col("fresh"))), F.lit(0)).alias("running"),
        F.coalesce(F.sum(F.when(~F.col("running"), F.col("fresh"))), F.lit(0)).alias("logged"),
    )
    return sums.select(
        "machine", "production_date",
        (F.col("running") / SECOND).alias("running_seconds"),
        ((F.col("logged") - F.col("running")) / SECOND).alias("idle_seconds"),
        (DAY_SECONDS - F.col("logged") / SECOND).alias("unlogged_seconds"),
    )


def line_stops(readings: DataFrame, cap_seconds: int = 300) -> DataFrame:
    """Every standstill of every machine, and whether the machine ran right after it.

    A stop is a longest stretch in which some file of the machine says that it is idle and none that
    it runs. Each production day is swept on its own, counting the files that say either. Only what
    touches 06:00 is then put together over the days, a few rows a day, so no machine is one task.
    """
    runs = F.col("running").cast("int")
    ends = F.array(*(F.struct(F.col(c).alias("at"), (sign * runs).alias("run"), F.lit(sign).alias("logged")) for c, sign in (("start", 1), ("end", -1))))
    edges = _daily_spans(readings, cap_seconds).where(F.col("start") < F.col("end")).select("machine", "production_date", F.inline(ends))
    edges = edges.groupBy("machine", "production_date", "at").agg(F.sum("run").alias("run"), F.sum("logged").alias("logged"))
    day = Window.partitionBy("machine", "production_date").orderBy("at")
    state = F.when(F.sum("run").over(day) > 0, "running").when(F.sum("logged").over(day) > 0, "idle").otherwise("unlogged")
    changes = edges.withColumn("state", state).withColumn("before", F.lag("state").over(day)).where("before IS NULL OR before <> state")
    stretches = changes.select(
        "machine", "state", F.col("at").alias("start"), F.lead("at").over(day).alias("end"), (F.lead("state").over(day) == "running").alias("resumed"),
        (F.col("at") == _day_start(F.col("production_date"))).alias("from_edge"),
        (F.lead("at").over(day) == _day_start(F.date_add("production_date", 1))).alias("to_edge"),
    )
    stretches = stored(stretches, "machine-states")
    idle = F.col("state") == "idle"
    inside = stretches.where(idle & ~F.col("from_edge") & ~F.col("to_edge")).select("machine", "start", "end", "resumed")

    in_order = Window.partitionBy("machine").orderBy("start")
    follows = F.lead("start").over(in_order) == F.col("end")
    goes_on = (F.lag("state").over(in_order) == "idle") & (F.lag("end").over(in_order) == F.col("start"))
    at_edges = stretches.where((idle & (F.col("from_edge") | F.col("to_edge"))) | ((F.col("state") == "running") & F.col("from_edge")))
    resumed = F.when(F.col("to_edge"), F.coalesce(follows & (F.lead("state").over(in_order) == "running"), F.lit(False))).otherwise(F.col("resumed"))
    pieces = at_edges.select("machine", "state", "start", "end", resumed.alias("resumed"), F.coalesce(goes_on, F.lit(False)).alias("goes_on")).where(idle)
    numbered = pieces.withColumn("stop", F.sum((~F.col("goes_on")).cast("long")).over(in_order))
    over_edges = numbered.groupBy("machine", "stop").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max_by("resumed", "start").alias("resumed"))
    return inside.unionByName(over_edges.drop("stop")).select(
        "machine", from_micros(F.col("start")).alias("stop_start"), from_micros(F.col("end")).alias("stop_end"),
        ((F.col("end") - F.col("start")) / SECOND).alias("stop_seconds"), "resumed",
    )
