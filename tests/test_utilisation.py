"""Machine time per production day: worked days, repeated logs and the check SQL."""

import datetime as dt

import duckdb

from linescope.operators.utilisation import MACHINE_UTILISATION_SQL, line_stops, machine_utilisation
from linescope.plans.pipeline import LinePipeline

SCHEMA = (
    "file_id long, machine string, row_no long, ts timestamp_ntz, production_date date, diameter double, speed double, screw_rpm double"
)
SIX = dt.datetime(2024, 1, 15, 6)


def _readings(spark, rows):
    """Readings from (file, machine, seconds after six o'clock, speed, diameter)."""
    out = []
    for i, (file_id, machine, offset, speed, diameter) in enumerate(rows):
        ts = SIX + dt.timedelta(seconds=offset)
        out.append((file_id, machine, i, ts, (ts - dt.timedelta(hours=6)).date(), diameter, speed, 50.0))
    return spark.createDataFrame(out, SCHEMA).repartition(3)


def _days(df):
    return {(r.machine, r.production_date.day): (r.running_seconds, r.idle_seconds, r.unlogged_seconds) for r in machine_utilisation(df).collect()}


def test_worked_days(spark):
    rows = [
        # Runs 100 s, stands 50 s, then breaks off for longer than a reading holds.
        (1, "A", 0, 9.0, 1.0), (1, "A", 60, 9.0, 1.0), (1, "A", 100, 0.0, 1.0), (1, "A", 150, 9.0, 1.0), (1, "A", 451, 9.0, 1.0),
        # Another log of the same machine runs from 90 s to 130 s, and has no diameter until 290 s.
        (2, "A", 90, 9.0, 1.0), (2, "A", 130, 9.0, None), (2, "A", 290, 9.0, 1.0),
        # Over six o'clock: 30 s belong to the day before. Exactly 300 s still count.
        (3, "B", -30, 9.0, 1.0), (3, "B", 270, 0.0, 1.0), (3, "B", 280, 0.0, 1.0),
        (4, "C", 5, 9.0, 1.0),
        # Of equal times the later line holds.
        (5, "D", 10, 9.0, 1.0), (5, "D", 10, 0.0, 1.0), (5, "D", 20, 9.0, 1.0),
    ]
    expected = {
        ("A", 15): (130.0, 160.0, 86110.0), ("B", 14): (30.0, 0.0, 86370.0), ("B", 15): (270.0, 10.0, 86120.0),
        ("C", 15): (0.0, 0.0, 86400.0), ("D", 15): (0.0, 10.0, 86390.0),
    }
    df = _readings(spark, rows)
    assert _days(df) == expected
    again = df.selectExpr("file_id + 100 AS file_id", *df.columns[1:])
    assert _days(df.union(again)) == expected
    assert _days(df.limit(0)) == {}


def test_equals_sql_on_landed_logs(spark, data_dir, odd_dir):
    for folder in (f"{data_dir}/sf0.001", odd_dir):
        df = LinePipeline(spark, folder).readings.cache()
        got = sorted(map(tuple, machine_utilisation(df).collect()))
        con = duckdb.connect()
        con.register("readings", df.select(*[c.split()[0] for c in SCHEMA.split(", ")]).toArrow())
        expected = sorted(con.execute(MACHINE_UTILISATION_SQL).fetchall())
        df.unpersist()
        assert [r[:2] for r in got] == [r[:2] for r in expected] and len(got) > 0
        assert all(abs(a - b) < 1e-6 for x, y in zip(got, expected, strict=True) for a, b in zip(x[2:], map(float, y[2:]), strict=True))
        assert all(abs(sum(r[2:]) - 86400) < 1e-6 for r in got)


def test_worked_stops(spark):
    rows = [
        # Stands from 60 s to 200 s, over a line without a duration at 100 s; another log goes on idle until 260 s.
        (1, "A", 0, 9.0, 1.0), (1, "A", 60, 0.0, 1.0), (1, "A", 100, 9.0, 1.0), (1, "A", 100, 0.0, 1.0), (1, "A", 200, 0.0, 1.0),
        (2, "A", 150, 0.0, 1.0), (2, "A", 260, 9.0, 1.0), (2, "A", 300, 9.0, 1.0),
        # A running log takes 20 s out of a stop, which then ends with the log.
        (3, "B", 1000, 0.0, 1.0), (3, "B", 1200, 0.0, 1.0), (4, "B", 1100, 9.0, 1.0), (4, "B", 1120, 9.0, 1.0),
        # Over six o'clock; the second one ends exactly then, and the third is not logged after it.
        (5, "C", -100, 0.0, 1.0), (5, "C", 50, 9.0, 1.0), (5, "C", 60, 9.0, 1.0),
        (6, "D", -100, 0.0, 1.0), (6, "D", 0, 9.0, 1.0), (6, "D", 60, 9.0, 1.0),
        (7, "E", -100, 0.0, 1.0), (7, "E", 0, 9.0, 1.0),
    ]
    expected = [("A", 60, 260, True), ("B", 1000, 1100, True), ("B", 1120, 1200, False), ("C", -100, 50, True), ("D", -100, 0, True), ("E", -100, 0, False)]
    df = _readings(spark, rows)
    for some in (df, df.union(df.selectExpr("file_id + 100 AS file_id", *df.columns[1:]))):
        got = [(r.machine, (r.stop_start - SIX).total_seconds(), (r.stop_end - SIX).total_seconds(), r.resumed) for r in line_stops(some).collect()]
        assert sorted(got) == expected


def test_stops_add_up_to_the_idle_time(spark, odd_dir, data_dir):
    for folder in (f"{data_dir}/sf0.001", odd_dir):
        df = LinePipeline(spark, folder).readings.cache()
        idle = {(r.machine, r.production_date): r.idle_seconds for r in machine_utilisation(df).collect()}
        stops = sorted(map(tuple, line_stops(df).collect()))
        df.unpersist()
        assert len(stops) > 0 and all(s[3] > 0 for s in stops)
        assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(stops, stops[1:]))
        sums = dict.fromkeys(idle, 0.0)
        for machine, start, end, _, _ in stops:
            while start < end:
                day = (start - dt.timedelta(hours=6)).date()
                edge = min(end, dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1))
                sums[machine, day] = sums.get((machine, day), 0.0) + (edge - start).total_seconds()
                start = edge
        assert all(abs(sums[k] - idle.get(k, sums[k])) < 1e-5 for k in sums)
