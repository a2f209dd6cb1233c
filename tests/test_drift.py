"""Drifts within zones against a loop over the readings, and logs with swapped dates."""

import datetime as dt
import random

import duckdb
import pytest

from linescope.operators.clean import MISREAD_DATES_SQL, misread_dates
from linescope.operators.drift import DriftParams, drifts, setting_drift
from linescope.plans.pipeline import LinePipeline
from test_zones import T0, evenly, readings


def _looped(rows, params):
    """Drifts of one zone's (seq, off_rpm, off_speed) rows, reading by reading."""
    found = []
    for at, measure in ((1, "rpm"), (2, "speed")):
        for sign, direction in ((1, "up"), (-1, "down")):
            total, stretch = 0, []
            for row in [*rows, None]:
                total = max(0, total + sign * row[at] - params.slack) if row else 0
                if total:
                    stretch.append((total, -row[0]))
                elif stretch:
                    peak, top = max(stretch)
                    if peak > params.limit:
                        found.append((measure, direction, -stretch[0][1], -top, peak))
                    stretch = []
    return sorted(found)


@pytest.mark.parametrize("block_rows", [1, 7, 64, 4096])
def test_drifts_equal_a_loop_at_any_block_size(spark, block_rows):
    rng = random.Random(4)
    zones = {z: [(3 * i, rng.choice((-6, -1, 0, 1, 1, 2, 5)), rng.choice((-2, 0, 1, 2))) for i in range(1, 400)] for z in (1, 2)}
    rows = [(9, z, seq, seq, T0 + dt.timedelta(seconds=seq), a, b) for z, some in zones.items() for seq, a, b in some]
    df = spark.createDataFrame(rows, "file_id long, zone_id long, seq long, row_no long, ts timestamp_ntz, off_rpm long, off_speed long").repartition(3)
    params = DriftParams(limit=6, block_rows=block_rows)
    got = drifts(df, params).collect()
    for z, some in zones.items():
        mine = sorted((r.measure, r.direction, r.row_no, (r.drift_end - T0).seconds, r.peak) for r in got if r.zone_id == z)
        assert mine == _looped(some, params) and len(mine) > 3
    assert drifts(df.limit(0), params).count() == 0


def test_drift_of_a_steady_zone(spark):
    # The screw turns 11 faster from the 10th to the 13th of 60 readings; one of those stands still.
    rows = evenly(60)
    for i in range(9, 13):
        rows[i] = (i * 60, {"rpm": 81.0, **({"speed": 0.0} if i == 10 else {})})
    (r,) = setting_drift(readings(spark, rows)).collect()
    assert (r.measure, r.direction, r.row_no, r.peak) == ("rpm", "up", 9, 30)
    assert (r.drift_start, r.drift_end) == (T0 + dt.timedelta(minutes=9), T0 + dt.timedelta(minutes=12))


def test_misread_dates(spark):
    times = {
        1: [dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 2, 5, 9)],
        2: [dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 2, 9)],
        3: [dt.datetime(2024, 5, 20), dt.datetime(2024, 5, 21)],
        4: [dt.datetime(2024, 3, 3)],
    }
    df = spark.createDataFrame([(f, "M", t) for f, some in times.items() for t in some + some[:1]], "file_id long, machine string, ts timestamp_ntz")
    got = {r.file_id: (r.readings, r.exchangeable, r.span_seconds, r.swapped_span_seconds, r.verdict) for r in misread_dates(df).collect()}
    day = 86400.0
    assert got == {
        1: (3, 3, 31 * day + 3600, day + 3600, "misread"),
        2: (3, 3, day + 3600, 31 * day + 3600, "as_read"),
        3: (3, 0, day, day, "undecided"),
        4: (2, 0, 0.0, 0.0, "undecided"),
    }


def test_misread_dates_equal_sql_on_landed_logs(spark, data_dir):
    df = LinePipeline(spark, f"{data_dir}/sf0.001").readings.select("file_id", "machine", "ts").cache()
    con = duckdb.connect()
    con.register("readings", df.toArrow())
    expected = sorted(con.execute(MISREAD_DATES_SQL).fetchall())
    got = sorted(map(tuple, misread_dates(df).collect()))
    df.unpersist()
    assert len(got) > 0 and [r[:4] + r[6:] for r in got] == [r[:4] + r[6:] for r in expected]
    assert all(abs(a - b) < 1e-3 for x, y in zip(got, expected, strict=True) for a, b in zip(x[4:6], y[4:6], strict=True))
