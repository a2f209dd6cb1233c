"""The readings behind each duration: worked gaps, agreement with the zones, and how little is read."""

import datetime as dt

import pytest

from linescope.operators import zones
from test_zones import evenly, readings


@pytest.mark.parametrize("chunk", [3600, 90])
def test_worked_gaps(spark, chunk):
    # One reading a minute for 30 minutes; the 3rd stands still, the 5th has another RPM, the 7th
    # another speed, and there is a break of 10 minutes before the 9th.
    changes = {2: {"speed": 0.0}, 4: {"rpm": 75.0}, 6: {"speed": 25.0}}
    rows = [(i * 60 + (540 if i >= 8 else 0), changes.get(i, {})) for i in range(30)]
    got = zones.reading_gaps(readings(spark, rows), zones.ZoneParams(chunk_seconds=chunk)).orderBy("row_no").collect()
    assert [r.row_no for r in got] == [i for i in range(30) if i != 2] and [r.seq for r in got] == [r.row_no + 1 for r in got]
    gaps = {r.row_no: (r.running_gap_s, r.rpm_gap_s, r.speed_gap_s) for r in got}
    assert {i: gaps[i] for i in (0, 1, 3, 4, 5, 6, 7, 8, 9)} == {
        0: (None, None, None), 1: (60, 60, 60), 3: (120, 120, 120), 4: (60, None, None), 5: (60, 120, 120),
        6: (60, 60, None), 7: (60, 60, 120), 8: (600, 600, 600), 9: (60, 60, 60),
    }


def test_rows_of_a_small_or_still_zone_are_left_out(spark):
    short, still = readings(spark, evenly(20)), readings(spark, evenly(40, speed=0.0), file_id=2)
    assert zones.duration_readings(short.union(still)).count() == 0
