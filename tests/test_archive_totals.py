"""Daily totals as archives arrive, and the first target master, over made-up rows."""

import datetime as dt

from linescope.plans import jobs
from linescope.session import fresh_folder

DAY = dt.date(2024, 1, 1)


def _at(day):
    return dt.datetime(2024, 1, day)


def test_archives_restate_days_once(spark):
    zones = spark.createDataFrame(
        [(1, "A", DAY, 100.0), (1, "A", DAY, 50.0), (2, "A", DAY, 25.0), (3, "B", DAY, 10.0)],
        "file_id bigint, machine string, production_date date, running_seconds double",
    )
    files = spark.createDataFrame(
        [(1, "late.zip", _at(9)), (2, "first.zip", _at(2)), (3, "late.zip", _at(8)), (4, "none.zip", _at(1))],
        "file_id bigint, archive string, uploaded_at timestamp_ntz",
    )
    expected = {
        ("first.zip", "A", DAY, _at(2), 0, 0.0, 1, 25.0, False),
        ("late.zip", "A", DAY, _at(9), 1, 25.0, 3, 175.0, True),
        ("late.zip", "B", DAY, _at(9), 0, 0.0, 1, 10.0, False),
    }
    store = fresh_folder(spark, "daily")
    late = files.filter("archive = 'late.zip'")
    assert jobs.add_daily_runtime(spark, zones, late, store).count() == 2
    for _ in range(2):
        got = jobs.add_daily_runtime(spark, zones, files, store).collect()
        assert len(got) == 3 and set(map(tuple, got)) == expected
