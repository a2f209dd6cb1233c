"""Targets, filters, display columns and summaries over made-up zones with expected values."""

import datetime as dt

import pytest

from linescope.operators import reports, targets
from linescope.plans import queries

SCHEMA = (
    "file_id long, zone_id long, machine string, operator string, compound string, thickness double, int_diameter long, "
    "running_rows long, rpm_rows long, speed_rows long, running_seconds double, speed_seconds double, dominant_rpm long, dominant_speed long, "
    "zone_start timestamp_ntz, zone_end timestamp_ntz, rpm_start timestamp_ntz, rpm_end timestamp_ntz, speed_start timestamp_ntz, speed_end timestamp_ntz, "
    "production_date date"
)


def _zone(file_id, zone_id, machine, operator, compound, diameter, rpm, speed, day, hour):
    at = [dt.datetime(2024, 1, day, hour) + dt.timedelta(minutes=m) for m in (0, 61, 1, 60, 2, 59)]
    return (
        file_id, zone_id, machine, operator, compound, 1.5, diameter, 62, 60, 58, 3661.0, 3420.0, rpm, speed, *at,
        (at[0] - dt.timedelta(hours=6)).date(),
    )


@pytest.fixture(scope="module")
def zones(spark):
    rows = [
        _zone(1, 1, "M1", "Ann", " PVC", 10, 70, 20, 1, 5), _zone(1, 2, "M1", "Ann", "pvc ", 10, 80, 25, 1, 7),
        _zone(2, 1, "M2", None, "PVC", 10, 90, 30, 1, 8), _zone(2, 2, "M2", "Ann", "CPE", 12, 30, 15, 2, 3), _zone(3, 1, "m10", "Bo", "HDPE-50", 12, 5, 1, 3, 9),
    ]
    keys = spark.createDataFrame([("pvc", 80.0), ("cpe", None), ("hdpe 50", 1.0)], "compound_key string, target_rpm double")
    return targets.join_targets(spark.createDataFrame(rows, SCHEMA), keys).cache(), keys


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_targets_match_on_stripped_lower_case(zones):
    assert _rows(zones[0], "file_id", "zone_id", "target_rpm") == [(1, 1, 80.0), (1, 2, 80.0), (2, 1, 80.0), (2, 2, None), (3, 1, None)]


def test_machines(zones):
    assert _rows(reports.machine_list(zones[0])) == [(1, "M1"), (2, "M2"), (3, "m10")]
    assert _rows(reports.filter_machines(zones[0], ["M2", "M10"]), "file_id", "zone_id") == [(2, 1), (2, 2)]
    assert reports.filter_machines(zones[0], None).count() == 5 and reports.filter_machines(zones[0], []).count() == 0


def test_display_columns(zones):
    row = reports.report_columns(zones[0].where("file_id = 1 AND zone_id = 1")).first()
    assert tuple(row) == (
        1, 1, "M1", "Ann", " PVC", 10, "62 minutes", 70, "80", "60 minutes", 20, "58 minutes", 1.5,
        "2024-01-01 05:00:00", "2024-01-01 06:01:00", "1h 01m", "62 minutes",
    )


def test_windows_behind_durations(zones):
    got = {r.measure: (r.value, r.window_start.minute, r.window_end.minute) for r in reports.duration_windows(zones[0].where("file_id = 1 AND zone_id = 1")).collect()}
    assert got == {
        "diameter_duration": ("62 minutes", 0, 1), "rpm_duration": ("60 minutes", 1, 0), "speed_duration": ("58 minutes", 2, 59),
        "duration_hours_minutes": ("1h 01m", 0, 1), "duration_minutes": ("62 minutes", 0, 1),
    }


def test_summaries(zones):
    z, keys = zones
    first, second = dt.date(2023, 12, 31), dt.date(2024, 1, 1)
    assert _rows(reports.machine_daily_runtime(z)) == sorted([
        ("M1", first, 1, 3661.0, 3420.0, 1), ("M1", second, 1, 3661.0, 3420.0, 0), ("M2", second, 2, 7322.0, 6840.0, 0), ("m10", dt.date(2024, 1, 3), 1, 3661.0, 3420.0, 0),
    ], key=repr)
    assert _rows(reports.compound_target_attainment(z, keys)) == [("cpe", None, 1, 0, 0, 0, 1), ("hdpe-50", None, 1, 0, 0, 0, 1), ("pvc", 80.0, 3, 1, 1, 1, 0)]
    assert _rows(reports.diameter_cross_machine(z)) == [
        (10, "M1", 2, 70, 80, 20, 25, 7322.0), (10, "M2", 1, 90, 90, 30, 30, 3661.0), (12, "M2", 1, 30, 30, 15, 15, 3661.0), (12, "m10", 1, 5, 5, 1, 1, 3661.0),
    ]
    assert _rows(reports.operator_zone_summary(z)) == sorted([("Ann", 3, 2, 10983.0, 1), (None, 1, 1, 3661.0, 0), ("Bo", 1, 1, 3661.0, 0)], key=repr)


def test_lines_of_csv_and_spreadsheet_logs(spark, tmp_path):
    header = [" Timestamp", "Speed"]
    files = [
        (1, "a.zip", "x/EXT-1.csv", 0, False, None, header), (2, "a.zip", "x/EXT-2.XLSX", 1, False, "Log", header), (3, "a.zip", "EXT-3.xls", 2, False, None, None),
        (4, "a.zip", "__MACOSX/EXT-1.csv", 3, False, None, header), (5, "a.zip", "notes.txt", 4, False, None, header), (6, "a.zip", "x.csv/", 5, True, None, None),
    ]
    columns = "file_id long, archive string, member_path string, member_no int, is_dir boolean, sheet string, header array<string>"
    listed = spark.createDataFrame(files, columns).selectExpr("*", "timestamp_ntz '2024-01-05 00:00:00' AS uploaded_at")
    listed.write.parquet(f"{tmp_path}/log_files.parquet")
    lines = [(i, n, ["2024-01-01", str(n)][: 2 - n]) for i in range(1, 7) for n in range(2)]
    spark.createDataFrame(lines, "file_id long, row_no long, cells array<string>").write.parquet(f"{tmp_path}/log_rows.parquet")
    clean = ["Timestamp", "Speed"]
    assert _rows(queries.scan_csv_logs(spark, str(tmp_path))) == [(1, 0, 2, clean, ["2024-01-01", "0"]), (1, 1, 1, clean, ["2024-01-01"])]
    assert _rows(queries.scan_excel_logs(spark, str(tmp_path))) == [(2, 0, "Log", 2, clean, ["2024-01-01", "0"]), (2, 1, "Log", 1, clean, ["2024-01-01"])]
