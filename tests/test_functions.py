"""Scalar expressions: timestamps, numbers, names, labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linescope.functions import labels, names, numbers, timestamps
from linescope.functions.text import compound_key, strip_ws


def _eval(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


TIMESTAMP_CASES = [
    ("2024-03-04 10:00:00", dt.datetime(2024, 4, 3, 10, 0)),  # year-day-month first
    ("2024-13-03 10:00:00", dt.datetime(2024, 3, 13, 10, 0)),
    ("2024/3/4 10:00", dt.datetime(2024, 4, 3, 10, 0)),
    ("04-03-2024 10:00:00", dt.datetime(2024, 3, 4, 10, 0)),
    ("2024-03-13 10:00:00", dt.datetime(2024, 3, 13, 10, 0)),
    ("2024-03-13 10:00", dt.datetime(2024, 3, 13, 10, 0)),
    ("04-03-2024 10:00", dt.datetime(2024, 4, 3, 10, 0)),
    ("13-03-2024 10:00", dt.datetime(2024, 3, 13, 10, 0)),
    ("04-03-2024 1:00:00 PM", dt.datetime(2024, 4, 3, 13, 0)),
    ("04-03-2024 12:30:00 AM", dt.datetime(2024, 4, 3, 0, 30)),
    ("2024-03-04T10:00:00", dt.datetime(2024, 3, 4, 10, 0)),
    ("2024-03-04 10:00:00.5", dt.datetime(2024, 3, 4, 10, 0, 0, 500000)),
    ("2024-03-04", dt.datetime(2024, 3, 4)),
    ("03-04-2024", dt.datetime(2024, 3, 4)),
    ("13-04-2024", dt.datetime(2024, 4, 13)),
    ("  2023-20-04 05:55:17 ", dt.datetime(2023, 4, 20, 5, 55, 17)),
    (" 2023-20-04 05:55:17\t", dt.datetime(2023, 4, 20, 5, 55, 17)),
    ("2024-02-30 10:00:00", None),
    ("2024-31-02 10:00:00", None),
    ("soon", None),
    ("##########", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-01 10:00:60", None),
    ("", None),
    ("nan", None),
    ("NaT", None),
    (None, None),
]


def test_timestamp_layouts(spark):
    got = _eval(spark, [c[0] for c in TIMESTAMP_CASES], timestamps.parse_timestamp)
    assert got == [c[1] for c in TIMESTAMP_CASES]


def test_with_timestamp_matches_column_form(spark):
    df = spark.createDataFrame([(c[0],) for c in TIMESTAMP_CASES], "v string")
    got = [r[0] for r in timestamps.with_timestamp(df, "v", "ts").select("ts").collect()]
    assert got == [c[1] for c in TIMESTAMP_CASES]


def test_usual_layout_is_read_like_any_other(spark):
    # Made-up texts in the usual layout, or one character away from it.
    values = [
        "2023-08-07 13:56:29", "2023-08-17 13:56:29", "2023-17-08 13:56:29", "2023-17-18 13:56:29", "2023-08-07 13:56:29\n",
        "2023-08-17 13:56:29\u2028", "2023-08-07 13:56:2Z", "2023-08-07T13:56:29", "2023-08-07 1:56:2.9", "20231-8-07 13:56:29",
        "2023/08/07 13:56:29", "2023-08-07 25:56:29", "0000-01-02 00:00:00x",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    both = timestamps.with_timestamp(df, "v", "ts").select("ts", timestamps.parse_timestamp(F.col("v")))
    rows = both.collect()
    assert [r[0] for r in rows] == [r[1] for r in rows]
    assert [r[0] for r in rows[:3]] == [dt.datetime(2023, 7, 8, 13, 56, 29)] + [dt.datetime(2023, 8, 17, 13, 56, 29)] * 2


def test_violations_skip_missing(spark):
    values = ["soon", "", " ", "nan", "NaT", "NA", None, "2024-01-02 10:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(timestamps.is_violation(F.col("v"), timestamps.parse_timestamp(F.col("v")))).collect()
    assert [r[0] for r in out] == [True, False, False, False, False, False, False, False]


def test_production_day_starts_at_six(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 5, 59, 59),), (dt.datetime(2024, 1, 15, 6, 0, 0),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(timestamps.production_date(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 1, 14), dt.date(2024, 1, 15)]


def test_numbers(spark):
    values = ["1e2", " 12.5 ", "abc", "1,5", "12d", "NaN", "-", "-3", "inf", "-Infinity", "", "NA", ".5", None]
    got = _eval(spark, values, numbers.to_number)
    assert got == [100.0, 12.5, None, None, None, None, None, -3.0, float("inf"), float("-inf"), None, None, 0.5, None]


def test_plain_numbers_read_like_all_others(spark):
    values = ["12.5", "-3", "+.5e3", "5.", "0x1p3", "-0X1P3", "12d", "1f", " 5", "5 ", "5\t", "NaN", "+nan", "-inf", "Infinity", "1e5", "5-", ",5", "/5", "", "NA", None]
    got = _eval(spark, values, numbers.read_number)
    assert got == _eval(spark, values, numbers.to_number)
    assert got[:6] == [12.5, -3.0, 500.0, 5.0, None, None]


def test_truncate(spark):
    got = _eval(spark, [10.9, -1.7, 0.5, None], numbers.truncate, "double")
    assert got == [10, -1, 0, None]


def test_text_or_null_keeps_a_lone_space(spark):
    got = _eval(spark, [" ", "NA", "", " PVC ", None], numbers.text_or_null)
    assert got == [" ", None, None, " PVC ", None]


@pytest.mark.parametrize(
    "path,name,ext",
    [
        ("d/Plant - Line - M1.csv", "Plant - Line - M1.csv", ".csv"),
        ("logs/week01/", "", ""),
        ("__MACOSX/._a.csv", "._a.csv", ".csv"),
        (".notes", ".notes", ""),
        ("a/B.XLSX", "B.XLSX", ".xlsx"),
        ("a.", "a.", "."),
    ],
)
def test_file_name_parts(spark, path, name, ext):
    df = spark.createDataFrame([(path,)], "p string")
    fn = names.file_name(F.col("p"))
    assert df.select(fn, names.file_ext(fn)).first() == (name, ext)


def test_machine_names(spark):
    values = ["Plant 3 - Line 2 - EXT-04.csv", "EXT-12.xlsx", "x - EXT-03.CSV", "North Hall - EXT-05 - night.csv", "a-b.csv", "a - - b.csv"]
    got = _eval(spark, values, names.machine_name)
    assert got == ["EXT-04", "EXT-12", "EXT-03.CSV", "night", "a-b", "- b"]


def test_compound_key(spark):
    got = _eval(spark, [" PVC-A\t", " pvc-a", "HDPE 50", "HDPE-50"], compound_key)
    assert got == ["pvc-a", "pvc-a", "hdpe 50", "hdpe-50"]
    assert _eval(spark, [" x　"], strip_ws) == ["x"]


def test_duration_labels(spark):
    got = _eval(spark, [None, -5.0, 59.0, 1260.0, 14700.0, 90000.0], labels.duration_hm, "double")
    assert got == ["0m", "0m", "0m", "21m", "4h 05m", "25h 00m"]
    got = _eval(spark, [1260.0, 1261.0], labels.duration_minutes, "double")
    assert got == ["21 minutes", "22 minutes"]


def test_target_label(spark):
    got = _eval(spark, [80.0, 42.5, None, 41.25], labels.target_label, "double")
    assert got == ["80", "42.5", "N/A", "41.25"]


def test_wall_clock_text_drops_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30, 59, 999999),)], "ts timestamp_ntz")
    assert df.select(labels.wall_clock_text(F.col("ts"))).first()[0] == "2024-03-31 02:30:59"
