"""Targets, reports, exports and the independent SQL checks."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linescope.operators import reports, targets
from linescope.plans import oracles
from linescope.plans import queries as q
from linescope.session import fresh_folder
from linescope.sources import export


def test_load_and_dedupe_targets(spark):
    master = spark.createDataFrame(
        [(0, "PVC", "80"), (1, " pvc ", " 75 "), (2, "CPE", "tbd"), (3, "LDPE", ""), (4, "HDPE", "1e1"),
         (5, "cpe", "-"), (6, "ldpe", "NaN"), (7, None, "5"), (8, "SHF2", "45")],
        "position bigint, compound string, target_rpm string",
    )
    loaded = {r["position"]: (r["target_rpm"], r["valid"]) for r in targets.load_targets(master).collect()}
    assert loaded[1] == (75.0, True) and loaded[2] == (None, False) and loaded[3] == (None, True)
    assert loaded[4] == (10.0, True) and loaded[6] == (None, True)
    d = {r["compound_key"]: r["target_rpm"] for r in targets.dedupe_targets(targets.load_targets(master)).collect()}
    assert d == {"pvc": 75.0, "ldpe": None, "hdpe": 10.0, "shf2": 45.0}


def test_workbook_header_detection(spark):
    cells = spark.createDataFrame(
        [
            (1, 0, 0, "Plant 1"), (1, 1, 0, "Compound Name"), (1, 1, 1, "Specified RPM"),
            (1, 2, 0, " PVC "), (1, 2, 1, "80"), (1, 3, 0, "Compound"), (1, 3, 1, "1"),
            (1, 4, 1, "5"), (1, 5, 0, "CPE"), (1, 5, 1, "tbd"),
            (2, 0, 0, "Screw RPM list"), (2, 1, 0, "Compound Name"), (2, 1, 1, "Specified RPM"), (2, 2, 0, "PVC"), (2, 2, 1, "80"),
            (3, 0, 0, "Compound"), (3, 0, 1, "Target RPM"), (3, 0, 2, "Line Speed"), (3, 1, 0, "PVC"), (3, 1, 1, "80"), (3, 1, 2, "15"),
        ],
        "workbook_id bigint, cell_row int, cell_col int, value string",
    )
    got = targets.clean_imported_targets(targets.scan_target_workbooks(cells))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0, "PVC", 80.0), (3, 0, "PVC", 15.0)]


def test_positions_are_dense_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    out = reports.with_positions(df.repartition(7), ["k", "id"]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 1001))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


def test_date_range_uses_calendar_start(spark):
    z = spark.createDataFrame(
        [(1, dt.datetime(2023, 7, 1, 3, 0)), (2, dt.datetime(2023, 12, 31, 23, 59, 59, 500000)), (3, dt.datetime(2023, 6, 30, 23, 0))],
        "zone_id bigint, zone_start timestamp_ntz",
    )
    kept = sorted(r[0] for r in reports.filter_date_range(z, "2023-07-01", "2023-12-31").collect())
    assert kept == [1]


def test_reports_on_landed_logs(spark, sf001):
    comp = q.comparison_report(spark, sf001).orderBy("position").collect()
    below = q.below_target_report(spark, sf001).orderBy("position").collect()
    zt = q.zone_table(spark, sf001)
    assert len(comp) == zt.count()
    assert [r["position"] for r in comp] == list(range(1, len(comp) + 1))
    keys = [(r["diameter"], r["machine"], r["rpm"], r["file_id"], r["zone_id"]) for r in comp]
    assert keys == sorted(keys)
    comp_keys = [(r["file_id"], r["zone_id"]) for r in comp]
    below_keys = [(r["file_id"], r["zone_id"]) for r in below]
    assert below_keys == [k for k in comp_keys if k in set(below_keys)]
    expected_below = zt.filter(F.col("target_rpm").isNotNull() & (F.col("dominant_rpm") < F.col("target_rpm"))).count()
    assert len(below) == expected_below
    bounds = q.date_bounds(spark, sf001).first()
    assert reports.filter_date_range(zt, bounds["date_from"], bounds["date_to"]).count() == zt.count()


def test_export_round_trip(spark):
    rows = [
        (1, 1, 1, "EXT-1", "op, \"x\"", " PVC ", 10, "5 minutes", 70, "N/A", "4 minutes", 20, "3 minutes", 1.5,
         "2024-01-01 08:00:00", "2024-01-01 09:00:00", "1h 00m", "60 minutes"),
        (2, 1, 2, "EXT-2", "op\nb", "CPE", 11, "5 minutes", 71, "80", "4 minutes", 21, "3 minutes", 2.0,
         "2024-01-01 08:00:00", "2024-01-01 09:00:00", "21m", "21 minutes"),
    ]
    schema = ("position bigint, file_id bigint, zone_id bigint, machine string, operator string, compound string, "
              "diameter bigint, diameter_duration string, rpm bigint, target_screw_rpm string, rpm_duration string, "
              "speed bigint, speed_duration string, thickness double, start_date_time string, end_date_time string, "
              "duration_hours_minutes string, duration_minutes string")
    report = spark.createDataFrame(rows, schema)
    path = fresh_folder(spark, "test-export")
    export.write_report_csv(report, path)
    back = export.read_report_csv(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == [1, 2]
    assert back[0]["operator"] == 'op, "x"' and back[0]["compound"] == " PVC " and back[1]["operator"] == "op\nb"
    assert back[0]["thickness"] == "1.5" and back[1]["thickness"] == "2.0" and back[1]["rpm"] == "71"
    empty = fresh_folder(spark, "test-export-empty")
    export.write_report_csv(report.limit(0), empty)
    assert export.read_report_csv(spark, empty).count() == 0
    text = "".join(open(os.path.join(empty.replace("file:", ""), f)).read()
                   for f in sorted(os.listdir(empty.replace("file:", ""))) if f.startswith("part-"))
    assert text.startswith("Machine,Operator,Compound,Diameter")


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_independent_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ("log_files", "log_rows", "target_master", "target_cells", "target_edits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    expected = sorted(tuple(r) for r in con.execute(oracles.ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(r) for r in getattr(q, name)(spark, sf001).collect())
    assert got == expected


def test_positions_survive_writing_many_wide_rows(spark):
    n = 400_000
    df = spark.range(n).select(
        (F.xxhash64("id") % 1000).alias("k"), "id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("wide")
    )
    path = fresh_folder(spark, "test-positions")
    reports.with_positions(df.repartition(16), ["k", "id"]).write.parquet(path)
    back = spark.read.parquet(path)
    assert back.rdd.getNumPartitions() > 1
    assert back.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("id")).first() == (n, n, 1, n, n)
    order = Window.orderBy("position")
    assert back.select("k", F.lag("k").over(order).alias("before")).where("before > k").count() == 0
