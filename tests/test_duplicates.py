"""Logs that share readings, on made-up logs and against the check SQL."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from linescope.operators.duplicates import READING_VALUES, SHARED_READINGS_SQL, shared_readings
from linescope.plans.pipeline import LinePipeline

SCHEMA = "log string, machine string, row_no long, ts timestamp_ntz, speed double, screw_rpm double, compound string, thickness double, diameter double, operator string"
T0 = dt.datetime(2024, 1, 15, 8)


def _rows(log, minutes, **over):
    r = {"speed": 20.0, "screw_rpm": 70.0, "compound": "PVC", "thickness": None, "diameter": 10.0, "operator": "op"} | over
    return [(log, f"M{log}", i, T0 + dt.timedelta(minutes=m), *r.values()) for i, m in enumerate(minutes)]


def test_parts_copies_and_strangers(spark):
    rows = [
        *_rows("1", range(10)), *_rows("2", range(9, -1, -1)),  # the same lines backwards
        *_rows("10", [7, 8, 8, 9, 20, 21]),  # a part, with a repeated line
        *_rows("3", range(10), compound="pvc"), *_rows("4", range(10), thickness=1.0), *_rows("5", [30]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert sorted(map(tuple, shared_readings(df).collect())) == [("1", "10", 10, 5, 3), ("1", "2", 10, 10, 10), ("10", "2", 5, 10, 3)]
    assert shared_readings(df.limit(0)).count() == 0


def test_equals_sql_on_landed_logs(spark, data_dir):
    readings = LinePipeline(spark, f"{data_dir}/sf0.001").readings
    late = readings.where("row_no % 3 = 0").withColumn("log", F.concat("machine", F.lit("?")))
    df = readings.withColumn("log", F.col("file_id").cast("string")).unionByName(late).select("log", *READING_VALUES).cache()
    con = duckdb.connect()
    con.register("readings", df.toArrow())
    expected = sorted(con.execute(SHARED_READINGS_SQL).fetchall())
    assert sorted(map(tuple, shared_readings(df).collect())) == expected != []
    df.unpersist()
