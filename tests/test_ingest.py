"""Ingest: member listing, header matching, rejection reasons, audit and summary."""

import datetime as dt

from pyspark.sql import functions as F

from linescope.operators import clean, ingest, reports
from linescope.plans.pipeline import LinePipeline

FILES_SCHEMA = (
    "file_id bigint, archive string, member_path string, member_no int, is_dir boolean, size_bytes bigint, "
    "modified_at timestamp_ntz, sheet string, header array<string>, uploaded_at timestamp_ntz"
)
ROWS_SCHEMA = "file_id bigint, row_no bigint, cells array<string>"
HEADER = ["Timestamp", "Speed", "Screw rpm", "Comound", "Thickness", "Diameter", "Operator"]
T = dt.datetime(2024, 1, 1)


def archive(spark):
    """A small archive listing with one member per rejection case (made up for the test)."""
    members = [
        (1, "a.zip", "logs/", 0, True, None),
        (2, "a.zip", "__MACOSX/._p - M1.csv", 1, False, HEADER),
        (3, "a.zip", "notes.txt", 2, False, None),
        (4, "a.zip", "logs/p - M1.csv", 3, False, HEADER),
        (5, "a.zip", "p - M2.xlsx", 4, False, ["Operator", " SCREW RPM ", "Comound", "Extra", "Thickness", "diameter", "Speed", "timestamp"]),
        (6, "a.zip", "header_only.csv", 5, False, HEADER),
        (7, "a.zip", "no_operator.csv", 6, False, HEADER[:6]),
        (8, "a.zip", "zero_bytes.csv", 7, False, None),
        (9, "a.zip", "infinite.csv", 8, False, HEADER),
        (10, "a.zip", "twice.csv", 9, False, HEADER + ["speed "]),
        (11, "a.zip", "bad_time.CSV", 10, False, ["Timestamp", "Speed", "Screw rpm", "Compound", "Thickness", "Diameter", "Operator"]),
    ]
    files = spark.createDataFrame(
        [(i, a, p, n, d, 10, T, "Sheet1" if p.endswith("xlsx") else None, h, T) for i, a, p, n, d, h in members],
        FILES_SCHEMA,
    )
    line = ["2024-15-01 08:00:00", "20.4", "70.6", "PVC", "1.5", "10.2", "op1"]
    rows = [(4, 0, line), (4, 1, line[:5])]
    rows += [(5, 0, ["op1", "70.6", "PVC", "x", "1.5", "10.2", "20.4", "2024-15-01 08:00:00"])]
    rows += [(7, 0, line[:6]), (9, 0, ["2024-15-01 08:00:00", "inf", "70", "PVC", "1.5", "10", "op"])]
    rows += [(10, 0, line + ["1"]), (11, 0, ["sensor fault"] + line[1:]), (11, 1, line)]
    return files, spark.createDataFrame(rows, ROWS_SCHEMA)


def test_rejection_reasons_and_audit(spark):
    files, rows = archive(spark)
    ing = ingest.parse_lines(files, rows)
    v = ingest.file_verdicts(ing)
    reasons = {r["file_id"]: r["reason"] for r in v.collect()}
    assert reasons == {
        4: None, 5: None, 6: "empty", 7: "missing_column", 8: "undecodable", 9: "infinite_value",
        10: "ambiguous_column", 11: "bad_timestamp",
    }
    audit = {r["file_id"]: r for r in ingest.file_audit(v).collect()}
    assert audit[4]["status"] == "Read Successfully" and audit[4]["n_rows"] == 2
    assert audit[7]["columns_found"]["Operator"] is False and audit[7]["columns_found"]["Speed"] is True
    assert audit[8]["columns_found"] == {} and audit[8]["production_dates"] == []
    assert audit[5]["production_dates"] == [dt.date(2024, 1, 15)]
    s = ingest.ingest_summary(v).first().asDict()
    assert s == {"archive": "a.zip", "total_files": 8, "csv_read": 6, "excel_read": 1,
                 "failed_files": 3, "rejected_files": 6}


def test_conformed_lines_follow_header_positions(spark):
    files, rows = archive(spark)
    ing = ingest.parse_lines(files, rows)
    v = ingest.file_verdicts(ing)
    got = {(r["file_id"], r["row_no"]): r for r in ingest.conformed_lines(ing, v).collect()}
    assert set(got) == {(4, 0), (4, 1), (5, 0)}
    assert got[(5, 0)]["screw_rpm_raw"] == "70.6" and got[(5, 0)]["speed_raw"] == "20.4"
    assert got[(4, 1)]["diameter_raw"] is None and got[(4, 1)]["operator"] is None
    assert got[(4, 0)]["machine"] == "M1" and got[(5, 0)]["machine"] == "M2"
    violations = clean.timestamp_violations(ing).collect()
    assert [(r["file_id"], r["line_no"], r["value"], r["reason"]) for r in violations] == [
        (11, 2, "sensor fault", "unparseable timestamp")
    ]


def test_landed_logs(spark, sf001):
    p = LinePipeline(spark, sf001)
    v = {r["file_id"]: r["reason"] for r in p.verdicts.collect()}
    assert v[1016] == "undecodable" and v[1010] == "empty" and v[1014] == "missing_column"
    assert v[1017] == "bad_timestamp" and v[1000] is None  # `Compound` accepted
    assert 1002 not in v and 1019 not in v and 1024 not in v and 1012 not in v
    counts = clean.drop_null_timestamp_counts(p.ingest, p.verdicts)
    total = counts.agg(F.sum("kept")).first()[0]
    assert total == p.readings.count()


def test_odd_logs_run_whole(spark, odd_dir):
    p = LinePipeline(spark, odd_dir)
    assert p.verdicts.filter(F.col("file_id") == 1018).first()["reason"] == "undecodable"
    z = p.zone_table
    assert z.count() == z.select("file_id", "zone_id").distinct().count()
    bad = z.filter(
        ~((F.col("speed_rows") <= F.col("rpm_rows")) & (F.col("rpm_rows") <= F.col("running_rows"))
          & (F.col("running_rows") <= F.col("zone_rows")) & (F.col("zone_start") <= F.col("rpm_start"))
          & (F.col("rpm_start") <= F.col("rpm_end")) & (F.col("rpm_end") <= F.col("zone_end")))
    )
    assert bad.count() == 0


def test_arrival_latency_follows_the_last_accepted_day(spark):
    files = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 3, 7)), ("a", dt.datetime(2024, 1, 3, 6)), ("b", dt.datetime(2024, 1, 2))],
        "archive string, uploaded_at timestamp_ntz",
    )
    verdicts = spark.createDataFrame(
        [("a", None, [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]), ("a", "empty", [dt.date(2024, 1, 9)]), ("b", "undecodable", None)],
        "archive string, reason string, dates array<date>",
    )
    got = {r.archive: (r.last_production_date, r.delay_seconds) for r in reports.archive_arrival_latency(files, verdicts).collect()}
    assert got == {"a": (dt.date(2024, 1, 2), 3600.0), "b": (None, None)}


def test_readings_parse_each_line_once(spark, sf001):
    plan = LinePipeline(spark, sf001).readings._jdf.queryExecution().optimizedPlan().toString()
    assert "cells" not in plan and "RLIKE" not in plan


def test_lines_in_several_files_are_parsed_where_they_are_read(spark, tmp_path):
    files = spark.createDataFrame([(1, "a.zip", "p - M1.csv", 0, False, 10, T, None, HEADER, T)], FILES_SCHEMA)
    cells = F.array(*[F.lit(c) for c in ("2024-13-03 10:00:00", "5", "6.5", "PVC", "1", "N/A", "OP-1")])
    path = str(tmp_path / "log_rows")
    spark.range(90).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("row_no"), cells.alias("cells")).repartition(9).write.parquet(path)
    p = LinePipeline(spark, log_files=files, log_rows=spark.read.parquet(path))
    assert "RoundRobinPartitioning" not in p.ingest.lines._jdf.queryExecution().toString()
    assert p.readings.count() == 90
    assert p.readings.select("speed", "screw_rpm", "diameter").distinct().collect() == [(5.0, 6.5, None)]
