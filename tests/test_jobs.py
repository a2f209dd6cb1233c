"""Jobs: store merges, streams, strict mode, imports and the full runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linescope.operators import ingest
from linescope.operators.clean import READING_COLUMNS
from linescope.plans import jobs, readings_store
from linescope.plans.pipeline import LinePipeline
from linescope.session import fresh_folder
from linescope.sources import tables
from linescope.streaming.readings_stream import LogStream


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*READING_COLUMNS).collect())


HEADER = ["Timestamp", "Speed", "Screw rpm", "Compound", "Thickness", "Diameter", "Operator"]
FILES = (
    "file_id bigint, archive string, member_path string, member_no int, is_dir boolean, sheet string, "
    "header array<string>, uploaded_at timestamp_ntz"
)


def _files(spark, names):
    """Made-up listing: one CSV member per (file id, machine)."""
    at = dt.datetime(2024, 5, 1)
    rows = [(i, f"a{i}.zip", f"logs/{m}.csv", 0, False, None, HEADER, at + dt.timedelta(days=i)) for i, m in names]
    return spark.createDataFrame(rows, FILES)


def _line(file_id, row_no, time=None, diameter="20.5"):
    time = time if time is not None else f"2024-03-04 10:{row_no:02d}:00"
    return (file_id, row_no, [time, "5", "60", "PVC", "1.5", diameter, "Ann"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, tables.LOG_ROWS_SCHEMA)


def _keys(df):
    return sorted((r["file_id"], r["machine"], r["row_no"]) for r in df.collect())


def test_archives_merge_in_order_of_upload(spark, small):
    store = fresh_folder(spark, "test-store")
    expected = _rows(LinePipeline(spark, small).readings)
    for _ in range(2):  # the second time, every archive is delivered again
        readings_store.merge_archives(spark, small, store, fresh_folder(spark, "test-lines"))
        assert _rows(readings_store.read_readings(spark, store)) == expected
    assert dict(readings_store.read_readings(spark, store).dtypes)["file_id"] == "bigint"


def test_a_later_delivery_replaces_a_file(spark):
    store = fresh_folder(spark, "test-store")
    three = [_line(1, i) for i in range(3)]

    def deliver(machine, rows):
        readings_store.merge(spark, _files(spark, [(1, machine)]), _lines(spark, rows), store)
        return _keys(readings_store.read_readings(spark, store))

    assert deliver("07", three) == [(1, "07", 0), (1, "07", 1), (1, "07", 2)]
    assert deliver("08", three) == [(1, "08", 0), (1, "08", 1), (1, "08", 2)]
    assert deliver("08", [_line(1, 0, "")]) == []  # no line has a time
    assert deliver("08", three[:1]) == [(1, "08", 0)]
    assert deliver("08", [*three, _line(1, 3, "sensor fault")]) == []  # now rejected whole
    assert [r["reason"] for r in readings_store.read_audit(spark, store).collect()] == ["bad_timestamp"]


def test_readings_of_an_unfinished_merge_are_not_read(spark, monkeypatch):
    store = fresh_folder(spark, "test-store")
    files = _files(spark, [(1, "07")])
    readings_store.merge(spark, files, _lines(spark, [_line(1, 0)]), store)

    def stop(verdicts):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(readings_store.ingest, "file_audit", stop)
        readings_store.merge(spark, files, _lines(spark, [_line(1, 0), _line(1, 1)]), store)
    assert _keys(readings_store.read_readings(spark, store)) == [(1, "07", 0)]
    readings_store.merge(spark, files, _lines(spark, [_line(1, 0), _line(1, 1)]), store)
    assert _keys(readings_store.read_readings(spark, store)) == [(1, "07", 0), (1, "07", 1)]


def test_stream_publishes_complete_files_first_and_takes_late_lines(spark, monkeypatch):
    folder = fresh_folder(spark, "test-landing")
    _files(spark, [(1, "07"), (2, "08"), (3, "09")]).write.parquet(f"{folder}/log_files.parquet")
    counts = spark.createDataFrame([(1, 0, 1), (1, 1, 1), (2, 0, 5)], "file_id bigint, first_row_no bigint, line_count bigint")
    counts.write.parquet(f"{folder}/log_line_counts.parquet")
    landed = f"{folder}/log_rows.parquet"  # a folder of part files
    _lines(spark, [_line(1, 0), _line(1, 1), _line(2, 0)]).repartition(3).write.parquet(landed)
    stream = LogStream(spark, folder, fresh_folder(spark, "test-stream"))
    with monkeypatch.context() as m:
        m.setattr(LogStream, "publish_rest", lambda self: None)
        stream.run()
    assert _keys(stream.readings()) == [(1, "07", 0), (1, "07", 1)]  # file 2 lacks lines
    stream.run()
    assert _keys(stream.readings()) == [(1, "07", 0), (1, "07", 1), (2, "08", 0)]
    assert {r["file_id"]: r["reason"] for r in stream.audit().collect()} == {1: None, 2: None, 3: "empty"}
    late = [_line(1, 2, "sensor fault"), _line(2, 1), _line(2, 0), _line(3, 0)]
    _lines(spark, late).write.mode("append").parquet(landed)
    stream.run()
    assert _keys(stream.readings()) == [(2, "08", 0), (2, "08", 1), (3, "09", 0)]


def test_streamed_zones_equal_the_zone_table(spark, small):
    stream = LogStream(spark, small, fresh_folder(spark, "test-stream"), with_zones=True)
    stream.run()
    stream.run()  # a restart without new lines
    zones = stream.zone_table(tables.target_master(spark, small))
    expected = LinePipeline(spark, small).zone_table
    assert sorted(map(str, zones.collect())) == sorted(map(str, expected.collect()))
    assert _rows(stream.readings()) == _rows(LinePipeline(spark, small).readings)


def test_ingest_run_lands_lines_and_audit(spark, small):
    lines, audit = jobs.run_ingest(spark, small, fresh_folder(spark, "test-ingest"))
    p = LinePipeline(spark, small)
    assert lines.count() == ingest.conformed_lines(p.ingest, p.verdicts).count()
    assert audit.count() == p.verdicts.count()


def test_strict_mode_stops_before_writing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")  # holds a member with a malformed timestamp
    out = fresh_folder(spark, "test-strict")
    with pytest.raises(jobs.StrictTimestampError, match="line"):
        jobs.run_upload(spark, folder, out, strict=True)
    assert not os.path.exists(out.replace("file:", ""))


def test_upload_run_writes_everything(spark, small):
    out = fresh_folder(spark, "test-upload")
    result = jobs.run_upload(spark, small, out, target_master=tables.target_master(spark, small))
    assert result.comparison.count() == result.zones.count()
    for part in ("file_audit", "ingest_summary", "zone_table", "comparison_csv", "below_target_csv"):
        assert os.path.isdir(os.path.join(out.replace("file:", ""), part))
    below = result.zones.filter(F.col("target_rpm").isNotNull() & (F.col("dominant_rpm") < F.col("target_rpm")))
    assert result.below_target.count() == below.count()
