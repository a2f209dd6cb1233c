"""Zone segmentation: worked cases, a sequential oracle and chunking invariance."""

import datetime as dt

import pandas as pd
import pytest

from linescope.operators import zones
from linescope.plans.pipeline import LinePipeline
from zone_oracle import brute_zones

SCHEMA = (
    "file_id bigint, machine string, row_no bigint, ts timestamp_ntz, speed double, screw_rpm double, "
    "compound string, thickness double, diameter double, operator string, int_diameter bigint, "
    "int_speed bigint, int_rpm bigint"
)
T0 = dt.datetime(2024, 1, 15, 8, 0, 0)
COLUMNS = [
    "zone_rows", "running_rows", "running_seconds", "dominant_rpm", "rpm_rows", "rpm_seconds",
    "dominant_speed", "speed_rows", "speed_seconds",
]


def _trunc(v):
    return None if v is None else int(v)


def readings(spark, rows, file_id=1):
    """Build readings from (offset_seconds, overrides) pairs with the standard defaults."""
    out = []
    for i, (offset, over) in enumerate(rows):
        r = dict(speed=20.4, rpm=70.6, compound="PVC", thickness=1.5, diameter=10.2, operator="op1")
        r.update(over)
        for k in ("speed", "rpm", "thickness", "diameter"):
            r[k] = None if r[k] is None else float(r[k])
        out.append((
            r.get("file_id", file_id), "M1", i, T0 + dt.timedelta(seconds=offset), r["speed"], r["rpm"],
            r["compound"], r["thickness"], r["diameter"], r["operator"], _trunc(r["diameter"]),
            _trunc(r["speed"]), _trunc(r["rpm"]),
        ))
    return spark.createDataFrame(out, SCHEMA)


def evenly(n, step=60, **over):
    return [(i * step, dict(over)) for i in range(n)]


def steady(spark, df, chunk=3600):
    params = zones.ZoneParams(chunk_seconds=chunk)
    m = zones.zone_measures(zones.zone_stats(df, params))
    return [r.asDict() for r in zones.steady_zones(m, params).orderBy("file_id", "zone_id").collect()]


def triple(z, name):
    return tuple(z[f"{k}_{name}"] if k != "running" else z[f"running_{name}"] for k in ("running", "rpm", "speed"))


@pytest.mark.parametrize("chunk", [3600, 120])
def test_row_and_runtime_gates(spark, chunk):
    assert steady(spark, readings(spark, evenly(20, 120)), chunk) == []  # 20 rows: row gate
    assert steady(spark, readings(spark, evenly(21)), chunk) == []  # exactly 1200 s
    z = steady(spark, readings(spark, evenly(22)), chunk)
    assert len(z) == 1 and triple(z[0], "rows") == (22, 22, 22)
    assert triple(z[0], "seconds") == (1260.0, 1260.0, 1260.0)
    assert (z[0]["dominant_rpm"], z[0]["dominant_speed"]) == (70, 20)


@pytest.mark.parametrize("chunk", [3600, 600, 60])
def test_gap_rules(spark, chunk):
    # A 300 s gap counts.
    rows = [(0, {})] + [(60 + 300 * i, {}) for i in range(20)]
    z = steady(spark, readings(spark, rows), chunk)
    assert triple(z[0], "seconds") == (5760.0, 5760.0, 5760.0)
    # All gaps too long: the span is used.
    z = steady(spark, readings(spark, evenly(21, 301)), chunk)
    assert triple(z[0], "seconds") == (6020.0, 6020.0, 6020.0)
    # One short gap defeats the fallback.
    rows = [(0, {})] + [(60 + 301 * i, {}) for i in range(20)]
    assert steady(spark, readings(spark, rows), chunk) == []
    # A long gap neither splits nor counts.
    rows = [(i * 60 + (3600 if i >= 30 else 0), {}) for i in range(60)]
    z = steady(spark, readings(spark, rows), chunk)
    assert len(z) == 1 and triple(z[0], "seconds") == (3480.0, 3480.0, 3480.0)


@pytest.mark.parametrize("chunk", [3600, 300])
def test_nulls_split_and_missing_diameter_does_not(spark, chunk):
    rows = [(i * 60, {"operator": None} if i == 30 else {}) for i in range(61)]
    z = steady(spark, readings(spark, rows), chunk)
    assert [triple(x, "rows") for x in z] == [(30, 30, 30), (30, 30, 30)]
    assert [triple(x, "seconds") for x in z] == [(1740.0,) * 3, (1740.0,) * 3]
    rows = [(i * 60, {"diameter": None} if i == 30 else {}) for i in range(61)]
    z = steady(spark, readings(spark, rows), chunk)
    assert len(z) == 1 and triple(z[0], "rows") == (60, 60, 60)
    assert triple(z[0], "seconds") == (3600.0, 3600.0, 3600.0)
    assert steady(spark, readings(spark, evenly(30, thickness=None)), chunk) == []


@pytest.mark.parametrize("chunk", [3600, 600])
def test_modes_and_subsets(spark, chunk):
    rows = [(i * 60, {"rpm": 71.2 if i % 2 == 0 else 70.6}) for i in range(60)]
    z = steady(spark, readings(spark, rows), chunk)
    assert z[0]["dominant_rpm"] == 70 and triple(z[0], "rows") == (60, 30, 30)
    assert triple(z[0], "seconds") == (3540.0, 3480.0, 3480.0)
    rows = [(i * 60, {"speed": 0.0} if i < 5 else {}) for i in range(40)]
    z = steady(spark, readings(spark, rows), chunk)
    assert triple(z[0], "rows") == (35, 35, 35) and z[0]["zone_start"] == T0
    assert z[0]["rpm_start"] == T0 + dt.timedelta(minutes=5)
    assert steady(spark, readings(spark, evenly(30, speed=0.0)), chunk) == []
    assert steady(spark, readings(spark, [(i * 60, {"rpm": 70 + i // 10}) for i in range(60)]), chunk) == []
    assert steady(spark, readings(spark, [(i * 60, {"speed": 20 + i // 10}) for i in range(60)]), chunk) == []
    z = steady(spark, readings(spark, evenly(30, rpm=0.5)), chunk)
    assert z[0]["dominant_rpm"] == 0
    mix = [(70, 20)] * 25 + [(70, 25)] * 15 + [(75, 25)] * 30
    z = steady(spark, readings(spark, [(i * 60, {"rpm": r, "speed": s}) for i, (r, s) in enumerate(mix)]), chunk)
    assert (z[0]["dominant_rpm"], z[0]["dominant_speed"]) == (70, 20)
    assert triple(z[0], "rows") == (70, 40, 25) and triple(z[0], "seconds") == (4140.0, 2340.0, 1440.0)


@pytest.mark.parametrize("chunk", [3600, 1200])
def test_two_fallbacks_differ(spark, chunk):
    rows = [(i * 600, {} if i in (5, 10) else {"speed": 0.0}) for i in range(21)]
    z = steady(spark, readings(spark, rows), chunk)
    assert triple(z[0], "rows") == (2, 2, 2) and triple(z[0], "seconds") == (12000.0, 3000.0, 3000.0)


def test_zones_never_cross_files(spark):
    rows = [(i * 60, {"file_id": 1 + i % 2}) for i in range(30)]
    assert steady(spark, readings(spark, rows)) == []


def _compare(spark_rows, brute):
    got = pd.DataFrame(spark_rows)
    assert len(got) == len(brute)
    if len(got) == 0:
        return
    key = ["file_id", "zone_id"]
    got = got.sort_values(key).reset_index(drop=True)
    exp = brute.sort_values(key).reset_index(drop=True)
    for c in ["zone_id", *COLUMNS, "zone_start", "zone_end", "rpm_start", "rpm_end", "speed_start", "speed_end",
              "operator", "compound", "int_diameter"]:
        a, b = got[c].tolist(), exp[c].tolist()
        if c.endswith("seconds"):
            assert all(abs(x - y) < 1e-6 for x, y in zip(a, b)), c
        else:
            assert a == b, c


@pytest.mark.parametrize("chunk", [3600, 600])
def test_matches_sequential_oracle_on_landed_logs(spark, sf001, chunk):
    p = LinePipeline(spark, sf001)
    r = p.readings.toPandas()
    brute = brute_zones(r)
    _compare(steady(spark, p.readings, chunk), brute)


def test_matches_sequential_oracle_on_odd_logs(spark, odd_dir):
    p = LinePipeline(spark, odd_dir)
    brute = brute_zones(p.readings.toPandas())
    _compare(steady(spark, p.readings, 900), brute)


def test_zone_numbers_and_order_stitch_across_chunks(spark, sf001):
    p = LinePipeline(spark, sf001)
    small = zones.ZoneParams(chunk_seconds=300)
    a, _ = zones.zoned_readings(p.readings, zones.DEFAULT_PARAMS)
    b, _ = zones.zoned_readings(p.readings, small)
    cols = ["file_id", "row_no", "seq", "zone_id", *zones.FLAG_NAMES]
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert ra == rb
    # seq is 1..n per file without gaps
    pdf = a.select("file_id", "seq").toPandas()
    for _, g in pdf.groupby("file_id"):
        assert sorted(g["seq"]) == list(range(1, len(g) + 1))


def test_reading_gaps_match_between_chunkings(spark, sf001):
    p = LinePipeline(spark, sf001)
    cols = ["file_id", "zone_id", "row_no", "running_gap_s", "rpm_gap_s", "speed_gap_s"]
    a = sorted(tuple(r) for r in zones.reading_gaps(p.readings).select(*cols).collect())
    b = sorted(tuple(r) for r in zones.reading_gaps(p.readings, zones.ZoneParams(chunk_seconds=240)).select(*cols).collect())
    assert a == b


def test_settings_that_never_repeat_give_a_zone_per_reading(spark):
    df = readings(spark, evenly(500, 30, thickness=None))
    for chunk in (3600, 120):
        stats = zones.zone_stats(df, zones.ZoneParams(chunk_seconds=chunk))
        assert sorted(r.zone_id for r in stats.zones.collect()) == list(range(1, 501))


def test_no_task_orders_more_readings_as_logs_grow(spark, sf001, monkeypatch):
    monkeypatch.setattr(zones, "TASK_READINGS", 1000)
    readings = LinePipeline(spark, sf001).readings
    assert zones.chunk_scan(readings).rdd.getNumPartitions() >= readings.count() / 1000


def test_readings_are_sorted_once_and_steady_ones_collapse(spark):
    rows = [(i * 10, {"rpm": 70.6 if i < 200 else 75.0}) for i in range(350)]
    scan = zones.chunk_scan(readings(spark, rows))
    assert scan._jdf.queryExecution().sparkPlan().toString().count("Window [") <= 2
    assert [(r.n, r.rk) for r in zones._stretches(scan).orderBy("chunk", "lseq").collect()] == [(200, 70), (150, 75)]


def test_change_flags_write_the_ordered_readings_once(spark, monkeypatch):
    written = []
    keep = zones.stored
    monkeypatch.setattr(zones, "stored", lambda df, purpose: written.append(purpose) or keep(df, purpose))
    rows, _ = zones.zoned_readings(readings(spark, evenly(30)))
    assert rows.count() == 30 and written.count("scanned-readings") == 1
