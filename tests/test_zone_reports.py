"""Reports on changes, best settings, past targets and dropped zones, over made-up zones."""

import datetime as dt

from linescope.operators import reports, targets, zones

ZONES = (
    "file_id bigint, zone_id bigint, machine string, operator string, compound string, thickness double, "
    "int_diameter bigint, zone_start timestamp_ntz, zone_end timestamp_ntz, dominant_rpm bigint, "
    "dominant_speed bigint, speed_seconds double, target_rpm double, production_date date"
)


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _zones(spark):
    rows = [
        (1, 1, "A", "Ann", "PVC", 1.0, 20, _at(1, 1), _at(1, 2), 60, 10, 1500.0, 70.0, None),
        (1, 4, "A", "Ann", " pvc ", 1.0, 20, _at(5, 3), _at(5, 4), 60, 12, 1500.0, None, None),
        (1, 6, "A", None, " pvc ", 1.0, 21, _at(9, 3), _at(9, 4), 60, 12, 1500.0, 60.0, None),
        (2, 1, "B", "Bo", "pvc", 1.0, 20, _at(20), _at(21), 80, 12, 1500.0, 90.0, None),
    ]
    return spark.createDataFrame(rows, ZONES)


def test_changeovers_name_what_changed(spark):
    got = {(r["from_zone_id"], r["to_zone_id"]): r for r in reports.changeover_times(_zones(spark)).collect()}
    assert set(got) == {(1, 4), (4, 6)}
    assert got[1, 4]["changed"] == ["compound"] and got[1, 4]["change_seconds"] == 4 * 86400 + 3600
    assert got[4, 6]["changed"] == ["diameter", "operator"]


def test_best_settings_break_ties_by_file(spark):
    got = {r["int_diameter"]: r for r in reports.best_settings(_zones(spark)).collect()}
    assert (got[20]["file_id"], got[20]["zone_id"], got[20]["zones"], got[20]["machines"]) == (1, 4, 3, 2)
    assert got[20]["compound_key"] == "pvc" and got[21]["zones"] == 1


def test_targets_of_their_time(spark):
    edits = spark.createDataFrame(
        [(7, 0, "PVC", 50.0, _at(5, 3)), (7, 1, "pvc ", 65.0, _at(5, 3)), (8, 0, None, None, _at(9, 2)),
         (9, 0, "PVC", 75.0, _at(10)), (10, 0, "PVC", 1.0, _at(28))],
        "edit_id bigint, position bigint, compound string, target_rpm double, saved_at timestamp_ntz",
    )
    master = spark.createDataFrame([(0, "PVC", "61")], "position bigint, compound string, target_rpm string")
    keys = targets.dedupe_targets(targets.load_targets(master))
    got = reports.zones_by_target_in_force(_zones(spark), keys, edits).collect()
    assert {(r["file_id"], r["zone_id"]): (r["edit_id"], r["target_rpm"], r["below"]) for r in got} == {
        (1, 1): (None, 61.0, True), (1, 4): (7, 65.0, True), (1, 6): (8, None, False), (2, 1): (9, 75.0, False),
    }


def test_dropped_zones_give_the_first_failed_rule(spark):
    rows = [(1, 20, 9, 9e9, 9e9, 9e9), (2, 21, 0, None, None, None), (3, 21, 9, 1200.0, 1.0, 1.0),
            (4, 21, 9, 1201.0, 1200.0, 1.0), (5, 21, 9, 1201.0, 1201.0, 1200.0), (6, 21, 9, 1201.0, 1201.0, 1201.0)]
    measures = spark.createDataFrame(
        [(1, z, "A", n, _at(1), _at(2), run, a, b, c) for z, n, run, a, b, c in rows],
        "file_id bigint, zone_id bigint, machine string, zone_rows bigint, zone_start timestamp_ntz, "
        "zone_end timestamp_ntz, running_rows bigint, running_seconds double, rpm_seconds double, speed_seconds double",
    )
    got = {r["zone_id"]: (r["reason"], r["running_seconds"]) for r in zones.dropped_zones(measures).collect()}
    assert got == {1: ("few_readings", None), 2: ("never_running", None), 3: ("short_runtime", 1200.0),
                   4: ("short_rpm", 1201.0), 5: ("short_speed", 1201.0)}
