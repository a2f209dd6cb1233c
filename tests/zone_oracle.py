"""A plain, sequential implementation of the zone rules, used only to check the
distributed plan. It walks each file's readings in order, one row at a time."""

import math

import pandas as pd

ATTRS = ("int_diameter", "operator", "compound", "thickness")


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def _differs(a, b):
    return _missing(a) or _missing(b) or a != b


def _gap_sum(times, cap_s):
    total = 0.0
    for prev, cur in zip(times, times[1:]):
        d = (cur - prev).total_seconds()
        if d <= cap_s:
            total += d
    return total


def _runtime(times, cap_s, span):
    s = _gap_sum(times, cap_s)
    return s if s > 0 else span


def _mode(values):
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    best = max(counts.values())
    return min(v for v, c in counts.items() if c == best), best


def brute_zones(readings: pd.DataFrame, min_rows=20, cap_s=300.0, min_runtime=1200.0) -> pd.DataFrame:
    """Steady zones with their measures, as dicts keyed by (file_id, zone_id)."""
    out = []
    r = readings[readings["int_diameter"].notna()]
    for file_id, g in r.groupby("file_id"):
        g = g.sort_values(["ts", "row_no"], kind="mergesort")
        zones, prev, zid = {}, None, 0
        for row in g.to_dict("records"):
            if prev is None or any(_differs(row[a], prev[a]) for a in ATTRS):
                zid += 1
            zones.setdefault(zid, []).append(row)
            prev = row
        for zid, rows in zones.items():
            if len(rows) <= min_rows:
                continue
            start, end = rows[0]["ts"], rows[-1]["ts"]
            running = [
                x for x in rows
                if not any(_missing(x[c]) for c in ("diameter", "speed", "screw_rpm"))
                and x["diameter"] > 0 and x["speed"] > 0 and x["screw_rpm"] > 0
            ]
            if not running:
                continue
            run_s = _runtime([x["ts"] for x in running], cap_s, (end - start).total_seconds())
            rpm, rpm_rows = _mode([int(x["int_rpm"]) for x in running])
            at_rpm = [x for x in running if int(x["int_rpm"]) == rpm]
            rpm_t = [x["ts"] for x in at_rpm]
            rpm_s = _runtime(rpm_t, cap_s, (rpm_t[-1] - rpm_t[0]).total_seconds())
            speed, speed_rows = _mode([int(x["int_speed"]) for x in at_rpm])
            at_speed = [x for x in at_rpm if int(x["int_speed"]) == speed]
            sp_t = [x["ts"] for x in at_speed]
            sp_s = _runtime(sp_t, cap_s, (sp_t[-1] - sp_t[0]).total_seconds())
            if run_s > min_runtime and rpm_s > min_runtime and sp_s > min_runtime:
                out.append(dict(
                    file_id=file_id, zone_id=zid, zone_rows=len(rows), zone_start=start, zone_end=end,
                    running_rows=len(running), running_seconds=run_s, dominant_rpm=rpm, rpm_rows=rpm_rows,
                    rpm_seconds=rpm_s, rpm_start=rpm_t[0], rpm_end=rpm_t[-1], dominant_speed=speed,
                    speed_rows=speed_rows, speed_seconds=sp_s, speed_start=sp_t[0], speed_end=sp_t[-1],
                    operator=rows[0]["operator"], compound=rows[0]["compound"],
                    thickness=rows[0]["thickness"], int_diameter=int(rows[0]["int_diameter"]),
                ))
    return pd.DataFrame(out)
