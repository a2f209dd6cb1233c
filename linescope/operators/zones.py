"""Zones: steady production runs cut from each log file.

A zone is a maximal run of consecutive readings of one file (ordered by time, then
line number) with unchanged whole diameter, operator, compound and thickness. A null
in any of these differs from everything, a null included, so such a reading forms a
zone of its own. Readings without a diameter are dropped first and split nothing.

Within a zone a reading is *running* when its raw diameter, speed and screw RPM all
exceed 0. The dominant RPM is the whole RPM held by most running readings (smallest on
a tie); the dominant speed is chosen the same way among the running readings at that
RPM. Each level's runtime is the sum of gaps of at most `gap_cap_seconds` between
consecutive readings of that subset; when the sum is 0 the subset's span is used (the
whole zone's span for the running level). A zone is steady when it has more than
`min_rows` readings and each runtime exceeds `min_runtime_seconds`.

Scale design. One log can hold a large share of all lines (a one-second log running
for months), so no step may gather a whole file into one task. Each file is cut into
time chunks of `chunk_seconds`; the ordered work (change flags, local runs, gaps) runs
as windows over `(file_id, chunk)` after one shuffle of the readings. Each chunk then
collapses to its stretches of readings at one level and then to one row per local run,
carrying a small list of (RPM, speed) cells with their counts, first and last times and
within-chunk gap sums. Chunk edges are stitched by windows over that summary, which has a handful of rows per chunk: runs
that continue across an edge get one zone number, and the gap across the edge is
added where it belongs. No step after the first shuffle touches row-level data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linescope.functions.timestamps import from_micros, micros
from linescope.session import stored, task_count

ATTRIBUTES = ("int_diameter", "operator", "compound", "thickness")
FLAG_NAMES = ("dia_changed", "op_changed", "cmp_changed", "thk_changed")
# Readings that one task puts in order: its memory stays the same however many there are.
TASK_READINGS = 250_000


@dataclass(frozen=True)
class ZoneParams:
    min_rows: int = 20  # a zone must have more readings than this
    gap_cap_seconds: float = 300.0  # longest gap between readings that counts as runtime
    min_runtime_seconds: float = 1200.0  # each runtime level must exceed this
    chunk_seconds: int = 3600  # time span of one unit of ordered work within a file


DEFAULT_PARAMS = ZoneParams()


def _differs(a: Column, b: Column) -> Column:
    """True when two values differ or either is null."""
    return F.coalesce(a != b, F.lit(True))


def _capped(gap: Column, cap_us: int) -> Column:
    return F.when(gap <= F.lit(cap_us), gap)


def is_running() -> Column:
    """Whether a reading is running: its diameter, speed and screw RPM all exceed 0."""
    return F.coalesce((F.col("diameter") > 0) & (F.col("speed") > 0) & (F.col("screw_rpm") > 0), F.lit(False))


def chunk_scan(readings: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> DataFrame:
    """Row-level ordered work inside each (file, time chunk), all in a single sort.

    Adds `chunk`, `lseq` (1-based position in the chunk), local change flags, `lzone` (0-based
    run number within the chunk) and `running`. A *stretch* is a piece of a run whose readings are all
    idle, or all running at one whole RPM and speed (`rk`, `sk`), with no gap above the cap. `opens`
    marks its first reading, `last` the last one of the chunk, and `prev_us` is the time of the reading before.
    The readings are counted first, as the number of tasks follows from that.
    """
    r = readings.filter(F.col("int_diameter").isNotNull()).select(
        "file_id", "machine", "row_no", "ts", "speed", "screw_rpm", "diameter",
        "int_diameter", "int_speed", "int_rpm", "operator", "compound", "thickness",
        micros(F.col("ts")).alias("ts_us"), is_running().alias("running"),
    )
    r = r.withColumn("chunk", F.floor(F.col("ts_us") / F.lit(params.chunk_seconds * 1_000_000)).cast("long"))
    r = r.repartition(task_count(readings, TASK_READINGS), "file_id", "chunk")
    r = r.select(
        "*", F.when(F.col("running"), F.col("int_rpm")).alias("rk"), F.when(F.col("running"), F.col("int_speed")).alias("sk")
    )
    wc = Window.partitionBy("file_id", "chunk").orderBy("ts_us", "row_no")
    same_level = F.lit(True)
    for c in ("running", "rk", "sk"):
        same_level = same_level & F.col(c).eqNullSafe(F.lag(c).over(wc))
    r = r.select(
        "*", F.row_number().over(wc).alias("lseq"), F.lag("ts_us").over(wc).alias("prev_us"),
        F.lead("ts_us").over(wc).isNull().alias("last"), same_level.alias("same_level"),
        *[
            ((F.row_number().over(wc) > 1) & _differs(F.col(a), F.lag(a).over(wc))).alias(f"l_{f}")
            for a, f in zip(ATTRIBUTES, FLAG_NAMES)
        ],
    )
    local_changed = F.col("l_dia_changed") | F.col("l_op_changed") | F.col("l_cmp_changed") | F.col("l_thk_changed")
    near = F.col("ts_us") - F.col("prev_us") <= int(params.gap_cap_seconds * 1_000_000)
    r = r.withColumn("local_changed", local_changed).withColumn(
        "opens", (F.col("lseq") == 1) | F.col("local_changed") | ~F.col("same_level") | ~near
    )
    return r.drop("same_level").withColumn("lzone", _runs_so_far(wc))


def _runs_so_far(w: WindowSpec) -> Column:
    return F.sum(F.col("local_changed").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0))


def _stretches(scan: DataFrame) -> DataFrame:
    """One row per stretch: its first reading with `n` readings from `tmin` to `tmax`.

    Only readings that open a stretch, and the last one of each chunk, take part. Where the
    next one opens a stretch, this stretch ended a reading earlier.
    """
    w = Window.partitionBy("file_id", "chunk").orderBy("lseq")
    edges = scan.filter(F.col("opens") | F.col("last"))
    ends = F.struct(
        (F.col("lseq") - F.col("opens").cast("int")).alias("lseq"),
        F.when(F.col("opens"), F.col("prev_us")).otherwise(F.col("ts_us")).alias("at"),
    )
    edges = edges.select(
        "file_id", "chunk", "machine", *ATTRIBUTES, "running", "rk", "sk", "lseq", "opens", F.col("ts_us").alias("tmin"),
        _runs_so_far(w).alias("lzone"), F.lead(ends).over(w).alias("end"),
    )
    return edges.filter("opens").select(
        *[c for c in edges.columns if c not in ("opens", "end")],
        (F.coalesce(F.col("end.lseq"), F.col("lseq")) - F.col("lseq") + 1).cast("long").alias("n"),
        F.coalesce(F.col("end.at"), F.col("tmin")).alias("tmax"),
    )


def run_groups(scan: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> DataFrame:
    """Collapse the scan to one row per (file, chunk, local run), numbered into zones.

    Readings collapse to stretches first. The time since the previous reading of a subset (running,
    same whole RPM, same whole RPM and speed) differs from the time since the previous reading only where a
    stretch begins, so the windows per subset see one row per stretch. All steps keep the `(file_id, chunk)`
    partitioning of the scan, so they add no shuffle. The numbering is a running sum over the file's
    runs in order, a window over this small table.
    """
    cap_us = int(params.gap_cap_seconds * 1_000_000)
    # The zone attributes and the machine are constant within a local run, so they
    # ride along as grouping keys (hash aggregation) rather than as string aggregates.
    run_keys = ["file_id", "chunk", "lzone", "machine", *ATTRIBUTES]
    level = ["running", "rk", "sk"]

    def gaps(*subset: str) -> Column:
        """Gaps within the stretch and to the one before it in the same subset of its run."""
        w = Window.partitionBy("file_id", "chunk", "lzone", *subset).orderBy("lseq")
        edge = _capped(F.col("tmin") - F.lag("tmax").over(w), cap_us)
        return F.col("tmax") - F.col("tmin") + F.coalesce(edge, F.lit(0))

    stretches = _stretches(scan).select(
        "*", gaps("running").alias("g_run"), gaps("running", "rk").alias("g_rpm"), gaps(*level).alias("g_speed")
    )
    cells = stretches.groupBy(*run_keys, *level).agg(
        F.sum("n").alias("n"), F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax"),
        *[F.sum(g).alias(g) for g in ("g_run", "g_rpm", "g_speed")],
    )
    run = F.col("running")
    groups = cells.groupBy(*run_keys).agg(
        F.sum("n").alias("n_rows"),
        F.min("tmin").alias("tmin"),
        F.max("tmax").alias("tmax"),
        F.coalesce(F.sum(F.when(run, F.col("n"))), F.lit(0)).alias("n_run"),
        F.min(F.when(run, F.col("tmin"))).alias("run_tmin"),
        F.max(F.when(run, F.col("tmax"))).alias("run_tmax"),
        F.sum(F.when(run, F.col("g_run"))).alias("g_run"),
        F.collect_list(
            F.when(
                run,
                F.struct(
                    F.col("rk"), F.col("sk"), F.col("n"), F.col("tmin"), F.col("tmax"),
                    F.col("g_rpm"), F.col("g_speed"),
                ),
            )
        ).alias("cells"),
    )
    return _numbered_zones(stored(groups, "local-runs"))


def _numbered_zones(groups: DataFrame) -> DataFrame:
    """Number the zones of each file over its local runs, adding change flags and row offsets.

    A run's zone depends on the run before it. Inside a chunk that is a window over the
    chunk. Across chunks only each chunk's first and last settings, its number of runs and
    its rows matter, so the windows over a whole file see one row per chunk, however
    often the settings change.
    """
    inside = Window.partitionBy("file_id", "chunk").orderBy("lzone")
    runs = groups.select(
        "*", *[_differs(F.col(a), F.lag(a).over(inside)).alias(f"e_{f}") for a, f in zip(ATTRIBUTES, FLAG_NAMES)]
    )
    settings = F.struct(*ATTRIBUTES)
    chunks = groups.groupBy("file_id", "chunk").agg(
        F.min_by(settings, "lzone").alias("head"), F.max_by(settings, "lzone").alias("tail"),
        F.min("lzone").alias("head_run"), F.count(F.lit(1)).alias("runs"), F.sum("n_rows").alias("rows"),
    )
    in_file = Window.partitionBy("file_id").orderBy("chunk")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    tail = F.lag("tail").over(in_file)
    chunks = chunks.select(
        "*",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("chunk_base"),
        *[(tail.isNull() | _differs(F.col("head")[a], tail[a])).alias(f"h_{f}") for a, f in zip(ATTRIBUTES, FLAG_NAMES)],
    )
    starts = F.col(f"h_{FLAG_NAMES[0]}")
    for f in FLAG_NAMES[1:]:
        starts = starts | F.col(f"h_{f}")
    chunks = chunks.withColumn("head_new", (F.col("head_run") > 0) | starts)
    chunks = chunks.withColumn("zones_before", F.coalesce(F.sum(F.col("runs") - 1 + F.col("head_new").cast("long")).over(before), F.lit(0)))
    is_head = F.col("lzone") == F.col("head_run")
    numbered = runs.join(
        chunks.select("file_id", "chunk", "head_run", "head_new", "zones_before", "chunk_base", *[f"h_{f}" for f in FLAG_NAMES]),
        ["file_id", "chunk"],
    )
    return numbered.select(
        *groups.columns,
        *[F.when(is_head, F.col(f"h_{f}")).otherwise(F.col(f"e_{f}")).alias(f"e_{f}") for f in FLAG_NAMES],
        F.when(is_head, F.col("head_new")).otherwise(F.lit(True)).alias("new_zone"),
        (F.col("zones_before") + F.col("head_new").cast("long") + F.row_number().over(inside) - 1).cast("long").alias("zone_id"),
        "chunk_base",
    )


def _stitched(df: DataFrame, keys: list[str], cap_us: int, gap_col: str) -> DataFrame:
    """Add `edge_gap`: the capped gap from the previous chunk of the same subset."""
    w = Window.partitionBy(*keys).orderBy("chunk")
    prev = F.lag("tmax").over(w)
    return df.withColumn("edge_gap", _capped(F.col("tmin") - prev, cap_us)).withColumn(
        "prev_tmax", prev
    )


def _span_fallback(gap_sum_us: Column, start_us: Column, end_us: Column) -> Column:
    """Gap sum in seconds, or the span when the sum is 0 (an empty sum counts as 0)."""
    total = F.coalesce(gap_sum_us, F.lit(0))
    return (F.when(total > 0, total).otherwise(end_us - start_us) / F.lit(1_000_000.0)).cast("double")


@dataclass
class ZoneStats:
    """Per-zone results of one segmentation, sharing one scan of the readings."""

    groups: DataFrame  # one row per (file, chunk, local run), with zone_id
    zones: DataFrame  # one row per zone: bounds, attributes, running level
    rpm_cells: DataFrame  # one row per (zone, whole RPM) among running readings
    speed_cells: DataFrame  # one row per (zone, whole RPM, whole speed)
    rpm_chunks: DataFrame  # per (zone, RPM, chunk) with the previous chunk's last time
    speed_chunks: DataFrame  # per (zone, RPM, speed, chunk), likewise
    run_chunks: DataFrame  # per (zone, chunk) running level, likewise
    params: ZoneParams


def zone_stats(readings: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> ZoneStats:
    """Segment readings into zones and compute every per-zone measure."""
    return scan_stats(chunk_scan(readings, params), params)


def scan_stats(scan: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> ZoneStats:
    """The same from readings that `chunk_scan` has gone through."""
    cap_us = int(params.gap_cap_seconds * 1_000_000)
    # The run summary feeds several per-zone branches. It is written, so that the row-level
    # pass runs once and each branch reads only its columns; it is small (a few rows per chunk).
    groups = stored(run_groups(scan, params), "zone-runs")

    run_chunks = _stitched(
        groups.filter(F.col("n_run") > 0).select(
            "file_id", "zone_id", "chunk", "n_run", "g_run",
            F.col("run_tmin").alias("tmin"), F.col("run_tmax").alias("tmax"),
        ),
        ["file_id", "zone_id"], cap_us, "g_run",
    )
    running = run_chunks.groupBy("file_id", "zone_id").agg(
        F.sum("n_run").alias("running_rows"),
        (F.coalesce(F.sum("g_run"), F.lit(0)) + F.coalesce(F.sum("edge_gap"), F.lit(0))).alias("run_gap_us"),
    )
    zones = groups.groupBy("file_id", "zone_id", "machine", *ATTRIBUTES).agg(
        F.sum("n_rows").alias("zone_rows"),
        F.min("tmin").alias("start_us"),
        F.max("tmax").alias("end_us"),
    ).join(running, ["file_id", "zone_id"], "left")

    cells = groups.select("file_id", "zone_id", "chunk", F.explode("cells").alias("c")).select(
        "file_id", "zone_id", "chunk", "c.*"
    )
    rpm_chunks = _stitched(
        cells.groupBy("file_id", "zone_id", "rk", "chunk").agg(
            F.sum("n").alias("n"), F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax"),
            F.sum("g_rpm").alias("g"),
        ),
        ["file_id", "zone_id", "rk"], cap_us, "g",
    )
    rpm_cells = rpm_chunks.groupBy("file_id", "zone_id", "rk").agg(
        F.sum("n").alias("rows"),
        F.min("tmin").alias("start_us"),
        F.max("tmax").alias("end_us"),
        (F.coalesce(F.sum("g"), F.lit(0)) + F.coalesce(F.sum("edge_gap"), F.lit(0))).alias("gap_us"),
    )
    speed_chunks = _stitched(
        cells.groupBy("file_id", "zone_id", "rk", "sk", "chunk").agg(
            F.sum("n").alias("n"), F.min("tmin").alias("tmin"), F.max("tmax").alias("tmax"),
            F.sum("g_speed").alias("g"),
        ),
        ["file_id", "zone_id", "rk", "sk"], cap_us, "g",
    )
    speed_cells = speed_chunks.groupBy("file_id", "zone_id", "rk", "sk").agg(
        F.sum("n").alias("rows"),
        F.min("tmin").alias("start_us"),
        F.max("tmax").alias("end_us"),
        (F.coalesce(F.sum("g"), F.lit(0)) + F.coalesce(F.sum("edge_gap"), F.lit(0))).alias("gap_us"),
    )
    return ZoneStats(groups, zones, rpm_cells, speed_cells, rpm_chunks, speed_chunks, run_chunks, params)


def _most_frequent(cells: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, the cell with the most rows; the smallest value wins a tie."""
    best = F.max_by(F.struct(*cells.columns), F.struct(F.col("rows"), -F.col(value)))
    return cells.groupBy(*keys).agg(best.alias("b")).select("b.*")


def zone_measures(st: ZoneStats) -> DataFrame:
    """Every zone with its bounds, attributes and, when it runs, all three levels.

    Times are wall-clock `timestamp_ntz`; runtimes are seconds with microseconds.
    Zones with no running reading have null running, RPM and speed measures.
    """
    keys = ["file_id", "zone_id"]
    rpm = _most_frequent(st.rpm_cells, keys, "rk").select(
        *keys,
        F.col("rk").alias("dominant_rpm"),
        F.col("rows").alias("rpm_rows"),
        F.col("start_us").alias("rpm_start_us"),
        F.col("end_us").alias("rpm_end_us"),
        F.col("gap_us").alias("rpm_gap_us"),
    )
    at_rpm = st.speed_cells.join(
        rpm.select(*keys, F.col("dominant_rpm").alias("rk")), keys + ["rk"], "left_semi"
    )
    speed = _most_frequent(at_rpm, keys, "sk").select(
        *keys,
        F.col("sk").alias("dominant_speed"),
        F.col("rows").alias("speed_rows"),
        F.col("start_us").alias("speed_start_us"),
        F.col("end_us").alias("speed_end_us"),
        F.col("gap_us").alias("speed_gap_us"),
    )
    z = st.zones.join(rpm, keys, "left").join(speed, keys, "left")
    return z.select(
        *keys, "machine", "operator", "compound", "thickness", "int_diameter",
        F.col("zone_rows").cast("long").alias("zone_rows"),
        from_micros(F.col("start_us")).alias("zone_start"),
        from_micros(F.col("end_us")).alias("zone_end"),
        F.col("running_rows").cast("long").alias("running_rows"),
        F.when(
            F.col("running_rows") > 0,
            _span_fallback(F.col("run_gap_us"), F.col("start_us"), F.col("end_us")),
        ).alias("running_seconds"),
        F.col("dominant_rpm").cast("long").alias("dominant_rpm"),
        F.col("rpm_rows").cast("long").alias("rpm_rows"),
        F.when(
            F.col("rpm_rows") > 0,
            _span_fallback(F.col("rpm_gap_us"), F.col("rpm_start_us"), F.col("rpm_end_us")),
        ).alias("rpm_seconds"),
        from_micros(F.col("rpm_start_us")).alias("rpm_start"),
        from_micros(F.col("rpm_end_us")).alias("rpm_end"),
        F.col("dominant_speed").cast("long").alias("dominant_speed"),
        F.col("speed_rows").cast("long").alias("speed_rows"),
        F.when(
            F.col("speed_rows") > 0,
            _span_fallback(F.col("speed_gap_us"), F.col("speed_start_us"), F.col("speed_end_us")),
        ).alias("speed_seconds"),
        from_micros(F.col("speed_start_us")).alias("speed_start"),
        from_micros(F.col("speed_end_us")).alias("speed_end"),
    )


def passes_row_gate(params: ZoneParams = DEFAULT_PARAMS) -> Column:
    return F.col("zone_rows") > params.min_rows


def has_running(params: ZoneParams = DEFAULT_PARAMS) -> Column:
    return passes_row_gate(params) & (F.coalesce(F.col("running_rows"), F.lit(0)) > 0)


def passes_diameter_gate(params: ZoneParams = DEFAULT_PARAMS) -> Column:
    return has_running(params) & (F.col("running_seconds") > params.min_runtime_seconds)


def passes_rpm_gate(params: ZoneParams = DEFAULT_PARAMS) -> Column:
    return passes_diameter_gate(params) & (F.col("rpm_seconds") > params.min_runtime_seconds)


def passes_speed_gate(params: ZoneParams = DEFAULT_PARAMS) -> Column:
    return passes_rpm_gate(params) & (F.col("speed_seconds") > params.min_runtime_seconds)


def steady_zones(measures: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> DataFrame:
    """Zones that pass the row gate and all three runtime gates."""
    return measures.filter(passes_speed_gate(params))


def dropped_zones(measures: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> DataFrame:
    """Every zone that is not steady, with the first rule it failed."""
    reason = (
        F.when(~passes_row_gate(params), "few_readings")
        .when(~has_running(params), "never_running")
        .when(~passes_diameter_gate(params), "short_runtime")
        .when(~passes_rpm_gate(params), "short_rpm")
        .when(~passes_speed_gate(params), "short_speed")
    )
    seconds = [F.when(has_running(params), F.col(c)).alias(c) for c in ("running_seconds", "rpm_seconds", "speed_seconds")]
    return measures.select(
        "file_id", "zone_id", "machine", reason.alias("reason"), "zone_rows", "zone_start", "zone_end", *seconds
    ).filter(F.col("reason").isNotNull())


# Row-level views of the segmentation, for inspection and drill-down. They join the
# chunk summary back to the scanned readings on (file_id, chunk, lzone).


def zoned_readings(readings: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> tuple[DataFrame, ZoneStats]:
    """Every reading with a diameter, with `seq`, the four change flags and `zone_id`.

    The readings are put in order and written once, for the zones and for the rows alike.
    """
    scan = stored(chunk_scan(readings, params), "scanned-readings")
    st = scan_stats(scan, params)
    g = st.groups.select(
        "file_id", "chunk", "lzone", "zone_id", "chunk_base",
        *[F.col(f"e_{f}") for f in FLAG_NAMES],
    )
    rows = scan.join(g, ["file_id", "chunk", "lzone"])
    first = F.col("lseq") == 1
    flags = [
        F.when(first, F.col(f"e_{f}")).otherwise(F.col(f"l_{f}")).alias(f) for f in FLAG_NAMES
    ]
    out = rows.select(
        "*", (F.col("chunk_base") + F.col("lseq")).cast("long").alias("seq"), *flags
    ).withColumn(
        "changed",
        F.col("dia_changed") | F.col("op_changed") | F.col("cmp_changed") | F.col("thk_changed"),
    )
    return out, st


@dataclass
class SubsetReadings:
    """The running readings of all zones with their gaps, and what the zones measure."""

    rows: DataFrame  # one row per running reading of a zone that passes the row gate
    measures: DataFrame  # one row per zone


def subset_readings(readings: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> SubsetReadings:
    """Every running reading with the time since the one before it in each subset of its zone.

    The subsets are the zone's running readings, those at its dominant RPM and those at its
    dominant speed too; the gaps `running_gap_s`, `rpm_gap_s` and `speed_gap_s` are null outside
    them and for their first reading. The readings are scanned and written once. What a gap across a
    chunk edge needs is one time per zone and chunk, so it travels with the table of runs and
    reaches the readings in a single join, spread over the chunks of a zone of any size.
    """
    scan = stored(chunk_scan(readings, params), "scanned-readings")
    st = scan_stats(scan, params)
    keys = ["file_id", "zone_id"]
    measures = zone_measures(st)
    dominant = measures.filter(has_running(params)).select(*keys, "dominant_rpm", "dominant_speed")
    before = [
        st.run_chunks.select(*keys, "chunk", F.col("prev_tmax").alias("run_prev")),
        st.rpm_chunks.select(*keys, "chunk", F.col("rk").alias("dominant_rpm"), F.col("prev_tmax").alias("rpm_prev")),
        st.speed_chunks.select(
            *keys, "chunk", F.col("rk").alias("dominant_rpm"), F.col("sk").alias("dominant_speed"), F.col("prev_tmax").alias("speed_prev")
        ),
    ]
    runs = st.groups.select(*keys, "chunk", "lzone", "chunk_base").join(dominant, keys)
    for times in before:
        runs = runs.join(times, [c for c in times.columns if not c.endswith("_prev")], "left")
    rows = scan.filter("running").join(runs, ["file_id", "chunk", "lzone"])
    in_rpm = F.col("int_rpm") == F.col("dominant_rpm")
    in_speed = in_rpm & (F.col("int_speed") == F.col("dominant_speed"))
    before_it = Window.partitionBy("file_id", "chunk", "lzone").orderBy("lseq").rowsBetween(Window.unboundedPreceding, -1)

    def seconds(member: Column, prev: str) -> Column:
        """Time since the last reading before this one that is a `member`, in this chunk or an earlier one."""
        last = F.coalesce(F.max(F.when(member, F.col("ts_us"))).over(before_it), F.col(prev))
        return F.when(member, ((F.col("ts_us") - last) / F.lit(1_000_000.0)).cast("double"))

    rows = rows.select(
        *keys, "row_no", (F.col("chunk_base") + F.col("lseq")).cast("long").alias("seq"), "ts", "diameter", "screw_rpm", "speed", "int_rpm", "int_speed",
        in_rpm.alias("in_rpm"), in_speed.alias("in_speed"),
        seconds(F.lit(True), "run_prev").alias("running_gap_s"),
        seconds(in_rpm, "rpm_prev").alias("rpm_gap_s"),
        seconds(in_speed, "speed_prev").alias("speed_gap_s"),
    )
    return SubsetReadings(rows, measures)


def reading_gaps(readings: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> DataFrame:
    """Per running reading of a zone that passes the row gate: the gap, in seconds,
    to the previous reading of the running, dominant-RPM and dominant-speed subsets.
    """
    return subset_readings(readings, params).rows.select(
        "file_id", "zone_id", "row_no", "seq", "running_gap_s", "rpm_gap_s", "speed_gap_s"
    )


def duration_readings(readings: DataFrame, params: ZoneParams = DEFAULT_PARAMS) -> DataFrame:
    """The readings behind each duration of every steady zone, one row per duration and reading.

    `measure` names the duration, `gap_s` is the time since the previous reading of the same
    subset, and `counted` says whether that time is part of the duration.
    """
    found = subset_readings(readings, params)
    steady = steady_zones(found.measures, params).select("file_id", "zone_id")
    subsets = F.array(
        F.struct(F.lit("diameter_duration").alias("measure"), F.lit(True).alias("member"), F.col("running_gap_s").alias("gap_s")),
        F.struct(F.lit("rpm_duration").alias("measure"), F.col("in_rpm").alias("member"), F.col("rpm_gap_s").alias("gap_s")),
        F.struct(F.lit("speed_duration").alias("measure"), F.col("in_speed").alias("member"), F.col("speed_gap_s").alias("gap_s")),
    )
    rows = found.rows.join(steady, ["file_id", "zone_id"], "left_semi")
    return rows.select("*", F.inline(subsets)).where("member").select(
        "file_id", "zone_id", "measure", "row_no", "ts", "diameter", "screw_rpm", "speed", "gap_s",
        F.coalesce(F.col("gap_s") <= params.gap_cap_seconds, F.lit(False)).alias("counted"),
    )
