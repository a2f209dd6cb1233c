"""Target screw RPM per compound: the stored master, workbook imports and grid saves.

Zones look up their compound's target by a key that ignores surrounding white space
and case. When a key occurs more than once in the master, the last valid row wins,
even when its target is blank (the compound then has no usable target).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linescope.functions.numbers import DECIMAL_PATTERN
from linescope.functions.text import compound_key, strip_ws
from linescope.session import broadcast_if, row_bound

# Header keywords of an uploaded target workbook.
NAME_KEYWORD = "compound"
HEADER_KEYWORDS = ("compound", "rpm")
TARGET_KEYWORDS = ("rpm", "speed", "specified", "target")
# Names that are header words or empty cells rather than compounds.
BLOCKED_NAMES = ("compound", "compound name", "nan", "")

# Compounds and target RPMs of a first master that no workbook seeds.
DEFAULT_TARGETS = (
    ("PVC", 80.0), ("ZHFR - Black", 40.0), ("ZHFR - Other colour", 35.0), ("HDPE", 65.0), ("HFDPE", 65.0),
    ("SHF-2", 45.0), ("SHF2", 45.0), ("NYLON", 65.0), ("LDPE", 65.0), ("CPE", 30.0),
)

MASTER_COLUMNS = ("position", "compound", "target_rpm")


def parse_target_text(text: Column) -> tuple[Column, Column]:
    """(value, valid) of stored target text.

    A decimal with optional sign, fraction and exponent is valid; null, empty and
    `NaN`/`nan` are valid and give null; any other text (`tbd`, `-`) is invalid.
    """
    s = strip_ws(text)
    blank = text.isNull() | (s == "") | s.isin("NaN", "nan")
    number = s.rlike(DECIMAL_PATTERN)
    value = F.when(~blank & number, s.try_cast("double"))
    return value, blank | number


def load_targets(master: DataFrame) -> DataFrame:
    """The stored master in file order, with typed targets and a validity flag."""
    value, valid = parse_target_text(F.col("target_rpm"))
    return master.select(
        F.col("position").cast("long"), "compound", value.alias("target_rpm"), valid.alias("valid")
    )


def dedupe_targets(loaded: DataFrame) -> DataFrame:
    """One target per compound key: that of the valid row with the greatest position."""
    last = F.max_by(F.struct("position", "target_rpm"), F.col("position"))
    return (
        loaded.filter(F.col("valid") & F.col("compound").isNotNull())
        .groupBy(compound_key(F.col("compound")).alias("compound_key"))
        .agg(last.alias("w"))
        .select("compound_key", F.col("w.position").alias("position"), F.col("w.target_rpm").alias("target_rpm"))
    )


def unmatched_compounds(zones: DataFrame, targets: DataFrame, block_names: int = 1000) -> DataFrame:
    """Every compound that ran without a target, with the names that have one and are most like it.

    `zones` carries `compound_key` and `target_rpm` as `join_targets` leaves them, `targets` is the
    deduplicated master. `distance` counts the characters to insert, delete or replace; `nearest`
    lists all names at the least distance. Without any target the distance is null. Each compound
    meets the names in blocks of about `block_names`, and only a block's nearest go on.
    """
    missing = zones.where("target_rpm is null").groupBy("compound_key").agg(
        F.count(F.lit(1)).alias("zones"), F.sum("running_seconds").alias("running_seconds")
    )
    names = targets.where("compound_key <> '' and target_rpm is not null").select(F.col("compound_key").alias("name"))
    blocks = names.count() // block_names + 1
    block = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int").alias("block")
    grouped = names.groupBy(block).agg(F.collect_list("name").alias("names"))
    # A compound's distance to a block's names, with the block's nearest.
    apart = F.transform("names", lambda n: F.struct(F.levenshtein(n, F.col("compound_key")).alias("distance"), n.alias("name")))
    asked = missing.select("compound_key", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = asked.join(grouped, "block").select("compound_key", apart.alias("apart")).select(
        "compound_key", F.array_min("apart")["distance"].alias("distance"), "apart"
    )
    found = found.select("compound_key", "distance", F.filter("apart", lambda a: a["distance"] == F.col("distance"))["name"].alias("near"))
    least = found.groupBy("compound_key").agg(F.collect_list(F.struct("distance", "near")).alias("found")).select(
        "compound_key", F.array_min(F.col("found.distance")).cast("long").alias("distance"), "found"
    )
    nearest = F.flatten(F.filter("found", lambda f: f["distance"] == F.col("distance"))["near"])
    nearest = least.select("compound_key", "distance", F.array_sort(nearest).alias("nearest"))
    return missing.join(nearest, "compound_key", "left").select(
        "compound_key", "zones", "running_seconds", "distance", F.coalesce("nearest", F.array().cast("array<string>")).alias("nearest")
    )


def join_targets(zones: DataFrame, targets: DataFrame) -> DataFrame:
    """Attach `compound_key` and `target_rpm` to every zone; unmatched zones keep null.

    The target table has one row per compound and does not grow with the logs; its
    size is still checked before it is broadcast.
    """
    t = targets.select("compound_key", "target_rpm")
    t = broadcast_if(t, row_bound(t))
    return zones.withColumn("compound_key", compound_key(F.col("compound"))).join(t, "compound_key", "left")


def scan_target_workbooks(cells: DataFrame) -> DataFrame:
    """Header row, name column and target column of each workbook, and its data rows.

    The header row is the first row with a cell mentioning `compound` or `rpm` (row 0
    when none does), so a title mentioning RPM is taken as the header. The name column
    is the rightmost header cell mentioning `compound`; the target column is the
    rightmost other header cell mentioning `rpm`, `speed`, `specified` or `target`.
    A workbook lacking either column yields nothing.
    """
    low = F.lower(F.col("value"))
    mentions = F.lit(False)
    for k in HEADER_KEYWORDS:
        mentions = mentions | low.contains(k)
    header_row = cells.groupBy("workbook_id").agg(
        F.coalesce(F.min(F.when(mentions, F.col("cell_row"))), F.lit(0)).alias("header_row")
    )
    is_name = low.contains(NAME_KEYWORD)
    is_target = F.lit(False)
    for k in TARGET_KEYWORDS:
        is_target = is_target | low.contains(k)
    is_target = ~is_name & is_target
    c = cells.join(header_row, "workbook_id")
    columns = (
        c.filter(F.col("cell_row") == F.col("header_row"))
        .groupBy("workbook_id", "header_row")
        .agg(
            F.max(F.when(is_name, F.col("cell_col"))).alias("name_col"),
            F.max(F.when(is_target, F.col("cell_col"))).alias("target_col"),
        )
        .filter(F.col("name_col").isNotNull() & F.col("target_col").isNotNull())
    )
    data = c.join(columns.drop("header_row"), "workbook_id").filter(F.col("cell_row") > F.col("header_row"))
    return data.groupBy("workbook_id", "cell_row").agg(
        F.max(F.when(F.col("cell_col") == F.col("name_col"), F.col("value"))).alias("name_text"),
        F.max(F.when(F.col("cell_col") == F.col("target_col"), F.col("value"))).alias("target_text"),
    )


def clean_imported_targets(rows: DataFrame) -> DataFrame:
    """Workbook rows as targets: names stripped, targets typed, blanks and header words dropped.

    A missing name reads as `nan` and is dropped like the header words. Duplicates, also
    differing in case, all stay; `position` numbers the kept rows of each workbook.
    """
    name = F.coalesce(strip_ws(F.col("name_text")), F.lit("nan"))
    t = strip_ws(F.col("target_text"))
    target = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    kept = rows.select("workbook_id", "cell_row", name.alias("compound"), target.alias("target_rpm")).filter(
        F.col("target_rpm").isNotNull() & ~F.lower(F.col("compound")).isin(*BLOCKED_NAMES)
    )
    w = Window.partitionBy("workbook_id").orderBy("cell_row")
    return kept.select(
        "workbook_id", (F.row_number().over(w) - 1).cast("long").alias("position"), "compound", "target_rpm"
    )


def clean_edited_targets(edits: DataFrame) -> DataFrame:
    """Each grid save cleaned: rows without a name or target, or with a negative target,
    are dropped; names are stripped; no name is blocked and duplicates stay."""
    kept = edits.filter(
        F.col("compound").isNotNull()
        & F.col("target_rpm").isNotNull()
        & ~F.isnan("target_rpm")
        & (F.col("target_rpm") >= 0)
    )
    w = Window.partitionBy("edit_id").orderBy("position")
    return kept.select(
        "edit_id",
        (F.row_number().over(w) - 1).cast("long").alias("new_position"),
        strip_ws(F.col("compound")).alias("compound"),
        F.col("target_rpm").cast("double"),
    )


def latest_save(edits: DataFrame) -> DataFrame:
    """The master left by applying the grid saves in order of time, then edit id.

    Each save replaces the whole master, so the last save decides it, even when it
    keeps no row.
    """
    last = edits.groupBy().agg(F.max_by("edit_id", F.struct("saved_at", "edit_id")).alias("edit_id"))
    return (
        clean_edited_targets(edits)
        .join(F.broadcast(last), "edit_id", "left_semi")
        .select(F.col("new_position").alias("position"), "compound", "target_rpm")
    )
