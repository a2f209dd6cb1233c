"""Independent SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each statement reads the landed tables as views named after them and returns the same
rows as the query of the same name. They serve as independent checks of the Spark
plans in the tests.
"""

from __future__ import annotations

# Base name and lower-case extension of every member; leading dots start no extension.
FILE_NAME_PARTS_SQL = r"""
SELECT file_id,
       regexp_extract(member_path, '[^/]*$') AS file_name,
       lower(regexp_extract(regexp_extract(member_path, '[^/]*$'), '^.*[^.].*(\.[^.]*)$', 1)) AS ext
FROM log_files
"""

# Log members: files with a CSV or spreadsheet extension, outside resource-fork folders.
SCAN_ZIP_MEMBERS_SQL = r"""
SELECT file_id, archive, member_path, member_no, file_name, ext
FROM (
  SELECT *, regexp_extract(member_path, '[^/]*$') AS file_name,
         lower(regexp_extract(regexp_extract(member_path, '[^/]*$'), '^.*[^.].*(\.[^.]*)$', 1)) AS ext
  FROM log_files
) m
WHERE NOT is_dir AND strpos(member_path, '__MACOSX') = 0 AND ext IN ('.csv', '.xlsx', '.xls')
"""

# Stored targets typed: decimals are valid numbers; blank and NaN are valid and null.
LOAD_TARGETS_SQL = r"""
SELECT position, compound,
       CASE WHEN s IS NULL OR s = '' OR s IN ('NaN', 'nan') THEN NULL
            WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(s AS DOUBLE)
       END AS target_rpm,
       (s IS NULL OR s = '' OR s IN ('NaN', 'nan')
        OR regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS valid
FROM (SELECT position, compound,
             regexp_replace(target_rpm, '^\s+|\s+$', '', 'g') AS s
      FROM target_master) t
"""

# One target per compound key: the valid row with the greatest position wins.
DEDUPE_TARGETS_SQL = r"""
WITH loaded AS (""" + LOAD_TARGETS_SQL + r"""),
keyed AS (
  SELECT lower(regexp_replace(compound, '^\s+|\s+$', '', 'g')) AS compound_key, position, target_rpm
  FROM loaded WHERE valid AND compound IS NOT NULL
)
SELECT compound_key, position, target_rpm
FROM (SELECT *, row_number() OVER (PARTITION BY compound_key ORDER BY position DESC) AS rn FROM keyed) k
WHERE rn = 1
"""

# Machine of each log member: last ` - ` piece of the base name, extensions removed, stripped.
MACHINE_NAME_SQL = r"""
SELECT file_id,
       regexp_replace(replace(replace(replace(string_split(file_name, ' - ')[-1], '.csv', ''), '.xlsx', ''), '.xls', ''),
                      '^\s+|\s+$', '', 'g') AS machine
FROM (""" + SCAN_ZIP_MEMBERS_SQL + r""") m
"""

# Each grid save without incomplete, NaN or negative rows, names stripped, renumbered.
CLEAN_EDITED_TARGETS_SQL = r"""
SELECT edit_id,
       CAST(row_number() OVER (PARTITION BY edit_id ORDER BY position) - 1 AS BIGINT) AS new_position,
       regexp_replace(compound, '^\s+|\s+$', '', 'g') AS compound,
       target_rpm
FROM target_edits
WHERE compound IS NOT NULL AND target_rpm IS NOT NULL AND NOT isnan(target_rpm) AND target_rpm >= 0
"""

# The master left by the last save in order of time, then edit id.
SAVE_EDITED_TARGETS_SQL = r"""
WITH cleaned AS (""" + CLEAN_EDITED_TARGETS_SQL + r"""),
last_save AS (SELECT edit_id FROM target_edits ORDER BY saved_at DESC, edit_id DESC LIMIT 1)
SELECT new_position AS position, compound, target_rpm
FROM cleaned WHERE edit_id = (SELECT edit_id FROM last_save)
"""

ORACLE_SQL = {
    "file_name_parts": FILE_NAME_PARTS_SQL,
    "scan_zip_members": SCAN_ZIP_MEMBERS_SQL,
    "load_targets": LOAD_TARGETS_SQL,
    "dedupe_targets": DEDUPE_TARGETS_SQL,
    "machine_name": MACHINE_NAME_SQL,
    "clean_edited_targets": CLEAN_EDITED_TARGETS_SQL,
}
