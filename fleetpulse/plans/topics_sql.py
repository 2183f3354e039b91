"""Reference SQL for the CSV-folder jobs, written for DuckDB over the stored tables."""

from fleetpulse.plans.history_sql import STATES_FROM_KEPT_CTE, TICKS_CTE

# Lines of selected files split on commas, each field trimmed of U+0000..U+0020,
# with the validity test of the loader.
PARSED_LINES_CTE = r"""
fields AS (
    SELECT file_name, line_no, line,
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
    FROM ping_lines WHERE suffix(file_name, 'csv')
),
checked AS (
    SELECT *,
        len(f) >= 15
        AND coalesce(regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
        AND coalesce(regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(f[8] AS DOUBLE)), false)
        AND coalesce(regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(f[9] AS DOUBLE)), false)
        AND coalesce(regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(f[10] AS DOUBLE)), false)
        AND coalesce(regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(f[11] AS DOUBLE)), false)
        AND coalesce(regexp_full_match(f[15], '[+-]?[0-9]+') AND TRY_CAST(f[15] AS INTEGER) IS NOT NULL, false)
        AS valid
    FROM fields
),
parsed AS (
    SELECT file_name, line_no, valid,
        CASE WHEN valid THEN CAST(f[1] AS BIGINT) END AS "timestamp",
        CASE WHEN valid THEN f[2] END AS line_id,
        CASE WHEN valid THEN f[3] END AS direction,
        CASE WHEN valid THEN f[4] END AS journey_pattern_id,
        CASE WHEN valid THEN f[5] END AS time_frame,
        CASE WHEN valid THEN f[6] END AS vehicle_journey_id,
        CASE WHEN valid THEN f[7] END AS operator,
        CASE WHEN valid THEN CAST(f[8] AS DOUBLE) END AS congestion,
        CASE WHEN valid THEN CAST(f[9] AS DOUBLE) END AS lon,
        CASE WHEN valid THEN CAST(f[10] AS DOUBLE) END AS lat,
        CASE WHEN valid THEN CAST(f[11] AS DOUBLE) END AS delay,
        CASE WHEN valid THEN f[12] END AS block_id,
        CASE WHEN valid THEN f[13] END AS vehicle_id,
        CASE WHEN valid THEN f[14] END AS stop_id,
        CASE WHEN valid THEN CAST(f[15] AS INTEGER) END AS at_stop
    FROM checked
)"""

PARSE_PING_LINES_SQL = "WITH " + PARSED_LINES_CTE + " SELECT * FROM parsed"

CSV_FILE_INVENTORY_SQL = "WITH " + PARSED_LINES_CTE + """,
files AS (SELECT file_name, count(*) AS lines FROM ping_lines GROUP BY file_name),
stats AS (
    SELECT file_name, count(*) FILTER (WHERE valid) AS valid_lines, count(*) FILTER (WHERE NOT valid) AS malformed_lines,
           min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
    FROM parsed GROUP BY file_name
)
SELECT f.file_name, suffix(f.file_name, 'csv') AS selected, f.lines, coalesce(s.valid_lines, 0) AS valid_lines,
       coalesce(s.malformed_lines, 0) AS malformed_lines, s.first_timestamp, s.last_timestamp
FROM files f LEFT JOIN stats s USING (file_name)
"""

# First valid line per vehicle and time in (file name, line number) order.
CSV_KEPT_CTE = """
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id, "timestamp"
                                     ORDER BY encode(file_name), line_no) AS rn
        FROM parsed WHERE valid
    ) WHERE rn = 1
),"""

CSV_SPEED_ALERTS_SQL = (
    "WITH " + PARSED_LINES_CTE + "," + CSV_KEPT_CTE + STATES_FROM_KEPT_CTE + "," + TICKS_CTE + """
SELECT breach_start AS timestampStart, breach_finish AS timestampFinish, vehicle_id AS vehicleId,
       tick_us // 1000000 AS eventTimestamp, cma AS cumAvgSpeed
FROM ticks WHERE over
"""
)
