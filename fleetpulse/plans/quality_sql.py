"""Reference SQL for the data-quality reports, written for DuckDB over the stored tables."""

from fleetpulse.plans.history_sql import KEPT_CTE

DUPLICATE_PING_REPORT_SQL = "WITH " + KEPT_CTE + """
base AS (
    SELECT vehicle_id, count(*) AS rows,
           count(*) FILTER (WHERE NOT coalesce(isfinite(lat) AND isfinite(lon), false)) AS bad_coords
    FROM pings GROUP BY vehicle_id
),
d16 AS (SELECT vehicle_id, count(*) AS n FROM (SELECT DISTINCT * FROM pings) GROUP BY vehicle_id),
d15 AS (SELECT vehicle_id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (record_ts) FROM pings) GROUP BY vehicle_id),
clash AS (
    SELECT vehicle_id, count(*) AS clashes FROM (
        SELECT vehicle_id, "timestamp" FROM (SELECT DISTINCT vehicle_id, "timestamp", lat, lon FROM pings)
        GROUP BY vehicle_id, "timestamp" HAVING count(*) >= 2
    ) GROUP BY vehicle_id
),
k AS (SELECT vehicle_id, count(*) AS kept FROM kept GROUP BY vehicle_id)
SELECT b.vehicle_id, b.rows, b.rows - d16.n AS exact_repeats, d16.n - d15.n AS resends,
       coalesce(c.clashes, 0) AS clashes, b.bad_coords, coalesce(k.kept, 0) AS kept
FROM base b JOIN d16 USING (vehicle_id) JOIN d15 USING (vehicle_id)
LEFT JOIN clash c USING (vehicle_id) LEFT JOIN k USING (vehicle_id)
"""

LATE_PING_REPORT_SQL = """
WITH lagged AS (
    SELECT vehicle_id, "timestamp",
           max("timestamp") OVER (PARTITION BY vehicle_id ORDER BY record_ts
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS earlier_max
    FROM pings
),
lags AS (
    SELECT vehicle_id, CASE WHEN earlier_max > "timestamp" THEN earlier_max - "timestamp" END AS lag FROM lagged
)
SELECT vehicle_id, count(*) AS rows, count(lag) AS out_of_order, coalesce(max(lag), 0) AS max_lag_us,
       count(*) FILTER (WHERE lag > 3600000000) AS lag_over_hour
FROM lags GROUP BY vehicle_id
"""

ARRIVAL_DELAY_BY_HOUR_SQL = """
WITH d AS (
    SELECT make_timestamp(("timestamp" // 3600000000) * 3600000000) AS hour_start,
           epoch_us(record_ts) - "timestamp" AS delay_us
    FROM pings
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY hour_start ORDER BY delay_us
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           count(*) OVER (PARTITION BY hour_start) AS n
    FROM d
)
SELECT hour_start, count(*) AS pings,
       min(delay_us) FILTER (WHERE cum * 100 >= 50 * n) AS p50_us,
       min(delay_us) FILTER (WHERE cum * 100 >= 95 * n) AS p95_us,
       min(delay_us) FILTER (WHERE cum * 100 >= 99 * n) AS p99_us,
       max(delay_us) AS max_us, count(*) FILTER (WHERE delay_us < 0) AS negative_delays
FROM ranked GROUP BY hour_start
"""

VALIDATE_VEHICLE_STATES_SQL = """
WITH s AS (
    SELECT *, currentCumAvg >= 20 AND NOT isnan(currentCumAvg) AS over FROM vehicle_states
)
SELECT vehicleID, 'nan_average' AS rule FROM s WHERE isnan(currentCumAvg) OR isinf(currentCumAvg)
UNION ALL SELECT vehicleID, 'negative_count' FROM s WHERE count < 0
UNION ALL SELECT vehicleID, 'bad_first_state' FROM s WHERE count = 0 AND currentCumAvg <> 0
UNION ALL SELECT vehicleID, 'event_mismatch' FROM s
    WHERE currentEvent IS NULL OR currentEvent.vehicle_id IS DISTINCT FROM vehicleID
UNION ALL SELECT vehicleID, 'breach_bounds' FROM s
    WHERE coalesce(CASE WHEN over THEN timestampStart = 0 OR timestampStart > timestampFinish
                            OR timestampFinish IS DISTINCT FROM currentEvent."timestamp"
                        ELSE timestampStart <> 0 OR timestampFinish <> 0 END, true)
"""
