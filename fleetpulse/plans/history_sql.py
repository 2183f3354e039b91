"""Reference SQL for the ping-history jobs, written for DuckDB over the stored tables.

Each constant states, as plain window SQL over one unpartitioned sort per
vehicle, what the matching job in :mod:`fleetpulse.plans.history` returns.
The tests run both and compare; the Spark jobs compute the same thing with
skew-safe chunked scans instead.
"""

# Kept pings: one per vehicle and GPS time with finite coordinates.
KEPT_CTE = """
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY vehicle_id, "timestamp" ORDER BY record_ts, lat, lon,
            line_id NULLS FIRST, direction NULLS FIRST, journey_pattern_id NULLS FIRST, time_frame NULLS FIRST,
            vehicle_journey_id NULLS FIRST, operator NULLS FIRST, congestion NULLS FIRST, delay NULLS FIRST,
            block_id NULLS FIRST, stop_id NULLS FIRST, at_stop NULLS FIRST) AS rn
        FROM pings
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    ) WHERE rn = 1
),"""

# Segments and the running monitor state (limit 20 km/h) over a ``kept`` relation.
STATES_FROM_KEPT_CTE = """
pairs AS (
    SELECT vehicle_id, "timestamp", lat, lon, line_id,
           lag("timestamp") OVER w AS prev_timestamp,
           lag(lat) OVER w AS prev_lat,
           lag(lon) OVER w AS prev_lon,
           lead("timestamp") OVER w AS next_timestamp,
           min("timestamp") OVER (PARTITION BY vehicle_id) AS t0
    FROM kept
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp")
),
hav AS (
    SELECT *, least(1.0,
        sin(radians(lat - prev_lat) / 2) * sin(radians(lat - prev_lat) / 2)
        + sin(radians(lon - prev_lon) / 2) * sin(radians(lon - prev_lon) / 2)
          * cos(radians(prev_lat)) * cos(radians(lat))) AS a
    FROM pairs
),
seg AS (
    SELECT * EXCLUDE (a),
           CASE WHEN prev_timestamp IS NOT NULL THEN 6371.0 * (2 * atan2(sqrt(a), sqrt(1 - a))) END AS km,
           CASE WHEN prev_timestamp IS NOT NULL THEN ("timestamp" - prev_timestamp)::DOUBLE / 3.6e9 END AS hours
    FROM hav
),
spd AS (
    SELECT *, km / hours AS speed_kmh FROM seg
),
run AS (
    SELECT *,
           count(speed_kmh) OVER r AS segment_count,
           coalesce(avg(speed_kmh) OVER r, 0.0) AS cma
    FROM spd
    WINDOW r AS (PARTITION BY vehicle_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
flag AS (
    SELECT *, cma >= 20.0 AS over FROM run
),
starts AS (
    SELECT *,
           CASE WHEN over AND NOT coalesce(lag(over) OVER (PARTITION BY vehicle_id ORDER BY "timestamp"), false)
                THEN "timestamp" END AS run_start
    FROM flag
),
states AS (
    SELECT *,
           CASE WHEN over THEN max(run_start) OVER (PARTITION BY vehicle_id ORDER BY "timestamp"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE 0 END AS breach_start,
           CASE WHEN over THEN "timestamp" ELSE 0 END AS breach_finish
    FROM starts
),
horizon AS (
    SELECT max("timestamp") + 30000000 AS h FROM kept
)
"""

MONITOR_STATES_CTE = KEPT_CTE + STATES_FROM_KEPT_CTE

KEPT_PINGS_SQL = "WITH " + MONITOR_STATES_CTE + " SELECT * FROM kept"

PING_SEGMENTS_SQL = (
    "WITH " + MONITOR_STATES_CTE + """
SELECT vehicle_id, "timestamp", prev_timestamp, km, hours, speed_kmh
FROM spd WHERE prev_timestamp IS NOT NULL
"""
)

RUNNING_CMA_SQL = (
    "WITH " + MONITOR_STATES_CTE + """
SELECT vehicle_id, "timestamp", segment_count, cma, over, breach_start, breach_finish FROM states
"""
)

# Ticks every 30 s from each vehicle's first kept ping up to the horizon; every
# state row answers the ticks between its own time and the next ping.
TICKS_CTE = """
ticks AS (
    SELECT s.*, k, t0 + k * 30000000 AS tick_us
    FROM states s, horizon,
         LATERAL (SELECT unnest(generate_series(
             greatest(1, ("timestamp" - t0 + 29999999) // 30000000),
             (least(coalesce(next_timestamp - 1, horizon.h), horizon.h) - t0) // 30000000)) AS k)
)
"""

PERIODIC_SPEED_ALERTS_SQL = (
    "WITH " + MONITOR_STATES_CTE + "," + TICKS_CTE + """
SELECT breach_start AS timestampStart, breach_finish AS timestampFinish, vehicle_id AS vehicleId,
       tick_us // 1000000 AS eventTimestamp, cma AS cumAvgSpeed
FROM ticks WHERE over
"""
)

VEHICLE_TICK_SCHEDULE_SQL = (
    "WITH " + MONITOR_STATES_CTE + "," + TICKS_CTE + """
SELECT vehicle_id, tick_us, k, "timestamp" AS state_timestamp, cma, over FROM ticks
"""
)

_W = "WITH " + MONITOR_STATES_CTE

VEHICLE_STATE_AS_OF_SQL = _W + """
SELECT vehicle_id, "timestamp", segment_count, cma, over, breach_start, breach_finish,
       1741262400000000 - "timestamp" AS silent_us
FROM states
WHERE "timestamp" <= 1741262400000000
  AND (next_timestamp IS NULL OR next_timestamp > 1741262400000000)
"""

VEHICLES_OVER_LIMIT_SQL = _W + """
SELECT vehicle_id AS vehicleId, cma AS cumAvgSpeed, segment_count AS segments,
       breach_start AS timestampStart, breach_finish AS timestampFinish, "timestamp" AS last_timestamp
FROM states WHERE next_timestamp IS NULL AND over
"""

BREACH_EPISODES_SQL = (
    _W
    + "," + TICKS_CTE
    + """,
runs AS (
    SELECT vehicle_id, breach_start, max("timestamp") AS breach_end, count(*) AS pings, max(cma) AS peak_cma,
           arg_max(cma, "timestamp") AS end_cma, bool_or(next_timestamp IS NULL) AS open
    FROM states WHERE over GROUP BY vehicle_id, breach_start
),
raised AS (
    SELECT vehicle_id, breach_start, count(*) AS alerts FROM ticks WHERE over GROUP BY ALL
)
SELECT r.vehicle_id, r.breach_start, r.breach_end, r.pings, r.peak_cma, r.end_cma, r.open,
       coalesce(a.alerts, 0) AS alerts
FROM runs r LEFT JOIN raised a USING (vehicle_id, breach_start)
"""
)

UNREPORTED_BREACHES_SQL = (
    "WITH episodes AS (" + BREACH_EPISODES_SQL + "), firsts AS (SELECT vehicle_id, min(\"timestamp\") AS t0 FROM "
    "(SELECT * FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)) GROUP BY vehicle_id)"
    + """
SELECT e.vehicle_id, e.breach_start, e.breach_end, e.pings, e.peak_cma,
       f.t0 + greatest(1, (e.breach_start - f.t0 + 29999999) // 30000000) * 30000000 AS next_tick_us
FROM episodes e JOIN firsts f USING (vehicle_id) WHERE e.alerts = 0
"""
)

BREACH_ALERT_LATENCY_SQL = (
    _W
    + "," + TICKS_CTE
    + """,
runs AS (
    SELECT vehicle_id, breach_start, arg_max_null(next_timestamp, "timestamp") AS ended
    FROM states WHERE over GROUP BY ALL
),
raised AS (
    SELECT vehicle_id, breach_start, min(tick_us) AS first_alert_us FROM ticks WHERE over GROUP BY ALL
)
SELECT vehicle_id, breach_start, first_alert_us, (first_alert_us - breach_start) / 1e6 AS latency_s,
       (ended - breach_start) / 1e6 AS lasted_s
FROM runs LEFT JOIN raised USING (vehicle_id, breach_start)
"""
)

# Every pair of five limits and four check intervals.
ALERT_SETTINGS_COMPARISON_SQL = _W + """,
limits AS (SELECT unnest([15, 20, 25, 30, 40]) AS limit_kmh),
intervals AS (SELECT unnest([5, 30, 60, 300]) AS interval_s),
marked AS (
    SELECT vehicle_id, "timestamp", next_timestamp, t0, limit_kmh, cma >= limit_kmh AS above FROM run, limits
),
opened AS (
    SELECT *, CASE WHEN above AND NOT coalesce(lag(above) OVER (PARTITION BY vehicle_id, limit_kmh ORDER BY "timestamp"), false)
              THEN "timestamp" END AS opens
    FROM marked
),
breached AS (
    SELECT *, max(opens) OVER (PARTITION BY vehicle_id, limit_kmh ORDER BY "timestamp"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS started
    FROM opened
),
checked AS (
    SELECT vehicle_id, limit_kmh, started, interval_s, t0, interval_s * 1000000 AS i,
           greatest(1, ("timestamp" - t0 + interval_s * 1000000 - 1) // (interval_s * 1000000)) AS lo,
           (least(coalesce(next_timestamp - 1, h - 30000000 + interval_s * 1000000), h - 30000000 + interval_s * 1000000) - t0)
               // (interval_s * 1000000) AS hi
    FROM breached, intervals, horizon WHERE above
),
per_breach AS (
    SELECT vehicle_id, limit_kmh, interval_s, started, sum(greatest(0, hi - lo + 1)) AS raised,
           min(CASE WHEN lo <= hi THEN t0 + lo * i END) - started AS latency_us
    FROM checked GROUP BY vehicle_id, limit_kmh, interval_s, started
)
SELECT limit_kmh, interval_s, CAST(coalesce(sum(raised), 0) AS BIGINT) AS alerts,
       count(DISTINCT vehicle_id) FILTER (WHERE raised > 0) AS vehicles, count(started) AS breaches,
       count(started) FILTER (WHERE raised = 0) AS unreported, avg(latency_us) / 1e6 AS mean_latency_s
FROM (FROM limits, intervals) LEFT JOIN per_breach USING (limit_kmh, interval_s)
GROUP BY limit_kmh, interval_s
"""

_ALERTS = "WITH alerts AS (" + PERIODIC_SPEED_ALERTS_SQL + ")"

ALERT_SUMMARY_BY_VEHICLE_SQL = _ALERTS + """
SELECT vehicleId, count(*) AS alerts, count(DISTINCT timestampStart) AS breaches,
       min(eventTimestamp) AS first_alert, max(eventTimestamp) AS last_alert,
       min(cumAvgSpeed) AS min_cma, max(cumAvgSpeed) AS max_cma
FROM alerts GROUP BY vehicleId
"""

ALERTS_PER_HOUR_SQL = _ALERTS + """
SELECT make_timestamp((eventTimestamp // 3600) * 3600 * 1000000) AS hour_start, count(*) AS alerts,
       count(DISTINCT vehicleId) AS vehicles, avg(cumAvgSpeed) AS mean_cma
FROM alerts GROUP BY 1
"""

ALERTS_IN_SECONDS_SQL = _ALERTS + """
SELECT timestampStart // 1000000 AS timestampStart, timestampFinish // 1000000 AS timestampFinish,
       vehicleId, eventTimestamp, cumAvgSpeed
FROM alerts
"""

SILENT_BREACH_VEHICLES_SQL = _W + """
SELECT vehicle_id AS vehicleId, "timestamp" AS last_timestamp, cma AS cumAvgSpeed, breach_start AS timestampStart,
       h - "timestamp" AS silent_us,
       greatest(0, (h - t0) // 30000000 - greatest(1, ("timestamp" - t0) // 30000000 + 1) + 1) AS stale_alerts
FROM states, horizon
WHERE next_timestamp IS NULL AND over AND "timestamp" <= h - 600000000
"""

TOP_CMA_VEHICLES_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY cma DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id AS vehicleID,
       cma AS currentCumAvg, segment_count AS count, "timestamp" AS last_timestamp
FROM states WHERE next_timestamp IS NULL AND segment_count >= 1
ORDER BY cma DESC, vehicle_id LIMIT 10
"""

CMA_VS_OVERALL_SPEED_SQL = _W + """
SELECT vehicle_id, count(*) AS segments, sum(km) AS total_km, sum(hours) AS total_hours, avg(speed_kmh) AS cma,
       sum(km) / sum(hours) AS overall_kmh,
       CASE WHEN sum(km) / sum(hours) <> 0 THEN avg(speed_kmh) / (sum(km) / sum(hours)) END AS ratio
FROM spd WHERE prev_timestamp IS NOT NULL GROUP BY vehicle_id
"""

DISTANCE_BY_VEHICLE_DAY_SQL = _W + """
SELECT vehicle_id, CAST(make_timestamp(("timestamp" // 86400000000) * 86400000000) AS DATE) AS day,
       count(*) AS segments, sum(km) AS km, sum(hours) AS hours,
       count(*) FILTER (WHERE km > 0) AS moving_segments, max(speed_kmh) AS max_kmh
FROM spd WHERE prev_timestamp IS NOT NULL GROUP BY ALL
"""

PEAK_SPEED_BY_VEHICLE_SQL = _W + """
SELECT vehicle_id, max(speed_kmh) AS peak_kmh,
       arg_min("timestamp", (-speed_kmh, "timestamp")) AS peak_timestamp, count(*) AS segments
FROM spd WHERE prev_timestamp IS NOT NULL GROUP BY vehicle_id
"""

IMPLAUSIBLE_SEGMENTS_SQL = _W + """
SELECT vehicle_id, "timestamp", prev_timestamp, km, speed_kmh,
       CASE WHEN (lat = 0 AND lon = 0) OR (prev_lat = 0 AND prev_lon = 0) THEN 'lost_fix' ELSE 'too_fast' END AS cause
FROM spd
WHERE prev_timestamp IS NOT NULL AND (speed_kmh > 150 OR (lat = 0 AND lon = 0) OR (prev_lat = 0 AND prev_lon = 0))
"""

TRIP_SESSIONS_SQL = _W + """,
marked AS (
    SELECT *, prev_timestamp IS NULL OR "timestamp" - prev_timestamp > 600000000 AS starts FROM spd
),
numbered AS (
    SELECT *, max(CASE WHEN starts THEN "timestamp" END) OVER (PARTITION BY vehicle_id ORDER BY "timestamp"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_start
    FROM marked
)
SELECT vehicle_id, trip_start, max("timestamp") AS trip_end, count(*) AS pings,
       coalesce(sum(km) FILTER (WHERE NOT starts), 0.0) AS km,
       CASE WHEN count(*) > 1 THEN coalesce(sum(km) FILTER (WHERE NOT starts), 0.0)
            / ((max("timestamp") - trip_start)::DOUBLE / 3.6e9) END AS mean_kmh,
       arg_min_null(line_id, "timestamp") AS line_id
FROM numbered GROUP BY vehicle_id, trip_start
"""

VEHICLE_DAILY_ACTIVITY_SQL = _W + """,
raw AS (
    SELECT vehicle_id, time_frame, count(*) AS rows, min("timestamp") AS first_timestamp,
           max("timestamp") AS last_timestamp, count(DISTINCT line_id) AS lines,
           count(DISTINCT vehicle_journey_id) AS journeys
    FROM pings GROUP BY ALL
),
k AS (SELECT vehicle_id, time_frame, count(*) AS kept FROM kept GROUP BY ALL)
SELECT r.vehicle_id, r.time_frame, r.rows, coalesce(k.kept, 0) AS kept, r.first_timestamp, r.last_timestamp,
       r.lines, r.journeys
FROM raw r LEFT JOIN k USING (vehicle_id, time_frame)
"""

DAILY_STATE_SNAPSHOTS_SQL = _W + """,
dated AS (
    SELECT *, CAST(make_timestamp(("timestamp" // 86400000000) * 86400000000) AS DATE) AS day FROM states
)
SELECT vehicle_id, day, arg_max("timestamp", "timestamp") AS "timestamp",
       arg_max(segment_count, "timestamp") AS segment_count, arg_max(cma, "timestamp") AS cma,
       arg_max(over, "timestamp") AS over, arg_max(breach_start, "timestamp") AS breach_start,
       count(*) AS pings_that_day
FROM dated GROUP BY vehicle_id, day
"""
