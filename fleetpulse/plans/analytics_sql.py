"""Reference SQL for the exact fleet dashboards, written for DuckDB over the stored tables."""

from fleetpulse.plans.history_sql import MONITOR_STATES_CTE

SPEED_BY_LINE_HOUR_SQL = "WITH " + MONITOR_STATES_CTE + """,
s AS (
    SELECT line_id, CAST(("timestamp" % 86400000000) // 3600000000 AS INTEGER) AS hour, speed_kmh, km
    FROM spd WHERE prev_timestamp IS NOT NULL AND line_id IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY line_id, hour ORDER BY speed_kmh
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           count(*) OVER (PARTITION BY line_id, hour) AS n
    FROM s
)
SELECT line_id, hour, count(*) AS segments, avg(speed_kmh) AS mean_kmh,
       min(speed_kmh) FILTER (WHERE cum * 2 >= n) AS median_kmh,
       count(*) FILTER (WHERE km = 0) / count(*) AS stopped_share
FROM ranked GROUP BY line_id, hour
"""

# Over ``tracks``: the accepted pings of the cleaned tracks.
TRAFFIC_SLOWDOWN_MAP_SQL = """
WITH pairs AS (
    SELECT *, lag("timestamp") OVER w AS t, radians(lat - lag(lat) OVER w) / 2 AS dlat, radians(lon - lag(lon) OVER w) / 2 AS dlon,
           cos(radians(lat)) * cos(radians(lag(lat) OVER w)) AS narrowing
    FROM tracks WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp")
),
segments AS (
    SELECT *, least(1.0, sin(dlat) ** 2 + sin(dlon) ** 2 * narrowing) AS h
    FROM pairs WHERE "timestamp" - t <= 600000000
),
placed AS (
    SELECT CAST(floor(lat * 200) AS INTEGER) AS cell_lat, CAST(floor(lon * 200) AS INTEGER) AS cell_lon,
           CAST(("timestamp" // 3600000000) % 24 AS INTEGER) AS hour, vehicle_id,
           6371.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) / (("timestamp" - t) / 3.6e9) AS speed_kmh
    FROM segments
),
free AS (SELECT cell_lat, cell_lon, quantile_disc(speed_kmh, 0.85) AS free_kmh FROM placed GROUP BY ALL),
hours AS (
    SELECT cell_lat, cell_lon, hour, count(*) AS segments, count(DISTINCT vehicle_id) AS vehicles, quantile_disc(speed_kmh, 0.5) AS median_kmh
    FROM placed GROUP BY ALL
)
SELECT cell_lat, cell_lon, hour, segments, vehicles, median_kmh, free_kmh, median_kmh / nullif(free_kmh, 0) AS speed_ratio
FROM hours JOIN free USING (cell_lat, cell_lon)
"""
