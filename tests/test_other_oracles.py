"""CSV-folder jobs, quality reports and exact dashboards against DuckDB reference SQL."""

import pytest
from helpers import assert_same_rows, duck, normalise, to_pandas

from fleetpulse.plans import analytics, quality, topics
from fleetpulse.plans import analytics_sql, quality_sql, topics_sql

CASES = [
    (topics.parse_ping_lines, topics_sql.PARSE_PING_LINES_SQL, ["file_name", "line_no"]),
    (topics.csv_file_inventory, topics_sql.CSV_FILE_INVENTORY_SQL, ["file_name"]),
    (topics.csv_speed_alerts, topics_sql.CSV_SPEED_ALERTS_SQL, ["vehicleId", "eventTimestamp"]),
    (quality.duplicate_ping_report, quality_sql.DUPLICATE_PING_REPORT_SQL, ["vehicle_id"]),
    (quality.late_ping_report, quality_sql.LATE_PING_REPORT_SQL, ["vehicle_id"]),
    (quality.arrival_delay_by_hour, quality_sql.ARRIVAL_DELAY_BY_HOUR_SQL, ["hour_start"]),
    (quality.validate_vehicle_states, quality_sql.VALIDATE_VEHICLE_STATES_SQL, ["vehicleID", "rule"]),
    (analytics.speed_by_line_hour, analytics_sql.SPEED_BY_LINE_HOUR_SQL, ["line_id", "hour"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, key, which):
    data_dir = request.getfixturevalue(which)
    got = normalise(to_pandas(job(spark, data_dir)))
    want = normalise(duck(data_dir).execute(sql).df())
    want = want[got.columns] if set(got.columns) <= set(want.columns) else want
    assert_same_rows(got, want, key)
