"""The ping-history jobs against their reference SQL, run by DuckDB on the same tables."""

import pytest
from helpers import assert_same_rows, duck, normalise, to_pandas

from fleetpulse.plans import history as H
from fleetpulse.plans import history_sql as S

CASES = [
    (H.dedupe_pings, S.KEPT_PINGS_SQL, ["vehicle_id", "timestamp"]),
    (H.ping_segments, S.PING_SEGMENTS_SQL, ["vehicle_id", "timestamp"]),
    (H.running_cma, S.RUNNING_CMA_SQL, ["vehicle_id", "timestamp"]),
    (H.batch_speed_alerts, S.PERIODIC_SPEED_ALERTS_SQL, ["vehicleId", "eventTimestamp"]),
    (H.vehicle_tick_schedule, S.VEHICLE_TICK_SCHEDULE_SQL, ["vehicle_id", "tick_us"]),
    (H.vehicle_state_as_of, S.VEHICLE_STATE_AS_OF_SQL, ["vehicle_id"]),
    (H.vehicles_over_limit, S.VEHICLES_OVER_LIMIT_SQL, ["vehicleId"]),
    (H.breach_episodes, S.BREACH_EPISODES_SQL, ["vehicle_id", "breach_start"]),
    (H.unreported_breaches, S.UNREPORTED_BREACHES_SQL, ["vehicle_id", "breach_start"]),
    (H.breach_alert_latency, S.BREACH_ALERT_LATENCY_SQL, ["vehicle_id", "breach_start"]),
    (H.alert_settings_comparison, S.ALERT_SETTINGS_COMPARISON_SQL, ["limit_kmh", "interval_s"]),
    (H.alert_summary_by_vehicle, S.ALERT_SUMMARY_BY_VEHICLE_SQL, ["vehicleId"]),
    (H.alerts_per_hour, S.ALERTS_PER_HOUR_SQL, ["hour_start"]),
    (H.alerts_in_seconds, S.ALERTS_IN_SECONDS_SQL, ["vehicleId", "eventTimestamp"]),
    (H.silent_breach_vehicles, S.SILENT_BREACH_VEHICLES_SQL, ["vehicleId"]),
    (H.top_cma_vehicles, S.TOP_CMA_VEHICLES_SQL, ["rank"]),
    (H.cma_vs_overall_speed, S.CMA_VS_OVERALL_SPEED_SQL, ["vehicle_id"]),
    (H.distance_by_vehicle_day, S.DISTANCE_BY_VEHICLE_DAY_SQL, ["vehicle_id", "day"]),
    (H.peak_speed_by_vehicle, S.PEAK_SPEED_BY_VEHICLE_SQL, ["vehicle_id"]),
    (H.implausible_segments, S.IMPLAUSIBLE_SEGMENTS_SQL, ["vehicle_id", "timestamp"]),
    (H.trip_sessions, S.TRIP_SESSIONS_SQL, ["vehicle_id", "trip_start"]),
    (H.vehicle_daily_activity, S.VEHICLE_DAILY_ACTIVITY_SQL, ["vehicle_id", "time_frame"]),
    (H.daily_state_snapshots, S.DAILY_STATE_SNAPSHOTS_SQL, ["vehicle_id", "day"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, job, sql, key, which):
    data_dir = request.getfixturevalue(which)
    got = normalise(to_pandas(job(spark, data_dir)))
    want = normalise(duck(data_dir).execute(sql).df())
    want = want[got.columns] if set(got.columns) <= set(want.columns) else want
    if job is H.dedupe_pings:
        # Rows tied on (record_ts, lat, lon) may keep any copy; compare what decides the choice.
        cols = ["vehicle_id", "timestamp", "record_ts", "lat", "lon"]
        got, want = got[cols], want[cols]
    assert_same_rows(got, want, key)


def test_small_chunks_give_the_same_alerts(spark, small_dir):
    """Cutting every vehicle into many tiny chunks must not change any alert."""
    whole = to_pandas(H.batch_speed_alerts(spark, small_dir))
    spark.conf.set("fleetpulse.scan.chunkRows", "5")
    try:
        chunked = to_pandas(H.batch_speed_alerts(spark, small_dir))
    finally:
        spark.conf.unset("fleetpulse.scan.chunkRows")
    assert_same_rows(chunked, whole, ["vehicleId", "eventTimestamp"], rel=1e-12)


def test_kept_pings_laws(spark, odd_dir):
    """No two kept rows share a key, and cleaning the cleaned rows changes nothing."""
    from fleetpulse.operators.motion import dedupe_pings

    kept = H.dedupe_pings(spark, odd_dir)
    assert kept.groupBy("vehicle_id", "timestamp").count().where("count > 1").count() == 0
    again = dedupe_pings(kept)
    assert again.exceptAll(kept).count() == 0 and kept.exceptAll(again).count() == 0
