"""Repair of the alert archive, recovery of malformed pings, and the slowdown map."""

import os
from bisect import bisect_left

import pytest
from helpers import assert_same_rows, duck, to_pandas
from plain_decode import PING_FIELDS, PING_TEXT, decode_ping, salvage_ping

from fleetpulse.plans import analytics, analytics_sql, quality, topics
from fleetpulse.plans.history import speed_alerts


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archive_gets_the_alerts_it_lacks(spark, request, tmp_path, which):
    data_dir, table = request.getfixturevalue(which), str(tmp_path / "alerts")
    repaired = topics.backfill_alert_archive(spark, data_dir, table=table).collect()
    columns = topics.archive_alert_topic(spark, data_dir).columns
    archive = {tuple(x) for x in topics.archive_alert_topic(spark, data_dir).collect()}
    times = {}
    for x in sorted(archive, key=lambda x: x[3]):
        times.setdefault(x[2], []).append(x[3])

    def near(vehicle, second):
        own = times.get(vehicle, [])
        at = bisect_left(own, second - 30)
        return at < len(own) and own[at] <= second + 30

    missing = {tuple(x) for x in speed_alerts(spark, data_dir).collect() if not near(x.vehicleId, x.eventTimestamp)}
    assert {tuple(x[c] for c in columns) for x in repaired if not x.backfilled} == archive
    found = [(x.vehicleId, x.eventTimestamp, x.timestampStart, x.timestampFinish) for x in repaired if x.backfilled]
    assert len(found) == len(missing) and set(found) == {(x[2], x[3], x[0], x[1]) for x in missing}
    again = topics.backfill_alert_archive(spark, data_dir, table=table)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, repaired))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_malformed_pings_are_recovered_once(spark, request, tmp_path, which):
    data_dir, table = request.getfixturevalue(which), str(tmp_path / "recovered")
    messages = spark.read.parquet(os.path.join(data_dir, "ping_messages.parquet")).where("value is not null").collect()
    malformed = {(x.partition, x.offset): x.value for x in messages if decode_ping(x.value)[0]}
    want = {k: salvage_ping(v) for k, v in malformed.items()}
    got = topics.recover_quarantined_pings(spark, data_dir, table=table).collect()
    assert {(x.partition, x.offset) for x in got} == {k for k, v in want.items() if v} and got
    for x in got:
        expected = want[x.partition, x.offset]
        assert all(x[f] == expected[f] for f in PING_FIELDS if f not in PING_TEXT or expected[f] is not None)
        assert any(x[f] is None for f in PING_FIELDS)
    rest = spark.read.parquet(os.path.join(table, "quarantine")).collect()
    assert {(x.partition, x.offset): x.value for x in rest} == {k: malformed[k] for k, v in want.items() if not v}
    assert topics.recover_quarantined_pings(spark, data_dir, table=table).count() == len(got)


def test_slowdown_map_matches_reference_sql(spark, small_dir, tmp_path):
    got = to_pandas(analytics.traffic_slowdown_map(spark, small_dir))
    quality.clean_gps_tracks(spark, small_dir, output=str(tmp_path / "tracks"))
    con = duck(small_dir)
    con.execute(f"CREATE VIEW tracks AS SELECT * FROM read_parquet('{tmp_path}/tracks/*.parquet')")
    assert_same_rows(got, con.execute(analytics_sql.TRAFFIC_SLOWDOWN_MAP_SQL).df(), ["cell_lat", "cell_lon", "hour"])
