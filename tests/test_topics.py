"""Topic decoding, encoding round trips and the alert archive against plain-Python versions."""

import json
import os

import pandas as pd
import pytest
from helpers import to_pandas
from plain_decode import PING_FIELDS, decode_alert, decode_ping

from fleetpulse.plans import topics


def _messages(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).toPandas()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_decode_ping_messages_matches_python_decoder(spark, request, which):
    data_dir = request.getfixturevalue(which)
    msgs = _messages(spark, data_dir, "ping_messages")
    got = to_pandas(topics.decode_ping_messages(spark, data_dir)).set_index(["partition", "offset"])
    bad = to_pandas(topics.malformed_ping_messages(spark, data_dir)).set_index(["partition", "offset"])
    msgs = msgs[msgs["value"].notna()]
    assert len(got) == len(msgs)
    for row in msgs.itertuples():
        reason, fields = decode_ping(row.value)
        mine = got.loc[(row.partition, row.offset)]
        assert bool(mine["valid"]) == (reason is None), row.value
        if reason is None:
            for f in PING_FIELDS:
                assert mine[f] == fields[f], (f, row.value)
        else:
            assert bad.loc[(row.partition, row.offset), "reason"] == reason, row.value


def test_decoder_edge_cases(spark):
    # Made-up messages for the test: trailing text, arrays, NaN, quoted numbers, wrong types.
    base = {f: "x" for f in PING_FIELDS}
    base.update(timestamp="1740963658000000", congestion=0.0, lon=-7.1, lat=52.4, delay=1, at_stop=0)
    good = json.dumps(base)
    cases = [
        good,
        good + " trailing",
        "[" + good + "]",
        good.replace('"lat": 52.4', '"lat": NaN'),
        good.replace('"at_stop": 0', '"at_stop": 0.5'),
        good.replace('"at_stop": 0', '"at_stop": "7"'),
        good.replace('"line_id": "x"', '"line_id": true'),
        good.replace('"line_id": "x"', '"line_id": 46'),
        good.replace('"timestamp": "1740963658000000"', '"timestamp": "1.5"'),
        good.replace('"delay": 1', '"delay": "1e3"'),
        "   ",
        '{"timestamp": 1}',
    ]
    df = spark.createDataFrame([(i, 0, None, v, None) for i, v in enumerate(cases)], "offset long, partition int, key string, value string, record_ts timestamp")
    from fleetpulse.sources.messages import decode_pings

    got = to_pandas(decode_pings(df)).sort_values("offset")
    for value, (_, mine) in zip(cases, got.iterrows()):
        reason, fields = decode_ping(value)
        assert mine["reason"] == reason or (reason is None and pd.isna(mine["reason"])), value
        if reason is None:
            for f in PING_FIELDS:
                assert mine[f] == fields[f], (f, value)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_alert_archive_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    msgs = _messages(spark, data_dir, "alert_messages")
    msgs = msgs[msgs["value"].notna()].sort_values(["record_ts", "partition", "offset"])
    first, reasons = {}, {}
    for row in msgs.itertuples():
        reason, fields = decode_alert(row.value)
        reasons[(row.partition, row.offset)] = reason
        if reason is None:
            first.setdefault((fields["vehicleId"], fields["eventTimestamp"]), fields)
    archive = to_pandas(topics.archive_alert_topic(spark, data_dir))
    assert len(archive) == len(first)
    for row in archive.itertuples():
        want = first[(row.vehicleId, row.eventTimestamp)]
        assert (row.timestampStart, row.timestampFinish, row.cumAvgSpeed) == (
            want["timestampStart"], want["timestampFinish"], want["cumAvgSpeed"])
    bad = to_pandas(topics.malformed_alert_messages(spark, data_dir))
    assert {(r.partition, r.offset): r.reason for r in bad.itertuples()} == {k: v for k, v in reasons.items() if v}
    latest = to_pandas(topics.latest_alert_by_vehicle(spark, data_dir)).set_index("vehicleId")
    per_vehicle = pd.DataFrame(list(first.values())).groupby("vehicleId")
    assert dict(latest["alerts"]) == dict(per_vehicle.size())
    assert dict(latest["eventTimestamp"]) == dict(per_vehicle["eventTimestamp"].max())


def test_archive_merge_is_idempotent(spark, small_dir, tmp_path):
    table = str(tmp_path / "archive")
    once = to_pandas(topics.archive_alert_topic(spark, small_dir, table=table))
    twice = to_pandas(topics.archive_alert_topic(spark, small_dir, table=table))
    key = ["vehicleId", "eventTimestamp"]
    pd.testing.assert_frame_equal(once.sort_values(key).reset_index(drop=True), twice.sort_values(key).reset_index(drop=True))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_messages_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pings = spark.read.parquet(os.path.join(data_dir, "pings.parquet")).toPandas()
    msgs = to_pandas(topics.publish_ping_table(spark, data_dir))
    assert len(msgs) == len(pings)
    decoded = [json.loads(v) for v in msgs["value"]]
    assert all(isinstance(d["timestamp"], str) and d["timestamp"] == str(t) for d, t in zip(decoded, msgs["timestamp"]))
    assert sorted((d["vehicle_id"], int(d["timestamp"])) for d in decoded) == sorted(
        zip(pings["vehicle_id"], pings["timestamp"].astype("int64"))
    )


def test_loaded_messages_decode_back(spark, small_dir):
    from fleetpulse.sources.messages import decode_pings

    msgs = topics.load_ping_files(spark, small_dir)
    parsed = topics.parse_ping_lines(spark, small_dir).where("valid")
    as_topic = msgs.selectExpr("line_no as offset", "0 as partition", "key", "value", "cast(null as timestamp) as record_ts")
    decoded = decode_pings(as_topic)
    assert decoded.where("not valid").count() == 0
    back = decoded.selectExpr("key", *PING_FIELDS).drop("key")
    assert back.exceptAll(parsed.select(*PING_FIELDS)).count() == 0
    assert parsed.select(*PING_FIELDS).exceptAll(back).count() == 0


def test_encoded_alerts_round_trip(spark, small_dir):
    from fleetpulse.plans.history import batch_speed_alerts

    msgs = to_pandas(topics.encode_alerts(spark, small_dir))
    alerts = to_pandas(batch_speed_alerts(spark, small_dir))
    assert len(msgs) == len(alerts)
    decoded = pd.DataFrame([json.loads(v) for v in msgs["value"]])
    key = ["vehicleId", "eventTimestamp"]
    pd.testing.assert_frame_equal(
        decoded[alerts.columns].sort_values(key).reset_index(drop=True), alerts.sort_values(key).reset_index(drop=True)
    )


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cadence_gaps_and_reconciliation(spark, request, which):
    from fleetpulse.plans.history import batch_speed_alerts

    data_dir = request.getfixturevalue(which)
    archive = to_pandas(topics.archive_alert_topic(spark, data_dir)).sort_values(["vehicleId", "eventTimestamp"])
    want = set()
    for v, group in archive.groupby("vehicleId"):
        rows = list(zip(group["eventTimestamp"], group["timestampStart"]))
        for (t1, s1), (t2, s2) in zip(rows, rows[1:]):
            if s1 == s2 and t2 - t1 > 35:
                want.add((v, s1, t1, t2, t2 - t1))
    gaps = to_pandas(topics.alert_cadence_gaps(spark, data_dir))
    assert set(map(tuple, gaps[["vehicleId", "timestampStart", "gap_from", "gap_to", "gap_s"]].values.tolist())) == want

    recomputed = to_pandas(batch_speed_alerts(spark, data_dir))
    rec = to_pandas(topics.reconcile_alert_archive(spark, data_dir)).set_index("vehicleId")
    vehicles = set(archive["vehicleId"]) | set(recomputed["vehicleId"])
    assert set(rec.index) == vehicles
    for v in vehicles:
        a = archive[archive["vehicleId"] == v]
        r = recomputed[recomputed["vehicleId"] == v]
        assert rec.loc[v, "archived"] == len(a) and rec.loc[v, "recomputed"] == len(r)
        status = "both" if len(a) and len(r) else ("archive_only" if len(a) else "recomputed_only")
        assert rec.loc[v, "status"] == status


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_alerts_are_located_at_the_last_ping(spark, request, which):
    from bisect import bisect_right

    data_dir = request.getfixturevalue(which)
    pings = spark.read.parquet(os.path.join(data_dir, "pings.parquet")).where("not isnan(lat) and not isnan(lon)").collect()
    best = {}
    for p in pings:
        rank = (p.record_ts, p.lat, p.lon, p.line_id is None, (p.line_id or "").encode())
        if (p.vehicle_id, p.timestamp) not in best or rank < best[p.vehicle_id, p.timestamp][0]:
            best[p.vehicle_id, p.timestamp] = (rank, (p.timestamp, p.lat, p.lon, p.line_id))
    tracks = {}
    for (vehicle, _), (_, fix) in sorted(best.items(), key=lambda x: x[0]):
        if fix[1:3] != (0, 0):
            tracks.setdefault(vehicle, []).append(fix)
    got = topics.locate_archived_alerts(spark, data_dir).collect()
    archive = {(x.vehicleId, x.eventTimestamp): x.cumAvgSpeed for x in topics.archive_alert_topic(spark, data_dir).collect()}
    assert {(x.vehicleId, x.eventTimestamp): x.cumAvgSpeed for x in got} == archive and len(got) == len(archive)
    for x in got:
        track = tracks.get(x.vehicleId, [])
        at = bisect_right([t[0] for t in track], x.eventTimestamp * 1_000_000)
        want = track[at - 1] if at else (None,) * 4
        assert (x.position_timestamp, x.lat, x.lon, x.line_id) == want
        assert x.age_us == (x.eventTimestamp * 1_000_000 - want[0] if at else None)
