"""Replays, resumes, upserts, folds and cleaners against plain-Python versions."""

import math
import os

import pandas as pd
import pytest
from helpers import assert_same_rows, to_pandas
from pyspark.sql import functions as F
from walk_monitor import alerts as walk_alerts
from walk_monitor import haversine_km

from fleetpulse.plans import history, quality, replay


def _ieee_speed(p, r):
    """Segment speed with the monitor's uncapped formula and IEEE division."""
    dlat = math.radians(r[2] - p[2]) / 2
    dlon = math.radians(r[3] - p[3]) / 2
    a = math.sin(dlat) * math.sin(dlat) + math.sin(dlon) * math.sin(dlon) * math.cos(math.radians(p[2])) * math.cos(
        math.radians(r[2])
    )
    km = 6371.0 * (2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))) if 0 <= a <= 1 else float("nan")
    hours = (r[1] - p[1]) / 3.6e9
    if hours == 0:
        return float("nan") if km == 0 or math.isnan(km) else math.inf
    return km / hours


def _fold(rows):
    """rows in fold order: (stamp, timestamp, lat, lon). Returns count, cma, nan_at."""
    cma, n, nan_at, prev = 0.0, 0, None, None
    for r in rows:
        if prev is not None:
            speed = _ieee_speed(prev, r)
            with_nan = cma + (speed - cma) / (n + 1) if not (math.isinf(cma) and math.isinf(speed)) else float("nan")
            if math.isinf(cma) and not math.isnan(speed):
                with_nan = float("nan")
            cma, n = with_nan, n + 1
            if math.isnan(cma) and nan_at is None:
                nan_at = r[0]
        prev = r
    return n, cma, nan_at


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(b))
    return a == b


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_arrival_order_state_matches_sequential_fold(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pings = spark.read.parquet(os.path.join(data_dir, "pings.parquet")).toPandas()
    pings = pings.sort_values(["vehicle_id", "record_ts", "timestamp", "lat", "lon"], kind="stable")
    got = to_pandas(replay.arrival_order_state(spark, data_dir)).set_index("vehicle_id")
    assert len(got) == pings["vehicle_id"].nunique()
    for v, group in pings.groupby("vehicle_id"):
        rows = list(zip(group["record_ts"], group["timestamp"].astype("int64"), group["lat"], group["lon"]))
        n, cma, nan_at = _fold(rows)
        mine = got.loc[v]
        assert mine["count"] == n and mine["last_timestamp"] == rows[-1][1]
        assert _close(float(mine["cma"]), float(cma), rel=1e-6), (v, mine["cma"], cma)
        assert (pd.isna(mine["nan_at"]) and nan_at is None) or pd.Timestamp(mine["nan_at"]) == pd.Timestamp(nan_at).tz_localize(None)


def test_resume_matches_python_fold(spark, small_dir):
    states = spark.read.parquet(os.path.join(small_dir, "vehicle_states.parquet")).toPandas()
    kept = to_pandas(history.dedupe_pings(spark, small_dir))
    saved = {r.vehicleID: r for r in states.itertuples()}
    result, horizon = [], max(
        int(kept["timestamp"].max()), int(max(r.currentEvent["timestamp"] for r in states.itertuples()))
    ) + 30_000_000
    for v in set(kept["vehicle_id"]) | set(saved):
        rows = kept[kept["vehicle_id"] == v].sort_values("timestamp")
        seq = []
        if v in saved:
            s = saved[v]
            ev = s.currentEvent
            rows = rows[rows["timestamp"] > ev["timestamp"]]
            cma, n, start = s.currentCumAvg, int(s.count), int(s.timestampStart)
            over = cma >= 20 and not math.isnan(cma)
            prev = (int(ev["timestamp"]), ev["lat"], ev["lon"])
            seq.append((prev[0], cma, over, start if over else 0))
        else:
            cma, n, start, over, prev = 0.0, 0, 0, False, None
        for r in rows.itertuples():
            if prev is not None:
                v_kmh = haversine_km(prev[1], prev[2], r.lat, r.lon) / ((r.timestamp - prev[0]) / 3.6e9)
                cma = cma + (v_kmh - cma) / (n + 1)
                n += 1
            now_over = cma >= 20 and not math.isnan(cma)
            if now_over and not over:
                start = int(r.timestamp)
            over = now_over
            prev = (int(r.timestamp), r.lat, r.lon)
            seq.append((prev[0], cma, over, start if over else 0))
        if not seq:
            continue
        t0, i, k = seq[0][0], 0, 1
        while t0 + k * 30_000_000 <= horizon:
            tick = t0 + k * 30_000_000
            while i + 1 < len(seq) and seq[i + 1][0] <= tick:
                i += 1
            ts, c, o, st = seq[i]
            if o:
                result.append((st, ts, v, tick // 1_000_000, c))
            k += 1
    want = pd.DataFrame(result, columns=["timestampStart", "timestampFinish", "vehicleId", "eventTimestamp", "cumAvgSpeed"])
    got = to_pandas(replay.resume_speed_alerts(spark, small_dir))
    assert_same_rows(got, want, ["vehicleId", "eventTimestamp"], rel=1e-6)


def test_merge_late_pings_equals_one_pass(spark, small_dir, tmp_path):
    merged = replay.merge_late_pings(spark, small_dir, table=str(tmp_path / "t"))
    whole = history.dedupe_pings(spark, small_dir)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_merge_late_pings_with_a_busy_vehicle(spark, tmp_path):
    """A vehicle with most of the pings has its part of a join split; the pings are made up for the test."""
    texts = ["line_id", "direction", "journey_pattern_id", "time_frame", "vehicle_journey_id", "operator", "block_id", "stop_id"]
    pings = spark.range(60_000).selectExpr(
        "id * 1000000 as timestamp", *[f"sha2(concat(id, '{c}'), 256) as {c}" for c in texts], "0D as congestion", "0D as delay", "0 as at_stop",
        "if(id % 20 = 0, cast(id % 7 as string), 'busy') as vehicle_id", "53D + id % 9 / 1000 as lat", "-6D as lon",
        "timestamp_seconds(if(id % 3 = 0, 1741500000, 1741000000) + id) as record_ts",
    )
    pings.write.parquet(str(tmp_path / "pings.parquet"))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        merged = replay.merge_late_pings(spark, str(tmp_path), table=str(tmp_path / "t")).count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    changed = {tuple(x) for x in spark.read.parquet(str(tmp_path / "t" / "changed_vehicles")).collect()}
    late = pings.where("timestamp % 3000000 = 0").groupBy("vehicle_id").agg({"timestamp": "min"})
    assert merged == 60_000
    assert changed == {tuple(x) for x in late.collect()}


def test_incremental_alerts_equal_full_run(spark, small_dir, tmp_path):
    got = to_pandas(replay.incremental_speed_alerts(spark, small_dir, table=str(tmp_path / "a")))
    want = to_pandas(history.batch_speed_alerts(spark, small_dir))
    assert_same_rows(got, want, ["vehicleId", "eventTimestamp"], rel=1e-12)


def test_affected_vehicles_are_worked_out_once(spark, small_dir, tmp_path, monkeypatch):
    """The alert table is written from old alerts and stored results, not by comparing the pings again."""
    read, write = {}, replay.write_table
    monkeypatch.setattr(replay, "write_table", lambda df, path: read.update({path: df.inputFiles()}) or write(df, path))
    replay.incremental_speed_alerts(spark, small_dir, table=str(tmp_path / "a"))
    files = read[str(tmp_path / "a" / "alerts" / "v1")]
    assert files and not any("/a/pings/" in x for x in files)


def test_late_rows_without_a_vehicle_are_kept_beside_the_stored_ones(spark, small_dir, tmp_path):
    """Rows without a vehicle belong to none that could change; these are made up for the test."""
    rows = spark.read.parquet(os.path.join(small_dir, "pings.parquet")).limit(3).withColumn("vehicle_id", F.lit(None).cast("string"))
    rows = rows.withColumn("timestamp", F.lit(7).cast("long")).withColumn("lat", F.lit(53.0)).withColumn("lon", F.lit(-6.0))
    for _ in range(2):
        path, changed = replay.upsert_pings(spark, str(tmp_path / "t"), rows)
    assert spark.read.parquet(path).count() == 2 and changed.isEmpty()


def test_custom_fold_agrees_with_aggregates(spark, small_dir):
    spark.conf.set("fleetpulse.scan.chunkRows", "7")
    try:
        folded = to_pandas(replay.custom_vehicle_fold(spark, small_dir)).set_index("vehicle_id")
    finally:
        spark.conf.unset("fleetpulse.scan.chunkRows")
    peaks = to_pandas(history.peak_speed_by_vehicle(spark, small_dir)).set_index("vehicle_id")
    overall = to_pandas(history.cma_vs_overall_speed(spark, small_dir)).set_index("vehicle_id")
    for v, row in peaks.iterrows():
        assert folded.loc[v, "segments"] == row["segments"]
        assert _close(float(folded.loc[v, "peak_kmh"]), float(row["peak_kmh"]))
        assert folded.loc[v, "peak_timestamp"] == row["peak_timestamp"]
        assert _close(float(folded.loc[v, "km"]), float(overall.loc[v, "total_km"]))


def test_clean_tracks_greedy_rule(spark, odd_dir):
    kept = to_pandas(history.dedupe_pings(spark, odd_dir))
    kept = kept[~((kept["lat"] == 0) & (kept["lon"] == 0))].sort_values(["vehicle_id", "timestamp"])
    want = set()
    for v, group in kept.groupby("vehicle_id"):
        anchor = None
        for r in group.itertuples():
            if anchor is None or haversine_km(anchor[1], anchor[2], r.lat, r.lon) / ((r.timestamp - anchor[0]) / 3.6e9) <= 150:
                anchor = (r.timestamp, r.lat, r.lon)
                want.add((v, int(r.timestamp)))
    got = to_pandas(quality.clean_gps_tracks(spark, odd_dir))
    assert set(zip(got["vehicle_id"], got["timestamp"].astype("int64"))) == want


def test_approximations_within_bounds(spark, small_dir):
    from fleetpulse.plans import analytics

    pings = spark.read.parquet(os.path.join(small_dir, "pings.parquet")).toPandas()
    hours = pings.assign(h=pings["timestamp"] // 3_600_000_000).groupby("h")
    approx = to_pandas(analytics.approx_active_vehicles_per_hour(spark, small_dir))
    exact = hours["vehicle_id"].nunique()
    assert len(approx) == len(exact)
    for r in approx.itertuples():
        h = int(pd.Timestamp(r.hour_start).value // 3_600_000_000_000)
        assert abs(r.vehicles - exact[h]) <= 0.05 * exact[h]
        assert r.pings == hours.size()[h]
    top = to_pandas(analytics.approx_top_reporting_vehicles(spark, small_dir)).set_index("vehicle_id")
    counts = pings["vehicle_id"].value_counts()
    total = len(pings)
    for v, n in counts.items():
        if n >= 0.01 * total:
            assert v in top.index
        if n < 0.005 * total:
            assert v not in top.index
    for v, row in top.iterrows():
        assert abs(row["est_rows"] - counts[v]) <= 0.001 * total


def test_csv_arrival_order_state_matches_sequential_fold(spark, odd_dir):
    from fleetpulse.plans.topics import parse_ping_lines

    lines = to_pandas(parse_ping_lines(spark, odd_dir))
    lines = lines[lines["valid"].astype(bool)].copy()
    lines["_name"] = lines["file_name"].map(lambda s: s.encode("utf-8"))
    lines = lines.sort_values(["vehicle_id", "_name", "line_no"])
    got = to_pandas(replay.csv_arrival_order_state(spark, odd_dir)).set_index("vehicle_id")
    assert len(got) == lines["vehicle_id"].nunique()
    for v, group in lines.groupby("vehicle_id"):
        rows = list(zip(group["line_no"], group["timestamp"].astype("int64"), group["lat"], group["lon"]))
        n, cma, _ = _fold(rows)
        mine = got.loc[v]
        assert mine["count"] == n and mine["last_timestamp"] == rows[-1][1]
        assert mine["last_file"] == group["file_name"].iloc[-1] and mine["last_line_no"] == group["line_no"].iloc[-1]
        assert _close(float(mine["cma"]), float(cma), rel=1e-6), (v, mine["cma"], cma)


def test_clean_tracks_with_tiny_chunks(spark, odd_dir):
    """The settling loop gives the sequential answer even when every chunk holds a few pings."""
    spark.conf.set("fleetpulse.scan.chunkRows", "3")
    try:
        small = to_pandas(quality.clean_gps_tracks(spark, odd_dir))
    finally:
        spark.conf.unset("fleetpulse.scan.chunkRows")
    whole = to_pandas(quality.clean_gps_tracks(spark, odd_dir))
    assert set(zip(small["vehicle_id"], small["timestamp"])) == set(zip(whole["vehicle_id"], whole["timestamp"]))


def test_approx_speed_quantiles_within_rank_error(spark, small_dir):
    from fleetpulse.plans import analytics

    segs = to_pandas(history.segments(spark, small_dir, keep=["line_id"]))
    segs = segs[segs["line_id"].notna()]
    got = to_pandas(analytics.approx_speed_quantiles_by_line(spark, small_dir)).set_index("line_id")
    assert set(got.index) == set(segs["line_id"])
    for line, group in segs.groupby("line_id"):
        speeds = sorted(group["speed_kmh"])
        n = len(speeds)
        assert got.loc[line, "segments"] == n
        for col, q in (("p50_kmh", 0.5), ("p90_kmh", 0.9), ("p99_kmh", 0.99)):
            exact_rank = next(i for i, v in enumerate(speeds, 1) if i >= q * n)
            value = got.loc[line, col]
            ranks = [i for i, v in enumerate(speeds, 1) if v == value]
            assert ranks, (line, col)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (line, col)
