"""Alerts that GPS faults raise or hide, against the alerts of both runs."""

import os

import pytest
from helpers import to_pandas

from fleetpulse.operators import motion
from fleetpulse.plans import history, quality


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_alerts_of_both_runs_are_compared(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    out = str(tmp_path / "clean")
    got = to_pandas(quality.gps_fault_alerts(spark, data_dir, output=out)).set_index("vehicle_id")
    raw = {(x.vehicleId, x.eventTimestamp) for x in history.speed_alerts(spark, data_dir).collect()}
    clean = {(x.vehicleId, x.eventTimestamp) for x in spark.read.json(out).collect()}
    assert set(got.index) == {v for v, _ in raw | clean}
    for column, want in (("confirmed", raw & clean), ("false_alerts", raw - clean), ("missed_alerts", clean - raw)):
        assert got[column].sum() == len(want)
        assert all(got.loc[v, column] == sum(x == v for x, _ in want) for v in got.index[:20])
    same = got[got["dropped_pings"] == 0]
    assert (same["false_alerts"] == 0).all() and (same["missed_alerts"] == 0).all()
    assert same["raw_cma"].to_list() == pytest.approx(same["clean_cma"].to_list(), rel=1e-12)


def test_a_jump_raises_false_alerts(spark, tmp_path):
    """A made-up standing vehicle with one impossible jump alerts only in the raw run."""
    rows = [(i * 60_000_000, 53.3 + (i == 2), -6.2) for i in range(6)]
    columns = "line_id string, direction string, journey_pattern_id string, time_frame string, vehicle_journey_id string, operator string"
    pings = spark.createDataFrame(rows, "timestamp long, lat double, lon double").selectExpr(
        "timestamp", *[f"cast(null as string) as {c.split()[0]}" for c in columns.split(", ")], "0D as congestion", "lon", "lat", "0D as delay",
        "'' as block_id", "'7' as vehicle_id", "'' as stop_id", "0 as at_stop", "timestamp_micros(timestamp) as record_ts",
    )
    pings.write.parquet(os.path.join(str(tmp_path), "pings.parquet"))
    (x,) = quality.gps_fault_alerts(spark, str(tmp_path)).collect()
    assert (x.confirmed, x.missed_alerts, x.dropped_pings, x.clean_cma) == (0, 0, 1, 0.0)
    assert x.false_alerts == 8 and x.raw_cma > 20


def test_cleaned_tracks_are_not_copied(spark, small_dir, monkeypatch):
    """The cleaned pings are in a table already; only the raw run has to store its kept pings."""
    written, stage = [], motion.stage
    monkeypatch.setattr(motion, "stage", lambda df, name: written.append(name) or stage(df, name))
    quality.gps_fault_alerts(spark, small_dir)
    assert written == ["kept-pings", "averages", "averages"]


def test_only_averages_are_written_between_the_steps(spark, small_dir, tmp_path, monkeypatch):
    """The checks need no distances or sums, so the large intermediate tables go without them."""
    written, stage = [], motion.stage
    monkeypatch.setattr(motion, "stage", lambda df, name: written.append(set(df.columns)) or stage(df, name))
    quality.gps_fault_alerts(spark, small_dir, output=str(tmp_path / "clean"))
    assert written and not any(columns & {"km", "hours", "speed_kmh", "prev_lat", "_speed_sum"} for columns in written)
