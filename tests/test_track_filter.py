"""The track filter against a walk over all pings, with chunks of few rows."""

import numpy as np
from helpers import to_pandas
from walk_monitor import haversine_km

from fleetpulse.operators.greedy import greedy_speed_filter


def walk(track):
    kept, last = [], None
    for ts, lat, lon in track:
        if last is None or haversine_km(last[1], last[2], lat, lon) / ((ts - last[0]) / 3.6e9) <= 150:
            kept.append(ts)
            last = ts, lat, lon
    return kept


def test_bad_fixes_at_every_chunk_border(spark):
    """Made-up tracks: runs of scattered fixes, a long stay elsewhere, and a single ping."""
    rng = np.random.default_rng(5)
    tracks = {"one": [(0, 53.0, -6.0)]}
    for name, share in (("few", 0.05), ("many", 0.5), ("most", 0.9)):
        bad = rng.random(300) < share
        tracks[name] = [(i * 20_000_000, 53 + i * 1e-4 + b * rng.normal(), -6 + b * rng.normal()) for i, b in enumerate(bad.tolist())]
    tracks["away"] = [(i * 20_000_000, 53.0 + (40 <= i < 200), -6.0) for i in range(400)]
    tracks["starts badly"] = [(i * 20_000_000, 53.0 + 2 * (i == 0), -6.0) for i in range(600)]
    rows = [(v, int(t), float(a), float(b)) for v, track in tracks.items() for t, a, b in track]
    nobody = [(None, 0, 53.0, -6.0)]  # a ping without a vehicle is on no track
    positions = spark.createDataFrame(rows + nobody, "vehicle_id string, timestamp long, lat double, lon double")
    want = {(v, t) for v, track in tracks.items() for t in walk(track)}
    assert len(want) < len(rows)
    for chunk_rows in (9, 1000):
        got = to_pandas(greedy_speed_filter(positions, 150, chunk_rows))
        assert len(got) == len(want) and set(zip(got["vehicle_id"], got["timestamp"], strict=True)) == want
    rejected = greedy_speed_filter(positions, 150, 9, rejected=True).collect()
    assert len(rejected) == len(rows) - len(want) and {tuple(x) for x in rejected} == {x[:2] for x in rows} - want
    assert greedy_speed_filter(positions.limit(0), 150, 9).collect() == []
