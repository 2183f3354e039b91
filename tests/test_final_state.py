"""Each vehicle's last monitor state, against a plain-Python walk over the kept pings."""

import pytest
from walk_monitor import states

from fleetpulse.plans import history


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_final_state_is_the_last_ping_of_each_vehicle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    kept = [(x.vehicle_id, x.timestamp, x.lat, x.lon) for x in history.dedupe_pings(spark, data_dir).collect()]
    want = {vehicle: seq[-1] for vehicle, seq in states(kept).items()}
    got = history.vehicle_final_state(spark, data_dir).collect()
    assert sorted(x.vehicleID for x in got) == sorted(want)
    for x in got:
        timestamp, cma, over, start, n = want[x.vehicleID]
        assert (x.currentEvent.timestamp, x["count"], x.timestampStart) == (timestamp, n, start)
        assert x.timestampFinish == (timestamp if over else 0) and x.currentCumAvg == pytest.approx(cma, rel=1e-9)
