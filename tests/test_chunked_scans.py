"""Property tests: the chunked scans agree with a sequential walk for any chunk size."""

import math

from helpers import to_pandas
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from walk_monitor import states as walk_states

from fleetpulse.config import MonitorConfig
from fleetpulse.operators.motion import motion_states
from fleetpulse.operators.ordered_scan import add_chunks, with_neighbors, with_running

# Made-up tracks for the test: a few vehicles, distinct times, small moves and
# occasional jumps so that averages cross the limit in both directions.
track = st.lists(
    st.tuples(
        st.sampled_from(["A", "b", "0042", "42"]),
        st.integers(min_value=0, max_value=4000),
        st.floats(min_value=-0.02, max_value=0.02),
        st.floats(min_value=-0.02, max_value=0.02),
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=track, chunk=st.integers(min_value=1, max_value=9))
def test_running_state_matches_walk(spark, rows, chunk):
    pings = [(v, 1_740_000_000_000_000 + t * 1_000_000, 53.0 + dlat, -6.0 + dlon) for v, t, dlat, dlon in rows]
    df = spark.createDataFrame(pings, "vehicle_id string, timestamp long, lat double, lon double")
    got = to_pandas(motion_states(df, MonitorConfig(), chunk))
    want = {(v, ts): s for v, seq in walk_states(pings).items() for ts, *s in seq}
    assert len(got) == len(want)
    for r in got.itertuples():
        cma, over, start, n = want[(r.vehicle_id, r.timestamp)]
        assert math.isclose(r.cma, cma, rel_tol=1e-9, abs_tol=1e-9)
        assert r.over == over and r.breach_start == start and r.segment_count == n


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=80), chunk=st.integers(1, 7))
def test_neighbours_and_running_max_without_keys(spark, values, chunk):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "pos long, v long")
    chunked = add_chunks(df, [], "pos", chunk)
    out = with_running(
        with_neighbors(chunked, [], ["pos"], prev={"prev_v": "v"}, nxt={"next_v": "v"}),
        [],
        ["pos"],
        {"top": ("max", "v"), "total": ("sum", "v")},
        exclusive=True,
    )
    got = {r.pos: r for r in out.collect()}
    for i, v in enumerate(values):
        r = got[i]
        assert r.prev_v == (values[i - 1] if i else None)
        assert r.next_v == (values[i + 1] if i + 1 < len(values) else None)
        assert r.top == max(values[: i + 1]) and r.total == sum(values[: i + 1])
        assert r.top_before == (max(values[:i]) if i else None)


def test_busy_vehicle_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from fleetpulse.operators.ordered_scan import CHUNK, add_chunks

    # A tenth of a percent of the times lie far off on either side.
    far = F.when(F.col("id") % 1000 == 0, (F.col("id") - 10_000) * 1000).otherwise(F.col("id"))
    rows = spark.range(20_000).select(F.lit("busy").alias("vehicle_id"), far.alias("timestamp"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chunks = add_chunks(rows, ["vehicle_id"], "timestamp", 500)
        found = chunks.select(CHUNK, F.spark_partition_id().alias("task")).groupBy(CHUNK, "task").count().toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found[CHUNK].is_unique
    assert found["task"].nunique() > 3
    assert 250 < found["count"].max() <= 1000


def test_checked_states_equal_the_full_ones(spark, odd_dir):
    from fleetpulse.config import MonitorConfig
    from fleetpulse.operators import motion

    kept = motion.dedupe_positions(spark.read.parquet(f"{odd_dir}/pings.parquet"))
    few = motion.checked_states(kept, MonitorConfig(), 5)
    every = motion.motion_states(kept, MonitorConfig(), 5).select(few.columns)
    assert few.count() == every.count() > 0
    assert few.exceptAll(every).isEmpty()
