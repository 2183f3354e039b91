"""Values seen before, across many batches.  All values are made up for the test."""

import random

from fleetpulse.streaming.seen_values import SeenValues


def test_only_new_values_are_stored(spark, tmp_path):
    seen, rng, known = SeenValues(spark, str(tmp_path / "values"), str(tmp_path / "filters"), merge_every=3), random.Random(1), {}
    for batch in range(7):
        values = {f"value {rng.randrange(6000)}" for _ in range(1500)} | {"", "é"}
        frame = spark.createDataFrame([(x, batch) for x in values], "value string, offset int")
        for _ in range(2 if batch == 5 else 1):  # a batch that is run again changes nothing
            seen.add_new(frame, batch)
        known = {x: batch for x in values} | known
        stored = spark.read.schema("value string, offset int").parquet(str(tmp_path / "values")).collect()
        assert len(stored) == len(known) and {x.value: x.offset for x in stored} == known


def test_filters_rule_out_new_values(spark, tmp_path):
    seen = SeenValues(spark, str(tmp_path / "values"), str(tmp_path / "filters"))
    seen.add_new(spark.range(20_000).selectExpr("concat('old ', id) as value"), 0)
    asked = spark.range(20_000).selectExpr("concat(if(id < 7, 'old ', 'new '), id) as value").selectExpr("value", "xxhash64(value) as _hash", "0 as _part")
    likely = {x.value for x in seen._may_be_known(asked, 1).collect()}
    assert {f"old {i}" for i in range(7)} <= likely and len(likely) < 20
