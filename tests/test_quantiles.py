"""Exact quantiles of small and large groups, against sorted lists."""

import math
import re

from pyspark.sql import functions as F

from fleetpulse.operators.quantiles import exact_quantiles

QUANTILES = {"mid": 0.5, "high": 0.85}


def test_groups_of_every_size(spark):
    """A common value, a group with most rows, and rows without a key or value; all made up."""
    rows = [("busy", i % 40, float(i * 37 % 101)) for i in range(200)]
    rows += [("still", 1, 0.0)] * 30 + [("few", 2, 5.0), ("few", 2, 3.0), ("few", 2, None), ("empty", 3, None), (None, 4, 1.0)]
    df = spark.createDataFrame(rows, "name string, hour int, v double")
    want = {}
    for name in ("busy", "still", "few"):
        values = sorted(v for n, _, v in rows if n == name and v is not None)
        want[name] = tuple(values[math.ceil(round(q * len(values), 6)) - 1] for q in QUANTILES.values())
    for target_rows in (7, 50, 1000):
        got = exact_quantiles(df, ["name"], "v", QUANTILES, target_rows).collect()
        assert len(got) == len(want) and {x.name: (x.mid, x.high) for x in got} == want


def test_small_groups_are_shuffled_once(spark):
    df = spark.range(1000).select((F.col("id") % 90).alias("k"), F.col("id").cast("double").alias("v"))
    plan = exact_quantiles(df, ["k"], "v", QUANTILES, 1000)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange\b", plan)) == 1
