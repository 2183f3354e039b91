"""Exact per-group quantiles without sorting a large group in one task.

The q-quantile of a group is the smallest value ``v`` with at least a fraction
``q`` of the group's rows ``<= v``.  Groups of up to ``target_rows`` rows are
each sorted by one task.  For larger ones it is found from distinct values and
their counts: a chunked running count over each group's values (see
:mod:`fleetpulse.operators.ordered_scan`) gives the rank of every distinct
value, and the answer is the smallest value whose running count reaches the
target, an aggregate with map-side combine.  Fractions are compared in integer
arithmetic (``count * 10**6 >= q_ppm * n``), so ranks are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import stage
from fleetpulse.operators.ordered_scan import add_chunks, with_running

_PPM = 1_000_000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float], target_rows: int
) -> DataFrame:
    """One row per group: the group's keys and one column per named quantile.

    Groups with a null in their keys are left out.
    """
    keys = list(keys)
    rows = df.select(*keys, value)
    for column in (*keys, value):
        rows = rows.where(F.col(column).isNotNull())
    # At most one group for every target_rows rows, so this table stays small.
    large = stage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows).select(*keys), "large-groups")
    if large.isEmpty():
        return _sorted_groups(rows, keys, value, quantiles)
    small = _sorted_groups(rows.join(large, keys, "left_anti"), keys, value, quantiles)
    return small.unionByName(_chunked_groups(rows.join(large, keys, "left_semi"), keys, value, quantiles, target_rows))


def _sorted_groups(rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    group = Window.partitionBy(*keys).orderBy(value)
    upto = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.select("*", F.count(F.lit(1)).over(upto).alias("_cum"), F.count(F.lit(1)).over(whole).alias("_n"))
    return ranked.groupBy(*keys).agg(*_reached(value, quantiles))


def _chunked_groups(rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], target_rows: int) -> DataFrame:
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    chunked = add_chunks(counts, keys, value, target_rows)
    ranked = with_running(chunked, keys, [value], {"_cum": ("sum", "_c")})
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    return ranked.join(totals, keys, "inner").groupBy(*keys).agg(*_reached(value, quantiles))


def _reached(value: str, quantiles: dict[str, float]) -> list[Column]:
    """For each quantile the smallest value whose running count ``_cum`` reaches its share of ``_n``."""
    ppm = {name: int(round(q * _PPM)) for name, q in quantiles.items()}
    return [F.min(F.when(F.col("_cum") * F.lit(_PPM) >= F.col("_n") * F.lit(x), F.col(value))).alias(name) for name, x in ppm.items()]
