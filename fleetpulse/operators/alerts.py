"""Periodic checks ("ticks") and the alerts they raise.

Each vehicle is checked every interval ``I`` after its first ping ``t0``: at
``t0 + k*I`` for ``k >= 1`` up to a horizon ``H``.  A check reads the latest
state at or before it (a ping exactly on a tick counts) and raises an alert
when that state is over the limit.  Checks carry on while a vehicle is silent,
so a vehicle that stops in breach keeps alerting on its stale state.

Rather than joining ticks to states (a range join), every state row owns the
ticks between its own time and the next ping's time, which is plain integer
arithmetic followed by ``explode``: the cost is pings plus ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import MICROS_PER_SECOND, MonitorConfig

ALERT_SELECT = ["timestampStart", "timestampFinish", "vehicleId", "eventTimestamp", "cumAvgSpeed"]


def default_horizon(pings: DataFrame, cfg: MonitorConfig, ts_col: str = "timestamp") -> Column:
    """Latest ping time over all vehicles plus one interval, as a literal.

    The maximum is one map-side combined aggregate whose single value comes
    back to the driver; the literal then appears in many row expressions
    without re-running the scan.  Pass the cheapest frame that holds the same
    times (for example the raw table with the same row filter) rather than
    the derived states.
    """
    latest = pings.select(F.max(F.col(ts_col)).alias("m")).first()["m"]
    if latest is None:
        return F.lit(None).cast("long")
    return F.lit(int(latest) + int(cfg.interval_us)).cast("long")


def owned_ticks(
    states: DataFrame,
    cfg: MonitorConfig,
    horizon: Column,
    t0: str = "t0",
    ts: str = "timestamp",
    next_ts: str = "next_timestamp",
) -> DataFrame:
    """Explode each state row into the ticks it answers.

    A row at time ``t`` whose next ping is at ``next`` owns the ticks
    ``t0 + k*I`` with ``t <= t0 + k*I < next`` (or ``<= H`` for the last row).
    Adds ``k`` and ``tick_us``.
    """
    interval = F.lit(int(cfg.interval_us)).cast("long")
    start, now = F.col(t0), F.col(ts)
    lo = F.greatest(F.lit(1).cast("long"), _ceil_div(now - start, interval))
    last = F.least(F.coalesce(F.col(next_ts) - F.lit(1), horizon), horizon)
    hi = floor_div(last - start, interval)
    return (
        states.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("k", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
        .withColumn("tick_us", start + F.col("k") * interval)
        .drop("_lo", "_hi")
    )


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of longs by a positive long (the double quotient, corrected)."""
    q = F.floor(num.cast("double") / den.cast("double")).cast("long")
    return F.when((q + 1) * den <= num, q + 1).when(q * den > num, q - 1).otherwise(q)


def _ceil_div(num: Column, den: Column) -> Column:
    return -floor_div(-num, den)


def alerts_from_states(
    states: DataFrame, cfg: MonitorConfig, horizon: Column | None = None, key: str = "vehicle_id"
) -> DataFrame:
    """The alert rows raised by per-ping states (columns of ``with_running_cma``)."""
    if horizon is None:
        horizon = default_horizon(states, cfg)
    over = states.where(F.col("over"))
    ticks = owned_ticks(over, cfg, horizon)
    return ticks.select(
        F.col("breach_start").alias("timestampStart"),
        F.col("breach_finish").alias("timestampFinish"),
        F.col(key).alias("vehicleId"),
        floor_div(F.col("tick_us"), F.lit(MICROS_PER_SECOND).cast("long")).alias("eventTimestamp"),
        F.col("cma").alias("cumAvgSpeed"),
    )
