"""Batch jobs over the typed ping table: cleaning, segments, monitor state and alerts.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/pings.parquet``;
the heavy lifting lives in :mod:`fleetpulse.operators`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import MICROS_PER_DAY, MICROS_PER_HOUR, MonitorConfig, chunk_rows, new_work_dir, stage
from fleetpulse.operators import alerts as A
from fleetpulse.operators import motion as M
from fleetpulse.schemas import ALERT, PING_COLUMNS
from fleetpulse.sources.sinks import write_json_lines
from fleetpulse.sources.tables import read_pings

DEFAULT = MonitorConfig()


def kept_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dedupe_pings(read_pings(spark, data_dir))


def horizon(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> Column:
    """Latest kept GPS time plus one interval (every kept time is some usable row's time)."""
    usable = read_pings(spark, data_dir).where(M.is_finite(F.col("lat")) & M.is_finite(F.col("lon")))
    return A.default_horizon(usable, cfg)


def monitor_states(
    spark: SparkSession,
    data_dir: str,
    cfg: MonitorConfig = DEFAULT,
    keep: list[str] | None = None,
    target_rows: int | None = None,
) -> DataFrame:
    """Per kept ping: segment, running CMA, over flag and breach bounds."""
    return M.motion_states(_positions(spark, data_dir, keep), cfg, chunk_rows(spark, target_rows), keep)


def _positions(spark: SparkSession, data_dir: str, keep: list[str] | None) -> DataFrame:
    """Kept pings with only the columns a scan needs (a narrower read when nothing else is kept)."""
    if not keep:
        return M.dedupe_positions(read_pings(spark, data_dir))
    return kept_pings(spark, data_dir)


def segments(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Segments between consecutive kept pings (the first ping of a vehicle has none)."""
    cols = list(dict.fromkeys(["vehicle_id", "timestamp", "lat", "lon", *(keep or [])]))
    kept = stage(_positions(spark, data_dir, keep).select(*cols), "kept-pings")
    segs = M.with_segments(kept, chunk_rows(spark), keep)
    return segs.where(F.col("prev_timestamp").isNotNull())


def dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pings: one per vehicle and GPS time, finite coordinates only."""
    return kept_pings(spark, data_dir)


def ping_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept ping paired with its vehicle's previous one: distance, duration, speed."""
    return segments(spark, data_dir).select("vehicle_id", "timestamp", "prev_timestamp", "km", "hours", "speed_kmh")


RUNNING_COLUMNS = ["vehicle_id", "timestamp", "segment_count", "cma", "over", "breach_start", "breach_finish"]


def running_cma(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per kept ping: running segment count, CMA, over flag and breach bounds."""
    return monitor_states(spark, data_dir, cfg).select(*RUNNING_COLUMNS)


def speed_alerts(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The periodic alerts over the whole ping history.

    Each vehicle is checked every ``interval`` after its first kept ping, up to
    the latest kept time plus one interval; a check alerts when the latest
    state at or before it is over the limit.
    """
    states = M.checked_states(_positions(spark, data_dir, None), cfg, chunk_rows(spark))
    return A.alerts_from_states(states, cfg, horizon(spark, data_dir, cfg))


def batch_speed_alerts(
    spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT, output: str | None = None
) -> DataFrame:
    """Write the periodic alerts as single-line JSON, one object per alert, and return what was written.

    ``output`` is by default a fresh work folder.
    """
    output = output or new_work_dir(spark, "speed-alerts")
    write_json_lines(speed_alerts(spark, data_dir, cfg), output)
    return spark.read.schema(ALERT).json(output)


def vehicle_final_state(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Each vehicle's monitor state after its last kept ping, in the saved-state layout."""
    states = monitor_states(spark, data_dir, cfg).where(F.col("next_timestamp").isNull())
    kept = kept_pings(spark, data_dir)
    event = F.struct(*[F.col(f"k.{c}").alias(c) for c in PING_COLUMNS])
    return (
        states.alias("s")
        .join(kept.alias("k"), ["vehicle_id", "timestamp"], "inner")
        .select(
            F.col("vehicle_id").alias("vehicleID"),
            F.col("s.cma").alias("currentCumAvg"),
            F.col("s.segment_count").alias("count"),
            event.alias("currentEvent"),
            F.col("s.breach_start").alias("timestampStart"),
            F.col("s.breach_finish").alias("timestampFinish"),
        )
    )


def _final_states(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    return monitor_states(spark, data_dir, cfg).where(F.col("next_timestamp").isNull())


# 2025-03-06 12:00:00 UTC, the default moment for an as-of state lookup.
DEFAULT_AS_OF_US = 1741262400000000


def vehicle_state_as_of(
    spark: SparkSession, data_dir: str, as_of_us: int = DEFAULT_AS_OF_US, cfg: MonitorConfig = DEFAULT
) -> DataFrame:
    """Each vehicle's state as it stood at ``as_of_us``: its latest kept ping at or before then."""
    t = F.lit(int(as_of_us)).cast("long")
    states = monitor_states(spark, data_dir, cfg)
    current = states.where(
        (F.col("timestamp") <= t) & (F.col("next_timestamp").isNull() | (F.col("next_timestamp") > t))
    )
    return current.select(*RUNNING_COLUMNS, (t - F.col("timestamp")).alias("silent_us"))


def vehicles_over_limit(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Vehicles whose current CMA is at or above the limit, with the open breach's bounds."""
    final = _final_states(spark, data_dir, cfg).where(F.col("over"))
    return final.select(
        F.col("vehicle_id").alias("vehicleId"),
        F.col("cma").alias("cumAvgSpeed"),
        F.col("segment_count").alias("segments"),
        F.col("breach_start").alias("timestampStart"),
        F.col("breach_finish").alias("timestampFinish"),
        F.col("timestamp").alias("last_timestamp"),
    )


def vehicle_tick_schedule(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Every vehicle's periodic check times with the state each check reads."""
    states = monitor_states(spark, data_dir, cfg)
    ticks = A.owned_ticks(states, cfg, horizon(spark, data_dir, cfg))
    return ticks.select(
        "vehicle_id",
        "tick_us",
        "k",
        F.col("timestamp").alias("state_timestamp"),
        "cma",
        "over",
    )


def _tick_range(cfg: MonitorConfig, horizon: Column) -> tuple[Column, Column]:
    """Numbers of the first and last tick a state row answers; it answers none if the last is smaller."""
    interval = F.lit(int(cfg.interval_us)).cast("long")
    start = F.col("t0")
    lo = F.greatest(F.lit(1).cast("long"), -A.floor_div(start - F.col("timestamp"), interval))
    last = F.least(F.coalesce(F.col("next_timestamp") - F.lit(1), horizon), horizon)
    return lo, A.floor_div(last - start, interval)


def _ticks_owned(cfg: MonitorConfig, horizon: Column) -> Column:
    """Number of ticks a state row answers (see ``owned_ticks``), without exploding them."""
    lo, hi = _tick_range(cfg, horizon)
    return F.greatest(hi - lo + 1, F.lit(0).cast("long"))


def _first_tick(cfg: MonitorConfig, horizon: Column) -> Column:
    """Time of the first tick a state row answers, null if it answers none."""
    lo, hi = _tick_range(cfg, horizon)
    return F.when(lo <= hi, F.col("t0") + lo * F.lit(int(cfg.interval_us)))


def breach_episodes(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """One row per breach: an unbroken run of over pings, with its bounds, size, peak and alerts.

    The alerts of a breach are counted from the ticks each of its pings answers,
    without materialising the alerts themselves.
    """
    return _breach_episodes(spark, data_dir, cfg).drop("_t0")


def _breach_episodes(spark: SparkSession, data_dir: str, cfg: MonitorConfig) -> DataFrame:
    states = monitor_states(spark, data_dir, cfg)
    h = horizon(spark, data_dir, cfg)
    over = states.where(F.col("over")).withColumn("_alerts", _ticks_owned(cfg, h))
    return over.groupBy("vehicle_id", "breach_start").agg(
        F.max("timestamp").alias("breach_end"),
        F.count(F.lit(1)).alias("pings"),
        F.max("cma").alias("peak_cma"),
        F.max_by("cma", "timestamp").alias("end_cma"),
        F.max_by(F.col("next_timestamp").isNull(), "timestamp").alias("open"),
        F.sum("_alerts").cast("long").alias("alerts"),
        F.first("t0").alias("_t0"),
    )


def unreported_breaches(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Breaches that opened and closed between two checks and so never alerted."""
    eps = _breach_episodes(spark, data_dir, cfg).where(F.col("alerts") == 0)
    interval = F.lit(int(cfg.interval_us)).cast("long")
    k = F.greatest(F.lit(1).cast("long"), -A.floor_div(F.col("_t0") - F.col("breach_start"), interval))
    return eps.select(
        "vehicle_id",
        "breach_start",
        "breach_end",
        "pings",
        "peak_cma",
        (F.col("_t0") + k * interval).alias("next_tick_us"),
    )


def breach_alert_latency(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per breach, the seconds from its start to its first alert, and how long it lasted.

    Tells how far a shorter check interval would bring alerts forward.  A breach
    without an alert has no latency, an open one no length.
    """
    over = monitor_states(spark, data_dir, cfg).where(F.col("over"))
    first = _first_tick(cfg, horizon(spark, data_dir, cfg))
    breaches = over.groupBy("vehicle_id", "breach_start").agg(
        F.min(first).alias("first_alert_us"), F.max_by("next_timestamp", "timestamp").alias("_ended")
    )
    return breaches.select(
        "vehicle_id",
        "breach_start",
        "first_alert_us",
        ((F.col("first_alert_us") - F.col("breach_start")) / F.lit(1e6)).alias("latency_s"),
        ((F.col("_ended") - F.col("breach_start")) / F.lit(1e6)).alias("lasted_s"),
    )


COMPARED_LIMITS_KMH = (15, 20, 25, 30, 40)
COMPARED_INTERVALS_S = (5, 30, 60, 300)


def alert_settings_comparison(
    spark: SparkSession,
    data_dir: str,
    limits_kmh: tuple[int, ...] = COMPARED_LIMITS_KMH,
    intervals_s: tuple[int, ...] = COMPARED_INTERVALS_S,
) -> DataFrame:
    """What each pair of speed limit and check interval would have raised and missed on the whole history.

    Alerts are counted from the checks that each ping answers, so no alert row
    is made, and all pairs share one scan of the segments.
    """
    kept = stage(_positions(spark, data_dir, None), "kept-pings")
    segs = stage(M.segments_with_sums(kept, chunk_rows(spark)), "segments")
    over = M.breaches_by_limit(segs, list(limits_kmh))
    counts = []
    for seconds in intervals_s:
        cfg = MonitorConfig(interval_us=seconds * 1_000_000)
        h = A.default_horizon(kept, cfg)
        counts += [F.sum(_ticks_owned(cfg, h)).alias(f"_n_{seconds}"), F.min(_first_tick(cfg, h)).alias(f"_first_{seconds}")]
    breaches = over.groupBy("vehicle_id", "limit_kmh", "breach_start").agg(*counts)
    rows = [
        F.struct(
            F.lit(seconds).alias("interval_s"),
            F.col(f"_n_{seconds}").alias("alerts"),
            (F.col(f"_first_{seconds}") - F.col("breach_start")).alias("latency_us"),
        )
        for seconds in intervals_s
    ]
    per_vehicle = (
        breaches.select("vehicle_id", "limit_kmh", F.explode(F.array(*rows)).alias("r"))
        .groupBy("vehicle_id", "limit_kmh", "r.interval_s")
        .agg(
            F.sum("r.alerts").alias("alerts"),
            F.count(F.lit(1)).alias("breaches"),
            F.count("r.latency_us").alias("reported"),
            F.sum("r.latency_us").alias("latency_us"),
        )
    )
    found = per_vehicle.groupBy("limit_kmh", "interval_s").agg(
        F.sum("alerts").alias("alerts"),
        F.count(F.when(F.col("alerts") > 0, 1)).alias("vehicles"),
        F.sum("breaches").alias("breaches"),
        F.sum(F.col("breaches") - F.col("reported")).alias("unreported"),
        (F.sum("latency_us") / F.sum("reported") / F.lit(1e6)).alias("mean_latency_s"),
    )
    settings = spark.createDataFrame([(x, y) for x in limits_kmh for y in intervals_s], "limit_kmh int, interval_s int")
    return settings.join(found, ["limit_kmh", "interval_s"], "left").fillna(0, ["alerts", "vehicles", "breaches", "unreported"])


def alert_ranges(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The rows of :func:`speed_alerts` as ranges: one for each ping whose state raised alerts.

    ``alerts`` checks, an interval apart, from ``first_tick_us`` to
    ``last_tick_us``, all with the same breach and average.  A vehicle that stays
    silent in breach for days is a single row.
    """
    lo, hi = _tick_range(cfg, horizon(spark, data_dir, cfg))
    interval = F.lit(int(cfg.interval_us)).cast("long")
    over = monitor_states(spark, data_dir, cfg).where(F.col("over")).withColumns({"_lo": lo, "_hi": hi})
    return over.where("_lo <= _hi").select(
        F.col("vehicle_id").alias("vehicleId"),
        F.col("breach_start").alias("timestampStart"),
        F.col("cma").alias("cumAvgSpeed"),
        (F.col("t0") + F.col("_lo") * interval).alias("first_tick_us"),
        (F.col("t0") + F.col("_hi") * interval).alias("last_tick_us"),
        (F.col("_hi") - F.col("_lo") + 1).alias("alerts"),
    )


def alert_counts_by_vehicle(ranges: DataFrame) -> DataFrame:
    """Per vehicle: alerts and breaches, the first and last alert (seconds), and the range of the average."""
    second = F.lit(1_000_000).cast("long")
    return ranges.groupBy("vehicleId").agg(
        F.sum("alerts").alias("alerts"),
        F.countDistinct("timestampStart").alias("breaches"),
        A.floor_div(F.min("first_tick_us"), second).alias("first_alert"),
        A.floor_div(F.max("last_tick_us"), second).alias("last_alert"),
        F.min("cumAvgSpeed").alias("min_cma"),
        F.max("cumAvgSpeed").alias("max_cma"),
    )


def alert_summary_by_vehicle(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per alerting vehicle: how many alerts and breaches, when, and the CMA range."""
    return alert_counts_by_vehicle(alert_ranges(spark, data_dir, cfg))


def hour_start_from_micros(micros: Column) -> Column:
    """The whole UTC hour containing an epoch-microseconds value, as a timestamp."""
    return F.timestamp_micros(A.floor_div(micros, F.lit(3_600_000_000).cast("long")) * F.lit(3_600_000_000))


def utc_date_from_micros(micros: Column) -> Column:
    return F.date_from_unix_date(A.floor_div(micros, F.lit(MICROS_PER_DAY).cast("long")).cast("int"))


def alerts_per_hour(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Fleet-wide alert load per UTC hour of the check time.

    Each range of alerts is cut at the full hours, and the checks of a part
    follow from its length, so no alert has a row of its own.
    """
    hour, interval = F.lit(MICROS_PER_HOUR).cast("long"), F.lit(int(cfg.interval_us)).cast("long")
    first, last = F.col("first_tick_us"), F.col("last_tick_us")
    hours = F.explode(F.sequence(A.floor_div(first, hour), A.floor_div(last, hour)))
    parts = alert_ranges(spark, data_dir, cfg).withColumn("_hour", hours)
    # Checks of the range before the end of the hour, less those before its start.
    upto = A.floor_div(F.least(last, (F.col("_hour") + 1) * hour - 1) - first, interval)
    before = A.floor_div(F.greatest(first - 1, F.col("_hour") * hour - 1) - first, interval)
    parts = parts.withColumn("_n", upto - before).where("_n > 0")
    return parts.groupBy(F.timestamp_micros(F.col("_hour") * hour).alias("hour_start")).agg(
        F.sum("_n").alias("alerts"),
        F.countDistinct("vehicleId").alias("vehicles"),
        (F.sum(F.col("cumAvgSpeed") * F.col("_n")) / F.sum("_n")).alias("mean_cma"),
    )


def alerts_in_seconds(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The periodic alerts with breach bounds in whole Unix seconds instead of microseconds."""
    alerts = speed_alerts(spark, data_dir, cfg)
    sec = F.lit(1_000_000).cast("long")
    return alerts.select(
        A.floor_div(F.col("timestampStart"), sec).alias("timestampStart"),
        A.floor_div(F.col("timestampFinish"), sec).alias("timestampFinish"),
        "vehicleId",
        "eventTimestamp",
        "cumAvgSpeed",
    )


# Silence after which a vehicle in breach counts as gone quiet: 10 minutes.
DEFAULT_SILENCE_US = 10 * 60 * 1_000_000


def silent_breach_vehicles(
    spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT, silence_us: int = DEFAULT_SILENCE_US
) -> DataFrame:
    """Vehicles whose last state is in breach and that went silent well before the horizon."""
    states = monitor_states(spark, data_dir, cfg)
    h = horizon(spark, data_dir, cfg)
    interval = F.lit(int(cfg.interval_us)).cast("long")
    final = states.where(F.col("next_timestamp").isNull() & F.col("over"))
    final = final.where(F.col("timestamp") <= h - F.lit(int(silence_us)))
    lo = F.greatest(F.lit(1).cast("long"), A.floor_div(F.col("timestamp") - F.col("t0"), interval) + 1)
    hi = A.floor_div(h - F.col("t0"), interval)
    return final.select(
        F.col("vehicle_id").alias("vehicleId"),
        F.col("timestamp").alias("last_timestamp"),
        F.col("cma").alias("cumAvgSpeed"),
        F.col("breach_start").alias("timestampStart"),
        (h - F.col("timestamp")).alias("silent_us"),
        F.greatest(hi - lo + 1, F.lit(0).cast("long")).alias("stale_alerts"),
    )


def top_cma_vehicles(spark: SparkSession, data_dir: str, n: int = 10, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The ``n`` vehicles with the highest current CMA (ties by id), ranked from 1."""
    final = _final_states(spark, data_dir, cfg).where(F.col("segment_count") >= 1)
    top = final.orderBy(F.col("cma").desc(), F.col("vehicle_id").asc()).limit(n)
    ranked = top.select(
        F.row_number().over(_global_rank_window()).cast("int").alias("rank"),
        F.col("vehicle_id").alias("vehicleID"),
        F.col("cma").alias("currentCumAvg"),
        F.col("segment_count").alias("count"),
        F.col("timestamp").alias("last_timestamp"),
    )
    return ranked


def _global_rank_window():
    from pyspark.sql import Window

    # Runs over the ``limit`` output only, so a single window partition is bounded.
    return Window.orderBy(F.col("cma").desc(), F.col("vehicle_id").asc())


def cma_vs_overall_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's mean of segment speeds against its total distance over total time."""
    segs = segments(spark, data_dir)
    per = segs.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("km").alias("total_km"),
        F.sum("hours").alias("total_hours"),
        F.avg("speed_kmh").alias("cma"),
    )
    overall = F.col("total_km") / F.col("total_hours")
    return per.withColumn("overall_kmh", overall).withColumn(
        "ratio", F.when(F.col("overall_kmh") != 0, F.col("cma") / F.col("overall_kmh"))
    )


def distance_by_vehicle_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, time covered and top speed per vehicle and UTC day of the later ping."""
    segs = segments(spark, data_dir).withColumn("day", utc_date_from_micros(F.col("timestamp")))
    return segs.groupBy("vehicle_id", "day").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("km").alias("km"),
        F.sum("hours").alias("hours"),
        F.count(F.when(F.col("km") > 0, 1)).alias("moving_segments"),
        F.max("speed_kmh").alias("max_kmh"),
    )


def peak_speed_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second fold rule: each vehicle's highest segment speed and when it happened."""
    segs = segments(spark, data_dir)
    return segs.groupBy("vehicle_id").agg(
        F.max("speed_kmh").alias("peak_kmh"),
        F.max_by("timestamp", F.struct(F.col("speed_kmh"), -F.col("timestamp"))).alias("peak_timestamp"),
        F.count(F.lit(1)).alias("segments"),
    )


# A bus cannot go faster than this; faster segments are GPS faults.
DEFAULT_MAX_KMH = 150.0


def implausible_segments(spark: SparkSession, data_dir: str, max_kmh: float = DEFAULT_MAX_KMH) -> DataFrame:
    """Segments with a lost fix at (0, 0) at either end, or faster than a bus can go."""
    segs = segments(spark, data_dir, keep=[])
    lost = _is_origin(F.col("lat"), F.col("lon")) | _is_origin(F.col("prev_lat"), F.col("prev_lon"))
    flagged = segs.where(lost | (F.col("speed_kmh") > F.lit(float(max_kmh))))
    return flagged.select(
        "vehicle_id",
        "timestamp",
        "prev_timestamp",
        "km",
        "speed_kmh",
        F.when(lost, F.lit("lost_fix")).otherwise(F.lit("too_fast")).alias("cause"),
    )


def _is_origin(lat: Column, lon: Column) -> Column:
    return (lat == 0) & (lon == 0)


# Silence that splits a vehicle's track into separate trips: 10 minutes.
DEFAULT_TRIP_GAP_US = 10 * 60 * 1_000_000


def trip_sessions(spark: SparkSession, data_dir: str, gap_us: int = DEFAULT_TRIP_GAP_US) -> DataFrame:
    """Split each vehicle's track into trips wherever it is silent for more than ``gap_us``."""
    from fleetpulse.operators.ordered_scan import with_running

    kept = stage(kept_pings(spark, data_dir).select("vehicle_id", "timestamp", "lat", "lon", "line_id"), "kept-pings")
    segs = stage(M.with_segments(kept, chunk_rows(spark), keep=["line_id"]), "trip-segments")
    starts = F.col("prev_timestamp").isNull() | ((F.col("timestamp") - F.col("prev_timestamp")) > F.lit(int(gap_us)))
    segs = segs.withColumn("_starts", starts).withColumn("_start_ts", F.when(F.col("_starts"), F.col("timestamp")))
    trips = with_running(segs, ["vehicle_id"], ["timestamp"], {"trip_start": ("max", "_start_ts")})
    per = trips.groupBy("vehicle_id", "trip_start").agg(
        F.max("timestamp").alias("trip_end"),
        F.count(F.lit(1)).alias("pings"),
        F.sum(F.when(~F.col("_starts"), F.col("km"))).alias("_km"),
        F.min_by("line_id", "timestamp").alias("line_id"),
    )
    km = F.coalesce(F.col("_km"), F.lit(0.0))
    hours = (F.col("trip_end") - F.col("trip_start")).cast("double") / F.lit(3.6e9)
    return per.select(
        "vehicle_id",
        "trip_start",
        "trip_end",
        "pings",
        km.alias("km"),
        F.when(F.col("pings") > 1, km / hours).alias("mean_kmh"),
        "line_id",
    )


def vehicle_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and service day: reports received and kept, time span and routes covered."""
    pings = read_pings(spark, data_dir)
    raw = pings.groupBy("vehicle_id", "time_frame").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.countDistinct("line_id").alias("lines"),
        F.countDistinct("vehicle_journey_id").alias("journeys"),
    )
    kept = M.dedupe_pings(pings).groupBy("vehicle_id", "time_frame").agg(F.count(F.lit(1)).alias("kept"))
    joined = raw.join(kept, ["vehicle_id", "time_frame"], "left")
    return joined.select(
        "vehicle_id",
        "time_frame",
        "rows",
        F.coalesce(F.col("kept"), F.lit(0).cast("long")).alias("kept"),
        "first_timestamp",
        "last_timestamp",
        "lines",
        "journeys",
    )


def daily_state_snapshots(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Each vehicle's monitor state at the end of every UTC day on which it reported."""
    states = monitor_states(spark, data_dir, cfg)
    day = utc_date_from_micros(F.col("timestamp"))
    next_day = utc_date_from_micros(F.col("next_timestamp"))
    states = states.withColumn("day", day)
    last_of_day = states.where(F.col("next_timestamp").isNull() | (next_day != F.col("day")))
    counts = states.groupBy("vehicle_id", "day").agg(F.count(F.lit(1)).alias("pings_that_day"))
    return last_of_day.join(counts, ["vehicle_id", "day"], "inner").select(
        "vehicle_id",
        "day",
        "timestamp",
        "segment_count",
        "cma",
        "over",
        "breach_start",
        "pings_that_day",
    )

