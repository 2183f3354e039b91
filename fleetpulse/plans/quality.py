"""Data-quality reports over raw pings and saved state, and the GPS track cleaner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import MonitorConfig, chunk_rows, new_work_dir, stage
from fleetpulse.operators import alerts as A
from fleetpulse.operators import motion as M
from fleetpulse.operators.greedy import greedy_speed_filter
from fleetpulse.operators.ordered_scan import add_chunks, with_running
from fleetpulse.operators.quantiles import exact_quantiles
from fleetpulse.plans.history import DEFAULT_MAX_KMH, horizon, hour_start_from_micros
from fleetpulse.schemas import PING_COLUMNS, PING_ROW_COLUMNS
from fleetpulse.sources.sinks import write_json_lines, write_table
from fleetpulse.sources.tables import read_pings, read_vehicle_states

DEFAULT = MonitorConfig()


def duplicate_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: repeats of every kind and how many reports survive cleaning."""
    pings = read_pings(spark, data_dir)
    finite = M.is_finite(F.col("lat")) & M.is_finite(F.col("lon"))
    base = pings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~finite, 1)).alias("bad_coords")
    )
    distinct16 = pings.select(*PING_ROW_COLUMNS).distinct().groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_d16"))
    distinct15 = pings.select(*PING_COLUMNS).distinct().groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_d15"))
    places = pings.select("vehicle_id", "timestamp", "lat", "lon").distinct()
    clashes = (
        places.groupBy("vehicle_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("_places"))
        .where(F.col("_places") >= 2)
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("clashes"))
    )
    kept = M.dedupe_pings(pings).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("kept"))
    zero = F.lit(0).cast("long")
    out = (
        base.join(distinct16, "vehicle_id", "left")
        .join(distinct15, "vehicle_id", "left")
        .join(clashes, "vehicle_id", "left")
        .join(kept, "vehicle_id", "left")
    )
    return out.select(
        "vehicle_id",
        "rows",
        (F.col("rows") - F.col("_d16")).alias("exact_repeats"),
        (F.col("_d16") - F.col("_d15")).alias("resends"),
        F.coalesce("clashes", zero).alias("clashes"),
        "bad_coords",
        F.coalesce("kept", zero).alias("kept"),
    )


def late_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: reports that arrived after a later position, and by how much.

    A row is out of order when an earlier-arriving row (strictly smaller
    ``record_ts``) of the same vehicle has a greater GPS time.  The greatest
    earlier GPS time is a running maximum over arrival instants, computed on
    one row per (vehicle, arrival instant) so that rows arriving at the same
    instant never count against each other.
    """
    pings = read_pings(spark, data_dir).withColumn("_rts", F.unix_micros("record_ts"))
    instants = pings.groupBy("vehicle_id", "_rts").agg(F.max("timestamp").alias("_ts_max"))
    chunked = add_chunks(instants, ["vehicle_id"], "_rts", chunk_rows(spark))
    running = with_running(chunked, ["vehicle_id"], ["_rts"], {"_seen": ("max", "_ts_max")}, exclusive=True)
    before = running.select("vehicle_id", "_rts", F.col("_seen_before").alias("_earlier_max"))
    rows = pings.join(before, ["vehicle_id", "_rts"], "inner")
    lag = F.when(F.col("_earlier_max") > F.col("timestamp"), F.col("_earlier_max") - F.col("timestamp"))
    rows = rows.withColumn("_lag", lag)
    return rows.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_lag").alias("out_of_order"),
        F.coalesce(F.max("_lag"), F.lit(0).cast("long")).alias("max_lag_us"),
        F.count(F.when(F.col("_lag") > F.lit(3_600_000_000), 1)).alias("lag_over_hour"),
    )


def arrival_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay (arrival minus GPS time) per UTC hour of GPS time, with exact percentiles."""
    pings = read_pings(spark, data_dir)
    delays = pings.select(
        hour_start_from_micros(F.col("timestamp")).alias("hour_start"),
        (F.unix_micros("record_ts") - F.col("timestamp")).alias("delay_us"),
    )
    stats = delays.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("pings"),
        F.max("delay_us").alias("max_us"),
        F.count(F.when(F.col("delay_us") < 0, 1)).alias("negative_delays"),
    )
    qs = exact_quantiles(
        delays, ["hour_start"], "delay_us", {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}, chunk_rows(spark)
    )
    return stats.join(qs, "hour_start", "inner").select(
        "hour_start", "pings", "p50_us", "p95_us", "p99_us", "max_us", "negative_delays"
    )


def validate_vehicle_states(
    spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT, quarantine: str | None = None
) -> DataFrame:
    """Saved states that cannot be resumed correctly: one row per vehicle and broken rule.

    They are written to ``quarantine``, by default a fresh work folder.
    """
    states = read_vehicle_states(spark, data_dir)
    cma, count = F.col("currentCumAvg"), F.col("count")
    start, finish = F.col("timestampStart"), F.col("timestampFinish")
    event_ts = F.col("currentEvent.timestamp")
    over = (cma >= F.lit(float(cfg.limit_kmh))) & ~F.isnan(cma)
    broken_over = (start == 0) | (start > finish) | ~finish.eqNullSafe(event_ts)
    broken_under = (start != 0) | (finish != 0)
    rules = [
        ("nan_average", F.isnan(cma) | (F.abs(cma) == F.lit(float("inf")))),
        ("negative_count", count < 0),
        ("bad_first_state", (count == 0) & (cma != 0)),
        ("event_mismatch", F.col("currentEvent").isNull() | ~F.col("currentEvent.vehicle_id").eqNullSafe(F.col("vehicleID"))),
        ("breach_bounds", F.when(over, broken_over).otherwise(broken_under)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules])
    broken = states.select("vehicleID", F.explode(F.array_compact(flags)).alias("rule"))
    quarantine = quarantine or new_work_dir(spark, "state-quarantine")
    write_table(broken, quarantine)
    return spark.read.schema(broken.schema).parquet(quarantine)


def clean_gps_tracks(
    spark: SparkSession, data_dir: str, max_kmh: float = DEFAULT_MAX_KMH, output: str | None = None
) -> DataFrame:
    """Each vehicle's track without repeats, lost fixes at (0, 0) and impossible jumps.

    Walking a vehicle's kept pings in time order, the first is accepted and each
    later one is accepted when the speed from the last accepted ping is at most
    ``max_kmh``.  Many tasks follow this path at once
    (:func:`fleetpulse.operators.greedy.greedy_speed_filter`); the full kept rows
    without the rejected ones are written to ``output``, by default
    a fresh work folder.
    """
    kept = M.dedupe_pings(read_pings(spark, data_dir)).where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    kept = stage(kept, "kept-full")
    # Faults are rare, so the full rows meet the few rejected keys instead of all accepted ones.
    key = ["vehicle_id", "timestamp"]
    rejected = greedy_speed_filter(kept.select(*key, "lat", "lon"), max_kmh, chunk_rows(spark), rejected=True)
    cleaned = kept.dropna(subset=key).join(stage(rejected, "rejected-fixes"), key, "left_anti").select(*PING_ROW_COLUMNS)
    output = output or new_work_dir(spark, "clean-pings")
    write_table(cleaned, output)
    return spark.read.schema(cleaned.schema).parquet(output)


def gps_fault_alerts(
    spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT, max_kmh: float = DEFAULT_MAX_KMH, output: str | None = None
) -> DataFrame:
    """Per alerting vehicle, which alerts exist only because of GPS faults, and which they hide.

    The monitor runs on the kept pings and on the cleaned tracks, with the same
    check times, and the checks that alert are compared.  The clean run's alerts
    are written as single-line JSON to ``output``, by default a fresh work folder.
    """
    raw = stage(M.checked_states(M.dedupe_positions(read_pings(spark, data_dir)), cfg, chunk_rows(spark)), "raw-states")
    clean = M.checked_states(clean_gps_tracks(spark, data_dir, max_kmh), cfg, chunk_rows(spark), stored=True).drop("t0")
    last_raw = raw.groupBy("vehicle_id").agg(
        F.min("t0").alias("t0"), F.count(F.lit(1)).alias("_kept"), F.max_by("cma", "timestamp").alias("raw_cma")
    )
    last_raw = stage(last_raw, "raw-vehicles")
    # Both runs check a vehicle at the same times, counted from its first kept ping.
    clean = stage(clean.join(last_raw.select("vehicle_id", "t0"), "vehicle_id"), "clean-states")
    end = horizon(spark, data_dir, cfg)
    write_json_lines(A.alerts_from_states(clean, cfg, end), output or new_work_dir(spark, "clean-alerts"))

    def alerting(states: DataFrame, is_raw: bool) -> DataFrame:
        ticks = A.owned_ticks(states.where(F.col("over")), cfg, end)
        return ticks.select("vehicle_id", "k", F.lit(is_raw).alias("_raw"), F.lit(not is_raw).alias("_clean"))

    checks = alerting(raw, True).unionByName(alerting(clean, False)).groupBy("vehicle_id", "k").agg(F.max("_raw").alias("_raw"), F.max("_clean").alias("_clean"))
    counts = checks.groupBy("vehicle_id").agg(
        F.count(F.when(F.col("_raw") & F.col("_clean"), 1)).alias("confirmed"),
        F.count(F.when(~F.col("_clean"), 1)).alias("false_alerts"),
        F.count(F.when(~F.col("_raw"), 1)).alias("missed_alerts"),
    )
    last_clean = clean.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_left"), F.max_by("cma", "timestamp").alias("clean_cma"))
    return counts.join(last_raw, "vehicle_id").join(last_clean, "vehicle_id", "left").select(
        "vehicle_id",
        "confirmed",
        "false_alerts",
        "missed_alerts",
        (F.col("_kept") - F.coalesce("_left", F.lit(0).cast("long"))).alias("dropped_pings"),
        "raw_cma",
        "clean_cma",
    )
