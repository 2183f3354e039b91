"""Replays and incremental runs: the original arrival-order state, resuming saved
state, upserting late pings and keeping the alert table current.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import MonitorConfig, chunk_rows, new_work_dir, ship_package, stage
from fleetpulse.operators import alerts as A
from fleetpulse.operators import motion as M
from fleetpulse.operators.continuation import continue_monitor
from fleetpulse.operators.folds import arrival_order_fold, fold_vehicles, peak_and_distance_rule
from fleetpulse.operators.ordered_scan import CHUNK, add_chunks
from fleetpulse.schemas import ALERT_COLUMNS, PING_ROW_COLUMNS
from fleetpulse.sources import ping_files as PF
from fleetpulse.sources.sinks import write_table
from fleetpulse.sources.versioned import latest_version, next_version, version_path
from fleetpulse.sources.tables import read_ping_lines, read_pings, read_vehicle_states

DEFAULT = MonitorConfig()

# ------------------------------------------------------------ arrival-order replays


def arrival_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original monitor's final state per vehicle, folding every row in arrival order.

    No de-duplication and no reordering by GPS time: rows are folded by
    (record_ts, timestamp, lat, lon), so older pings give negative speeds and
    equal times give infinities or NaN, which then stays.
    """
    pings = read_pings(spark, data_dir).select("vehicle_id", "timestamp", "lat", "lon", "record_ts")
    pings = pings.withColumn("_rts", F.unix_micros("record_ts"))
    chunked = add_chunks(pings, ["vehicle_id"], "_rts", chunk_rows(spark))
    folded = arrival_order_fold(
        chunked, ["vehicle_id"], ["_rts", "timestamp", "lat", "lon"], stamp="record_ts", last=["timestamp"]
    )
    return folded.select("vehicle_id", "count", "cma", "nan_at", F.col("last_timestamp"))


def csv_arrival_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original monitor's final state when the CSV files are replayed in name and line order.

    Every valid line of a selected file is folded, repeats included.  A file
    is one chunk of a vehicle's sequence, ranked by name among the folder's
    (few) files, so the neighbour scan needs no statistics pass.
    """
    parsed = PF.parse_lines(read_ping_lines(spark, data_dir)).where(F.col("valid"))
    files = parsed.select("file_name").distinct()
    ranked = files.withColumn(CHUNK, F.row_number().over(_file_order()).cast("long") - 1)
    rows = parsed.join(ranked, "file_name", "inner")
    folded = arrival_order_fold(
        rows, ["vehicle_id"], ["file_name", "line_no"], stamp=None, last=["timestamp", "file_name", "line_no"]
    )
    return folded.select(
        "vehicle_id",
        "count",
        "cma",
        "last_timestamp",
        F.col("last_file_name").alias("last_file"),
        F.col("last_line_no").alias("last_line_no"),
    )


def _file_order():
    from pyspark.sql import Window

    # One row per file name: the folder listing, not the data, is ranked here.
    return Window.orderBy("file_name")


def custom_vehicle_fold(spark: SparkSession, data_dir: str, rule=None) -> DataFrame:
    """Fold each vehicle's time-ordered segments with a user rule (default: peak and distance).

    The rule's ``merge`` lets every (vehicle, chunk) stretch fold in parallel;
    the stretch states are then merged in time order.
    """
    rule = rule or peak_and_distance_rule()
    ship_package(spark)
    segs = M.with_segments(M.dedupe_positions(read_pings(spark, data_dir)), chunk_rows(spark))
    return fold_vehicles(segs.drop("_key_first"), rule)


# ------------------------------------------------------------ resuming saved state


def saved_state_rows(states: DataFrame) -> DataFrame:
    """Saved vehicle states as carried rows for :func:`continue_monitor`.

    ``count`` segments averaging ``currentCumAvg`` carry a speed sum of their
    product; the saved ping is also the origin of the vehicle's checks.
    """
    return states.select(
        F.col("vehicleID").alias("vehicle_id"),
        F.col("currentEvent.timestamp").alias("timestamp"),
        F.col("currentEvent.lat").alias("lat"),
        F.col("currentEvent.lon").alias("lon"),
        F.col("currentEvent.timestamp").alias("base_t0"),
        F.col("count").cast("long").alias("base_count"),
        (F.col("count").cast("double") * F.col("currentCumAvg")).alias("base_sum"),
        F.col("currentCumAvg").alias("base_cma"),
        F.col("timestampStart").alias("base_start"),
    )


def resume_speed_alerts(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Alerts after a restart: saved states continued with the new pings, checked every interval."""
    states = read_vehicle_states(spark, data_dir)
    kept = M.dedupe_positions(read_pings(spark, data_dir))
    resumed = continue_monitor(saved_state_rows(states), kept, cfg, chunk_rows(spark))
    usable = read_pings(spark, data_dir).where(M.is_finite(F.col("lat")) & M.is_finite(F.col("lon")))
    latest = usable.select("timestamp").unionByName(states.select(F.col("currentEvent.timestamp").alias("timestamp")))
    return A.alerts_from_states(resumed, cfg, A.default_horizon(latest, cfg))


# ------------------------------------------------------------ late pings and incremental alerts

# Arrival time that splits the first load from the late pings: 2025-03-08 00:00:00 UTC.
DEFAULT_SPLIT = "2025-03-08 00:00:00"


def _arrived_before(split: str) -> Column:
    return F.unix_micros(F.col("record_ts")) < F.unix_micros(F.to_timestamp(F.lit(split + "Z"), "yyyy-MM-dd HH:mm:ssX"))


def _vehicles(rows: DataFrame) -> DataFrame:
    """The vehicles in ``rows``, as a small table that joins can broadcast without shuffling the other side."""
    return stage(rows.select("vehicle_id").distinct(), "vehicles")


def upsert_pings(
    spark: SparkSession, table: str, new_rows: DataFrame, touched: DataFrame | None = None
) -> tuple[str, DataFrame]:
    """Merge rows into the cleaned ping table at ``table`` (versioned folders ``v<n>``).

    The new version is the de-duplication of the current version plus the new
    rows, so a row only replaces the kept one when it wins the same
    tie-break.  ``touched`` are the vehicles in ``new_rows``, if the caller has
    them already.  Returns the new version's path and the vehicles whose kept
    history changed before their previous latest time, with the earliest
    changed time.
    """
    current = latest_version(spark, table)
    old = spark.read.parquet(current) if current else None
    new_rows = new_rows.select(*PING_ROW_COLUMNS)
    if old is None:
        merged = M.dedupe_pings(new_rows)
    else:
        # Only vehicles that received rows can change; the others are copied as they are.
        touched = _vehicles(new_rows) if touched is None else touched
        untouched = old.join(touched, "vehicle_id", "left_anti")
        redone = M.dedupe_pings(old.join(touched, "vehicle_id", "left_semi").unionByName(new_rows))
        merged = untouched.unionByName(redone).select(*PING_ROW_COLUMNS)
    target = version_path(table, next_version(spark, table))
    write_table(merged, target)
    merged = spark.read.parquet(target)
    if old is None:
        changed = merged.limit(0).select("vehicle_id", F.col("timestamp").alias("earliest_change"))
    else:
        changed = _changed_history(old, merged, touched)
    return target, changed


def _changed_history(old: DataFrame, new: DataFrame, candidates: DataFrame) -> DataFrame:
    """Vehicles with a kept row added, replaced or removed before their previous latest time.

    Only ``candidates`` (the vehicles that received rows) are compared.
    """
    diff = _changes(old, new, candidates, ["vehicle_id", "timestamp"])
    latest = old.groupBy("vehicle_id").agg(F.max("timestamp").alias("_latest"))
    return (
        diff.join(latest, "vehicle_id", "inner")
        .where(F.col("timestamp") < F.col("_latest"))
        .groupBy("vehicle_id")
        .agg(F.min("timestamp").alias("earliest_change"))
    )


def _changes(before: DataFrame, after: DataFrame, candidates: DataFrame | None, keys: list[str]) -> DataFrame:
    """The ``keys`` whose rows aren't the same in both tables, repeats counted.

    Rows are compared by their number and two sums of hashes for each key, so
    no whole row is shuffled.
    """
    # Hashes pass over nulls, so they also take in which columns are null.
    columns = [F.col(c) for c in PING_ROW_COLUMNS] + [F.col(c).isNull() for c in PING_ROW_COLUMNS]
    hashes = [F.xxhash64(F.lit(salt), *columns).cast("decimal(20,0)") for salt in (0, 1)]

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*keys, F.lit(sign).alias("_n"), *[(h if sign > 0 else -h).alias(f"_h{i}") for i, h in enumerate(hashes)])

    rows = signed(before, -1).unionByName(signed(after, 1))
    if candidates is not None:
        rows = rows.join(candidates, "vehicle_id", "left_semi")
    sums = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("_n", "_h0", "_h1")])
    return sums.where("_n != 0 or _h0 != 0 or _h1 != 0").select(*keys)


def merge_late_pings(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT, table: str | None = None) -> DataFrame:
    """First load the pings that arrived before ``split``, then upsert the later ones.

    Writes the cleaned table after each run and the list of vehicles whose
    history changed; returns the table after the merge, which equals
    de-duplicating all rows at once.
    """
    pings = read_pings(spark, data_dir)
    work = table or new_work_dir(spark, "cleaned-pings")
    early = _arrived_before(split)
    upsert_pings(spark, os.path.join(work, "pings"), pings.where(early))
    target, changed = upsert_pings(spark, os.path.join(work, "pings"), pings.where(~early))
    write_table(changed, os.path.join(work, "changed_vehicles"))
    return spark.read.parquet(target)


def incremental_speed_alerts(
    spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT, split: str = DEFAULT_SPLIT, table: str | None = None
) -> DataFrame:
    """Alert table kept current across two runs: the first batch, then the late pings.

    Run 2 recomputes only vehicles whose kept history changed or whose last
    state was open (over the limit, so its alerts continue to the new
    horizon); every other vehicle keeps its alerts from run 1.
    """
    pings = read_pings(spark, data_dir)
    work = table or new_work_dir(spark, "incremental-alerts")
    early = _arrived_before(split)
    ping_table = os.path.join(work, "pings")
    first_path, _ = upsert_pings(spark, ping_table, pings.where(early))
    first = spark.read.parquet(first_path)
    states1 = M.checked_states(first, cfg, chunk_rows(spark), stored=True)
    alerts1 = A.alerts_from_states(states1, cfg, A.default_horizon(first, cfg))
    write_table(alerts1, os.path.join(work, "alerts", "v0"))

    late = pings.where(~early)
    touched = _vehicles(late)
    second_path, _ = upsert_pings(spark, ping_table, late, touched)
    return update_alerts(
        spark,
        os.path.join(work, "alerts"),
        spark.read.parquet(first_path),
        spark.read.parquet(second_path),
        cfg,
        candidates=touched,
    )


def update_alerts(
    spark: SparkSession,
    alert_table: str,
    before: DataFrame,
    after: DataFrame,
    cfg: MonitorConfig,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Write the next version of the alert table for the kept pings ``after``.

    Affected vehicles are those with any kept row added, replaced or removed
    (only ``candidates`` are compared when given), plus those whose last state
    before was over the limit: their last alert then ends at their last ping,
    because the final check always reads the final state.  Their alerts are
    recomputed over their whole history with the new horizon; the other
    vehicles' rows are copied.  Running it again on the same input gives the
    same table.
    """
    target_rows = chunk_rows(spark)
    touched = _changes(before, after, candidates, ["vehicle_id"])
    old = spark.read.parquet(latest_version(spark, alert_table))
    last_alert = old.groupBy("vehicleId").agg(F.max_by("timestampFinish", "eventTimestamp").alias("_finish"))
    last_ping = before.groupBy("vehicle_id").agg(F.max("timestamp").alias("_last"))
    open_before = (
        last_alert.join(last_ping, last_alert["vehicleId"] == last_ping["vehicle_id"], "inner")
        .where(F.col("_finish") == F.col("_last"))
        .select("vehicle_id")
    )
    affected = _vehicles(touched.unionByName(open_before))
    redo = after.join(affected, "vehicle_id", "left_semi")
    states = M.checked_states(redo, cfg, target_rows, stored=True)
    fresh = A.alerts_from_states(states, cfg, A.default_horizon(after, cfg))
    kept_old = old.join(affected.withColumnRenamed("vehicle_id", "vehicleId"), "vehicleId", "left_anti")
    target = version_path(alert_table, next_version(spark, alert_table))
    write_table(kept_old.select(*ALERT_COLUMNS).unionByName(fresh.select(*ALERT_COLUMNS)), target)
    return spark.read.parquet(target)
