"""Jobs on the message side: CSV folders to the ping topic, topic decoding and the alert archive.

The ping topic and the alert topic are handled as DataFrames with the columns a
Kafka source yields (``partition``, ``offset``, ``key``, ``value``,
``record_ts``); writing to a real broker is the same DataFrame with
``format("kafka")``, and the jobs here write the same rows to folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import MonitorConfig, chunk_rows, new_work_dir, stage
from fleetpulse.operators import alerts as A
from fleetpulse.operators import motion as M
from fleetpulse.operators.ordered_scan import add_chunks, with_neighbors, with_running
from fleetpulse.schemas import ALERT, ALERT_COLUMNS, PING_COLUMNS
from fleetpulse.sources import messages as MSG
from fleetpulse.sources import ping_files as PF
from fleetpulse.sources.sinks import write_json_lines, write_table
from fleetpulse.sources.versioned import insert_new
from fleetpulse.sources.tables import read_alert_messages, read_ping_lines, read_ping_messages, read_pings

DEFAULT = MonitorConfig()

# ---------------------------------------------------------------- ping topic


def decode_ping_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null ping message decoded: partition, offset, valid flag and 15 typed fields."""
    decoded = MSG.decode_pings(read_ping_messages(spark, data_dir))
    return decoded.select("partition", "offset", "valid", *PING_COLUMNS)


def recover_quarantined_pings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Recover malformed ping messages that still hold all that the speed monitor needs.

    That is a time, a vehicle and a place.  Other fields keep their value where it
    is valid and are null where it isn't.  The pings are added to the ``pings``
    under ``table``, once however often this runs; the other messages stay in
    ``quarantine``.
    """
    found = stage(MSG.salvage_pings(read_ping_messages(spark, data_dir)), "malformed-pings")
    table = table or new_work_dir(spark, "recovered-pings")
    rest = found.where(~F.col("usable")).select("partition", "offset", "record_ts", "value", "reason")
    write_table(rest, os.path.join(table, "quarantine"))
    pings = found.where(F.col("usable")).select("partition", "offset", "record_ts", *PING_COLUMNS)
    return insert_new(spark, pings, os.path.join(table, "pings"), ["partition", "offset"])


def malformed_ping_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine report of ping messages that cannot be decoded, with the first reason that applies."""
    decoded = MSG.decode_pings(read_ping_messages(spark, data_dir))
    bad = decoded.where(~F.col("valid")).select("partition", "offset", "record_ts", "value", "reason")
    return _written(spark, bad, quarantine, "ping-quarantine")


def publish_ping_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The typed ping table as topic messages keyed by vehicle, each vehicle in GPS-time order.

    Rows are hash-partitioned by key (a key's messages share one partition, as
    on a keyed topic) and sorted by time within each partition.
    """
    pings = read_pings(spark, data_dir)
    msgs = pings.select(
        F.col("vehicle_id").alias("key"),
        MSG.encode_ping_value(pings).alias("value"),
        "timestamp",
        "record_ts",
    )
    msgs = msgs.repartition("key").sortWithinPartitions("key", "timestamp", "record_ts")
    return _written(spark, msgs, output, "ping-messages")


# ---------------------------------------------------------------- CSV folder


def parse_ping_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the files the loader reads, typed, with a valid flag."""
    return PF.parse_lines(read_ping_lines(spark, data_dir)).drop("line")


def csv_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file in the folder: whether it is read, and how many lines are valid or malformed."""
    lines = read_ping_lines(spark, data_dir)
    parsed = PF.parse_lines(lines)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    parsed_stats = parsed.groupBy("file_name").agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("malformed_lines"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    zero = F.lit(0).cast("long")
    return per_file.join(parsed_stats, "file_name", "left").select(
        "file_name",
        PF.is_selected(F.col("file_name")).alias("selected"),
        "lines",
        F.coalesce("valid_lines", zero).alias("valid_lines"),
        F.coalesce("malformed_lines", zero).alias("malformed_lines"),
        "first_timestamp",
        "last_timestamp",
    )


def load_ping_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One keyed JSON message per valid line, each vehicle's messages in input order.

    Malformed lines go to a quarantine table; messages are partitioned by key
    and sorted by (file name, line number) within partitions before writing.
    """
    parsed = PF.parse_lines(read_ping_lines(spark, data_dir))
    work = output or new_work_dir(spark, "load-ping-files")
    write_table(parsed.where(~F.col("valid")).select("file_name", "line_no", "line"), os.path.join(work, "quarantine"))
    valid = parsed.where(F.col("valid"))
    msgs = valid.select(
        "file_name",
        "line_no",
        F.col("vehicle_id").alias("key"),
        MSG.encode_ping_value(valid).alias("value"),
    )
    msgs = msgs.repartition("key").sortWithinPartitions("key", "file_name", "line_no")
    write_table(msgs, os.path.join(work, "messages"))
    return spark.read.parquet(os.path.join(work, "messages"))


def csv_kept_pings(lines: DataFrame) -> DataFrame:
    """The pings the monitor uses from CSV lines: first valid line per vehicle and time."""
    return PF.first_valid_per_vehicle_time(PF.parse_lines(lines))


def csv_speed_alerts(
    spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT, output: str | None = None
) -> DataFrame:
    """Periodic speed alerts straight from the CSV folder, malformed lines set aside.

    Writes ``parsed`` (every line once, typed), ``quarantine`` (file name, line
    number, text of malformed lines) and ``alerts`` (JSON lines) under
    ``output`` and returns the written alerts.
    """
    lines = read_ping_lines(spark, data_dir)
    work = output or new_work_dir(spark, "csv-speed-alerts")
    write_table(PF.parse_lines(lines), os.path.join(work, "parsed"))
    parsed = spark.read.parquet(os.path.join(work, "parsed"))
    write_table(parsed.where(~F.col("valid")).select("file_name", "line_no", "line"), os.path.join(work, "quarantine"))
    kept = PF.first_valid_per_vehicle_time(parsed)
    states = M.checked_states(kept, cfg, chunk_rows(spark))
    horizon = A.default_horizon(parsed.where(F.col("valid")), cfg)
    alerts = A.alerts_from_states(states, cfg, horizon)
    write_json_lines(alerts, os.path.join(work, "alerts"))
    return spark.read.schema(ALERT).json(os.path.join(work, "alerts"))


# ---------------------------------------------------------------- alert topic


def archived_alerts(messages: DataFrame) -> DataFrame:
    """Valid alert messages, one per (vehicleId, eventTimestamp): the earliest delivery wins."""
    decoded = MSG.decode_alerts(messages).where(F.col("valid"))
    first = F.struct(F.col("record_ts").alias("r"), F.col("partition").alias("p"), F.col("offset").alias("o"))
    row = F.struct(*[F.col(c).alias(c) for c in ALERT_COLUMNS])
    return decoded.groupBy("vehicleId", "eventTimestamp").agg(F.min_by(row, first).alias("_a")).select(
        *[F.col(f"_a.{c}").alias(c) for c in ALERT_COLUMNS]
    )


def archive_alert_topic(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Decode and de-duplicate the alert topic and merge it into the alert archive.

    Malformed messages go to a quarantine table with their offsets.
    """
    messages = read_alert_messages(spark, data_dir)
    work = table or new_work_dir(spark, "alert-archive")
    bad = MSG.decode_alerts(messages).where(~F.col("valid"))
    write_table(bad.select("partition", "offset", "record_ts", "value", "reason"), os.path.join(work, "quarantine"))
    return insert_new(spark, archived_alerts(messages), os.path.join(work, "alerts"), ["vehicleId", "eventTimestamp"])


def malformed_alert_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine report of alert messages that cannot be decoded."""
    bad = MSG.decode_alerts(read_alert_messages(spark, data_dir)).where(~F.col("valid"))
    return _written(spark, bad.select("partition", "offset", "record_ts", "value", "reason"), quarantine, "alert-quarantine")


def latest_alert_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive compacted to each vehicle's latest alert, as a keyed compacted topic holds it."""
    alerts = archived_alerts(read_alert_messages(spark, data_dir))
    row = F.struct(*[F.col(c).alias(c) for c in ALERT_COLUMNS])
    return alerts.groupBy("vehicleId").agg(
        F.max_by(row, "eventTimestamp").alias("_a"), F.count(F.lit(1)).alias("alerts")
    ).select(*[F.col(f"_a.{c}").alias(c) for c in ALERT_COLUMNS], "alerts")


# Gap between consecutive alerts of one breach that counts as a hole: 30 s plus 5 s slack.
DEFAULT_GAP_S = 35


def alert_cadence_gaps(spark: SparkSession, data_dir: str, max_gap_s: int = DEFAULT_GAP_S) -> DataFrame:
    """Consecutive alerts of one breach that lie more than ``max_gap_s`` apart."""
    alerts = archived_alerts(read_alert_messages(spark, data_dir))
    chunked = add_chunks(alerts, ["vehicleId"], "eventTimestamp", chunk_rows(spark))
    paired = with_neighbors(
        chunked, ["vehicleId"], ["eventTimestamp"], prev={"gap_from": "eventTimestamp", "_prev_start": "timestampStart"}
    )
    gaps = paired.where(
        (F.col("_prev_start") == F.col("timestampStart"))
        & ((F.col("eventTimestamp") - F.col("gap_from")) > F.lit(int(max_gap_s)))
    )
    return gaps.select(
        "vehicleId",
        "timestampStart",
        "gap_from",
        F.col("eventTimestamp").alias("gap_to"),
        (F.col("eventTimestamp") - F.col("gap_from")).alias("gap_s"),
    )


def locate_archived_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived alert with the place and route its vehicle last reported before it.

    Lost fixes at (0, 0) give no place; an alert without an earlier ping keeps
    nulls.  Pings and alerts form one sequence for each vehicle, and a running
    maximum of the pings' (time, place) in it finds the last ping of each alert
    without a range join.
    """
    pings = read_pings(spark, data_dir).where(M.is_finite(F.col("lat")) & M.is_finite(F.col("lon")))
    kept = pings.groupBy("vehicle_id", "timestamp").agg(
        F.min(F.struct("record_ts", "lat", "lon", F.col("line_id").isNull().alias("_none"), "line_id")).alias("p")
    )
    kept = kept.where(~((F.col("p.lat") == 0) & (F.col("p.lon") == 0)))
    fix = F.struct(F.col("timestamp").alias("at"), "p.lat", "p.lon", "p.line_id")
    alerts = archived_alerts(read_alert_messages(spark, data_dir)).select(
        F.col("vehicleId").alias("vehicle_id"), (F.col("eventTimestamp") * 1_000_000).alias("_at"), F.lit(1).alias("_alert"), "eventTimestamp", "cumAvgSpeed"
    )
    events = kept.select("vehicle_id", F.col("timestamp").alias("_at"), F.lit(0).alias("_alert"), fix.alias("_fix")).unionByName(
        alerts, allowMissingColumns=True
    )
    chunked = add_chunks(events, ["vehicle_id"], "_at", chunk_rows(spark))
    found = with_running(chunked, ["vehicle_id"], ["_at", "_alert"], {"_last": ("max", "_fix")}).where(F.col("_alert") == 1)
    return found.select(
        F.col("vehicle_id").alias("vehicleId"),
        "eventTimestamp",
        "cumAvgSpeed",
        F.col("_last.at").alias("position_timestamp"),
        "_last.lat",
        "_last.lon",
        "_last.line_id",
        (F.col("_at") - F.col("_last.at")).alias("age_us"),
    )


def reconcile_alert_archive(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """Per vehicle: archived live alerts against alerts recomputed from the ping history."""
    from fleetpulse.plans.history import alert_counts_by_vehicle, alert_ranges

    archived = archived_alerts(read_alert_messages(spark, data_dir)).groupBy("vehicleId").agg(
        F.count(F.lit(1)).alias("archived"),
        F.min("eventTimestamp").alias("archived_first"),
        F.max("eventTimestamp").alias("archived_last"),
    )
    recomputed = alert_counts_by_vehicle(alert_ranges(spark, data_dir, cfg)).select(
        "vehicleId",
        F.col("alerts").alias("recomputed"),
        F.col("first_alert").alias("recomputed_first"),
        F.col("last_alert").alias("recomputed_last"),
    )
    both = archived.join(recomputed, "vehicleId", "full_outer")
    zero = F.lit(0).cast("long")
    status = (
        F.when(F.col("archived").isNotNull() & F.col("recomputed").isNotNull(), F.lit("both"))
        .when(F.col("archived").isNotNull(), F.lit("archive_only"))
        .otherwise(F.lit("recomputed_only"))
    )
    return both.select(
        "vehicleId",
        F.coalesce("archived", zero).alias("archived"),
        F.coalesce("recomputed", zero).alias("recomputed"),
        "archived_first",
        "archived_last",
        "recomputed_first",
        "recomputed_last",
        status.alias("status"),
    )


def missing_alerts(alerts: DataFrame, archived: DataFrame, apart_s: int) -> DataFrame:
    """The ``alerts`` for which the archive has none of the same vehicle within ``apart_s`` seconds.

    Times are cut into steps of that length, and an archived alert stands in for
    its own step and both beside it, so equal steps are all that is compared.
    """
    step = F.floor(F.col("eventTimestamp") / apart_s)
    near = archived.select(
        F.col("vehicleId").alias("_vehicle"), F.col("eventTimestamp").alias("_time"), F.explode(F.sequence(step - 1, step + 1)).alias("_step")
    )
    same = (F.col("vehicleId") == F.col("_vehicle")) & (step == F.col("_step"))
    return alerts.join(near, same & (F.abs(F.col("eventTimestamp") - F.col("_time")) <= apart_s), "left_anti")


def backfill_alert_archive(
    spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT, table: str | None = None
) -> DataFrame:
    """Repair the alert archive after outages of the live monitor.

    Adds the alerts that the ping history calls for where the archive, as it was
    before the run, has none within one interval.  They have ``backfilled`` set;
    archived rows stay as they are.  Repairing ``table`` again adds nothing.
    """
    from fleetpulse.plans.history import speed_alerts

    keys = ["vehicleId", "eventTimestamp"]
    table = table or os.path.join(new_work_dir(spark, "repaired-archive"), "alerts")
    live = archived_alerts(read_alert_messages(spark, data_dir)).withColumn("backfilled", F.lit(False))
    archive = insert_new(spark, live, table, keys)
    missing = missing_alerts(speed_alerts(spark, data_dir, cfg), archive, int(cfg.interval_us // 1_000_000))
    return insert_new(spark, missing.withColumn("backfilled", F.lit(True)), table, keys)


def encode_alerts(spark: SparkSession, data_dir: str, cfg: MonitorConfig = DEFAULT) -> DataFrame:
    """The recomputed alerts as compact JSON messages keyed by vehicle."""
    from fleetpulse.plans.history import speed_alerts

    alerts = speed_alerts(spark, data_dir, cfg)
    return alerts.select(
        F.col("vehicleId").alias("key"), MSG.encode_alert_value().alias("value"), "eventTimestamp"
    )


def _written(spark: SparkSession, df: DataFrame, path: str | None, name: str) -> DataFrame:
    target = path or new_work_dir(spark, name)
    write_table(df, target)
    return spark.read.parquet(target)
