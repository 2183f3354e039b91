"""Readers for the stored tables: pings, CSV lines, topic archives and saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position reports: the 15 ping fields plus ``record_ts``."""
    return read_table(spark, data_dir, "pings")


def read_ping_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the CSV files dropped in the ping folder."""
    return read_table(spark, data_dir, "ping_lines")


def read_ping_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived ping topic: offset, partition, key, value, record_ts."""
    return read_table(spark, data_dir, "ping_messages")


def read_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived alert topic: offset, partition, key, value, record_ts."""
    return read_table(spark, data_dir, "alert_messages")


def read_vehicle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved per-vehicle monitor state."""
    return read_table(spark, data_dir, "vehicle_states")
