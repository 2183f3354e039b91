"""Fleet dashboards: approximate distinct counts and quantiles, heavy hitters, speed by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import MICROS_PER_HOUR, chunk_rows, stage
from fleetpulse.operators import alerts as A
from fleetpulse.operators import motion as M
from fleetpulse.operators.quantiles import exact_quantiles
from fleetpulse.plans.history import hour_start_from_micros, segments
from fleetpulse.plans.quality import clean_gps_tracks
from fleetpulse.sources.tables import read_pings

MICROS_PER_DAY = 86_400_000_000


def approx_active_vehicles_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Reports (exact) and distinct vehicles (HyperLogLog++ estimate) per UTC hour of GPS time."""
    pings = read_pings(spark, data_dir).withColumn("hour_start", hour_start_from_micros(F.col("timestamp")))
    return pings.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("pings"),
        F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles"),
    )


def approx_speed_quantiles_by_line(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and upper percentiles of segment speed per route, from mergeable quantile sketches.

    Each segment takes the route of its later ping; segments without a route are
    left out.  ``accuracy`` bounds the rank error to ``1 / accuracy`` of a route's
    segments.
    """
    segs = segments(spark, data_dir, keep=["line_id"]).where(F.col("line_id").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy)
    per = segs.groupBy("line_id").agg(F.count(F.lit(1)).alias("segments"), q.alias("_q"))
    return per.select(
        "line_id",
        "segments",
        F.col("_q")[0].alias("p50_kmh"),
        F.col("_q")[1].alias("p90_kmh"),
        F.col("_q")[2].alias("p99_kmh"),
    )


def approx_top_reporting_vehicles(spark: SparkSession, data_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Vehicles sending at least ``min_share`` of all reports, with their report counts.

    Per-vehicle counts are a single map-side combined aggregate, so the counts
    here are exact (zero error) at the cost of one row per vehicle in the
    shuffle; the total is summed from those counts.  The default share sits between
    the 0.5 % floor and the 1 % level that must always be reported.
    """
    pings = read_pings(spark, data_dir)
    counts = pings.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n").alias("n")).first()["n"] or 0
    return counts.where(F.col("_n") >= F.lit(float(total) * float(min_share))).select(
        "vehicle_id", F.col("_n").cast("double").alias("est_rows")
    )


def speed_by_line_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and standstill share of segment speeds per route and UTC hour of day."""
    segs = segments(spark, data_dir, keep=["line_id"]).where(F.col("line_id").isNotNull())
    segs = segs.withColumn(
        "hour", F.floor(F.pmod(F.col("timestamp"), F.lit(MICROS_PER_DAY)) / F.lit(3_600_000_000)).cast("int")
    )
    segs = stage(segs.select("line_id", "hour", "km", "speed_kmh"), "line-segments")
    stats = segs.groupBy("line_id", "hour").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("speed_kmh").alias("mean_kmh"),
        (F.count(F.when(F.col("km") == 0, 1)) / F.count(F.lit(1))).alias("stopped_share"),
    )
    median = exact_quantiles(segs, ["line_id", "hour"], "speed_kmh", {"median_kmh": 0.5}, chunk_rows(spark))
    return stats.join(median, ["line_id", "hour"], "inner").select(
        "line_id", "hour", "segments", "mean_kmh", "median_kmh", "stopped_share"
    )


# Cells of 0.005 degrees, and the silence after which a vehicle's next ping starts anew.
CELLS_PER_DEGREE = 200
LONGEST_SEGMENT_US = 10 * 60 * 1_000_000


def traffic_slowdown_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when buses are held up: the median speed of each place and UTC hour of day.

    ``free_kmh`` is the speed that the place allows when traffic flows, the 85th
    percentile over all hours, and ``speed_ratio`` sets the median against it.
    Speeds are those between accepted pings of the cleaned tracks, and belong to
    where and when they end.
    """
    tracks = clean_gps_tracks(spark, data_dir).select("vehicle_id", "timestamp", "lat", "lon")
    segs = M.with_segments(tracks, chunk_rows(spark))
    hour = F.pmod(A.floor_div(F.col("timestamp"), F.lit(MICROS_PER_HOUR).cast("long")), F.lit(24)).cast("int")
    placed = stage(
        segs.where(F.col("timestamp") - F.col("prev_timestamp") <= LONGEST_SEGMENT_US).select(
            F.floor(F.col("lat") * CELLS_PER_DEGREE).cast("int").alias("cell_lat"),
            F.floor(F.col("lon") * CELLS_PER_DEGREE).cast("int").alias("cell_lon"),
            hour.alias("hour"),
            "vehicle_id",
            "speed_kmh",
        ),
        "placed-segments",
    )
    cell = ["cell_lat", "cell_lon"]
    counts = placed.groupBy(*cell, "hour").agg(F.count(F.lit(1)).alias("segments"), F.countDistinct("vehicle_id").alias("vehicles"))
    median = exact_quantiles(placed, [*cell, "hour"], "speed_kmh", {"median_kmh": 0.5}, chunk_rows(spark))
    free = exact_quantiles(placed, cell, "speed_kmh", {"free_kmh": 0.85}, chunk_rows(spark))
    ratio = F.when(F.col("free_kmh") != 0, F.col("median_kmh") / F.col("free_kmh"))
    return counts.join(median, [*cell, "hour"]).join(free, cell).select(
        *cell, "hour", "segments", "vehicles", "median_kmh", "free_kmh", ratio.alias("speed_ratio")
    )
