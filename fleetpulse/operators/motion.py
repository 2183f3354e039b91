"""Clean pings, segments and the running cumulative average speed.

The monitor's arithmetic, per vehicle in GPS-time order:

* a *segment* joins two consecutive kept pings; its speed is the haversine
  distance over the elapsed hours;
* the cumulative moving average (CMA) is the plain mean of the segment speeds
  so far (0 at the first ping): a mean of speeds, not distance over time, and
  never reset by day, line or journey;
* a ping is *over* when its CMA is at or above the limit; a *breach* is an
  unbroken run of over pings, and its start is the first ping of the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import MonitorConfig, stage
from fleetpulse.functions.geo import haversine_km, span_hours
from fleetpulse.operators.ordered_scan import CHUNK, KEY_FIRST, add_chunks, with_neighbors, with_running
from fleetpulse.schemas import PING_ROW_COLUMNS

KEY = "vehicle_id"
TS = "timestamp"


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One ping per vehicle and GPS time; unusable coordinates dropped.

    Rows whose lat or lon is not finite are dropped.  Among rows with the same
    ``vehicle_id`` (exact text) and ``timestamp`` the earliest ``record_ts``
    wins, then the smallest lat, then lon.  This is a hash aggregate on the
    fine-grained key (vehicle, time) with map-side partial aggregation, so a
    hot vehicle does not land in one task.
    """
    cols = [c for c in PING_ROW_COLUMNS if c in pings.columns]
    # Rows still tied after (record_ts, lat, lon) are resolved by the remaining
    # columns (nulls first), so reruns keep the same row.  The smallest struct is
    # the row itself, so each row is shuffled once.
    rank = ["record_ts", "lat", "lon"]
    rest = [c for c in cols if c not in (KEY, TS, *rank)]
    kept = (
        pings.where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
        .groupBy(KEY, TS)
        .agg(F.min(F.struct(*rank, *rest)).alias("_row"))
        .select(KEY, TS, "_row.*")
    )
    return kept.select(*cols)


def dedupe_positions(pings: DataFrame) -> DataFrame:
    """The kept ping's position per vehicle and GPS time: ``vehicle_id, timestamp, lat, lon``.

    Same choice as :func:`dedupe_pings` (rows tied on record_ts, lat and lon
    share their position), but it reads only the five columns it needs, so
    the Parquet scan prunes the rest.
    """
    pick = F.min(F.struct(F.col("record_ts").alias("r"), F.col("lat").alias("lat"), F.col("lon").alias("lon")))
    return (
        pings.select(KEY, TS, "record_ts", "lat", "lon")
        .where(is_finite(F.col("lat")) & is_finite(F.col("lon")))
        .groupBy(KEY, TS)
        .agg(pick.alias("_p"))
        .select(KEY, TS, "_p.lat", "_p.lon")
    )


def segment_speed(lat: Column, lon: Column, prev_lat: Column, prev_lon: Column, ts: Column, prev_ts: Column):
    """(km, hours, speed_kmh) of the segment from the previous ping to this one."""
    km = haversine_km(prev_lat, prev_lon, lat, lon)
    hours = span_hours(ts, prev_ts)
    return km, hours, km / hours


def with_segments(kept: DataFrame, target_rows: int, keep: list[str] | None = None) -> DataFrame:
    """Kept pings with their previous and next ping and the segment ending here.

    Adds ``t0`` (the vehicle's first kept time), ``prev_timestamp``,
    ``prev_lat``, ``prev_lon``, ``next_timestamp``, ``km``, ``hours`` and
    ``speed_kmh`` (null at a
    vehicle's first ping).  Requires distinct timestamps per vehicle, which
    ``dedupe_pings`` guarantees, so ``hours`` is always positive.
    """
    cols = list(dict.fromkeys([KEY, TS, "lat", "lon", *(keep or [])]))
    chunked = add_chunks(kept.select(*cols), [KEY], TS, target_rows)
    paired = with_neighbors(
        chunked,
        [KEY],
        [TS],
        prev={"prev_timestamp": TS, "prev_lat": "lat", "prev_lon": "lon"},
        nxt={"next_timestamp": TS},
    )
    km, hours, speed = segment_speed(
        F.col("lat"), F.col("lon"), F.col("prev_lat"), F.col("prev_lon"), F.col(TS), F.col("prev_timestamp")
    )
    has_prev = F.col("prev_timestamp").isNotNull()
    return paired.select(
        *[F.col(c).alias("t0") if c == KEY_FIRST else F.col(c) for c in paired.columns if c not in ("_is_first", "_is_last")],
        F.when(has_prev, km).alias("km"),
        F.when(has_prev, hours).alias("hours"),
        F.when(has_prev, speed).alias("speed_kmh"),
    )


def with_running_cma(segs: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Add ``segment_count``, ``cma``, ``over``, ``breach_start`` and ``breach_finish``.

    Input is the output of ``with_segments`` (it still carries ``_chunk``).
    The running sum and count come from a chunked scan; the over flag of the
    previous ping comes from the same scan's "before" values, so run starts
    are found without a second pass over neighbours.
    """
    run = with_running(
        segs,
        [KEY],
        [TS],
        {"_speed_sum": ("sum", "speed_kmh"), "segment_count": ("count", "speed_kmh")},
        exclusive=True,
    )
    return states_from_sums(run, cfg)


def states_from_sums(run: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Monitor state from running speed sums and counts (inclusive and "before").

    The breach start is the running maximum of run-start times (a ping that is
    over while the ping before it was not), which is the start of the current
    run.
    """
    return with_breach_bounds(with_averages(run, cfg))


def with_averages(run: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """Replace the speed sums by ``cma``, ``over`` and, where a run of over pings starts, ``_run_start``."""
    limit = F.lit(float(cfg.limit_kmh))
    cma = _mean(F.col("_speed_sum"), F.col("segment_count"))
    cma_before = _mean(F.col("_speed_sum_before"), F.col("segment_count_before"))
    over = _over(cma, limit)
    prev_over = F.col("prev_timestamp").isNotNull() & _over(cma_before, limit)
    kept_cols = [c for c in run.columns if c not in ("_speed_sum", "_speed_sum_before", "segment_count_before")]
    return run.select(
        *kept_cols,
        cma.alias("cma"),
        over.alias("over"),
        F.when(over & ~prev_over, F.col(TS)).alias("_run_start"),
    )


def with_breach_bounds(run: DataFrame) -> DataFrame:
    """Add ``breach_start`` and ``breach_finish`` to rows with ``over`` and ``_run_start``, the time where a run starts."""
    run = with_running(run, [KEY], [TS], {"_breach_from": ("max", "_run_start")})
    zero = F.lit(0).cast("long")
    return run.select(
        *[c for c in run.columns if not c.startswith("_") or c == CHUNK],
        F.when(F.col("over"), F.col("_breach_from")).otherwise(zero).alias("breach_start"),
        F.when(F.col("over"), F.col(TS)).otherwise(zero).alias("breach_finish"),
    )


def breaches_by_limit(segs: DataFrame, limits: list[int]) -> DataFrame:
    """Every ping that is over one of several limits, once for each: ``limit_kmh`` and ``breach_start``.

    Input is the output of ``segments_with_sums``.  The averages don't depend on
    the limit, so one chunked scan finds the breaches of all limits.
    """
    cma = _mean(F.col("_speed_sum"), F.col("segment_count"))
    before = _mean(F.col("_speed_sum_before"), F.col("segment_count_before"))
    has_prev = F.col("prev_timestamp").isNotNull()
    starts = [F.when(_over(cma, F.lit(x)) & ~(has_prev & _over(before, F.lit(x))), F.col(TS)).alias(f"_start_{x}") for x in limits]
    run = segs.select(KEY, CHUNK, TS, "next_timestamp", "t0", cma.alias("cma"), *starts)
    run = with_running(run, [KEY], [TS], {f"_from_{x}": ("max", f"_start_{x}") for x in limits})
    found = [
        F.when(_over(F.col("cma"), F.lit(x)), F.struct(F.lit(x).alias("limit_kmh"), F.col(f"_from_{x}").alias("breach_start")))
        for x in limits
    ]
    over = run.select(KEY, TS, "next_timestamp", "t0", F.explode(F.array_compact(F.array(*found))).alias("_b"))
    return over.select(KEY, TS, "next_timestamp", "t0", "_b.*")


def segments_with_sums(kept: DataFrame, target_rows: int, keep: list[str] | None = None) -> DataFrame:
    """``with_segments`` and the running speed sum and count in one chunked pass.

    Within each (vehicle, chunk) one window gives the previous and next ping
    and the running sum and count of the in-chunk segment speeds.  A summary
    row per chunk (first and last ping, in-chunk totals) then yields, with a
    small window over chunks, the segment that crosses into the chunk and the
    totals of all earlier chunks.  Every row's running value is
    ``carry + (cross + in_chunk)``, formed so that the last row of a chunk and
    the carry of the next chunk are the same floating-point number.
    Adds the columns of ``with_segments`` plus ``_speed_sum``,
    ``segment_count``, ``_speed_sum_before`` and ``segment_count_before``.
    """
    cols = list(dict.fromkeys([KEY, TS, "lat", "lon", *(keep or [])]))
    # All branches below read the same columns, so the rows are dealt out once.
    chunked = add_chunks(kept.select(*cols), [KEY], TS, target_rows).drop(KEY_FIRST)
    w = Window.partitionBy(KEY, CHUNK).orderBy(TS)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    paired = chunked.select(
        "*",
        F.lag(TS).over(w).alias("_ip_ts"),
        F.lag("lat").over(w).alias("_ip_lat"),
        F.lag("lon").over(w).alias("_ip_lon"),
        F.lead(TS).over(w).alias("_in_next"),
    )
    in_speed = segment_speed(
        F.col("lat"), F.col("lon"), F.col("_ip_lat"), F.col("_ip_lon"), F.col(TS), F.col("_ip_ts")
    )[2]
    paired = paired.select("*", F.when(F.col("_ip_ts").isNotNull(), in_speed).alias("_in_speed"))
    windowed = paired.select(
        "*",
        F.sum("_in_speed").over(upto).alias("_in_sum"),
        F.count("_in_speed").over(upto).alias("_in_cnt"),
        F.sum("_in_speed").over(before).alias("_inb_sum"),
        F.count("_in_speed").over(before).alias("_inb_cnt"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    )

    point = F.struct(F.col(TS).alias("ts"), F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    ends = chunked.groupBy(KEY, CHUNK).agg(F.min_by(point, TS).alias("_first"), F.max_by(point, TS).alias("_last"))
    totals = windowed.where(F.col("_is_last")).select(KEY, CHUNK, F.col("_in_sum").alias("_t_sum"), F.col("_in_cnt").alias("_t_cnt"))
    ws = Window.partitionBy(KEY).orderBy(CHUNK)
    linked = ends.join(totals, [KEY, CHUNK], "inner").select(
        KEY, CHUNK, "_first", "_t_sum", "_t_cnt", F.lag("_last").over(ws).alias("_pl"), F.lead("_first.ts").over(ws).alias("_nf_ts"),
        F.min("_first.ts").over(Window.partitionBy(KEY)).alias("t0"),
    )
    cross = F.when(
        F.col("_pl").isNotNull(),
        segment_speed(
            F.col("_first.lat"), F.col("_first.lon"), F.col("_pl.lat"), F.col("_pl.lon"), F.col("_first.ts"), F.col("_pl.ts")
        )[2],
    )
    linked = linked.select("*", cross.alias("_cross"))
    chunk_sum = _add(F.col("_cross"), F.col("_t_sum"))
    chunk_cnt = F.when(F.col("_cross").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long") + F.col("_t_cnt")
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    linked = linked.select(
        KEY,
        CHUNK,
        "t0",
        "_pl",
        "_nf_ts",
        "_cross",
        F.sum(chunk_sum).over(earlier).alias("_carry_sum"),
        F.sum(chunk_cnt).over(earlier).alias("_carry_cnt"),
    )

    rows = windowed.join(linked, [KEY, CHUNK], "inner")
    first = F.col("_ip_ts").isNull()
    prev_ts = F.when(first, F.col("_pl.ts")).otherwise(F.col("_ip_ts"))
    prev_lat = F.when(first, F.col("_pl.lat")).otherwise(F.col("_ip_lat"))
    prev_lon = F.when(first, F.col("_pl.lon")).otherwise(F.col("_ip_lon"))
    km, hours, speed = segment_speed(F.col("lat"), F.col("lon"), prev_lat, prev_lon, F.col(TS), prev_ts)
    has_prev = prev_ts.isNotNull()
    cross_n = F.when(F.col("_cross").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
    carry_n = F.coalesce(F.col("_carry_cnt"), F.lit(0).cast("long"))
    sum_before = F.when(first, F.col("_carry_sum")).otherwise(_add(F.col("_carry_sum"), _add(F.col("_cross"), F.col("_inb_sum"))))
    cnt_before = F.when(first, carry_n).otherwise(carry_n + cross_n + F.col("_inb_cnt"))
    return rows.select(
        *cols,
        CHUNK,
        "t0",
        prev_ts.alias("prev_timestamp"),
        prev_lat.alias("prev_lat"),
        prev_lon.alias("prev_lon"),
        F.coalesce(F.col("_in_next"), F.col("_nf_ts")).alias("next_timestamp"),
        F.when(has_prev, km).alias("km"),
        F.when(has_prev, hours).alias("hours"),
        F.when(has_prev, speed).alias("speed_kmh"),
        _add(F.col("_carry_sum"), _add(F.col("_cross"), F.col("_in_sum"))).alias("_speed_sum"),
        (carry_n + cross_n + F.col("_in_cnt")).alias("segment_count"),
        sum_before.alias("_speed_sum_before"),
        cnt_before.alias("segment_count_before"),
    )


def _add(a: Column, b: Column) -> Column:
    """a + b where a missing term counts as absent (null only when both are)."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count.cast("double")).otherwise(F.lit(0.0))


def _over(cma: Column, limit: Column) -> Column:
    """CMA at or above the limit; NaN is never over (unlike SQL's NaN ordering)."""
    return F.coalesce((cma >= limit) & ~F.isnan(cma), F.lit(False))


def motion_states(
    kept: DataFrame, cfg: MonitorConfig, target_rows: int, keep: list[str] | None = None
) -> DataFrame:
    """Per kept ping: segment measures plus the running monitor state.

    The kept pings and the segments with their running sums are staged
    (written once and read back) because each chunked scan reads its input
    twice.
    """
    cols = list(dict.fromkeys([KEY, TS, "lat", "lon", *(keep or [])]))
    kept = stage(kept.select(*cols), "kept-pings")
    segs = stage(segments_with_sums(kept, target_rows, keep), "segments")
    return states_from_sums(segs, cfg)


def checked_states(kept: DataFrame, cfg: MonitorConfig, target_rows: int, stored: bool = False) -> DataFrame:
    """Per kept ping only what the periodic checks read, with the values of :func:`motion_states`.

    The columns are ``vehicle_id, timestamp, t0, next_timestamp, cma, over,
    breach_start, breach_finish``.  The staged rows hold averages instead of
    positions, distances and sums, about a third of the data.  Pings that are
    ``stored`` in a table already are read from there instead of being copied.
    """
    kept = kept.select(KEY, TS, "lat", "lon")
    if not stored:
        kept = stage(kept, "kept-pings")
    run = with_averages(segments_with_sums(kept, target_rows), cfg)
    run = stage(run.select(KEY, CHUNK, TS, "t0", "next_timestamp", "cma", "over", "_run_start"), "averages")
    return with_breach_bounds(run).drop(CHUNK)
