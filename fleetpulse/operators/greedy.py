"""A greedy per-vehicle filter: keep a ping when the speed from the last kept ping is plausible.

Every ping has one successor, the first later ping that it lets pass, and the
kept pings are those on the path from the vehicle's first ping.  The path is
followed by many tasks at once:

1. each vehicle's time-ordered pings are cut into chunks (see
   :mod:`fleetpulse.operators.ordered_scan`), and each chunk works out its pings'
   successors, where the path from each of them ends inside the chunk, and which
   of them the path from the chunk's first ping passes;
2. these few ends look for their successors in the chunks that follow;
3. that gives a small table of pointers from chunk to chunk, whose reach doubles
   with every round, so the number of rounds is the logarithm of the chunks;
4. the path nearly always enters a chunk at its first ping, so that its pings are
   known already; the few other chunks are walked from where the path enters them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import ship_package, stage
from fleetpulse.functions.geo import EARTH_RADIUS_KM, MICROS_PER_HOUR_D
from fleetpulse.operators.motion import segment_speed
from fleetpulse.operators.ordered_scan import CHUNK, add_chunks

KEY, TS = "vehicle_id", "timestamp"
# Successors at most this many pings ahead are looked for in all pings at once.
NEAR = 8


def _speeds(ts: np.ndarray, lat: np.ndarray, lon: np.ndarray, a, b) -> np.ndarray:
    """Speeds from pings ``a`` to pings ``b``, as :func:`fleetpulse.operators.motion.segment_speed` has them."""
    half_dlat = np.radians(lat[b] - lat[a]) / 2
    half_dlon = np.radians(lon[b] - lon[a]) / 2
    h = np.sin(half_dlat) * np.sin(half_dlat) + np.sin(half_dlon) * np.sin(half_dlon) * np.cos(np.radians(lat[a])) * np.cos(np.radians(lat[b]))
    h = np.minimum(h, 1.0)
    return EARTH_RADIUS_KM * (2.0 * np.arctan2(np.sqrt(h), np.sqrt(1.0 - h))) / ((ts[b] - ts[a]) / MICROS_PER_HOUR_D)


def successors(ts: np.ndarray, lat: np.ndarray, lon: np.ndarray, limit: float) -> np.ndarray:
    """For each ping the position of the first later one that it lets pass, or the number of pings."""
    n = len(ts)
    out = np.full(n, n)
    left = np.arange(n)
    for step in range(1, NEAR + 1):
        left = left[left + step < n]
        passed = _speeds(ts, lat, lon, left, left + step) <= limit
        out[left[passed]] = left[passed] + step
        left = left[~passed]
    for i in left:
        start, width = i + NEAR + 1, 64
        while start < n:
            passed = np.flatnonzero(_speeds(ts, lat, lon, i, slice(start, start + width)) <= limit)
            if len(passed):
                out[i] = start + passed[0]
                break
            start, width = start + width, 4 * width
    return out


def _path_from(at: int, after: np.ndarray) -> np.ndarray:
    """Whether each ping is on the path from position ``at``, with the successors' positions ``after``."""
    n = len(after)
    jumps = np.append(np.flatnonzero(after[:-1] != np.arange(1, n)), n - 1)
    kept = np.zeros(n, bool)
    while at < n:
        jump = jumps[np.searchsorted(jumps, at)]
        kept[at : jump + 1] = True
        at = after[jump]
    return kept


def _find_paths(limit: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adds each ping's successor ``after``, itself if the chunk has none, and the ``end`` of its path.

    ``kept`` tells whether the path from the chunk's first ping passes it.
    """

    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values(TS, ignore_index=True)
        ts = chunk[TS].to_numpy()
        after = successors(ts, chunk["lat"].to_numpy(), chunk["lon"].to_numpy(), limit)
        kept = _path_from(0, after)
        after = np.where(after < len(ts), after, np.arange(len(ts)))
        end = after
        while not np.array_equal(further := end[end], end):
            end = further
        return chunk.assign(after=ts[after], end=ts[end], kept=kept)

    return run


def _walk(chunk: pd.DataFrame) -> pd.DataFrame:
    """Marks the pings on the path that enters the chunk at ``entry`` as ``kept``."""
    chunk = chunk.sort_values(TS, ignore_index=True)
    ts = chunk[TS].to_numpy()
    after = np.searchsorted(ts, chunk["after"].to_numpy())
    after[after == np.arange(len(ts))] = len(ts)
    return chunk[[KEY, TS]].assign(kept=_path_from(int(np.searchsorted(ts, chunk["entry"].iloc[0])), after))


def greedy_speed_filter(positions: DataFrame, max_kmh: float, target_rows: int, rejected: bool = False) -> DataFrame:
    """``vehicle_id, timestamp`` of the pings kept by the greedy speed rule, or of the ``rejected`` ones.

    ``positions`` holds ``vehicle_id, timestamp, lat, lon`` with distinct times
    per vehicle.  A vehicle's first ping is kept; each later ping is kept when
    the speed from the last kept ping is at most ``max_kmh``.
    """
    ship_package(positions.sparkSession)
    limit = float(max_kmh)
    chunked = add_chunks(positions.select(KEY, TS, "lat", "lon"), [KEY], TS, target_rows).select(KEY, CHUNK, TS, "lat", "lon")
    schema = f"{KEY} string, {CHUNK} long, {TS} long, lat double, lon double, after long, end long, kept boolean"
    paths = stage(chunked.groupBy(KEY, CHUNK).applyInPandas(_find_paths(limit), schema), "track-paths")
    chunks = paths.groupBy(KEY, CHUNK).agg(F.min_by(F.struct(TS, "lat", "lon", "end"), TS).alias("first"))
    chunks = stage(chunks.withColumn("place", F.row_number().over(Window.partitionBy(KEY).orderBy(CHUNK))), "track-chunks")

    starts = chunks.where("place = 1").select(KEY, CHUNK, F.col(f"first.{TS}").alias("entry"), F.col("first.end").alias("end"))
    entries = starts.select(KEY, CHUNK, "entry")
    if not chunks.where("place > 1").isEmpty():
        pointers = _pointers(paths, chunks, limit)
        reached = _reachable(starts.select(KEY, "end"), pointers.select(KEY, "start", "end"))
        entered = pointers.join(reached.withColumnRenamed("end", "start"), [KEY, "start"], "left_semi")
        entries = entries.unionByName(entered.select(KEY, CHUNK, "entry"))
    # The path passes over a chunk without an entry.
    entries = stage(chunks.select(KEY, CHUNK, F.col(f"first.{TS}").alias("first")).join(entries, [KEY, CHUNK], "left"), "track-entries")
    known = paths.join(entries.where("entry is null or entry = first"), [KEY, CHUNK])
    known = known.select(KEY, TS, (F.col("kept") & F.col("entry").isNotNull()).alias("kept"))
    others = paths.select(KEY, CHUNK, TS, "after").join(entries.where("entry != first"), [KEY, CHUNK])
    walked = others.groupBy(KEY, CHUNK).applyInPandas(_walk, f"{KEY} string, {TS} long, kept boolean")
    return known.unionByName(walked).where(F.col("kept") != F.lit(rejected)).select(KEY, TS)


def _pointers(paths: DataFrame, chunks: DataFrame, limit: float) -> DataFrame:
    """Where the paths that end inside a chunk go on.

    ``start`` is the last ping in the old chunk, ``entry`` the first in the new
    one and ``end`` the last there.  The next chunk's first ping nearly always
    passes; only where it doesn't, the whole chunk is searched, and then the one
    after.  A search ends by itself, as with time any distance becomes plausible.
    """

    def passes(to: str) -> Column:
        at = [f"{to}lat", f"{to}lon", "from.lat", "from.lon", f"{to}{TS}", f"from.{TS}"]
        return segment_speed(*[F.col(x) for x in at])[2] <= F.lit(limit)

    ends = paths.where(f"after = {TS}").select(KEY, CHUNK, F.struct(TS, "lat", "lon").alias("from"))
    open_ends = ends.join(chunks.select(KEY, CHUNK, "place"), [KEY, CHUNK]).select(KEY, "from", (F.col("place") + 1).alias("place"))
    found = None
    while True:
        looked = stage(open_ends.join(chunks, [KEY, "place"]).withColumn("passes", passes("first.")), "track-ends")
        new = looked.where("passes").select(KEY, CHUNK, "from", F.col("first").alias("to"))
        missed = looked.where("not passes")
        done = missed.isEmpty()
        if not done:
            later = missed.select(KEY, CHUNK, "from").join(paths, [KEY, CHUNK]).where(passes(""))
            later = later.groupBy(KEY, CHUNK, "from").agg(F.min_by(F.struct(TS, "lat", "lon", "end"), TS).alias("to"))
            later = stage(later, "track-later")
            new = new.unionByName(later)
            open_ends = missed.join(later, [KEY, "from"], "left_anti").select(KEY, "from", (F.col("place") + 1).alias("place"))
        found = new if found is None else found.unionByName(new)
        if done:
            return stage(
                found.select(KEY, CHUNK, F.col(f"from.{TS}").alias("start"), F.col(f"to.{TS}").alias("entry"), F.col("to.end").alias("end")),
                "track-pointers",
            )


def _reachable(reached: DataFrame, jumps: DataFrame) -> DataFrame:
    """All ``end`` values that the ``jumps`` from ``start`` to ``end`` lead to, the given ones included."""
    while True:
        new = stage(reached.withColumnRenamed("end", "start").join(jumps, [KEY, "start"]).select(KEY, "end"), "track-reached")
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        further = jumps.select(KEY, "start", F.col("end").alias("middle")).join(
            jumps.select(KEY, F.col("start").alias("middle"), "end"), [KEY, "middle"]
        )
        jumps = stage(further.select(KEY, "start", "end"), "track-jumps")
