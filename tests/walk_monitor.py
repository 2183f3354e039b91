"""A plain-Python monitor used as the brute-force check of the Spark jobs.

It walks rows one at a time with dictionaries and lists, exactly as the rules
read, and is only meant for the small inputs the tests build or load.
"""

from __future__ import annotations

import math


def haversine_km(lat1, lon1, lat2, lon2):
    dlat = math.radians(lat2 - lat1) / 2
    dlon = math.radians(lon2 - lon1) / 2
    a = math.sin(dlat) * math.sin(dlat) + math.sin(dlon) * math.sin(dlon) * math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)
    )
    a = min(a, 1.0)
    return 6371.0 * (2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)))


def states(pings, limit=20.0):
    """pings: list of (vehicle_id, timestamp, lat, lon) with distinct times per vehicle.

    Returns {vehicle: [(ts, cma, over, breach_start, segment_count)]} in time order.
    """
    by_vehicle = {}
    for v, ts, lat, lon in pings:
        by_vehicle.setdefault(v, []).append((ts, lat, lon))
    out = {}
    for v, rows in by_vehicle.items():
        rows.sort()
        total, n, prev, start, seq = 0.0, 0, None, 0, []
        prev_over = False
        for ts, lat, lon in rows:
            if prev is not None:
                km = haversine_km(prev[1], prev[2], lat, lon)
                total += km / ((ts - prev[0]) / 3.6e9)
                n += 1
            cma = total / n if n else 0.0
            over = cma >= limit
            if over and not prev_over:
                start = ts
            seq.append((ts, cma, over, start if over else 0, n))
            prev, prev_over = (ts, lat, lon), over
        out[v] = seq
    return out


def alerts(pings, limit=20.0, interval=30_000_000, horizon=None):
    """Alert rows (start, finish, vehicle, eventTimestamp, cma) of the periodic checks."""
    st = states(pings, limit)
    if horizon is None:
        horizon = max(ts for v, ts, _, _ in pings) + interval
    result = []
    for v, seq in st.items():
        t0 = seq[0][0]
        i = 0
        k = 1
        while t0 + k * interval <= horizon:
            tick = t0 + k * interval
            while i + 1 < len(seq) and seq[i + 1][0] <= tick:
                i += 1
            ts, cma, over, start, _ = seq[i]
            if over:
                result.append((start, ts, v, tick // 1_000_000, cma))
            k += 1
    return result


def used_pings(rows, lateness):
    """rows: decoded valid pings in arrival order as (vehicle, ts, lat, lon).

    A ping is used when its time is later than every earlier ping of its
    vehicle and (with a lateness) not more than that behind the latest time so far.
    """
    seen, latest, used = {}, None, []
    for v, ts, lat, lon in rows:
        ok = v not in seen or ts > seen[v]
        if lateness is not None and latest is not None and ts < latest - lateness:
            ok = False
        if ok:
            used.append((v, ts, lat, lon))
        seen[v] = ts if v not in seen else max(seen[v], ts)
        latest = ts if latest is None else max(latest, ts)
    return used
