"""Great-circle distance and segment speed as built-in column expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MICROS_PER_HOUR_D = 3.6e9


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, cap: bool = True) -> Column:
    """Haversine distance in km on a sphere of radius 6371.

    Differences are taken in degrees and then converted to radians.  With
    ``cap`` the haversine term is clamped to at most 1, so rounding can never
    push ``sqrt(1 - a)`` to NaN; without it the plain IEEE result is returned.
    """
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = F.sin(half_dlat) * F.sin(half_dlat) + F.sin(half_dlon) * F.sin(half_dlon) * F.cos(
        F.radians(lat1)
    ) * F.cos(F.radians(lat2))
    if cap:
        a = F.least(a, F.lit(1.0))
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a)))


def haversine_between(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """:func:`haversine_km` for whole arrays, for functions that run inside tasks."""
    half_dlat, half_dlon = np.radians(lat2 - lat1) / 2, np.radians(lon2 - lon1) / 2
    a = np.sin(half_dlat) ** 2 + np.sin(half_dlon) ** 2 * np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    a = np.minimum(a, 1.0)
    return EARTH_RADIUS_KM * 2.0 * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a))


def span_hours(ts: Column, prev_ts: Column) -> Column:
    """Duration between two microsecond timestamps, in hours."""
    return (ts - prev_ts).cast("double") / F.lit(MICROS_PER_HOUR_D)


def ieee_divide(num: Column, den: Column) -> Column:
    """Division with IEEE results for a zero divisor (+/-inf or NaN), ANSI-safe."""
    nan = F.lit(float("nan"))
    inf = F.lit(float("inf"))
    return (
        F.when(den != 0, num / den)
        .when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(num) | (num == 0), nan)
        .when(num > 0, inf)
        .otherwise(-inf)
    )
