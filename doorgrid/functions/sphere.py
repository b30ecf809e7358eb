"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8

_STEPS_PER_METRE = 10_000_000


def valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that coordinates are in range. Null and NaN inputs yield false, never null."""
    return F.expr(
        f"coalesce({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180, false)"
    )


def geocoded(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that coordinates are valid and not (0, 0), which geocoders return on failure."""
    return valid_position(lat, lon) & F.expr(f"NOT ({lat} = 0 AND {lon} = 0)")


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle (haversine) distance in metres between two valid positions."""
    return F.expr(distance_sql(lat1, lon1, lat2, lon2))


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return :func:`distance_m` as a SQL string, for use inside a SQL lambda."""
    haversine = f"""
        pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
          * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"""
    not_null = f"({lat1}) + ({lon1}) + ({lat2}) + ({lon2}) IS NOT NULL"
    return f"if({not_null}, {2 * EARTH_RADIUS_M}D * asin(sqrt(least(1D, {haversine}))), NULL)"


def coarse_distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the distance rounded to 0.1 micrometres, where Spark's and NumPy's sines agree."""
    return (
        F.rint(distance_m(lat1, lon1, lat2, lon2) * _STEPS_PER_METRE) / _STEPS_PER_METRE
    )


def coarse_distances_m(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute :func:`coarse_distance_m` for arrays whose first axis is (latitude, longitude)."""
    hav_lat, hav_lon = np.sin(np.radians(ends - starts) / 2) ** 2
    haversine = (
        hav_lat + np.cos(np.radians(starts[0])) * np.cos(np.radians(ends[0])) * hav_lon
    )
    metres = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1, haversine)))
    return np.rint(metres * _STEPS_PER_METRE) / _STEPS_PER_METRE


def unit_vector(
    lat: str = "lat", lon: str = "lon", prefix: str = ""
) -> dict[str, Column]:
    """Convert a position to a unit vector, as columns ``x``, ``y``, ``z`` with the given prefix.

    Euclidean (chord) distance between unit vectors has the same ordering as great-circle distance,
    and needs no special handling at the poles or the antimeridian.
    """
    return {
        f"{prefix}x": F.expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        f"{prefix}y": F.expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        f"{prefix}z": F.expr(f"sin(radians({lat}))"),
    }


def chord(metres: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)
