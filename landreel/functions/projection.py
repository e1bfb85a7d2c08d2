"""Coordinate conversions between WGS84 longitude/latitude, Web Mercator and CONUS Albers.

All conversions accept Spark columns, NumPy arrays or scalars. The formulas follow Snyder,
*Map Projections: A Working Manual* (USGS Professional Paper 1395). No datum shift is applied.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EPSG_WGS84 = 4326
EPSG_MERCATOR = 3857
EPSG_ALBERS = 5070
SUPPORTED_EPSG_CODES = (EPSG_WGS84, EPSG_MERCATOR, EPSG_ALBERS)

# GRS80 ellipsoid. Web Mercator uses a sphere whose radius is the semi-major axis.
EARTH_RADIUS = 6378137.0
FLATTENING = 1 / 298.257222101
# Standard parallels and origin of EPSG:5070, in degrees.
STANDARD_PARALLELS = (29.5, 45.5)
ORIGIN_LON, ORIGIN_LAT = -96.0, 23.0

MERCATOR_HALF_WIDTH = math.pi * EARTH_RADIUS
MERCATOR_MAX_LAT = math.degrees(math.atan(math.sinh(math.pi)))

Coordinate = Column | np.ndarray | float
Point = tuple[Coordinate, Coordinate]

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _get_math_module(value: Coordinate):
    """Return Spark functions for a column and NumPy otherwise. Both expose the function names used here."""
    return F if isinstance(value, Column) else np


def _authalic_q(sin_lat: Coordinate) -> Coordinate:
    """Compute Snyder's q, which is proportional to the area between the equator and the latitude."""
    ops = _get_math_module(sin_lat)
    return (1 - _E2) * (
        sin_lat / (1 - _E2 * sin_lat * sin_lat) + ops.atanh(_E * sin_lat) / _E
    )


def _compute_cone_constants() -> tuple[float, float, float]:
    """Compute Snyder's Albers constants n, C and rho_0."""
    sin_lats = np.sin(np.radians(STANDARD_PARALLELS))
    m_squared = (1 - sin_lats**2) / (1 - _E2 * sin_lats**2)
    q = _authalic_q(sin_lats)
    n = float((m_squared[0] - m_squared[1]) / (q[1] - q[0]))
    c = float(m_squared[0] + n * q[0])
    return (
        n,
        c,
        EARTH_RADIUS
        * math.sqrt(c - n * _authalic_q(math.sin(math.radians(ORIGIN_LAT))))
        / n,
    )


def _compute_sine_series() -> list[float]:
    """Fit sin(latitude) / q as a polynomial in q squared and return its coefficients, highest degree first.

    The series converges fast enough to invert q to double precision without iterating.
    """
    sin_lats = np.sin(np.linspace(0.001, math.pi / 2, 400))
    q = _authalic_q(sin_lats)
    return (
        np.polynomial.Polynomial.fit(q**2, sin_lats / q, 6)
        .convert()
        .coef[::-1]
        .tolist()
    )


_N, _C, _ORIGIN_RADIUS = _compute_cone_constants()
_SINE_SERIES = _compute_sine_series()

# Longitudes at which Albers y reaches its minimum and x its maximum, respectively, along a parallel.
ALBERS_TURNING_LONS = (ORIGIN_LON, ORIGIN_LON + 90 / _N)


def _degrees_to_albers(lon: Coordinate, lat: Coordinate) -> Point:
    ops = _get_math_module(lon)
    radius = (
        EARTH_RADIUS / _N * ops.sqrt(_C - _N * _authalic_q(ops.sin(ops.radians(lat))))
    )
    angle = _N * ops.radians(lon - ORIGIN_LON)
    return radius * ops.sin(angle), _ORIGIN_RADIUS - radius * ops.cos(angle)


def _albers_to_degrees(x: Coordinate, y: Coordinate) -> Point:
    ops = _get_math_module(x)
    dy = _ORIGIN_RADIUS - y
    q = (_C - (x**2 + dy**2) * (_N / EARTH_RADIUS) ** 2) / _N
    q_squared = q**2
    series = _SINE_SERIES[0]
    for coefficient in _SINE_SERIES[1:]:
        series = series * q_squared + coefficient
    return ORIGIN_LON + ops.degrees(ops.atan2(x, dy)) / _N, ops.degrees(
        ops.asin(series * q)
    )


def _degrees_to_mercator(lon: Coordinate, lat: Coordinate) -> Point:
    ops = _get_math_module(lon)
    return EARTH_RADIUS * ops.radians(lon), EARTH_RADIUS * ops.atanh(
        ops.sin(ops.radians(lat))
    )


def _mercator_to_degrees(x: Coordinate, y: Coordinate) -> Point:
    ops = _get_math_module(x)
    return ops.degrees(x / EARTH_RADIUS), ops.degrees(
        ops.atan(ops.sinh(y / EARTH_RADIUS))
    )


def convert(x: Coordinate, y: Coordinate, source_epsg: int, target_epsg: int) -> Point:
    """Reproject points between two EPSG codes. Points outside the projection's domain get a NaN coordinate.

    NumPy broadcasting applies, so a row vector of x and a column vector of y convert a whole grid cheaply.
    """
    for code in (source_epsg, target_epsg):
        if code not in SUPPORTED_EPSG_CODES:
            raise ValueError(
                f"EPSG:{code} is not supported; use one of {SUPPORTED_EPSG_CODES}."
            )
    if source_epsg == target_epsg:
        return x, y
    if source_epsg != EPSG_WGS84:
        x, y = (
            _albers_to_degrees(x, y)
            if source_epsg == EPSG_ALBERS
            else _mercator_to_degrees(x, y)
        )
    if target_epsg != EPSG_WGS84:
        x, y = (
            _degrees_to_albers(x, y)
            if target_epsg == EPSG_ALBERS
            else _degrees_to_mercator(x, y)
        )
    return x, y
