"""Hexagonal map cells as column arithmetic.

Points are projected to metres with an equirectangular projection around a
reference latitude, then assigned to the nearest centre of a grid of
pointy-top regular hexagons of circumradius ``s`` whose centres are
``x = s*sqrt(3)*(q + r/2)``, ``y = 1.5*s*r`` for integer axial ``q, r``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0

# Cell radius in metres by number of points: under 1,000 points, under
# 50,000 points, otherwise.
RADIUS_BY_POINTS = ((1000, 15000), (50000, 12000))
DEFAULT_RADIUS_M = 10000


def radius_for(points: Column) -> Column:
    """Cell radius for a data set of ``points`` rows."""
    out = None
    for limit, radius in RADIUS_BY_POINTS:
        cond = points < F.lit(limit)
        out = F.when(cond, F.lit(radius)) if out is None else out.when(cond, F.lit(radius))
    return out.otherwise(F.lit(DEFAULT_RADIUS_M)).cast("int")


def project(lat: Column, lng: Column, lat0: Column) -> tuple[Column, Column]:
    """Equirectangular metres around reference latitude ``lat0`` (degrees)."""
    x = F.lit(EARTH_RADIUS_M) * F.radians(lng) * F.cos(F.radians(lat0))
    y = F.lit(EARTH_RADIUS_M) * F.radians(lat)
    return x, y


def axial_cell(x: Column, y: Column, s: Column) -> tuple[Column, Column]:
    """Axial ``(q, r)`` of the hexagon whose centre is nearest to ``(x, y)``.

    Fractional cube coordinates are rounded, and the coordinate that moved the
    most is recomputed from the other two so that q + r + z = 0.
    """
    fq = (x * F.lit(math.sqrt(3.0) / 3.0) - y / F.lit(3.0)) / s
    fr = (y * F.lit(2.0 / 3.0)) / s
    fz = -fq - fr
    rq, rr, rz = F.floor(fq + 0.5), F.floor(fr + 0.5), F.floor(fz + 0.5)
    dq, dr, dz = F.abs(rq - fq), F.abs(rr - fr), F.abs(rz - fz)
    q = F.when((dq > dr) & (dq > dz), -rr - rz).otherwise(rq)
    r = F.when((dq > dr) & (dq > dz), rr).when(dr > dz, -rq - rz).otherwise(rr)
    return q.cast("bigint"), r.cast("bigint")
