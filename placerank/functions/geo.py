"""Projection and distance expressions.

Points are ellipsoidal Mercator coordinates on the Clarke 1866 ellipsoid:
``x = a*lon``, ``y = a*(atanh(sin lat) - e*atanh(e*sin lat))``.  Ground
distances use the spherical law of cosines on a sphere of radius
``EARTH_RADIUS_M``.  All expressions are plain Spark columns (codegen'd).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clarke 1866 semi-axes (metres) and the sphere used for ground distances.
SEMI_MAJOR = 6378206.4
SEMI_MINOR = 6356583.8
ECC = math.sqrt(1.0 - SEMI_MINOR ** 2 / SEMI_MAJOR ** 2)
EARTH_RADIUS_M = 6370996.81

_E2 = ECC ** 2
# Series for latitude from conformal latitude (Snyder 1987, eq. 3-5).
_C2 = _E2 / 2 + 5 * _E2 ** 2 / 24 + _E2 ** 3 / 12 + 13 * _E2 ** 4 / 360
_C4 = 7 * _E2 ** 2 / 48 + 29 * _E2 ** 3 / 240 + 811 * _E2 ** 4 / 11520
_C6 = 7 * _E2 ** 3 / 120 + 81 * _E2 ** 4 / 1120
_C8 = 4279 * _E2 ** 4 / 161280


def lon_radians(x: Column) -> Column:
    return x / F.lit(SEMI_MAJOR)


def lat_radians(y: Column) -> Column:
    """Inverse of the ellipsoidal Mercator northing, in radians."""
    chi = F.lit(2.0) * F.atan(F.exp(y / F.lit(SEMI_MAJOR))) - F.lit(math.pi / 2)
    return (chi + F.lit(_C2) * F.sin(2 * chi) + F.lit(_C4) * F.sin(4 * chi)
            + F.lit(_C6) * F.sin(6 * chi) + F.lit(_C8) * F.sin(8 * chi))


def project_x(lon_rad: Column) -> Column:
    return F.lit(SEMI_MAJOR) * lon_rad


def project_y(lat_rad: Column) -> Column:
    s = F.sin(lat_rad)
    return F.lit(SEMI_MAJOR) * (F.atanh(s) - F.lit(ECC) * F.atanh(F.lit(ECC) * s))


def ground_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle metres between two points given in radians."""
    cosine = (F.sin(lat1) * F.sin(lat2)
              + F.cos(lat1) * F.cos(lat2) * F.cos(lon2 - lon1))
    clamped = F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))
    same = (lon1 == lon2) & (lat1 == lat2)
    return F.when(same, F.lit(0.0)).otherwise(F.lit(EARTH_RADIUS_M) * F.acos(clamped))


def margin_units(lat_rad: Column, radius_m: float) -> Column:
    """Half side, in projected units, of a box that holds every point within
    ``radius_m`` ground metres of a point at ``lat_rad``.

    One projected unit is about cos(lat) metres; the bound uses the latitude
    farthest from the equator that the circle reaches, plus 2% for the
    ellipsoid-versus-sphere difference.
    """
    reach = F.abs(lat_rad) + F.lit(radius_m / EARTH_RADIUS_M)
    reach = F.least(reach, F.lit(math.radians(89.0)))
    return F.lit(radius_m * 1.02 * SEMI_MAJOR / EARTH_RADIUS_M) / F.cos(reach) + F.lit(1.0)
