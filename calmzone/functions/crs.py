"""Coordinate reference systems as Spark column expressions.

Three systems occur: EPSG:4326 (lon/lat degrees), EPSG:3857 (web Mercator on a
sphere of radius 6378137, the layers' storage system) and EPSG:25832 (ETRS89 /
UTM zone 32N, metres, where every distance is measured). ETRS89 is taken as
WGS84. The transverse Mercator uses the Krueger series in the third flattening
n (Karney 2011), accurate well below a millimetre inside the zone.

Every function takes and returns Columns built from built-in math functions,
so the arithmetic stays inside the JVM. ``*_stages`` variants split the work
into successive steps for use inside higher-order array functions, where
Spark does not eliminate repeated subexpressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of web Mercator (EPSG:3857).
SPHERE_RADIUS = 6378137.0

# GRS80 ellipsoid and UTM zone 32 parameters (EPSG:25832).
GRS80_A = 6378137.0
GRS80_F = 1.0 / 298.257222101
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM32_LON0 = 9.0

_N = GRS80_F / (2.0 - GRS80_F)
_A = GRS80_A / (1.0 + _N) * (1.0 + _N**2 / 4.0 + _N**4 / 64.0)
_ALPHA = (
    _N / 2.0 - 2.0 * _N**2 / 3.0 + 5.0 * _N**3 / 16.0 + 41.0 * _N**4 / 180.0,
    13.0 * _N**2 / 48.0 - 3.0 * _N**3 / 5.0 + 557.0 * _N**4 / 1440.0,
    61.0 * _N**3 / 240.0 - 103.0 * _N**4 / 140.0,
    49561.0 * _N**4 / 161280.0,
)
_BETA = (
    _N / 2.0 - 2.0 * _N**2 / 3.0 + 37.0 * _N**3 / 96.0 - _N**4 / 360.0,
    _N**2 / 48.0 + _N**3 / 15.0 - 437.0 * _N**4 / 1440.0,
    17.0 * _N**3 / 480.0 - 37.0 * _N**4 / 840.0,
    4397.0 * _N**4 / 161280.0,
)
_DELTA = (
    2.0 * _N - 2.0 * _N**2 / 3.0 - 2.0 * _N**3 + 116.0 * _N**4 / 45.0,
    7.0 * _N**2 / 3.0 - 8.0 * _N**3 / 5.0 - 227.0 * _N**4 / 45.0,
    56.0 * _N**3 / 15.0 - 136.0 * _N**4 / 35.0,
    4279.0 * _N**4 / 630.0,
)
_E_FACTOR = 2.0 * math.sqrt(_N) / (1.0 + _N)  # first eccentricity e

Stage = Callable[[Column], Column]


def _xy(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


# ---------------------------------------------------------------- sphere

def merc_to_lonlat(x: Column, y: Column) -> Column:
    """EPSG:3857 metres to struct(x=lon, y=lat) in degrees."""
    lon = F.degrees(x / SPHERE_RADIUS)
    lat = F.degrees(F.atan(F.sinh(y / SPHERE_RADIUS)))
    return _xy(lon, lat)


def lonlat_to_merc(lon: Column, lat: Column) -> Column:
    """Degrees to EPSG:3857 metres."""
    x = F.radians(lon) * SPHERE_RADIUS
    y = F.atanh(F.sin(F.radians(lat))) * SPHERE_RADIUS
    return _xy(x, y)


def merc_lon(x: Column) -> Column:
    return F.degrees(x / SPHERE_RADIUS)


def merc_lat(y: Column) -> Column:
    return F.degrees(F.atan(F.sinh(y / SPHERE_RADIUS)))


# ---------------------------------------------------------------- UTM forward

def _utm_stage_conformal(dlam: Column, psi: Column) -> Column:
    """From longitude offset and isometric latitude to (xi', eta')."""
    t = F.sinh(psi)
    xi = F.atan2(t, F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(1.0 + t * t))
    return _xy(xi, eta)


def _utm_stage_series(q: Column) -> Column:
    """From (xi', eta') to easting and northing."""
    xi, eta = q["x"], q["y"]
    e_sum = eta
    n_sum = xi
    for j, a in enumerate(_ALPHA, start=1):
        e_sum = e_sum + a * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        n_sum = n_sum + a * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
    return _xy(UTM_FALSE_EASTING + UTM_K0 * _A * e_sum, UTM_K0 * _A * n_sum)


def _psi_from_sin(sin_phi: Column, atanh_sin_phi: Column) -> Column:
    # conformal (isometric) latitude of the ellipsoid
    return atanh_sin_phi - _E_FACTOR * F.atanh(_E_FACTOR * sin_phi)


def merc_to_utm_stages(lon0: float = UTM32_LON0) -> list[Stage]:
    """Stages taking struct(x, y) in EPSG:3857 to UTM metres."""

    def first(p: Column) -> Column:
        u = p["y"] / SPHERE_RADIUS  # atanh(sin(lat)) on the sphere
        dlam = p["x"] / SPHERE_RADIUS - math.radians(lon0)
        return _utm_stage_conformal(dlam, _psi_from_sin(F.tanh(u), u))

    return [first, _utm_stage_series]


def lonlat_to_utm_stages(lon0: float = UTM32_LON0) -> list[Stage]:
    """Stages taking struct(x=lon, y=lat) in degrees to UTM metres."""

    def first(p: Column) -> Column:
        s = F.sin(F.radians(p["y"]))
        dlam = F.radians(p["x"] - lon0)
        return _utm_stage_conformal(dlam, _psi_from_sin(s, F.atanh(s)))

    return [first, _utm_stage_series]


# ---------------------------------------------------------------- UTM inverse

def _inv_stage_conformal(p: Column) -> Column:
    xi = p["y"] / (UTM_K0 * _A)
    eta = (p["x"] - UTM_FALSE_EASTING) / (UTM_K0 * _A)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    return _xy(xi_p, eta_p)


def utm_to_lonlat_stages(lon0: float = UTM32_LON0) -> list[Stage]:
    """Stages taking UTM metres to struct(x=lon, y=lat) in degrees."""

    def second(q: Column) -> Column:
        chi = F.asin(F.sin(q["x"]) / F.cosh(q["y"]))
        lam = F.atan2(F.sinh(q["y"]), F.cos(q["x"]))
        return _xy(lam, chi)

    def third(r: Column) -> Column:
        chi = r["y"]
        phi = chi
        for j, d in enumerate(_DELTA, start=1):
            phi = phi + d * F.sin(2 * j * chi)
        return _xy(F.degrees(r["x"]) + lon0, F.degrees(phi))

    return [_inv_stage_conformal, second, third]


def utm_to_merc_stages(lon0: float = UTM32_LON0) -> list[Stage]:
    """Stages taking UTM metres to EPSG:3857 metres."""

    def to_merc(p: Column) -> Column:
        return lonlat_to_merc(p["x"], p["y"])

    return utm_to_lonlat_stages(lon0) + [to_merc]


def lonlat_to_merc_stages() -> list[Stage]:
    return [lambda p: lonlat_to_merc(p["x"], p["y"])]


def merc_to_lonlat_stages() -> list[Stage]:
    return [lambda p: merc_to_lonlat(p["x"], p["y"])]


def apply_stages(point: Column, stages: list[Stage]) -> Column:
    """Apply stages to a struct(x, y) column in flat (non-array) context."""
    out = point
    for stage in stages:
        out = stage(out)
    return out


# Pairs of (from srid, to srid) and the stages converting between them.
def stages_between(src: int, dst: int) -> list[Stage]:
    if src == dst:
        return []
    table = {
        (3857, 4326): merc_to_lonlat_stages,
        (4326, 3857): lonlat_to_merc_stages,
        (3857, 25832): merc_to_utm_stages,
        (4326, 25832): lonlat_to_utm_stages,
        (25832, 4326): utm_to_lonlat_stages,
        (25832, 3857): utm_to_merc_stages,
    }
    try:
        return table[(src, dst)]()
    except KeyError:
        raise ValueError(f"no conversion from EPSG:{src} to EPSG:{dst}") from None


METRIC_SRIDS = frozenset({25832})
