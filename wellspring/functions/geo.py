"""Coordinates: model-grid cell centres, radar pixel centroids and State Plane
to longitude/latitude, all as Spark column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelGrid:
    """A regular model grid: cell size, lower-left corner and row count (feet)."""
    res: float
    xmin: float
    ymin: float
    nrows: int
    ncols: int

    def centre_x(self, col: Column) -> Column:
        return F.lit(self.xmin) + (col - F.lit(0.5)) * F.lit(self.res)

    def centre_y(self, row: Column) -> Column:
        return F.lit(self.ymin) + (F.lit(self.nrows) - row + F.lit(0.5)) * F.lit(self.res)


# The coastal boundary model grid: 1000 ft cells, 1060 rows by 313 columns.
BOUNDARY_MODEL = ModelGrid(res=1000.0, xmin=671436.756, ymin=142788.280, nrows=1060, ncols=313)


@dataclass(frozen=True)
class PixelGrid:
    """Radar rain pixels: id = base + stride*row + col on a regular grid of ``size`` feet."""
    base: int = 10_000_000
    stride: int = 1000
    x0: float = 780000.0
    y0: float = 900000.0
    size: float = 3280.84

    def row(self, pixel_id: Column) -> Column:
        return F.floor((pixel_id - F.lit(self.base)) / F.lit(self.stride))

    def col(self, pixel_id: Column) -> Column:
        return F.pmod(pixel_id, F.lit(self.stride))

    def centre_x(self, pixel_id: Column) -> Column:
        return F.lit(self.x0) + (self.col(pixel_id) + F.lit(0.5)) * F.lit(self.size)

    def centre_y(self, pixel_id: Column) -> Column:
        return F.lit(self.y0) + (self.row(pixel_id) + F.lit(0.5)) * F.lit(self.size)


RAIN_PIXELS = PixelGrid()


# --- Transverse Mercator (Krueger series) -----------------------------------------

US_SURVEY_FOOT = 1200.0 / 3937.0


@dataclass(frozen=True)
class TransverseMercator:
    """A Transverse Mercator projection on an ellipsoid, coordinates in ``unit`` metres."""
    lat0: float
    lon0: float
    k0: float
    false_easting_m: float
    false_northing_m: float
    a: float = 6378137.0
    inv_f: float = 298.257222101
    unit: float = US_SURVEY_FOOT

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def rectifying_radius(self) -> float:
        n = self.n
        return self.a / (1.0 + n) * (1.0 + n ** 2 / 4.0 + n ** 4 / 64.0 + n ** 6 / 256.0)

    def alpha(self):
        n = self.n
        return (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
                13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
                61 * n ** 3 / 240 - 103 * n ** 4 / 140,
                49561 * n ** 4 / 161280)

    def beta(self):
        n = self.n
        return (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
                n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
                17 * n ** 3 / 480 - 37 * n ** 4 / 840,
                4397 * n ** 4 / 161280)

    def delta(self):
        n = self.n
        return (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
                7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
                56 * n ** 3 / 15 - 136 * n ** 4 / 35,
                4279 * n ** 4 / 630)

    @property
    def eccentricity(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(f * (2.0 - f))

    def _xi_of_lat(self, lat_rad: float) -> float:
        """Normalised northing of a latitude on the central meridian."""
        e = self.eccentricity
        tau = math.tan(lat_rad)
        sigma = math.sinh(e * math.atanh(e * tau / math.sqrt(1.0 + tau * tau)))
        tau_c = tau * math.sqrt(1.0 + sigma * sigma) - sigma * math.sqrt(1.0 + tau * tau)
        xi_c = math.atan(tau_c)
        return xi_c + sum(a * math.sin(2 * (j + 1) * xi_c) for j, a in enumerate(self.alpha()))

    def to_lonlat(self, x: Column, y: Column) -> tuple[Column, Column]:
        """Longitude and latitude (degrees) of projected coordinates ``x``, ``y``."""
        scale = self.k0 * self.rectifying_radius
        xi0 = self._xi_of_lat(math.radians(self.lat0))
        eta = (x * F.lit(self.unit) - F.lit(self.false_easting_m)) / F.lit(scale)
        xi = (y * F.lit(self.unit) - F.lit(self.false_northing_m)) / F.lit(scale) + F.lit(xi0)
        xi_p, eta_p = xi, eta
        for j, b in enumerate(self.beta(), start=1):
            xi_p = xi_p - F.lit(b) * F.sin(F.lit(2 * j) * xi) * F.cosh(F.lit(2 * j) * eta)
            eta_p = eta_p - F.lit(b) * F.cos(F.lit(2 * j) * xi) * F.sinh(F.lit(2 * j) * eta)
        chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
        lat = chi
        for j, d in enumerate(self.delta(), start=1):
            lat = lat + F.lit(d) * F.sin(F.lit(2 * j) * chi)
        lon = F.lit(math.radians(self.lon0)) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
        return F.degrees(lon), F.degrees(lat)

    def from_lonlat(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected coordinates of longitude ``lon`` and latitude ``lat`` (degrees)."""
        e = self.eccentricity
        lam = F.radians(lon - F.lit(self.lon0))
        tau = F.tan(F.radians(lat))
        secant = F.sqrt(F.lit(1.0) + tau * tau)
        sigma = F.sinh(F.lit(e) * F.atanh(F.lit(e) * tau / secant))
        tau_c = tau * F.sqrt(F.lit(1.0) + sigma * sigma) - sigma * secant
        xi_c = F.atan2(tau_c, F.cos(lam))
        eta_c = F.asinh(F.sin(lam) / F.sqrt(tau_c * tau_c + F.cos(lam) * F.cos(lam)))
        xi, eta = xi_c, eta_c
        for j, a in enumerate(self.alpha(), start=1):
            xi = xi + F.lit(a) * F.sin(F.lit(2 * j) * xi_c) * F.cosh(F.lit(2 * j) * eta_c)
            eta = eta + F.lit(a) * F.cos(F.lit(2 * j) * xi_c) * F.sinh(F.lit(2 * j) * eta_c)
        scale = self.k0 * self.rectifying_radius
        xi0 = self._xi_of_lat(math.radians(self.lat0))
        return ((F.lit(self.false_easting_m) + F.lit(scale) * eta) / F.lit(self.unit),
                (F.lit(self.false_northing_m) + F.lit(scale) * (xi - F.lit(xi0))) / F.lit(self.unit))


# NAD83(HARN) / Florida East, US survey feet (EPSG 2881): origin 24 deg 20 min N,
# 81 deg W, scale 0.999941177, false easting 200000 m, false northing 0.
FLORIDA_EAST_FTUS = TransverseMercator(lat0=24.0 + 20.0 / 60.0, lon0=-81.0, k0=0.999941177,
                                       false_easting_m=200000.0, false_northing_m=0.0)


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))
