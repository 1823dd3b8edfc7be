"""Great-circle distance and the grid cells used to find neighbours cheaply."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_miles(lat1, lon1, lat2, lon2, earth_radius: float = EARTH_RADIUS_MILES) -> Column:
    """Haversine distance between two points given in degrees; NULL in gives NULL out.

    The haversine term is capped at 1 so rounding can never push ``asin`` out of
    its domain; the cap uses ``when`` so a NULL term stays NULL.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * earth_radius) * F.asin(F.sqrt(h))


class Grid:
    """Square cells of ``cell`` degrees; longitude cells wrap at the antimeridian.

    A point lives in exactly one cell.  A search circle of ``radius`` miles
    touches the cells of its bounding box, so joining points to circles on the
    cell key finds every pair closer than the radius exactly once, and only
    needs the exact distance test on the few candidates sharing a cell.
    """

    def __init__(self, radius_miles: float, earth_radius: float = EARTH_RADIUS_MILES,
                 cell_degrees: float | None = None):
        self.radius = float(radius_miles)
        self.earth_radius = float(earth_radius)
        # Angular radius of the search circle, padded so rounding never loses a cell.
        self.angle = self.radius / self.earth_radius
        self.pad_degrees = math.degrees(self.angle) * (1 + 1e-6) + 1e-9
        target = cell_degrees or max(2.0 * math.degrees(self.angle), 1e-3)
        # Longitude cells must tile 360 degrees exactly for the wrap to line up.
        self.lon_cells = max(1, math.ceil(360.0 / target))
        self.cell = 360.0 / self.lon_cells

    def home_cell(self, lat, lon) -> tuple[Column, Column]:
        """(latitude cell, longitude cell) holding a point."""
        lat, lon = _col(lat), _col(lon)
        return (F.floor(lat / self.cell),
                F.pmod(F.floor(lon / self.cell), F.lit(self.lon_cells).cast("long")))

    def search_ranges(self, lat, lon) -> tuple[Column, Column, Column, Column]:
        """(first, last) latitude cell and (first, last) unwrapped longitude cell of
        the box around a circle centred on a point; ``pmod`` by ``lon_cells``
        wraps the longitude cells at the antimeridian.

        Near a pole, where the circle's longitude extent is undefined, the
        range covers every longitude cell.  The longitude range never lists a
        cell twice after wrapping.
        """
        lat, lon = _col(lat), _col(lon)
        dlat = F.lit(self.pad_degrees)
        lat_lo = F.floor((lat - dlat) / self.cell)
        lat_hi = F.floor((lat + dlat) / self.cell)
        ratio = F.lit(math.sin(self.angle)) / F.cos(F.radians(lat))
        near_pole = (F.abs(lat) + dlat >= 90.0) | (ratio >= 1.0)
        dlon = F.degrees(F.asin(F.when(near_pole, F.lit(0.0)).otherwise(ratio))) * (1 + 1e-6) + 1e-9
        first = F.floor((lon - dlon) / self.cell)
        lon_lo = F.when(near_pole, F.lit(0).cast("long")).otherwise(first)
        lon_hi = F.when(near_pole, F.lit(self.lon_cells - 1).cast("long")).otherwise(
            F.least(F.floor((lon + dlon) / self.cell), first + (self.lon_cells - 1)))
        return lat_lo, lat_hi, lon_lo, lon_hi

    def wrap(self, lon_cell) -> Column:
        return F.pmod(_col(lon_cell), F.lit(self.lon_cells).cast("long"))
