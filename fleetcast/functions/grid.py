"""Grid geometry: the fine 0.02-degree profile grid, the coarse 0.05-degree serving tiling
and the service area.

The two grids differ in origin, size and axis order on purpose: the fine grid
numbers longitude fastest with a row stride of 20, the coarse tiling numbers
latitude fastest with 5 tiles per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ServiceArea:
    """Bounds of the area the service answers for; edges belong to the area."""

    lon_min: float = 103.61323
    lon_max: float = 104.01696
    lat_min: float = 1.23348
    lat_max: float = 1.46993


@dataclass(frozen=True)
class FineGrid:
    """Fine profile grid: cell = stride * trunc((lat - lat0) / step) + trunc((lon - lon0) / step).

    The default stride is 20 although column indices reach 20, so the far
    eastern column shares ids with the western cell one row north; a stride
    of 21 removes the collision.
    """

    lon0: float = 103.61368
    lat0: float = 1.23377
    step: float = 0.02
    stride: int = 20


@dataclass(frozen=True)
class Tiling:
    """Coarse serving tiling: tile = n_lat * floor((lon - lon_min) / step) + floor((lat - lat_min) / step)."""

    lon_min: float = 103.61323
    lat_min: float = 1.23348
    step: float = 0.05
    n_lat: int = 5
    n_lon: int = 9

    @property
    def n_tiles(self) -> int:
        return self.n_lon * self.n_lat


SERVICE_AREA = ServiceArea()
FINE_GRID = FineGrid()
TILING = Tiling()


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _index(x: Column) -> Column:
    """``x`` if it can be part of a cell number; null for positions hundreds of thousands of degrees away."""
    return F.when(F.abs(x) < 1e8, x)


def fine_row(lat="lat", grid: FineGrid = FINE_GRID) -> Column:
    """Row index trunc((lat - lat0) / step), truncating toward zero; null for NaN and extreme values."""
    lat = _c(lat)
    return F.when(_finite(lat), _index((lat - F.lit(grid.lat0)) / F.lit(grid.step)).cast("int"))


def fine_col(lon="lon", grid: FineGrid = FINE_GRID) -> Column:
    """Column index trunc((lon - lon0) / step), truncating toward zero; null for NaN and extreme values."""
    lon = _c(lon)
    return F.when(_finite(lon), _index((lon - F.lit(grid.lon0)) / F.lit(grid.step)).cast("int"))


def fine_cell(lon="lon", lat="lat", grid: FineGrid = FINE_GRID) -> Column:
    """Fine grid cell id with no bounds check: points outside the area still get ids."""
    return (F.lit(grid.stride).cast("bigint") * fine_row(lat, grid) + fine_col(lon, grid)).try_cast("int")


def coarse_tile(lon="lon", lat="lat", tiling: Tiling = TILING) -> Column:
    """Serving tile id by floor; 0 to 44 inside the service area, any integer outside; null for NaN and extreme values."""
    lon, lat = _c(lon), _c(lat)
    i = F.floor(_index((lon - F.lit(tiling.lon_min)) / F.lit(tiling.step)))
    j = F.floor(_index((lat - F.lit(tiling.lat_min)) / F.lit(tiling.step)))
    return F.when(_finite(lon) & _finite(lat), (F.lit(tiling.n_lat) * i + j).try_cast("int"))


def in_service_area(lon="lon", lat="lat", area: ServiceArea = SERVICE_AREA) -> Column:
    """True inside the service area, edges included; false for NaN; null only for null input."""
    lon, lat = _c(lon), _c(lat)
    return (
        (lon >= F.lit(area.lon_min)) & (lon <= F.lit(area.lon_max))
        & (lat >= F.lit(area.lat_min)) & (lat <= F.lit(area.lat_max))
    )


def strictly_inside(lon, lat, lon_min, lon_max, lat_min, lat_max) -> Column:
    """Strict box membership: all four edges excluded; a null bound contains nothing."""
    lon, lat = _c(lon), _c(lat)
    return (
        (lon > _c(lon_min)) & (lon < _c(lon_max)) & (lat > _c(lat_min)) & (lat < _c(lat_max))
    )


def out_of_area_kind(lon="lon", lat="lat", area: ServiceArea = SERVICE_AREA) -> Column:
    """For a point outside the area: 'zero' for a 0/0 fix, 'swapped' when swapping the axes
    would put it inside, else 'outside'."""
    lon, lat = _c(lon), _c(lat)
    return (
        F.when((lon == 0) & (lat == 0), F.lit("zero"))
        .when(in_service_area(lat, lon, area), F.lit("swapped"))
        .otherwise(F.lit("outside"))
    )


def tiling_struct(tiling: Tiling = TILING) -> Column:
    """The tiling as a struct column, stored with each tile model so serving uses the grid it was trained on."""
    return F.struct(
        F.lit(tiling.lon_min).alias("lon_min"), F.lit(tiling.lat_min).alias("lat_min"),
        F.lit(tiling.step).alias("step"), F.lit(tiling.n_lat).alias("n_lat"))
