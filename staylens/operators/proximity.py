"""Radius self-join on a latitude-band grid.

Bands are as tall as the radius in degrees of latitude. Within a band the
cell width is the largest longitude gap two points of the band and its
neighbours can have while still lying within the radius, rounded up so a
whole number of cells wraps the globe. A point then has one home cell, and
everything within the radius of it lies in the 3 x 3 cells around that cell,
across the antimeridian too. The join is an equi-join on (band, cell), and the
exact distance filter runs on the few pairs it produces.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM

_MARGIN = 1 + 1e-9


def band_height(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Band height in degrees: no two points within the radius differ by more in latitude."""
    return math.degrees(radius_km / earth_radius_km) * _MARGIN


def band_of(lat: Column, height: float) -> Column:
    return F.floor(lat / F.lit(height))


def _cells_in_band(band: Column, height: float, radius_km: float, earth_radius_km: float) -> Column:
    """Number of longitude cells in a band (at least 1)."""
    widest = F.least(F.greatest(F.abs(band - 1), F.abs(band + 2)) * F.lit(height), F.lit(90.0))
    ratio = F.lit(math.sin(radius_km / (2 * earth_radius_km))) / F.cos(F.radians(widest))
    width = F.when((ratio >= 1) | (ratio <= 0), F.lit(360.0)).otherwise(
        F.degrees(F.asin(F.when(ratio < 1, ratio))) * 2 * F.lit(_MARGIN)
    )
    return F.greatest(F.floor(F.lit(360.0) / width), F.lit(1))


def _cell_of(lon: Column, band: Column, height: float, radius_km: float, earth_radius_km: float) -> Column:
    count = _cells_in_band(band, height, radius_km, earth_radius_km)
    return F.pmod(F.floor((lon + 180) / (F.lit(360.0) / count)), count)


def with_home_cell(df: DataFrame, lat: str, lon: str, radius_km: float,
                   earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add ``band`` and ``cell``: the grid cell each point falls in."""
    height = band_height(radius_km, earth_radius_km)
    banded = df.withColumn("band", band_of(F.col(lat), height))
    return banded.withColumn("cell", _cell_of(F.col(lon), F.col("band"), height, radius_km, earth_radius_km))


def with_nearby_cells(df: DataFrame, lat: str, lon: str, radius_km: float,
                      earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """One row per point and grid cell that can hold a point within the radius.

    Adds ``band`` and ``cell``. Three bands times three cells, fewer where a
    band has so few cells that neighbours coincide.
    """
    height = band_height(radius_km, earth_radius_km)
    offsets = df.withColumn("_offset", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    banded = offsets.withColumn("band", band_of(F.col(lat), height) + F.col("_offset")).drop("_offset")
    counted = banded.withColumn("_cells", _cells_in_band(F.col("band"), height, radius_km, earth_radius_km))
    centred = counted.withColumn(
        "_centre", F.pmod(F.floor((F.col(lon) + 180) / (F.lit(360.0) / F.col("_cells"))), F.col("_cells"))
    )
    steps = F.array_distinct(F.transform(
        F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: F.pmod(F.col("_centre") + step, F.col("_cells"))
    ))
    return centred.withColumn("cell", F.explode(steps)).drop("_cells", "_centre")
