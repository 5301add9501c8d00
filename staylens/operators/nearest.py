"""Nearest edge of each point, searched in growing rings of grid cells.

A round joins each point to the edges in the 3 x 3 cells around it. An edge found
no further away than one cell is the nearest of all; other points go on to a
grid of larger cells. Most points are settled by the first, smallest cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM
from ..sources.workspace import fresh_folder
from .spatial import grid_index

KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
FIRST_CELL_DEG, GROWTH, WORLD_DEG = 0.02, 8, 360


def edge_distance_km(edge: Column, lon: Column, lat: Column) -> Column:
    """Distance from a point to an edge on the plane around the point."""
    east = F.lit(KM_PER_DEGREE) * F.cos(F.radians(lat))
    x, y = (edge["lon1"] - lon) * east, (edge["lat1"] - lat) * KM_PER_DEGREE
    dx, dy = (edge["lon2"] - lon) * east - x, (edge["lat2"] - lat) * KM_PER_DEGREE - y
    along = F.coalesce(-(x * dx + y * dy) / F.nullif(dx * dx + dy * dy, F.lit(0.0)), F.lit(0.0))
    share = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.sqrt(F.pow(x + share * dx, 2) + F.pow(y + share * dy, 2))


def nearest_edges(points: DataFrame, edges: DataFrame, rank: str, first_cell_deg: float = FIRST_CELL_DEG) -> DataFrame:
    """``points`` with ``distance_km`` to their nearest edge and the columns of that edge's row.

    ``points`` needs ``longitude`` and ``latitude``; ``edges`` an ``edge`` struct (lon1, lat1,
    lon2, lat2). Equal distances go to the smallest ``rank``. No point is left out, however
    far it lies from all edges, unless there are none. Points at one place are searched once.
    Each round is written to the shared work folder.
    """
    spark, place = points.sparkSession, ["longitude", "latitude"]
    carried = [c for c in edges.columns if c not in ("edge", rank)]
    left, cell, rounds = points.select(*place).distinct(), first_cell_deg, []
    while True:
        reach = F.lit(cell * KM_PER_DEGREE) * F.cos(F.radians("latitude")) if cell < WORLD_DEG else F.lit(math.inf)
        def cells(a: str, b: str) -> Column:
            ends = [grid_index(F.col(f"edge.{end}"), cell) for end in (a, b)]
            return F.explode(F.sequence(F.least(*ends), F.greatest(*ends)))

        placed = edges.withColumn("_x", cells("lon1", "lon2")).withColumn("_y", cells("lat1", "lat2"))
        around = left
        for name, axis in zip(("_x", "_y"), place):
            here = grid_index(F.col(axis), cell)
            around = around.withColumn(name, F.explode(F.sequence(here - 1, here + 1)))
        distance = edge_distance_km(F.col("edge"), F.col("longitude"), F.col("latitude"))
        best = around.join(placed, ["_x", "_y"]).groupBy(*place).agg(
            F.min(F.struct(distance.alias("distance_km"), rank, *carried)).alias("best"))
        folder = fresh_folder(spark, "nearest-edges")
        left.join(best, place, "left").withColumn("settled", F.coalesce(F.col("best.distance_km") <= reach, F.lit(False))).write.parquet(folder)
        found = spark.read.parquet(folder)
        rounds.append(found.where("settled").select(*place, "best.*"))
        left = found.where("NOT settled").select(*place)
        if cell >= WORLD_DEG or left.isEmpty():
            break
        cell = cell * GROWTH if cell * GROWTH < WORLD_DEG else WORLD_DEG
    settled = rounds[0]
    for found in rounds[1:]:
        settled = settled.unionByName(found)
    return points.join(settled, place)
