"""Distributed point-in-polygon join on a uniform grid.

Each polygon is cut into the grid cells of its bounding box; each cell keeps
only the polygon edges that a due-north ray from inside that cell can cross.
Points take the single cell they fall in, so the containment test becomes an
equi-join on the cell followed by an even-odd crossing count over a short edge
list, and no (point, polygon) pair is ever produced twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import contains, feature_edges

# Cell size in degrees (about 1 km of latitude).
DEFAULT_CELL_DEG = 0.01


def grid_index(coordinate: Column, cell_deg: float) -> Column:
    """Cell index of a coordinate along one axis."""
    return F.floor(coordinate / F.lit(cell_deg))


def polygon_cells(shapes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (feature, grid cell of its bounding box) with the cell's edges.

    ``shapes`` needs ``feature_idx`` and ``parts``; other columns ride along.
    An edge is kept for a cell when its longitude span reaches the cell's
    column and its northern end lies at or above the cell's row; every edge the
    crossing test could count for a point of the cell passes this filter.
    """
    carried = [c for c in shapes.columns if c != "parts"]
    with_edges = shapes.select(*carried, feature_edges(F.col("parts")).alias("edges"))
    ends = F.flatten(F.transform("edges", lambda e: F.array(e["lon1"], e["lon2"])))
    heights = F.flatten(F.transform("edges", lambda e: F.array(e["lat1"], e["lat2"])))
    boxed = with_edges.select(
        "*",
        grid_index(F.array_min(ends), cell_deg).alias("_x0"),
        grid_index(F.array_max(ends), cell_deg).alias("_x1"),
        grid_index(F.array_min(heights), cell_deg).alias("_y0"),
        grid_index(F.array_max(heights), cell_deg).alias("_y1"),
    )
    # Cut by column first so each row copies only the edges spanning its
    # column, then by row, keeping edges whose northern end reaches the row.
    def spans_column(e: Column) -> Column:
        west = grid_index(F.least(e["lon1"], e["lon2"]), cell_deg)
        east = grid_index(F.greatest(e["lon1"], e["lon2"]), cell_deg)
        return (west <= F.col("cell_x")) & (east >= F.col("cell_x"))

    def reaches_row(e: Column) -> Column:
        return grid_index(F.greatest(e["lat1"], e["lat2"]), cell_deg) >= F.col("cell_y")

    columns = boxed.select(*carried, "edges", "_y0", "_y1", F.explode(F.sequence("_x0", "_x1")).alias("cell_x"))
    columns = columns.select(*carried, "cell_x", "_y0", "_y1", F.filter("edges", spans_column).alias("edges"))
    cells = columns.select(*carried, "cell_x", "edges", F.explode(F.sequence("_y0", "_y1")).alias("cell_y"))
    return cells.select(*carried, "cell_x", "cell_y", F.filter("edges", reaches_row).alias("edges"))


def points_in_polygons(points: DataFrame, shapes: DataFrame, lon: str = "longitude", lat: str = "latitude",
                       cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every (point, feature) pair where the feature contains the point.

    ``points`` must have non-NULL coordinates. The result has the point's
    columns plus the feature's columns (edges and cell indices dropped).
    """
    located = points.select(
        "*", grid_index(F.col(lon), cell_deg).alias("cell_x"), grid_index(F.col(lat), cell_deg).alias("cell_y")
    )
    cells = polygon_cells(shapes, cell_deg)
    pairs = located.join(cells, ["cell_x", "cell_y"])
    return pairs.where(contains(F.col("edges"), F.col(lon), F.col(lat))).drop("cell_x", "cell_y", "edges")
