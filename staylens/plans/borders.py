"""Which neighbourhoods lie side by side, although drawn borders leave gaps and overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import feature_edges
from ..operators.nearest import KM_PER_DEGREE
from ..operators.spatial import DEFAULT_CELL_DEG, grid_index, points_in_polygons
from .ingest import neighbourhood_shapes


def _between(start: np.ndarray, slope: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``start + slope * s`` lies from ``low`` to ``high``, as the ends of s; NaN if nowhere."""
    always = np.where((start >= low) & (start <= high), np.inf, np.nan)
    ends = (low - start) / slope, (high - start) / slope
    return np.where(slope == 0, -always, np.minimum(*ends)), np.where(slope == 0, always, np.maximum(*ends))


def near_stretch(x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray, ox: np.ndarray, oy: np.ndarray,
                 reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The first and last point within ``reach`` of another edge, as distances along a line; NaN if none.

    The line starts at (x, y) from the other edge's first end and runs in the direction (dx, dy) of
    length 1; (ox, oy) leads to the other edge's last end. All points within reach of an edge form a
    disc around each end and a box between them. Their union is convex, so it meets a line in one stretch.
    """
    with np.errstate(invalid="ignore", divide="ignore"):
        firsts, lasts = [], []
        for u, v in ((x, y), (x - ox, y - oy)):
            half, middle = np.sqrt(reach ** 2 - (u * dy - v * dx) ** 2), -(u * dx + v * dy)
            firsts.append(middle - half)
            lasts.append(middle + half)
        long = np.hypot(ox, oy)
        ex, ey = ox / long, oy / long
        along = _between(x * ex + y * ey, dx * ex + dy * ey, 0 * long, long)
        across = _between(x * ey - y * ex, dx * ey - dy * ex, -reach + 0 * long, reach + 0 * long)
        first, last = np.maximum(along[0], across[0]), np.minimum(along[1], across[1])
        firsts.append(np.where(first <= last, first, np.nan))
        lasts.append(np.where(first <= last, last, np.nan))
        return np.fmin.reduce(firsts), np.fmax.reduce(lasts)


def _near_stretches(pairs: DataFrame, reach_km: float) -> DataFrame:
    """``pairs`` of edges with the stretch of ``edge`` that is near ``other``, in km from its start."""
    ends = ("lon1", "lat1", "lon2", "lat2")
    key = ["feature_idx", "edge_no", "other_idx", "length"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            scale = {"lon": KM_PER_DEGREE * np.cos(np.radians(rows["base_lat"])), "lat": KM_PER_DEGREE}
            at = {end: (rows[end] - rows["o_lon1" if "lon" in end else "o_lat1"]) * scale[end[:3]] for end in ends}
            other = [(rows[f"o_{axis}2"] - rows[f"o_{axis}1"]) * scale[axis] for axis in ("lon", "lat")]
            towards = [(at[f"{axis}2"] - at[f"{axis}1"]) / rows["length"] for axis in ("lon", "lat")]
            start, stop = near_stretch(*(np.asarray(v) for v in (at["lon1"], at["lat1"], *towards, *other)), reach_km)
            found = rows[[*key, *ends]].assign(start=np.maximum(start, 0), stop=np.minimum(stop, rows["length"]))
            yield found[found["start"] < found["stop"]]

    flat = pairs.select(*key, "base_lat", "edge.*", *[F.col(f"other.{end}").alias(f"o_{end}") for end in ends])
    schema = flat.select(*key, *ends, F.lit(0.0).alias("start"), F.lit(0.0).alias("stop")).schema
    return flat.mapInPandas(measure, schema).select(*key, F.struct(*ends).alias("edge"), "start", "stop")


def neighbourhood_borders(neighbourhoods: DataFrame, reach_km: float = 0.2, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Length and share of each feature's border that lies in or near each other feature.

    Near is within ``reach_km`` of the other's border, measured on a plane that is true to scale at
    the feature's southern end. Edges meet by grid cell, and the stretches near an edge are exact, so
    vertices may be set differently on either side. What lies between such stretches doesn't cross
    the other's border, so one point of it tells whether it lies inside. Features on both sides of the
    date line aren't matched across it.
    """
    shapes = neighbourhood_shapes(neighbourhoods).select("feature_idx", "parts")
    outlines = shapes.withColumn("_edges", feature_edges(F.col("parts")))
    edges = outlines.select(
        "feature_idx", F.array_min(F.transform("_edges", lambda e: e["lat1"])).alias("base_lat"),
        F.posexplode("_edges").alias("edge_no", "edge"))
    east = F.cos(F.radians("base_lat")) * KM_PER_DEGREE
    length = F.sqrt(F.pow((F.col("edge.lon2") - F.col("edge.lon1")) * east, 2)
                    + F.pow((F.col("edge.lat2") - F.col("edge.lat1")) * KM_PER_DEGREE, 2))
    edges = edges.withColumn("length", length).where("length > 0")

    def cells(edge: str, axis: str, margin: Column) -> Column:
        ends = [F.col(f"{edge}.{axis}{end}") for end in (1, 2)]
        return F.explode(F.sequence(grid_index(F.least(*ends) - margin, cell_deg), grid_index(F.greatest(*ends) + margin, cell_deg)))

    none, margin = F.lit(0.0), F.lit(reach_km / KM_PER_DEGREE * (1 + 1e-9))
    others = edges.select(F.col("feature_idx").alias("other_idx"), F.col("edge").alias("other"))
    others = others.withColumn("_x", cells("other", "lon", none)).withColumn("_y", cells("other", "lat", none))
    around = edges.withColumn("_x", cells("edge", "lon", margin / F.cos(F.radians("base_lat")))).withColumn("_y", cells("edge", "lat", margin))
    key = ["feature_idx", "edge_no", "other_idx", "length", "edge"]
    near = _near_stretches(around.join(others, ["_x", "_y"]).where("feature_idx <> other_idx"), reach_km).select(
        *key, "start", "stop")

    inside = shapes.withColumnRenamed("feature_idx", "_in")

    def at(points: DataFrame, place: Column) -> DataFrame:
        """``points`` beside each feature that contains the point ``place`` km along the edge."""
        share = place / F.nullif(F.col("length"), none)
        return points_in_polygons(
            points.withColumn("longitude", F.col("edge.lon1") + (F.col("edge.lon2") - F.col("edge.lon1")) * share)
            .withColumn("latitude", F.col("edge.lat1") + (F.col("edge.lat2") - F.col("edge.lat1")) * share), inside, cell_deg=cell_deg)

    # An empty stretch at the end of each edge closes the last gap; edges wholly inside have no other.
    within = at(edges, F.col("length") / 2).where("_in <> feature_idx").withColumnRenamed("_in", "other_idx").select(*key)
    closing = near.select(*key).unionByName(within).dropDuplicates(["feature_idx", "edge_no", "other_idx"])
    stretches = near.unionByName(closing.withColumn("start", F.col("length")).withColumn("stop", F.col("length")))
    before = Window.partitionBy("feature_idx", "edge_no", "other_idx").orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, -1)
    swept = stretches.withColumn("_reached", F.coalesce(F.max("stop").over(before), none))
    covered = swept.select("feature_idx", "other_idx", F.greatest(F.col("stop") - F.greatest("start", "_reached"), none).alias("km"))
    gaps = at(swept.where(F.col("start") > F.col("_reached")), (F.col("start") + F.col("_reached")) / 2).where("_in = other_idx")
    found = covered.unionByName(gaps.select("feature_idx", "other_idx", (F.col("start") - F.col("_reached")).alias("km")))
    borders = found.groupBy("feature_idx", "other_idx").agg(F.sum("km").alias("border_km")).where("border_km > 0")
    whole = edges.groupBy("feature_idx").agg(F.sum("length").alias("_whole"))
    return borders.join(whole, "feature_idx").select(
        "feature_idx", "other_idx", "border_km", (F.col("border_km") / F.col("_whole")).alias("border_share"))
