"""Properties of distance, containment and the two grid joins, checked
against brute force on random inputs."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions.geo import contains, haversine_km, ring_edges
from staylens.operators.proximity import with_home_cell, with_nearby_cells
from staylens.operators.spatial import points_in_polygons

coords = st.tuples(st.floats(-80, 80), st.floats(-179.9, 179.9))


def python_haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=20))
def test_distance_symmetric_and_matches_formula(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    out = df.select(
        haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("ab"),
        haversine_km(F.col("lat2"), F.col("lon2"), F.col("lat1"), F.col("lon1")).alias("ba"),
        haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat1"), F.col("lon1")).alias("aa"),
    ).collect()
    for (lat1, lon1, lat2, lon2), r in zip(rows, out):
        assert r.ab == pytest.approx(r.ba, abs=1e-9)
        assert r.aa == 0.0
        assert r.ab == pytest.approx(python_haversine(lat1, lon1, lat2, lon2), abs=1e-6)


def python_contains(rings, lon, lat):
    inside = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if (x1 > lon) != (x2 > lon) and lat < (y2 - y1) * (lon - x1) / (x2 - x1) + y1:
                inside = not inside
    return inside


NOTCH = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 2.0), (0.0, 4.0)]
HOLE = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5)]


@settings(max_examples=15, deadline=None)
@given(st.integers(0, 4), st.booleans(), st.lists(st.tuples(st.floats(-1, 5), st.floats(-1, 5)), min_size=1, max_size=30))
def test_containment_ignores_start_and_direction(spark, start, reverse, points):
    ring = NOTCH[start:] + NOTCH[:start]
    if reverse:
        ring = ring[::-1]
    closed = ring + [ring[0]]
    rows = [(lon, lat) for lon, lat in points]
    df = spark.createDataFrame(rows, "lon double, lat double")
    outer = F.array(*[F.array(F.lit(x), F.lit(y)) for x, y in closed])
    hole = F.array(*[F.array(F.lit(x), F.lit(y)) for x, y in HOLE + [HOLE[0]]])
    edges = F.flatten(F.array(ring_edges(outer), ring_edges(hole)))
    got = [r.c for r in df.select(contains(edges, F.col("lon"), F.col("lat")).alias("c")).collect()]
    assert got == [python_contains([NOTCH, HOLE], lon, lat) for lon, lat in rows]


@pytest.mark.parametrize("cell_deg", [0.05, 0.3, 1.0, 7.0])
def test_grid_join_equals_brute_force(spark, cell_deg):
    rng = random.Random(11)
    points = [(i, rng.uniform(-1, 9), rng.uniform(-1, 5)) for i in range(400)]
    shapes = [
        (0, [[NOTCH + [NOTCH[0]], HOLE + [HOLE[0]]]]),
        (1, [[[(5.0, 0.0), (8.0, 0.0), (8.0, 3.0), (5.0, 3.0), (5.0, 0.0)]], [[(3.0, 3.0), (9.0, 3.5), (3.0, 4.5), (3.0, 3.0)]]]),
    ]
    pts = spark.createDataFrame(points, "id int, longitude double, latitude double")
    shp = spark.createDataFrame(
        [(i, [[[list(p) for p in ring] for ring in part] for part in parts]) for i, parts in shapes],
        "feature_idx int, parts array<array<array<array<double>>>>",
    )
    got = {(r.id, r.feature_idx) for r in points_in_polygons(pts, shp, cell_deg=cell_deg).collect()}
    expected = {
        (i, f) for i, lon, lat in points for f, parts in shapes
        if python_contains([ring for part in parts for ring in part], lon, lat)
    }
    assert got == expected


@pytest.mark.parametrize("radius_km", [0.5, 3.0, 40.0])
def test_radius_grid_finds_every_close_pair(spark, radius_km):
    rng = random.Random(int(radius_km * 10))
    centres = [(0.0, 0.0), (60.0, 179.95), (60.0, -179.95), (85.0, 10.0), (-45.0, 100.0)]
    points = []
    for k in range(300):
        lat0, lon0 = centres[k % len(centres)]
        spread = radius_km / 50
        lat = max(-89.9, min(89.9, lat0 + rng.uniform(-spread, spread)))
        lon = (lon0 + rng.uniform(-spread * 4, spread * 4) + 180) % 360 - 180
        points.append((k, lat, lon))
    df = spark.createDataFrame(points, "id int, lat double, lon double")
    anchors = with_nearby_cells(df.select(F.col("id").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon")),
                                "alat", "alon", radius_km)
    homes = with_home_cell(df, "lat", "lon", radius_km)
    pairs = homes.join(anchors, ["band", "cell"]).where(
        haversine_km(F.col("alat"), F.col("alon"), F.col("lat"), F.col("lon")) <= radius_km
    ).select("a", "id").distinct()
    got = {(r.a, r.id) for r in pairs.collect()}
    expected = {
        (a, b) for a, la, oa in points for b, lb, ob in points if python_haversine(la, oa, lb, ob) <= radius_km
    }
    assert got == expected


def test_polygon_split_at_antimeridian(spark):
    # A made-up island straddling 180 degrees, split into two parts as GeoJSON asks.
    east = [(179.5, -17.0), (180.0, -17.0), (180.0, -16.0), (179.5, -16.0), (179.5, -17.0)]
    west = [(-180.0, -17.0), (-179.5, -17.0), (-179.5, -16.0), (-180.0, -16.0), (-180.0, -17.0)]
    shp = spark.createDataFrame(
        [(0, [[[list(p) for p in east]], [[list(p) for p in west]]])], "feature_idx int, parts array<array<array<array<double>>>>"
    )
    pts = spark.createDataFrame(
        [(1, 179.9, -16.5), (2, -179.9, -16.5), (3, 178.0, -16.5), (4, -179.9, -15.0)], "id int, longitude double, latitude double"
    )
    got = {r.id for r in points_in_polygons(pts, shp).collect()}
    assert got == {1, 2}
