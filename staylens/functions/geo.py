"""Geometry expressions: GeoJSON parts, ring edges, ray crossing and distance.

Positions are ``[lon, lat]`` in planar degrees for containment and shape, and
on a sphere of radius ``EARTH_RADIUS_KM`` for distances.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

POLYGON_COORDS = "struct<coordinates: array<array<array<double>>>>"
MULTIPOLYGON_COORDS = "struct<coordinates: array<array<array<array<double>>>>>"


def geometry_type(geometry: Column) -> Column:
    return F.get_json_object(geometry, "$.type")


def geometry_parts(geometry: Column) -> Column:
    """GeoJSON text as parts -> rings -> positions -> [lon, lat].

    A Polygon becomes one part; a MultiPolygon keeps its parts. Within a part
    the first ring is the outer boundary and later rings are holes.
    """
    kind = geometry_type(geometry)
    polygon = F.from_json(geometry, POLYGON_COORDS).getField("coordinates")
    multi = F.from_json(geometry, MULTIPOLYGON_COORDS).getField("coordinates")
    return F.when(kind == "Polygon", F.array(polygon)).when(kind == "MultiPolygon", multi)


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as structs (lon1, lat1, lon2, lat2), closing edge included.

    A ring whose last position repeats the first gives a zero-length closing
    edge, which never crosses a ray, so open and closed rings behave alike.
    """
    n = F.size(ring)

    def edge(i: Column) -> Column:
        a = ring[i]
        b = ring[(i + 1) % n]
        return F.struct(
            a[0].alias("lon1"), a[1].alias("lat1"), b[0].alias("lon2"), b[1].alias("lat2")
        )

    return F.transform(F.sequence(F.lit(0), n - 1), edge)


def feature_edges(parts: Column) -> Column:
    """All edges over all rings of all parts, holes included."""
    return F.flatten(F.transform(parts, lambda part: F.flatten(F.transform(part, ring_edges))))


def crosses_north_ray(edge: Column, lon: Column, lat: Column) -> Column:
    """True when the ray due north of (lon, lat) crosses the edge.

    The edge counts when exactly one end lies east of ``lon`` and the point lies
    strictly below the edge at ``lon``. The division only runs for edges that
    straddle ``lon``, so vertical edges never divide by zero.
    """
    lon1, lat1, lon2, lat2 = edge["lon1"], edge["lat1"], edge["lon2"], edge["lat2"]
    straddles = (lon1 > lon) != (lon2 > lon)
    edge_lat = (lat2 - lat1) * (lon - lon1) / (lon2 - lon1) + lat1
    return F.when(straddles, lat < edge_lat).otherwise(F.lit(False))


def contains(edges: Column, lon: Column, lat: Column) -> Column:
    """Even-odd containment of (lon, lat) in the shape made by ``edges``."""
    crossings = F.size(F.filter(edges, lambda e: crosses_north_ray(e, lon, lat)))
    return crossings % 2 == 1


def signed_ring_area(ring: Column) -> Column:
    """Shoelace signed area in square degrees (lon as x, lat as y)."""
    n = F.size(ring)
    terms = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: ring[i][0] * ring[(i + 1) % n][1] - ring[(i + 1) % n][0] * ring[i][1],
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; NULL when a coordinate is NULL.

    The inner root is clamped to 1 so rounding can never push asin out of range.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * radius_km) * F.asin(clamped)
