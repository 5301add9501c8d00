"""Sites: one host's listings side by side, as a hotel would have them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..operators.components import connected_components
from ..operators.proximity import with_home_cell, with_nearby_cells
from .neighbourhoods import placed_listings
from .sqltext import CURRENT_CTE, HAVERSINE_SQL


def host_sites(listings: DataFrame, link_km: float = 0.2) -> DataFrame:
    """Listings of one host joined by steps of at most ``link_km``, two or more to a site.

    ``site_id`` is the site's smallest listing id. Links are found among listings
    of one host in neighbouring grid cells only.
    """
    points = placed_listings(listings).select("id", "host_id", "latitude", "longitude")
    home = with_home_cell(points, "latitude", "longitude", link_km)
    near = with_nearby_cells(points, "latitude", "longitude", link_km).select(
        "host_id", "band", "cell", F.col("id").alias("b"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    links = home.join(near, ["host_id", "band", "cell"]).where((F.col("id") < F.col("b")) & (distance <= link_km))
    rooted = connected_components(links.select(F.col("id").alias("a"), "b"))
    roots = rooted.select(F.col("root").alias("node"), "root").distinct()
    members = rooted.unionByName(roots)
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("site_listings"))
    return members.join(sizes, "root").withColumnRenamed("node", "id").join(points.select("id", "host_id"), "id").select(
        "id", "host_id", F.col("root").alias("site_id"), "site_listings"
    )


# Reference SQL (DuckDB): every pair of a host's listings, then all that can be reached.
_DISTANCE = HAVERSINE_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude")
HOST_SITES_SQL = f"""WITH RECURSIVE {CURRENT_CTE},
links AS (
    SELECT a.id AS a, b.id AS b, a.host_id
    FROM current_listings a JOIN current_listings b ON a.host_id = b.host_id AND a.id <> b.id
    WHERE {_DISTANCE} <= 0.2
),
reached AS (
    SELECT a, b, host_id FROM links
    UNION
    SELECT r.a, l.b, r.host_id FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS id, any_value(host_id) AS host_id, min(b) AS site_id, count(*) AS site_listings
FROM reached GROUP BY a"""
