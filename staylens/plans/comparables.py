"""Each listing's price beside the median of similar listings around it.

Listings of one room type lie in leaves: small groups of neighbours, as many to
a leaf in a crowded city as in a village. Two leaves that lie within the radius of each
other whole share their price counts, and only where the radius cuts through a
leaf are single listings measured. A crowded place so costs far fewer comparisons
than it has pairs of listings, and the median is still exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import PRICE_TYPE
from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..operators.proximity import with_home_cell, with_nearby_cells
from ..sources.workspace import fresh_folder
from .neighbourhoods import placed_listings
from .sqltext import CURRENT_CTE, HAVERSINE_SQL

TILE = ["room_type", "band", "cell"]
_COUNTS = f"array<struct<price: {PRICE_TYPE}, n: bigint>>"
#: Single distances that one task measures, about: its memory grows with them.
DISTANCES_PER_TASK = 10_000_000
# Bounds this close to the radius, relative to it, leave the decision to single distances.
_MARGIN = 1e-9


def _in_leaves(priced: DataFrame, radius_km: float, leaf_size: int) -> DataFrame:
    """Listings with their ``leaf``: a part of their grid tile with about ``leaf_size`` of them."""
    tiled = with_home_cell(priced, "latitude", "longitude", radius_km)
    tiles = tiled.groupBy(*TILE).agg(
        F.ceil(F.sqrt(F.count(F.lit(1)) / leaf_size)).alias("_steps"),
        F.min("latitude").alias("_south"), F.max("latitude").alias("_north"),
        F.min("longitude").alias("_west"), F.max("longitude").alias("_east"),
    )

    def step(value: str, low: str, high: str) -> Column:
        share = (F.col(value) - F.col(low)) / F.nullif(F.col(high) - F.col(low), F.lit(0.0))
        return F.coalesce(F.least(F.floor(share * F.col("_steps")), F.col("_steps") - 1), F.lit(0))

    leaf = F.struct(*TILE, step("latitude", "_south", "_north").alias("y"), step("longitude", "_west", "_east").alias("x"))
    return tiled.join(tiles, TILE).select("id", "price", "latitude", "longitude", leaf.alias("leaf"))


def _bounds(a: Column, b: Column) -> tuple[Column, Column]:
    """Least and greatest haversine term between two boxes of degrees."""
    def gaps(low: str, high: str) -> tuple[Column, Column]:
        apart = F.greatest(F.lit(0.0), a[low] - b[high], b[low] - a[high])
        return F.radians(apart), F.radians(F.greatest(a[high] - b[low], b[high] - a[low]))

    def half_square(angle: Column) -> Column:
        return F.pow(F.sin(angle / 2), 2)

    def cosines(box: Column) -> tuple[Column, Column]:
        ends = F.cos(F.radians(box["south"])), F.cos(F.radians(box["north"]))
        equator = (box["south"] <= 0) & (box["north"] >= 0)
        return F.least(*ends), F.when(equator, 1.0).otherwise(F.greatest(*ends))

    (lat_low, lat_high), (lon_low, lon_high) = gaps("south", "north"), gaps("west", "east")
    # Longitudes over half a turn apart come closer again.
    lon_most = F.when(lon_high <= math.pi, half_square(lon_high)).when(lon_low > math.pi, half_square(lon_low)).otherwise(1.0)
    lon_least = F.least(half_square(lon_low), half_square(lon_high))
    (a_low, a_high), (b_low, b_high) = cosines(a), cosines(b)
    return half_square(lat_low) + a_low * b_low * lon_least, half_square(lat_high) + a_high * b_high * lon_most


def _leaf_pairs(points: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of leaves that may hold listings within the radius; ``whole`` when all of them are.

    ``distances`` counts the pairs of listings in them.
    """
    leaves = points.groupBy("leaf").agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"), F.count(F.lit(1)).alias("n"),
    ).select("leaf", F.struct("south", "north", "west", "east", "n").alias("box"))
    # The cells around both ends of a leaf are those around all of its listings.
    ends = leaves.select(
        "leaf", "box", "leaf.room_type", F.col("box.south").alias("_lat"), F.explode(F.array("box.west", "box.east")).alias("_lon"))
    near = with_nearby_cells(ends, "_lat", "_lon", radius_km).select("leaf", "box", *TILE).distinct()
    others = leaves.select(F.col("leaf").alias("other"), F.col("box").alias("other_box"), "leaf.room_type", "leaf.band", "leaf.cell")
    least, most = _bounds(F.col("box"), F.col("other_box"))
    limit = math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) ** 2
    return near.join(others, TILE).where(least <= limit * (1 + _MARGIN)).select(
        "leaf", "other", (most <= limit * (1 - _MARGIN)).alias("whole"), (F.col("box.n") * F.col("other_box.n")).alias("distances"))


def _median(counts: Column, total: Column) -> Column:
    """The exact median of ``total`` prices, given as counts by price in price order."""
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), *[F.lit(None).cast(PRICE_TYPE).alias(c) for c in ("low", "high")])

    def walk(at: Column, entry: Column) -> Column:
        seen = at["seen"] + entry["n"]
        low = F.coalesce(at["low"], F.when(2 * seen >= total, entry["price"]))
        high = F.coalesce(at["high"], F.when(2 * seen > total, entry["price"]))
        return F.struct(seen.alias("seen"), low.alias("low"), high.alias("high"))

    return F.aggregate(counts, start, walk, lambda end: (end["low"].cast("double") + end["high"].cast("double")) / 2)


def comparable_prices(listings: DataFrame, radius_km: float = 1.0, leaf_size: int = 64) -> DataFrame:
    """Each priced, placed listing with the median price of its comparables.

    Comparables are all other such listings of the same room type within the radius.
    A listing without a room type has none. ``ratio`` is the price over the
    median; both are NULL without comparables. The listings' leaves and the pairs of leaves are
    written to the shared work folder once.
    """
    spark = listings.sparkSession
    priced = placed_listings(listings).where("price > 0").select("id", "room_type", "price", "latitude", "longitude")
    folder = fresh_folder(spark, "priced-leaves")
    _in_leaves(priced.where("room_type IS NOT NULL"), radius_km, leaf_size).write.parquet(folder)
    points = spark.read.parquet(folder)
    folder = fresh_folder(spark, "leaf-pairs")
    _leaf_pairs(points, radius_km).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    cut = pairs.where("NOT whole")
    # These few bytes per leaf stand for very many distances, which Spark can't tell when it sizes its tasks.
    tasks = 1 + (cut.agg(F.sum("distances")).first()[0] or 0) // DISTANCES_PER_TASK

    entry = F.struct("price", "n")
    of_leaf = points.groupBy(F.col("leaf").alias("other"), "price").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        pairs.where("whole").join(of_leaf, "other").groupBy("leaf", "price").agg(F.sum("n").alias("n"))
        .groupBy("leaf").agg(F.collect_list(entry).alias("shared"))
    )
    others = points.select(
        F.col("leaf").alias("other"), "price", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    around = cut.join(others, "other").select("leaf", "price", "_lat", "_lon").repartition(tasks, "leaf")
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    single = (
        around.join(points.drop("price"), "leaf").where(distance <= radius_km)
        .groupBy("leaf", "id", "price").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("leaf", "id").agg(F.collect_list(entry).alias("single")).drop("leaf")
    )
    none = F.array().cast(_COUNTS)
    # A listing is always among those found around it, and is taken off again.
    itself = F.array(F.struct("price", F.lit(-1).cast("bigint").alias("n")))
    counts = F.array_sort(F.concat(F.coalesce("shared", none), F.coalesce("single", none), itself))
    found = points.join(shared, "leaf", "left").join(single, "id", "left").select("id", counts.alias("counts"))
    totals = found.withColumn("comparables", F.aggregate("counts", F.lit(0).cast("bigint"), lambda sum_, e: sum_ + e["n"]))
    medians = totals.select("id", "comparables", F.when(
        F.col("comparables") > 0, _median(F.col("counts"), F.col("comparables"))).alias("median_price"))
    return priced.select("id", "price").join(medians, "id", "left").select(
        "id", "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "median_price",
        (F.col("price").cast("double") / F.col("median_price")).alias("ratio"))


# Reference SQL (DuckDB): every pair of priced listings, 1 km.
_DISTANCE = HAVERSINE_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="b.latitude", lon2="b.longitude")
COMPARABLE_PRICES_SQL = f"""WITH {CURRENT_CTE},
priced AS (SELECT * FROM current_listings WHERE price > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.id, any_value(a.price) AS price, count(b.id) AS comparables,
    median(CAST(b.price AS DOUBLE)) AS median_price,
    CAST(any_value(a.price) AS DOUBLE) / median(CAST(b.price AS DOUBLE)) AS ratio
FROM priced a LEFT JOIN priced b ON a.room_type = b.room_type AND a.id <> b.id AND {_DISTANCE} <= 1
GROUP BY a.id"""
