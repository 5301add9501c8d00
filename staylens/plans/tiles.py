"""The market on a web map: listings and prices per map tile at every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sqltext import CURRENT_CTE

ZOOM_LEVELS = (6, 16)


def price_map_tiles(listings: DataFrame, levels: tuple[int, int] = ZOOM_LEVELS) -> DataFrame:
    """Number, mean price and centre of the listings in each map tile, for all zoom ``levels``.

    Tiles are numbered from the north-west corner of the Mercator map. Listings are counted in
    the smallest tiles; larger tiles add up theirs, so counts agree at all levels. Listings without
    usable coordinates or beyond 85 degrees of latitude lie on no tile.
    """
    coarsest, finest = levels
    lat, lon, side = F.radians("latitude"), F.col("longitude"), F.lit(float(2 ** finest))
    north = 1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi
    priced = F.when(F.col("price") > 0, F.col("price"))
    smallest = listings.where("longitude >= -180 AND longitude < 180 AND latitude BETWEEN -85 AND 85").groupBy(
        F.floor(side * (lon + 180) / 360).cast("int").alias("_x"), F.floor(side * north / 2).cast("int").alias("_y")
    ).agg(
        F.count(F.lit(1)).alias("listings"), F.sum(priced).alias("_sum"), F.count(priced).alias("_priced"),
        F.sum("latitude").alias("_lat"), F.sum("longitude").alias("_lon"))
    zoomed = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(coarsest), F.lit(finest))))
    tile = [F.expr(f"shiftright(_{axis}, {finest} - zoom)").alias(f"tile_{axis}") for axis in "xy"]
    tiles = zoomed.groupBy("zoom", *tile).agg(*[F.sum(c).alias(c) for c in ("listings", "_sum", "_priced", "_lat", "_lon")])
    return tiles.select(
        "zoom", "tile_x", "tile_y", "listings",
        (F.col("_sum").cast("double") / F.nullif(F.col("_priced"), F.lit(0))).alias("avg_price"),
        (F.col("_lat") / F.col("listings")).alias("latitude"), (F.col("_lon") / F.col("listings")).alias("longitude"))


PRICE_MAP_TILES_SQL = f"""WITH {CURRENT_CTE},
levels AS (SELECT CAST(unnest(range(6, 17)) AS INT) AS zoom)
SELECT zoom, CAST(floor(2.0 ** zoom * (longitude + 180) / 360) AS INT) AS tile_x,
    CAST(floor(2.0 ** zoom * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS INT) AS tile_y,
    count(*) AS listings, CAST(sum(price) FILTER (WHERE price > 0) AS DOUBLE) / count(*) FILTER (WHERE price > 0) AS avg_price,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM current_listings, levels
WHERE longitude >= -180 AND longitude < 180 AND latitude BETWEEN -85 AND 85
GROUP BY ALL"""
