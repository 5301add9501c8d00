"""Alternative listings: same room type, at most x percent dearer, within y km,
ranked by shared amenity tokens, then distance, then id.

A single anchor is looked up once; its values become literals of one filtered
scan, so the search needs no join and no shuffle. The all-anchors variant
joins anchors to candidates on the radius grid of ``operators.proximity`` so
that it scales with the number of anchors.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.cleaning import usable_coordinates
from ..functions.geo import haversine_km
from ..functions.numeric import exact_decimal
from ..operators.proximity import with_home_cell, with_nearby_cells
from ..operators.ranking import top_n_per_group
from ..sources.workspace import fresh_folder
from .income import booked_listings_on_date
from .sqltext import CURRENT_CTE, HAVERSINE_SQL

MAP_COLUMNS = ["id", "name", "price", "beds", "square_feet", "latitude", "longitude"]

#: Pairs of nearby listings that one task ranks, about: its memory grows with them.
PAIRS_PER_TASK = 2_000_000

_ANCHOR_COLUMNS = ["id", "room_type", "price", "latitude", "longitude", "amenities"]


class UnknownListingError(LookupError):
    """Raised when the requested anchor listing is not a current listing."""


def find_anchor(listings: DataFrame, anchor_id: int) -> Row:
    """The current listing with ``anchor_id``; raises ``UnknownListingError`` if none.

    Only this one row reaches the driver: its values become literals of the
    candidate filter, so the search itself is a single scan with no join.
    """
    rows = listings.where(F.col("id") == F.lit(int(anchor_id))).select(*_ANCHOR_COLUMNS).take(1)
    if not rows:
        raise UnknownListingError(f"listing {anchor_id} is not a current listing")
    return rows[0]


def shared_tokens(a: Column, b: Column) -> Column:
    """Number of distinct tokens two token arrays have in common (0 for NULL)."""
    return F.when(a.isNull() | b.isNull(), F.lit(0)).otherwise(F.size(F.array_intersect(a, b))).cast("int")


def _tokens_literal(tokens: list[str] | None) -> Column:
    if tokens is None:
        return F.lit(None).cast("array<string>")
    return F.array(*[F.lit(t) for t in tokens]).cast("array<string>")


def price_ceiling(anchor_price: Decimal | None, x_percent: float) -> Decimal | None:
    """Highest candidate price: the anchor's price raised by x percent, exactly."""
    if anchor_price is None:
        return None
    return anchor_price * (100 + Decimal(str(x_percent))) / 100


def _distance_to(anchor: Row) -> Column:
    return haversine_km(
        F.lit(anchor["latitude"]).cast("double"), F.lit(anchor["longitude"]).cast("double"),
        F.col("latitude"), F.col("longitude"),
    )


def candidates(listings: DataFrame, anchor: Row, x_percent: float = 10, radius_km: float = 2,
               exclude_self: bool = True) -> DataFrame:
    """Every listing that qualifies as an alternative to ``anchor``.

    Adds ``distance`` (km) and ``common_amenities``. No rows when the anchor's
    room type, price or coordinates are missing.
    """
    ceiling = price_ceiling(anchor["price"], x_percent)
    usable = listings.where(
        (F.col("room_type") == F.lit(anchor["room_type"]))
        & (F.col("price") <= F.lit(ceiling))
        & usable_coordinates(F.col("latitude"), F.col("longitude"))
    )
    if exclude_self:
        usable = usable.where(F.col("id") != F.lit(anchor["id"]))
    measured = usable.withColumn("distance", _distance_to(anchor))
    kept = measured.where(F.col("distance") <= F.lit(float(radius_km)))
    return kept.withColumn("common_amenities", shared_tokens(F.col("amenities"), _tokens_literal(anchor["amenities"])))


def _not_booked(cands: DataFrame, calendar: DataFrame | None, date: str | dt.date | None) -> DataFrame:
    if calendar is None or date is None:
        return cands
    booked = booked_listings_on_date(calendar, date).withColumnRenamed("listing_id", "id")
    return cands.join(booked, "id", "left_anti")


def rank_order() -> list[Column]:
    """Most shared amenities first, then nearest, then smallest id."""
    return [F.col("common_amenities").desc(), F.col("distance").asc(), F.col("id").asc()]


def alternative_listings(listings: DataFrame, anchor_id: int = 100003, x_percent: float = 10,
                         radius_km: float = 2, n: int = 20, exclude_self: bool = True,
                         calendar: DataFrame | None = None, date: str | dt.date | None = None) -> DataFrame:
    """The n best alternatives to a listing, with their 1-based rank.

    With ``calendar`` and ``date``, listings booked that night are left out.
    """
    anchor = find_anchor(listings, anchor_id)
    cands = _not_booked(candidates(listings, anchor, x_percent, radius_km, exclude_self), calendar, date)
    best = top_n_per_group(cands, [], rank_order(), n)
    return best.select(
        F.col("id").alias("listing_id"), F.col("name").alias("listing_name"),
        "common_amenities", "distance", "price", F.col("rank").cast("int").alias("rank"),
    )


def alternatives_map_extract(listings: DataFrame, anchor_id: int = 100003, x_percent: float = 10,
                             radius_km: float = 2, exclude_self: bool = True,
                             calendar: DataFrame | None = None, date: str | dt.date | None = None) -> DataFrame:
    """All alternatives of a listing (no top-n cut) in the map extract's columns."""
    anchor = find_anchor(listings, anchor_id)
    cands = _not_booked(candidates(listings, anchor, x_percent, radius_km, exclude_self), calendar, date)
    return cands.select(*MAP_COLUMNS)


def anchor_map_extract(listings: DataFrame, anchor_id: int = 100003) -> DataFrame:
    """The listing's own row in the map extract's columns."""
    find_anchor(listings, anchor_id)
    return listings.where(F.col("id") == F.lit(int(anchor_id))).select(*MAP_COLUMNS)


def listing_distances_from_anchor(listings: DataFrame, anchor_id: int = 100003) -> DataFrame:
    """Distance in km from the anchor to every listing with usable coordinates."""
    anchor = find_anchor(listings, anchor_id)
    placed = listings.where(usable_coordinates(F.col("latitude"), F.col("longitude")))
    measured = placed.select("id", _distance_to(anchor).alias("distance"))
    return measured.where(F.col("distance").isNotNull())


def alternatives_for_all_listings(listings: DataFrame, x_percent: float = 10, radius_km: float = 1,
                                  n: int = 5, anchor_ids: DataFrame | None = None) -> DataFrame:
    """Top-n alternatives of every listing with a price and usable coordinates,
    or of the listings whose ``id`` appears in ``anchor_ids`` only.

    Anchors are replicated to the grid cells around them and candidates sit in
    their home cell; the equi-join on (room_type, band, cell) yields only
    nearby pairs, and the partial window limit keeps n rows per anchor before
    the final shuffle. In a crowded cell, anchors and candidates are both dealt to blocks of
    bounded size, and every two blocks meet once. Many such meetings make up one task's work,
    so tasks stay alike however crowded the cells are, and a listing is copied once for every
    block it meets. The usable listings are written to the shared work folder once.
    """
    spark, folder = listings.sparkSession, fresh_folder(listings.sparkSession, "placed-listings")
    usable = listings.where(F.col("price").isNotNull() & usable_coordinates(F.col("latitude"), F.col("longitude")))
    usable.select(*_ANCHOR_COLUMNS).write.parquet(folder)
    usable = spark.read.parquet(folder)
    chosen = usable if anchor_ids is None else usable.join(anchor_ids.select("id"), "id", "left_semi")
    anchors = with_nearby_cells(
        chosen.select("room_type", *[F.col(c).alias("a_" + c) for c in _ANCHOR_COLUMNS if c != "room_type"]),
        "a_latitude", "a_longitude", radius_km)
    cands = with_home_cell(usable, "latitude", "longitude", radius_km)

    tile = ["room_type", "band", "cell"]
    met = anchors.groupBy(*tile).agg(F.count(F.lit(1)).alias("_anchors")).join(
        cands.groupBy(*tile).agg(F.count(F.lit(1)).alias("_cands")), tile)
    block = max(math.isqrt(PAIRS_PER_TASK) // 4, 1)
    blocks = met.select(*tile, *(F.ceil(F.col(side) / block).alias(side) for side in ("_anchors", "_cands")))
    tasks = 2 + (met.agg(F.sum(F.col("_anchors") * F.col("_cands"))).first()[0] or 0) // PAIRS_PER_TASK

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side.

        Listings compress so well that Spark would send them all to every task if it weren't told to merge.
        """
        return rows.hint("merge").join(blocks, tile).withColumn(own, F.pmod(F.xxhash64(key), F.col(own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))

    meeting = [*tile, "_anchors", "_cands"]
    # A few bytes of listings stand for very many pairs, which Spark can't tell when it sizes its tasks.
    pairs = dealt(anchors, "a_id", "_anchors", "_cands").repartition(tasks, *meeting).join(
        dealt(cands, "id", "_cands", "_anchors").hint("merge"), meeting).where(F.col("id") != F.col("a_id")).withColumn(
        "distance", haversine_km(F.col("a_latitude"), F.col("a_longitude"), F.col("latitude"), F.col("longitude"))
    )
    ceiling = F.col("price") * 100 <= F.col("a_price") * (F.lit(100) + exact_decimal(x_percent))
    kept = pairs.where(ceiling & (F.col("distance") <= F.lit(float(radius_km)))).withColumn(
        "common_amenities", shared_tokens(F.col("amenities"), F.col("a_amenities"))
    )
    best = top_n_per_group(kept, ["a_id"], rank_order(), n)
    return best.select(
        F.col("a_id").alias("anchor_id"), F.col("id").alias("listing_id"), F.col("rank").cast("int").alias("rank"),
        "common_amenities", "distance",
    )


# Reference SQL (DuckDB) for the default search: anchor 100003, 10 percent,
# 2 km, 20 results, date 2016-12-15; and 10 percent, 1 km, 5 results for all.

def _candidates_cte(exclude_self: bool = True, free_on: str | None = None) -> str:
    distance = HAVERSINE_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="c.latitude", lon2="c.longitude")
    self_test = "AND c.id <> a.id" if exclude_self else ""
    date_test = (
        f"AND c.id NOT IN (SELECT listing_id FROM calendar WHERE date = DATE '{free_on}' AND available = 'f')"
        if free_on else ""
    )
    return CURRENT_CTE + f""",
anchor AS (SELECT * FROM current_listings WHERE id = 100003),
measured AS (
    SELECT c.id, c.name, c.price, c.beds, c.square_feet, c.latitude, c.longitude, {distance} AS distance,
        CAST(coalesce(len(list_intersect(c.amenities, a.amenities)), 0) AS INT) AS common_amenities
    FROM current_listings c, anchor a
    WHERE c.room_type = a.room_type AND c.price IS NOT NULL AND c.price * 100 <= a.price * 110
        AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL {self_test} {date_test}
),
candidates AS (SELECT * FROM measured WHERE distance <= 2)"""


def _top_sql(exclude_self: bool = True, free_on: str | None = None) -> str:
    return f"""WITH {_candidates_cte(exclude_self, free_on)}
SELECT id AS listing_id, name AS listing_name, common_amenities, distance, price,
    CAST(row_number() OVER (ORDER BY common_amenities DESC, distance, id) AS INT) AS rank
FROM candidates QUALIFY rank <= 20"""


ALTERNATIVE_LISTINGS_SQL = _top_sql()

ALTERNATIVE_LISTINGS_INCLUDING_ANCHOR_SQL = _top_sql(exclude_self=False)

ALTERNATIVE_LISTINGS_AVAILABLE_ON_DATE_SQL = _top_sql(free_on="2016-12-15")

ALTERNATIVES_MAP_EXTRACT_SQL = f"""WITH {_candidates_cte()}
SELECT id, name, price, beds, square_feet, latitude, longitude FROM candidates"""

ANCHOR_MAP_EXTRACT_SQL = f"""WITH {CURRENT_CTE}
SELECT id, name, price, beds, square_feet, latitude, longitude FROM current_listings WHERE id = 100003"""

LISTING_DISTANCES_FROM_ANCHOR_SQL = f"""WITH {CURRENT_CTE},
anchor AS (SELECT * FROM current_listings WHERE id = 100003)
SELECT c.id, {HAVERSINE_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="c.latitude", lon2="c.longitude")} AS distance
FROM current_listings c, anchor a
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL"""

ALTERNATIVES_FOR_ALL_LISTINGS_SQL = f"""WITH {CURRENT_CTE},
usable AS (
    SELECT * FROM current_listings WHERE price IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
    SELECT a.id AS anchor_id, c.id AS listing_id,
        {HAVERSINE_SQL.format(lat1="a.latitude", lon1="a.longitude", lat2="c.latitude", lon2="c.longitude")} AS distance,
        CAST(coalesce(len(list_intersect(c.amenities, a.amenities)), 0) AS INT) AS common_amenities
    FROM usable a JOIN usable c ON c.room_type = a.room_type AND c.id <> a.id AND c.price * 100 <= a.price * 110
)
SELECT anchor_id, listing_id, rank, common_amenities, distance FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY anchor_id ORDER BY common_amenities DESC, distance, listing_id) AS INT) AS rank
    FROM pairs WHERE distance <= 1
) WHERE rank <= 5"""
