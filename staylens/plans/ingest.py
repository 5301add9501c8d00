"""Typed, cleaned tables every report builds on.

``current_listings`` is the backbone: the newest scrape of every listing, typed
with NULL for unparsable text. Reviews collapse to one row per review id; the
calendar to one row per listing and night.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import (
    RATE_TYPE,
    amenity_tokens,
    parse_decimal,
    parse_double,
    parse_price,
    trimmed_city,
)
from ..functions.geo import geometry_parts, geometry_type, signed_ring_area
from ..operators.ranking import first_per_key
from .sqltext import CURRENT_CTE, DISTINCT_REVIEWS_CTE, LATEST_CTE, PRICE_SQL, RINGS_CTE, SHAPES_CTE


def latest_scrapes(listings: DataFrame) -> DataFrame:
    """The newest scrape of each listing id, raw columns unchanged.

    Rows sharing id and last_scraped are copies, so any one of them is kept.
    """
    return first_per_key(listings, ["id"], [F.col("last_scraped").desc()])


def typed_listings(raw: DataFrame) -> DataFrame:
    """Cast and clean raw listing rows (one row in, one row out)."""
    return raw.select(
        "id",
        "name",
        "host_id",
        "host_name",
        parse_double(F.col("host_listings_count")).alias("host_listings_count"),
        trimmed_city(F.col("city")).alias("city"),
        "room_type",
        parse_price(F.col("price")).alias("price"),
        parse_decimal(F.col("reviews_per_month"), RATE_TYPE).alias("reviews_per_month"),
        parse_double(F.col("latitude")).alias("latitude"),
        parse_double(F.col("longitude")).alias("longitude"),
        amenity_tokens(F.col("amenities")).alias("amenities"),
        "beds",
        "square_feet",
        "last_scraped",
    )


def current_listings(listings: DataFrame) -> DataFrame:
    """Newest scrape per id, typed: the listings table every report uses."""
    return typed_listings(latest_scrapes(listings))


def distinct_reviews(reviews: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per review id.

    Rows sharing an id are identical copies, so the copies collapse through a
    hash aggregate on the whole row (or on the id plus ``columns``), which
    removes repeats map-side before the shuffle.
    """
    if columns is None:
        return reviews.distinct()
    return reviews.select("id", *[c for c in columns if c != "id"]).distinct()


def typed_calendar(calendar: DataFrame) -> DataFrame:
    """One row per (listing_id, date) with conflicts and repeats resolved.

    ``booked`` is true when any row says 'f', else false when any says 't',
    else NULL. ``price`` is the largest parsable price text of the night.
    """
    state = F.when(F.col("available") == "f", F.lit(True)).when(F.col("available") == "t", F.lit(False))
    return calendar.groupBy("listing_id", "date").agg(
        F.max(state).alias("booked"),
        F.max(parse_price(F.col("price"))).alias("price"),
    )


def flagged_labels(labels: DataFrame, listings: DataFrame) -> DataFrame:
    """Every label row with flags for a blank label and for a known listing id."""
    known = listings.select("id").distinct().withColumn("known", F.lit(True))
    return labels.join(known, "id", "left").select(
        "id",
        "neighbourhood",
        (F.col("neighbourhood") == "").alias("blank"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def neighbourhood_shapes(neighbourhoods: DataFrame) -> DataFrame:
    """Neighbourhood rows with ``geometry_type`` and parsed ``parts``."""
    return neighbourhoods.select(
        "feature_idx",
        "neighbourhood",
        "neighbourhood_group",
        geometry_type(F.col("geometry")).alias("geometry_type"),
        geometry_parts(F.col("geometry")).alias("parts"),
    )


def _size(array: Column) -> Column:
    """Array length, NULL for a NULL array whatever the session's size-of-NULL rule."""
    return F.when(array.isNotNull(), F.size(array)).cast("int")


def neighbourhood_summary(neighbourhoods: DataFrame) -> DataFrame:
    """One row per feature: type, part, ring and position counts, bounding box."""
    shapes = neighbourhood_shapes(neighbourhoods)
    rings = F.flatten(F.col("parts"))
    positions = F.flatten(rings)
    lons = F.transform(positions, lambda p: p[0])
    lats = F.transform(positions, lambda p: p[1])
    return shapes.select(
        "feature_idx",
        "neighbourhood",
        "neighbourhood_group",
        "geometry_type",
        _size(F.col("parts")).alias("parts"),
        _size(rings).alias("rings"),
        _size(positions).alias("positions"),
        F.array_min(lons).alias("min_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"),
        F.array_max(lats).alias("max_lat"),
    )


def neighbourhood_rings(neighbourhoods: DataFrame) -> DataFrame:
    """One row per ring with its size, absolute area and winding direction."""
    shapes = neighbourhood_shapes(neighbourhoods)
    parts = shapes.select("feature_idx", F.posexplode("parts").alias("part", "rings"))
    rings = parts.select("feature_idx", "part", F.posexplode("rings").alias("ring", "positions_list"))
    area = signed_ring_area(F.col("positions_list"))
    return rings.select(
        "feature_idx",
        F.col("part").cast("int").alias("part"),
        F.col("ring").cast("int").alias("ring"),
        (F.col("ring") > 0).alias("hole"),
        F.size("positions_list").cast("int").alias("positions"),
        F.abs(area).alias("area"),
        (area < 0).alias("clockwise"),
    )


# Reference SQL (DuckDB) stating each result over the raw tables.

INGEST_LISTINGS_SQL = f"WITH {CURRENT_CTE}\nSELECT * REPLACE (timezone('UTC', last_scraped) AS last_scraped) FROM current_listings"

LISTINGS_UPSERT_SQL = f"WITH {LATEST_CTE}\nSELECT * REPLACE (timezone('UTC', last_scraped) AS last_scraped) FROM latest"

INGEST_REVIEWS_SQL = f"WITH {DISTINCT_REVIEWS_CTE}\nSELECT * FROM distinct_reviews"

INGEST_CALENDAR_SQL = f"""
SELECT listing_id, date,
    max(CASE available WHEN 'f' THEN true WHEN 't' THEN false END) AS booked,
    max({PRICE_SQL.format(col='price')}) AS price
FROM calendar GROUP BY listing_id, date"""

INGEST_LABELS_SQL = """
SELECT l.id, l.neighbourhood, l.neighbourhood = '' AS blank,
    l.id IN (SELECT id FROM listings) AS known
FROM neighbourhood_labels l"""

INGEST_NEIGHBOURHOODS_SQL = f"""WITH {SHAPES_CTE}
SELECT feature_idx, neighbourhood, neighbourhood_group, geometry_type,
    CAST(len(parts) AS INT) AS parts,
    CAST(list_sum(list_transform(parts, lambda p: len(p))) AS INT) AS rings,
    CAST(list_sum(list_transform(parts, lambda p: list_sum(list_transform(p, lambda r: len(r))))) AS INT) AS positions,
    list_min(list_transform(flatten(flatten(parts)), lambda q: q[1])) AS min_lon,
    list_min(list_transform(flatten(flatten(parts)), lambda q: q[2])) AS min_lat,
    list_max(list_transform(flatten(flatten(parts)), lambda q: q[1])) AS max_lon,
    list_max(list_transform(flatten(flatten(parts)), lambda q: q[2])) AS max_lat
FROM shapes"""

NEIGHBOURHOOD_RINGS_SQL = f"""WITH {RINGS_CTE},
areas AS (
    SELECT *, list_sum(list_transform(generate_series(1, len(positions)), lambda i:
        positions[i][1] * positions[i % len(positions) + 1][2]
        - positions[i % len(positions) + 1][1] * positions[i][2])) / 2 AS signed_area
    FROM ring_rows
)
SELECT feature_idx, CAST(part AS INT) AS part, CAST(ring AS INT) AS ring, ring > 0 AS hole,
    CAST(len(positions) AS INT) AS positions, abs(signed_area) AS area, signed_area < 0 AS clockwise
FROM areas"""
