"""Declared schemas of the raw tables as the scraper delivers them."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LISTINGS_TEXT_COLUMNS = [
    "name", "host_name", "host_listings_count", "city", "room_type", "price",
    "reviews_per_month", "latitude", "longitude", "amenities", "beds", "square_feet",
]

LISTINGS_RAW = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("host_id", LongType()),
    StructField("host_name", StringType()),
    StructField("host_listings_count", StringType()),
    StructField("city", StringType()),
    StructField("room_type", StringType()),
    StructField("price", StringType()),
    StructField("reviews_per_month", StringType()),
    StructField("latitude", StringType()),
    StructField("longitude", StringType()),
    StructField("amenities", StringType()),
    StructField("beds", StringType()),
    StructField("square_feet", StringType()),
    StructField("last_scraped", TimestampType()),
])

REVIEWS_RAW = StructType([
    StructField("id", LongType()),
    StructField("listing_id", LongType()),
    StructField("date", DateType()),
    StructField("reviewer_id", LongType()),
    StructField("reviewer_name", StringType()),
    StructField("comments", StringType()),
])

CALENDAR_RAW = StructType([
    StructField("listing_id", LongType()),
    StructField("date", DateType()),
    StructField("available", StringType()),
    StructField("price", StringType()),
])

LABELS_RAW = StructType([
    StructField("id", LongType()),
    StructField("neighbourhood", StringType()),
])

NEIGHBOURHOODS_RAW = StructType([
    StructField("feature_idx", IntegerType()),
    StructField("neighbourhood", StringType()),
    StructField("neighbourhood_group", StringType()),
    StructField("geometry", StringType()),
])

PRICE_HISTORY_RAW = StructType([
    StructField("listing_id", LongType()),
    StructField("scraped_on", DateType()),
    StructField("price", StringType()),
])

TABLE_SCHEMAS = {
    "listings": LISTINGS_RAW,
    "reviews": REVIEWS_RAW,
    "calendar": CALENDAR_RAW,
    "neighbourhood_labels": LABELS_RAW,
    "neighbourhoods": NEIGHBOURHOODS_RAW,
    "price_history": PRICE_HISTORY_RAW,
}
