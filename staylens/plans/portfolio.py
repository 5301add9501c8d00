"""Host portfolios and price changes between scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import parse_price
from ..functions.numeric import round_ratio
from .sqltext import CURRENT_CTE, PRICE_SQL, cents, half_up_hundredths


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Per host: current listings, distinct non-blank cities, room-type mix and
    mean price of priced listings (2 dp)."""
    room = F.col("room_type")
    priced = F.when(F.col("price") > 0, F.col("price"))
    grouped = listings.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct(F.when(F.length("city") > 0, F.col("city"))).alias("cities"),
        F.count_if(room == "Entire home/apt").alias("entire_homes"),
        F.count_if(room == "Private room").alias("private_rooms"),
        F.count_if(room == "Shared room").alias("shared_rooms"),
        F.sum(priced).alias("_sum"),
        F.count(priced).alias("_n"),
    )
    return grouped.select(
        "host_id", "listings", "cities", "entire_homes", "private_rooms", "shared_rooms",
        round_ratio(F.col("_sum"), F.col("_n")).alias("avg_price"),
    )


def price_changes_by_rescrape(listings: DataFrame) -> DataFrame:
    """Listings scraped at two or more times: first and newest price and the change."""
    price = parse_price(F.col("price"))
    grouped = listings.groupBy("id").agg(
        F.countDistinct("last_scraped").alias("scrapes"),
        F.min("last_scraped").alias("first_scraped"),
        F.max("last_scraped").alias("newest_scraped"),
        F.min_by(price, F.col("last_scraped")).alias("first_price"),
        F.max_by(price, F.col("last_scraped")).alias("newest_price"),
    )
    return grouped.where(F.col("scrapes") >= 2).withColumn(
        "change", (F.col("newest_price") - F.col("first_price")).cast("decimal(13,2)")
    )


# Reference SQL (DuckDB) stating each result over the raw tables.

HOST_PORTFOLIO_SQL = f"""WITH {CURRENT_CTE}
SELECT host_id, count(*) AS listings,
    count(DISTINCT CASE WHEN length(city) > 0 THEN city END) AS cities,
    count(CASE WHEN room_type = 'Entire home/apt' THEN 1 END) AS entire_homes,
    count(CASE WHEN room_type = 'Private room' THEN 1 END) AS private_rooms,
    count(CASE WHEN room_type = 'Shared room' THEN 1 END) AS shared_rooms,
    {half_up_hundredths(cents('sum(CASE WHEN price > 0 THEN price END)'), 'count(CASE WHEN price > 0 THEN price END)')} AS avg_price
FROM current_listings GROUP BY host_id"""

PRICE_CHANGES_BY_RESCRAPE_SQL = f"""
WITH scrapes AS (
    SELECT id, last_scraped, any_value({PRICE_SQL.format(col='price')}) AS price
    FROM listings GROUP BY id, last_scraped
)
SELECT id, count(*) AS scrapes,
    timezone('UTC', min(last_scraped)) AS first_scraped, timezone('UTC', max(last_scraped)) AS newest_scraped,
    arg_min(price, last_scraped) AS first_price, arg_max(price, last_scraped) AS newest_price,
    CAST(arg_max(price, last_scraped) - arg_min(price, last_scraped) AS DECIMAL(13,2)) AS change
FROM scrapes GROUP BY id HAVING count(*) >= 2"""
