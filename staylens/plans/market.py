"""City price and demand reports and host share metrics over current listings.

Every metric is one grouped aggregation with map-side partial aggregation, so
the few city groups never concentrate raw rows in one task. Rounded metrics
use exact decimal arithmetic (see ``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_decimal, round_ratio
from .sqltext import CURRENT_CTE, cents, half_up_hundredths

# Share of stays that leave a review, and nights per stay: the demand model's
# assumptions for turning review rates into booked nights.
REVIEW_RATE = 0.7
NIGHTS_PER_STAY = 3


def city_count(listings: DataFrame) -> DataFrame:
    """Number of distinct non-blank cities (exact text comparison)."""
    return listings.where(F.length("city") > 0).agg(F.countDistinct("city").alias("cities"))


def city_names(listings: DataFrame, drop_blank: bool = True) -> DataFrame:
    """Distinct city names; ``drop_blank=False`` keeps the blank city ''."""
    cities = listings.select("city")
    if drop_blank:
        cities = cities.where(F.length("city") > 0)
    return cities.distinct()


def avg_price_by_city(listings: DataFrame, positive_only: bool = True) -> DataFrame:
    """Mean price per city, 2 dp; only priced listings unless ``positive_only=False``.

    Sorted by the unrounded mean, highest first.
    """
    priced = listings.where(F.col("price") > 0) if positive_only else listings.where(F.col("price").isNotNull())
    grouped = priced.groupBy("city").agg(F.sum("price").alias("_sum"), F.count("price").alias("_n"))
    return grouped.orderBy((F.col("_sum") / F.col("_n")).desc(), "city").select(
        "city", round_ratio(F.col("_sum"), F.col("_n")).alias("avg_price")
    )


def avg_price_by_city_room(listings: DataFrame) -> DataFrame:
    """Unrounded mean price of priced listings per city and room type."""
    grouped = listings.where(F.col("price") > 0).groupBy("city", "room_type").agg(
        F.sum("price").alias("_sum"), F.count("price").alias("_n")
    )
    return grouped.select(
        "city", "room_type", (F.col("_sum") / F.col("_n")).cast("double").alias("avg_price")
    )


def avg_reviews_by_city(listings: DataFrame) -> DataFrame:
    """Mean reviews per month per city, 2 dp; listings without a rate are skipped."""
    grouped = listings.groupBy("city").agg(
        F.sum("reviews_per_month").alias("_sum"), F.count("reviews_per_month").alias("_n")
    )
    return grouped.select("city", round_ratio(F.col("_sum"), F.col("_n")).alias("avg_reviews"))


def nights_numerator(rate_sum: Column, nights_per_stay: float) -> Column:
    """Yearly nights before dividing by the review rate: rates x 12 x nights per stay.

    nights = rate_sum * 12 / review_rate * nights_per_stay; the division is
    left to the exact rounding step.
    """
    return rate_sum * 12 * exact_decimal(nights_per_stay)


def nights_booked_by_city(listings: DataFrame, review_rate: float = REVIEW_RATE,
                          nights_per_stay: float = NIGHTS_PER_STAY) -> DataFrame:
    """Estimated nights booked per year per city, from summed review rates."""
    grouped = listings.groupBy("city").agg(F.sum("reviews_per_month").alias("_rates"))
    nights = round_ratio(nights_numerator(F.col("_rates"), nights_per_stay), exact_decimal(review_rate))
    return grouped.select("city", nights.alias("nights_per_year"))


def annual_spend_by_city(listings: DataFrame, review_rate: float = REVIEW_RATE,
                         nights_per_stay: float = NIGHTS_PER_STAY) -> DataFrame:
    """Estimated yearly accommodation spend per city: booked nights x mean price."""
    grouped = listings.groupBy("city").agg(
        F.sum("reviews_per_month").alias("_rates"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_priced"),
    )
    numerator = nights_numerator(F.col("_rates"), nights_per_stay) * F.col("_price_sum")
    denominator = exact_decimal(review_rate) * F.col("_priced")
    return grouped.select("city", round_ratio(numerator, denominator).alias("spend_per_year"))


def listings_per_host(listings: DataFrame) -> DataFrame:
    """Current listings per distinct host, 2 dp."""
    totals = listings.agg(F.count("id").alias("_n"), F.countDistinct("host_id").alias("_hosts"))
    return totals.select(round_ratio(F.col("_n"), F.col("_hosts")).alias("listings_per_host"))


def _host_rollup(listings: DataFrame) -> DataFrame:
    return listings.groupBy("host_id").agg(
        F.count("id").alias("listings"), F.max("host_listings_count").alias("declared")
    )


def multi_listing_host_pct(listings: DataFrame) -> DataFrame:
    """Percent of hosts with a current listing that declares more than one listing."""
    hosts = _host_rollup(listings).agg(
        F.count_if(F.col("declared") > 1).alias("_multi"), F.count("host_id").alias("_hosts")
    )
    return hosts.select(round_ratio(F.col("_multi") * 100, F.col("_hosts")).alias("percentage"))


def multi_listing_host_pct_by_rows(listings: DataFrame) -> DataFrame:
    """Percent of hosts that actually hold two or more current listings."""
    hosts = _host_rollup(listings).agg(
        F.count_if(F.col("listings") >= 2).alias("_multi"), F.count("host_id").alias("_hosts")
    )
    return hosts.select(round_ratio(F.col("_multi") * 100, F.col("_hosts")).alias("percentage"))


def multi_listing_hosts(listings: DataFrame) -> DataFrame:
    """Hosts declaring more than one listing, with their largest declared count."""
    return _host_rollup(listings).where(F.col("declared") > 1).select("host_id", "declared")


def host_listing_count_mismatch(listings: DataFrame) -> DataFrame:
    """Hosts whose declared listing count is missing or differs from their rows."""
    return _host_rollup(listings).where(
        F.col("declared").isNull() | (F.col("declared") != F.col("listings"))
    ).select("host_id", "listings", "declared")


# Reference SQL (DuckDB) stating each result over the raw tables.

CITY_COUNT_SQL = f"WITH {CURRENT_CTE}\nSELECT count(DISTINCT city) AS cities FROM current_listings WHERE length(city) > 0"

CITY_NAMES_SQL = f"WITH {CURRENT_CTE}\nSELECT DISTINCT city FROM current_listings WHERE length(city) > 0"

CITY_NAMES_INCLUDING_BLANK_SQL = f"WITH {CURRENT_CTE}\nSELECT DISTINCT city FROM current_listings"

AVG_PRICE_BY_CITY_SQL = f"""WITH {CURRENT_CTE}
SELECT city, {half_up_hundredths(cents('sum(price)'), 'count(price)')} AS avg_price
FROM current_listings WHERE price > 0 GROUP BY city ORDER BY sum(price) / count(price) DESC"""

AVG_PRICE_BY_CITY_INCLUDING_ZERO_SQL = f"""WITH {CURRENT_CTE}
SELECT city, {half_up_hundredths(cents('sum(price)'), 'count(price)')} AS avg_price
FROM current_listings WHERE price IS NOT NULL GROUP BY city"""

AVG_PRICE_BY_CITY_ROOM_SQL = f"""WITH {CURRENT_CTE}
SELECT city, room_type, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM current_listings WHERE price > 0 GROUP BY city, room_type"""

AVG_REVIEWS_BY_CITY_SQL = f"""WITH {CURRENT_CTE}
SELECT city, {half_up_hundredths(cents('sum(reviews_per_month)'), 'count(reviews_per_month)')} AS avg_reviews
FROM current_listings GROUP BY city"""

# nights in hundredths = rate hundredths x 12 x 3 / 0.7 = rate hundredths x 360 / 7
NIGHTS_BOOKED_BY_CITY_SQL = f"""WITH {CURRENT_CTE}
SELECT city, {half_up_hundredths(cents('sum(reviews_per_month)') + ' * 360', '7')} AS nights_per_year
FROM current_listings GROUP BY city"""

# spend in hundredths = rates x 360 / 7 x (price sum / priced) / 100 = rates x prices x 18 / (35 x priced)
ANNUAL_SPEND_BY_CITY_SQL = f"""WITH {CURRENT_CTE}
SELECT city, {half_up_hundredths(cents('sum(reviews_per_month)') + ' * ' + cents('sum(price)') + ' * 18', '35 * count(price)')} AS spend_per_year
FROM current_listings GROUP BY city"""

LISTINGS_PER_HOST_SQL = f"""WITH {CURRENT_CTE}
SELECT {half_up_hundredths('100 * count(id)', 'count(DISTINCT host_id)')} AS listings_per_host FROM current_listings"""

HOSTS_CTE = CURRENT_CTE + """,
hosts AS (
    SELECT host_id, count(id) AS listings, max(host_listings_count) AS declared
    FROM current_listings GROUP BY host_id
)"""

MULTI_LISTING_HOST_PCT_SQL = f"""WITH {HOSTS_CTE}
SELECT {half_up_hundredths('10000 * count(CASE WHEN declared > 1 THEN 1 END)', 'count(*)')} AS percentage FROM hosts"""

MULTI_LISTING_HOST_PCT_BY_ROWS_SQL = f"""WITH {HOSTS_CTE}
SELECT {half_up_hundredths('10000 * count(CASE WHEN listings >= 2 THEN 1 END)', 'count(*)')} AS percentage FROM hosts"""

MULTI_LISTING_HOSTS_SQL = f"WITH {HOSTS_CTE}\nSELECT host_id, declared FROM hosts WHERE declared > 1"

HOST_LISTING_COUNT_MISMATCH_SQL = f"""WITH {HOSTS_CTE}
SELECT host_id, listings, declared FROM hosts WHERE declared IS NULL OR declared <> listings"""


# Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def price_quantiles_by_city(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Lower quartile, median and upper quartile of priced listings per city and room type.

    A mergeable quantile sketch combines map-side, so no city's prices are
    gathered into one task; each quantile's rank is within n / accuracy of
    the exact one.
    """
    priced = listings.where(F.col("price") > 0).withColumn("_price", F.col("price").cast("double"))
    grouped = priced.groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("_price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return grouped.select(
        "city", "room_type", "listings",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75"),
    )


def market_cube(listings: DataFrame) -> DataFrame:
    """All market figures by city, room type and host size, with every subtotal.

    ``by_city``, ``by_room_type`` and ``by_host`` tell which dimensions a row splits; the
    columns of the others are NULL. Figures are summed per host, city and room type first, so
    a host with very many listings brings few rows to the eight groupings.
    """
    known = F.col("price") > 0
    per_host = listings.groupBy("host_id", "city", "room_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(known, F.col("price"))).alias("paid"), F.count_if(known).alias("n_paid"),
        F.sum("price").alias("asked"), F.count("price").alias("n_asked"), F.sum("reviews_per_month").alias("rate"))
    of_host = F.sum("n").over(Window.partitionBy("host_id"))
    split = ["city", "room_type", "multi_host"]
    cube = per_host.withColumn("multi_host", of_host >= 2).cube(*split).agg(
        *[(F.grouping(name) == 0).alias(flag) for name, flag in zip(split, ("by_city", "by_room_type", "by_host"))],
        F.sum("n").alias("listings"), F.countDistinct("host_id").alias("hosts"),
        *[F.sum(name).cast("double").alias(name) for name in ("paid", "n_paid", "asked", "n_asked", "rate")])
    mean_paid, mean_asked = F.try_divide("paid", "n_paid"), F.try_divide("asked", "n_asked")
    nights = F.col("rate") * 12 / REVIEW_RATE * NIGHTS_PER_STAY
    return cube.select(
        "by_city", "by_room_type", "by_host", *split, "listings", "hosts", mean_paid.alias("avg_price"),
        nights.alias("nights_per_year"), (nights * mean_asked).alias("spend_per_year"))


_CUBE_FIGURES = """count(*) AS listings, count(DISTINCT host_id) AS hosts,
    avg(CASE WHEN price > 0 THEN CAST(price AS DOUBLE) END) AS avg_price,
    CAST(sum(reviews_per_month) AS DOUBLE) * 12 / 0.7 * 3 AS nights_per_year,
    CAST(sum(reviews_per_month) AS DOUBLE) * 12 / 0.7 * 3 * avg(CAST(price AS DOUBLE)) AS spend_per_year"""

# Each of the eight groupings by itself.
MARKET_CUBE_SQL = f"""WITH {CURRENT_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY host_id) >= 2 AS multi_host FROM current_listings)
""" + "\nUNION ALL\n".join(
    f"SELECT {city} AS by_city, {room} AS by_room_type, {host} AS by_host, "
    f"{'city' if city else 'CAST(NULL AS VARCHAR)'} AS city, {'room_type' if room else 'CAST(NULL AS VARCHAR)'} AS room_type, "
    f"{'multi_host' if host else 'CAST(NULL AS BOOLEAN)'} AS multi_host, {_CUBE_FIGURES} FROM sized GROUP BY ALL"
    for city in (True, False) for room in (True, False) for host in (True, False)
)
