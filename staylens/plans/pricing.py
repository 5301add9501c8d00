"""What a listing cost at the time of a stay, and what the market says it should cost."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import parse_double, parse_price
from ..operators.skew import spread_join
from .ingest import distinct_reviews
from .sqltext import DISTINCT_REVIEWS_CTE, PRICE_SQL

FOLDS = 10
#: Values of text columns share this many coefficients by their hash.
BINS = 64
NUMBERS = 4
#: Prices are read as at least and at most this when learning, so that a mistyped one has little weight.
PRICE_RANGE = (5.0, 5000.0)


def sightings(price_history: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing, the prices seen, oldest first: one per day, the highest of that day.

    ``listings`` are the raw scrapes, replaced ones included; they count on their UTC date.
    """
    scraped = F.date_from_unix_date(F.floor(F.unix_seconds("last_scraped") / 86400).cast("int"))
    seen = price_history.select("listing_id", F.col("scraped_on").alias("priced_on"), parse_price(F.col("price")).alias("price"))
    seen = seen.unionByName(listings.select(
        F.col("id").alias("listing_id"), scraped.alias("priced_on"), parse_price(F.col("price")).alias("price")))
    daily = seen.where("price IS NOT NULL AND priced_on IS NOT NULL").groupBy("listing_id", "priced_on").agg(F.max("price").alias("price"))
    return daily.groupBy("listing_id").agg(F.sort_array(F.collect_list(F.struct("priced_on", "price"))).alias("seen"))


def price_at_stay(reviews: DataFrame, price_history: DataFrame, listings: DataFrame) -> DataFrame:
    """Each stay with the price that its listing asked at the time.

    That is the newest price seen on or before the stay, or else the oldest one after
    it; then ``priced_on`` lies after ``date``. Both are NULL for listings never seen with a price. A listing
    has at most one price a day, so its list stays short, and the reviews meet it in
    one equi-join, a much-reviewed listing's spread over several tasks. The lists are sorted and
    merged with the stays: small as their files are, unpacked they are too large to be held by every task.
    """
    stays = distinct_reviews(reviews, ["listing_id", "reviewer_id", "date"])
    priced = spread_join(stays.hint("merge"), sightings(price_history, listings), "listing_id", spread_by="id", how="left")
    before = F.filter("seen", lambda sighting: sighting["priced_on"] <= F.col("date"))
    at = F.coalesce(F.get(before, F.size(before) - 1), F.get("seen", F.lit(0)))
    return priced.withColumn("at", at).select("id", "listing_id", "reviewer_id", "date", "at.priced_on", "at.price")


def _features(listings: DataFrame) -> DataFrame:
    """Priced listings with their ``fold``, hashed text values and numbers.

    No price is used, and an id decides only the fold.
    """
    city = F.lower("city")
    texts = [
        F.xxhash64(F.lit("room"), "room_type"), F.xxhash64(F.lit("city"), city), F.xxhash64(F.lit("beds"), F.trim("beds")),
        F.xxhash64(F.lit("city and room"), city, "room_type"),
    ]
    numbers = [
        F.lit(1.0), F.log1p(F.greatest(F.col("host_listings_count"), F.lit(0.0))) / 5,
        F.size("amenities").cast("double") / 20, F.log1p(F.greatest(parse_double(F.col("square_feet")), F.lit(0.0))) / 10,
    ]
    return listings.where("price > 0").select(
        "id", "price", "room_type", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.array(*[F.pmod(text, F.lit(BINS)).cast("int") for text in texts]).alias("bins"),
        F.array(*[F.when(number >= 0, number).otherwise(0.0) for number in numbers]).alias("numbers"))


def learn_prices(listings: DataFrame, penalty: float = 1.0) -> list[list[float]]:
    """Coefficients for each fold: a ridge regression of the logarithm of the price, learned once per fold without it.

    One pass sums, for each fold, the products of all features and the price. What
    a fold's model may see is the total less the fold's own sums, so all models
    come from these few sums.
    """
    size = BINS + NUMBERS + 1

    def sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            rows = np.zeros((len(batch), size))
            for of_text in np.array(batch["bins"].tolist()).reshape(len(batch), -1).T:
                rows[np.arange(len(batch)), of_text] += 1
            rows[:, BINS:-1] = batch["numbers"].tolist()
            rows[:, -1] = batch["price"]
            for fold in batch["fold"].unique():
                own = rows[batch["fold"] == fold]
                sums[fold] += own.T @ own
        fold, at = np.nonzero(sums.reshape(FOLDS, -1))
        yield pd.DataFrame({"fold": fold, "at": at, "total": sums.reshape(FOLDS, -1)[fold, at]})

    price = F.log(F.least(F.greatest(F.col("price").cast("double"), F.lit(PRICE_RANGE[0])), F.lit(PRICE_RANGE[1])))
    features = _features(listings).select("fold", "bins", "numbers", price.alias("price"))
    products = features.mapInPandas(sum_products, "fold int, at int, total double")
    sums = np.zeros((FOLDS, size * size))
    for row in products.groupBy("fold", "at").agg(F.sum("total").alias("total")).collect():
        sums[row["fold"], row["at"]] = row["total"]
    seen = (sums.sum(axis=0) - sums).reshape(FOLDS, size, size)
    ridge = penalty * np.eye(size - 1)
    return [np.linalg.solve(fold[:-1, :-1] + ridge, fold[:-1, -1]).tolist() for fold in seen]


def expected_prices(listings: DataFrame, coefficients: list[list[float]]) -> DataFrame:
    """Each priced listing with the price that the coefficients of its fold give."""
    table = F.array(*[F.array(*map(F.lit, fold)) for fold in coefficients])
    own = F.get(table, F.col("fold"))

    def add(total: Column, term: Column) -> Column:
        return total + term

    by_text = F.aggregate(F.transform("bins", lambda at: F.get(F.col("own"), at)), F.lit(0.0), add)
    by_number = F.aggregate(
        F.zip_with("numbers", F.slice("own", BINS + 1, NUMBERS), lambda number, weight: number * weight), F.lit(0.0), add)
    # A listing unlike all others can't be priced beyond what any listing costs.
    known = F.least(F.greatest(by_text + by_number, F.lit(0.0)), F.lit(math.log(PRICE_RANGE[1])))
    return _features(listings).withColumn("own", own).select("id", "price", "room_type", F.exp(known).alias("expected_price"))


def price_errors(expected: DataFrame) -> DataFrame:
    """Mean error of the model beside that of guessing each room type's median price.

    The error is the absolute logarithm of the guess over the price.
    """
    guesses = expected.groupBy("room_type").agg(F.median("price").alias("guess"))
    both = expected.join(guesses, expected["room_type"].eqNullSafe(guesses["room_type"]))
    return both.agg(
        F.count(F.lit(1)).alias("listings"), F.avg(F.abs(F.log(F.col("expected_price") / F.col("price")))).alias("mean_error"),
        F.avg(F.abs(F.log(F.col("guess") / F.col("price")))).alias("plain_guess_error"))


# Reference SQL (DuckDB): the newest sighting up to the stay, else the oldest.
PRICE_AT_STAY_SQL = f"""WITH {DISTINCT_REVIEWS_CTE},
seen AS (
    SELECT listing_id, priced_on, max(price) AS price FROM (
        SELECT listing_id, scraped_on AS priced_on, {PRICE_SQL.format(col='price')} AS price FROM price_history
        UNION ALL
        SELECT id, CAST(timezone('UTC', last_scraped) AS DATE), {PRICE_SQL.format(col='price')} FROM listings
    ) WHERE price IS NOT NULL GROUP BY listing_id, priced_on
)
SELECT r.id, any_value(r.listing_id) AS listing_id, any_value(r.reviewer_id) AS reviewer_id, any_value(r.date) AS date,
    coalesce(max(s.priced_on) FILTER (s.priced_on <= r.date), min(s.priced_on)) AS priced_on,
    coalesce(arg_max(s.price, s.priced_on) FILTER (s.priced_on <= r.date), arg_min(s.price, s.priced_on)) AS price
FROM distinct_reviews r LEFT JOIN seen s ON s.listing_id = r.listing_id
GROUP BY r.id"""
