"""Flats that are listed more than once, found by how alike their listings are."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..operators.components import connected_components
from ..operators.proximity import with_home_cell, with_nearby_cells
from .neighbourhoods import placed_listings

#: Listings further apart than this are never the same flat.
REACH_KM = 0.1
#: Levels of each likeness, 0 the most alike. A missing value has no level and counts for nothing.
LEVELS = {"distance": 3, "name": 3, "amenities": 3, "price": 3, "room_type": 2, "beds": 2, "square_feet": 2, "reviews_per_month": 2}
#: Upper ends of the distance levels, as shares of the reach.
DISTANCE_STEPS = (0.3, 0.6, 1.0)
AMENITY_KEYS = 3
#: Listings that are drawn into a group to see how alike unrelated listings are.
DRAWN_TOGETHER = 16


def profiles(listings: DataFrame) -> DataFrame:
    """What is compared of each typed listing with usable coordinates. Neither id nor host is compared."""
    # Through upper case, so that letters without a single capital read alike in both cases.
    words = F.array_remove(F.split(F.lower(F.upper("name")), r"[^\p{L}\p{N}]+"), "")
    text = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("room_type", "beds", "square_feet")]
    return placed_listings(listings).select(
        "id", "latitude", "longitude", F.when(F.size(words) > 0, words).alias("name"),
        F.when(F.size("amenities") > 0, F.col("amenities")).alias("amenities"),
        F.when(F.col("price") > 0, F.col("price").cast("double")).alias("price"), *text, "reviews_per_month")


def _shared_keys() -> Column:
    """Keys of which two listings of one flat nearly always share one: the name, or a pair of lowest amenity hashes."""
    def lowest(seed: int) -> Column:
        return F.array_min(F.transform("amenities", lambda token: F.xxhash64(token, F.lit(seed))))

    keys = [F.when(F.col("name").isNotNull(), F.xxhash64("name"))]
    keys += [F.when(F.col("amenities").isNotNull(), F.xxhash64(F.lit(n), lowest(2 * n), lowest(2 * n + 1))) for n in range(AMENITY_KEYS)]
    return F.explode(F.array_compact(F.array(*keys)))


def nearby_pairs(listings: DataFrame) -> DataFrame:
    """Pairs (a, b) of :func:`profiles` within reach that share a key. Only ids, places and keys are joined."""
    keyed = listings.select("id", "latitude", "longitude", _shared_keys().alias("_key"))
    near = with_nearby_cells(keyed, "latitude", "longitude", REACH_KM).select(
        "_key", "band", "cell", F.col("id").alias("b"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return with_home_cell(keyed, "latitude", "longitude", REACH_KM).join(near, ["_key", "band", "cell"]).where(
        (F.col("id") < F.col("b")) & (distance <= REACH_KM)).select(F.col("id").alias("a"), "b").distinct()


def count_near(listings: DataFrame) -> float:
    """About how many pairs of listings lie within reach of each other, from counts per grid cell."""
    home = with_home_cell(listings.select("latitude", "longitude"), "latitude", "longitude", REACH_KM).groupBy("band", "cell").agg(
        F.count(F.lit(1)).alias("_here"))
    around = with_nearby_cells(listings.select("latitude", "longitude"), "latitude", "longitude", REACH_KM).groupBy("band", "cell").agg(
        F.count(F.lit(1)).alias("_around"))
    pairs = home.join(around, ["band", "cell"]).agg(F.sum(F.col("_here").cast("double") * (F.col("_around") - 1))).first()[0]
    # A circle of the reach covers this share of the nine cells around a place.
    return (pairs or 0.0) / 2 * math.pi / 9


def likeness(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the level of each likeness."""
    for side in ("a", "b"):
        pairs = pairs.join(listings.select(F.col("id").alias(side), F.struct(*listings.columns[1:]).alias(f"_{side}")), side)

    def both(column: str) -> tuple[Column, Column]:
        return F.col(f"_a.{column}"), F.col(f"_b.{column}")

    def shared(column: str) -> Column:
        a, b = both(column)
        return F.when(a.isNotNull() & b.isNotNull(), F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))

    def level(value: Column, *least: float) -> Column:
        steps = F.when(value.isNull(), F.lit(None))
        for n, bound in enumerate(least):
            steps = steps.when(value >= bound, n)
        return steps.otherwise(len(least)).cast("int")

    (lat_a, lat_b), (lon_a, lon_b), prices = both("latitude"), both("longitude"), both("price")
    ratio = F.when(prices[0].isNotNull() & prices[1].isNotNull(), F.least(*prices) / F.greatest(*prices))
    measured = {
        "distance": level(-haversine_km(lat_a, lon_a, lat_b, lon_b) / REACH_KM, *[-step for step in DISTANCE_STEPS[:-1]]),
        "name": level(shared("name"), 1.0, 0.5),
        "amenities": level(shared("amenities"), 0.75, 0.5),
        "price": level(ratio, 0.85, 0.6),
    }
    for column in ("room_type", "beds", "square_feet", "reviews_per_month"):
        a, b = both(column)
        measured[column] = level((a == b).cast("double"), 1.0)
    return pairs.select("a", "b", *[measured[name].alias(name) for name in LEVELS])


def _patterns(levels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different combinations of levels, -1 where missing, and how often each occurs."""
    rows = levels.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).toPandas()
    return rows[list(LEVELS)].fillna(-1).to_numpy(int), rows["n"].to_numpy(float)


def _shares(found: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """How often each level occurs where it is known; none is taken to be impossible."""
    counts = [np.array([weight[found[:, n] == level].sum() for level in range(size)]) + 0.5 for n, size in enumerate(LEVELS.values())]
    return [c / c.sum() for c in counts]


def learn_weights(levels: DataFrame, listings: DataFrame, rounds: int = 200) -> tuple[pd.DataFrame, float]:
    """What each level says for or against one flat, learned without known pairs, and the weight that all pairs start from.

    ``levels`` is the likeness of :func:`nearby_pairs`. Random pairs show how alike unrelated
    listings are. Expectation maximisation then tells how alike listings of one flat are, and how
    common they are among all pairs within reach. Weights are logarithms (base 2) of odds. Only counts
    of combinations of levels, of which there are at most a few thousand, reach the driver.
    """
    total = listings.count()
    drawn = listings.select("id", F.pmod(F.xxhash64("id"), F.lit(max(1, total // DRAWN_TOGETHER))).alias("_draw"))
    chance = drawn.withColumnRenamed("id", "a").join(drawn.withColumnRenamed("id", "b"), "_draw").where("a < b").select("a", "b")
    unrelated = _shares(*_patterns(likeness(chance, listings)))
    # Unrelated listings within reach spread evenly over the circle.
    unrelated[0] = np.diff(np.square((0.0, *DISTANCE_STEPS)))
    found, number = _patterns(levels)
    near = max(count_near(listings), number.sum()) + 1
    same, common = [np.array([0.8, *[0.2 / (size - 1)] * (size - 1)]) for size in LEVELS.values()], 0.5 * number.sum() / near + 1e-9
    for _ in range(rounds):
        weights = [np.append(np.log2(s / u), 0.0) for s, u in zip(same, unrelated)]
        start = math.log2(common / (1 - common))
        likely = number / (1 + np.exp2(-np.clip(start + sum(w[found[:, n]] for n, w in enumerate(weights)), -500, 500)))
        same, common = _shares(found, likely), min(max(likely.sum() / near, 1e-9), 0.5)
    table = [(name, level, float(same[n][level]), float(unrelated[n][level]), float(weights[n][level]))
             for n, (name, size) in enumerate(LEVELS.items()) for level in range(size)]
    return pd.DataFrame(table, columns=["likeness", "level", "same_flat", "unrelated", "weight"]), start


def same_flats(levels: DataFrame, weights: pd.DataFrame, start: float) -> DataFrame:
    """Listings that share their flat with another: (id, property_id), the smallest id of the flat.

    Pairs count as one flat when that is likelier than not; flats are joined over chains of pairs.
    """
    evidence = F.lit(start)
    for name, rows in weights.groupby("likeness"):
        values = F.array(*[F.lit(float(w)) for w in rows.sort_values("level")["weight"]])
        evidence = evidence + F.coalesce(F.get(values, F.col(name)), F.lit(0.0))
    rooted = connected_components(levels.where(evidence > 0).select("a", "b"))
    members = rooted.unionByName(rooted.select(F.col("root").alias("node"), "root").distinct())
    return members.select(F.col("node").alias("id"), F.col("root").alias("property_id"))
