"""Comparable prices, expected prices, prices at stays and nearest borders on planted rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from staylens import jobs, queries
from staylens.operators.nearest import nearest_edges
from staylens.plans import comparables, ingest, pricing
from staylens.sources.delimited import read_report
from table_folders import tables


def haversine(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def crowded(spark):
    """A dense town, one building, both sides of the date line, a pole and the equator."""
    rng = random.Random(5)
    places = [(48.2 + rng.gauss(0, 0.006), 16.3 + rng.gauss(0, 0.009)) for _ in range(500)] + [(48.2, 16.31)] * 150
    places += [(rng.uniform(-0.01, 0.01), rng.choice([-1, 1]) * rng.uniform(179.99, 180)) for _ in range(80)]
    places += [(89.995 + rng.uniform(0, 0.004), rng.uniform(-180, 180)) for _ in range(60)]
    rows = [(n, rng.choice(["a", "a", "b", None]), float(rng.randint(1, 9) * 10), *place) for n, place in enumerate(places)]
    return rows, spark.createDataFrame(rows, "id long, room_type string, price double, latitude double, longitude double").withColumn(
        "price", F.col("price").cast("decimal(12,2)"))


@pytest.mark.parametrize("leaf_size", [1, 8, 10_000])
def test_medians_equal_those_of_all_pairs(crowded, leaf_size):
    rows, listings = crowded
    found = {row["id"]: row for row in comparables.comparable_prices(listings, 1.0, leaf_size).collect()}
    assert len(found) == len(rows)
    for n, room, price, *place in rows:
        near = [p for m, other, p, *at in rows if m != n and room and other == room and haversine(place, at) <= 1]
        assert found[n]["comparables"] == len(near)
        assert found[n]["median_price"] == (statistics.median(near) if near else None)
        assert found[n]["ratio"] == (pytest.approx(price / statistics.median(near)) if near else None)


def test_leaves_in_a_crowded_place_are_compared_whole(spark):
    # Twice the listings in one place must not bring four times the single distances.
    def compared(n):
        rng = random.Random(n)
        rows = [(i, "a", 48.2 + rng.uniform(0, 0.015), 16.3 + rng.uniform(0, 0.02)) for i in range(n)]
        frame = spark.createDataFrame(rows, "id long, room_type string, latitude double, longitude double").withColumn("price", F.lit(1))
        points = comparables._in_leaves(frame, 1.0, 16).cache()
        sizes = points.groupBy("leaf").count()
        cut = comparables._leaf_pairs(points, 1.0).where("NOT whole").join(sizes, "leaf")
        return cut.join(sizes.toDF("other", "others"), "other").agg(F.sum(F.col("count") * F.col("others"))).first()[0]

    assert compared(4000) < 3.2 * compared(2000)


def test_expected_prices_ignore_the_own_price(spark):
    current = ingest.current_listings(queries._tables(spark, tables("sf0.1")).listings).where("price > 0")
    model = pricing.learn_prices(current)
    before = {row["id"]: row["expected_price"] for row in pricing.expected_prices(current, model).collect()}
    assert len(before) == current.count() and all(price > 0 for price in before.values())
    changed = current.withColumn("price", F.when(F.col("id") == min(before), 4999).otherwise(F.col("price")).cast("decimal(12,2)"))
    after = {row["id"]: row["expected_price"] for row in pricing.expected_prices(changed, pricing.learn_prices(changed)).collect()}
    assert after[min(before)] == pytest.approx(before[min(before)], rel=1e-9)
    assert sum(after[n] != pytest.approx(before[n], rel=1e-9) for n in before) > len(before) / 2


def test_price_model_job_reports_its_error(spark, scratch_dir):
    out = os.path.join(scratch_dir, "price-model")
    rows = jobs.price_model_run(spark, tables("sf0.1"), out)
    errors = read_report(spark, f"{out}/errors", pricing.price_errors(rows.withColumn("room_type", F.lit("x"))).schema).first()
    assert errors["listings"] == rows.count() >= 1000
    assert errors["mean_error"] <= 1.05 * errors["plain_guess_error"]
    assert pricing.learn_prices(ingest.current_listings(queries._tables(spark, tables("sf0.1")).listings.limit(0)))


def test_price_model_learns_what_rooms_cost(spark):
    rows = [(n, "a" if n % 2 else "b", 100 if n % 2 else 20, "x") for n in range(400)]
    listings = spark.createDataFrame(rows, "id long, room_type string, price int, city string").selectExpr(
        "id", "room_type", "CAST(price AS decimal(12,2)) AS price", "city", "NULL AS beds", "CAST(NULL AS double) AS host_listings_count",
        "CAST(NULL AS array<string>) AS amenities", "CAST(NULL AS string) AS square_feet")
    for row in pricing.expected_prices(listings, pricing.learn_prices(listings)).collect():
        assert row["expected_price"] == pytest.approx(float(row["price"]), rel=0.05)


def test_price_at_stay_on_hand_worked_rows(spark):
    day = dt.date
    history = spark.createDataFrame(
        [(1, day(2015, 1, 1), "$100.00"), (1, day(2015, 1, 1), "$120.00"), (1, day(2015, 3, 1), ""), (1, day(2015, 4, 1), "$0.00")],
        "listing_id long, scraped_on date, price string")
    listings = spark.createDataFrame(
        [(1, dt.datetime(2016, 1, 1, 23, 59), "$80.00"), (2, dt.datetime(2016, 1, 1), None)], "id long, last_scraped timestamp, price string")
    reviews = spark.createDataFrame(
        [(10, 1, day(2014, 1, 1), 5), (11, 1, day(2015, 3, 31), 5), (11, 1, day(2015, 3, 31), 5), (12, 1, day(2015, 4, 1), 5),
         (13, 1, day(2016, 5, 1), 5), (14, 2, day(2016, 5, 1), 5), (15, 3, day(2016, 5, 1), 5)],
        "id long, listing_id long, date date, reviewer_id long")
    found = {row["id"]: (row["priced_on"], row["price"]) for row in pricing.price_at_stay(reviews, history, listings).collect()}
    assert found == {
        10: (day(2015, 1, 1), 120), 11: (day(2015, 1, 1), 120), 12: (day(2015, 4, 1), 0), 13: (day(2016, 1, 1), 80),
        14: (None, None), 15: (None, None)}
    plan = pricing.price_at_stay(reviews, history, listings)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan  # no task holds the prices of all listings


def test_nearest_edge_is_found_at_any_distance(spark):
    rng = random.Random(2)
    edges = [(n, "x", *(rng.uniform(-1, 1) * 10 ** rng.randint(-2, 1) for _ in range(4))) for n in range(40)]
    frame = spark.createDataFrame(edges, "rank int, name string, lon1 double, lat1 double, lon2 double, lat2 double").select(
        "rank", "name", F.struct("lon1", "lat1", "lon2", "lat2").alias("edge"))
    points = [(n, rng.uniform(-180, 180), rng.uniform(-90, 90)) if n % 3 else (n, rng.uniform(-2, 2), rng.uniform(-2, 2)) for n in range(60)]
    points += [(100, 0.0, 90.0), (101, 0.0, 90.0)]
    found = nearest_edges(spark.createDataFrame(points, "id int, longitude double, latitude double"), frame, "rank").collect()
    assert len(found) == len(points)

    def distance(edge, lon, lat):
        k = math.radians(6371)
        x1, x2 = ((edge[at] - lon) * k * math.cos(math.radians(lat)) for at in (2, 4))
        y1, y2 = ((edge[at] - lat) * k for at in (3, 5))
        share = min(1, max(0, -(x1 * (x2 - x1) + y1 * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2)))
        return math.hypot(x1 + share * (x2 - x1), y1 + share * (y2 - y1))

    for row in found:
        assert row["distance_km"] == pytest.approx(min(distance(edge, row["longitude"], row["latitude"]) for edge in edges), rel=1e-6)
        assert distance(edges[row["rank"]], row["longitude"], row["latitude"]) == pytest.approx(row["distance_km"], rel=1e-6)
