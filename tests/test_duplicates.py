"""Flats listed more than once are found among rows made up for the test."""

from __future__ import annotations

import os
import random

from staylens import jobs

SCHEMA = ("id long, host_id long, name string, latitude double, longitude double, price double, amenities array<string>, "
          "room_type string, beds string, square_feet string, reviews_per_month double")
ITEMS = [f"item {n}" for n in range(30)]


def market(copies, seed=4):
    """Made-up flats, crowded around one square, of which the first ``copies`` are listed twice."""
    rng, rows = random.Random(seed), []
    for n in range(1, 401):
        name = " ".join(rng.choice(words) for words in (["Sunny", "Quiet", "Old", "Große"], ["loft", "flat", "room"], ["park", "lake", "hill"]))
        rows.append((n, n % 50, name if n % 40 else None, 50 + rng.gauss(0, 0.002), 8 + rng.gauss(0, 0.002), float(rng.randint(30, 300)),
                     sorted(rng.sample(ITEMS, rng.randint(5, 12))), rng.choice(["whole", "part"]), str(rng.randint(1, 4)), "",
                     rng.randint(1, 500) / 100))
    for n, host, name, lat, lon, price, items, room, beds, feet, rate in rows[:copies]:
        rows.append((1000 + n, host + 100, name and name.upper(), lat + 0.0001, lon, price * 1.05, items[1:], room, beds, feet, rate))
    return rows + [(2000, 1, None, None, 8.0, None, None, None, None, None, None), (2001, 1, "", 50.0, 8.0, None, None, None, None, None, None),
                   (2002, 1, "", 50.0, 8.0, 0.0, [], "", "", "", None)]


def test_flats_listed_twice_are_found_in_a_crowded_place(spark, scratch_dir):
    out = os.path.join(scratch_dir, "duplicates")
    found = jobs.duplicate_properties_run(spark, spark.createDataFrame(market(60), SCHEMA), out).collect()
    flats = {row["id"]: row["property_id"] for row in found}
    right = [n for n in range(1, 61) if flats.get(n) == flats.get(1000 + n) == n]
    assert len(right) >= 57 and len(flats) <= 2 * len(right) + 6
    assert not {2000, 2001, 2002} & set(flats)
    weights = {(r["likeness"], r["level"]): float(r["weight"]) for r in spark.read.option("header", True).csv(f"{out}/weights").collect()}
    assert weights["amenities", "0"] > weights["room_type", "0"] > 0 > weights["name", "2"]


def test_nothing_is_found_where_nothing_is_listed_twice(spark):
    listings = spark.createDataFrame(market(0), SCHEMA)
    assert jobs.duplicate_properties_run(spark, listings).count() <= 2
    assert jobs.duplicate_properties_run(spark, listings.limit(0)).collect() == []
