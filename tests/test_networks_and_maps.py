"""Link analysis of listings, borders of neighbourhoods and map tiles, against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import os
import math
import random

import numpy as np
import pytest

from compare import duckdb_views
from staylens import jobs
from staylens.plans import authority, borders, forecast, tiles
from staylens.sources.delimited import read_report
from table_folders import tables

K = math.radians(6371)


def exact_scores(ids, stays, follow=0.85):
    """The walk as a dense matrix, solved directly."""
    place, chances = {listing: n for n, listing in enumerate(ids)}, np.zeros((len(ids), len(ids)))
    trips = {}
    for listing, guest in stays:
        trips.setdefault(guest, set()).add(listing)
    linking = {i: [g for g, seen in trips.items() if i in seen and len(seen) > 1] for i in ids}
    for i in ids:
        for guest in linking[i]:
            for j in trips[guest] - {i}:
                chances[place[j], place[i]] += follow / len(linking[i]) / (len(trips[guest]) - 1)
    jumps = (1 - chances.sum(axis=0)) / len(ids)
    system = np.eye(len(ids)) - chances - jumps[None, :]
    system[0] = 1
    scores = np.linalg.solve(system, np.eye(len(ids))[0])
    return {i: (len(linking[i]), scores[place[i]]) for i in ids}


def test_authority_equals_the_dense_solution(spark):
    rng = random.Random(3)
    ids = list(range(1, 61))
    stays = {(rng.choice(ids[:45]), guest) for guest in range(70) for _ in range(rng.randint(1, 4))}
    stays |= {(i, 500) for i in ids[:50]} | {(7, guest) for guest in range(600, 700)}  # one guest everywhere, one full house
    guests = spark.createDataFrame(sorted(stays), "listing_id long, reviewer_id long")
    listings = spark.createDataFrame([(i,) for i in ids], "id long")
    found = authority.listing_authority(listings, authority.linking_stays(guests)).collect()
    expected = exact_scores(ids, stays)
    assert len(found) == len(ids) and math.isclose(sum(row["score"] for row in found), 1, rel_tol=1e-9)
    for row in found:
        guests_there, score = expected[row["id"]]
        assert row["linking_guests"] == guests_there
        assert math.isclose(row["score"], score, rel_tol=2e-5)


def test_authority_takes_few_steps_through_all_stays(spark, monkeypatch):
    rng, folders, fresh = random.Random(5), [], authority.fresh_folder
    stays = sorted({(rng.randrange(40), guest) for guest in range(400) for _ in range(4)})
    monkeypatch.setattr(authority, "fresh_folder", lambda *args: folders.append(fresh(*args)) or folders[-1])
    guests = spark.createDataFrame(stays, "listing_id long, reviewer_id long")
    listings = spark.range(40)
    found = authority.listing_authority(listings, authority.linking_stays(guests)).collect()
    expected = exact_scores(range(40), stays)
    assert all(math.isclose(row["score"], expected[row["id"]][1], rel_tol=2e-5) for row in found)
    assert len(folders) <= 10  # each step writes one


def test_authority_without_shared_guests_is_even(spark):
    listings = spark.createDataFrame([(1,), (2,)], "id long")
    guests = spark.createDataFrame([(1, 10), (2, 11)], "listing_id long, reviewer_id long")
    scores = authority.listing_authority(listings, authority.linking_stays(guests)).collect()
    assert [(row["linking_guests"], row["score"]) for row in scores] == [(0, 0.5), (0, 0.5)]
    assert authority.listing_authority(listings.limit(0), authority.linking_stays(guests.limit(0))).collect() == []


def features(spark, shapes):
    rows = [(n, str(n), None, json.dumps({"type": "Polygon", "coordinates": rings})) for n, rings in enumerate(shapes)]
    return spark.createDataFrame(rows, "feature_idx int, neighbourhood string, neighbourhood_group string, geometry string")


def box(west, south, east, north):
    return [[x / K, y / K] for x, y in ((west, south), (east, south), (east, north), (west, north), (west, south))]


def sampled_border(a, b, reach, step=0.002):
    """Length of a's border in or near b, read off at points every few metres."""
    east, km = K * math.cos(math.radians(min(y for ring in a for _, y in ring))), 0.0
    edges = [[(p[0] * east, p[1] * K, q[0] * east, q[1] * K) for ring in shape for p, q in zip(ring, ring[1:] + ring[:1])]
             for shape in (a, b)]
    for x1, y1, x2, y2 in edges[0]:
        length = math.hypot(x2 - x1, y2 - y1)
        count = max(1, round(length / step))
        for n in range(count):
            x, y = x1 + (x2 - x1) * (n + 0.5) / count, y1 + (y2 - y1) * (n + 0.5) / count
            inside, near = False, False
            for u1, v1, u2, v2 in edges[1]:
                du, dv = u2 - u1, v2 - v1
                t = min(1, max(0, ((x - u1) * du + (y - v1) * dv) / (du * du + dv * dv))) if du or dv else 0
                near = near or math.hypot(u1 + t * du - x, v1 + t * dv - y) <= reach
                inside ^= (u1 > x) != (u2 > x) and y < dv * (x - u1) / (du or 1) + v1
            km += (near or inside) * length / count
    return km


def test_borders_of_boxes_have_known_lengths(spark):
    # Beside each other with a gap of 0.1 km, one box inside another, and one far away.
    shapes = [[box(0, 0, 3, 2)], [box(3.1, 0, 5, 2)], [box(1, 0.9, 1.2, 1.1)], [box(50, 50, 51, 51)]]
    found = {(r["feature_idx"], r["other_idx"]): r for r in borders.neighbourhood_borders(features(spark, shapes)).collect()}
    assert set(found) == {(0, 1), (1, 0), (2, 0)}
    assert math.isclose(found[0, 1]["border_km"], 2 + 2 * 0.1, rel_tol=1e-6)
    assert math.isclose(found[0, 1]["border_share"], 2.2 / 10, rel_tol=1e-6)
    assert math.isclose(found[2, 0]["border_share"], 1, rel_tol=1e-6)


def test_borders_equal_those_read_off_point_by_point(spark):
    rng = random.Random(8)

    def star(x, y):
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(9))
        return [[(x + rng.uniform(0.4, 1.6) * math.cos(t)) / K, 45 + (y + rng.uniform(0.4, 1.6) * math.sin(t)) / K] for t in turns]

    shapes = [[star(x * 2, y * 2)] for x in range(3) for y in range(2)]
    shapes[0].append([[x, y + 45] for x, y in box(-0.1, -0.1, 0.1, 0.1)])
    found = {(r["feature_idx"], r["other_idx"]): r["border_km"] for r in borders.neighbourhood_borders(features(spark, shapes)).collect()}
    for a in range(len(shapes)):
        for b in range(len(shapes)):
            if a != b:
                assert found.get((a, b), 0) == pytest.approx(sampled_border(shapes[a], shapes[b], 0.2), abs=0.02)


def test_tiles_add_up_over_all_zoom_levels(spark):
    rng = random.Random(1)
    rows = [(rng.uniform(-90, 90), rng.uniform(-180, 180), float(n % 3)) for n in range(300)] + [(None, 1.0, 5.0), (85.0, -180.0, None), (0.0, 180.0, 1.0)]
    listings = spark.createDataFrame(rows, "latitude double, longitude double, price double")
    on_map = sum(1 for lat, lon, _ in rows if lat is not None and abs(lat) <= 85 and lon < 180)
    found = tiles.price_map_tiles(listings, (0, 4)).collect()
    for zoom in range(5):
        assert sum(r["listings"] for r in found if r["zoom"] == zoom) == on_map
    (world,) = [r for r in found if r["zoom"] == 0]
    assert (world["tile_x"], world["tile_y"]) == (0, 0) and world["avg_price"] == pytest.approx(1.5, abs=0.2)
    assert all(0 <= r["tile_x"] < 2 ** r["zoom"] and 0 <= r["tile_y"] < 2 ** r["zoom"] for r in found)


def test_forecast_follows_listing_and_weekday_but_never_the_future(spark):
    first = dt.date(2016, 12, 5)
    rows = [(listing, first + dt.timedelta(n), (n * 3 + listing) % 10 < busy or n % 7 == 5, 1.0)
            for listing, busy in ((1, 1), (2, 5), (3, 7)) for n in range(28)]
    coming = [(listing, dt.date(2017, 1, day), None, None) for listing in (1, 2, 3, 9) for day in (2, 7)]
    schema, cut_off = "listing_id long, date date, booked boolean, price double", dt.date(2017, 1, 1)
    results = []
    for booked in (None, True):
        nights = spark.createDataFrame(rows[:84] + [(*row[:2], booked, 5.0) for row in coming], schema).where("date < '2017-01-01' OR date > '2017-01-01'")
        results.append({(r[0], r[1].day): r[2] for r in forecast.occupancy_forecast(nights, cut_off).collect()})
    assert results[0] == results[1] and len(results[0]) == 8
    chances = results[0]
    assert chances[1, 2] < chances[9, 2] < chances[3, 2]
    assert all(chances[listing, 7] > chances[listing, 2] for listing in (1, 2, 3, 9))
    unknown = spark.createDataFrame(coming, schema)
    assert {r[2] for r in forecast.occupancy_forecast(unknown, cut_off).collect()} == {0.5}


def test_jobs_write_forecast_errors_and_map_extracts(spark, scratch_dir):
    out = os.path.join(scratch_dir, "forecast")
    jobs.occupancy_forecast_run(spark, tables("sf0.01"), out)
    (errors,) = spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/errors").collect()
    assert errors["nights"] > 1000 and errors["forecast_error"] < 0.8 * errors["plain_error"]
    out = os.path.join(scratch_dir, "tiles")
    found = jobs.price_map_tiles_run(spark, tables("sf0.001"), out)
    for zoom in (6, 16):
        extract = read_report(spark, f"{out}/zoom_{zoom}.tsv", found.schema, sep="\t")
        assert sorted(extract.collect()) == sorted(found.where(f"zoom = {zoom}").collect())


def test_tiles_equal_reference_sql(spark):
    folder = tables("sf0.01")
    found = sorted(map(tuple, jobs.price_map_tiles_run(spark, folder).collect()), key=lambda row: row[:3])
    expected = sorted(duckdb_views(folder).execute(tiles.PRICE_MAP_TILES_SQL).fetchall(), key=lambda row: row[:3])
    assert [row[:4] for row in found] == [row[:4] for row in expected]
    # Means of coordinates depend on the order of adding in their last digits.
    for ours, theirs in zip(found, expected):
        assert ours[4:] == pytest.approx(theirs[4:], rel=1e-12)
