"""Golden results on the hand-checkable fixture, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixture_data import fixture_tables
from staylens.plans import  ingest, market, neighbourhoods, recommend


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def current(t):
    return ingest.current_listings(t.listings).cache()


def as_dict(df, key="city", value=None):
    value = value or [c for c in df.columns if c != key][0]
    return {r[key]: r[value] for r in df.collect()}


def test_current_listings_keep_newest_scrape(current):
    rows = {r.id: r for r in current.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[1].price == Decimal("100.00")
    assert rows[2].city == "Oak" and rows[6].city == ""
    assert rows[3].price == Decimal("1200.00") and rows[3].reviews_per_month is None
    assert rows[5].latitude is None and rows[5].host_listings_count is None
    assert rows[1].amenities == ["cats", "tv", "wireless internet"]
    assert rows[4].amenities == [] and rows[7].amenities == []


def test_city_reports(current):
    assert current.transform(market.city_count).first().cities == 2
    assert {r.city for r in market.city_names(current).collect()} == {"Oak", "Elm"}
    assert {r.city for r in market.city_names(current, drop_blank=False).collect()} == {"Oak", "Elm", ""}
    prices = market.avg_price_by_city(current).collect()
    assert [(r.city, r.avg_price) for r in prices] == [("Oak", 471.67), ("", 80.0), ("Elm", 55.0)]
    assert as_dict(market.avg_price_by_city(current, positive_only=False))["Elm"] == 36.67
    assert as_dict(market.avg_reviews_by_city(current)) == {"Oak": 1.05, "Elm": 1.3, "": None}
    assert as_dict(market.nights_booked_by_city(current)) == {"Oak": 108.0, "Elm": 133.71, "": None}
    assert as_dict(market.annual_spend_by_city(current)) == {"Oak": 50940.0, "Elm": 4902.86, "": None}
    rooms = {(r.city, r.room_type): r.avg_price for r in market.avg_price_by_city_room(current).collect()}
    assert rooms[("Oak", "Entire home/apt")] == pytest.approx(1415 / 3)
    assert rooms[("Elm", "Private room")] == 50.0


def test_host_metrics(current):
    assert market.listings_per_host(current).first()[0] == 1.17
    assert market.multi_listing_host_pct(current).first()[0] == 16.67
    assert market.multi_listing_host_pct_by_rows(current).first()[0] == 16.67
    assert [tuple(r) for r in market.multi_listing_hosts(current).collect()] == [(10, 2.0)]
    mismatch = {r.host_id: (r.listings, r.declared) for r in market.host_listing_count_mismatch(current).collect()}
    assert mismatch == {13: (1, None)}


def test_neighbourhood_assignment(t, current):
    hits = {(r.id, r.neighbourhood) for r in neighbourhoods.listing_polygon_hits(current, t.neighbourhoods).collect()}
    assert hits == {(1, "Inner"), (1, "Late"), (2, "Inner"), (2, "Late"), (6, "Inner"), (6, "Late"),
                    (4, "Box"), (4, "Late"), (7, "Box")}
    assigned = as_dict(neighbourhoods.assign_neighbourhood(current, t.neighbourhoods), "id", "neighbourhood")
    assert assigned == {1: "Inner", 2: "Inner", 6: "Inner", 4: "Box", 7: "Box"}
    unassigned = [r.id for r in neighbourhoods.unassigned_listings(current, t.neighbourhoods).collect()]
    assert unassigned == [3]


def test_assignment_accuracy(t, current):
    assigned = neighbourhoods.assign_neighbourhood(current, t.neighbourhoods)
    comparison = neighbourhoods.label_assignment_comparison(t.labels, current, assigned)
    outcomes = sorted((r.id, r.outcome) for r in comparison.collect())
    assert outcomes == [(1, "match"), (2, "mismatch"), (3, "unassigned"), (4, "new"), (4, "new"), (5, "unassigned")]
    accuracy = neighbourhoods.assignment_accuracy(comparison).first().asDict()
    assert accuracy == {"total": 6, "assigned": 3, "matched": 1, "match_pct": 16, "newly_labelled": 2}


def test_shapes(t):
    summary = {r.feature_idx: r for r in ingest.neighbourhood_summary(t.neighbourhoods).collect()}
    assert (summary[0].geometry_type, summary[0].parts, summary[0].rings, summary[0].positions) == ("Polygon", 1, 2, 11)
    assert (summary[1].geometry_type, summary[1].parts, summary[1].rings) == ("MultiPolygon", 2, 2)
    assert (summary[1].min_lon, summary[1].max_lat) == (5.0, 11.0)
    rings = {(r.feature_idx, r.part, r.ring): r for r in ingest.neighbourhood_rings(t.neighbourhoods).collect()}
    assert rings[(0, 0, 1)].hole and rings[(0, 0, 1)].area == pytest.approx(1.0) and rings[(0, 0, 1)].clockwise
    assert not rings[(0, 0, 0)].clockwise and rings[(0, 0, 0)].area == pytest.approx(12.0)


def test_recommender(t, current):
    top = recommend.alternative_listings(current, 1, 15, 2, 20).collect()
    assert [(r.listing_id, r.common_amenities, r.rank) for r in top] == [(2, 2, 1), (6, 1, 2)]
    assert top[0].distance == pytest.approx(1.1119, abs=1e-3) and top[1].distance == pytest.approx(0.5559, abs=1e-3)
    with_self = recommend.alternative_listings(current, 1, 15, 2, 20, exclude_self=False).collect()
    assert [(r.listing_id, r.common_amenities, r.distance) for r in with_self][0] == (1, 3, 0.0)
    free = recommend.alternative_listings(current, 1, 15, 2, 20, calendar=t.calendar, date="2016-12-15").collect()
    assert [r.listing_id for r in free] == [2]
    assert recommend.alternatives_map_extract(current, 1, 15, 2).count() == 2
    assert recommend.alternatives_map_extract(current, 1, 14.99, 2).count() == 1
    with pytest.raises(recommend.UnknownListingError):
        recommend.alternative_listings(current, 12345)


def test_anchor_without_coordinates_or_price(t, current):
    assert recommend.alternative_listings(current, 5, 15, 2, 20).count() == 0
    assert recommend.listing_distances_from_anchor(current, 5).count() == 0
    anchor = recommend.anchor_map_extract(current, 5).first()
    assert anchor.latitude is None and anchor.price == Decimal("50.00")
    # A zero-priced anchor only finds free listings of its room type, and here there are none.
    assert recommend.alternative_listings(current, 4, 15, 500, 20).count() == 0


def test_all_anchor_alternatives_match_single_anchor_search(current):
    every = {(r.anchor_id, r.listing_id): r.rank for r in recommend.alternatives_for_all_listings(current, 15, 2, 5).collect()}
    for anchor in (1, 2, 6):
        single = recommend.alternative_listings(current, anchor, 15, 2, 5).collect()
        assert {(anchor, r.listing_id): r.rank for r in single} == {k: v for k, v in every.items() if k[0] == anchor}


def test_alternatives_for_chosen_anchors(spark, current):
    ids = spark.createDataFrame([(1,), (6,), (404,)], "id bigint")
    chosen = {(r.anchor_id, r.listing_id, r.rank) for r in recommend.alternatives_for_all_listings(current, 15, 2, 5, ids).collect()}
    every = {(r.anchor_id, r.listing_id, r.rank) for r in recommend.alternatives_for_all_listings(current, 15, 2, 5).collect()}
    assert chosen == {row for row in every if row[0] in (1, 6)} and chosen
