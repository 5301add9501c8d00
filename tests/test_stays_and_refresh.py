"""Shared guests, price quartiles and the refresh of typed tables, on hand-worked rows and real tables."""

from __future__ import annotations

import os
import uuid

import pytest

from compare import diff
from table_folders import tables
from staylens import jobs, queries


def test_neighbourhood_quartiles_lie_within_the_rank_error(spark):
    folder = tables("sf0.1")
    prices: dict[int, list] = {}
    for feature, price in queries._assignments(spark, folder, "price").where("price > 0").select(
        "feature_idx", "price"
    ).collect():
        prices.setdefault(feature, []).append(price)
    rows = queries.neighbourhood_price_quantiles(spark, folder).collect()
    assert {r.feature_idx: r.listings for r in rows} == {f: len(p) for f, p in prices.items()}
    for row in rows:
        own = prices[row.feature_idx]
        for level, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert value in own
            assert sum(p < value for p in own) / len(own) <= level + 0.02
            assert sum(p <= value for p in own) / len(own) >= level - 0.02


@pytest.mark.parametrize("name", ["avg_price_by_neighbourhood", "neighbourhood_demand", "amenities_by_neighbourhood"])
def test_neighbourhood_reports_scan_listings_once(spark, name):
    plan = getattr(queries, name)(spark, tables("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("last_scraped") and plan.count("Relation [") == 2  # listings and polygons
