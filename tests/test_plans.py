"""Plan shapes that matter at scale: no Python in the hot path, no cartesian
products, pushed-down filters, one scan for the profile, and partial top-k
limits ahead of every shuffle."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from table_folders import tables
from staylens import queries
from staylens.plans import comparables, recommend
SKIP = {"ingest_run", "rental_reports_run", "neighbourhood_assignment_run", "amenities_by_neighbourhood_run", "alternatives_run"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return tables("sf0.01")


def test_single_anchor_search_is_one_scan_with_a_map_side_top_n(spark, folder):
    text = plan(queries.alternative_listings(spark, folder))
    assert "TakeOrderedAndProject" in text
    assert not any(join in text for join in ("HashJoin", "SortMergeJoin", "NestedLoopJoin"))
    assert text.count("FileScan parquet") == 1


@pytest.mark.parametrize("name, module, limit", [
    ("comparable_prices", comparables, "DISTANCES_PER_TASK"), ("alternatives_for_all_listings", recommend, "PAIRS_PER_TASK")])
def test_tasks_grow_with_the_pairs_of_crowded_places(spark, folder, monkeypatch, name, module, limit):
    expected = getattr(queries, name)(spark, folder).collect()
    monkeypatch.setattr(module, limit, 10)
    found = getattr(queries, name)(spark, folder)
    assert max(map(int, re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan(found)))) > 1
    assert sorted(found.collect()) == sorted(expected)


def test_tasks_rank_about_equally_many_pairs_of_a_crowded_place(spark, monkeypatch):
    ranked, rank = [], recommend.top_n_per_group
    monkeypatch.setattr(recommend, "PAIRS_PER_TASK", 400)
    monkeypatch.setattr(recommend, "top_n_per_group", lambda pairs, *args: ranked.append(pairs) or rank(pairs, *args))
    flats = spark.range(120).selectExpr(
        "id", "'flat' AS room_type", "100.00BD AS price", "52.0D AS latitude", "4.0D AS longitude", "array('wifi') AS amenities")
    assert recommend.alternatives_for_all_listings(flats).count() == 120 * 5
    tasks = [row["count"] for row in ranked[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 120 * 119
    assert max(tasks) < 2 * 400
