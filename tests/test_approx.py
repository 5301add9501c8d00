"""Sketch estimates stay within 5 percent of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_folders import tables
from staylens import queries
from staylens.plans import ingest


def test_price_quantiles_within_rank_error(spark):
    import math

    folder = tables("sf0.1")
    current = ingest.current_listings(queries._tables(spark, folder).listings)
    prices = {}
    for r in current.where(F.col("price") > 0).select("city", "room_type", "price").collect():
        prices.setdefault((r.city, r.room_type), []).append(float(r.price))
    rows = {(r.city, r.room_type): r for r in queries.price_quantiles_by_city(spark, folder).collect()}
    assert rows.keys() == prices.keys()
    for key, values in prices.items():
        values.sort()
        n = len(values)
        assert rows[key].listings == n
        for q, got in ((0.25, rows[key].p25), (0.5, rows[key].median), (0.75, rows[key].p75)):
            target = max(0, math.ceil(q * n) - 1)
            slack = math.ceil(n / 10_000) + 1
            allowed = values[max(0, target - slack):min(n, target + slack + 1)]
            assert min(allowed) <= got <= max(allowed), (key, q)
