"""Keyed upserts and exact rounding."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions.numeric import floor_percent, round_ratio

SCHEMA = "id bigint, price string, last_scraped timestamp"
T = [dt.datetime(2016, 11, d) for d in (1, 2, 3)]


def exact(num: int, den: int) -> float:
    q = (Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    cases = pairs + [(1005, 1000), (-1005, 1000), (5, 1000), (-5, 1000), (1, 3)]
    df = spark.createDataFrame(cases, "num bigint, den bigint")
    got = [r.v for r in df.select(round_ratio(F.col("num").cast("decimal(20,0)"), F.col("den")).alias("v")).collect()]
    assert got == [exact(n, d) for n, d in cases]


def test_zero_denominator_gives_null(spark):
    df = spark.createDataFrame([(3, 0)], "num bigint, den bigint")
    row = df.select(round_ratio(F.col("num"), F.col("den")).alias("r"), floor_percent(F.col("num"), F.col("den")).alias("p")).first()
    assert row.r is None and row.p is None
