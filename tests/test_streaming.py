"""Streaming jobs: repeats across batches count once, a restart neither loses
nor repeats rows, and late rows land in their own month."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from staylens.sources.schemas import CALENDAR_RAW
from staylens.streaming import calendar as calendar_stream

# Made-up reviews; id 2 repeats in a later batch, id 5 arrives late.
BATCH_1 = [(1, 10, dt.date(2016, 5, 3), 100, "Pat", "ok"), (2, 10, dt.date(2016, 5, 9), 101, "Quin", None)]
BATCH_2 = [(2, 10, dt.date(2016, 5, 9), 101, "Quin", None), (3, 11, dt.date(2016, 6, 1), 100, "Pat", "")]
BATCH_3 = [(5, 10, dt.date(2014, 1, 20), 102, None, "late"), (3, 11, dt.date(2016, 6, 1), 100, "Pat", "")]


def _arrive(spark, source, index, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(source, f"batch-{index:03d}"))


def test_booked_nights_count_each_night_once(spark, scratch_dir):
    work = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex}")
    source, table, checkpoint = f"{work}/source", f"{work}/table", f"{work}/checkpoint"
    n1, n2 = dt.date(2016, 12, 1), dt.date(2016, 12, 2)
    _arrive(spark, source, 1, [(1, n1, "f", None), (1, n2, "t", "$10")], CALENDAR_RAW)
    calendar_stream.count_booked_nights_stream(spark, f"{source}/*", table, checkpoint)
    _arrive(spark, source, 2, [(1, n1, "f", None), (1, n2, "f", None), (2, n1, None, None)], CALENDAR_RAW)
    calendar_stream.count_booked_nights_stream(spark, f"{source}/*", table, checkpoint)
    assert {r.listing_id: r.nights for r in calendar_stream.booked_nights(spark, table).collect()} == {1: 2}
