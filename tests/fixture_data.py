"""A hand-checkable rental data set, made up for the tests.

Seven listings in two cities plus one blank city, an older scrape and an exact
repeat; reviews with a repeat and an orphan; a calendar with a repeat, a
conflict and an orphan; four neighbourhood features: a notched polygon with a
hole, a two-part multipolygon, a square that fills the hole, and a late
feature that overlaps the others.
"""

from __future__ import annotations

import datetime as dt
import json

from staylens.sources.schemas import CALENDAR_RAW, LABELS_RAW, LISTINGS_RAW, NEIGHBOURHOODS_RAW, REVIEWS_RAW
from staylens.sources.tables import RentalTables

T0 = dt.datetime(2016, 11, 2, 8, 0, 0)
T1 = dt.datetime(2016, 11, 3, 8, 0, 0)

LISTINGS = [
    (1, "Loft", 10, "Ann", "2", "Oak", "Entire home/apt", "$999.00", "1.40", "1.000", "1.000", "{TV}", "1", "", T0),
    (1, "Loft", 10, "Ann", "2", "Oak", "Entire home/apt", "$100.00", "1.40", "1.000", "1.000",
     '{TV,"Wireless Internet",Cat(s)}', "1", "", T1),
    (2, "Den", 10, "Ann", "2", " Oak ", "Entire home/apt", "$115.00", "0.70", "1.010", "1.000",
     '{TV,"Wireless Internet"}', "2", "300", T1),
    (3, "Villa", 11, "Bo", "1", "Oak", "Entire home/apt", "$1,200.00", "", "3.000", "2.000", "{TV}", "4", "", T1),
    (4, "Cot", 12, "Cy", "1", "Elm", "Private room", "$0.00", "2.10", "1.000", "6.000", "{}", "1", "", T1),
    (4, "Cot", 12, "Cy", "1", "Elm", "Private room", "$0.00", "2.10", "1.000", "6.000", "{}", "1", "", T1),
    (5, "Nook", 13, "Di", "", "Elm", "Private room", "$50.00", "", "", "", "{Kitchen}", "1", "", T1),
    (6, "Hut", 14, "Ed", "1", None, "Entire home/apt", "$80.00", "", "1.000", "1.005", "{tv}", "1", "", T1),
    (7, "Isle", 15, "Fay", "1", "Elm", "Shared room", "$60.00", "0.50", "10.5", "10.5", "", "1", "", T1),
]

D = dt.date(2016, 6, 1)
REVIEWS = [
    (1, 1, D, 100, "Pat", "Lovely"),
    (1, 1, D, 100, "Pat", "Lovely"),
    (2, 1, D, 100, "Pat", None),
    (3, 2, D, 100, "Pat", ""),
    (4, 6, D, 100, "Pat", "Fine\r\nreally"),
    (5, 1, D, 101, "Quin", "ok"),
    (6, 4, D, 101, "Quin", "ok"),
    (7, 3, D, 102, "Ray", "ok"),
    (8, 2, D, 103, "Sam", "ok"),
    (9, 99, D, 104, "Tam", "ok"),
]

N15, N16 = dt.date(2016, 12, 15), dt.date(2016, 12, 16)
CALENDAR = [
    (1, N15, "t", "$100.00"), (1, N16, "f", None), (1, N16, "f", None),
    (2, N15, "t", "$115.00"), (2, N16, "f", None),
    (3, N15, "f", None), (3, N15, "t", "$1,200.00"),
    (4, N15, "f", None), (5, N15, "f", None), (6, N15, "f", None), (99, N15, "f", None),
]

LABELS = [(1, "Inner"), (2, "Box"), (3, "Notch"), (4, ""), (5, "Box"), (4, ""), (42, "Box")]


def _polygon(*rings):
    return json.dumps({"type": "Polygon", "coordinates": [list(map(list, r)) for r in rings]})


NOTCH = [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4), (0, 0)]
HOLE = [(0.5, 0.5), (0.5, 1.5), (1.5, 1.5), (1.5, 0.5), (0.5, 0.5)]
BOX = [(5, 0), (7, 0), (7, 2), (5, 2), (5, 0)]
ISLAND = [(10, 10), (11, 10), (11, 11), (10, 11), (10, 10)]
INNER = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5)]
LATE = [(0, 0), (8, 0), (8, 2.5), (0, 2.5), (0, 0)]

NEIGHBOURHOODS = [
    (0, "Notch", "North", _polygon(NOTCH, HOLE)),
    (1, "Box", "North", json.dumps({"type": "MultiPolygon", "coordinates": [[list(map(list, BOX))], [list(map(list, ISLAND))]]})),
    (2, "Inner", None, _polygon(INNER)),
    (3, "Late", "South", _polygon(LATE)),
]


def fixture_tables(spark) -> RentalTables:
    return RentalTables(
        listings=spark.createDataFrame(LISTINGS, LISTINGS_RAW),
        reviews=spark.createDataFrame(REVIEWS, REVIEWS_RAW),
        calendar=spark.createDataFrame(CALENDAR, CALENDAR_RAW),
        labels=spark.createDataFrame(LABELS, LABELS_RAW),
        neighbourhoods=spark.createDataFrame(NEIGHBOURHOODS, NEIGHBOURHOODS_RAW),
    )
