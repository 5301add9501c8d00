"""Readers and writers: unquoted exports, report files, GeoJSON geometry."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from staylens.plans.ingest import neighbourhood_summary
from staylens.sources.delimited import read_delimited_text, read_report, write_report


def fresh(scratch_dir, name):
    return os.path.join(scratch_dir, f"{name}-{uuid.uuid4().hex}")


def test_unquoted_export_keeps_every_field(spark, scratch_dir):
    # Made-up export lines: an unbalanced quote, blank fields, padding, a
    # backslash, and header lines repeated inside the file.
    path = fresh(scratch_dir, "export")
    os.makedirs(path)
    lines = [
        "id\tname\tcity",
        '1\t"Sunny\tOak',
        "2\t\t  Elm  ",
        "id\tname\tcity",
        "3\tback\\slash\t",
        "",
        "2\t\t  Elm  ",
        "4\tshort",
        "5\tlong\tAsh\textra",
    ]
    with open(os.path.join(path, "part-0.tsv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = sorted(tuple(r) for r in read_delimited_text(spark, path).collect())
    assert rows == [
        ("1", '"Sunny', "Oak"), ("2", "", "  Elm  "), ("2", "", "  Elm  "), ("3", "back\\slash", ""),
        ("4", "short", ""), ("5", "long", "Ash\textra"),
    ]


def test_report_round_trip_with_commas_quotes_and_breaks(spark, scratch_dir):
    schema = StructType([StructField("listings_id", StringType()), StructField("neighbourhood", StringType())])
    values = [("1", 'Old Town, "East"'), ("2", "Line\nbreak"), ("3", ""), ("4", None), ("5", "  Elm ")]
    df = spark.createDataFrame(values, schema)
    path = fresh(scratch_dir, "report")
    write_report(df, path)
    assert sorted(tuple(r) for r in read_report(spark, path, schema).collect()) == values
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    with pytest.raises(Exception):
        write_report(df, path)


def test_geojson_polygon_and_multipolygon(spark):
    geometries = [
        (0, "A", None, '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]],[[0.2,0.1],[0.8,0.1],[0.8,0.5],[0.2,0.1]]]}'),
        (1, "B", "G", '{"type":"MultiPolygon","coordinates":[[[[0,0],[2,0],[2,2],[0,0]]],[[[5,5],[6,5],[6,7],[5,5]]]]}'),
        (2, "C", "G", '{"type":"Point","coordinates":[1,2]}'),
    ]
    df = spark.createDataFrame(geometries, "feature_idx int, neighbourhood string, neighbourhood_group string, geometry string")
    rows = {r.feature_idx: r for r in neighbourhood_summary(df).collect()}
    assert (rows[0].parts, rows[0].rings, rows[0].positions) == (1, 2, 8)
    assert (rows[1].parts, rows[1].rings, rows[1].positions, rows[1].max_lat) == (2, 2, 8, 7.0)
    assert rows[2].parts is None or rows[2].parts == -1


def test_geojson_collection_reader(spark, scratch_dir):
    from staylens.sources.geojson import read_geojson_features

    # A made-up two-feature collection: a polygon with a hole and a two-part multipolygon.
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"neighbourhood": "A", "neighbourhood_group": None},
             "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 0]], [[1, 0.5], [3, 0.5], [3, 2], [1, 0.5]]]}},
            {"type": "Feature", "properties": {"neighbourhood": "B", "neighbourhood_group": "G"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[5, 0], [6, 0], [6, 1], [5, 0]]], [[[8, 8], [9, 8], [9, 9], [8, 8]]]]}},
        ],
    }
    import json

    path = fresh(scratch_dir, "geojson")
    os.makedirs(path)
    with open(os.path.join(path, "neighbourhoods.geojson"), "w", encoding="utf-8") as f:
        json.dump(doc, f, indent=2)
    features = read_geojson_features(spark, path)
    rows = {r.feature_idx: r for r in neighbourhood_summary(features).collect()}
    assert (rows[0].neighbourhood, rows[0].geometry_type, rows[0].rings, rows[0].positions) == ("A", "Polygon", 2, 8)
    assert (rows[1].neighbourhood_group, rows[1].parts, rows[1].max_lon) == ("G", 2, 9.0)


def test_views_for_sql(spark):
    from fixture_data import fixture_tables

    fixture_tables(spark).register_views()
    assert spark.sql("SELECT count(*) FROM current_listings").first()[0] == 7
    assert spark.sql("SELECT count(DISTINCT id) FROM listings").first()[0] == 7


def test_listing_sample_keeps_tables_consistent(spark):
    from pyspark.sql import functions as F

    from table_folders import tables
    from staylens.sources.tables import RentalTables

    full = RentalTables.read(spark, tables("sf0.01"))
    part = full.sampled(0.3, seed=7)
    ids = [r.id for r in part.listings.select("id").distinct().collect()]
    assert 0 < len(ids) < full.listings.select("id").distinct().count()
    kept = F.col("listing_id").isin(ids)
    assert part.reviews.where(kept).count() == full.reviews.where(kept).count()
    assert part.calendar.where(kept).count() == full.calendar.where(kept).count()
    listed = full.listings.select(F.col("id").alias("listing_id"))
    assert part.reviews.where(~kept).join(listed, "listing_id", "left_semi").count() == 0
    assert {r.id for r in full.sampled(0.3, seed=7).listings.select("id").distinct().collect()} == set(ids)
    assert full.sampled(1.0).listings.count() == full.listings.count()
    assert full.sampled(0.0).listings.count() == 0


def test_parallel_report_reads_back_whole(spark, scratch_dir):
    schema = StructType([StructField("listings_id", StringType()), StructField("neighbourhood", StringType())])
    df = spark.createDataFrame([(str(i), f"Name, {i}") for i in range(50)], schema).repartition(4)
    path = fresh(scratch_dir, "parts")
    write_report(df, path, single_file=False)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert sorted(tuple(r) for r in read_report(spark, path, schema).collect()) == sorted(tuple(r) for r in df.collect())


def test_tables_from_exports(spark, scratch_dir):
    import json

    from staylens.plans.ingest import current_listings
    from staylens.plans.neighbourhoods import assign_neighbourhood
    from staylens.sources.tables import RentalTables

    # Made-up export files in the scraper's tab-separated layout.
    root = fresh(scratch_dir, "exports")
    os.makedirs(root)

    def export(name, lines):
        folder = os.path.join(root, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.tsv"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        return folder

    listings = export("listings", [
        "id\tname\thost_id\thost_name\thost_listings_count\tcity\troom_type\tprice\treviews_per_month\tlatitude\tlongitude\tamenities",
        '1\tLoft\t10\tAnn\t2\t Oak \tEntire home/apt\t$1,100.00\t1.5\t0.5\t0.5\t{TV,"Wireless Internet"}',
        "2\tDen\t10\tAnn\t2\tOak\tPrivate room\t$90.00\t\t9.0\t9.0\t{}",
    ])
    reviews = export("reviews", ["listing_id\tid\tdate\treviewer_id\treviewer_name\tcomments", "1\t5\t2016-01-02\t7\tPat\tok"])
    calendar = export("calendar", ["listing_id\tdate\tavailable\tprice", "1\t2016-12-15\tf\t", "2\t2016-12-15\tt\t$90.00"])
    labels = export("labels", ["id\tneighbourhood", "1\tSquare", "2\t"])
    geo = os.path.join(root, "geo")
    os.makedirs(geo)
    with open(os.path.join(geo, "n.geojson"), "w", encoding="utf-8") as f:
        json.dump({"type": "FeatureCollection", "features": [{"type": "Feature",
                   "properties": {"neighbourhood": "Square", "neighbourhood_group": None},
                   "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}}]}, f)
    t = RentalTables.from_exports(spark, listings, reviews, calendar, labels, geo)
    current = {r.id: r for r in current_listings(t.listings).collect()}
    assert current[1].price == Decimal("1100.00") and current[1].city == "Oak" and current[1].last_scraped is None
    assert current[1].amenities == ["tv", "wireless internet"] and current[2].reviews_per_month is None
    assert [tuple(r) for r in t.reviews.select("id", "listing_id", "date").collect()] == [(5, 1, dt.date(2016, 1, 2))]
    assert [(r.id, r.neighbourhood) for r in assign_neighbourhood(current_listings(t.listings), t.neighbourhoods).collect()] == [(1, "Square")]
