"""End-to-end jobs write their files and refuse bad requests."""

from __future__ import annotations

import os
import uuid

import pytest

from table_folders import tables
from staylens.sources.schemas import TABLE_SCHEMAS
from staylens import jobs
from staylens.plans import ingest, recommend
from staylens.plans.recommend import UnknownListingError
from staylens.sources.delimited import read_report
from staylens.sources.tables import RentalTables


def test_alternatives_run_checks_arguments(spark, scratch_dir):
    with pytest.raises(ValueError):
        jobs.AlternativesRequest.parse(["100003", "2016-12-15", "10", "2"])
    with pytest.raises(ValueError):
        jobs.AlternativesRequest.parse(["100003", "15/12/2016", "10", "2", "20"])
    out = os.path.join(scratch_dir, f"alt-{uuid.uuid4().hex}")
    with pytest.raises(UnknownListingError):
        jobs.alternatives_run(spark, tables("sf0.01"), ["1", "2016-12-15", "10", "2", "20"], out)
    assert not os.path.exists(out)


def test_alternatives_run_writes_both_extracts(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"alt-{uuid.uuid4().hex}")
    rows = jobs.alternatives_run(spark, tables("sf0.01"), ["100003", "2016-12-15", "10", "2.5", "3"], out).collect()
    assert len(rows) <= 3 and [r.rank for r in rows] == list(range(1, len(rows) + 1))
    names = ["alternatives_free_on_date_map.tsv", "alternatives_map.tsv", "anchor_map.tsv"]
    assert sorted(os.listdir(out)) == names
    current = ingest.current_listings(RentalTables.read(spark, tables("sf0.01")).listings)
    every = recommend.alternatives_map_extract(current, 100003, 10, 2.5)
    free, written, _ = (read_report(spark, f"{out}/{name}", every.schema, sep="\t").collect() for name in names)
    assert sorted(written) == sorted(every.collect()) and set(free) <= set(written)


def test_ingest_run_writes_every_typed_table(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"typed-{uuid.uuid4().hex}")
    counts = {r.table: r.rows for r in jobs.ingest_run(spark, tables("sf0.01"), out).collect()}
    assert set(counts) == {"listings", "reviews", "calendar", "neighbourhood_labels", "neighbourhoods",
                           "listing_neighbourhood", "alternatives"}
    assert counts["neighbourhoods"] == 76 and counts["listings"] == spark.read.parquet(f"{out}/listings").count()


def test_damaged_export_lines_are_kept_aside(spark, scratch_dir):
    # Export lines made up for the test, some with a field too many or too few.
    folder, out = os.path.join(scratch_dir, "damaged"), os.path.join(scratch_dir, "damaged-out")
    os.makedirs(folder)
    header = "\t".join(TABLE_SCHEMAS["listings"].fieldNames())
    listing = "\tFlat\t7\tAnn\t1\tAsh\tPrivate room\t$90.00\t1.5\t48.1\t16.2\t{tv}\t2\t\t2016-09-15 10:00:00"
    exports = {
        "listings": [header, f"1{listing}", f"2{listing}\tx", f"3{listing}", header],
        "reviews": ["id\tlisting_id\tdate\treviewer_id\treviewer_name\tcomments", "1\t1\t2016-01-01\t5\tBo\t\"fine", "2\t1\t2016-01-01\t5"],
        "calendar": ["listing_id\tdate\tavailable\tprice", "1\t2016-12-01\tf\t", "1\t2016-12-01\tf\t"],
        "neighbourhood_labels": ["id\tneighbourhood", "1\tElm", "1"],
    }
    for name, lines in exports.items():
        with open(f"{folder}/{name}.tsv", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    found = jobs.export_reports_run(spark, {name: f"{folder}/{name}.tsv" for name in exports}, out)
    assert sorted(map(tuple, found.collect())) == [
        ("calendar", 2, 2, 0, 1), ("listings", 3, 2, 1, 2), ("neighbourhood_labels", 2, 1, 1, 1), ("reviews", 2, 1, 1, 1)]
    rejected = {(os.path.basename(row["file"]), row["line"]) for row in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {("listings.tsv", f"2{listing}\tx"), ("reviews.tsv", "2\t1\t2016-01-01\t5"), ("neighbourhood_labels.tsv", "1")}
    assert len([name for name in os.listdir(f"{out}/reports") if name.endswith(".csv")]) == 13
