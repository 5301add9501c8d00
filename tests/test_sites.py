"""Sites of one host, on hand-placed listings."""

from __future__ import annotations

from staylens.plans.sites import host_sites


def test_sites_follow_chains_and_stay_with_one_host(spark):
    step = 0.0015  # about 170 m of latitude
    rows = [
        (5, 1, 40.0, 2.0), (3, 1, 40.0 + step, 2.0), (9, 1, 40.0 + 2 * step, 2.0),  # a chain, its ends 340 m apart
        (4, 2, 40.0, 2.0),  # same place, another host
        (7, 1, 41.0, 2.0), (8, 1, None, 2.0),  # alone, and without a place
        (20, 3, 10.0, 180.0), (21, 3, 10.0, -180.0), (22, 3, 10.0, -180.0),  # across the date line
    ]
    listings = spark.createDataFrame(rows, "id long, host_id long, latitude double, longitude double")
    assert sorted(tuple(r) for r in host_sites(listings).collect()) == [
        (3, 1, 3, 3), (5, 1, 3, 3), (9, 1, 3, 3), (20, 3, 20, 3), (21, 3, 20, 3), (22, 3, 20, 3),
    ]
    assert host_sites(listings.where("id = 7")).count() == 0
