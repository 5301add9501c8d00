"""Every query with reference SQL returns exactly what DuckDB computes from the
same raw tables, at sf0.01 and on the small table copy with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_views, reference_result, reference_rows, spark_rows
from table_folders import DATA_ROOT, tables
from staylens import queries

FOLDERS = [tables("sf0.01")]
if os.path.isdir(os.path.join(DATA_ROOT, "odd")):
    FOLDERS.append(os.path.join(DATA_ROOT, "odd"))

JOBS = {"ingest_run", "rental_reports_run", "neighbourhood_assignment_run", "amenities_by_neighbourhood_run", "alternatives_run"}


@pytest.fixture(scope="module", params=FOLDERS, ids=lambda f: os.path.basename(f))
def folder_and_views(request):
    return request.param, duckdb_views(request.param)


@pytest.mark.parametrize("name", sorted(set(queries.REFERENCE_SQL) - JOBS))
def test_query_matches_reference(spark, folder_and_views, name):
    folder, con = folder_and_views
    df = getattr(queries, name)(spark, folder)
    got = spark_rows(df)
    expected, columns = reference_result(con, queries.REFERENCE_SQL[name])
    assert diff(got, expected) is None, diff(got, expected)
    assert df.columns == columns


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, name):
    folder = tables("sf0.01")
    got = spark_rows(getattr(queries, name)(spark, folder))
    expected = reference_rows(duckdb_views(folder), queries.REFERENCE_SQL[name])
    assert diff(got, expected) is None, diff(got, expected)
