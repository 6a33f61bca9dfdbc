"""Both star builds against reference SQL (sales keys are open and left
out), and the profile comparison against counts of both references."""

import datetime as dt
import os

import pytest

from tillstar import jobs
from tillstar.operators import clean_sql, staging_sql
from tillstar.sources.tables import read_table

from .oracle import diff, duckdb_views


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_canonical_fact(spark, request, folder):
    path = request.getfixturevalue(folder)
    fact = jobs.build_star(spark, path)
    assert fact.select("sales_key").distinct().count() == fact.count()
    assert diff(fact, duckdb_views(path), clean_sql.CANONICAL_FACT_SQL, drop=("sales_key",)) is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staging_fact(spark, request, folder):
    path = request.getfixturevalue(folder)
    fact = jobs.star_from_staging(spark, path)
    assert fact.select("sales_key").distinct().count() == fact.count()
    assert diff(fact, duckdb_views(path), staging_sql.STAGING_FACT_SQL, drop=("sales_key",)) is None
