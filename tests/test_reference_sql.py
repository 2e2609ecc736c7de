"""Queries against the DuckDB SQL that states what they return."""

import os

import pytest

from crateledger.plans import jobs
from crateledger.reference_sql import reference_sql

from .conftest import data_dir
from .helpers import diff, duck_connection, duck_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", os.environ.get("SQL_CHECK_FOLDERS", "sf0.001,odd").split(","))
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    df = getattr(jobs, name)(spark, path)
    ours = spark_rows(df)
    theirs = duck_rows(duck_connection(path), SQL[name], df.columns)
    assert sum(ours.values()) == sum(theirs.values()), diff(ours, theirs)
    assert ours == theirs, diff(ours, theirs)
