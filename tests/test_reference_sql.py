"""Every job that has reference SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from salesforge.plans import jobs, reference_sql, sql_names
from tests.conftest import assert_frames_match, data_dir, duck_query, spark_to_pandas

JOBS = jobs()


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    want = duck_query(reference_sql(name), tables)
    got = spark_to_pandas(JOBS[name](spark, tables))
    assert_frames_match(got, want)


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    """The copy with nulls, repeated rows and repeated keys."""
    import os

    tables = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    want = duck_query(reference_sql(name), tables)
    got = spark_to_pandas(JOBS[name](spark, tables))
    assert_frames_match(got, want)
