"""Every job with reference SQL returns exactly the SQL's rows (DuckDB) on the odd data."""

from __future__ import annotations

import pytest

from oracle import compare, duck_connection
from studyhall import jobs
from studyhall.plans.sql import available, reference_sql

PARAMS = {"day": jobs.QUIZ_DAY, "member_day": jobs.MEMBER_DAY, "as_of": jobs.AS_OF_DATE}


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, odd_dir, duck, name):
    job = getattr(jobs, name)
    ok, message = compare(job(spark, odd_dir), duck, reference_sql(name, **PARAMS))
    assert ok, message
