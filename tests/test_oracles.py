"""Queries whose result plain SQL can state, checked against DuckDB."""

import os

import pytest

from calmzone.plans import entity_jobs, layer_reports, oracles
from tests.oracle_compare import duck, rows_equal

JOBS = {
    "road_eligibility": layer_reports.road_eligibility,
    "maxspeed_value_counts": layer_reports.maxspeed_value_counts,
    "latest_entities": entity_jobs.latest_entities,
    "pick_quality": entity_jobs.pick_quality,
}


@pytest.fixture(scope="module", params=["sf0.01"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_query_matches_sql(spark, base, name):
    job = JOBS[name]
    got, want = rows_equal(job(spark, base), duck(base), oracles.ORACLE_SQL[name])
    assert len(got) == len(want)
    assert got == want


def test_every_oracle_has_a_job():
    assert set(oracles.ORACLE_SQL) <= set(JOBS)
