"""Every job with expected-result SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from vitrine import jobs
from vitrine.plans.sql import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, sf001, name):
    compare(name, getattr(jobs, name)(spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", ["sales_by_product", "customer_segments", "price_competitiveness"])
def test_marts_match_on_smallest_sample(spark, sf0001, name):
    compare(name, getattr(jobs, name)(spark, sf0001), SQL[name], sf0001)
