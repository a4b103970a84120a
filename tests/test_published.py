"""Reports read the published marts, and stored summaries answer filters."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from vitrine import jobs
from vitrine.plans.model import RetailModel
from vitrine.plans.refresh import refresh


def _plan(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain(mode="formatted")
    return printed.getvalue()


@pytest.fixture(scope="module")
def target(spark, sf0001):
    root = tempfile.mkdtemp(prefix="published-")
    refresh(spark, sf0001, root)
    return root


@pytest.mark.parametrize(
    ("job", "mart"),
    [
        (jobs.revenue_by_channel, "vendas_temporais"), (jobs.sales_kpis, "vendas_temporais"),
        (jobs.top_products, "vendas_produtos"), (jobs.most_overpriced, "precos_competitividade"),
        (jobs.customer_kpis, "clientes_segmentacao"), (jobs.top_customers, "clientes_segmentacao"),
    ],
)
def test_reports_read_only_their_published_mart(spark, sf0001, target, job, mart):
    stored = job(spark, sf0001, target=target)
    scans = [line for line in _plan(stored).splitlines() if line.startswith("Location")]
    assert scans and all(f"gold/{mart}" in line for line in scans)
    assert sorted(stored.collect(), key=str) == sorted(job(spark, sf0001).collect(), key=str)


def test_percentiles_are_within_one_point_of_rank(spark, sf001):
    totals = RetailModel(spark, sf001).customer_totals.where("total_compras > 0").select("regiao", "receita").collect()
    for r in jobs.spend_percentiles_by_region(spark, sf001).collect():
        own = [float(t["receita"]) for t in totals if t["regiao"] == r["regiao"]]
        assert r["clientes"] == len(own)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[name] in own
            assert sum(v <= r[name] for v in own) >= (share - 0.01) * len(own)
            assert sum(v < r[name] for v in own) <= (share + 0.01) * len(own)
