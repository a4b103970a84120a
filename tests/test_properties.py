"""Results do not depend on input order or partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.plans.model import RetailModel
from vitrine.sources.raw import RAW_TABLES, read_raw

MARTS = ["sales_by_time", "sales_by_product", "customer_segments", "price_competitiveness"]


@pytest.mark.parametrize("partitions", [1, 7])
def test_marts_ignore_input_order_and_partitioning(spark, sf0001, partitions):
    plain = RetailModel(spark, sf0001)
    shuffled = {
        t: read_raw(spark, sf0001, t).orderBy(F.rand(partitions)).repartition(partitions)
        for t in RAW_TABLES
    }
    other = RetailModel(spark, raw=shuffled)
    for mart in MARTS:
        want = sorted(getattr(plain, mart).collect(), key=str)
        got = sorted(getattr(other, mart).collect(), key=str)
        assert got == want, mart
