"""The refresh job publishes all or nothing, reruns the same, and reads by day."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import quality, refresh
from vitrine.plans.model import RetailModel
from vitrine.sources.raw import RAW_TABLES, raw_path


def _copy_raw(spark, source, target, change=None):
    """Write the four raw tables of ``source`` to ``target``, optionally changing one."""
    for t in RAW_TABLES:
        df = spark.read.parquet(raw_path(source, t))
        if change and t in change:
            df = change[t](df)
        df.write.parquet(raw_path(target, t))


def _sorted(df):
    return sorted(df.collect(), key=str)


def test_detail_for_dates_reads_only_those_days(spark, sf0001):
    target = tempfile.mkdtemp(prefix="detail-")
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 3)
    df = jobs.sale_detail_for_dates(spark, sf0001, start, end, target=target)
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(data" in printed.getvalue()
    expected = RetailModel(spark, sf0001).sales_detail.where(F.col("data").between(start, end))
    assert _sorted(df) == _sorted(expected)
    files = {r[0] for r in df.select(F.input_file_name()).collect()}
    assert files and all("/data=2025-03-0" in f for f in files)
