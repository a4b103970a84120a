"""The two-pass numbering equals row_number() over a plain window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import sequence_number


def _rows(n: int, seed: int):
    rnd = random.Random(seed)
    groups = ["hot"] * (n // 3) + [rnd.choice(["a", "b", "c", None]) for _ in range(n - n // 3)]
    rnd.shuffle(groups)
    # Few distinct values force many ties on the value; the ID breaks them.
    return [(f"K{i:05d}", groups[i], rnd.choice([0, 5, 10, 10, 20, None])) for i in range(n)]


@pytest.mark.parametrize("partitions", [None, 1, 3, 8])
@pytest.mark.parametrize("grouped", [False, True])
def test_matches_window_row_number(spark, partitions, grouped):
    df = spark.createDataFrame(_rows(500, partitions or 11), "id string, g string, v int").repartition(5)
    order = [F.desc("v"), F.asc("id")]
    by = ["g"] if grouped else []
    got = sequence_number(df, order, "n", partition_by=by, num_partitions=partitions)
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    want = df.withColumn("n", F.row_number().over(window))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == 500


def test_ranks_are_one_to_n_and_stable_across_runs(spark):
    df = spark.createDataFrame(_rows(300, 7), "id string, g string, v int")
    first = sequence_number(df, [F.desc("v"), F.asc("id")], "n")
    second = sequence_number(df.repartition(4), [F.desc("v"), F.asc("id")], "n", num_partitions=5)
    assert sorted(r["n"] for r in first.collect()) == list(range(1, 301))
    assert sorted(first.collect()) == sorted(second.collect())


def test_empty_input(spark):
    df = spark.createDataFrame([], "id string, v int")
    assert sequence_number(df, [F.desc("v"), F.asc("id")], "n").count() == 0
