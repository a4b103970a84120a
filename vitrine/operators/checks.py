"""Table checks that yield (teste, valor, status) rows.

Each check is a lazy one-row DataFrame, so a whole report is one union that
Spark plans together; only the failed rows are ever collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import CHECK_RESULT, MONEY_TOTAL

PASS, FAIL = "PASS", "FAIL"


class ChecksFailed(AssertionError):
    """Raised once for a report with failures; the message names every failed test."""

    def __init__(self, failed: Sequence[tuple[str, float]]):
        self.failed = list(failed)
        detail = "; ".join(f"{name} (valor={value})" for name, value in self.failed)
        super().__init__(f"{len(self.failed)} check(s) failed: {detail}")


def result(name: str, value: Column, passed: Column) -> list[Column]:
    """The three output columns for one check over a one-row frame."""
    return [
        F.lit(name).alias("teste"),
        value.cast("double").alias("valor"),
        F.when(passed, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
    ]


def zero_means_pass(df: DataFrame, name: str, value: Column) -> DataFrame:
    """A check whose aggregate ``value`` over ``df`` must be 0."""
    v = F.coalesce(value, F.lit(0))
    return df.agg(v.alias("_v")).select(*result(name, F.col("_v"), F.col("_v") == 0))


def check_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Number of distinct key values that occur more than once; a NULL key is a value."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return zero_means_pass(repeated, name, F.count(F.lit(1)))


def check_derived(df: DataFrame, col: str, expected: Column, name: str) -> DataFrame:
    """Rows where ``col`` differs from ``expected``, NULL-safe (NULL on one side differs)."""
    return zero_means_pass(df, name, F.count_if(~F.col(col).eqNullSafe(expected)))


def check_rate(df: DataFrame, flagged: Column, name: str, max_pct: float = 1.0) -> DataFrame:
    """Flagged rows must be strictly under ``max_pct`` percent; an empty table is 100%."""
    agg = df.agg(F.count_if(flagged).alias("_bad"), F.count(F.lit(1)).alias("_all"))
    share = F.when(F.col("_all") == 0, F.lit(100.0)).otherwise(
        F.col("_bad") * F.lit(100.0) / F.col("_all")
    )
    return agg.select(*result(name, F.col("_bad"), share < F.lit(max_pct)))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    Each aggregate becomes a scalar subquery, so no join is planned.
    """
    spark = frames[0].sparkSession
    parts = [f.select(F.struct("*")).scalar().alias(f"_p{i}") for i, f in enumerate(frames)]
    return spark.range(1).select(*parts).select(*[f"_p{i}.*" for i in range(len(frames))])


def check_totals(left: DataFrame, right: DataFrame, col: str, name: str) -> DataFrame:
    """|sum(left.col) - sum(right.col)| in decimal; a NULL or empty total counts as 0."""
    lsum = left.agg(F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_TOTAL).alias("_l"))
    rsum = right.agg(F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_TOTAL).alias("_r"))
    gap = F.abs(F.col("_l") - F.col("_r"))
    return side_by_side(lsum, rsum).select(*result(name, gap, gap == 0))


def check_row_counts(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """|count(left) - count(right)|."""
    lc = left.agg(F.count(F.lit(1)).alias("_l"))
    rc = right.agg(F.count(F.lit(1)).alias("_r"))
    gap = F.abs(F.col("_l") - F.col("_r"))
    return side_by_side(lc, rc).select(*result(name, gap, gap == 0))


def check_values(df: DataFrame, col: str, allowed: Iterable[str], name: str) -> DataFrame:
    """Rows whose ``col`` is NULL or not one of ``allowed``."""
    ok = F.coalesce(F.col(col).isin(*allowed), F.lit(False))
    return zero_means_pass(df, name, F.count_if(~ok))


def check_none(df: DataFrame, predicate: Column, name: str) -> DataFrame:
    """Rows for which ``predicate`` is true."""
    return zero_means_pass(df, name, F.count_if(predicate))


def check_not_null(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Rows where any of ``cols`` is NULL."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return zero_means_pass(df, name, F.count_if(any_null))


def check_constant(spark: SparkSession, name: str, value: float) -> DataFrame:
    """A check whose value was measured outside Spark (e.g. from stored schemas)."""
    return spark.createDataFrame(
        [(name, float(value), PASS if value == 0 else FAIL)], schema=CHECK_RESULT
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def assert_passed(report: DataFrame) -> None:
    """Raise :class:`ChecksFailed` once, naming every failed row of ``report``."""
    failed = report.where(F.col("status") != PASS).select("teste", "valor").collect()
    if failed:
        raise ChecksFailed([(r["teste"], r["valor"]) for r in failed])
