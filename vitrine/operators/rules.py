"""Named row rules (expectations) on a table's output rows.

A rule is a SQL predicate. A row passes only when the predicate is true; false
and NULL results are counted apart. ``fail`` rules stop a table update,
``warn`` rules are only measured; no rule drops rows.

All rules of a table are evaluated in one aggregate pass, either as a separate
aggregation (:func:`rule_counts`) or, while the table is written, through an
:class:`~pyspark.sql.Observation` (:func:`observed`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAIL = "fail"
WARN = "warn"

RULE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType()),
        T.StructField("regra", T.StringType()),
        T.StructField("nivel", T.StringType()),
        T.StructField("falsos", T.LongType()),
        T.StructField("nulos", T.LongType()),
    ]
)

RULE_HISTORY_SCHEMA = "execucao timestamp_ntz, tabela string, regra string, linhas long, falsos long, nulos long"


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str
    level: str = FAIL


class RuleViolation(Exception):
    """Raised when fail rules are broken; the message names each rule and count."""

    def __init__(self, table: str, failures: dict[str, tuple[int, int]]):
        self.table = table
        self.failures = failures
        detail = ", ".join(
            f"{name} ({false} false, {null} null)" for name, (false, null) in failures.items()
        )
        super().__init__(f"{table}: fail rules broken: {detail}")


def _metrics(rules: Sequence[Rule]) -> list:
    out = [F.count(F.lit(1)).alias("rows")]
    for i, rule in enumerate(rules):
        cond = F.expr(rule.condition)
        out.append(F.count_if(~cond).alias(f"f{i}"))
        out.append(F.count_if(cond.isNull()).alias(f"n{i}"))
    return out


def rule_counts(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """One row per rule: (tabela, regra, nivel, falsos, nulos), from one pass over ``df``."""
    counts = df.agg(*_metrics(rules))
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("tabela"),
                F.lit(rule.name).alias("regra"),
                F.lit(rule.level).alias("nivel"),
                F.col(f"f{i}").cast("bigint").alias("falsos"),
                F.col(f"n{i}").cast("bigint").alias("nulos"),
            )
            for i, rule in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break a fail rule, with the names of all that they break in ``regras``, sorted."""
    guards = sorted((r for r in rules if r.level == FAIL), key=lambda r: r.name)
    broken = [F.when(~F.coalesce(F.expr(r.condition), F.lit(False)), F.lit(r.name)) for r in guards]
    return df.withColumn("regras", F.array_compact(F.array(*broken))).where(F.size("regras") > 0)


def failures_from(
    values: dict[str, int], rules: Sequence[Rule]
) -> tuple[dict[str, tuple[int, int]], dict[str, tuple[int, int]]]:
    """Split metric values into (broken fail rules, all warn counts)."""
    failed, warned = {}, {}
    for i, rule in enumerate(rules):
        false, null = int(values.get(f"f{i}") or 0), int(values.get(f"n{i}") or 0)
        if rule.level == FAIL and (false or null):
            failed[rule.name] = (false, null)
        elif rule.level == WARN:
            warned[rule.name] = (false, null)
    return failed, warned


def count_rows(values: dict[str, int], rules: Sequence[Rule], table: str) -> list[tuple]:
    """(tabela, regra, nivel, falsos, nulos) rows from observed or aggregated metric values."""
    return [
        (table, rule.name, rule.level, int(values.get(f"f{i}") or 0), int(values.get(f"n{i}") or 0))
        for i, rule in enumerate(rules)
    ]


def rule_values(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """The row count of ``df`` and the false and NULL counts of ``rules``, from one aggregate pass."""
    return df.agg(*_metrics(rules)).collect()[0].asDict()


def enforce(df: DataFrame, rules: Sequence[Rule], table: str) -> dict[str, tuple[int, int]]:
    """Evaluate ``rules`` on ``df``; raise :class:`RuleViolation` if a fail rule breaks.

    Returns the warn-rule counts. Only the one-row aggregate reaches the driver.
    """
    failed, warned = failures_from(rule_values(df, rules), rules)
    if failed:
        raise RuleViolation(table, failed)
    return warned


def observed(df: DataFrame, rules: Sequence[Rule], table: str) -> tuple[DataFrame, Observation]:
    """``df`` instrumented to count rule results while it is written."""
    obs = Observation(f"rules_{table}")
    return df.observe(obs, *_metrics(rules)), obs
