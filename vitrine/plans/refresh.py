"""The scheduled job: bronze, silver, gold and checks, published only when all pass.

Every stage reads the staged output of the stage before it, so each table is
computed once and lineage stays short. Fail rules are counted through an
``Observation`` while the silver table is written (no extra pass); the quality
report runs on the staged tables. Only when nothing failed does one snapshot
publish bronze, silver, gold and the report together; otherwise the previous
tables stay current and the error names every failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.checks import ChecksFailed, union_all
from vitrine.operators.rules import (
    RULE_COUNTS_SCHEMA,
    RULE_HISTORY_SCHEMA,
    WARN,
    RuleViolation,
    count_rows,
    failures_from,
    observed,
    rule_values,
)
from vitrine.operators.skew import hot_keys, most_frequent
from vitrine.plans import gold, quality, silver
from vitrine.schemas import GOLD_SCHEMAS, RAW_SCHEMAS
from vitrine.sources.raw import RAW_TABLES, read_raw
from vitrine.sources.store import Staged, TableStore

QUALITY_REPORT = "reports.qualidade"
RULE_REPORT = "reports.regras"
#: The checks of the last refresh, also of one that failed and published nothing else.
LAST_REPORT = "reports.ultima_qualidade"
#: The warn-rule counts of every month's latest published refresh.
RULE_HISTORY = "reports.historico_regras"

#: Flagged products that every task may hold: about 100 MB.
MOST_FLAGGED = 1_000_000
#: Sale lines whose detail is joined and written together, and those of one writing task.
LINES_TOGETHER = 24_000_000
LINES_PER_TASK = 1_000_000


class RefreshFailed(Exception):
    """Fail rules or checks failed; nothing was published."""

    def __init__(self, rule_failures: list[RuleViolation], check_failures: ChecksFailed | None):
        self.rule_failures = rule_failures
        self.check_failures = check_failures
        parts = [str(v) for v in rule_failures]
        if check_failures is not None:
            parts.append(str(check_failures))
        super().__init__("refresh not published: " + " | ".join(parts))


@dataclass
class StagedRun:
    """The tables one run has written but not yet published."""

    store: TableStore
    staged: Staged = field(default_factory=Staged)
    warnings: dict[str, dict[str, tuple[int, int]]] = field(default_factory=dict)
    violations: list[RuleViolation] = field(default_factory=list)
    rule_rows: list[tuple] = field(default_factory=list)

    def read(self, name: str) -> DataFrame:
        return self.store.read(name, self.staged)


def stage_bronze(run: StagedRun, source: str) -> dict[str, DataFrame]:
    """Check all four raw schemas, then copy the raw rows unchanged into bronze."""
    raws = {t: read_raw(run.store.spark, source, t) for t in RAW_TABLES}
    for t, df in raws.items():
        run.store.write(run.staged, f"bronze.{t}", df, RAW_SCHEMAS[t])
    return {t: run.read(f"bronze.{t}") for t in RAW_TABLES}


def layout_by_day(detail: DataFrame) -> DataFrame:
    """Range-partition sale detail on (day, sale ID) so each file covers few days.

    The sale ID in the range key splits one very busy day over several tasks.
    """
    return detail.repartitionByRange(F.col("data"), F.col("id_venda"))


def on_days(days: list[dt.date | None]) -> Column:
    """Whether a row's day is one of ``days``; NULL is a day of its own."""
    return F.when(F.col("data").isNull(), F.lit(None in days)).otherwise(F.col("data").isin([d for d in days if d]))


def write_sales_detail(
    store: TableStore,
    staged: Staged,
    sales: DataFrame,
    products: DataFrame,
    segments: DataFrame,
    days: list[dt.date | None] | None = None,
) -> None:
    """Write the sale detail of silver ``sales``, replacing the whole table or only ``days``.

    A shuffle by day would move each line again, now with all names. Instead the tasks
    of the last join write the day folders themselves. They are given some days at a
    time, so that a day is written by few tasks, each with many lines.
    """
    top_products = most_frequent(sales, "id_produto").checkpoint()
    hot_customers = hot_keys(sales, "id_cliente")
    blocks: list[tuple[list[dt.date | None], int]] = []
    for day, lines in sales.groupBy("data").count().orderBy("data").collect():  # a few thousand days at most
        if blocks and blocks[-1][1] + lines <= LINES_TOGETHER:
            blocks[-1] = ([*blocks[-1][0], day], blocks[-1][1] + lines)
        else:
            blocks.append(([day], lines))
    for number, (block, lines) in enumerate(blocks or [([], 0)]):
        detail = gold.sales_detail(
            sales.where(on_days(block)) if len(blocks) > 1 else sales,
            products,
            segments,
            top_products=top_products,
            hot_customers=hot_customers,
        )
        store.write(
            staged,
            "gold.vendas_detalhadas",
            detail.coalesce(lines // LINES_PER_TASK + 1),
            partition_by=("data",),
            append=days is None and number > 0,
            days=None if days is None else block,
        )


def _stage_silver_table(run: StagedRun, name: str, df: DataFrame, by_day: bool = False) -> DataFrame:
    """Write a silver table, which is laid out by day already if ``by_day``, and record its rule results."""
    rules = silver.RULES[name]
    # Observed above any range shuffle: the shuffle's sampling job also runs
    # the rows below it, and must not count them a second time.
    instrumented, obs = observed(df, rules, name)
    run.store.write(run.staged, f"silver.{name}", instrumented, partition_by=("data",) if by_day else ())
    values = obs.get
    failed, warned = failures_from(values, rules)
    run.warnings[name] = warned
    run.rule_rows.extend(count_rows(values, rules, name))
    if failed:
        run.violations.append(RuleViolation(name, failed))
    return run.read(f"silver.{name}")


def stage_silver(run: StagedRun, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the four silver tables in dependency order, recording rule results.

    Few products are flagged by their sales as a rule; then the sale lines are not
    shuffled by product.
    """
    products = _stage_silver_table(run, "produtos", silver.clean_products(bronze["produtos"]))
    customers = _stage_silver_table(run, "clientes", silver.clean_customers(bronze["clientes"]))
    flagged = silver.flagged_products(bronze["vendas"], products).checkpoint()
    if flagged.count() <= MOST_FLAGGED:
        lines = silver.clean_sales_by_day(bronze["vendas"], flagged)
    else:
        hot = hot_keys(bronze["vendas"], "id_produto")
        lines = layout_by_day(silver.clean_sales(bronze["vendas"], products, hot_products=hot))
    sales = _stage_silver_table(run, "vendas", lines, by_day=True)
    quotes = _stage_silver_table(
        run,
        "preco_competidores",
        silver.clean_competitor_prices(bronze["preco_competidores"], products),
    )
    return {"produtos": products, "clientes": customers, "vendas": sales, "preco_competidores": quotes}


def stage_gold(run: StagedRun, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five marts from staged silver; each mart reads staged inputs."""
    products, customers = tables["produtos"], tables["clientes"]
    sales, quotes = tables["vendas"], tables["preco_competidores"]
    write = run.store.write

    write(run.staged, "gold.vendas_temporais", gold.sales_by_time(sales))
    write(run.staged, "gold.vendas_produtos", gold.sales_by_product(sales, products))
    write(run.staged, "gold.clientes_segmentacao", gold.customer_segments(customers, sales))
    segments = run.read("gold.clientes_segmentacao")
    write_sales_detail(run.store, run.staged, sales, products, segments)
    by_product = run.read("gold.vendas_produtos")
    write(
        run.staged,
        "gold.precos_competitividade",
        gold.price_competitiveness(products, quotes, by_product),
    )
    return {name: run.read(f"gold.{name}") for name in GOLD_SCHEMAS}


def stage_report(run: StagedRun, silver_tables, gold_tables) -> DataFrame:
    """Run the eighteen checks on the staged tables; store them and the silver rule counts."""
    spark = run.store.spark
    schemas = {name: run.store.schema(f"gold.{name}", run.staged) for name in GOLD_SCHEMAS}
    report = quality.quality_report(spark, silver_tables, gold_tables, schemas)
    run.store.write(run.staged, QUALITY_REPORT, report.coalesce(1))
    # The rule counts observed while silver was written: no extra pass.
    rules = spark.createDataFrame(run.rule_rows, RULE_COUNTS_SCHEMA)
    run.store.write(run.staged, RULE_REPORT, rules.coalesce(1))
    return run.read(QUALITY_REPORT)


def _write_history(store: TableStore, staged: Staged, run_time: dt.datetime, counts: list[tuple]) -> None:
    rows = store.spark.createDataFrame([(run_time, *row) for row in counts], RULE_HISTORY_SCHEMA)
    if store.has(RULE_HISTORY, staged):
        rows = rows.unionByName(store.read(RULE_HISTORY, staged).where(F.col("execucao") != run_time))
    store.write(staged, RULE_HISTORY, rows.coalesce(1))


def stage_history(run: StagedRun, run_time: dt.datetime | None = None) -> None:
    """Add the warn-rule counts of a run's silver tables to the stored history, under the run's time."""
    warned = [row for row in run.rule_rows if row[2] == WARN]
    sizes = {table: run.read(f"silver.{table}").count() for table in {row[0] for row in warned}}
    counts = [(table, rule, sizes[table], false, null) for table, rule, _, false, null in warned]
    _write_history(run.store, run.staged, run_time or dt.datetime.now(), counts)


def record_warn_counts(store: TableStore, run_time: dt.datetime, tables: dict[str, DataFrame]) -> DataFrame:
    """Measure the warn rules of silver ``tables`` and return the stored history with their counts.

    They replace the counts of an earlier attempt at the run of ``run_time``. Broken
    fail rules play no part.
    """
    counts = []
    for name, table in tables.items():
        rules = [rule for rule in silver.RULES[name] if rule.level == WARN]
        values = rule_values(table, rules)
        counts += [(t, rule, values["rows"], false, null) for t, rule, _, false, null in count_rows(values, rules, name)]
    staged = Staged()
    _write_history(store, staged, run_time, counts)
    store.publish(staged)
    return store.read(RULE_HISTORY)


def refresh(spark: SparkSession, source: str, target: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Rebuild every table from the raw inputs at ``source`` into the store at ``target``.

    Returns the stored quality report. Raises :class:`RefreshFailed`, naming
    every broken fail rule and failed check; then only the report of the failed
    checks is published, as :data:`LAST_REPORT`. The warn-rule counts of a published
    run join :data:`RULE_HISTORY` under ``run_time`` (default: now); a run repeated
    under the same time replaces its own.
    """
    run = StagedRun(TableStore(spark, target))
    bronze = stage_bronze(run, source)
    silver_tables = stage_silver(run, bronze)
    if run.violations:
        raise RefreshFailed(run.violations, None)
    gold_tables = stage_gold(run, silver_tables)
    report = stage_report(run, silver_tables, gold_tables)
    run.staged.tables[LAST_REPORT] = run.staged.tables[QUALITY_REPORT]
    failed = report.where(F.col("status") != "PASS").select("teste", "valor").collect()
    if failed:
        run.store.publish(Staged({LAST_REPORT: run.staged.tables[LAST_REPORT]}))
        raise RefreshFailed([], ChecksFailed([(r["teste"], r["valor"]) for r in failed]))
    stage_history(run, run_time)
    run.store.publish(run.staged)
    return run.store.read(QUALITY_REPORT)


def store_silver(spark: SparkSession, target: str, name: str, table: DataFrame) -> DataFrame:
    """Write one silver table and its rule counts to the store at ``target``; returns it as stored.

    Raises RuleViolation and keeps the previous table if a fail rule breaks.
    """
    run = StagedRun(TableStore(spark, target))
    by_day = name == "vendas"
    _stage_silver_table(run, name, layout_by_day(table) if by_day else table, by_day)
    if run.violations:
        raise run.violations[0]
    counts = spark.createDataFrame(run.rule_rows, RULE_COUNTS_SCHEMA)
    if run.store.has(RULE_REPORT):
        counts = counts.unionByName(run.store.read(RULE_REPORT).where(F.col("tabela") != name))
    run.store.write(run.staged, RULE_REPORT, counts.coalesce(1))
    run.store.publish(run.staged)
    return run.store.read(f"silver.{name}")


def store_gold(spark: SparkSession, target: str, name: str, table: DataFrame) -> DataFrame:
    """Write one gold table, with its column descriptions, to the store at ``target``; returns it as stored.

    Sale detail is laid out by day.
    """
    run = StagedRun(TableStore(spark, target))
    by_day = name == "vendas_detalhadas"
    run.store.write(
        run.staged, f"gold.{name}", layout_by_day(table) if by_day else table, partition_by=("data",) if by_day else ()
    )
    run.store.publish(run.staged)
    return run.store.read(f"gold.{name}")


def ingest_bronze(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the four raw inputs unchanged into bronze; (tabela, linhas) of the written copies.

    All four schemas are checked before anything is written; the copies are
    published together, so a rerun or a run after a stop gives the same tables.
    """
    run = StagedRun(TableStore(spark, target))
    stage_bronze(run, source)
    run.store.publish(run.staged)
    counts = [
        run.store.read(f"bronze.{t}").agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(t).alias("tabela"), "linhas"
        )
        for t in RAW_TABLES
    ]
    return union_all(counts)
