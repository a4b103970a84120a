"""Rejected rows, changes between two versions, and folders that no version names."""

from __future__ import annotations

import tempfile
from pathlib import Path

from tests import builders as b
from vitrine import jobs
from vitrine.plans import audits, changes
from vitrine.plans.model import RetailModel
from vitrine.plans.silver import RULES


def test_rejected_rows_name_every_broken_rule(spark):
    raw = {
        "produtos": b.products(spark, [b.product("P1"), b.product("P2", price=0.0)]),
        "clientes": b.customers(spark, [b.customer("C1"), b.customer("C2", state="XX")]),
        "vendas": b.sales(spark, [b.sale("V1"), b.sale("V2", "P9"), b.sale("V3", quantity=0, channel="tv"), b.sale(None)]),
        "preco_competidores": b.quotes(spark, [("P1", "Alfa", -1.0, "2025-01-01 00:00:00")]),
    }
    model = RetailModel(spark, raw=raw)
    found = audits.rejected_rows({name: model.silver_table(name) for name in RULES}).collect()
    assert {(r["tabela"], r["id"], r["nome_concorrente"]): r["regras"] for r in found} == {
        ("produtos", "P2", None): ["preco_atual_positivo"],
        ("clientes", "C2", None): ["regiao_preenchida"],
        ("vendas", "V3", None): ["canal_venda_valido", "quantidade_positiva"],
        ("vendas", None, None): ["id_venda_preenchido"],
        ("preco_competidores", "P1", "Alfa"): ["preco_positivo"],
    }


def test_rejected_rows_add_up_to_the_rule_counts(spark, odd):
    named = jobs.rejected_rows(spark, odd).selectExpr("tabela", "explode(regras) AS regra").groupBy("tabela", "regra").count()
    counts = jobs.rule_violation_counts(spark, odd).where("nivel = 'fail' and falsos + nulos > 0")
    assert sorted(map(tuple, named.collect())) == sorted((r["tabela"], r["regra"], r["falsos"] + r["nulos"]) for r in counts.collect())


def test_changes_are_counted_by_column(spark):
    schema = "id string, a int, b string"
    before = spark.createDataFrame([("1", 1, "x"), ("2", None, "x"), ("3", 3, "x"), (None, 4, "x")], schema)
    after = spark.createDataFrame([("1", 1, "y"), ("2", None, "x"), (None, None, "X"), ("5", 5, "x"), ("6", 6, "x")], schema)
    found = changes.table_changes("t", before, after, ["id"]).collect()
    assert [tuple(r) for r in found] == [("t", "id", 2, 1, 0), ("t", "a", 2, 1, 1), ("t", "b", 2, 1, 2)]
    assert {r[2:] for r in map(tuple, changes.table_changes("t", after, after, ["id"]).collect())} == {(0, 0, 0)}


def test_changes_in_parts_add_up_and_leave_no_shuffle_files(spark):
    def shuffled() -> set[Path]:
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {file for folder in folders for file in Path(folder).glob("**/shuffle_*.data")}

    rows = [(str(i) if i else None, i) for i in range(40)]
    before = spark.createDataFrame(rows[:30], "id string, a int").repartition(3)
    after = spark.createDataFrame([(key, a % 25) for key, a in rows if a != 7], "id string, a int").repartition(3)
    files = shuffled()
    found = changes.changes_in_parts("t", before, after, ["id"], 4)
    assert not shuffled() - files
    assert sorted(map(tuple, found.collect())) == [("t", "a", 10, 1, 5), ("t", "id", 10, 1, 0)]
    assert shuffled() - files  # an ordinary query's files are still there
