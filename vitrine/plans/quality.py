"""The quality checks run after a refresh, and the headline figures.

Every check is a lazy one-row DataFrame of (teste, valor, status). The report
is their union; :func:`~vitrine.operators.checks.assert_passed` then raises
once, naming every failure.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.labels import (
    ABOVE_MEAN,
    AT_MEAN,
    BELOW_MEAN,
    CHEAPER_THAN_ALL,
    DEARER_THAN_ALL,
    REGULAR,
    SEGMENTS,
    TOP_TIER,
    VIP,
)
from vitrine.operators import checks as ck
from vitrine.schemas import GOLD_SCHEMAS, MONEY_TOTAL

# Names of the checks, as they appear in the report.
UNIQUE_KEY_TESTS = (
    ("produtos", ("id_produto",), "produtos - chave única (id_produto)"),
    ("clientes", ("id_cliente",), "clientes - chave única (id_cliente)"),
    (
        "preco_competidores",
        ("id_produto", "nome_concorrente"),
        "preco_competidores - chave única (id_produto + nome_concorrente)",
    ),
    ("vendas", ("id_venda",), "vendas - chave única (id_venda)"),
)
GOLD_UNIQUE_KEY_TESTS = (
    ("clientes_segmentacao", ("id_cliente",), "gold.clientes_segmentacao - id_cliente único"),
    ("vendas_detalhadas", ("id_venda",), "gold.vendas_detalhadas - id_venda único"),
    ("precos_competitividade", ("id_produto",), "gold.precos_competitividade - id_produto único"),
)
REVENUE_FORMULA_TEST = "vendas - receita = quantidade × preco_unitario"
UNREGISTERED_RATE_TEST = "vendas - produto não cadastrado < 1%"
RECONCILED_MARTS = ("clientes_segmentacao", "vendas_temporais", "vendas_produtos", "vendas_detalhadas")
SEGMENT_VALUES_TEST = "gold.clientes_segmentacao - segmento válido"
VIP_FLOOR_TEST = "gold.clientes_segmentacao - nenhum VIP < R$ 22.000"
VIP_FLOOR = 22000
COMMENTS_TEST = "gold - toda coluna com comentário"
DETAIL_ROWS_TEST = "gold.vendas_detalhadas - mesmo nº de linhas"
DETAIL_ATTRIBUTES_TEST = "gold.vendas_detalhadas - toda venda com segmento e região"


def check_unique_keys(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    frames = [ck.check_unique(silver[t], keys, name) for t, keys, name in UNIQUE_KEY_TESTS]
    frames += [ck.check_unique(gold[t], keys, name) for t, keys, name in GOLD_UNIQUE_KEY_TESTS]
    return ck.union_all(frames)


def silver_unique_keys(silver: dict[str, DataFrame]) -> DataFrame:
    return ck.union_all(
        [ck.check_unique(silver[t], keys, name) for t, keys, name in UNIQUE_KEY_TESTS]
    )


def check_revenue_formula(sales: DataFrame) -> DataFrame:
    expected = (F.col("quantidade") * F.col("preco_unitario")).cast(T.DecimalType(38, 2))
    return ck.check_derived(sales, "receita", expected, REVENUE_FORMULA_TEST)


def check_unregistered_rate(sales: DataFrame) -> DataFrame:
    return ck.check_rate(sales, ~F.col("produto_cadastrado"), UNREGISTERED_RATE_TEST, 1.0)


def check_revenue_reconciliation(sales: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    return ck.union_all(
        [
            ck.check_totals(gold[m], sales, "receita", f"gold.{m} - receita = silver.vendas")
            for m in RECONCILED_MARTS
        ]
    )


def check_segment_values(segments: DataFrame) -> DataFrame:
    return ck.union_all(
        [
            ck.check_values(segments, "segmento_cliente", SEGMENTS, SEGMENT_VALUES_TEST),
            ck.check_none(
                segments,
                (F.col("segmento_cliente") == VIP) & (F.col("receita") < VIP_FLOOR),
                VIP_FLOOR_TEST,
            ),
        ]
    )


def missing_comments(schemas: dict[str, T.StructType]) -> int:
    """Columns whose description is missing or empty, over the given stored schemas."""
    missing = 0
    for name, schema in schemas.items():
        if name.startswith("__materialization"):
            continue
        for f in schema.fields:
            comment = f.metadata.get("comment")
            if comment is None or comment == "":
                missing += 1
    return missing


def check_column_comments(spark: SparkSession, gold_schemas: dict[str, T.StructType]) -> DataFrame:
    return ck.check_constant(spark, COMMENTS_TEST, missing_comments(gold_schemas))


def schema_mismatches(stored: T.StructType, declared: T.StructType) -> int:
    """Positions whose name or type differ, plus the difference in column count."""
    pairs = zip(stored.fields, declared.fields)
    differing = sum(1 for s, d in pairs if s.name != d.name or s.dataType != d.dataType)
    return differing + abs(len(stored.fields) - len(declared.fields))


def check_gold_schemas(spark: SparkSession, gold_schemas: dict[str, T.StructType]) -> DataFrame:
    frames = [
        ck.check_constant(
            spark,
            f"gold.{name} - esquema declarado",
            schema_mismatches(gold_schemas[name], declared),
        )
        for name, declared in GOLD_SCHEMAS.items()
    ]
    return ck.union_all(frames)


def check_detail_rows(detail: DataFrame, sales: DataFrame) -> DataFrame:
    return ck.union_all(
        [
            ck.check_row_counts(detail, sales, DETAIL_ROWS_TEST),
            ck.check_not_null(detail, ["segmento_cliente", "regiao"], DETAIL_ATTRIBUTES_TEST),
        ]
    )


def silver_checks(silver: dict[str, DataFrame]) -> DataFrame:
    """Key uniqueness of the four silver tables, revenue formula, unregistered rate."""
    sales = silver["vendas"]
    return ck.union_all(
        [silver_unique_keys(silver), check_revenue_formula(sales), check_unregistered_rate(sales)]
    )


def _row(name: str, value, passed) -> Column:
    return F.struct(
        F.lit(name).alias("teste"),
        value.cast("double").alias("valor"),
        F.when(passed, F.lit(ck.PASS)).otherwise(F.lit(ck.FAIL)).alias("status"),
    )


def _revenue(alias: str) -> Column:
    return F.coalesce(F.sum("receita"), F.lit(0)).cast(MONEY_TOTAL).alias(alias)


def _zero_row(name: str, value) -> Column:
    v = F.coalesce(value, F.lit(0))
    return _row(name, v, v == 0)


def quality_report(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    gold_schemas: dict[str, T.StructType],
) -> DataFrame:
    """The eighteen checks over silver and gold, as one lazy DataFrame.

    Each table is scanned once for all of its figures (row count, revenue
    total, rule counts); only the seven key-uniqueness checks group by key.
    The results equal the individual check functions above.
    """
    sales, detail = silver["vendas"], gold["vendas_detalhadas"]
    segments = gold["clientes_segmentacao"]
    expected = (F.col("quantidade") * F.col("preco_unitario")).cast(T.DecimalType(38, 2))
    figures = ck.side_by_side(
        sales.agg(
            F.count(F.lit(1)).alias("s_rows"),
            _revenue("s_total"),
            F.count_if(~F.col("receita").eqNullSafe(expected)).alias("s_formula"),
            F.count_if(~F.col("produto_cadastrado")).alias("s_unregistered"),
        ),
        detail.agg(
            F.count(F.lit(1)).alias("d_rows"),
            _revenue("d_total"),
            F.count_if(F.col("segmento_cliente").isNull() | F.col("regiao").isNull()).alias("d_missing"),
        ),
        segments.agg(
            _revenue("c_total"),
            F.count_if(~F.coalesce(F.col("segmento_cliente").isin(*SEGMENTS), F.lit(False))).alias("c_invalid"),
            F.count_if((F.col("segmento_cliente") == VIP) & (F.col("receita") < VIP_FLOOR)).alias("c_vip"),
        ),
        gold["vendas_temporais"].agg(_revenue("t_total")),
        gold["vendas_produtos"].agg(_revenue("p_total")),
    )
    share = F.when(F.col("s_rows") == 0, F.lit(100.0)).otherwise(
        F.col("s_unregistered") * F.lit(100.0) / F.col("s_rows")
    )
    gaps = {
        "clientes_segmentacao": F.abs(F.col("c_total") - F.col("s_total")),
        "vendas_temporais": F.abs(F.col("t_total") - F.col("s_total")),
        "vendas_produtos": F.abs(F.col("p_total") - F.col("s_total")),
        "vendas_detalhadas": F.abs(F.col("d_total") - F.col("s_total")),
    }
    rows = [
        _zero_row(REVENUE_FORMULA_TEST, F.col("s_formula")),
        _row(UNREGISTERED_RATE_TEST, F.col("s_unregistered"), share < F.lit(1.0)),
        *[_zero_row(f"gold.{m} - receita = silver.vendas", gaps[m]) for m in RECONCILED_MARTS],
        _zero_row(SEGMENT_VALUES_TEST, F.col("c_invalid")),
        _zero_row(VIP_FLOOR_TEST, F.col("c_vip")),
        _zero_row(COMMENTS_TEST, F.lit(missing_comments(gold_schemas))),
        _zero_row(DETAIL_ROWS_TEST, F.abs(F.col("d_rows") - F.col("s_rows"))),
        _zero_row(DETAIL_ATTRIBUTES_TEST, F.col("d_missing")),
    ]
    fused = figures.select(F.inline(F.array(*rows)))
    return check_unique_keys(silver, gold).unionByName(fused)


def headline_numbers(
    sales: DataFrame, segments: DataFrame, prices: DataFrame
) -> DataFrame:
    """One row of headline figures across silver sales and the customer and pricing marts."""

    def count_if(cond):
        return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")

    channel = F.col("canal_venda")
    sales_part = sales.agg(
        F.coalesce(F.sum("receita"), F.lit(0)).cast(MONEY_TOTAL).alias("receita_total"),
        F.count(F.lit(1)).alias("total_vendas"),
        count_if(channel == "ecommerce").alias("vendas_ecommerce"),
        count_if(channel == "loja_fisica").alias("vendas_loja_fisica"),
        F.min("data").alias("data_inicio"),
        F.max("data").alias("data_fim"),
    )
    seg = F.col("segmento_cliente")
    customer_part = segments.agg(
        F.count(F.lit(1)).alias("clientes"),
        count_if(seg == VIP).alias("vip"),
        count_if(seg == TOP_TIER).alias("top_tier"),
        count_if(seg == REGULAR).alias("regular"),
        F.min_by(F.struct("nome_cliente", "estado", "receita"), F.struct(-F.col("receita"), "id_cliente")).alias("_top"),
    )
    cls = F.col("classificacao_preco")
    price_part = prices.agg(
        F.count(F.lit(1)).alias("produtos_com_preco"),
        count_if(cls == DEARER_THAN_ALL).alias("mais_caros"),
        count_if(cls == CHEAPER_THAN_ALL).alias("mais_baratos"),
        count_if(cls == ABOVE_MEAN).alias("acima_media"),
        count_if(cls == BELOW_MEAN).alias("abaixo_media"),
        count_if(cls == AT_MEAN).alias("na_media"),
        count_if(F.col("possui_preco_suspeito")).alias("preco_suspeito"),
    )
    return (
        ck.side_by_side(sales_part, customer_part, price_part)
        .select(
            "receita_total",
            "total_vendas",
            "vendas_ecommerce",
            "vendas_loja_fisica",
            "clientes",
            "vip",
            "top_tier",
            "regular",
            F.col("_top.nome_cliente").alias("maior_cliente"),
            F.col("_top.estado").alias("maior_cliente_estado"),
            F.col("_top.receita").cast(MONEY_TOTAL).alias("maior_cliente_receita"),
            "produtos_com_preco",
            "mais_caros",
            "mais_baratos",
            "acima_media",
            "abaixo_media",
            "na_media",
            "preco_suspeito",
            "data_inicio",
            "data_fim",
        )
    )


#: Headline figures of the business's first published data set.
EXPECTED_FIGURES = {
    "receita_total": "1482116.03",
    "total_vendas": 3020,
    "vendas_ecommerce": 2155,
    "vendas_loja_fisica": 865,
    "clientes": 50,
    "vip": 45,
    "top_tier": 4,
    "regular": 1,
    "maior_cliente_receita": "45193.19",
    "produtos_com_preco": 215,
    "mais_caros": 35,
    "mais_baratos": 6,
    "acima_media": 92,
    "abaixo_media": 76,
    "na_media": 6,
    "preco_suspeito": 15,
}


def check_headline_numbers(figures: DataFrame, expected: Mapping[str, Decimal | float | str]) -> DataFrame:
    """Each expected figure beside that of :func:`headline_numbers`; PASS if equal to the cent.

    Raises ValueError for a name that is no number column of ``figures``.
    """
    numbers = [f.name for f in figures.schema if isinstance(f.dataType, T.NumericType)]
    if unknown := sorted(set(expected) - set(numbers)):
        raise ValueError(f"no such headline figures: {', '.join(unknown)}")
    wanted = figures.sparkSession.createDataFrame(
        [(name, Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for name, value in expected.items()],
        T.StructType([T.StructField("teste", T.StringType()), T.StructField("esperado", MONEY_TOTAL)]),
    )
    found = figures.select(*[F.col(n).cast(MONEY_TOTAL).alias(n) for n in numbers]).unpivot([], numbers, "teste", "valor")
    equal = F.coalesce(F.col("valor") == F.col("esperado"), F.lit(False))
    return found.join(wanted, on="teste").select(
        "teste", "valor", "esperado", F.when(equal, ck.PASS).otherwise(ck.FAIL).alias("status")
    )


def gold_data_dictionary(gold: Mapping[str, DataFrame], schemas: Mapping[str, T.StructType]) -> DataFrame:
    """One row per column of the gold tables: place, type, description, rows and NULLs.

    ``schemas`` are the stored ones, which carry the descriptions. Each table is
    read once.
    """

    def described(name: str, table: DataFrame) -> DataFrame:
        fields = schemas[name].fields
        counts = table.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(f"`{f.name}`").alias(f"n{i}") for i, f in enumerate(fields)]
        )
        rows = [
            F.struct(
                F.lit(name).alias("tabela"),
                F.lit(place).alias("posicao"),
                F.lit(field.name).alias("coluna"),
                F.lit(field.dataType.simpleString()).alias("tipo"),
                F.lit(field.metadata.get("comment")).cast("string").alias("descricao"),
                F.lit(not field.metadata.get("comment")).alias("sem_descricao"),
                F.col("rows").alias("linhas"),
                (F.col("rows") - F.col(f"n{place - 1}")).alias("nulos"),
            )
            for place, field in enumerate(fields, 1)
        ]
        return counts.select(F.inline(F.array(*rows)))

    return ck.union_all([described(name, table) for name, table in gold.items()])
