"""Customers who seem to be registered twice: nearly the same name in the same state.

Comparing every customer with every other of a state would grow with the square
of the customers. Instead each distinct name is listed under itself and under all
forms that it takes when one character is removed. Two names that differ by one
inserted, removed or replaced character always share such a form, so an ordinary
join on the forms finds them, and the edit distance then confirms each pair.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.text import TITLES
from vitrine.session import checkpoint_root


@F.pandas_udf(T.StringType())
def _decomposed(names: pd.Series) -> pd.Series:
    """Letters and their accents as separate characters, which Spark has no function for."""
    return names.str.normalize("NFD")


def comparable_name(name: Column) -> Column:
    """A name without case, accents, a leading title and repeated or outer white space."""
    plain = F.regexp_replace(_decomposed(F.lower(name)), r"\p{M}+", "")
    titles = "|".join(t.lower().replace(".", r"\.") for t in TITLES)
    return F.trim(F.regexp_replace(F.regexp_replace(plain, rf"(?U)^\s*(?:{titles})?", ""), r"(?U)\s+", " "))


def _shortened(name: Column) -> Column:
    """Hashes of a name and of all forms of it that lack one character."""
    without = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda at: F.xxhash64(F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name)))),
    )
    return F.array_distinct(F.array_append(without, F.xxhash64(name)))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers of one state whose names differ by at most one character.

    ``customers`` is silver.clientes. Customers without an ID, a state or a name pair
    with nobody. A name that n customers of a state share gives all n * (n - 1) / 2 pairs.
    """
    checkpoint_root(customers.sparkSession)
    named = (
        customers.where("id_cliente is not null and estado is not null")
        .select("estado", comparable_name(F.col("nome_original")).alias("nome"), F.struct("id_cliente", "nome_cliente").alias("cliente"))
        .where("nome != ''")
        .checkpoint()
    )
    forms = named.select("estado", "nome").distinct().select("*", F.explode(_shortened(F.col("nome"))).alias("forma"))
    left, right = (forms.withColumnRenamed("nome", f"nome_{side}") for side in ("a", "b"))
    similar = (
        left.join(right, on=["estado", "forma"])
        .where(F.col("nome_a") < F.col("nome_b"))
        .where(F.levenshtein("nome_a", "nome_b", 1) == 1)
        .select("estado", "nome_a", "nome_b")
        .distinct()
    )
    one, other = (
        named.select("estado", F.col("nome").alias(f"nome_{side}"), F.col("cliente").alias(f"cliente_{side}")) for side in ("a", "b")
    )
    same_name = one.join(other.withColumnRenamed("nome_b", "nome_a"), on=["estado", "nome_a"]).where(
        "cliente_a.id_cliente < cliente_b.id_cliente"
    )
    near_name = similar.join(one, on=["estado", "nome_a"]).join(other, on=["estado", "nome_b"])
    pairs = same_name.select("estado", "cliente_a", "cliente_b", F.lit(0).alias("distancia")).unionByName(
        near_name.select("estado", "cliente_a", "cliente_b", F.lit(1).alias("distancia"))
    )
    # IDs are unique, so the order of the pairs of (ID, name) is that of the IDs.
    first, second = F.least("cliente_a", "cliente_b"), F.greatest("cliente_a", "cliente_b")
    return pairs.select(first.alias("a"), second.alias("b"), "estado", "distancia").select(
        F.col("a.id_cliente").alias("id_cliente_a"), F.col("b.id_cliente").alias("id_cliente_b"), "estado",
        F.col("a.nome_cliente").alias("nome_a"), F.col("b.nome_cliente").alias("nome_b"), "distancia",
    )
