"""Customers registered twice are found by name and state. All names are made up for the tests."""

from __future__ import annotations

import itertools
import random

from tests import builders as b
from vitrine.plans import duplicates, silver


def _pairs(spark, rows):
    found = duplicates.duplicate_customers(silver.clean_customers(b.customers(spark, rows))).collect()
    assert len({(r[0], r[1]) for r in found}) == len(found)
    return {(r["id_cliente_a"], r["id_cliente_b"]): r["distancia"] for r in found}


def test_spelling_titles_and_accents_do_not_hide_a_duplicate(spark):
    rows = [
        b.customer("C1", "Dra. JOÃO  SILVA"), b.customer("C2", "joao silva "), b.customer("C3", "João Silvo"),
        b.customer("C4", "Joao Silva", "RJ"), b.customer("C5", "Joana Silva"), b.customer("C6", "Joao Silvas", "sp"),
        b.customer("C7", None), b.customer("C8", None), b.customer("C9", ""), b.customer("D1", "Sr. "),
        b.customer("D2", "Joao Silva", None), b.customer(None, "Joao Silva"),
    ]
    assert _pairs(spark, rows) == {
        ("C1", "C2"): 0, ("C1", "C3"): 1, ("C2", "C3"): 1, ("C1", "C6"): 1, ("C2", "C6"): 1,
    }
    assert _pairs(spark, []) == {}


def _at_most_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_all_pairs_of_short_names_equal_brute_force(spark):
    chance = random.Random(5)
    names = {f"C{i:03}": "".join(chance.choice("abc") for _ in range(chance.randint(1, 6))) for i in range(150)}
    expected = {
        (one, other): int(names[one] != names[other])
        for one, other in itertools.combinations(sorted(names), 2)
        if _at_most_one_edit(names[one], names[other])
    }
    assert _pairs(spark, [b.customer(*row) for row in names.items()]) == expected
