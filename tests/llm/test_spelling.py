"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from vitrine.llm.spelling import LETTERS, neighbour_hashes, reduced_hash, spelling_variants


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


def test_all_pairs(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("ab\N{LATIN SMALL LETTER E WITH ACUTE}", k=draw.randint(3, 6))) for _ in range(250)]
    drawn = draw.choices(words, [1 / (k + 1) ** 1.3 for k in range(250)], k=12_000)
    docs = [(" ".join(drawn[k : k + 100]).replace("a", "A", 5),) for k in range(0, len(drawn), 100)]
    n = {w: k for w, k in Counter(drawn).items() if len(w) >= 4 and k >= 3}
    forms, near = {}, {}
    for word in n:
        near[word] = [w for w in n if _near(w, word)]
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best and n[best] >= 2 * n[word] else None
    found = spelling_variants(spark.createDataFrame(docs, "text string"), least_letters=4, least_count=3, ratio=2).collect()
    assert {r["word"]: r["n"] for r in found} == n
    for r in found:
        root = r["word"]
        while forms[root]:
            root = forms[root]
        form = forms[r["word"]]
        assert (r["n_near"], r["form"], r["form_n"], r["root"]) == (len(near[r["word"]]), form, form and n[form], root)
    assert max(map(len, near.values())) > 5
    assert any(forms[f] for f in forms.values() if f)


def test_neighbourhoods_hold_every_edit():
    draw = random.Random(7)
    for word in ("abcdef", "aaaaaa", "\N{LATIN SMALL LETTER E WITH ACUTE}tudes"):
        around = {int(h) for _, hashes in neighbour_hashes([word]) for h in hashes}
        for _ in range(200):
            at, letter = draw.randrange(6), draw.choice("abcxyz" + LETTERS[-1])
            for edited in (word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]):
                assert int(reduced_hash([edited])[0]) in around
