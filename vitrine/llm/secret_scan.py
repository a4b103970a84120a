"""Find credentials in text by known forms and by tests of randomness.

Known forms are assignments to names like ``password``, cloud access keys and
long hexadecimal strings. Other long strings of letters and digits are judged by
what a generator leaves behind: symbols used evenly (chi-squared), no trend
(runs around the median) and no memory (serial correlation). Ordinary words use
their alphabet unevenly, and the longer a string, the more plainly so; each
string is therefore compared with ordinary text of its own length and alphabet,
and the strings of a document are accepted together at a fixed false discovery rate.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.common import utf8

#: Known forms: pattern, the group whose length counts, and its least length.
KNOWN = {
    "assign": (
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
        2, 6,
    ),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]+"), 0, 24),
}
LONG = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
FALSE_DISCOVERIES = 0.01
#: A generator's output fails the battery this rarely.
REJECT = 0.001


@dataclass(frozen=True)
class Encoding:
    """An alphabet, and how unevenly ordinary text uses it (k times the sum of squared shares, minus 1)."""

    symbols: bytes
    unevenness: float


ENCODINGS = (
    Encoding(b"0123456789abcdef", 0.6),
    Encoding(b"0123456789ABCDEF", 0.6),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.2),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 3.2),
)


def _encoding(value: bytes) -> Encoding | None:
    """The smallest alphabet that holds every symbol."""
    return next((e for e in ENCODINGS if not value.translate(None, e.symbols)), None)


def _two_sided(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def ordinary_chance(value: bytes) -> float:
    """The chance that ordinary text of this length looks as random; 1 if the string fails the battery.

    Symbol counts of ordinary text follow a non-central chi-squared distribution
    whose centre moves away in proportion to the length, so short strings stay
    unproven and long ones are told apart.
    """
    value = value.rstrip(b"=")
    encoding = _encoding(value)
    if encoding is None or len(value) < 2:
        return 1.0
    k, n = len(encoding.symbols), len(value)
    codes = np.array([encoding.symbols.index(b) for b in value])
    uneven = float((np.bincount(codes, minlength=k) ** 2).sum() * k / n - n)
    too_uneven = 0.5 * erfc((uneven - (k - 1)) / sqrt(2 * (k - 1)) / sqrt(2))

    above = codes > np.median(codes)
    high, low = int(above.sum()), int((~above).sum())
    if not high or not low:
        return 1.0
    runs, expected = 1 + int((above[1:] != above[:-1]).sum()), 1 + 2 * high * low / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    trend = _two_sided((runs - expected) / sqrt(spread)) if spread > 0 else 0.0

    centred = codes - codes.mean()
    memory = _two_sided(float((centred[1:] * centred[:-1]).sum() / (centred**2).sum()) * sqrt(n))
    if min(too_uneven, trend, memory) < REJECT / 3:
        return 1.0
    shift = n * encoding.unevenness
    return 0.5 * erfc((k - 1 + shift - uneven) / sqrt(2 * (k - 1 + 2 * shift)) / sqrt(2))


def _discoveries(chances: list[float]) -> float:
    """The highest chance accepted at the false discovery rate (Benjamini-Hochberg)."""
    return max((p for i, p in enumerate(sorted(chances), 1) if p <= FALSE_DISCOVERIES * i / len(chances)), default=-1.0)


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, in bytes; the end is exclusive.

    Spans of kind ``random`` come from the tests and never overlap the others.
    """
    long = [m.span() for m in LONG.finditer(text)]
    assigned = b":" in text or b"=" in text
    found = [
        (kind, *m.span())
        for kind, (pattern, group, least) in KNOWN.items()
        if (assigned if kind == "assign" else long)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    found.sort(key=lambda s: s[1])
    starts, reached = [s[1] for s in found], [0, *accumulate((s[2] for s in found), max)]
    # Free of all found spans that start before its end.
    rest = [s for s in long if reached[bisect_left(starts, s[1])] <= s[0]]
    if rest:
        chances = [ordinary_chance(text[start:end]) for start, end in rest]
        # Strings that fail the battery are no candidates, so they don't raise the bar for the others.
        accepted = _discoveries([chance for chance in chances if chance < 1])
        found += [("random", *span) for span, chance in zip(rest, chances, strict=True) if chance <= accepted]
    return sorted(found, key=lambda s: s[1])


def _in_characters(text: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Byte positions as positions in characters."""
    place, last = {0: 0}, 0
    for at in sorted({at for span in spans for at in span[1:]} - {0}):
        place[at] = place[last] + len(text[last:at].decode())
        last = at
    return [{"kind": kind, "start": place[start], "end": place[end]} for kind, start, end in spans]


def _secret_spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([_in_characters(t, find_secrets(t)) for t in utf8(texts)], kind)


def secret_spans(text: str = "text") -> Column:
    """The secrets of a text as (kind, start, end) in characters, by start and then by kind.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``. A null or empty text has none.
    """
    return F.arrow_udf(_secret_spans, "array<struct<kind: string, start: long, end: long>>")(text)
