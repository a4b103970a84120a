"""Score text quality with a generalised additive model with pairwise interactions.

Each text becomes a few numbers (:data:`FEATURES`). Boosting visits the features
in turn and fits a shallow tree of one feature to the current error; the trees of
a feature add up to a lookup table over its bins. Then the pairs of features that
explain most of the remaining error get two-dimensional tables in the same way.
A score is the logistic of the sum of one entry from each table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import labelled_sample, utf8

#: Most labelled documents that the model is fitted on.
FIT_ROWS = 20_000
BINS = 32
PAIR_BINS = 8

FEATURES = (
    "bytes", "words", "word length", "upper case", "digits", "symbols", "bars", "exclamations",
    "stops and commas", "line ends", "outside ASCII", "byte entropy", "distinct words", "distinct lines",
)


def _class(characters: str | bytes) -> np.ndarray:
    table = np.zeros(256)
    table[list(characters.encode() if isinstance(characters, str) else characters)] = 1
    return table


_UPPER, _LOWER, _DIGIT = _class(bytes(range(65, 91))), _class(bytes(range(97, 123))), _class("0123456789")
_SHARES = np.stack(
    [_UPPER, _DIGIT, _class("#$%&*@^~=+<>{}[]\\_"), _class("|"), _class("!?"), _class(".,;:"),
     _class("\n"), _class(bytes(range(128, 256)))], axis=1,
)


def features(texts: list[bytes]) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; an empty text has zeros."""
    counts = np.zeros((len(texts), 256))
    rest = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        counts[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        words, lines = text.split(), text.split(b"\n")
        rest[row] = len(words), len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines) if text else 0
    size = counts.sum(axis=1)
    shares = counts / np.maximum(size, 1)[:, None]
    entropy = -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=1)
    words = rest[:, 0]
    return np.column_stack(
        [np.log1p(size), np.log1p(words), size / np.maximum(words, 1), shares @ _SHARES, entropy, rest[:, 1:]]
    ).astype(np.float32)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: one for each feature, and one for each chosen pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        coarse = {j: np.searchsorted(self.pair_edges[j], x[:, j], side="right") for pair in self.pairs for j in pair}
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over ordered bins, as its value in each bin."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(left_g):
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        at = int(np.argmax(gain)) + 1
        if gain[at - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of one feature with a cut of the other on either side; its values and gain."""
    best, best_gain = np.zeros_like(g), -1.0
    for turned in (False, True):
        gg, hh = (g.T, h.T) if turned else (g, h)
        for at in range(1, len(gg)):
            halves = [_tree(gg[s].sum(axis=0), hh[s].sum(axis=0), 1) for s in (slice(at), slice(at, None))]
            value = np.vstack([np.tile(halves[0], (at, 1)), np.tile(halves[1], (len(gg) - at, 1))])
            gain = float((2 * gg * value - (hh + 0.02) * value * value).sum())
            if gain > best_gain:
                best, best_gain = (value.T if turned else value), gain
    return best, best_gain


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Fit the tables by cyclic boosting on the logistic loss.

    With labels of one class only, or none, every score is that class's share
    (one half without labels).
    """
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    edges = [_edges(x[:, j], BINS) if len(y) else np.empty(0) for j in range(x.shape[1])]
    coarse_edges = [_edges(x[:, j], PAIR_BINS) if len(y) else np.empty(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse_edges, {})
    if len(np.unique(y)) < 2:
        return model
    binned = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(edges)]
    coarse = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(coarse_edges)]
    total = np.full(len(y), model.intercept)

    def sums(bins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)

    for _ in range(rounds):
        for j, bins in enumerate(binned):
            step = rate * _tree(*sums(bins, len(model.tables[j])), depth=2)
            model.tables[j] += step
            total += step[bins]

    shape = {(a, b): (len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1) for a, b in combinations(range(x.shape[1]), 2)}
    cells = {(a, b): coarse[a] * n + coarse[b] for (a, b), (_, n) in shape.items()}

    def pair_tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        g, h = sums(cells[pair], shape[pair][0] * shape[pair][1])
        return _pair_tree(g.reshape(shape[pair]), h.reshape(shape[pair]))

    gains = {pair: pair_tree(pair)[1] for pair in cells}
    model.pairs = {pair: np.zeros(shape[pair]) for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 5):
        for pair, table in model.pairs.items():
            step = rate * pair_tree(pair)[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _feature_row(text: pa.Array) -> pa.Array:
    return pa.array(list(features(utf8(text))), pa.list_(pa.float32()))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit the model on at most ``rows`` labelled documents.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``. Rows with a null
    ID or label are ignored.
    """
    found = labelled_sample(docs, labels, label, rows, F.arrow_udf(_feature_row, "array<float>")("text"), "features").toPandas()
    x = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)), np.float32)
    return fit(x, found["label"].to_numpy(dtype=float))


def quality(model: AdditiveModel, text: str = "text") -> Column:
    """A text's score from 0 to 1; a null text scores as an empty one.

    The score depends on the text alone, so repeated rows score alike and other
    columns of the table play no part.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(features(utf8(texts.slice(at, 1024)))) for at in range(0, len(texts), 1024)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(F.col(text))
