"""Score toxicity with two Kneser-Ney models, one of toxic and one of ordinary text.

The models predict each character from the four before it. Both back off to the
same lower-order model, counted over all labelled text, so an expression that is
rare in either class is judged by what both have in common. A passage's score is
the difference of its two log-likelihoods divided by its length; a document's is
that of its most toxic passage, turned into a probability by a logistic curve
fitted on documents that the counts have not seen.

Characters fall into 32 classes (letters without case, digits, separators, and
others), so there are at most 2^25 sequences to count whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage, fold, labelled_sample, utf8

CLASSES = 32
ORDER = 5
#: Characters in a passage.
PASSAGE = 8
#: Most labelled documents that the logistic curve is fitted on.
CURVE_ROWS = 10_000
#: Characters looked at together.
CHUNK = 1 << 21

_SIZE = CLASSES**ORDER
_GAP = b" " * PASSAGE  # keeps passages from reaching into the text before
_STEP = 16.0  # log-likelihood differences are stored in sixteenths


def _character_classes() -> np.ndarray:
    table = np.zeros(256, np.uint32)
    for k in range(26):
        table[[65 + k, 97 + k]] = k + 1
    table[48:58] = 27
    table[128:] = 28 + (np.arange(128, 256) & 3)
    return table


_CLASS_OF = _character_classes()


def _chunks(texts: list[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts: which ones, where each starts, and the sequence code at each character."""
    at = 0
    while at < len(texts):
        to, starts, size = at, [], PASSAGE
        while to < len(texts) and (to == at or size < CHUNK):
            starts.append(size)
            size += len(texts[to]) + PASSAGE
            to += 1
        data = _CLASS_OF[np.frombuffer(_GAP + _GAP.join(texts[at:to]) + _GAP, np.uint8)]
        code = data.copy()
        for back in range(1, ORDER):
            code[back:] |= data[:-back] << np.uint32(5 * back)
        yield slice(at, to), np.asarray(starts), code
        at = to


def count_sequences(docs: DataFrame, label: str) -> DataFrame:
    """How often each character sequence occurs by label: (``code``, ``toxic``, ``n``).

    ``docs`` holds ``text`` and the 0/1 column ``label``. Tasks count what they
    read before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = utf8(batch.column(0)), np.asarray(batch.column(1).to_pylist())
            for toxic in (0, 1):
                for _, _, code in _chunks([texts[i] for i in np.flatnonzero(labels == toxic)]):
                    codes, n = np.unique(code, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.astype(np.int32)), pa.array(np.full(len(codes), toxic, np.int32)), pa.array(n)],
                        ["code", "toxic", "n"],
                    )

    found = docs.select("text", F.col(label).cast("int")).mapInArrow(count, "code int, toxic int, n long")
    return found.groupBy("code", "toxic").agg(F.sum("n").alias("n"))


def _shared_backoff(before: np.ndarray) -> np.ndarray:
    """P(character | those before it) for all sequences of one length, one row for each context.

    ``before`` says for each sequence how many different characters come before it:
    the sequence counts that often.
    """
    contexts = before.reshape(-1, CLASSES).astype(np.float32)
    if len(contexts) == 1:
        return _interpolate(contexts, np.full((1, CLASSES), 1 / CLASSES), 0.75)
    shorter = (before > 0).reshape(CLASSES, -1).sum(axis=0)
    return _interpolate(contexts, np.tile(_shared_backoff(shorter), (CLASSES, 1)), 0.75)


def _interpolate(n: np.ndarray, shorter: np.ndarray, discount: float) -> np.ndarray:
    """Discounted relative frequencies; what the discount frees goes to the shorter context's model."""
    total = n.sum(axis=1, keepdims=True)
    freed = discount * (n > 0).sum(axis=1, keepdims=True)
    return np.where(total > 0, (np.maximum(n - discount, 0) + freed * shorter) / np.maximum(total, 1), shorter)


def contrast(counts: DataFrame) -> np.ndarray:
    """log P(character | toxic) - log P(character | ordinary) for every sequence, in sixteenths.

    ``counts`` holds ``code``, ``toxic`` and ``n``. The sequences that share their
    first character are worked out in one task, so the counts stay on the workers.
    Without text of either class every difference is 0.
    """
    result = np.zeros(_SIZE, np.int8)
    seen = counts.groupBy("toxic").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    if len(seen) < 2:
        return result
    discounts = {r["toxic"]: r["once"] / (r["once"] + 2 * r["twice"]) if r["once"] and r["twice"] else 0.75 for r in seen}
    block = _SIZE // CLASSES
    # At most one row for each sequence that is a character shorter: 2^20.
    before = counts.groupBy((F.col("code") % block).alias("shorter")).agg(F.count_distinct("code").alias("n")).toPandas()
    backoff = counts.sparkSession.sparkContext.broadcast(
        _shared_backoff(np.bincount(before["shorter"], before["n"], block)).astype(np.float32)
    )

    def differences(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        logs = []
        for label in (0, 1):
            part = own[own["toxic"] == label]
            dense = np.bincount(part["code"] % block, part["n"], block).reshape(-1, CLASSES).astype(np.float32)
            logs.append(np.log(_interpolate(dense, backoff.value, discounts[label])))
        steps = np.clip(np.rint(_STEP * (logs[1] - logs[0])), -127, 127).astype(np.int8)
        return pd.DataFrame({"first": [key[0]], "steps": [steps.tobytes()]})

    first = F.shiftright("code", 5 * (ORDER - 1)).alias("first")
    for row in counts.groupBy(first).applyInPandas(differences, "first int, steps binary").toLocalIterator():
        result[row["first"] * block : (row["first"] + 1) * block] = np.frombuffer(row["steps"], np.int8)
    return result


def worst_passage(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """The highest mean difference over any passage of each text; 0 for an empty text."""
    worst = np.zeros(len(texts))
    for part, starts, code in _chunks(texts):
        run = np.cumsum(table[code], dtype=np.int64)
        run[PASSAGE:] -= run[:-PASSAGE].copy()
        filled = np.array([len(t) > 0 for t in texts[part]])
        worst[part] = np.where(filled, np.maximum.reduceat(run, starts) / (_STEP * PASSAGE), 0)
    return worst


class ToxicityModel:
    """The two models' difference for every sequence, and the curve that makes it a probability."""

    def __init__(self, spark, table: np.ndarray) -> None:
        self._table = spark.sparkContext.broadcast(table)  # 32 MiB, whatever the corpus
        self.slope, self.shift = 1.0, 0.0

    def contrast(self, text: str = "text") -> Column:
        """The length-normalised log-likelihood difference of a text's most toxic passage."""
        table = self._table

        @F.arrow_udf("double")
        def worst(texts: pa.Array) -> pa.Array:
            return pa.array(worst_passage(utf8(texts), table.value), pa.float64())

        return worst(F.col(text))

    def toxicity(self, text: str = "text") -> Column:
        """The probability from 0 to 1 that a text is toxic; a null text scores as an empty one."""
        return 1 / (1 + F.exp(-(self.contrast(text) * self.slope + self.shift)))


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a small penalty."""
    w = np.zeros(2)
    design = np.column_stack([x, np.ones(len(x))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * w
        w += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Count all labelled text and fit the curve.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``; rows with a null ID
    or label are ignored, and of several labels for one ID the lowest counts. The
    fold :func:`vitrine.llm.common.fold` numbers 3 is left out of the counts; the
    curve is fitted on at most :data:`CURVE_ROWS` of its documents.
    """
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold() != 3))
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.min(label).alias("_label"))
    )
    # Labels grow with the corpus, so they are never broadcast.
    counted = docs.select("doc_id", "text").where(fold() != 3).join(known.hint("merge"), F.col("doc_id") == F.col("_id"))
    model = ToxicityModel(docs.sparkSession, contrast(cut_lineage(count_sequences(counted, "_label"))))
    unseen = labelled_sample(docs, labels.where(fold() == 3), label, CURVE_ROWS, model.contrast(), "x").toPandas()
    if unseen["label"].nunique() == 2:
        model.slope, model.shift = fit_curve(unseen["x"].to_numpy(), unseen["label"].to_numpy(float))
    return model
