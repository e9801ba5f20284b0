"""Toxic texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Features are hashed n-grams of 3 to 5 characters, present or not. Each is scaled by the log ratio of its smoothed
frequencies in toxic and other texts; a logistic regression on the scaled features gives the weights. Learning uses a
bounded sample of labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .wordhash import mix

ORDERS = (3, 4, 5)
BITS = 18
#: Labelled texts that the classifier is fitted on at most, chosen by a hash of their ids.
SAMPLE = 20_000
#: N-grams that get a weight: those whose log-count ratio stands out most from chance.
FEATURES = 1024
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
#: Characters that are hashed in one go.
_PIECE = 1 << 16


@dataclass
class Model:
    """Weight of each hashed n-gram, most of them 0, and the intercept."""

    weights: np.ndarray
    intercept: float


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text in lower case, piece by piece; pieces overlap so that none is lost."""
    data = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    for at in range(0, len(data), _PIECE):
        part = data[at : at + _PIECE + max(ORDERS) - 1].astype(np.uint64)
        for n in ORDERS:
            m = min(_PIECE, len(part) - n + 1)
            if m > 0:
                total = part[:m] * _STEPS[0]
                for k in range(1, n):
                    total += part[k : k + m] * _STEPS[k]
                yield (mix(total + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int32)


def _present(text: str | None, slot: np.ndarray | None = None) -> np.ndarray:
    """The distinct n-grams of a text, or the slots of those that have one."""
    there = np.zeros((1 << BITS) if slot is None else int(slot.max()) + 1, dtype=bool)
    for part in ngrams(text):
        if slot is None:
            there[part] = True
        else:
            known = slot[part]
            there[known[known >= 0]] = True
    return np.flatnonzero(there)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, rows = np.zeros((2, 1 << BITS), np.int32), [0, 0]
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
            counts[label, _present(text.as_py())] += 1
            rows[label] += 1
    yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(rows, pa.int64()),
                                      pa.array([c.tobytes() for c in counts])], names=["label", "texts", "counts"])


def _selected(slot: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_present(t.as_py(), slot).astype(np.int32) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))],
                                             names=["label", "slots"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, block: int = 2000) -> np.ndarray:
    """Newton's method for a logistic regression; the last column of ``x`` is constant and not penalized.

    Sums run over blocks of rows, so that no second copy of ``x`` is held.
    """
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(30):
        gradient, curve = ridge * w, np.diag(ridge)
        for at in range(0, len(x), block):
            part = x[at : at + block]
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            gradient += part.T @ (p - y[at : at + block])
            curve += (part * np.maximum(p * (1 - p), 1e-6)[:, None].astype(x.dtype)).T @ part
        step = np.linalg.solve(curve, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit(texts: DataFrame, features: int = FEATURES, penalty: float = 1.0) -> Model:
    """Fit the classifier on ``(text, label)``, label 0 or 1. The rows must be few enough to fit on.

    Without texts of both labels all weights are 0 and the score is the smoothed share of label 1.
    """
    checkpoint_dir(texts.sparkSession)
    texts = texts.select("text", F.col("label").cast("int").alias("label")).repartition(16).checkpoint()
    counts, rows = np.zeros((2, 1 << BITS)), np.zeros(2)
    for label, n, raw in texts.mapInArrow(_counted, "label int, texts long, counts binary").toLocalIterator():
        counts[label] += np.frombuffer(raw, np.int32)
        rows[label] += n
    if not rows.all():
        return Model(np.zeros(1 << BITS, np.float32), float(np.log((rows[1] + 1) / (rows[0] + 1))))
    share = (counts + 1) / (rows[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    clear = np.abs(ratio) / np.sqrt((1 / (counts + 1)).sum(axis=0))
    chosen = np.sort(np.argsort(-clear, kind="stable")[:features])
    slot = np.full(1 << BITS, -1, np.int32)
    slot[chosen] = np.arange(len(chosen))
    x, y = np.zeros((int(rows.sum()), len(chosen) + 1), np.float32), np.zeros(int(rows.sum()))
    x[:, -1] = 1
    for i, (label, slots) in enumerate(texts.mapInArrow(_selected(slot), "label int, slots array<int>").toLocalIterator()):
        x[i, slots], y[i] = ratio[chosen][slots], label
    w = _logistic(x, y, penalty)
    weights = np.zeros(1 << BITS, np.float32)
    weights[chosen] = w[:-1] * ratio[chosen]
    return Model(weights, float(w[-1]))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without any known n-gram."""
    known = np.flatnonzero(model.weights)
    slot = np.full(1 << BITS, -1, np.int32)
    slot[known] = np.arange(len(known))
    shared = docs.sparkSession.sparkContext.broadcast((slot, model.weights[known].astype(np.float64), model.intercept))

    def scored(text: pa.Array) -> pa.Array:
        slots, weights, intercept = shared.value
        sums = [weights[_present(t.as_py(), slots)].sum() if len(weights) else 0.0 for t in text]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums) + intercept, -500, 500))), pa.float64())

    return F.arrow_udf(scored, "double")(F.col(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, by their checksum: their labels are never learnt."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled rows outside the held-out fifth. Null labels and ids are passed over."""
    chosen = (labels.filter(~held_out()).filter("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every whole text of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
