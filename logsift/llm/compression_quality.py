"""A quality classifier built on compression.

One zstandard dictionary is trained on good labelled texts and one on bad ones. A text that
compresses better with the good dictionary is likely good: the difference of both sizes, as a share
of their sum, goes through a logistic curve fitted on labelled texts that neither dictionary saw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import texts

PIECE = 2048  # bytes compressed at a time, so that the dictionaries count throughout a long text
LEVEL = 3


@dataclass(frozen=True)
class Model:
    """Dictionaries of the good and bad texts, and slope and offset of the logistic curve."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0


def _difference(model: Model):
    """A function from text bytes to (bad size - good size) / (bad size + good size)."""
    coders = [
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
        for d in (model.good, model.bad)
    ]

    def measure(raw: bytes) -> float:
        pieces = [raw[i : i + PIECE] for i in range(0, len(raw), PIECE)]
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in coders)
        return (bad - good) / (bad + good) if pieces else 0.0

    return measure


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve with both classes weighted alike, by Newton's method."""
    scale = float(np.std(x)) or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        slope = a.T @ (weight * (y - p)) - 1e-3 * w
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2)
        w = w + np.linalg.solve(curve, slope)
    return float(w[0] / scale), float(w[1])


def fit(rows: list[tuple[str | None, int]], size: int = 110 << 10) -> Model:
    """Fit a model to (text, label) rows; with a label missing from them, every score is 0.5.

    Every other row of each class trains the dictionaries, and the rest fit the curve.
    """
    raw = {k: [(t or "").encode() for t, y in rows if y == k] for k in (0, 1)}
    dictionaries = {}
    for k, found in raw.items():
        pieces = [t[i : i + PIECE] for t in found[::2] for i in range(0, len(t), PIECE)]
        try:
            dictionaries[k] = zstandard.train_dictionary(size, pieces, k=256, d=8).as_bytes()
        except zstandard.ZstdError:  # too few texts to train on: they are the dictionary themselves
            dictionaries[k] = b"\n".join(pieces)[:size]
    if not all(raw.values()):
        return Model(b"", b"", 0.0)
    model = Model(dictionaries[1], dictionaries[0])
    measure = _difference(model)
    held = [(measure(t), k) for k, found in raw.items() for t in found[1::2] or found]
    return Model(model.good, model.bad, *_logistic(*np.array(held, float).T))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> list[tuple[str | None, int]]:
    """Up to `per_class` texts of each quality label, chosen by a hash of `doc_id`.

    Documents whose crc32 of `doc_id` has remainder 1 by 3 are held out.
    """
    free = labels.where("crc32(CAST(doc_id AS STRING)) % 3 <> 1")
    good, bad = (texts.some_rows(free.where(F.col("quality") == k).select("doc_id", "quality"), per_class) for k in (1, 0))
    rows = documents.select("doc_id", "text").join(good.unionAll(bad), "doc_id")
    return [(r.text, r.quality) for r in rows.orderBy("quality", F.xxhash64("doc_id"), "doc_id", "text").collect()]


def _scores(model: Model):
    measure = _difference(model) if model.good else lambda raw: 0.0

    def compute(array: pa.Array) -> dict:
        x = np.array([measure((t or "").encode()) for t in array.to_pylist()], float)
        score = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return compute


def score(documents: DataFrame, model: Model) -> DataFrame:
    """The quality score (0 to 1) of every whole text; NULL and empty texts get the curve's middle value."""
    return texts.map_texts(documents, ["doc_id"], "score double, predicted int", lambda: _scores(model))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fit on labelled documents that are not held out, then score every stored document."""
    documents = texts.documents(spark, root)
    model = fit(labelled_sample(documents, spark.read.parquet(f"{root}/labels.parquet")))
    held_out = F.coalesce(F.expr("crc32(CAST(doc_id AS STRING)) % 3 = 1"), F.lit(False))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
