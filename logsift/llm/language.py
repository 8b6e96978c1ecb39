"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, forwards and backwards, and gives every position a
probability for each language; a document gets the mean over all its positions. It is trained in
numpy by backpropagation through time on a bounded sample of labelled documents of each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logsift.llm import texts

WINDOW = 128  # bytes read in one go; every byte of a text lies in one window
UNKNOWN = "und"


@dataclass
class Model:
    """Languages and weights: for each direction the input table, recurrent and output matrix, then the output bias."""

    languages: list[str]
    weights: list[np.ndarray]


def _start(hidden: int, classes: int, random: np.random.Generator) -> list[np.ndarray]:
    shapes = [(257, 3 * hidden), (hidden, 3 * hidden), (hidden, classes)] * 2 + [(classes,)]
    return [(random.standard_normal(s) * (0.3 if len(s) > 1 else 0)).astype(np.float32) for s in shapes]


def _forward(codes: np.ndarray, table: np.ndarray, recurrent: np.ndarray, keep: list | None = None):
    """Yield the hidden state after each row of `codes` (time x windows); gates go to `keep` for training."""
    n = recurrent.shape[0]
    h = np.zeros((codes.shape[1], n), np.float32)
    for row in codes:
        given, own = table[row], h @ recurrent
        gates = given[:, : 2 * n] + own[:, : 2 * n]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5  # a logistic curve
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + reset * own[:, 2 * n :])
        if keep is not None:
            keep.append((h, update, reset, new, own[:, 2 * n :]))
        h = new + update * (h - new)
        yield h


def _backward(codes, recurrent, steps, into, d_table, d_recurrent) -> None:
    """Add the gradients of one direction, given the gradient `into` of the hidden state at each time."""
    n = recurrent.shape[0]
    dh = np.zeros_like(steps[0][0])
    for t in range(len(codes) - 1, -1, -1):
        h, update, reset, new, own = steps[t]
        dh = dh + into[t]
        d_new = dh * (1 - update) * (1 - new * new)
        d_update = dh * (h - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_recurrent += h.T @ d_own
        np.add.at(d_table, codes[t], np.concatenate([d_own[:, : 2 * n], d_new], axis=1))
        dh = dh * update + d_own @ recurrent.T


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all windows of all texts (time x windows, 256 after a text's end), their text and length."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + number * WINDOW
    length = np.minimum(WINDOW, offsets[owner + 1] - starts)
    at = starts + np.arange(WINDOW)[:, None]
    inside = np.arange(WINDOW)[:, None] < length
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else np.uint8(0), np.int16(256)), owner, length


def train(rows: list[tuple[str, str]], hidden: int = 8, steps: int = 300, batch: int = 192, rate: float = 0.02, seed: int = 7) -> Model:
    """Fit the network to (text, language) rows with Adam. The same rows give the same model."""
    random = np.random.default_rng(seed)
    languages = sorted({y for _, y in rows})
    if not languages:
        return Model([UNKNOWN], _start(hidden, 1, random))
    codes, owner, length = _windows(*texts.utf8(pa.array([t for t, _ in rows], pa.string())))
    target = np.array([languages.index(y) for _, y in rows])[owner]
    weights = _start(hidden, len(languages), random)
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    of_language = [np.flatnonzero(target == k) for k in range(len(languages))]
    of_language = [x for x in of_language if len(x)]
    span = WINDOW // 2  # half windows teach as much in half the time
    for step in range(1, steps + 1 if of_language else 1):
        picked = np.concatenate([random.choice(x, -(-batch // len(of_language))) for x in of_language])
        x, y, real = codes[:span, picked], target[picked], np.arange(span)[:, None] < length[picked]
        kept: list[list] = [[], []]
        ahead = np.stack(list(_forward(x, *weights[:2], kept[0])))
        behind = np.stack(list(_forward(x[::-1], *weights[3:5], kept[1])))[::-1]
        d = _softmax(ahead @ weights[2] + behind @ weights[5] + weights[6])
        d[:, np.arange(len(y)), y] -= 1
        d *= real[:, :, None] / np.float32(real.sum())
        slopes = [np.zeros_like(w) for w in weights]
        slopes[2], slopes[5] = (np.tensordot(h, d, ((0, 1), (0, 1))) for h in (ahead, behind))
        slopes[6] = d.sum(axis=(0, 1))
        _backward(x, weights[1], kept[0], d @ weights[2].T, slopes[0], slopes[1])
        _backward(x[::-1], weights[4], kept[1], (d @ weights[5].T)[::-1], slopes[3], slopes[4])
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):
            np.clip(g, -1, 1, out=g)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= np.float32(rate * (1 - step / (steps + 1))) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(languages, weights)


def _read(codes: np.ndarray, table: np.ndarray, recurrent: np.ndarray):
    """The states that `_forward` gives, but hidden x windows: long rows are several times faster to read texts with.

    The yielded array is reused for the next position.
    """
    n, width = recurrent.shape[0], codes.shape[1]
    half = np.repeat(np.float32([0.5, 0.5, 1]), n)  # a logistic curve is a tanh of half its input
    given_by, own_by = np.ascontiguousarray((table * half).T), np.ascontiguousarray((recurrent * half).T)
    h, given, own = (np.zeros((k * n, width), np.float32) for k in (1, 3, 3))
    gates, new = given[: 2 * n], given[2 * n :]
    update, reset = gates[:n], gates[n:]
    for row in codes:
        np.take(given_by, row, axis=1, out=given, mode="clip")
        np.matmul(own_by, h, out=own)
        gates += own[: 2 * n]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset *= own[2 * n :]
        new += reset
        np.tanh(new, out=new)
        h -= new
        h *= update
        h += new
        yield h


def probabilities(model: Model, array: pa.Array, at_once: int = 4096) -> np.ndarray:
    """Mean language probabilities over all byte positions of each text; zeros for an empty text."""
    table, recurrent, out, table_back, recurrent_back, out_back, bias = model.weights
    codes, owner, length = _windows(*texts.utf8(array))
    total = np.zeros((len(array), len(model.languages)))
    for k in range(0, len(owner), at_once):
        x, who, real = codes[:, k : k + at_once].astype(np.intp), owner[k : k + at_once], length[k : k + at_once]
        scores = np.stack([out.T @ h for h in _read(x, table, recurrent)])
        scores += bias[:, None]
        pooled = np.zeros((len(bias), x.shape[1]), np.float32)
        for t, h in zip(range(WINDOW - 1, -1, -1), _read(x[::-1], table_back, recurrent_back), strict=True):
            likely = scores[t]
            likely += out_back.T @ h
            likely -= likely.max(axis=0)
            np.exp(likely, out=likely)
            likely *= (t < real) / likely.sum(axis=0)
            pooled += likely
        np.add.at(total, who, pooled.T)
    return total / np.maximum(1, np.bincount(owner, length, len(array)))[:, None]


def predictor(model: Model):
    """A function from an array of texts to the language and score of each."""

    def predict(array: pa.Array) -> dict:
        found = probabilities(model, array)
        best = found.argmax(axis=1)
        lettered = pc.fill_null(pc.match_substring_regex(array, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return {
            "lang_pred": [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)],
            "score": np.where(lettered, np.clip(found[np.arange(len(best)), best], 0, 1), 0.0),
        }

    return predict


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """The likeliest language of every whole text and its probability.

    A text that is NULL or has no letter is `und` with score 0. Repeated rows are judged alike.
    """
    return texts.map_texts(documents, ["doc_id"], "lang_pred string, score double", lambda: predictor(model))


def keep_known(documents: DataFrame, model: Model, least: float = 0.35) -> DataFrame:
    """The documents, with all their columns, whose language is known with a score of at least `least`."""
    judged = texts.map_texts(documents, documents.columns, "_lang string, _score double", lambda: _renamed(predictor(model)))
    return judged.where((F.col("_lang") != UNKNOWN) & (F.col("_score") >= least)).select(*documents.columns)


def _renamed(predict):
    return lambda array: {"_lang": (found := predict(array))["lang_pred"], "_score": found["score"]}


def labelled_sample(documents: DataFrame, per_language: int = 200) -> list[tuple[str, str]]:
    """Texts and languages of up to `per_language` labelled documents of each language, chosen by a hash of `doc_id`.

    Documents whose crc32 of `doc_id` has remainder 2 by 4 are held out.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL AND crc32(CAST(doc_id AS STRING)) % 4 <> 2")
    turn = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = labelled.select("doc_id", "lang").distinct().withColumn("turn", turn).where(F.col("turn") <= per_language).drop("turn")
    rows = labelled.select("doc_id", "text", "lang").join(F.broadcast(ids), ["doc_id", "lang"]).distinct().orderBy("doc_id", "text", "lang").collect()
    return [(r.text, r.lang) for r in rows]


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Train on labelled documents that are not held out, then predict the language of every stored one."""
    documents = texts.documents(spark, root)
    held_out = F.coalesce(F.expr("crc32(CAST(doc_id AS STRING)) % 4 = 2"), F.lit(False))
    return identify(documents, train(labelled_sample(documents))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
