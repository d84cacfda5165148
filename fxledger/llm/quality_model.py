"""Quality classifier that weighs the passages of a text by attention.

Labels belong to whole texts, but often a few passages decide.  Each text is a
bag of passages of 100 words.  A passage becomes a vector of surface measures
and is encoded by a small layer; gated attention gives it a weight within its
text; the weighted mean of the encodings is scored.  Encoder, attention and
score are learned together from the text labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.words import split_words

PASSAGE_WORDS = 100
# The model is fitted on at most so many labelled texts, picked by a hash of their id.
MAX_TRAINING_TEXTS = 4000
HIDDEN = 16
STEPS = 400
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-3
MIN_SCORE = 0.3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"#*$%&|<>",
            b"\"'()[]{}-_/\\+=@^`~", bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.intp)
for _i, _bytes in enumerate(_CLASSES):
    _CLASS_OF[list(_bytes)] = _i
N_MEASURES = len(_CLASSES) + 6


def passage_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text row, measures) of every passage; a text without words is one passage of zeros."""
    owners, measures = [], []
    for words in split_words(texts):
        n = np.diff(words.bounds)
        passages = np.maximum(-(-n // PASSAGE_WORDS), 1)
        owner = np.repeat(np.arange(len(n)), passages)
        own = np.zeros((len(owner), N_MEASURES))
        within = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], n)
        passage = np.repeat(np.cumsum(passages) - passages, n) + within // PASSAGE_WORDS
        size = np.bincount(passage, minlength=len(owner))
        full = np.maximum(size, 1)
        lengths = words.ends - words.starts
        chars = np.maximum(np.bincount(passage, lengths, len(owner)), 1)
        # Bytes of white space between words fall to a class of their own and are left out.
        byte_passage = np.repeat(passage, lengths)
        byte = np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        classes = np.bincount(byte_passage * (len(_CLASSES) + 1) + _CLASS_OF[words.data[byte]],
                              minlength=len(owner) * (len(_CLASSES) + 1)).reshape(len(owner), -1)
        own[:, :len(_CLASSES)] = classes[:, :-1] / chars[:, None]
        same = np.zeros(len(passage), dtype=bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
        order = np.lexsort((words.hashes, passage))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
        distinct = np.bincount(passage[order][new], minlength=len(owner))
        own[:, len(_CLASSES):] = np.stack([
            chars / full / 10, np.bincount(passage, same, len(owner)) / full, distinct / full,
            distinct / np.sqrt(full) / 10, size / PASSAGE_WORDS, np.log1p(n[owner]) / 10], axis=1)
        owners.append(owner + words.first)
        measures.append(own)
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros((0, N_MEASURES))
    return np.concatenate(owners), np.concatenate(measures)


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(w: dict, x: np.ndarray, owner: np.ndarray, n: int) -> dict:
    """Scores of `n` texts and what their gradient needs.  Passages are sorted by text."""
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    signal, gate = np.tanh(code @ w["signal"]), 1 / (1 + np.exp(-(code @ w["gate"])))
    energy = (signal * gate) @ w["attend"]
    starts = np.searchsorted(owner, np.arange(n))
    energy = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
    share = energy / np.add.reduceat(energy, starts)[owner]
    mean = np.add.reduceat(share[:, None] * code, starts)
    score = 1 / (1 + np.exp(-np.clip(mean @ w["score"] + w["score_bias"], -30, 30)))
    return {"code": code, "signal": signal, "gate": gate, "share": share, "mean": mean, "score": score}


def _gradient(w: dict, x: np.ndarray, owner: np.ndarray, y: np.ndarray) -> dict:
    f = _forward(w, x, owner, len(y))
    error = (f["score"] - y) / len(y)
    to_mean = error[:, None] * w["score"]
    inner = np.einsum("ij,ij->i", to_mean[owner], f["code"] - f["mean"][owner])
    to_energy = f["share"] * inner
    to_signal = to_energy[:, None] * w["attend"] * f["gate"] * (1 - f["signal"] ** 2)
    to_gate = to_energy[:, None] * w["attend"] * f["signal"] * f["gate"] * (1 - f["gate"])
    to_code = f["share"][:, None] * to_mean[owner] + to_signal @ w["signal"].T + to_gate @ w["gate"].T
    to_code *= 1 - f["code"] ** 2
    return {"score": f["mean"].T @ error, "score_bias": error.sum(), "attend": (f["signal"] * f["gate"]).T @ to_energy,
            "signal": f["code"].T @ to_signal, "gate": f["code"].T @ to_gate,
            "encode": x.T @ to_code, "encode_bias": to_code.sum(axis=0)}


def fit(owner: np.ndarray, measures: np.ndarray, labels: np.ndarray) -> Model:
    """Learn from passages (sorted by text) and one label per text."""
    random = np.random.default_rng(7)
    mean, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-3
    x = np.clip((measures - mean) / scale, -8, 8)
    w = {"encode": random.normal(0, 0.3, (x.shape[1], HIDDEN)), "encode_bias": np.zeros(HIDDEN),
         "signal": random.normal(0, 0.3, (HIDDEN, HIDDEN)), "gate": random.normal(0, 0.3, (HIDDEN, HIDDEN)),
         "attend": random.normal(0, 0.3, HIDDEN), "score": np.zeros(HIDDEN), "score_bias": np.float64(0)}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, g in _gradient(w, x, owner, labels).items():
            g = g + WEIGHT_DECAY * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w[k] = w[k] - LEARNING_RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return Model(mean, scale, w)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, measures = passage_measures(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(owner)), batch.column(2).take(pa.array(owner)),
             pa.array(list(measures), pa.list_(pa.float64()))], names=["id", "label", "measures"])


def _score_batches(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, measures = passage_measures(batch.column(1))
            x = np.clip((measures - model.mean) / model.scale, -8, 8)
            score = _forward(model.weights, x, owner, batch.num_rows)["score"] if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> DataFrame:
    """Probability that a text is good, learned from labelled ones.

    Returns one row per row of `docs`: id, held_out, score (0 to 1) and
    predicted (1 from a score of 0.3).  Texts whose crc32 of the id leaves no
    remainder by 5 are held out: their labels are never learned.  A NULL or
    empty text is scored as a text without words.  NULL labels are ignored, and
    columns of `docs` other than the two named never reach the model.  Rows that
    repeat an id are scored each.  Without labelled texts every score is 0.5; an
    empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    # At most MAX_TRAINING_TEXTS rows of two numbers, so the broadcast is small.
    sample = known.where(~held_out & F.col("label").isNotNull()).orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_TEXTS)
    passages = (docs.join(F.broadcast(sample), "id").select("id", "text", "label")
                .mapInArrow(_measure_batches, "id long, label int, measures array<double>").toPandas())
    if passages.empty:
        model = fit(np.zeros(1, dtype=np.int64), np.zeros((1, N_MEASURES)), np.array([0.5]))
    else:
        ids = passages["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        _, first, owner = np.unique(ids[order], return_index=True, return_inverse=True)
        model = fit(owner, np.array(passages["measures"].tolist())[order], passages["label"].to_numpy()[order][first])
    kind = docs.schema["id"].dataType.simpleString()
    return (docs.mapInArrow(_score_batches(model), f"id {kind}, score double")
            .select(F.col("id").alias(id_column), held_out.alias("held_out"), "score",
                    (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")))
