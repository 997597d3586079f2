"""Document quality by attention-based multiple-instance learning over passages.

Only whole documents are labelled, but a document may be good in some passages and not in others.
Every passage is encoded, a gated attention layer weighs the passages against each other, and
the weighted sum is scored. Encoder, attention and score are learned together from the labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import sampled_keys, text_bytes, text_or_empty
from gapwise.llm.quality_rules import ngram_buckets

PASSAGE_BYTES = 1000
BUCKETS = 1 << 10
PROJECTED = 64
HIDDEN = 24
# At most this many labelled documents are learned from.
MOST_LABELLED = 8000
PASSES = 12
BATCH = 64
RATE = 0.01
# Passages of a long text are encoded this many at a time.
PASSAGES_AT_ONCE = 256
_PROJECTION = np.random.default_rng(11).normal(size=(BUCKETS, PROJECTED)).astype(np.float32)


class Model(NamedTuple):
    """Scaling of the passage features, and the weights of encoder, attention gates and score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def passage_features(text: bytes) -> np.ndarray:
    """A row for each passage of PASSAGE_BYTES bytes; an empty text is one passage.

    A row is a fixed random projection of the passage's shares of hashed byte n-grams, then its
    share of distinct n-grams and the log of its length.
    """
    found = []
    step = PASSAGE_BYTES * PASSAGES_AT_ONCE
    for at in range(0, max(1, len(text)), step):
        block = text[at : at + step]
        passages = max(1, -(-len(block) // PASSAGE_BYTES))
        grams = np.concatenate([np.zeros(0, np.int64), *ngram_buckets(block)]) % BUCKETS
        owner = np.arange(len(grams)) // PASSAGE_BYTES
        counts = np.bincount(owner * BUCKETS + grams, minlength=passages * BUCKETS).reshape(passages, BUCKETS)
        total = np.maximum(1, counts.sum(axis=1, keepdims=True))
        shares = np.sqrt(counts / total).astype(np.float32)
        distinct = np.count_nonzero(counts, axis=1)[:, None] / total
        found.append(np.hstack([shares @ _PROJECTION, distinct, np.log1p(total)]).astype(np.float32))
    return np.concatenate(found)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of several documents; ``starts`` are their first passages in ``x``, ``owner`` maps back."""
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
    raw = (t * g) @ w["weigh"]
    a = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
    a /= np.add.reduceat(a, starts)[owner]
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ w["score"] + w["score_bias"])}


def _gradients(w, x, starts, owner, labels) -> dict[str, np.ndarray]:
    f = _forward(w, x, starts, owner)
    off = (f["score"] - labels) / len(labels)
    dz = np.outer(off, w["score"])[owner]
    da = (dz * f["h"]).sum(axis=1)
    draw = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[owner])
    dtg = np.outer(draw, w["weigh"])
    dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
    dh = f["a"][:, None] * dz + dt @ w["attend"].T + dg @ w["gate"].T
    dx = dh * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ dx, "encode_bias": dx.sum(axis=0), "attend": f["h"].T @ dt, "gate": f["h"].T @ dg,
        "weigh": (f["t"] * f["g"]).T @ draw, "score": f["z"].T @ off, "score_bias": off.sum(keepdims=True),
    }


def fit(documents: list[np.ndarray], labels: np.ndarray) -> Model:
    """Learn from the passage features of some documents and their labels (0 to 1), by Adam."""
    rng = np.random.default_rng(5)
    every = np.concatenate(documents)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-3
    shapes = {
        "encode": (every.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "attend": (HIDDEN, HIDDEN),
        "gate": (HIDDEN, HIDDEN), "weigh": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,),
    }
    w = {k: rng.normal(scale=shape[0] ** -0.5, size=shape) * ("bias" not in k) for k, shape in shapes.items()}
    first, second, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    scaled = [(d - mean) / scale for d in documents]
    for _ in range(PASSES):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            sizes = np.array([len(scaled[i]) for i in batch])
            owner, starts = np.repeat(np.arange(len(batch)), sizes), np.cumsum(sizes) - sizes
            found = _gradients(w, np.concatenate([scaled[i] for i in batch]), starts, owner, labels[batch])
            step += 1
            for k, gradient in found.items():
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient**2
                rate = RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                w[k] = w[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return Model(mean, scale, w)


def score_text(model: Model, text: bytes) -> float:
    x = (passage_features(text) - model.mean) / model.scale
    return float(_forward(model.weights, x, np.array([0]), np.zeros(len(x), np.int64))["score"][0])


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model | float:
    """Learn from ``labels`` (doc_id, label 0/1) of documents in ``docs``.

    At most ``most`` labelled ids, the same on every run, are learned from; only their passage
    features reach the driver. Repeated labels of an id are averaged, null ones ignored, and of
    texts that repeat an id the first in order counts. If all labels are alike there is nothing to
    learn, and their value is returned (0.5 without any).
    """
    rated = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.avg("label").alias("label"))
    chosen = sampled_keys(rated, most)

    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([passage_features(text).tobytes() for text in text_bytes(texts)], pa.binary())

    rows = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", F.arrow_udf(encoded, "binary")("text").alias("features"))
        .collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    known = np.array([float(r["label"]) for r in rows])
    if len(set(known)) < 2:
        return float(known[0]) if len(known) else 0.5
    return fit([np.frombuffer(r["features"], np.float32).reshape(-1, PROJECTED + 2) for r in rows], known)


def quality_score(text: str | Column, model: Model | float) -> Column:
    """Column with the score of every text, 0 to 1; null and empty texts are scored as empty."""
    if not isinstance(model, Model):
        return F.lit(model)

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(model, text) for text in text_bytes(texts)], pa.float64())

    return F.arrow_udf(scored, "double")(text)
