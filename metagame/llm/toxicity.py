"""Score texts for toxicity with logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", KDD 2013): every feature has its own learning rate, and the L1 term keeps the weight of a
feature at exactly zero until the evidence for it is strong. The few thousand weights that remain
are sent to all tasks, which score texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.llm.batches import pieces
from metagame.llm.hashing import ALPHANUMERIC, Words, mix


@dataclass(frozen=True)
class Training:
    """How a model is trained.

    At most max_documents labelled documents, chosen by a hash of their id, are used. They are dealt to
    tasks in shares of about share_documents, each task trains a model, and the models' weights are
    averaged. A feature counts from min_documents documents of a share on. One document in
    `calibration` isn't learnt from: it sets the scale of the scores, so that 0.7 means 70 %.
    """

    max_documents: int = 16_000
    share_documents: int = 4_000
    calibration: int = 6
    epochs: int = 4
    min_documents: int = 4
    rate: float = 1.0
    l1: float = 6.0
    l2: float = 0.01


@dataclass(frozen=True)
class Model:
    """Weights by feature hash, sorted by hash, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label for each text. A null or empty text has no features and gets the intercept's."""
        found, offsets = text_features(texts)
        sums = np.full(len(texts), self.intercept)
        if len(self.features) and len(found):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hits = np.flatnonzero(self.features[at] == found)
            owner = np.searchsorted(offsets, hits, "right") - 1
            once = np.unique(owner * len(self.features) + at[hits])  # a feature counts once a text
            np.add.at(sums, once // len(self.features), self.weights[once % len(self.features)])
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, neighbouring pairs and pairs with one word between them, text after text, and each text's first."""
    words = Words(texts, ALPHANUMERIC)
    w, counts = words.hashes, np.diff(words.offsets)
    sizes = counts + np.maximum(counts - 1, 0) + np.maximum(counts - 2, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(offsets[-1], np.uint64)
    begun = offsets[:-1].copy()
    for gap in range(3):
        of_text = np.maximum(counts - gap, 0)
        own = np.arange(of_text.sum()) - np.repeat(np.cumsum(of_text) - of_text, of_text)
        at = np.repeat(words.offsets[:-1], of_text) + own
        out[np.repeat(begun, of_text) + own] = mix(w[at] * np.uint64(3) + w[at + gap] + np.uint64(gap)) if gap else w[at]
        begun += of_text
    return out, offsets


def fit(texts: pa.Array, labels: np.ndarray, how: Training) -> Model:
    """Train on one share of documents, in the order given."""
    rows = []
    for a, b in pieces(texts):
        found, offsets = text_features(texts[a:b])
        rows += [np.unique(found[offsets[i] : offsets[i + 1]]) for i in range(b - a)]
    features, seen = np.unique(np.concatenate(rows), return_counts=True) if rows else (np.zeros(0, np.uint64), np.zeros(0))
    features = features[seen >= how.min_documents]
    if not len(features):
        return Model(features, np.zeros(0), _logit(labels.mean() if len(labels) else 0.0))
    known = []
    for row in rows:
        at = np.minimum(np.searchsorted(features, row), len(features) - 1)
        known.append(np.append(at[features[at] == row], len(features)))  # the last one is the intercept
    aside = np.arange(len(known)) % how.calibration == 0 if len(known) >= 10 * how.calibration else np.zeros(len(known), bool)
    learnt = np.flatnonzero(~aside)
    z, n = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    l1 = np.append(np.full(len(features), how.l1), 0.0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1[at] - z[at]
        return np.where(np.abs(z[at]) <= l1[at], 0.0, shrunk / ((1 + np.sqrt(n[at])) / how.rate + how.l2))

    for _ in range(how.epochs):
        for i in learnt:
            at = known[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / how.rate * w
            n[at] = grown
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    slope, shift = calibrated(np.array([w[known[i]].sum() for i in np.flatnonzero(aside)]), labels[aside])
    return Model(features[kept], slope * w[kept], float(slope * w[-1] + shift))


def calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities (Platt scaling with smoothed labels); 1 and 0 if one label is missing."""
    positive = labels.sum()
    if not 0 < positive < len(labels):
        return 1.0, 0.0
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    slope, shift = 1.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -30, 30)))
        error, weight = p - target, np.maximum(p * (1 - p), 1e-9)
        curve = np.array([[(weight * logits**2).sum(), (weight * logits).sum()], [(weight * logits).sum(), weight.sum()]])
        step = np.clip(np.linalg.solve(curve + 1e-3 * np.eye(2), [(error * logits).sum(), error.sum()]), -1, 1)
        slope, shift = slope - step[0], shift - step[1]
        if np.abs(step).max() < 1e-6:
            break
    return (slope, shift) if slope > 0 else (1.0, 0.0)


def _logit(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))


def train(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> Model:
    """Learn from labels(doc_id, label 0/1) and the texts of documents(doc_id, text).

    Rows without a label or without a document are left out. Without any row, every text scores about 0.
    """
    chosen = (labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.max_documents))
    shares = -(-chosen.count() // how.share_documents) or 1
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("order", F.xxhash64(F.lit("order"), "doc_id"))
            .withColumn("share", F.pmod("order", F.lit(shares)).cast("int")))

    def one(share: pa.Table) -> pa.Table:
        share = share.sort_by("order").combine_chunks()
        texts = share["text"].chunk(0) if share.num_rows else pa.array([], pa.string())
        model = fit(texts, share["label"].to_numpy(), how)
        return pa.table({"feature": pa.array(np.append(model.features, np.uint64(0)).view(np.int64)),
                         "weight": pa.array(np.append(model.weights, model.intercept)),
                         "intercept": pa.array([False] * len(model.features) + [True])})

    learnt = (rows.groupBy("share").applyInArrow(one, "feature long, weight double, intercept boolean")
              .groupBy("feature", "intercept").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
              .toPandas())
    shares = max(1, int(learnt["n"][learnt["intercept"]].sum()))  # those that had rows
    own = learnt[~learnt["intercept"]]
    features = own["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    total = learnt["weight"][learnt["intercept"]].sum() / shares if len(learnt) else _logit(0.0)
    return Model(features[order], own["weight"].to_numpy(float)[order] / shares, float(total))


def toxicity(text: Column | str, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([model.score(texts[a:b]) for a, b in pieces(texts)] or [np.zeros(0)]))

    return score(text)
