"""Document quality scores from random-indexing word vectors.

Every token owns a sparse random index vector. A token's word vector is the sum
of the index vectors met around it, so tokens used alike point the same way. A
document is the mean of its word vectors and the likeness of neighbours; a
two-layer network turns that into a probability, which a temperature fitted on
rows the network did not see keeps honest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the model is fitted on, on average.
SAMPLE = 4_000
SLOTS = 1 << 15  # word vectors; tokens share them by hash, so the model has a fixed size
DIMENSIONS = 64
HIDDEN = 32
REACH = 2  # neighbours on either side that count as context
BLOCK = 65_536

_TOKEN = re.compile(rb"[0-9a-z_\x80-\xff]+|[^0-9a-z_\x80-\xff\s]+")


def token_slots(text: str | None) -> np.ndarray:
    """Vector number of each word and each run of punctuation, in text order."""
    tokens = _TOKEN.findall((text or "").encode("utf-8", "surrogatepass").lower())
    return np.fromiter(map(crc32, tokens), np.uint32, len(tokens)) % SLOTS


def word_vectors(texts: list[np.ndarray], seed: int = 0) -> np.ndarray:
    """Unit word vectors learned from texts given as token slots."""
    rng = np.random.default_rng(seed)
    places = rng.integers(0, DIMENSIONS, (SLOTS, 4))
    signs = rng.choice([-1.0, 1.0], (SLOTS, 4))
    total = np.zeros(SLOTS * DIMENSIONS)
    for k in range(4):  # a token's own index vector, so that unseen tokens differ too
        total += np.bincount(np.arange(SLOTS) * DIMENSIONS + places[:, k], signs[:, k], len(total))
    for slots in texts:
        for step in range(1, REACH + 1):
            for word, near in ((slots[:-step], slots[step:]), (slots[step:], slots[:-step])):
                cells = word[:, None].astype(np.int64) * DIMENSIONS + places[near]
                np.add.at(total, cells.ravel(), signs[near].ravel())
    vectors = total.reshape(SLOTS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, its length, the mean likeness of neighbours, and the log of the token count."""
    out = np.zeros(DIMENSIONS + 3, np.float32)
    if len(slots):
        likeness = 0.0
        for start in range(0, len(slots), BLOCK):
            rows = vectors[slots[start : start + BLOCK + 1]]
            out[:DIMENSIONS] += rows[:BLOCK].sum(axis=0)
            likeness += float(np.einsum("ij,ij->", rows[:-1], rows[1:]))
        out[:DIMENSIONS] /= len(slots)
        out[DIMENSIONS:] = np.linalg.norm(out[:DIMENSIONS]), likeness / len(slots), np.log1p(len(slots)) / 10
    return out


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a network of one hidden layer with scaled inputs."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each text."""
        features = np.array([pooled(token_slots(text), self.vectors) for text in texts], np.float32)
        return _sigmoid(self.logits(features.reshape(-1, DIMENSIONS + 3)) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _trained(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int = 60, rate: float = 0.003):
    """Network weights that minimise log loss, by Adam over small batches."""
    weights = [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
    ]
    first, second, turn = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            w1, b1, w2, b2 = weights
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (_sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden**2)
            turn += 1
            for k, slope in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                slope = slope + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                step = first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
                weights[k] = weights[k] - rate * step
    return tuple(weights)


def fit_quality(texts: list[str | None], labels: list[int], seed: int = 0) -> QualityModel:
    """A model of label 1; a constant one if only one label occurs."""
    rng = np.random.default_rng(seed)
    slots = [token_slots(text) for text in texts]
    vectors = word_vectors(slots, seed)
    x = np.array([pooled(s, vectors) for s in slots], np.float64).reshape(-1, DIMENSIONS + 3)
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        flat = (np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.array([8.0 * (2 * y[0] - 1) if len(y) else 0.0]))
        return QualityModel(vectors, np.zeros(x.shape[1]), np.ones(x.shape[1]), flat)
    centre, spread = x.mean(0), x.std(0) + 1e-6
    x_scaled = (x - centre) / spread
    unseen = np.arange(len(y)) % 5 == 4
    weights = _trained(x_scaled[~unseen], y[~unseen], rng)
    model = QualityModel(vectors, centre, spread, weights)
    if unseen.any():
        logits, truth = model.logits(x[unseen]), y[unseen]
        choices = np.geomspace(0.5, 8, 40)
        loss = [-np.log(_sigmoid(np.where(truth == 1, logits, -logits) / t) + 1e-12).mean() for t in choices]
        model = QualityModel(vectors, centre, spread, weights, float(choices[int(np.argmin(loss))]))
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> QualityModel:
    """A model fitted on about ``sample`` of the documents in ``labels(doc_id, quality)``.

    The sample is chosen by a hash of the id and is all that reaches the driver.
    Rows with a NULL text, label or id teach nothing.
    """
    labels = labels.select("doc_id", "quality").filter("doc_id is not null and quality is not null")
    known = labels.count()
    place = (F.xxhash64("doc_id") % 1_000_000 + 1_000_000) % 1_000_000
    chosen = labels.filter(place < 1_000_000 * min(1.0, sample / max(1, known)))
    # The chosen ids are a few thousand at most, whatever the size of the corpus.
    rows = (
        docs.select("doc_id", "text")
        .filter("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id", "text"))
        .collect()
    )
    return fit_quality([row.text for row in rows], [int(row.quality) for row in rows])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that each text is of good quality; NULL scores as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([text.as_py() for text in texts]), pa.float64())

    return score.asNondeterministic()(text)
