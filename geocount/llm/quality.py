"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector.  A word's vector sums the
index vectors of its neighbours in the whole corpus, so that words used alike
get similar vectors, without a vocabulary or a factorisation.  A document is
the mean and the spread of its words' vectors.  A two-layer network learns the
labels from these, and a temperature fitted on rows left out of the training
turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocount.llm.arrow_rows import add_columns, keep_rows, text_slices
from geocount.llm.stored import stored
from geocount.llm.words import Alphabet, mix, word_hashes

#: Words share this many vectors by hash.
WORDS = 1 << 13
DIMENSIONS = 32
#: Entries of an index vector that are 1 or -1; the others are 0.
ENTRIES = 2
#: At most so many labelled documents train the network, those with the least hashes of their ids.
TRAINING_ROWS = 20_000
HIDDEN = 32
EPOCHS = 40
THRESHOLD = 0.3


def _kinds() -> np.ndarray:
    kinds = np.full(256, 3, dtype=np.uint8)
    kinds[list(b" \t\n\v\f\r")] = 0
    kinds[list(b"0123456789")] = 2
    kinds[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = 1
    return kinds


#: Runs of letters, of digits and of other signs are words of their own.
SIGNS = Alphabet(_kinds())


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each word's index vector."""
    random = mix(np.arange(1, WORDS * ENTRIES + 1, dtype=np.uint64)).reshape(WORDS, ENTRIES)
    return (random % np.uint64(DIMENSIONS)).astype(np.int64), np.where(random >> np.uint64(63), 1.0, -1.0)


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros(WORDS * DIMENSIONS)
    for batch in (part for b in batches for part in text_slices(b, 0)):
        words = word_hashes(batch.column(0), SIGNS)
        word = (words.hashes % np.uint64(WORDS)).astype(np.int64)
        together = np.ones(max(0, len(word) - 1), dtype=bool)  # neighbours in one text
        edges = words.first[1:-1]
        together[edges[(edges > 0) & (edges < len(word))] - 1] = False
        left, right = word[:-1][together], word[1:][together]
        for a, b in ((left, right), (right, left)):
            for i in range(ENTRIES):
                total += np.bincount(a * DIMENSIONS + places[b, i], weights=signs[b, i], minlength=len(total))
    vectors = total.reshape(WORDS, DIMENSIONS)
    seen = np.flatnonzero(np.abs(vectors).sum(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, vectors[seen].T)], names=["word", *_names()])


def _names() -> list[str]:
    return [f"d{i}" for i in range(DIMENSIONS)]


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """One vector of length 1 for each of the ``WORDS`` word buckets, from the neighbours in all documents."""
    schema = ", ".join(["word long", *(f"{n} double" for n in _names())])
    sums = docs.select(text_column).mapInArrow(_add_contexts, schema).groupBy("word").agg(*(F.sum(n).alias(n) for n in _names()))
    vectors = np.zeros((WORDS, DIMENSIONS))
    for row in sums.collect():  # at most WORDS rows
        vectors[row[0]] = row[1:]
    vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))  # frequent neighbours count less than in proportion
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean and spread of the vectors of each text's words, and the text's length; zeros without words."""
    words = word_hashes(texts, SIGNS)
    word = (words.hashes % np.uint64(WORDS)).astype(np.int64)
    n = np.diff(words.first)
    out = np.zeros((len(n), 2 * DIMENSIONS + 1), dtype=np.float32)
    for row in np.flatnonzero(n):
        counts = word[words.first[row] : words.first[row + 1]]
        own = vectors[counts]
        out[row, :DIMENSIONS] = own.mean(axis=0)
        out[row, DIMENSIONS:-1] = own.std(axis=0)
    out[:, -1] = np.log1p(n) / 10
    return out


@dataclass
class Network:
    """Two layers on standardised features, with a temperature for the outputs."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def outputs(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((features - self.mean) / self.spread @ w1 + b1) @ w2 + b2[0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.outputs(features) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network on nine tenths of the rows and its temperature on the others."""
    random = np.random.default_rng(0)
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    weights = [random.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN)]
    weights += [random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    order = random.permutation(len(labels))
    kept, fitted = order[: len(order) // 10], order[len(order) // 10 :]
    network = Network(mean, spread, weights)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    x, step = (features - mean) / spread, 0
    for _ in range(EPOCHS):
        random.shuffle(fitted)
        for start in range(0, len(fitted), 128):
            rows = fitted[start : start + 128]
            hidden = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (_sigmoid(hidden @ weights[2] + weights[3][0]) - labels[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, slope, (first, second) in zip(weights, slopes, moments):  # Adam
                slope = slope + 1e-4 * w
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                w -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if len(kept):
        outputs = network.outputs(features[kept])

        def loss(t: float) -> float:
            p = np.clip(_sigmoid(outputs / t), 1e-7, 1 - 1e-7)
            return -np.mean(np.where(labels[kept] > 0, np.log(p), np.log(1 - p)))

        network.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    return network


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network | None
    share: float  #: of good labels; the score of every text if there is no network

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.share)
        return self.network.scores(pool(self.vectors, texts)).astype(np.float64)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Learn quality labels (0 or 1) of documents.

    Word vectors come from all documents.  At most ``TRAINING_ROWS`` labelled
    documents train the network.  Rows without an id or a label take no part.
    Without labels of both kinds every text scores the share of good labels,
    or 0.5 without any.
    """
    vectors = word_vectors(docs, text_column)
    added = T.StructType([T.StructField("pooled", T.ArrayType(T.FloatType()))])

    def rows(texts: pa.Array) -> list:
        pooled = pool(vectors, texts)
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(pooled) + 1, dtype=np.int32) * pooled.shape[1]), pa.array(pooled.ravel()))]

    pooled = add_columns(docs, [text_column], lambda: rows, added, [id_column]).toDF("id", "pooled")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_ROWS)
    chosen = stored(pooled.join(F.broadcast(sample), "id"), "training-rows")  # a bounded sample
    found = chosen.orderBy(F.xxhash64("id"), "id", "label", "pooled").limit(TRAINING_ROWS).collect()
    y = np.array([r["label"] for r in found], dtype=np.float64)
    if not 0 < y.sum() < len(y):
        return QualityModel(vectors, None, float(y.mean()) if len(y) else 0.5)
    return QualityModel(vectors, train(np.array([r["pooled"] for r in found], dtype=np.float64), y), float(y.mean()))


def score(docs: DataFrame, model: QualityModel, *, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with ``score``, the probability that a text is good.

    Null and empty texts are scored like any other, as texts without words.
    """
    added = T.StructType([T.StructField("score", T.DoubleType())])
    make = partial(_scorer, model)
    return add_columns(docs, [text_column], make, added, docs.columns if keep is None else keep)


def _scorer(model: QualityModel):
    return lambda texts: [pa.array(model.scores(texts))]


def keep_good(docs: DataFrame, model: QualityModel, *, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return keep_rows(docs, [text_column], lambda: lambda texts: model.scores(texts) >= threshold)
