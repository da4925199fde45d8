"""A quality classifier: support vectors over n-grams scaled by Naive Bayes ratios.

A text is the set of its tokens and token pairs. Each is weighted by the log
ratio of how often the two classes use it, and a linear model with hinge loss is
fitted to the weighted sets by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.labelled import labelled_sample, text_batches
from ratewise.llm.texts import CHUNK_BYTES, TokenHasher, distinct_features, ngram_features, whole_text
from ratewise.session import ship_package

#: Features are hashed to this many bits.
FEATURE_BITS = 20


def ngram_sets(data: np.ndarray, bounds: np.ndarray, hasher: TokenHasher) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram features of each text, as (text, feature) arrays ordered by text."""
    tokens, places = hasher.tokens(data, bounds)
    owners = np.searchsorted(bounds, places, "right") - 1
    return distinct_features(*ngram_features(tokens, owners, FEATURE_BITS), FEATURE_BITS)


@dataclass
class QualityModel:
    """One weight per hashed n-gram; ``steepness`` turns margins into scores."""

    weights: np.ndarray
    bias: float
    steepness: float = 2.0

    def scores(self, data: np.ndarray, bounds: np.ndarray, hasher: TokenHasher) -> np.ndarray:
        owners, features = ngram_sets(data, bounds, hasher)
        n = len(bounds) - 1
        sizes = np.maximum(np.bincount(owners, minlength=n), 1)
        margins = np.bincount(owners, self.weights[features], minlength=n) / np.sqrt(sizes) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.steepness * margins, -500, 500)))


def class_ratios(features: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per feature, the log ratio of its share among texts labelled 1 to that among those labelled 0."""
    size = 1 << FEATURE_BITS
    counts = []
    for value in (1, 0):
        chosen = [f for f, y in zip(features, labels) if y == value]
        seen = np.bincount(np.concatenate(chosen), minlength=size) if chosen else np.zeros(size)
        counts.append(np.log((seen + smoothing) / (len(chosen) + 2 * smoothing)))
    return counts[0] - counts[1]


def fit_support_vectors(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
                        cost: float = 1.0, passes: int = 12, seed: int = 0) -> QualityModel:
    """Minimise |w|^2 / 2 + the classes' weighted hinge losses by dual coordinate descent.

    Every row has a dual variable between 0 and its cost. A step solves one of them
    exactly with the others fixed; rows are visited in random order. Both classes weigh
    alike, however many rows they have. A constant feature acts as the bias.
    """
    rng = np.random.default_rng(seed)
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.array([max(np.mean(labels == y), 1e-9) for y in (0, 1)])
    most = cost / (2 * share[labels])
    values = [ratios[f] / np.sqrt(max(len(f), 1)) for f in features]
    norms = np.array([v @ v + 1.0 for v in values])
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(features))
    for _ in range(passes):
        largest = 0.0
        for i in rng.permutation(len(features)):
            slope = signs[i] * (weights[features[i]] @ values[i] + bias) - 1
            new = min(max(duals[i] - slope / norms[i], 0.0), most[i])
            if step := (new - duals[i]) * signs[i]:
                weights[features[i]] += step * values[i]
                bias += step
                duals[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return QualityModel((weights * ratios).astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 8_000) -> QualityModel:
    """Fit to a sample of at most ``max_rows`` labelled documents.

    The sample's features, a few kilobytes a text, are what reaches this process. Without rows
    of both classes the model scores every text by the one class seen, or 0.5 without any.
    """
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            for part, data, bounds in text_batches(batch, 0, CHUNK_BYTES):
                owners, features = ngram_sets(data, bounds, hasher)
                cuts = np.searchsorted(owners, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(cuts), pa.array(features.astype(np.int32))), part.column(1)],
                    ["features", "label"])

    rows = labelled_sample(docs, labels, label, max_rows).mapInArrow(each, "features array<int>, label int").toArrow()
    known = rows.column("label").to_numpy()
    features = [x.values.to_numpy() if x.values is not None else np.zeros(0, np.int32)
                for chunk in rows.column("features").chunks for x in chunk]
    # The order in which partitions arrive must not change the model.
    order = sorted(range(len(features)), key=lambda i: (len(features[i]), features[i].tobytes(), known[i]))
    features, known = [features[i] for i in order], known[order]
    if len(np.unique(known)) < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), float(2 * known[0] - 1) if len(known) else 0.0)
    return fit_support_vectors(features, known, class_ratios(features, known))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row: nearer 1, likelier good. Only the text is read.

    A null text counts as empty; texts without tokens get the model's constant score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            for part, data, bounds in text_batches(batch, 1, CHUNK_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(shared.value.scores(data, bounds, hasher))], ["doc_id", "score"])

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(each, docs.select("doc_id", F.lit(0.0).alias("score")).schema)
