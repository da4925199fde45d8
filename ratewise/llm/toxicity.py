"""A toxicity classifier that learns from labelled documents which sentences offend.

A document is a bag of sentences. Each sentence has a probability of being toxic,
and the document is toxic unless all its sentences are clean (noisy-or). The
sentence model is trained through that rule from document labels alone, and
afterwards points at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.labelled import labelled_sample, text_batches
from ratewise.llm.texts import CHUNK_BYTES, TokenHasher, distinct_features, ngram_features, whole_text
from ratewise.session import ship_package

#: Features are hashed to this many bits.
FEATURE_BITS = 22
#: Words that share this many first characters share a feature, so that an insult counts in all its inflected forms.
BEGINNING = 5

#: Chances below this are hints. They count a tenth in a document, or long clean texts would gather enough of them.
HINT = 0.2

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def sentence_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every sentence: texts begin one, and so does what follows . ! ? or a line end."""
    after = np.flatnonzero(_ENDS[data]) + 1
    return np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], after[after < len(data)]]))


def sentence_sets(data: np.ndarray, bounds: np.ndarray, hasher: TokenHasher
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams and word beginnings of each sentence as (sentence, feature) arrays, and the sentences' first bytes."""
    starts = sentence_starts(data, bounds)
    tokens, places, beginnings = hasher.tokens_and_beginnings(data, np.union1d(bounds, starts), BEGINNING)
    owners = np.searchsorted(starts, places, "right") - 1
    holders, features = ngram_features(tokens, owners, FEATURE_BITS)
    beginnings = (beginnings >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return *distinct_features(np.concatenate([holders, owners]), np.concatenate([features, beginnings]), FEATURE_BITS), starts


@dataclass
class ToxicityModel:
    """One weight per hashed n-gram or word beginning and a bias give the log odds of a sentence."""

    weights: np.ndarray
    bias: float

    def sentences(self, owners: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """The probability that each sentence is toxic; one without a telling feature is clean."""
        weights = self.weights[features]
        odds = np.bincount(owners, weights, minlength=n) + self.bias
        telling = np.bincount(owners, weights != 0, minlength=n)
        return np.where(telling > 0, 1 / (1 + np.exp(-np.clip(odds, -500, 500))), 0.0)


def noisy_or(chances: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """The chance that at least one of an owner's sentences is toxic."""
    return -np.expm1(np.bincount(owners, np.log1p(-np.minimum(chances, 1 - 1e-12)), minlength=n))


def document_scores(chances: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Scores of documents by the chances of their sentences."""
    return noisy_or(np.where(chances < HINT, chances / 10, chances), owners, n)


def fit(docs: np.ndarray, sentences: np.ndarray, features: np.ndarray, labels: np.ndarray,
        passes: int = 100, rate: float = 50.0, penalty: float = 1e-4, least_ratio: float = 2.0, certainty: float = 3.0) -> ToxicityModel:
    """Maximise the likelihood of document labels over sentence weights.

    ``features[i]`` belongs to sentence ``sentences[i]``, which lies in document
    ``docs[sentences[i]]``. Only features that are clearly commoner in toxic documents,
    ``least_ratio`` in log terms and ``certainty`` standard errors from chance, get a weight;
    it starts at their log class ratio, which tells the noisy-or which sentences to
    blame first. Gradient ascent then moves each by the documents it explains.
    """
    size, n = 1 << FEATURE_BITS, len(labels)
    pull = 1 / n
    in_doc = np.unique(docs[sentences] * size + features)
    toxic = labels[in_doc // size] == 1
    seen = [np.bincount(in_doc[side] % size, minlength=size) + 1.0 for side in (toxic, ~toxic)]
    ratios = np.log(seen[0] / (np.sum(labels == 1) + 2)) - np.log(seen[1] / (np.sum(labels == 0) + 2))
    telling = (ratios >= least_ratio) & (ratios >= certainty * np.sqrt(1 / seen[0] + 1 / seen[1]))
    sentences, features = sentences[telling[features]], features[telling[features]]
    weights, bias = np.where(telling, ratios, 0.0), -6.0
    for _ in range(passes):
        chances = ToxicityModel(weights, bias).sentences(sentences, features, len(docs))
        whole = np.clip(noisy_or(chances, docs, n), 1e-9, 1 - 1e-12)
        # d log-likelihood / d log-odds of a sentence
        blame = np.where(labels == 1, (1 - whole) / whole, -1.0) * pull
        slope = blame[docs] * chances
        weights = weights + rate * np.bincount(features, slope[sentences], minlength=size)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        bias += rate * slope.sum() / 10
    return ToxicityModel(weights.astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 4_800) -> ToxicityModel:
    """Fit to a sample of at most ``max_rows`` labelled documents.

    The sample's hashed sentences are what reaches this process. Without rows of both classes
    every sentence gets the same probability: 0 if no toxic text was seen.
    """
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            for part, data, bounds in text_batches(batch, 0, CHUNK_BYTES):
                owners, features, starts = sentence_sets(data, bounds, hasher)
                packed = (owners << FEATURE_BITS) | features
                text_of = np.searchsorted(bounds, starts, "right") - 1
                cuts = np.searchsorted(text_of[owners], np.arange(len(part) + 1)).astype(np.int32)
                first = np.searchsorted(text_of, np.arange(len(part)))
                packed -= np.repeat(first << FEATURE_BITS, np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(cuts), pa.array(packed)), part.column(1)], ["packed", "label"])

    rows = labelled_sample(docs, labels, label, max_rows).mapInArrow(each, "packed array<bigint>, label int").toArrow()
    known = rows.column("label").to_numpy()
    bags = [x.values.to_numpy() for chunk in rows.column("packed").chunks for x in chunk]
    if len(np.unique(known)) < 2:
        toxic = bool(len(known)) and known[0] == 1
        return ToxicityModel(np.full(1 << FEATURE_BITS, 50.0 if toxic else 0.0, np.float32), 0.0)
    order = sorted(range(len(bags)), key=lambda i: (len(bags[i]), bags[i].tobytes(), known[i]))
    bags, known = [bags[i] for i in order], known[order]
    doc = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    packed = np.concatenate(bags)
    del bags, rows
    sentence = packed >> FEATURE_BITS  # within its document, in order
    first = np.r_[True, (doc[1:] != doc[:-1]) | (sentence[1:] != sentence[:-1])]
    of_sentence, numbers, features = doc[first], np.cumsum(first) - 1, packed & ((1 << FEATURE_BITS) - 1)
    del doc, packed, sentence, first
    return fit(of_sentence, numbers, features, known)


def score(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """Per row: ``doc_id, score`` (nearer 1, likelier toxic) and ``offences``.

    ``offences`` lists the sentences whose own probability is at least ``offending``, as
    structs of first byte, length in bytes and probability. Only the text is read. A null
    text counts as empty; a text without a telling word scores 0, however long it is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("n_bytes", T.LongType()),
                                     T.StructField("score", T.DoubleType())]))
    schema = docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(None).cast(kind).alias("offences")).schema

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TokenHasher()
        for batch in batches:
            for part, data, bounds in text_batches(batch, 1, CHUNK_BYTES):
                owners, features, starts = sentence_sets(data, bounds, hasher)
                chances = shared.value.sentences(owners, features, len(starts))
                text_of = np.searchsorted(bounds, starts, "right") - 1
                whole = document_scores(chances, text_of, len(part))
                bad = np.flatnonzero(chances >= offending)
                ends = np.append(starts[1:], len(data))
                cuts = np.searchsorted(text_of[bad], np.arange(len(part) + 1)).astype(np.int32)
                found = pa.StructArray.from_arrays(
                    [pa.array(starts[bad] - bounds[text_of[bad]]), pa.array((ends - starts)[bad]),
                     pa.array(chances[bad])], ["start", "n_bytes", "score"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(whole), pa.ListArray.from_arrays(pa.array(cuts), found)],
                    ["doc_id", "score", "offences"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(each, schema)
