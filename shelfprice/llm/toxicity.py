"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

FTRL-proximal learning gives each weight its own rate and keeps most of them
at exactly zero, so the model is a short list of (feature, weight) pairs that
every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.words import ALPHANUMERIC, each_words, grams

FEATURE_BITS = 20
# Word n-grams and skip-grams, as distances from the first word.
FEATURES = ((0,), (0, 1), (0, 2), (0, 1, 2))
TOXIC_FROM = 0.3  # a score from here on marks a document as toxic


class Rates(NamedTuple):
    """FTRL-proximal settings: learning rate alpha / (beta + root of summed squared gradients), L1 and L2."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    passes: int = 4


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes of the features whose weight is not zero
    weights: np.ndarray
    bias: float


def each_features(column: pa.Array, bits: int = FEATURE_BITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of whole texts: the first text's number, each text's end, and the features of all, by text."""
    for words in each_words(column, ALPHANUMERIC):
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        found, owners = [], []
        for places in FEATURES:
            hashed = grams(words.hashes, places)
            same = owner[: len(hashed)] == owner[places[-1] : places[-1] + len(hashed)]
            found.append((hashed[same] >> np.uint64(64 - bits)).astype(np.int64))
            owners.append(owner[: len(hashed)][same])
        yield words.first, len(words.counts), np.concatenate(owners), np.concatenate(found)


def _score(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit(examples: list[np.ndarray], toxic: np.ndarray, rates: Rates = Rates(), bits: int = FEATURE_BITS) -> Model:
    """Learn from each example's distinct features, in the given order."""
    z, squares = np.zeros(1 << bits), np.zeros(1 << bits)
    bias, bias_squares = 0.0, 1.0
    for _ in range(rates.passes):
        for features, label in zip(examples, toxic.tolist()):
            at, rate = z[features], (rates.beta + np.sqrt(squares[features])) / rates.alpha
            weights = np.where(np.abs(at) <= rates.l1, 0, (np.sign(at) * rates.l1 - at) / (rate + rates.l2))
            gradient = float(_score(np.array(bias + weights.sum()))) - label
            root = np.sqrt(squares[features] + gradient * gradient)
            z[features] += gradient - (root - np.sqrt(squares[features])) / rates.alpha * weights
            squares[features] += gradient * gradient
            bias_squares += gradient * gradient
            bias -= rates.alpha * gradient / np.sqrt(bias_squares)
    weights = np.where(np.abs(z) <= rates.l1, 0, (np.sign(z) * rates.l1 - z) / ((rates.beta + np.sqrt(squares)) / rates.alpha + rates.l2))
    kept = np.flatnonzero(weights)
    return Model(kept, weights[kept], bias)


def train(labelled: DataFrame, sample: int = 12_000, rates: Rates = Rates()) -> Model:
    """Fit on labelled rows (doc_id, text, toxic 0/1).

    At most about ``sample`` rows are learned from, chosen by a hash of their
    ids; rows without a label are left out. Tasks turn the texts into feature
    numbers; one task fits the model and returns only its weights. Without
    rows the model scores every text the same.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for _, texts, owner, found in each_features(batch.column(1)):
                order = np.argsort(owner, kind="stable")
                limits = np.searchsorted(owner[order], np.arange(texts + 1))
                found = found[order]
                lists += [np.unique(found[a:b]).astype(np.int32).tobytes() for a, b in zip(limits[:-1], limits[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(lists, pa.binary())], ["place", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([("place", pa.int64()), ("toxic", pa.int32()), ("features", pa.binary())]))
        table = table.sort_by([("place", "ascending"), ("features", "ascending")])
        model = fit([np.frombuffer(x, dtype=np.int32) for x in table["features"].to_pylist()], table["toxic"].to_numpy(), rates)
        yield pa.RecordBatch.from_arrays([
            pa.array([model.features.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([float(model.bias)]),
        ], ["features", "weights", "bias"])

    known = labelled.where("text is not null and toxic in (0, 1)")
    rows = max(1, known.select("doc_id").count())
    place = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    taken = known.select(place.alias("place"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    if rows > sample:
        taken = taken.where(F.pmod("place", F.lit(1_000_003)) < int(1_000_003 * sample / rows))
    fitted = taken.mapInArrow(features, "place long, toxic int, features binary").repartition(1).mapInArrow(
        learn, "features binary, weights binary, bias double",
    ).first()
    return Model(np.frombuffer(fitted.features, dtype=np.int64), np.frombuffer(fitted.weights, dtype=np.float64), fitted.bias)


def score_toxicity(documents: DataFrame, model: Model, threshold: float = TOXIC_FROM) -> DataFrame:
    """documents with ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) added.

    Only the text counts, all of it; a null text scores as an empty one.
    Columns of these names are replaced.
    """
    columns = [c for c in documents.columns if c not in ("score", "predicted")]
    kept = documents.select(*columns)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        totals = np.full(len(column), model.bias)
        for first, _, owner, found in each_features(column):
            heavy = weights[found] != 0
            pairs = np.unique(np.stack([owner[heavy], found[heavy]]), axis=1)  # a feature counts once a text
            np.add.at(totals, first + pairs[0], weights[pairs[1]])
        return pa.array(_score(totals))

    scored = kept.withColumn("score", score(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
