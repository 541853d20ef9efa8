"""Linear models over hashed binary n-gram features, and corpus scoring with them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm.arrays import RaggedArray, run_boundaries
from marginbook.llm.frames import map_texts, iter_text_batches

# Maps a batch of texts to their hashed n-grams, with one array per feature family.
FeatureExtractor = Callable[[pa.Array], Sequence[RaggedArray]]

# Features are hashed into a fixed number of buckets, capping model size at 8 bytes per bucket.
HASH_BITS = 22
NUM_HASH_BUCKETS = 2**HASH_BITS


def hash_binary_features(
    families: Sequence[RaggedArray], bucket_mask: np.ndarray | None = None
) -> RaggedArray:
    """Return the distinct hash buckets of each text's n-grams, optionally filtered by a mask."""

    def pack_keys(family_index: int, family: RaggedArray) -> np.ndarray:
        # Offset by the family index so a word and an identically spelled stem do not collide.
        buckets = (family.values.view(np.int64) + family_index) & (NUM_HASH_BUCKETS - 1)
        keys = family.rows << HASH_BITS | buckets
        return keys if bucket_mask is None else keys[bucket_mask[buckets]]

    keys = np.concatenate(
        [pack_keys(*indexed_family) for indexed_family in enumerate(families)]
    )
    keys.sort()
    keys = keys[run_boundaries(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(families[0]) + 1) << HASH_BITS)
    return RaggedArray((keys & (NUM_HASH_BUCKETS - 1)).astype(np.int32), offsets)


def build_training_rows(
    texts: pa.Array, extractor: FeatureExtractor, min_doc_freq: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the buckets that meet ``min_doc_freq``, and each text's features as indices into them.

    Every row also includes the index after the last bucket, which represents the bias term.
    """
    rows = [
        row.copy()
        for batch in iter_text_batches(texts)
        for row in hash_binary_features(extractor(batch))
    ]
    doc_freqs = np.zeros(NUM_HASH_BUCKETS, np.int32)
    for row in rows:
        doc_freqs[row] += 1
    is_frequent = doc_freqs >= min_doc_freq
    feature_indices = np.cumsum(is_frequent, dtype=np.int32) - 1
    for i, row in enumerate(rows):
        rows[i] = np.append(
            feature_indices[row[is_frequent[row]]], feature_indices[-1] + 1
        )
    return np.flatnonzero(is_frequent).astype(np.int32), rows


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, using damped Newton steps.

    A unit-variance Gaussian prior centered on slope 1 and intercept 0 keeps both finite when the
    classes are perfectly separable.
    """
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior_mean = np.array([1.0, 0.0])
    params = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design_matrix @ params)
        gradient = design_matrix.T @ (probs - labels) + params - prior_mean
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.eye(2)
        params -= 0.5 * np.linalg.solve(hessian, gradient)
    return params


@dataclass(frozen=True)
class LinearModel:
    """Sparse model whose log odds are the bias plus the weights of a text's hash buckets."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def sparse(cls, buckets: np.ndarray, weights: np.ndarray) -> LinearModel:
        """Build a model from the buckets with nonzero weights. The last weight is the bias."""
        nonzero_indices = np.flatnonzero(weights[:-1])
        return cls(
            buckets[nonzero_indices],
            weights[nonzero_indices].astype(np.float32),
            float(weights[-1]),
        )


def with_scores(
    docs: DataFrame, model: LinearModel, extractor: FeatureExtractor, threshold: float
) -> DataFrame:
    """Add the probability ``score`` and a ``predicted`` label (1 if score >= threshold, else 0)."""
    scored = docs.withColumn("score", probability(docs.sparkSession, model, extractor))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def probability(
    spark: SparkSession, model: LinearModel, extractor: FeatureExtractor
) -> Column:
    """Return the predicted probability of class 1 for each row's ``text``."""
    broadcast_model = spark.sparkContext.broadcast(
        (model.slots, model.weights, model.bias)
    )

    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        buckets, weights, bias = broadcast_model.value
        dense_weights = np.zeros(NUM_HASH_BUCKETS, np.float32)
        dense_weights[buckets] = weights
        has_weight = dense_weights != 0

        def score_batch(texts: pa.Array) -> pa.Array:
            features = hash_binary_features(extractor(texts), has_weight)
            margins = np.bincount(
                features.rows, dense_weights[features.values], minlength=len(features)
            )
            return pa.array(sigmoid(margins + bias))

        return score_batch

    return map_texts(make_scorer, pa.float64())
