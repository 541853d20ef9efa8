"""Text quality scoring with a support vector machine over naive Bayes features.

This is the NBSVM of Wang and Manning ("Baselines and Bigrams", 2012): every n-gram indicator is
scaled by its log-count ratio between the classes. The hinge loss is minimised by dual coordinate
descent (Hsieh et al., 2008), and margins are converted to probabilities with Platt scaling.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.llm.arrays import RaggedArray, mix64
from marginbook.llm.examples import SampleLimit, sample_labelled_docs
from marginbook.llm.linear import (
    LinearModel,
    fit_platt_scaling,
    build_training_rows,
    with_scores,
)
from marginbook.llm.words import TokenizedTexts, hash_ngrams, encode_utf8

_MIN_DOC_FREQUENCY = 2
_CALIBRATION_FOLDS = 3

# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_BYTE_CLASSES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class NbSvmParams:
    """NBSVM hyperparameters, including count ``smoothing`` and the margin violation ``cost``."""

    smoothing: float = 1.0
    cost: float = 1.0
    tolerance: float = 0.05
    most_epochs: int = 30

    def fit(
        self, rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Fit weights for the unscaled binary features listed in each row, with the bias last."""
        ratios = log_count_ratios(rows, labels, num_features, self.smoothing)
        # Scale the bias feature to a typical row norm so that it is barely regularised.
        ratios[-1] = np.sqrt(
            np.mean([1, *(np.square(ratios[row]).sum() for row in rows)])
        )
        return ratios * self.descend(rows, ratios, 2 * labels - 1)

    def descend(
        self, rows: Sequence[np.ndarray], scale: np.ndarray, signs: np.ndarray
    ) -> np.ndarray:
        """Minimise hinge loss by dual coordinate descent on binary features scaled by ``scale``."""
        weights = np.zeros(len(scale))
        alphas = np.zeros(len(rows))
        rng = np.random.default_rng(0)
        all_indices = np.arange(len(rows))
        active_set = all_indices
        for _ in range(self.most_epochs):
            max_gradient = 0.0
            for i in rng.permutation(active_set):
                features = rows[i].astype(np.intp)
                old_alpha = alphas[i]
                values = scale[features]
                gradient = signs[i] * (weights[features] @ values) - 1
                if (gradient < 0 and old_alpha < self.cost) or (
                    gradient > 0 and old_alpha > 0
                ):
                    max_gradient = max(max_gradient, abs(gradient))
                    new_alpha = min(
                        max(old_alpha - gradient / (values @ values), 0), self.cost
                    )
                    weights[features] += (new_alpha - old_alpha) * signs[i] * values
                    alphas[i] = new_alpha
            # Shrinking: iterate on the support vectors until convergence, then recheck all examples.
            if max_gradient > self.tolerance:
                active_set = np.flatnonzero(alphas)
            elif active_set is all_indices:
                break
            else:
                active_set = all_indices
        return weights


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing is proportional to class size, so the log ratio of a rare feature stays near zero.
    """
    counts = np.zeros((2, num_features))
    for row, label in zip(rows, labels, strict=True):
        counts[label, row] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + smoothing / totals.mean()
    return np.log(frequencies[1] / frequencies[0])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    params: NbSvmParams = NbSvmParams(),
) -> LinearModel:
    """Train on a bounded sample of the documents whose ``quality`` in ``labels`` is 1 or 0.

    Probabilities are calibrated on cross-validated margins. With no training examples, the model
    scores every text 0.5.
    """
    texts, classes = sample_labelled_docs(docs, labels, "quality", limit)
    feature_ids, rows = build_training_rows(
        texts, _extract_features, _MIN_DOC_FREQUENCY
    )
    folds = np.arange(len(rows)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights = params.fit(
            [rows[i] for i in train_indices],
            classes[train_indices],
            len(feature_ids) + 1,
        )
        margins[folds == fold] = [
            weights[row].sum() for row in rows[fold::_CALIBRATION_FOLDS]
        ]
    slope, intercept = fit_platt_scaling(margins, classes)
    weights = slope * params.fit(rows, classes, len(feature_ids) + 1)
    weights[-1] += intercept
    return LinearModel.sparse(feature_ids, weights)


def with_quality(
    docs: DataFrame, model: LinearModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, and ``predicted`` (1 or 0).

    The score depends only on the full, untruncated text, so duplicate rows score the same and nulls
    in other columns have no effect. Null or empty text is scored by the model's bias alone, and
    empty input returns no rows. Existing ``score`` and ``predicted`` columns are overwritten; all
    other columns are preserved. No shuffle is required.
    """
    return with_scores(docs, model, _extract_features, threshold)


def _extract_features(texts: pa.Array) -> list[RaggedArray]:
    """Extract hashed n-grams of the raw words and of their word shapes."""
    words = TokenizedTexts.split(encode_utf8(texts))
    word_hashes = words.hashes()
    shapes = _word_shapes(words, word_hashes)
    return [
        word_hashes,
        hash_ngrams(word_hashes, range(2)),
        *(hash_ngrams(shapes, range(n)) for n in (1, 2, 3)),
    ]


def _word_shapes(words: TokenizedTexts, word_hashes: RaggedArray) -> RaggedArray:
    """Hash each word's first and last two byte classes and whether it repeats the previous word."""
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    rows = word_hashes.rows
    ends = words.starts + words.sizes
    shapes = np.zeros(len(rows), np.uint64)
    shapes[1:] = (word_hashes.values[1:] == word_hashes.values[:-1]) & (
        rows[1:] == rows[:-1]
    )
    for position in (words.starts, ends - 2, ends - 1):
        shapes = shapes << np.uint64(8) | byte_classes[position]
    return RaggedArray(mix64(shapes), words.bounds)
