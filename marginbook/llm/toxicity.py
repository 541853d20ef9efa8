"""Toxicity scoring with a sparse logistic regression over hashed n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Its L1 penalty leaves nearly all weights at exactly zero, which keeps the model
small and stops harmless words in a long text from accumulating enough weight to decide its class.

The learning rate, penalty and class weight are tuned by cross-validation on the training set. All
folds and hyperparameter combinations are trained in one pass, as the columns of one array. An
initial pass only counts features, so that each example keeps just the few thousand that
discriminate between the classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from heapq import nlargest
from itertools import product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.llm.arrays import RaggedArray, mix64
from marginbook.llm.examples import SampleLimit, sample_labelled_docs
from marginbook.llm.frames import iter_text_batches
from marginbook.llm.linear import (
    NUM_HASH_BUCKETS,
    LinearModel,
    hash_binary_features,
    sigmoid,
    fit_platt_scaling,
    probability,
    with_scores,
)
from marginbook.llm.words import TokenizedTexts, hash_ngrams

# Unigrams, bigrams, and skip-grams with a one-word gap.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Word prefixes are also features, so that the model generalizes to other suffixes.
# A stem with a short suffix hashes differently from the same prefix of a much longer word.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_SHORT_SUFFIX_LENGTH = 3
_MIN_DOC_FREQUENCY = 2
_FEATURES_PER_BATCH = 2**16
# The bias is the weight of an extra feature, after all hash buckets, that is set for every text.
_BIAS_INDEX = NUM_HASH_BUCKETS


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + gradient norm)``.

    ``alpha`` and ``l1`` may be arrays with one value per model, to train several models at once.
    """

    alpha: float | np.ndarray = 2.0
    beta: float = 1.0
    l1: float | np.ndarray = 2.0
    l2: float = 0.01
    epochs: int = 4
    fewest_steps: int = 5_000

    def fit(
        self, rows: Sequence[np.ndarray], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Fit weights for ``num_features`` binary features. Each row lists its active indices."""
        return self.fit_many(
            rows, labels, np.ones((len(rows), 1)), np.ones((num_features, 1))
        )[:, 0]

    def fit_many(
        self,
        rows: Sequence[np.ndarray],
        labels: np.ndarray,
        row_mask: np.ndarray,
        feature_mask: np.ndarray,
    ) -> np.ndarray:
        """Fit one column of weights per model. The masks select each model's rows and features."""
        z = np.zeros(feature_mask.shape)
        grad_sq_sum = np.zeros(feature_mask.shape)
        rng = np.random.default_rng(0)
        epochs = max(self.epochs, self.fewest_steps // max(len(rows), 100))
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                active = rows[i]
                active_z = z[active]
                active_sq_sum = grad_sq_sum[active]
                norms = np.sqrt(active_sq_sum)
                weights = self._weights(active_z, norms)
                error = sigmoid(weights.sum(axis=0)) - labels[i]
                gradient = error * row_mask[i] * feature_mask[active]
                grad_sq_sum[active] = active_sq_sum = active_sq_sum + gradient**2
                sigma = (np.sqrt(active_sq_sum) - norms) / self.alpha
                z[active] = active_z + gradient - sigma * weights
        return self._weights(z, np.sqrt(grad_sq_sum))

    def _weights(self, z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + norms) / self.alpha + self.l2)


@dataclass(frozen=True)
class TuningConfig:
    """Hyperparameter grid for cross-validation over ``folds`` folds of the training set.

    Each model selects the features that are more frequent in its toxic training examples and whose
    G statistic reaches its cutoff from ``evidences``, keeping the top ``most_features``. The
    learning rate, penalty and cutoff with the lowest log loss are chosen. After calibration, the
    odds are multiplied by the class weight with the best F2 score at ``threshold``, since missing
    a toxic document costs more than dropping a clean one.
    """

    alphas: Sequence[float] = (0.7, 2.0)
    l1s: Sequence[float] = (0.5, 2.0)
    evidences: Sequence[float] = (8.0, 12.0)
    class_weights: Sequence[float] = (1, 2, 4, 8)
    most_features: int = 2_000
    folds: int = 4
    threshold: float = 0.7

    def fit(
        self, ftrl_params: FtrlParams, texts: pa.Array, labels: np.ndarray
    ) -> LinearModel:
        """Run the grid search and return the calibrated model with the best hyperparameters."""
        fold_ids = np.arange(len(texts)) % self.folds
        # The extra fold holds out no examples, so it produces the final model.
        param_grid = product(
            self.alphas, self.l1s, self.evidences, range(self.folds + 1)
        )
        alpha, l1, min_g_stat, holdout_fold = np.array(list(param_grid)).T
        fold_scores = self._evidence(texts, labels, fold_ids)
        selected = np.array(sorted(set().union(*fold_scores)))
        is_selected = np.zeros(_BIAS_INDEX + 1, bool)
        g_stats = np.array(
            [
                [scores.get(feature, -np.inf) for scores in fold_scores]
                for feature in selected
            ]
        )
        is_selected[selected] = True
        rows = [
            np.searchsorted(selected, np.append(row, _BIAS_INDEX))
            for row in _iter_feature_indices(texts, is_selected)
        ]
        row_mask = fold_ids[:, None] != holdout_fold
        feature_mask = np.ascontiguousarray(
            g_stats[:, holdout_fold.astype(int)] >= min_g_stat
        )
        models = replace(ftrl_params, alpha=alpha, l1=l1).fit_many(
            rows, labels, row_mask, feature_mask
        )
        models = models.reshape(len(models), -1, self.folds + 1)

        margins = np.array(
            [models[row, :, fold].sum(axis=0) for row, fold in zip(rows, fold_ids)]
        )
        best = np.logaddexp(0, (1 - 2 * labels[:, None]) * margins).sum(axis=0).argmin()
        slope, intercept = fit_platt_scaling(margins[:, best], labels)
        weights = slope * models[:, best, -1]
        weights[-1] += intercept + self._log_class_weight(
            slope * margins[:, best] + intercept, labels
        )
        return LinearModel.sparse(selected[:-1].astype(np.int32), weights)

    def _evidence(
        self, texts: pa.Array, labels: np.ndarray, fold_ids: np.ndarray
    ) -> list[dict[int, float]]:
        """Map selected features to G statistics, with each fold held out and then on all data."""
        counts = np.zeros(
            (self.folds, 2, _BIAS_INDEX + 1), np.min_scalar_type(len(texts))
        )
        for row, label, fold in zip(
            _iter_feature_indices(texts), labels, fold_ids, strict=True
        ):
            counts[fold, label][np.append(row, _BIAS_INDEX)] += 1
        fold_scores = [{_BIAS_INDEX: np.inf} for _ in range(self.folds + 1)]
        for start in range(0, NUM_HASH_BUCKETS, _FEATURES_PER_BATCH):
            doc_freqs = counts[:, :, start : start + _FEATURES_PER_BATCH].sum(
                axis=(0, 1)
            )
            candidates = start + np.flatnonzero(doc_freqs >= _MIN_DOC_FREQUENCY)
            fold_counts = counts.take(
                np.append(candidates, _BIAS_INDEX), axis=2
            ).astype(np.int64)
            for scores, holdout_counts in zip(
                fold_scores, [*fold_counts, 0], strict=True
            ):
                clean, toxic = train_counts = fold_counts.sum(axis=0) - holdout_counts
                g_stats = compute_g_statistics(train_counts)[:-1]
                indicates_toxic = (toxic * clean[-1] >= clean * toxic[-1])[:-1]
                is_informative = indicates_toxic & (g_stats >= min(self.evidences))
                scores.update(
                    zip(
                        candidates[is_informative], g_stats[is_informative], strict=True
                    )
                )
        return [
            dict(nlargest(self.most_features + 1, scores.items(), itemgetter(1)))
            for scores in fold_scores
        ]

    def _log_class_weight(self, log_odds: np.ndarray, labels: np.ndarray) -> float:
        log_weights = np.log(self.class_weights)
        predictions = sigmoid(log_odds + log_weights[:, None]) >= self.threshold
        f2 = (
            5
            * (predictions @ labels)
            / np.maximum(predictions.sum(axis=1) + 4 * labels.sum(), 1)
        )
        return log_weights[f2.argmax()]


def compute_g_statistics(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's G statistic from per-class counts. The last column is class totals."""

    def entropy_terms(table: np.ndarray) -> np.ndarray:
        cells = np.stack([*table, table.sum(axis=0)]).astype(np.float32)
        return np.array([1, 1, -1], np.float32) @ (cells * np.log(np.maximum(cells, 1)))

    class_totals = counts[:, -1:]
    return 2 * (
        entropy_terms(counts)
        + entropy_terms(class_totals - counts)
        - entropy_terms(class_totals)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    ftrl_params: FtrlParams = FtrlParams(),
    tuning: TuningConfig = TuningConfig(),
) -> LinearModel:
    """Train on a bounded sample of the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    With no training examples, the model scores every text 0.5.
    """
    texts, classes = sample_labelled_docs(docs, labels, "toxic", sample_limit)
    if not len(texts):
        return LinearModel.sparse(np.zeros(0, np.int32), np.zeros(1))
    # Sampling leaves copies of the sample in Arrow's memory pool, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    return tuning.fit(ftrl_params, texts, classes)


def with_toxicity(
    docs: DataFrame, model: LinearModel, threshold: float = 0.7
) -> DataFrame:
    """Add the toxicity probability ``score`` and the ``predicted`` label (1 or 0) for each text.

    The score depends only on the text, which is never truncated, so duplicate rows score the same
    and nulls in other columns have no effect. A null or empty text is scored by the bias alone.
    Empty input returns no rows, and other columns pass through unless they are named ``score`` or
    ``predicted``. No shuffle is required.
    """
    return with_scores(docs, model, _extract_features, threshold)


def filter_toxic_docs(
    docs: DataFrame, model: LinearModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, unchanged.

    Rows scoring exactly the threshold are dropped. A null or empty text is scored by the bias
    alone, long texts are not truncated, and duplicate rows are kept or dropped together. Empty
    input returns no rows, and all other columns pass through regardless of name.
    """
    return docs.where(
        probability(docs.sparkSession, model, _extract_features) < threshold
    )


def _iter_feature_indices(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield each text's feature indices lazily, to avoid holding them all in memory."""
    for batch in iter_text_batches(texts):
        yield from hash_binary_features(_extract_features(batch), feature_mask)


def _extract_features(texts: pa.Array) -> list[RaggedArray]:
    words = TokenizedTexts.plain(texts)

    def hash_stems(stem_length: int) -> RaggedArray:
        has_long_suffix = words.sizes > stem_length + _SHORT_SUFFIX_LENGTH
        return RaggedArray(
            mix64(words.hashes(stem_length).values + has_long_suffix), words.bounds
        )

    word_hashes = words.hashes()
    return [
        *(hash_ngrams(word_hashes, offsets) for offsets in _NGRAM_OFFSETS),
        *map(hash_stems, _STEM_LENGTHS),
    ]
