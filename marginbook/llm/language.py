"""Language identification with a small byte-level convolutional network.

The network applies a byte embedding, convolutions of several widths, global max pooling and a
softmax output layer. Each text is split into fixed-length windows that are scored in batches, and
the window probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from marginbook.llm.examples import SampleLimit, sample_examples
from marginbook.llm.frames import unique_column_name, map_texts
from marginbook.llm.words import encode_utf8

UNDETERMINED = "und"

_WINDOW_SIZE = 128
_FILTER_WIDTHS = (2, 3, 5)
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_EMBEDDING_DIM = 8
_WINDOWS_PER_BATCH = 32
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class ConvNet(NamedTuple):
    """Network weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ConvNet:
        widths = np.repeat(_FILTER_WIDTHS, filters_per_width)
        width_mask = (
            np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
            < widths * _EMBEDDING_DIM
        )
        params = (
            rng.normal(size=(256, _EMBEDDING_DIM)),
            rng.normal(size=width_mask.shape)
            * width_mask
            / np.sqrt(widths * _EMBEDDING_DIM),
            np.zeros(len(widths)),
            rng.normal(scale=0.01, size=(len(widths), num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, _, feature_maps = self._convolve(windows)
        return self._classify(feature_maps.max(axis=0))[1]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> ConvNet:
        """Return the mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches, embedded, feature_maps = self._convolve(windows)
        pooled, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(targets)), targets] -= 1
        grad_logits /= len(targets)

        argmax_idx = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        grad_maxima = (grad_logits @ self.output.T) * (pooled > 0)
        grad_filters = np.einsum("wf,wfi->if", grad_maxima, embedded[argmax_idx]) * (
            self.filters != 0
        )
        grad_inputs = grad_maxima[:, :, None] * self.filters.T
        flat_indices = patches[argmax_idx].astype(np.intp)[
            ..., None
        ] * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
        grad_embedding = np.bincount(
            flat_indices.ravel(), grad_inputs.ravel(), self.embedding.size
        )
        return ConvNet(
            grad_embedding.reshape(self.embedding.shape),
            grad_filters,
            grad_maxima.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte patches, embeddings and feature maps, indexed by position and window."""
        patches = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        embedded = self.embedding.take(patches, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * _EMBEDDING_DIM
        )
        shape = (*patches.shape[:2], -1)
        return (
            patches,
            embedded.reshape(shape),
            (embedded @ self.filters).reshape(shape),
        )

    def _classify(self, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ConvNet


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(),
    filters_per_width: int = 16,
    steps: int = 1500,
) -> LanguageModel:
    """Train on a bounded sample of the documents that have a ``lang`` and at least one letter.

    Each step uses random windows, sampled equally from all languages. Increase
    ``filters_per_width`` and ``steps`` for more than a handful of languages.
    """
    labelled_df = docs.select("text", F.col("lang").cast("string").alias("label"))
    texts, labels = sample_examples(
        labelled_df.where(F.col("text").rlike(r"\p{L}")), limit
    )
    languages, targets = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(0)
    network = ConvNet.untrained(len(languages), filters_per_width, rng)
    if len(languages) > 1:
        _train(network, _to_lowercase_bytes(texts), targets, steps, rng)
    return LanguageModel(tuple(languages), network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of the full text (``lang_pred``) and its probability (``score``).

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Duplicate rows get the same
    prediction, empty input returns no rows, and other columns are preserved unless they share a
    name with an output column. No shuffle is required.
    """

    def make_predictor() -> Callable[[pa.Array], pa.Array]:
        return lambda texts: _predict_languages(model, texts)

    prediction_col = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(prediction_col, map_texts(make_predictor, _PREDICTION_TYPE))
        .withColumns(
            {
                field.name: F.col(prediction_col)[field.name]
                for field in _PREDICTION_TYPE
            }
        )
        .drop(prediction_col)
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    # Column 0 represents "und". It stays zero, so argmax picks it only if all others are zero too.
    probs = np.zeros((len(texts), 1 + len(model.languages)))
    if model.languages:
        probs[:, 1:] = _mean_probabilities(model.network, _to_lowercase_bytes(texts))
    probs[~np.asarray(pc.match_substring_regex(texts, r"\pL"))] = 0
    predictions = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predictions, probs.max(axis=1).clip(0, 1)], fields=_PREDICTION_TYPE
    )


def _mean_probabilities(network: ConvNet, texts: RaggedArray) -> np.ndarray:
    """Average each text's window probabilities, weighted by the number of letter bytes.

    Consecutive windows overlap by one byte less than the maximum filter width.
    """
    stride = _WINDOW_SIZE - _MAX_FILTER_WIDTH + 1
    window_counts = -(-texts.sizes // stride)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    starts = texts.bounds[text_idx] + stride * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    weighted_probs = []
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _extract_windows(
            texts.values, starts[batch], texts.bounds[text_idx[batch] + 1]
        )
        letter_counts = np.count_nonzero(windows >= ord("a"), axis=1, keepdims=True)
        weighted_probs.append(network.probabilities(windows) * (letter_counts + 1e-6))
    sums = np.add.reduceat(
        np.concatenate(weighted_probs), sizes_to_offsets(window_counts)[:-1]
    )
    return sums / sums.sum(axis=1, keepdims=True)


def _train(
    network: ConvNet,
    texts: RaggedArray,
    targets: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place using Adam with linear learning rate decay.

    Some windows are randomly truncated so that the model also handles short texts.
    """
    sample_weights = 1 / np.bincount(targets)[targets]
    batches = rng.choice(
        len(texts), (steps, _WINDOWS_PER_BATCH), p=sample_weights / sample_weights.sum()
    )
    first_moments = [np.zeros_like(param) for param in network]
    second_moments = [np.zeros_like(param) for param in network]
    for step, batch in enumerate(batches, start=1):
        text_starts = texts.bounds[batch]
        text_ends = texts.bounds[batch + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - _WINDOW_SIZE, text_starts) + 1
        )
        ends = np.minimum(
            starts + rng.integers(8, 2 * _WINDOW_SIZE, len(batch)), text_ends
        )
        gradients = network.gradients(
            _extract_windows(texts.values, starts, ends), targets[batch]
        )
        step_size = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _to_lowercase_bytes(texts: pa.Array) -> RaggedArray:
    """Encode texts as lowercase UTF-8, with a leading space to mark the first word boundary."""
    prefixed = [b" " + text for text in encode_utf8(pc.utf8_lower(texts))]
    return RaggedArray(
        np.frombuffer(b"".join(prefixed), np.uint8),
        sizes_to_offsets(list(map(len, prefixed))),
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a fixed-size byte window for each start offset, zero-padded from its end offset."""
    positions = starts[:, None] + np.arange(_WINDOW_SIZE)
    return data.take(positions, mode="clip") * (positions < ends[:, None])
