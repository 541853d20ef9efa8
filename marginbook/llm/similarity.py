"""Task-local near-duplicate detection among candidate texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from marginbook.llm.arrays import (
    RaggedArray,
    batch_slices,
    concat_ranges,
    run_boundaries,
)
from marginbook.llm.set_sketch import LshBanding, JointLikelihood, compute_sketches
from marginbook.llm.words import exact_shingle_sets, shingle_sets, encode_utf8

Counts = np.ndarray | Column

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "registers": pa.binary()}
)

_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their ``width``-word shingle sets.

    Texts match if their similarity is at least ``threshold``. There are no false positives. For a
    pair exactly at the threshold, LSH banding and the sketch estimate each have a false negative
    probability below ``miss_rate``. More similar pairs are missed far less often.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(f"{self} is out of range")

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_threshold(self.threshold, self.miss_rate)

    def is_reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Test arrays or columns against the threshold, using integer math so that ties match."""
        fraction = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * fraction.denominator >= union_size * fraction.numerator
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(texts, self.width)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, SHA-256 of its normalized words, and sketch registers."""
        sets = self.sets(texts)
        digests = [
            hashlib.sha256(b" ".join(text.lower().split())).digest()
            for text in encode_utf8(texts)
        ]
        registers = [
            row.tobytes() for row in compute_sketches(sets, self.banding.registers)
        ]
        return pa.StructArray.from_arrays(
            [sets.sizes, digests, registers], fields=SKETCH_TYPE
        )


class PairComparator:
    """Compares rows of a table with ``text``, ``n_shingles`` and ``registers`` columns."""

    def __init__(self, table: pa.Table, similarity: SimilarityConfig):
        self._similarity = similarity
        self._texts = table["text"].combine_chunks()
        self._sizes = table["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16)
        self._sketches = registers.reshape(len(table), -1)
        self._bands = similarity.banding.keys(self._sketches)
        self._sets: RaggedArray | None = None

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices that are near duplicates.

        Filters run in order of increasing cost, ending with an exact check on the words' bytes.
        """
        for predicate in (
            self._sizes_fit,
            self._share_band,
            self._estimate_allows,
            self._sets_confirm,
        ):
            if len(left):
                mask = predicate(left, right)
                left, right = left[mask], right[mask]
        return left, right

    def _sizes_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_sizes = self._sizes[left]
        right_sizes = self._sizes[right]
        return self._similarity.is_reached(
            np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
        )

    def _share_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self._bands[left] == self._bands[right]).any(axis=1)

    def _estimate_allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Reject a pair only if its estimate is both below the threshold and far more likely."""
        threshold = self._similarity.threshold
        likelihood = JointLikelihood.of(
            self._sketches[left],
            self._sketches[right],
            self._sizes[left],
            self._sizes[right],
        )
        estimate = likelihood.estimate()
        log_ratio = likelihood.log(threshold) - likelihood.log(estimate)
        return (estimate >= threshold) | (
            log_ratio >= np.log(self._similarity.miss_rate)
        )

    def _sets_confirm(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sets = self._numbered_sets()
        in_left_set = np.zeros(len(sets.values), bool)
        overlap = np.zeros(len(left), np.int64)
        for start, end in pairwise(run_boundaries(left).tolist()):
            left_set = sets[left[start]]
            right_sets = sets.take(right[start:end])
            in_left_set[left_set] = True
            overlap[start:end] = np.add.reduceat(
                in_left_set[right_sets.values], right_sets.bounds[:-1]
            )
            in_left_set[left_set] = False
        return self._similarity.is_reached(
            overlap, sets.sizes[left] + sets.sizes[right] - overlap
        )

    def _numbered_sets(self) -> RaggedArray:
        if self._sets is None:
            self._sets = exact_shingle_sets(self._texts, self._similarity.width)
        return self._sets


def find_spanning_edges(
    tiles: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the near-duplicate graph as edges between ``star`` labels.

    Within each ``tile``, the ``is_left`` rows are compared with the ``is_right`` rows, which must
    come last. Pairs already known to be in the same connected component are skipped.
    """
    comparator = PairComparator(tiles, similarity)
    stars = tiles["star"].to_numpy()
    components = stars.copy()
    for left, right in _iter_tile_pairs(tiles):
        is_disconnected = components[left] != components[right]
        for src, dst in zip(
            *comparator.links(left[is_disconnected], right[is_disconnected]),
            strict=True,
        ):
            if components[src] != components[dst]:
                components[components == components[dst]] = components[src]
                yield stars[src], stars[dst]


def _iter_tile_pairs(tiles: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bounds = run_boundaries(tiles["tile"].to_numpy())
    right_counts = np.add.reduceat(tiles["is_right"].to_numpy(), bounds[:-1])
    left = np.flatnonzero(tiles["is_left"].to_numpy())
    tile_indices = np.searchsorted(bounds, left, side="right") - 1
    right_starts = np.maximum(
        bounds[tile_indices + 1] - right_counts[tile_indices], left + 1
    )
    pair_counts = bounds[tile_indices + 1] - right_starts
    for batch in batch_slices(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(left[batch], pair_counts[batch]), concat_ranges(
            right_starts[batch], pair_counts[batch]
        )
