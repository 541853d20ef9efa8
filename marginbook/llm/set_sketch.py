"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each set element generates points with exponentially distributed gaps and assigns them to random
registers. A register stores its minimum point, quantised to 16 bits on a negative log scale. The
sketch of a union is the element-wise maximum of the sketches, and the probability that two sketches
match in a register is at least the Jaccard similarity of their sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from marginbook.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64

# The paper's parameters for 16-bit registers: the logarithm base and the exponential rate.
_BASE = 1.001
_RATE = 20
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max


def compute_sketches(sets: RaggedArray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set produces all zeros."""
    min_points = np.full((len(sets), num_registers), np.inf)
    elements = sets.values
    set_ids = sets.rows
    last_points = np.zeros(len(sets.values))
    num_points = 0
    while len(elements):
        point_indices = np.arange(
            num_points, num_points + 1 + num_points // 2, dtype=np.uint64
        )
        bits = mix64(point_indices[:, None] * GOLDEN_RATIO_64 + elements)
        gaps = -np.log(((bits >> np.uint64(32)).view(np.int64) + 0.5) * 2.0**-32)
        points = last_points + np.cumsum(gaps, axis=0)
        register_ids = (bits.view(np.int64) & 0xFFFFFFFF) * num_registers >> 32
        np.minimum.at(
            min_points.ravel(),
            (set_ids * num_registers + register_ids).ravel(),
            points.ravel(),
        )
        # Drop an element once its points are too large to update any register of its set.
        is_active = points[-1] < min_points.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_points += len(point_indices)
    log_points = np.log(min_points / (num_registers * _RATE)) / math.log(_BASE)
    return np.floor(1 - log_points).clip(0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class JointLikelihood:
    """Joint likelihood of pairs of sketches as a function of their Jaccard similarity.

    It depends only on the counts of higher, lower and equal registers, and on the set sizes.
    """

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    left_share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> JointLikelihood:
        higher = (left > right).sum(axis=1)
        lower = (left < right).sum(axis=1)
        equal = left.shape[1] - higher - lower
        return cls(higher, lower, equal, left_sizes / (left_sizes + right_sizes))

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_higher(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            exclusive_share = np.maximum(share - other_share * similarity, 1e-12)
            return -np.log1p(-exclusive_share * (_BASE - 1) / _BASE) / math.log(_BASE)

        left_share = self.left_share
        right_share = 1 - self.left_share
        p_higher = prob_higher(left_share, right_share)
        p_lower = prob_higher(right_share, left_share)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-12)
        outcomes = (self.higher, p_higher), (self.lower, p_lower), (self.equal, p_equal)
        return sum(count * np.log(probability) for count, probability in outcomes)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection, as the log-likelihood is concave."""
        min_share = np.minimum(self.left_share, 1 - self.left_share)
        low = np.zeros(len(min_share))
        width = min_share / (1 - min_share)
        for _ in range(10):
            width = width / 2
            middle = low + width
            low = np.where(
                self.log(middle * (1 + 1e-6)) > self.log(middle), middle, low
            )
        return low + width / 2


@dataclass(frozen=True)
class LshBanding:
    """LSH banding of registers. Two sets are a candidate pair if they match on an entire band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, max_bands: int = 48
    ) -> LshBanding:
        """Choose the most rows per band that meet ``miss_rate`` at ``threshold`` within ``max_bands``."""
        for rows in range(8, 0, -1):
            bands = math.ceil(
                math.log(miss_rate) / math.log1p(-min(threshold**rows, 0.999))
            )
            if bands <= max_bands:
                break
        return cls(bands, rows)

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Hash each band of each sketch to an LSH bucket key."""
        multipliers = mix64(np.arange(1, self.rows + 1, dtype=np.uint64))
        return (sketches.reshape(-1, self.bands, self.rows) * multipliers).sum(axis=2)
