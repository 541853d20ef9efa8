"""Find word pairs at edit distance 1 using a trie of letter frequency vectors.

Letters are assigned to groups, and a word's frequency vector holds its count for each group. A
single edit decrements at most one count and increments at most one. The trie branches on one count
per level, so a search that allows one deficit and one surplus reaches the leaf of every word within
one edit, with few false positives. The candidates are then verified character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
)

IndexPairs = tuple[np.ndarray, np.ndarray]

NUM_LETTER_GROUPS = 16

# Counts are clipped to this value, which never increases the distance between two words.
_MAX_LETTER_COUNT = 254
_BRANCHING_FACTOR = 256
_PAIRS_PER_BATCH = 2**15
_LETTERS_PER_BATCH = 2**18
# Search states track the count differences used so far and map to the allowed (count delta, next
# state) transitions. Each pair is searched from the word whose first differing count is higher, so
# the deficit always comes first and the pair is found only once.
_NOTHING, _DEFICIT, _BOTH = range(3)
_TRANSITIONS = {
    _NOTHING: ((0, _NOTHING), (-1, _DEFICIT)),
    _DEFICIT: ((0, _DEFICIT), (1, _BOTH)),
    _BOTH: ((0, _BOTH),),
}


def code_points(words: pa.Array) -> RaggedArray:
    encoded = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(encoded, "<i4"),
        sizes_to_offsets(pc.utf8_length(words).to_numpy()),
    )


def frequency_vectors(words: RaggedArray) -> np.ndarray:
    """Count each word's letters per group. Letters are grouped round-robin, most frequent first."""
    letter_counts = np.bincount(words.values)
    letter_to_group = np.empty(len(letter_counts), np.int64)
    letter_to_group[np.argsort(-letter_counts, kind="stable")] = (
        np.arange(len(letter_counts)) % NUM_LETTER_GROUPS
    )
    flat_indices = words.rows * NUM_LETTER_GROUPS + letter_to_group[words.values]
    counts = np.bincount(flat_indices, minlength=len(words) * NUM_LETTER_GROUPS)
    return (
        counts.clip(max=_MAX_LETTER_COUNT)
        .astype(np.uint8)
        .reshape(-1, NUM_LETTER_GROUPS)
    )


class _TrieLevel(NamedTuple):
    """One trie level: sorted (parent, count) node ``keys`` and each parent's first child index."""

    keys: np.ndarray
    first_child: np.ndarray


class FrequencyTrie:
    """One trie per distinct value of ``root_keys``, stored level by level in flat arrays."""

    def __init__(self, words: RaggedArray, root_keys: np.ndarray):
        vectors = frequency_vectors(words)
        self._order = np.lexsort([*vectors.view(">u8").T[::-1], root_keys])
        is_node_start = _change_mask(root_keys[self._order])
        self._roots = np.arange(is_node_start.sum())
        self._levels = []
        for counts in vectors[self._order].T:
            is_parent_start = is_node_start
            is_node_start = is_node_start | _change_mask(counts)
            is_first_child = is_parent_start[is_node_start]
            keys = (np.cumsum(is_first_child) - 1) * _BRANCHING_FACTOR + counts[
                is_node_start
            ]
            self._levels.append(
                _TrieLevel(keys, np.append(np.flatnonzero(is_first_child), len(keys)))
            )
        self._first_word = np.append(np.flatnonzero(is_node_start), len(words))

    def candidates(self) -> Iterator[IndexPairs]:
        """Yield distinct word pairs with the same root and at most one deficit and one surplus."""
        first_word = self._first_word
        for left_leaves, right_leaves in self._near_leaves():
            leaf_sizes = first_word[left_leaves + 1] - first_word[left_leaves]
            for leaf_batch in batch_slices(leaf_sizes, _PAIRS_PER_BATCH):
                left = concat_ranges(
                    first_word[left_leaves[leaf_batch]], leaf_sizes[leaf_batch]
                )
                paired_leaves = np.repeat(
                    right_leaves[leaf_batch], leaf_sizes[leaf_batch]
                )
                # The right leaf never sorts after the left. Within a leaf, pair with earlier words.
                counts = (
                    np.minimum(first_word[paired_leaves + 1], left)
                    - first_word[paired_leaves]
                )
                for batch in batch_slices(counts, _PAIRS_PER_BATCH):
                    right = concat_ranges(
                        first_word[paired_leaves[batch]], counts[batch]
                    )
                    yield self._order[
                        np.repeat(left[batch], counts[batch])
                    ], self._order[right]

    def _near_leaves(self) -> Iterator[IndexPairs]:
        """Yield candidate leaf pairs by batched depth-first search, visiting shared paths once."""
        stack = [(0, _NOTHING, self._roots, self._roots)]
        while stack:
            depth, state, left_nodes, right_nodes = stack.pop()
            if depth == len(self._levels):
                yield left_nodes, right_nodes
                continue
            keys, first_child = self._levels[depth]
            num_children = first_child[left_nodes + 1] - first_child[left_nodes]
            children = concat_ranges(first_child[left_nodes], num_children)
            base_keys = (
                np.repeat(right_nodes, num_children) * _BRANCHING_FACTOR
                + keys[children] % _BRANCHING_FACTOR
            )
            for delta, next_state in _TRANSITIONS[state]:
                target_keys = base_keys + delta
                positions = np.minimum(
                    np.searchsorted(keys, target_keys), len(keys) - 1
                )
                matched = np.flatnonzero(keys[positions] == target_keys)
                for start in range(0, len(matched), _PAIRS_PER_BATCH):
                    batch = matched[start : start + _PAIRS_PER_BATCH]
                    stack.append(
                        (depth + 1, next_state, children[batch], positions[batch])
                    )


def single_edit_positions(
    words: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first differing position of each pair at edit distance 1, and -1 for the rest."""
    lengths = [words.bounds[side + 1] - words.bounds[side] for side in (left, right)]
    length_diffs = np.abs(lengths[0] - lengths[1])
    min_lengths = np.minimum(*lengths)
    longer_starts = words.bounds[np.where(lengths[0] >= lengths[1], left, right)]
    shorter_starts = words.bounds[np.where(lengths[0] >= lengths[1], right, left)]
    positions = np.where((length_diffs == 1) & (min_lengths == 0), 0, -1)
    candidates = np.flatnonzero((length_diffs <= 1) & (min_lengths > 0))
    for batch in batch_slices(min_lengths[candidates], _LETTERS_PER_BATCH):
        pairs = candidates[batch]
        length = min_lengths[pairs]
        length_diff = length_diffs[pairs]
        pair_starts = sizes_to_offsets(length)[:-1]
        offsets = concat_ranges(np.zeros_like(length), length)
        letters = words.values[np.repeat(shorter_starts[pairs], length) + offsets]
        prefix_mismatch = (
            letters != words.values[np.repeat(longer_starts[pairs], length) + offsets]
        )
        suffix_mismatch = (
            letters
            != words.values[
                np.repeat(longer_starts[pairs] + length_diff, length) + offsets
            ]
        )
        first_diff = np.minimum.reduceat(
            np.where(prefix_mismatch, offsets, np.repeat(length, length)), pair_starts
        )
        last_diff = np.maximum.reduceat(
            np.where(suffix_mismatch, offsets, -1), pair_starts
        )
        positions[pairs] = np.where(
            np.where(length_diff, last_diff < first_diff, last_diff == first_diff),
            first_diff,
            -1,
        )
    return positions


def _change_mask(values: np.ndarray) -> np.ndarray:
    is_change = np.ones(len(values), bool)
    is_change[1:] = values[1:] != values[:-1]
    return is_change
