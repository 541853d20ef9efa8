"""Linear-time, non-recursive suffix array construction by grouping on Lyndon prefixes.

Implements Baier's algorithm ("Linear-time Suffix Sorting: A New Approach for Suffix Array
Construction", 2016). A suffix's Lyndon prefix extends up to the next smaller suffix. Suffixes are
ordered by their Lyndon prefixes, with ties broken by the text that follows the prefix.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from marginbook.llm.arrays import sizes_to_offsets

# Byte values are shifted up to make room for two sentinels. The smallest is prepended to the text
# so that every suffix has a previous smaller suffix, and the second smallest is appended.
_FRONT, _BACK, _FIRST_BYTE = 0, 1, 2
_ALPHABET_SIZE = _FIRST_BYTE + 256


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    symbols = np.full(len(data) + 2, _FIRST_BYTE, np.int16)
    symbols[1:-1] += np.frombuffer(data, np.uint8)
    symbols[0], symbols[-1] = _FRONT, _BACK
    return (
        np.array(_sort_within_groups(*_build_lyndon_groups(symbols)), np.int64)[1:] - 1
    )


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Return each suffix's group and previous smaller suffix, and each group's first rank.

    Suffixes are initially grouped by first symbol, and groups are visited in descending order. A
    group's prefix is complete by the time it is visited. It is then appended to the prefix of each
    member's previous smaller suffix, which moves that suffix to a new group just above its old one.
    """
    group_ids = symbols.tolist()
    sorted_by_symbol = np.argsort(symbols, kind="stable").tolist()
    bounds = sizes_to_offsets(np.bincount(symbols, minlength=_ALPHABET_SIZE)).tolist()
    # Lazy deletion: a suffix that changes group stays in its old member list and is skipped later.
    members = [sorted_by_symbol[start:end] for start, end in pairwise(bounds)]
    prefix_lengths = [1] * _ALPHABET_SIZE
    prev_group = list(range(-1, _ALPHABET_SIZE - 1))
    next_group = list(range(1, _ALPHABET_SIZE + 1))
    prev_smaller = list(range(-1, len(symbols) - 1))

    visited = []
    group = _ALPHABET_SIZE - 1
    while group != _BACK:
        length = prefix_lengths[group]
        extended_groups = {}
        for suffix in members[group]:
            if group_ids[suffix] == group:
                smaller_suffix = prev_smaller[suffix + length] = prev_smaller[suffix]
                old_group = group_ids[smaller_suffix]
                if old_group in extended_groups:
                    new_group = group_ids[smaller_suffix] = extended_groups[old_group]
                    members[new_group].append(smaller_suffix)
                else:
                    new_group = group_ids[smaller_suffix] = extended_groups[
                        old_group
                    ] = len(members)
                    members.append([smaller_suffix])
                    prefix_lengths.append(prefix_lengths[old_group] + length)
                    successor = next_group[old_group]
                    prev_group.append(old_group)
                    next_group.append(successor)
                    prev_group[successor] = next_group[old_group] = new_group
        members[group] = None
        visited.append(group)
        group = prev_group[group]

    sorted_groups = np.array([_BACK, *reversed(visited)])
    first_rank = np.zeros(len(members), np.int64)
    first_rank[sorted_groups] = sizes_to_offsets(
        np.bincount(group_ids, minlength=len(members))[sorted_groups]
    )[:-1]
    return group_ids, prev_smaller, first_rank.tolist()


def _sort_within_groups(
    group_ids: list[int], prev_smaller: list[int], next_rank: list[int]
) -> list[int]:
    """Sort the members of all groups in one ascending pass, starting from the end sentinel.

    Each suffix induces the ranks of the suffixes whose Lyndon prefix ends just before it. These
    lie on the chain of previous smaller suffixes starting at its left neighbor, and each is the
    smallest unranked suffix in its group.
    """
    suffix_array = [len(group_ids) - 1] * (len(group_ids) - 1)
    for suffix in suffix_array:
        current, stop = suffix - 1, prev_smaller[suffix]
        while current != stop:
            group = group_ids[current]
            rank = next_rank[group]
            suffix_array[rank] = current
            next_rank[group] = rank + 1
            current = prev_smaller[current]
    return suffix_array
