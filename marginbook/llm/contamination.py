"""Detect benchmark contamination in training documents with approximate word-level matching.

If an item is split into k + 1 segments, any passage within k edits of it contains at least one
segment verbatim. Exact segment hits therefore locate every such passage, and Myers' bit-parallel
algorithm ("A Fast Bit-Vector Algorithm for Approximate String Matching", 1999) then computes the
edit distance.

Items are split so that a phrase common to many of them never forms a segment on its own, and a hit
is verified only if enough of the item's words occur around it. Neither step causes false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
)
from marginbook.llm.frames import unique_column_name, map_texts, sanitize_text
from marginbook.llm.words import TokenizedTexts, hash_ngrams
from marginbook.operators.hot_keys import HotKeys
from marginbook.storage.scratch import materialize

MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))

_BLOCK_BYTES = 16 * 2**20
_BYTES_PER_ITEM = 32
# Longer segments are indexed by their rarest n-gram, which finds the same hits plus a few extra.
_MAX_SEED_LENGTH = 4
_WORDS_PER_BATCH = 2**18
# Scripts written without spaces, where each character is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)


@dataclass(frozen=True)
class EditBudget:
    """Allow up to ``error_rate * n`` word insertions, deletions or substitutions in an n-word item.

    Case, punctuation and whitespace differences never count as edits. In scripts without spaces,
    such as Chinese, each character is a word. Items too short to allow one edit must match exactly.
    Increase ``fewest_words`` to ignore short items like "true".
    """

    error_rate: float = 0.2
    fewest_words: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.fewest_words < 1:
            raise ValueError(f"{self} is out of range")


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: EditBudget = EditBudget(),
    block_bytes: int = _BLOCK_BYTES,
    column: str = "matches",
) -> DataFrame:
    """Add the ``item_id`` and minimum edit ``distance`` of each benchmark item found in the text.

    Items are broadcast in blocks of about ``block_bytes``, with one scan of the documents per
    block. A single block needs no shuffle. With multiple blocks, only the hits are materialized
    and then joined back to the documents once.

    The full text is searched. Matches are sorted by item, and duplicate items are reported once.
    Null or empty texts match nothing, and items without an id are reported with a null id. Each
    row, including duplicates, is evaluated independently. An empty benchmark matches nothing and
    empty input returns no rows. Other columns are preserved unless their name equals ``column``.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    (total_bytes,) = items_df.agg(
        F.sum(F.octet_length("text") + _BYTES_PER_ITEM)
    ).first()
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))

    def broadcast_block(block_id: int) -> Broadcast:
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        return items_df.sparkSession.sparkContext.broadcast(
            block_df.distinct().toArrow()
        )

    if num_blocks == 1:
        return docs.withColumn(
            column, F.sort_array(_find_benchmark_matches(broadcast_block(0), budget))
        )

    key_col = unique_column_name(docs, f"{column}_key")
    hits_col = unique_column_name(docs, f"{column}_held")
    digest = F.unhex(F.sha2(sanitize_text(), 256))
    hit_dfs = []
    for items_broadcast in map(broadcast_block, range(num_blocks)):
        hits_df = docs.select(
            F.explode(_find_benchmark_matches(items_broadcast, budget)).alias(hits_col),
            digest.alias(key_col),
        )
        hit_dfs.append(materialize(hits_df.distinct(), "hits"))
        items_broadcast.destroy()
    matches_df = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(key_col)
        .agg(F.collect_list(hits_col).alias(hits_col))
    )
    keyed_df = docs.withColumn(key_col, digest).select(
        key_col, F.struct("*").dropFields(key_col).alias("row")
    )
    joined_df = (
        HotKeys.find(keyed_df, key_col)
        .attach(keyed_df, matches_df, [key_col], "left")
        .select("row.*", hits_col)
    )
    return joined_df.withColumn(
        column, F.sort_array(F.coalesce(hits_col, F.array()))
    ).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged.

    The edit budget is inclusive. Null and empty texts are kept, long texts are searched in full,
    and duplicate rows are kept or dropped together. An empty benchmark drops nothing, empty input
    returns no rows, and all other columns are preserved regardless of name.
    """
    matches_col = unique_column_name(docs, "matches")
    annotated_df = with_benchmark_matches(docs, benchmark, budget, column=matches_col)
    return annotated_df.where(F.size(matches_col) == 0).drop(matches_col)


def least_distance(pattern: Sequence[int], passages: Iterable[Sequence[int]]) -> int:
    """Return the minimum edit distance between the pattern and any substring of any passage.

    Each column of the edit distance matrix is encoded as two bit vectors, which mark its positive
    and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    min_distance = len(pattern)
    for passage in passages:
        vert_pos = full_mask
        vert_neg = 0
        distance = len(pattern)
        for symbol in passage:
            match_mask = match_masks.get(symbol, 0)
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            distance += bool(horiz_pos & last_row_mask) - bool(
                horiz_neg & last_row_mask
            )
            min_distance = min(min_distance, distance)
            vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
            vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _find_benchmark_matches(items_broadcast: Broadcast, budget: EditBudget) -> Column:
    return map_texts(
        lambda: SeedIndex(items_broadcast.value, budget).matches, MATCHES_TYPE
    )


def _words(texts: pa.Array) -> RaggedArray:
    return TokenizedTexts.plain(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    ).hashes()


def _rarity_weights(words: RaggedArray) -> np.ndarray:
    """Return a positive IDF-style weight per word, based on the most frequent bigram it is in."""
    bigrams = hash_ngrams(words, range(2))
    _, inverse, counts = np.unique(
        bigrams.values, return_inverse=True, return_counts=True
    )
    bigram_starts = concat_ranges(words.bounds[:-1], bigrams.sizes)
    frequencies = np.ones(len(words.values))
    frequencies[bigram_starts] = counts[inverse]
    frequencies[bigram_starts + 1] = np.maximum(
        frequencies[bigram_starts + 1], counts[inverse]
    )
    return 1 + (8 * np.log2(np.maximum(len(words) / frequencies, 1))).astype(np.int64)


def _seeds(
    words: RaggedArray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each item into segments of equal rarity and return their seed positions and lengths."""
    item_idx = np.repeat(np.arange(len(words)), segment_counts)
    ordinal = concat_ranges(0 * segment_counts, segment_counts)
    item_start = words.bounds[item_idx]
    item_end = words.bounds[item_idx + 1]
    num_segments = segment_counts[item_idx]
    cum_weights = sizes_to_offsets(_rarity_weights(words))
    segment_idx = np.arange(len(item_idx))
    splits = np.searchsorted(
        cum_weights,
        cum_weights[item_start]
        + (cum_weights[item_end] - cum_weights[item_start]) * ordinal // num_segments,
    )
    # Ensure every segment has at least one word.
    starts = (
        np.maximum.accumulate(
            splits.clip(item_start + ordinal, item_end - num_segments + ordinal)
            - segment_idx
        )
        + segment_idx
    )
    sizes = np.where(ordinal + 1 < num_segments, np.roll(starts, -1), item_end) - starts

    seed_lengths = np.minimum(sizes, _MAX_SEED_LENGTH)
    num_candidates = sizes - seed_lengths + 1
    positions = concat_ranges(starts, num_candidates)
    rarity = (
        cum_weights[positions + np.repeat(seed_lengths, num_candidates)]
        - cum_weights[positions]
    )
    rarest_first = np.lexsort([-rarity, np.repeat(segment_idx, num_candidates)])
    return positions[rarest_first[sizes_to_offsets(num_candidates)[:-1]]], seed_lengths


class _BloomFilter:
    """Approximate set of hashes that allows false positives but is much faster than a search."""

    def __init__(self, hashes: np.ndarray, cells_per_hash: int):
        self._cells = np.zeros(1 << (cells_per_hash * len(hashes)).bit_length(), bool)
        self._cells[self._places(hashes)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._cells[self._places(hashes)]

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._cells) - 1)


class SeedIndex:
    """Index of benchmark item segments, sorted by seed hash."""

    def __init__(self, items: pa.Table, budget: EditBudget):
        self._ids = items["item_id"].to_pylist()
        self._words = words = _words(items["text"].combine_chunks())
        self._sizes = words.sizes
        self._edits = np.floor(words.sizes * budget.error_rate + 1e-9).astype(np.int64)

        segment_counts = np.where(
            words.sizes >= budget.fewest_words, self._edits + 1, 0
        )
        positions, lengths = _seeds(words, segment_counts)
        item_idx = np.repeat(np.arange(len(words)), segment_counts)
        seeds = np.zeros(len(positions), np.uint64)
        offsets = positions - words.bounds[item_idx]
        self._lengths = np.unique(lengths).tolist()
        for length in self._lengths:
            mask = lengths == length
            ngrams = hash_ngrams(words, range(length))
            seeds[mask] = ngrams.values[ngrams.bounds[item_idx[mask]] + offsets[mask]]

        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._item = item_idx[order]
        self._offset = offsets[order]
        self._known_seeds = _BloomFilter(seeds, 32)
        self._known_words = _BloomFilter(
            words.values + words.rows.astype(np.uint64) * GOLDEN_RATIO_64, 8
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        starts_by_pair = defaultdict(list)
        for hits in self._hits(words):
            for row, item, start in hits[self._share_enough(words, *hits.T)].tolist():
                starts_by_pair[row, item].append(start)
        matches_by_row = [[] for _ in range(len(words))]
        for (row, item), starts in starts_by_pair.items():
            pattern = self._words[item].tolist()
            max_edits = self._edits[item]
            distance = least_distance(
                pattern, _candidate_windows(words[row], starts, len(pattern), max_edits)
            )
            if distance <= max_edits:
                matches_by_row[row].append((self._ids[item], distance))
        return pa.array(matches_by_row, MATCHES_TYPE)

    def _hits(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield batches of seed hits as (text index, item index, implied item start) rows."""
        for length in self._lengths:
            ngrams = hash_ngrams(words, range(length))
            candidates = np.flatnonzero(self._known_seeds.may_hold(ngrams.values))
            first_match = np.searchsorted(self._seeds, ngrams.values[candidates])
            counts = (
                np.searchsorted(self._seeds, ngrams.values[candidates], side="right")
                - first_match
            )
            for batch in batch_slices(counts, _WORDS_PER_BATCH):
                positions = np.repeat(candidates[batch], counts[batch])
                seed_idx = concat_ranges(first_match[batch], counts[batch])
                rows, items = (
                    np.searchsorted(ngrams.bounds, positions, side="right") - 1,
                    self._item[seed_idx],
                )
                hits = np.column_stack(
                    [
                        rows,
                        items,
                        positions - ngrams.bounds[rows] - self._offset[seed_idx],
                    ]
                )
                yield from (
                    hits[sub_batch]
                    for sub_batch in batch_slices(self._sizes[items], _WORDS_PER_BATCH)
                )

    def _share_enough(
        self,
        words: RaggedArray,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of hits whose window shares enough words with the item to allow a match."""
        sizes = self._sizes[items]
        max_edits = self._edits[items]
        text_start = words.bounds[rows]
        window_start = text_start + np.maximum(starts - max_edits, 0)
        widths = (
            np.minimum(text_start + starts + sizes + max_edits, words.bounds[rows + 1])
            - window_start
        )
        item_salts = np.repeat(items.astype(np.uint64) * GOLDEN_RATIO_64, widths)
        is_shared = self._known_words.may_hold(
            words.values[concat_ranges(window_start, widths)] + item_salts
        )
        return (
            np.add.reduceat(is_shared, sizes_to_offsets(widths)[:-1])
            >= sizes - max_edits
        )


def _candidate_windows(
    words: np.ndarray, starts: list[int], length: int, max_edits: int
) -> Iterator[list[int]]:
    """Yield the word windows that could contain the item, merging any that overlap."""
    sorted_starts = np.unique(starts)
    splits = np.flatnonzero(np.diff(sorted_starts) > length + 2 * max_edits) + 1
    for first, end in pairwise([0, *splits, len(sorted_starts)]):
        yield words[
            max(sorted_starts[first] - max_edits, 0) : sorted_starts[end - 1]
            + length
            + max_edits
        ].tolist()
