"""Minimizer-based candidate generation for finding all byte windows repeated across documents.

A window's anchor (minimizer) is the minimum hash of its half-length substrings, so equal windows
have equal anchors (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). Adjacent windows usually share an anchor, and such a run forms a segment. Only
anchors are shuffled here, and segments whose anchor occurs in no other document are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
    run_boundaries,
    mix64,
)
from marginbook.llm.frames import Batches, map_batches, iter_text_batches, text_slices
from marginbook.llm.words import encode_utf8
from marginbook.session import task_slots

# A partition key per record, which determines its bucket, and the records in columnar form.
RoutedRecords = tuple[np.ndarray, list[np.ndarray]]

_MAX_SEGMENT_LENGTH = 64
_SAMPLE_HITS = 50
# Caps the broadcast size. Any anchor left out accounts for under a millionth of all occurrences.
_MAX_HOT_ANCHORS = 1_000_000
_ANCHORS_PER_BUCKET = 2_000_000
_SHUFFLE_BATCH_BYTES = 8 * 2**20
# Adjacent segments per group: fewer for anchors that occur more than _RARE_THRESHOLD times.
_RARE_THRESHOLD = 32
_RARE_PIECES, _COMMON_PIECES = 64, 8

_SAMPLE_SCHEMA = pa.schema({"anchor": pa.int64()})
_DOC_KEY_FIELDS = {"doc_id": pa.int64(), "version": pa.int32()}
_OCCURRENCE_FIELDS = {**_DOC_KEY_FIELDS, "piece": pa.int32(), "tag": pa.int32()}
_MARK_FIELDS = {**_DOC_KEY_FIELDS, "mark": pa.int64()}
_MARKED_DOCS_SCHEMA = pa.schema({**_DOC_KEY_FIELDS, "marks": pa.list_(pa.int64())})


def block_offsets(length: int) -> list[int]:
    """Return the start offsets of the 8-byte blocks covering a string of the given length."""
    return [*range(0, length - 8, 8), length - 8]


@dataclass(frozen=True)
class Segments:
    """The segments of a batch of texts: row index, start offset, window count and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], window: int) -> Segments:
        sizes = np.array([len(text) for text in texts], np.int64)
        text_starts = sizes_to_offsets(sizes)[:-1]
        window_counts = np.maximum(sizes - window + 1, 0)
        min_hashes = _window_min_hashes(b"".join([*texts, bytes(window)]), window)

        is_start = np.ones(len(min_hashes), bool)
        is_start[1:] = min_hashes[1:] != min_hashes[:-1]
        is_start[text_starts] = is_start[text_starts + window_counts] = True
        bounds = np.flatnonzero(is_start)
        run_starts = bounds[:-1]
        run_lengths = np.diff(bounds)
        rows = np.searchsorted(text_starts, run_starts, side="right") - 1
        starts = run_starts - text_starts[rows]

        # Runs past a text's last window yield no segments; long runs in periodic text are split.
        segment_counts = -(-run_lengths // _MAX_SEGMENT_LENGTH) * (
            starts < window_counts[rows]
        )
        run_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        offsets = _MAX_SEGMENT_LENGTH * concat_ranges(
            0 * segment_counts, segment_counts
        )
        windows = np.minimum(run_lengths[run_idx] - offsets, _MAX_SEGMENT_LENGTH)
        anchors = mix64(min_hashes[run_starts[run_idx]]).view(np.int64)
        return cls(rows[run_idx], starts[run_idx] + offsets, windows, anchors)

    def first_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of each row's first segment, the base for its segment numbers."""
        return np.searchsorted(self.rows, rows)

    def are_in(self, sorted_anchors: np.ndarray) -> np.ndarray:
        if not len(sorted_anchors):
            return np.zeros(len(self.anchors), bool)
        nearest = sorted_anchors.take(
            np.searchsorted(sorted_anchors, self.anchors), mode="clip"
        )
        return nearest == self.anchors


def _window_min_hashes(data: bytes, window: int) -> np.ndarray:
    """Return the minimum hash over the half-length substrings of each window in the data."""
    length = window // 2
    blocks = sliding_uint64(data).copy()
    count = len(data) - length + 1
    hashes = np.zeros(count, np.uint64)
    for offset in block_offsets(length):
        hashes += blocks[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    hashes, covered = mix64(hashes), 1
    while step := min(covered, window - length + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def mark_candidate_segments(
    texts_df: DataFrame, window: int, hot_threshold: int
) -> tuple[DataFrame, Broadcast]:
    """Return the ``marks`` per ``doc_id`` and ``version``, and a broadcast of sorted hot anchors.

    A mark packs a candidate segment's number with a group id shared by all segments with the same
    anchor. Segments with a hot anchor would overload a single group, so they are not marked.
    """
    spark = texts_df.sparkSession
    hot_anchors, total_anchors = _estimate_anchors(texts_df, window, hot_threshold)
    hot = spark.sparkContext.broadcast(hot_anchors)
    num_buckets = max(task_slots(spark), math.ceil(total_anchors / _ANCHORS_PER_BUCKET))
    keyed_df = texts_df.dropna(subset="doc_id")
    by_anchor_df = _shuffle_to_buckets(
        keyed_df,
        partial(_emit_occurrences, window, hot),
        _OCCURRENCE_FIELDS,
        num_buckets,
    )
    by_doc_df = _shuffle_to_buckets(
        by_anchor_df, _mark_shared_anchors, _MARK_FIELDS, num_buckets
    )
    return map_batches(by_doc_df, _collect_marks, _MARKED_DOCS_SCHEMA), hot


def unpack_marks(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack marks into segment numbers and group ids, both non-negative."""
    return marks & 0xFFFFFFFF, marks >> 32 & 0xFFFFFFFF


def _estimate_anchors(
    texts_df: DataFrame, window: int, hot_threshold: int
) -> tuple[np.ndarray, float]:
    """Estimate the hot anchors and total anchor count from a sample. Neither affects results."""

    def extract_anchors(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for chunk in iter_text_batches(batch["text"]):
                yield {"anchor": Segments.of(encode_utf8(chunk), window).anchors}

    fraction = min(1.0, _SAMPLE_HITS / hot_threshold)
    counts = (
        map_batches(
            texts_df.select("text").sample(fraction, seed=0),
            extract_anchors,
            _SAMPLE_SCHEMA,
        )
        .rollup("anchor")
        .count()
        .where(F.col("count") >= hot_threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS + 1)
        .toArrow()
    )
    total = counts["count"].to_numpy().max(initial=0) / fraction
    return np.sort(counts["anchor"].drop_null().to_numpy()), total


def _shuffle_to_buckets(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[RoutedRecords]],
    fields: Mapping[str, pa.DataType],
    num_buckets: int,
) -> DataFrame:
    """Shuffle the records yielded by ``map_fn`` by partition key, with one partition per bucket.

    Records are packed into one row of arrays per bucket, far more compact than one row per record.
    """
    list_fields = {name: pa.list_(dtype) for name, dtype in fields.items()}
    schema = pa.schema({"bucket": pa.int32(), **list_fields})

    def pack(batches: Batches) -> Iterator[dict]:
        for partition_keys, columns in map_fn(batches):
            bucket = (partition_keys % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            bounds = run_boundaries(bucket[order])
            packed = (
                pa.ListArray.from_arrays(bounds, column[order]) for column in columns
            )
            yield dict(
                zip(schema.names, [bucket[order[bounds[:-1]]], *packed], strict=True)
            )

    return map_batches(df, pack, schema).repartitionById(num_buckets, "bucket")


def _unpack_columns(
    batches: Batches, fields: Mapping[str, pa.DataType]
) -> list[np.ndarray]:
    """Flatten all packed records in a partition into one NumPy array per column."""
    batches = list(batches)
    return [
        pa.chunked_array([batch[name].flatten() for batch in batches], dtype).to_numpy()
        for name, dtype in fields.items()
    ]


def _emit_occurrences(
    window: int, hot: Broadcast, batches: Batches
) -> Iterator[RoutedRecords]:
    """Emit non-hot segments, keyed by the anchor's high 32 bits and tagged with its low 32 bits."""

    def find_occurrences(docs: pa.RecordBatch) -> list[np.ndarray]:
        segments = Segments.of(encode_utf8(docs["text"]), window)
        non_hot_idx = np.flatnonzero(~segments.are_in(hot.value))
        rows = segments.rows[non_hot_idx]
        row_offsets = segments.first_of(np.arange(len(docs)))
        doc_keys = (docs[name].to_numpy()[rows] for name in _DOC_KEY_FIELDS)
        return [
            *doc_keys,
            (non_hot_idx - row_offsets[rows]).astype(np.int32),
            segments.anchors[non_hot_idx],
        ]

    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in text_slices(batch["text"], _SHUFFLE_BATCH_BYTES)
        ):
            occurrences = [
                find_occurrences(chunk[row_slice])
                for row_slice in text_slices(chunk["text"])
            ]
            *segment_keys, anchors = map(np.concatenate, zip(*occurrences, strict=True))
            yield anchors >> 32, [*segment_keys, anchors.astype(np.int32)]


def _mark_shared_anchors(batches: Batches) -> Iterator[RoutedRecords]:
    """Assign a group id to each anchor in a bucket that occurs in multiple documents.

    The id derives from the anchor's position in one of those documents, always the same one for a
    given set. This co-locates the segments of a long repeat so they are shuffled as one passage.
    """
    doc_ids, versions, segment_nums, tags = _unpack_columns(batches, _OCCURRENCE_FIELDS)
    order = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags))) & 0xFFFFFFFF
    bounds = run_boundaries(tags[order])
    run_starts = bounds[:-1]
    counts = np.diff(bounds)
    ordered_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(ordered_ids, run_starts) < np.maximum.reduceat(
        ordered_ids, run_starts
    )

    shared_idx = order[np.repeat(is_shared, counts)]
    counts = counts[is_shared]
    group_sizes = np.repeat(
        np.where(counts <= _RARE_THRESHOLD, _RARE_PIECES, _COMMON_PIECES), counts
    )
    position_keys = (
        _hash32(doc_ids[shared_idx] ^ group_sizes << 48)
        + segment_nums[shared_idx] // group_sizes
    )
    group_ids = np.minimum.reduceat(position_keys, sizes_to_offsets(counts)[:-1])
    marks = np.repeat(group_ids, counts) << 32 | segment_nums[shared_idx]

    input_order = np.argsort(shared_idx)
    doc_ids = doc_ids[shared_idx[input_order]]
    versions = versions[shared_idx[input_order]]
    yield _hash32(doc_ids), [doc_ids, versions, marks[input_order]]


def _collect_marks(batches: Batches) -> Iterator[dict]:
    doc_ids, versions, marks = _unpack_columns(batches, _MARK_FIELDS)
    order = np.lexsort([marks, versions, doc_ids])
    doc_ids = doc_ids[order]
    versions = versions[order]
    bounds = run_boundaries(doc_ids, versions)
    marks_by_doc = pa.ListArray.from_arrays(bounds, marks[order])
    yield {
        "doc_id": doc_ids[bounds[:-1]],
        "version": versions[bounds[:-1]],
        "marks": marks_by_doc,
    }


def _hash32(values: np.ndarray) -> np.ndarray:
    return (mix64(values.view(np.uint64)) >> np.uint64(32)).view(np.int64)
