"""Exact substring deduplication across documents using suffix arrays.

A suffix array over the whole corpus would not fit on one machine. Instead, ``anchors`` assigns
passages that could share a byte window to the same small group, and a suffix array is built per
group. Equal windows are adjacent in the array, and all but those of the earliest document are
duplicates. Hashes are used only for grouping. Every removal is based on a byte comparison, so the
result is exact.

Identical passages are deduplicated before and after the shuffle, so only one copy is sorted. To
limit skew, boilerplate that would overflow a group is partitioned by content hash, and then split
into individual windows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from marginbook.llm.anchors import (
    Segments,
    block_offsets,
    mark_candidate_segments,
    unpack_marks,
)
from marginbook.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64,
    merge_spans,
    concat_ranges,
    run_boundaries,
)
from marginbook.llm.frames import (
    Batches,
    unique_column_name,
    map_batches,
    batch_rows,
    text_slices,
)
from marginbook.llm.suffix_array import build_suffix_array
from marginbook.llm.words import encode_utf8
from marginbook.session import task_slots

MIN_WINDOW_SIZE = 16

_MAX_RUN_LENGTH = 128
_SUFFIX_ARRAY_BATCH_BYTES = 2**13
_MAX_CACHE_BYTES = 2**25
_BYTES_PER_ENTRY = 100

_PASSAGE_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "content": pa.binary(),
        "is_hot": pa.bool_(),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_bytes": pa.binary(),
    }
)


class Passage(NamedTuple):
    """A document byte range awaiting comparison, or a confirmed duplicate if ``content`` is None."""

    group: int
    doc_id: int
    version: int
    start: int
    end: int
    content: bytes | None = None
    is_hot: bool = False

    def repeat(self, start: int, end: int) -> Passage:
        return Passage(self.doc_id, self.doc_id, self.version, start, end)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    hot_threshold: int = 5_000,
    group_bytes: int = 2**20,
) -> DataFrame:
    """Add the ``removed`` spans of each text's UTF-8 bytes and the remaining ``kept_bytes``.

    A byte is removed if it is part of a ``window``-byte substring that also occurs in a document
    with a smaller id. Spans are sorted and maximal, have exclusive ends, and may split a multi-byte
    character. Repeats within a document are kept. Rows with the same id are not deduplicated against
    each other, and rows with a null id neither lose bytes nor cause removals. Null text is treated
    as empty, and empty input returns no rows. Existing ``removed`` and ``kept_bytes`` columns are
    overwritten; all other columns are preserved.

    ``hot_threshold`` is the occurrence count at which an anchor becomes a hot key, and
    ``group_bytes`` limits the size of a suffix array. Both affect only how work is distributed.
    """
    if window < MIN_WINDOW_SIZE:
        raise ValueError(f"a window must have at least {MIN_WINDOW_SIZE} bytes")
    # The version is a text hash that distinguishes different texts with the same id.
    join_keys = F.col("doc_id").cast("long"), F.hash("text")
    texts = docs.select(*join_keys, "text").toDF("doc_id", "version", "text")
    marks, hot = mark_candidate_segments(texts, window, hot_threshold)

    def join_to_docs(per_doc_df: DataFrame, struct_col: str) -> DataFrame:
        struct_df = per_doc_df.select(F.struct("*").alias(struct_col))
        doc_id, version = join_keys
        condition = (doc_id == F.col(struct_col)["doc_id"]) & (
            version == F.col(struct_col)["version"]
        )
        return docs.join(struct_df, condition, "left")

    temp_col = unique_column_name(docs, "found")
    marked = join_to_docs(marks, temp_col).select(
        *join_keys, "text", F.col(temp_col)["marks"]
    )
    marked = marked.toDF(*texts.columns, "marks").sortWithinPartitions(
        "doc_id", "version"
    )
    passages = map_batches(
        marked, partial(_extract_passages, window, hot), _PASSAGE_SCHEMA
    )
    # The first pass splits hot passages and oversized groups into windows; the second compares them.
    for limit in (group_bytes, math.inf):
        partitioned = passages.repartition(task_slots(docs.sparkSession), "group")
        sorted_passages = partitioned.sortWithinPartitions(*_PASSAGE_SCHEMA.names)
        passages = map_batches(
            sorted_passages, partial(_compare_passages, window, limit), _PASSAGE_SCHEMA
        )
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    duplicates = passages.groupBy("doc_id", "version").agg(spans)

    remove_spans_udf = F.arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))
    return (
        join_to_docs(duplicates, temp_col)
        .withColumn(temp_col, remove_spans_udf("text", F.col(temp_col)["spans"]))
        .withColumns(
            {field.name: F.col(temp_col)[field.name] for field in _RESULT_TYPE}
        )
        .drop(temp_col)
    )


def find_repeated_spans(
    contents: list[bytes], doc_ids: list[int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(content index, start, end)`` for spans duplicated from content with a smaller id."""
    data = b"".join(contents)
    sizes = [len(content) for content in contents]
    bounds = sizes_to_offsets(sizes)
    byte_to_content = np.repeat(np.arange(len(sizes)), sizes)
    suffixes = build_suffix_array(data)
    suffixes = suffixes[suffixes + window <= bounds[byte_to_content[suffixes] + 1]]

    blocks = sliding_uint64(data)
    runs = run_boundaries(
        *(blocks[suffixes + offset] for offset in block_offsets(window))
    )
    suffix_doc_ids = np.array(doc_ids, np.int64)[byte_to_content[suffixes]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, runs[:-1]), np.diff(runs)
    )

    duplicate_offsets = np.sort(suffixes[suffix_doc_ids > min_doc_ids])
    global_starts, ends = merge_spans(duplicate_offsets, duplicate_offsets + 1)
    indices = byte_to_content[global_starts]
    starts = global_starts - bounds[indices]
    ends = ends - 1 + window - bounds[indices]
    return zip(indices.tolist(), starts.tolist(), ends.tolist(), strict=True)


def _extract_passages(window: int, hot: Broadcast, batches: Batches) -> Iterator[dict]:
    passages = (
        passage
        for batch in batches
        for row_slice in text_slices(batch["text"])
        for passage in _iter_marked_passages(batch[row_slice], window, hot.value)
    )
    return batch_rows(_deduplicate_passages(passages), _PASSAGE_SCHEMA, "content")


def _iter_marked_passages(
    docs: pa.RecordBatch, window: int, hot: np.ndarray
) -> Iterator[Passage]:
    """Yield one passage per run of segments marked for the same group, and one per hot segment."""
    docs = docs.filter(docs["doc_id"].is_valid())
    docs = docs.take(
        run_boundaries(docs["doc_id"].to_numpy(), docs["version"].to_numpy())[:-1]
    )
    doc_ids = docs["doc_id"].to_pylist()
    versions = docs["version"].to_pylist()
    texts = encode_utf8(docs["text"])
    segments = Segments.of(texts, window)
    marked_rows = docs["marks"].value_parent_indices().to_numpy()
    segment_indices, marked_groups = unpack_marks(docs["marks"].flatten().to_numpy())
    groups = np.full(len(segments.rows), -1)
    groups[segments.first_of(marked_rows) + segment_indices] = marked_groups

    is_hot = segments.are_in(hot)
    sizes = np.diff(run_boundaries(segments.rows, groups, np.cumsum(is_hot) * is_hot))
    # Long runs occur only in repetitive text. Splitting them yields identical passages to deduplicate.
    runs = np.append(
        np.flatnonzero(concat_ranges(0 * sizes, sizes) % _MAX_RUN_LENGTH == 0),
        len(groups),
    )
    is_candidate = (groups[runs[:-1]] >= 0) | is_hot[runs[:-1]]
    first = runs[:-1][is_candidate]
    last = runs[1:][is_candidate] - 1
    ends = segments.starts[last] + segments.windows[last] - 1 + window
    candidates = np.column_stack(
        [segments.rows[first], groups[first], segments.starts[first], ends]
    )
    for row, group, start, end in candidates.tolist():
        content = texts[row][start:end]
        partition_key = zlib.crc32(content) if group < 0 else group
        yield Passage(
            partition_key, doc_ids[row], versions[row], start, end, content, group < 0
        )


def _deduplicate_passages(passages: Iterable[Passage]) -> Iterator[Passage]:
    """Mark a passage as a duplicate if its content was recently seen with a smaller document id."""
    min_doc_ids, cache_bytes, pending = {}, 0, None
    for passage in passages:
        _, doc_id, _, start, end, content, _ = passage
        if content is None:
            yield passage
        elif min_doc_ids.get(content, doc_id) >= doc_id:
            if cache_bytes > _MAX_CACHE_BYTES:
                min_doc_ids, cache_bytes = {}, 0
            min_doc_ids[content] = doc_id
            cache_bytes += len(content) + _BYTES_PER_ENTRY
            yield passage
        elif (
            pending
            and pending[1:3] == passage[1:3]
            and pending.start <= start <= pending.end
        ):
            pending = passage.repeat(pending.start, max(pending.end, end))
        else:
            if pending:
                yield pending
            pending = passage.repeat(start, end)
    if pending:
        yield pending


def _compare_passages(
    window: int, group_bytes: float, batches: Batches
) -> Iterator[dict]:
    passages = (
        Passage(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    )
    results = _compare_groups(_deduplicate_passages(passages), window, group_bytes)
    return batch_rows(_deduplicate_passages(results), _PASSAGE_SCHEMA, "content")


def _compare_groups(
    passages: Iterable[Passage], window: int, group_bytes: float
) -> Iterator[Passage]:
    """Find duplicates in each multi-document group, batching small groups into one suffix array.

    A group that exceeds ``group_bytes`` is emitted as individual windows for the next pass instead.
    """
    pending, group, current_key = _SuffixArrayBatch(), _SuffixArrayBatch(), None
    for passage in passages:
        if passage.content is None:
            yield passage
            continue
        if passage.group != current_key:
            if len({doc_id for _, doc_id in group.places}) > 1:
                pending.extend(group.drain())
            if pending.size >= _SUFFIX_ARRAY_BATCH_BYTES:
                yield from pending.repeats(window)
                pending = _SuffixArrayBatch()
            group, current_key = _SuffixArrayBatch(), passage.group
        if passage.is_hot:
            yield from _split_into_windows(passage, window)
            continue
        group.extend([passage])
        if group.size > group_bytes:
            for member in group.drain():
                yield from _split_into_windows(member, window)
    pending.extend(group.drain())
    yield from pending.repeats(window)


class _SuffixArrayBatch:
    """Passages buffered for one suffix array. Copies within a document are indexed only once."""

    def __init__(self) -> None:
        self.places: dict[tuple[bytes, int], list[Passage]] = {}
        self.size = 0

    def extend(self, passages: Iterable[Passage]) -> None:
        for passage in passages:
            copies = self.places.setdefault((passage.content, passage.doc_id), [])
            self.size += 0 if copies else len(passage.content)
            copies.append(passage)

    def drain(self) -> Iterator[Passage]:
        """Remove and return the buffered passages without resetting ``size``."""
        buffered, self.places = self.places, {}
        return chain.from_iterable(buffered.values())

    def repeats(self, window: int) -> Iterator[Passage]:
        contents, doc_ids = ([key[i] for key in self.places] for i in (0, 1))
        copies = list(self.places.values())
        for index, start, end in find_repeated_spans(contents, doc_ids, window):
            for passage in copies[index]:
                yield passage.repeat(passage.start + start, passage.start + end)


def _split_into_windows(passage: Passage, window: int) -> Iterator[Passage]:
    _, doc_id, version, passage_start, passage_end, passage_content, _ = passage
    for start in range(passage_start, passage_end - window + 1):
        content = passage_content[
            start - passage_start : start - passage_start + window
        ]
        yield Passage(
            zlib.crc32(content), doc_id, version, start, start + window, content
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def process_row(
        text: bytes, row_spans: pa.StructArray | None
    ) -> tuple[list, bytes]:
        if row_spans is None:
            return [], text
        starts, ends = map(
            np.ndarray.tolist, merge_spans(*map(np.asarray, row_spans.flatten()))
        )
        kept_parts = (
            text[start:end]
            for start, end in zip([0, *ends], [*starts, None], strict=True)
        )
        return list(zip(starts, ends, strict=True)), b"".join(kept_parts)

    def process_slice(row_slice: slice) -> pa.Array:
        spans_per_row = (row_spans.values for row_spans in spans[row_slice])
        return pa.array(
            list(map(process_row, encode_utf8(texts[row_slice]), spans_per_row)),
            _RESULT_TYPE,
        )

    return pa.chunked_array(
        map(process_slice, text_slices(texts)), _RESULT_TYPE
    ).combine_chunks()
