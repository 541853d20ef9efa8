"""Write one named CSV file per group, and read those files back.

Every account imports its own files, so there are many, each with a fixed name and sometimes its
own header. ``DataFrameWriter.partitionBy`` supports neither, and it commits and lists the files
sequentially on a single machine. Here Spark sorts and formats the lines, tasks stream them into
files, and the file listing is itself a table: the manifest.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from marginbook.functions.csv_text import split_fields
from marginbook.functions.times import DAY, Period, time_bucket_index
from marginbook.operators.ordered import SEGMENT, Count, OrderedGroups
from marginbook.sources.byte_ranges import read_ranges
from marginbook.sources.csv_files import CsvFiles
from marginbook.storage import file_ranges
from marginbook.storage.file_parts import Batches, concat_parts
from marginbook.storage.file_ranges import (
    RANGE_TYPE,
    MIN_RANGE_BYTES,
    RangeIndexBuilder,
    ZoneMap,
)
from marginbook.storage.folder import Folder
from marginbook.storage.scratch import materialize
from marginbook.storage.task_files import TaskAttempt, TaskFolder, staged

# Files with equal values in these manifest columns have identical content.
CONTENT_COLUMNS = ("row_count", "size", "digest")

_FILES_PER_COMMIT = 2_000
# A written record may contain a quoted line break, but never an unbalanced quote.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'
# Matches a single path segment that cannot escape its parent folder.
_PATH_SEGMENT_PATTERN = r"\A(?!\.{1,2}\z)[^/\\\p{Cntrl}]+\z"
_MAX_NAME_LENGTH = 255

_FILE_STATS_FIELDS = dict.fromkeys(["row_count", "size", "digest"], pa.int64()) | {
    "ranges": pa.list_(RANGE_TYPE)
}
_WRITE_RESULT_SCHEMA = pa.schema(
    {"place": pa.int64(), "draft": pa.string()} | _FILE_STATS_FIELDS
)


def sanitize_file_name(
    name: Column, suffix: Column | str = "", safe_pattern: str = _PATH_SEGMENT_PATTERN
) -> Column:
    """Build a safe path segment from an untrusted name and a trusted suffix.

    The name is replaced by a truncated slug and a hash only if the result would be too long or
    would not match ``safe_pattern``. Distinct names produce distinct results.
    """
    full_name = F.concat(name, F.lit(suffix))
    slug = F.left(F.regexp_replace(name, "[^A-Za-z0-9]", "-"), F.lit(60))
    escaped = F.concat(
        slug, F.lit("~"), F.left(F.sha2(name, 256), F.lit(24)), F.lit(suffix)
    )
    is_safe = full_name.rlike(safe_pattern) & (
        F.octet_length(full_name) <= _MAX_NAME_LENGTH
    )
    return F.when(is_safe, full_name).otherwise(escaped)


class ReuseCandidates(NamedTuple):
    """Location of a possible existing copy of each output file: a folder and relative ``path``."""

    folder: Folder
    path: Column


@dataclass(frozen=True)
class CsvTables:
    """Ordered groups to be written as one CSV file each, regardless of size.

    The relative ``path``, the ``header`` line and the ``described`` metadata columns, which go to
    the manifest, must be constant within a group. A row with a null ``line`` adds no record, but
    its file is still created. Each line's ``time`` and ``block`` are indexed in the manifest so
    that readers can skip data outside a period. On a mounted file system, a small file identical
    to its reuse candidate in ``twins`` is hard-linked to it and takes no extra space.
    """

    groups: OrderedGroups
    path: Column
    header: Column
    line: Column
    described: Mapping[str, Column]
    time: Column = field(default_factory=partial(F.lit, None))
    block: Column = field(default_factory=partial(F.lit, None))
    twins: ReuseCandidates | None = None

    @contextmanager
    def writing(self, root: Folder) -> Iterator[DataFrame]:
        """Yield the manifest. Evaluating it inside this context writes the files under ``root``.

        The manifest has one row per file. The segments of a hot group are written in parallel as
        parts and then concatenated. A file's ``digest`` combines a hash of each line and its
        position, so it does not depend on how the file was split. Task retries are idempotent.
        """
        groups = self.groups
        with staged(root) as target:
            reuse_path = self._twin(target)
            files = _write_lines(
                self._lines(groups.whole, groups.keys, reuse_path),
                target,
                are_parts=False,
            )
            files = files.select("file", *_FILE_STATS_FIELDS)
            if groups.split is not None:
                numbered = groups.running(_place=Count()).split
                lines = self._lines(
                    numbered, [*groups.keys, SEGMENT], F.lit(None), "_place"
                )
                parts = _write_lines(lines, target, are_parts=True)
                files = files.union(
                    concat_parts(parts, root, target, groups.hot.segments)
                )
            yield files.select("file.*", *_FILE_STATS_FIELDS)

    def _twin(self, target: TaskFolder) -> Column:
        """Return the full path of a file's reuse candidate, or null if it cannot be hard-linked."""
        source = self.twins and TaskFolder.of(self.twins.folder)
        if source and source.is_mounted and target.is_mounted:
            return F.concat(F.lit(f"{source.root}/"), self.twins.path)
        return F.lit(None)

    def _lines(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        reuse_path: Column,
        place: str = "_number",
    ) -> DataFrame:
        """Return each row's ``text`` in order, with ``file`` metadata on the first row per key."""
        order = self.groups.order
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        sorted_rows = rows.withColumn("_number", row_number).sortWithinPartitions(
            *keys, *order
        )
        metadata_cols = (value.alias(name) for name, value in self.described.items())
        file = F.struct(
            *metadata_cols, self.path.alias("path"), self.header.alias("header")
        )
        lines = sorted_rows.select(
            F.when(F.col("_number") == 1, file).alias("file"),
            F.when(F.col("_number") == 1, reuse_path.cast("string")).alias("twin"),
            F.col(place).cast("long").alias("place"),
            F.concat(self.line, F.lit("\n")).alias("text"),
            time_bucket_index(self.time.cast("timestamp_ltz"), DAY).alias("day"),
            self.block.cast("long").alias("block"),
        )
        header = F.when(F.col("place") == 1, F.col("file.header"))
        return lines.withColumn("hash", F.xxhash64("place", header, "text"))


@dataclass(frozen=True)
class WrittenFiles(CsvFiles):
    """CSV files listed in a manifest, whose byte ranges allow parallel and partial reads."""

    root: TaskFolder

    @classmethod
    def of(cls, manifest: DataFrame, root: Folder) -> WrittenFiles:
        catalog = manifest.withColumns(
            {"file_id": F.col("path"), "header": split_fields("header")}
        )
        return cls(catalog.drop("path", "row_count", "digest"), TaskFolder.of(root))

    def files(self) -> DataFrame:
        return self.catalog.drop("ranges")

    def around(self, period: Period) -> WrittenFiles:
        """Return the same files, pruned to the byte ranges needed to slice them to the period."""
        date_bounds = F.lit(period.start), F.lit(period.end)
        return self._skipping(
            file_ranges.with_needed_ranges(self.catalog, *date_bounds)
        )

    def around_any(self, periods: DataFrame, join_keys: Sequence[str]) -> WrittenFiles:
        """Like ``around``, for a table of ``start_date`` and ``end_date``; drop unmatched files."""
        date_bounds = F.col("start_date"), F.col("end_date")
        requested = self.catalog.select("file_id", "ranges", *join_keys).join(
            periods, list(join_keys)
        )
        needed = (
            file_ranges.with_needed_ranges(requested, *date_bounds)
            .select("file_id", F.explode_outer("needed").alias("range"))
            .groupBy("file_id")
            .agg(F.sort_array(F.collect_set("range")).alias("needed"))
        )
        return self._skipping(self.catalog.join(needed, "file_id"))

    def _skipping(self, catalog: DataFrame) -> WrittenFiles:
        """Keep the ``needed`` ranges, and count ``skipped_rows`` and ``skipped_undated``."""
        for count_field in ("rows", "undated"):
            total, needed = (
                file_ranges.sum_range_counts(column, count_field)
                for column in ("ranges", "needed")
            )
            catalog = catalog.withColumn(f"skipped_{count_field}", total - needed)
        catalog = catalog.withColumn("ranges", F.col("needed")).drop("needed")
        return replace(self, catalog=materialize(catalog, "catalog"))

    def _lines(self) -> DataFrame:
        metadata_cols = self.files().columns
        path = F.col("file_id").alias("path")
        ranges = self.catalog.select(
            *metadata_cols, path, F.inline(file_ranges.stretches())
        )
        quoted = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
        unquoted = F.array_remove(F.split("content", "\n"), "")
        lines = F.posexplode(
            F.when(F.col("content").contains('"'), quoted).otherwise(unquoted)
        )
        return (
            read_ranges(ranges, self.root)
            .select(*metadata_cols, "first_row", lines.alias("line_no", "line"))
            .select(
                *metadata_cols,
                (F.col("first_row") + F.col("line_no")).alias("source_row"),
                "line",
            )
        )


class _OutputFile(NamedTuple):
    """A file or part, at index ``at`` in ``described``, the file metadata of its first batch."""

    described: pa.StructArray
    at: int
    path: str
    header: str
    twin: str | None


class _RecordSlice(NamedTuple):
    """A slice of consecutive records from one file or part."""

    file_no: int
    file: _OutputFile
    place: int
    content: bytes
    digest: int
    zone: ZoneMap


def _write_lines(lines: DataFrame, folder: TaskFolder, are_parts: bool) -> DataFrame:
    """Write the lines on the executors, emitting each ``file`` and its stats once committed."""

    def write_partition(batches: Batches) -> Batches:
        with TaskAttempt(folder) as attempt:
            by_file = groupby(_runs(batches), lambda record_slice: record_slice.file_no)
            results = (_store(attempt, slices, are_parts) for _, slices in by_file)
            for commit_batch in batched(results, _FILES_PER_COMMIT):
                attempt.commit()
                files, stats = zip(*commit_batch, strict=True)
                stats_batch = pa.RecordBatch.from_struct_array(
                    pa.array(stats, pa.struct(_WRITE_RESULT_SCHEMA))
                )
                yield stats_batch.add_column(0, "file", _collect_file_metadata(files))

    return lines.mapInArrow(
        write_partition,
        StructType([lines.schema["file"], *from_arrow_schema(_WRITE_RESULT_SCHEMA)]),
    )


def _collect_file_metadata(files: Sequence[_OutputFile]) -> pa.StructArray:
    """Return the manifest metadata of consecutive files, taking one slice per batch."""
    by_batch = (
        list(group) for _, group in groupby(files, lambda file: id(file.described))
    )
    return pa.concat_arrays(
        [group[0].described.slice(group[0].at, len(group)) for group in by_batch]
    )


def _store(
    attempt: TaskAttempt, slices: Iterator[_RecordSlice], is_part: bool
) -> tuple[_OutputFile, tuple]:
    """Stream a file's header and records to a staging file. Only the first part has a header."""
    first_slice, digest = next(slices), 0
    file = first_slice.file
    header = f"{file.header}\n".encode() if first_slice.place == 1 else b""
    range_index = RangeIndexBuilder(len(header))

    def iter_content() -> Iterator[bytes]:
        nonlocal digest
        yield header
        for record_slice in chain([first_slice], slices):
            range_index.add(record_slice.content, record_slice.zone)
            digest ^= record_slice.digest
            yield record_slice.content

    path = None if is_part else file.path
    if file.twin:
        staging_path = attempt.share_or_write(iter_content(), path, file.twin)
    else:
        staging_path = attempt.write(iter_content(), path)
    return file, (
        first_slice.place,
        staging_path,
        range_index.row_count,
        range_index.size,
        digest,
        range_index.listed(),
    )


def _runs(batches: Batches) -> Iterator[_RecordSlice]:
    """Concatenate each batch's sorted lines into slices of a few kilobytes, never across files."""
    file_no = 0
    for batch in filter(len, batches):
        files = batch["file"]
        texts = batch["text"].cast(pa.binary()).fill_null(b"")
        buckets = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // MIN_RANGE_BYTES
        )
        is_file_start = np.asarray(files.is_valid())
        slice_starts = np.flatnonzero(
            is_file_start | (np.diff(buckets, prepend=-1) > 0)
        )
        slice_lines = pa.ListArray.from_arrays(
            np.append(slice_starts, len(batch)), texts
        )
        new_files = _iter_output_files(
            files.filter(is_file_start), batch["twin"].filter(is_file_start)
        )
        slices = zip(
            batch["place"].take(slice_starts).to_pylist(),
            pc.binary_join(slice_lines, b"").to_pylist(),
            np.bitwise_xor.reduceat(batch["hash"].to_numpy(), slice_starts).tolist(),
            ZoneMap.of_runs(batch, slice_starts),
            strict=True,
        )
        for is_new_file, slice_fields in zip(
            is_file_start[slice_starts].tolist(), slices, strict=True
        ):
            if is_new_file:
                file_no, file = file_no + 1, next(new_files)
            yield _RecordSlice(file_no, file, *slice_fields)


def _iter_output_files(
    files: pa.StructArray, reuse_paths: pa.Array
) -> Iterator[_OutputFile]:
    columns = files.field("path"), files.field("header"), reuse_paths
    values = zip(*(column.to_pylist() for column in columns), strict=True)
    return (_OutputFile(files, index, *fields) for index, fields in enumerate(values))
