"""Distributed reads of text file byte ranges, driven by a DataFrame of paths and offsets."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.storage.task_files import TaskFolder

_BYTES_PER_BATCH = 16 * 2**20
_BYTES_PER_TASK = 128 * 2**20
_FILE_OPEN_COST_BYTES = 4 * 2**10
_PREFETCH_BYTES = 2**18
_PREFETCH_RANGES = 256
_SMALL_FILE_BYTES = 2**16
_PARTITION_DIR_PATTERN = r"\A[^/=]+=[^/]+/"


def read_ranges(ranges: DataFrame, folder: TaskFolder) -> DataFrame:
    """Add ``content``: the complete lines of ``path`` that begin in byte range ``[start, end)``.

    Also adds ``stop``, the byte offset at which those lines end.
    """
    schema = ranges.withColumns(
        {"content": F.lit(""), "stop": F.lit(0).cast("long")}
    ).schema
    return _repartition_ranges(ranges, F.col("start")).mapInArrow(
        partial(_read, folder), schema
    )


def with_actual_crc(ranges: DataFrame, folder: TaskFolder) -> DataFrame:
    """Add ``found_crc``: the CRC-32 checksum of byte range ``[start, end)`` of ``path``."""
    block_key = F.floor(F.col("start") / _BYTES_PER_BATCH)
    schema = ranges.withColumn("found_crc", F.lit(0).cast("long")).schema
    return _repartition_ranges(ranges, block_key).mapInArrow(
        partial(_crcs, folder), schema
    )


def _repartition_ranges(ranges: DataFrame, block_key: Column) -> DataFrame:
    """Partition large files by block and colocate small files by ``name=value`` directory.

    Once the directories no longer fit in the storage cache, each directory access costs extra I/O.
    """
    partition_dir = F.when(
        F.col("end") <= _SMALL_FILE_BYTES,
        F.regexp_substr("path", F.lit(_PARTITION_DIR_PATTERN)),
    )
    partition_key = F.coalesce(
        partition_dir, F.concat_ws("/", "path", block_key.cast("string"))
    )
    return ranges.repartition(
        _estimate_task_count(ranges), partition_key
    ).sortWithinPartitions("path", "start")


def _estimate_task_count(ranges: DataFrame) -> int:
    """Estimate the task count from the bytes to read, as Spark only sees the range metadata."""
    (cost_bytes,) = ranges.agg(
        F.sum(F.col("end") - F.col("start") + _FILE_OPEN_COST_BYTES)
    ).first()
    return max(
        ranges.sparkSession.sparkContext.defaultParallelism,
        (cost_bytes or 0) // _BYTES_PER_TASK,
    )


def _prefetch_small_files(
    folder: TaskFolder, byte_ranges: list[dict]
) -> Iterator[dict]:
    """Yield the ranges unchanged, prefetching small files so that their disk I/O overlaps."""
    for batch in batched(byte_ranges, _PREFETCH_RANGES):
        for byte_range in batch:
            if byte_range["end"] <= _SMALL_FILE_BYTES:
                folder.announce(**byte_range)
        yield from batch


def _crcs(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_ranges = batch.select(["path", "start", "end"]).to_pylist()
        checksums = []
        for path, file_ranges in groupby(
            _prefetch_small_files(folder, byte_ranges), lambda r: r["path"]
        ):
            with folder.reader(path, _PREFETCH_BYTES) as stream:
                for byte_range in file_ranges:
                    stream.seek(byte_range["start"])
                    checksums.append(
                        zlib.crc32(stream.read(byte_range["end"] - byte_range["start"]))
                    )
        yield batch.append_column("found_crc", pa.array(checksums, pa.int64()))


def _read(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["end"].to_numpy() - batch["start"].to_numpy()
        sub_batch_ids = np.cumsum(sizes) // _BYTES_PER_BATCH
        for sub_batch_id in np.unique(sub_batch_ids):
            sub_batch = batch.filter(sub_batch_ids == sub_batch_id)
            byte_ranges = _prefetch_small_files(
                folder, sub_batch.select(["path", "start", "end"]).to_pylist()
            )
            contents, stops = zip(
                *(_whole_lines(folder, **r) for r in byte_ranges), strict=True
            )
            texts = pa.array(contents, pa.binary()).view(pa.string())
            yield sub_batch.append_column("content", texts).append_column(
                "stop", pa.array(stops)
            )


def _whole_lines(
    folder: TaskFolder, path: str, start: int, end: int
) -> tuple[bytes, int]:
    with folder.reader(path) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline()
        content = stream.read(max(end - stream.tell(), 0))
        if content[-1:] not in (b"", b"\n"):
            content += stream.readline()
        return content, stream.tell()
