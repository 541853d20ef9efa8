"""Concatenate parts written by many tasks into one file, avoiding a single-task copy.

A prefix sum of the part sizes gives each part's offset, and the first part is extended into the
final file. On a mounted file system, tasks write the other parts into it in parallel. Storage such
as HDFS concatenates them natively without copying data. If neither works, a single task streams
the parts as a fallback.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.storage.file_ranges import shift_ranges
from marginbook.storage.folder import Folder
from marginbook.storage.scratch import materialize
from marginbook.storage.task_files import TaskFolder

Batches = Iterator[pa.RecordBatch]

_COPY_BUFFER_BYTES = 8 * 2**20


def concat_parts(
    parts: DataFrame, root: Folder, target: TaskFolder, num_tasks: int
) -> DataFrame:
    """Return one row per ``file`` with its stats. Evaluating the result publishes the files.

    Each part has its ``file``, the position of its first row in that file (``place``), a staging
    path (``draft``) and its stats.
    """
    file_window = Window.partitionBy("file").orderBy("place")
    with_offsets = parts.withColumns(
        {
            "offset": F.sum("size").over(file_window) - F.col("size"),
            "earlier_rows": F.sum("row_count").over(file_window) - F.col("row_count"),
            "first_draft": F.first("draft").over(file_window),
        }
    )
    with_offsets = materialize(with_offsets, "parts")
    ranges = shift_ranges(F.col("offset"), F.col("earlier_rows"))
    by_file = with_offsets.repartition(num_tasks, "file").groupBy("file")
    files = by_file.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("size").alias("size"),
        F.bit_xor("digest").alias("digest"),
        F.sort_array(F.flatten(F.collect_list(ranges))).alias("ranges"),
        F.sort_array(F.collect_list(F.struct("offset", "size", "draft"))).alias(
            "parts"
        ),
    )
    if target.is_mounted:
        parts_to_copy = with_offsets.where(F.col("offset") > 0).select(
            "first_draft", "offset", "draft"
        )
        copied = parts_to_copy.repartition(num_tasks).mapInArrow(
            partial(_copy_parts, target), parts_to_copy.schema
        )
        copied.write.format("noop").mode("append").save()
    elif root.can_concatenate():
        # Each segment boundary splits at most one file, so this collect is bounded.
        for (staging_paths,) in (
            files.where(F.size("parts") > 1).select("parts.draft").collect()
        ):
            root.concatenate(*staging_paths)
    return files.mapInArrow(partial(_publish, target), files.schema).drop("parts")


def _copy_parts(folder: TaskFolder, batches: Batches) -> Batches:
    """Write parts at their offsets. A second attempt writes the same bytes to the same place."""
    for batch in batches:
        for part in batch.to_pylist():
            descriptor = os.open(f"{folder.root}/{part['first_draft']}", os.O_WRONLY)
            with open(descriptor, "wb") as combined, folder.open(
                part["draft"]
            ) as source:
                combined.seek(part["offset"])
                shutil.copyfileobj(source, combined, _COPY_BUFFER_BYTES)
        yield batch


def _publish(folder: TaskFolder, batches: Batches) -> Batches:
    for batch in batches:
        paths = batch["file"].field("path").to_pylist()
        sizes = batch["size"].to_pylist()
        for path, size, parts in zip(
            paths, sizes, batch["parts"].to_pylist(), strict=True
        ):
            staged_size = folder.size(parts[0]["draft"])
            if staged_size == size and _all_parts_written(folder, parts):
                folder.publish(parts[0]["draft"], path)
            # If the staging file is gone and the output exists, an earlier attempt published it.
            elif staged_size is not None or folder.size(path) != size:
                folder.write(path, _streamed(folder, parts))
        yield batch


def _all_parts_written(folder: TaskFolder, parts: list[dict]) -> bool:
    """Check that each part's final newline is present; some mounts keep only one writer's bytes."""
    with folder.open(parts[0]["draft"]) as combined:
        return all(
            combined.read_at(1, part["offset"] + part["size"] - 1) == b"\n"
            for part in parts
        )


def _streamed(folder: TaskFolder, parts: list[dict]) -> Iterator[bytes]:
    for part in parts:
        with folder.open(part["draft"]) as source:
            for start in range(0, part["size"], _COPY_BUFFER_BYTES):
                yield source.read_at(
                    min(_COPY_BUFFER_BYTES, part["size"] - start), start
                )
