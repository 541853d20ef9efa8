"""Distributed file listing that returns a folder's files as a DataFrame."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginbook.storage.folder import Folder
from marginbook.storage.scratch import materialize
from marginbook.storage.task_files import TaskFolder

_LISTING_BATCH_SIZE = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)


def list_files(folder: Folder, recursive: bool = True) -> DataFrame:
    """List each file's relative ``path``, ``size`` and ``modified_at``.

    Includes empty and hidden files. Subfolders at the same depth are listed in parallel.
    """
    spark = folder.spark
    list_children = partial(_list_children, TaskFolder.of(folder))
    parents = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    num_pending = 1
    levels = []
    while num_pending:
        num_tasks = min(num_pending, spark.sparkContext.defaultParallelism)
        entries = parents.repartition(num_tasks).mapInArrow(
            list_children, from_arrow_schema(_LISTING_SCHEMA)
        )
        levels.append(materialize(entries, "listing"))
        if not recursive:
            break
        parents = levels[-1].where(~F.col("is_file")).select("path")
        num_pending = parents.count()
    return reduce(DataFrame.union, levels).where("is_file").drop("is_file")


def _list_children(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parents = (parent for batch in batches for parent in batch["path"].to_pylist())
    children = (
        (
            posixpath.join(parent, child.base_name),
            child.size,
            child.mtime,
            child.is_file,
        )
        for parent in parents
        for child in folder.children(parent)
    )
    for entries in batched(children, _LISTING_BATCH_SIZE):
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_LISTING_SCHEMA))
        )
