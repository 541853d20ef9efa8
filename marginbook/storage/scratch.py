"""Store intermediate results in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.storage.folder import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the intermediate results created inside this context when it exits.

    Outside a scope they are kept until the application ends, since a lazy DataFrame may need them.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch folder that is accessible to all executors."""
    parent = _get_application_folder(spark, _get_shared_path(spark))
    scope = _SCOPE.get()
    return (
        scope.enter_context(parent.borrow(purpose)) if scope else parent.fresh(purpose)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a scratch table and read them back, truncating the lineage."""
    return materialize_in(rows, create_scratch_folder(rows.sparkSession, purpose))


def materialize_in(rows: DataFrame, folder: Folder) -> DataFrame:
    """Like ``materialize``, but into a folder allocated earlier, e.g. outside the current scope."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def persist_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly cache the rows on the executors, preserving their partitioning and sort order.

    The lineage is kept, so the partitions of a lost executor are recomputed.
    """
    # Make the plan unique, or Spark would serve any equal plan from this cache, even after its
    # source files have been replaced.
    cached = rows.where(F.lit(uuid.uuid4().hex).isNotNull()).persist()
    if scope := _SCOPE.get():
        scope.callback(cached.unpersist)
    cached.select().write.format("noop").mode("append").save()
    return cached


def _get_shared_path(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession, shared_path: str) -> Folder:
    """Return the folder shared by an application's sessions; streams use one session per batch."""
    key = spark.sparkContext.applicationId, shared_path
    if key not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[key] = (
            Folder.at(spark, shared_path).temporary("marginbook").path
        )
    return Folder(spark, _APPLICATION_FOLDERS[key])
