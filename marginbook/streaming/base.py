"""Shared sources, sinks, checkpointing and lifecycle management for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marginbook.sources.tables import SCHEMAS
from marginbook.storage.keyed_table import KeyedTable, Load
from marginbook.storage.scratch import scratch_scope

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_STREAM_START_LOCK = Lock()


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the named input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(path, recursiveFileLookup=True)


def foreach_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[Load, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and its ``Load``.

    A batch retried after a restart keeps its batch ID, so writes to a keyed table are idempotent.
    Scratch tables created during a batch are released when it ends.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(Load("stream", batch_id), batch_df)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def upsert_writer(
    stream_df: DataFrame, table: KeyedTable, delete_when: Column | None = None
) -> DataStreamWriter:
    """Return a writer that upserts a stateful stream's updated rows into ``table``."""

    def upsert_batch(load: Load, batch_df: DataFrame) -> None:
        if table.has_applied(load):
            # Already written, but Spark only commits state for a batch that has been evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(load, batch_df, delete_when)

    return foreach_batch_writer(stream_df, upsert_batch)


def append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet append writer. The file sink's metadata log ensures exactly-once output."""
    return (
        stream_df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
    )


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store tables and checkpoints under one path."""

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers by name, given one input stream per entry in ``feeds``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        *streams: DataFrame,
        partitions: int | None = None,
        **trigger_kwargs: str | bool,
    ) -> list[StreamingQuery]:
        """Start the job's queries, passing any ``trigger_kwargs`` to ``DataStreamWriter.trigger``.

        The number of state ``partitions`` is fixed on the first start and defaults to the session's
        shuffle partition count.
        """
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        writers, queries = self.writers(*streams), []
        with _STREAM_START_LOCK, _override_session_settings(
            self.spark, {**_STATE_STORE_SETTINGS, **shuffle_conf}
        ):
            for name, writer in writers.items():
                writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
                queries.append(
                    (
                        writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
                    ).start()
                )
        return queries

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        queries = self.start(*streams, partitions=partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A streaming query copies the settings when it starts, so restoring them does not affect it.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
