"""Backfill a streaming job by replaying stored tables in arrival order."""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.session import run_concurrently, task_slots
from marginbook.storage.folder import Folder
from marginbook.storage.scratch import materialize, scratch_scope
from marginbook.streaming.base import StreamJob, read_feed

# Streaming queries do not coalesce small partitions, and each partition adds files to every batch.
_MIN_ROWS_PER_PARTITION = 30_000
_MIN_TIMESTAMP = -(2**63)


@scratch_scope()
def replay(job: StreamJob, *tables: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay all unprocessed rows through a job and return its result.

    Pass one file-backed table per job feed. Rows are split into ``deliveries`` batches of roughly
    equal size, and the job resumes from its checkpoint after each one. If a replay is interrupted
    or its tables grow, rerunning it continues where it left off, whatever the new rows' timestamps.
    """
    folder = Folder.at(job.spark, job.path)
    feed_factories = (
        partial(_ReplayFeed, folder, *args)
        for args in zip(job.feeds, tables, strict=True)
    )
    feeds = run_concurrently(job.spark, feed_factories)
    arrival_dfs = (feed.waiting.select(_arrival_time(feed.waiting)) for feed in feeds)
    quantiles = [i / deliveries for i in range(1, deliveries)]
    agg_exprs = (
        F.count("*"),
        F.percentile_approx("at", quantiles or [1.0], 100),
        F.max("at"),
    )
    row_count, boundaries, max_arrival = (
        reduce(DataFrame.union, arrival_dfs).agg(*agg_exprs).first()
    )
    partitions = min(2 + row_count // _MIN_ROWS_PER_PARTITION, task_slots(job.spark))
    # Even an empty delivery triggers a micro-batch, which creates a new job's tables.
    for time_range in pairwise(
        sorted({_MIN_TIMESTAMP, *boundaries, max_arrival}) if row_count else [0, 0]
    ):
        run_concurrently(
            job.spark, [partial(feed.deliver, *time_range) for feed in feeds]
        )
        streams = (
            read_feed(job.spark, feed.inbox.path, feed.inbox.name) for feed in feeds
        )
        job.catch_up(*streams, partitions=partitions)
    for feed in feeds:
        feed.record_sources()
    return job.read()


class _ReplayFeed:
    """Writes a table's pending rows (``waiting``) to a job's ``inbox`` as numbered deliveries.

    A completed replay saves a manifest of the table's files. The next replay reads only new files,
    excluding rows since delivered by an interrupted replay. If a file in the manifest was rewritten
    (e.g. by compaction), the whole table is diffed against all deliveries, preserving duplicates.
    """

    def __init__(self, folder: Folder, name: str, table: DataFrame):
        self.inbox = (folder / "feeds" / name).create()
        self._records = folder / "sources" / name
        metadata = table.metadataColumn("_metadata")
        path = metadata["file_path"]
        modified_at = F.unix_micros(metadata["file_modification_time"])
        # Safe to collect: one row per file, the same size as Spark's own file listing.
        files_df = table.select(path, metadata["file_size"], modified_at).toDF(
            "path", "size", "modified"
        )
        file_stats = files_df.groupBy(*files_df.columns).count().collect()
        self._sources = {file_path: stats for file_path, *stats in file_stats}

        manifest_names, delivery_names = self._records.names(), self.inbox.names()
        manifest = self._records.record(manifest_names[-1]) if manifest_names else None
        if manifest and manifest["sources"].items() <= self._sources.items():
            table = table.where(
                path.isin(list(self._sources.keys() - manifest["sources"].keys()))
            )
            delivery_names = delivery_names[manifest["deliveries"] :]
        if delivery_names:
            reader = table.sparkSession.read.schema(table.schema)
            delivered_df = reader.parquet(
                *((self.inbox / delivery).path for delivery in delivery_names)
            )
            table = materialize(table.exceptAll(delivered_df), "waiting")
        self.waiting = table

    def deliver(self, after: int, until: int) -> None:
        arrival_time = _arrival_time(self.waiting)
        with self.inbox.drafting(_next_delivery_name(self.inbox)) as staging_dir:
            self.waiting.where(
                (arrival_time > after) & (arrival_time <= until)
            ).write.parquet(staging_dir.path)

    def record_sources(self) -> None:
        manifest = {"sources": self._sources, "deliveries": len(self.inbox.names())}
        self._records.publish(_next_delivery_name(self._records), manifest)


def _arrival_time(table: DataFrame) -> Column:
    column = "uploaded_at" if "uploaded_at" in table.columns else "received_at"
    return F.zeroifnull(F.unix_micros(column)).alias("at")


def _next_delivery_name(folder: Folder) -> str:
    return f"{len(folder.names()):09d}"
