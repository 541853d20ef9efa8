"""Persisted tables of uploaded trades. Each file is ingested exactly once, even if resubmitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.times import read_time
from marginbook.operators.fills import unusable_reason
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.ordered import Count, OrderedGroups
from marginbook.sources import uploads
from marginbook.sources.csv_files import CsvFiles, broken_records
from marginbook.storage.keyed_table import KeyedTable, Load, by_account, by_id_range
from marginbook.storage.scratch import materialize, scratch_scope

_SOURCE = "uploads"
_FILL_DEDUP_KEYS = (
    "account_id",
    "created_at",
    "market",
    "side",
    "fill_size",
    "price",
    "fee",
)
_RECORD_KEYS = ("file_id", "source_row")


class UploadedTrades:
    """Typed records from all accepted trades files, keyed by source file and row number."""

    keys = _RECORD_KEYS

    def __init__(self, spark: SparkSession, path: str):
        file_partitioning = by_id_range("file_id")
        self.table = KeyedTable(spark, f"{path}/trades", self.keys, by_account())
        self.broken = KeyedTable(
            spark, f"{path}/broken_records", _RECORD_KEYS, file_partitioning
        )
        self._files = KeyedTable(spark, f"{path}/files", ["file_id"], file_partitioning)

    @scratch_scope()
    def load(self, files: CsvFiles) -> None:
        """Ingest new files. After a failure, retry with the same files or a superset of them.

        New files are assigned to a numbered load before their rows are written. A load interrupted
        between those two steps is resumed with exactly the files originally assigned to it.
        """
        files = uploads.filter_accepted(files.named(uploads.TRADES_FILE.file_name))
        load = self._files.next_load(_SOURCE)
        pending_load = self.table.next_load(_SOURCE)
        if pending_load != load:
            self._take(pending_load, files)
        incoming_files = files.files().select(
            "file_id", F.lit(load.number).alias("load_no")
        )
        registered_files = self._files.read_near(incoming_files)
        self._files.append(
            load, incoming_files.join(registered_files, "file_id", "anti")
        )
        self._take(load, files)

    def _take(self, load: Load, files: CsvFiles) -> None:
        assigned_files = files.only(
            self._files.read().where(F.col("load_no") == load.number)
        )
        records = materialize(
            uploads.parse_typed_records(assigned_files, uploads.TRADES_FILE), "records"
        )
        self.broken.append(load, broken_records(records))
        self._store(load, uploads.drop_malformed_records(records))

    def _store(self, load: Load, records: DataFrame) -> None:
        parsed = records.withColumn("created_at", read_time("created_at"))
        self.table.append(load, parsed.select(*_RECORD_KEYS, *_FILL_DEDUP_KEYS))


class MergedTrades(UploadedTrades):
    """Each account's history of valid fills, deduplicated across overlapping uploads.

    Identical rows within a file are separate fills, distinguished by ``copy_no``. Identical rows
    across files are duplicates. A row therefore appears as many times as its maximum count in any
    single file.
    """

    keys = (*_FILL_DEDUP_KEYS, "copy_no")

    def _store(self, load: Load, records: DataFrame) -> None:
        fills = records.where(unusable_reason().isNull()).withColumns(
            {"created_at": read_time("created_at"), "side": F.upper("side")}
        )
        fills = fills.select(*_FILL_DEDUP_KEYS, *_RECORD_KEYS, "uploaded_at")
        hot_keys = HotKeys.find(records, "file_id")
        occurrences = (
            OrderedGroups.of(
                fills, ["file_id", *_FILL_DEDUP_KEYS], ["source_row"], hot_keys
            )
            .backwards()
            .running(copy_no=Count())
            .rows.withColumn("file_count", F.lit(1).cast("long"))
        )
        if self.table.exists():
            existing = self.table.read_near(records).join(
                records, "account_id", "left_semi"
            )
            occurrences = occurrences.unionByName(existing)
        latest_source = F.max(F.struct("uploaded_at", *_RECORD_KEYS))
        merged = occurrences.groupBy(*self.keys).agg(
            F.sum("file_count").alias("file_count"),
            *(
                latest_source[name].alias(name)
                for name in (*_RECORD_KEYS, "uploaded_at")
            ),
        )
        self.table.merge(load, merged)
