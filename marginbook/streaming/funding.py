"""Streaming jobs that maintain the daily funding ledger from payments or uploaded files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marginbook.operators import ledgers
from marginbook.plans.stored_ledgers import FUNDING_KEYS
from marginbook.session import run_concurrently
from marginbook.sources import uploads
from marginbook.sources.csv_files import CsvTable
from marginbook.storage.keyed_table import KeyedTable, Load, by_account, by_days
from marginbook.storage.scratch import materialize
from marginbook.streaming.base import StreamJob, foreach_batch_writer, upsert_writer


class FundingStream(StreamJob):
    """Upserts daily funding totals as payments arrive, no matter how late they are."""

    feeds = ("funding_payments",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        monthly_partitioning = by_days("ledger_date", 30)
        self.ledger = KeyedTable(
            spark, f"{path}/funding_ledger", FUNDING_KEYS, monthly_partitioning
        )

    def writers(self, funding: DataFrame) -> dict[str, DataStreamWriter]:
        daily_funding = ledgers.label_funding(
            ledgers.aggregate_daily_funding(funding), keep=["payment_count"]
        )
        return {"funding_ledger": upsert_writer(daily_funding, self.ledger)}

    def read(self) -> DataFrame:
        return self.ledger.read()


class UploadedFundingStream(StreamJob):
    """Replaces an account's whole funding ledger whenever a newer accepted file arrives."""

    feeds = ("upload_files",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.ledger = KeyedTable(
            spark, f"{path}/funding_ledger", FUNDING_KEYS, by_account()
        )
        self.rejected = KeyedTable(
            spark, f"{path}/rejected_files", ["file_id"], by_account()
        )
        self._current = KeyedTable(
            spark, f"{path}/current_files", ["account_id"], by_account()
        )

    def writers(self, files: DataFrame) -> dict[str, DataStreamWriter]:
        return {"funding_ledger": foreach_batch_writer(files, self._take)}

    def read(self) -> DataFrame:
        return self.ledger.read()

    def _take(self, load: Load, batch_df: DataFrame) -> None:
        files = CsvTable.of(batch_df)
        rejected_files = uploads.get_rejected_files(uploads.verdicts(files)).distinct()
        run_concurrently(
            self.spark,
            [
                partial(self._replace, load, files),
                partial(self.rejected.merge, load, rejected_files),
            ],
        )

    def _replace(self, load: Load, files: CsvTable) -> None:
        files = files.named(uploads.FUNDING_FILE.file_name)
        incoming_files = uploads.get_latest_files(uploads.verdicts(files))
        current_files = self._current.read_near(incoming_files).select(
            "account_id", uploads.upload_order().alias("in_use")
        )
        is_newer = F.col("in_use").isNull() | (uploads.upload_order() > F.col("in_use"))
        newer_files = (
            incoming_files.join(current_files, "account_id", "left")
            .where(is_newer)
            .drop("in_use")
        )
        newer_files = materialize(newer_files, "files")

        payments = uploads.drop_malformed_records(
            uploads.parse_typed_records(files.only(newer_files), uploads.FUNDING_FILE)
        )
        daily_funding = ledgers.label_funding(
            ledgers.aggregate_daily_funding(payments, ["file_id"]), ["file_id"]
        )
        existing_ledger = (
            self.ledger.read_near(newer_files)
            if self.ledger.exists()
            else daily_funding.limit(0)
        )
        superseded_rows = existing_ledger.join(newer_files, "account_id", "left_semi")
        changes = daily_funding.join(
            superseded_rows.select(*FUNDING_KEYS), list(FUNDING_KEYS), "full"
        )
        self.ledger.merge(load, changes, delete_when=F.col("file_id").isNull())
        # Write this last so that a batch retried after a restart selects the same files.
        self._current.merge(load, newer_files)
