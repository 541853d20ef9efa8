"""Streaming jobs, backfilled from the input tables. Each returns its final persisted result.

When rerun with the same ``output``, a job resumes where it left off and processes only new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.queries.common import resolve_output_folder
from marginbook.sources.tables import read_table
from marginbook.streaming import fills, funding, watchlists
from marginbook.streaming.base import StreamJob
from marginbook.streaming.replay import replay


def stream_trades_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming fills to the trades ledger with exactly-once semantics."""
    return _backfill(
        fills.TradesLedgerStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current position for each account and pair."""
    return _backfill(
        fills.PositionsStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_closed_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each loan when its position closes, and correct it when late fills change it."""
    return _backfill(
        fills.ClosedLoansStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_deposit_fills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each incoming deposit to the fills that occur within the following hour."""
    return _backfill(
        fills.DepositFillsStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_funding_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily funding ledger, restating daily totals when late payments arrive."""
    return _backfill(
        funding.FundingStream(spark, resolve_output_folder(spark, output)), data_dir
    )


def stream_upload_funding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace an account's funding ledger whenever a newer valid file is uploaded."""
    return _backfill(
        funding.UploadedFundingStream(spark, resolve_output_folder(spark, output)),
        data_dir,
    )


def stream_pending_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track transfers that are in the ledger but not yet settled."""
    transfers = read_table(spark, data_dir, "transfers")
    output = resolve_output_folder(spark, output)
    return _backfill(
        watchlists.PendingTransfersStream(spark, output, transfers), data_dir
    )


def stream_restated_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor all three exports for late-arriving rows that belong to a closed month."""
    return _backfill(
        watchlists.RestatedMonthsStream(spark, resolve_output_folder(spark, output)),
        data_dir,
    )


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, *(read_table(job.spark, data_dir, feed) for feed in job.feeds))
