"""Jobs that process the raw CSV files in ``upload_files``, stored as a folder or a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.operators import ledgers, loans
from marginbook.operators.fills import BUY
from marginbook.operators.valuation import compact_trades
from marginbook.plans import layouts
from marginbook.plans.export import read_exported_files, summarize_files
from marginbook.plans.trade_history import MergedTrades, UploadedTrades
from marginbook.plans.uploads import Uploads
from marginbook.queries.common import resolve_output_folder, read_uploads
from marginbook.sources.uploads import TRADES_FILE, TRANSFERS_FILE, get_export_kind


def upload_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate file names and headers, and select each account's latest accepted files."""
    return Uploads(read_uploads(spark, data_dir)).validate(
        resolve_output_folder(spark, output)
    )


def csv_full_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all nine datasets from the latest uploads and return a summary of the output files."""
    edition = Uploads(read_uploads(spark, data_dir)).export(
        resolve_output_folder(spark, output)
    )
    return summarize_files(read_exported_files(edition))


def csv_transfers_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the transfers ledger for the latest uploads, including unknown columns."""
    uploads = Uploads(read_uploads(spark, data_dir), [TRANSFERS_FILE])
    uploads.export(resolve_output_folder(spark, output), [layouts.TRANSFERS])
    lineage_cols = ("file_id", "source_row")
    extra_cols = ("extra_names", "extra_values")
    ledger = ledgers.transfers_ledger(
        uploads.rows(TRANSFERS_FILE), keep=[*lineage_cols, *extra_cols]
    )
    extra_pairs = F.zip_with(
        *extra_cols, lambda name, value: F.concat_ws("=", name, value)
    )
    return ledger.select(
        *lineage_cols,
        *(
            name
            for name in ledger.columns
            if name not in ("transfer_id", *lineage_cols, *extra_cols)
        ),
        F.nullif(F.array_join(extra_pairs, "|"), F.lit("")).alias("extras"),
    )


def csv_loan_ledgers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return both loan ledgers for the latest trades files (rows are newest first)."""
    usdc_layout = layouts.USDC_LOANS
    crypto_layout = layouts.CRYPTO_LOANS
    uploads = Uploads(read_uploads(spark, data_dir), [TRADES_FILE])
    uploads.export(resolve_output_folder(spark, output), [usdc_layout, crypto_layout])
    dataset = F.when(loans.is_opened_on_side(BUY), usdc_layout.name).otherwise(
        crypto_layout.name
    )
    legs = loans.build_loan_legs(uploads.ledgers.loans)
    return legs.select(dataset.alias("dataset"), *loans.LEG_COLUMNS)


def csv_trades_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new accepted trades files into a typed table and return the table."""
    trades = UploadedTrades(spark, resolve_output_folder(spark, output))
    trades.load(read_uploads(spark, data_dir))
    return trades.table.read()


def reupload_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each account's overlapping trades files into the trade history table and return it."""
    history = MergedTrades(spark, resolve_output_folder(spark, output))
    history.load(read_uploads(spark, data_dir))
    return history.table.read().drop("uploaded_at")


def custom_file_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_name: str = TRADES_FILE.file_name,
    process: Callable[[DataFrame], DataFrame] = compact_trades,
    ledger_name: str = "Daily_Trades",
) -> DataFrame:
    """Apply a custom transform to one export kind across all accounts and write a named ledger."""
    kind = get_export_kind(file_name)
    uploads = Uploads(read_uploads(spark, data_dir), [kind])
    return uploads.export_custom(
        kind, process, ledger_name, resolve_output_folder(spark, output)
    )
