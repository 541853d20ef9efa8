"""Audits of the ledger folders in ``ledger_files``, either a directory tree or a table of files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import filings
from marginbook.queries.common import resolve_output_folder
from marginbook.session import run_concurrently
from marginbook.sources.csv_files import broken_records, read_files
from marginbook.storage.editions import Edition
from marginbook.storage.scratch import materialize


def ledger_folder_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each ledger with its per-pair files and return records missing from either side."""
    files = read_files(spark, data_dir, "ledger_files")
    records = materialize(filings.normalize_records(files), "records")
    _set_aside(spark, output, broken_records=broken_records(records))
    return filings.find_unmatched_records(records)


def filed_loans_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute loans from each trades ledger and return legs that differ from those filed."""
    files = read_files(spark, data_dir, "ledger_files")
    records = materialize(filings.parse_filed_records(files), "records")
    invalid_trades = filings.find_invalid_trades(records)
    _set_aside(
        spark,
        output,
        broken_records=broken_records(records),
        unusable_trades=invalid_trades,
    )
    return filings.find_misstated_loans(records)


def _set_aside(spark: SparkSession, output: str | None, **tables: DataFrame) -> None:
    edition = Edition.begin(spark, resolve_output_folder(spark, output))
    run_concurrently(
        spark, [partial(edition.write_table, *table) for table in tables.items()]
    )
    edition.complete()
