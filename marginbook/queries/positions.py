"""Positions, blocks and implied loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.times import Period
from marginbook.operators import loan_reports, loans, lookup, positions
from marginbook.operators.fills import BUY, SELL
from marginbook.plans.export import LedgerExport
from marginbook.queries.common import TAX_YEAR, resolve_output_folder, read_positions
from marginbook.sources.tables import read_table
from marginbook.storage.editions import Edition


def running_position(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid fills with their running position and block, and quarantine invalid fills."""
    export = LedgerExport(fills=read_table(spark, data_dir, "fills"))
    edition = Edition.begin(spark, resolve_output_folder(spark, output))
    export.set_aside(edition)
    edition.complete()
    return positions.running_position(export.positions)


def position_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flat-to-flat position block with its first fill, last fill and open status."""
    return positions.position_blocks(read_positions(spark, data_dir))


def block_running_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running exposure within each block and identify the fill that sets the loan size."""
    return positions.compute_block_exposure(read_positions(spark, data_dir))


def loan_summary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one USDC loan per block opened by a buy, sized at its peak net cash outflow."""
    return loans.summarize_loans(read_positions(spark, data_dir).blocks, BUY)


def loan_summary_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one asset loan per block opened by a sell, sized at its largest short position."""
    return loans.summarize_loans(read_positions(spark, data_dir).blocks, SELL)


def loan_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan and repayment ledger rows for long and short blocks, without writing files."""
    legs = loans.build_loan_legs(read_positions(spark, data_dir).blocks)
    return legs.select("open_side", *loans.LEG_COLUMNS)


def reversal_aware_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one loan per continuous long or short interval, handling fills that cross zero."""
    return loans.compute_reversal_aware_loans(read_positions(spark, data_dir))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pairs traded by each account, with their fill counts."""
    return lookup.traded_pairs(read_table(spark, data_dir, "fills"))


def loan_exposure_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak outstanding loan balance per account and currency."""
    account_positions = read_positions(spark, data_dir)
    return loan_reports.compute_peak_exposure(
        account_positions.blocks, account_positions.hot
    )


def loans_outstanding_daily(
    spark: SparkSession, data_dir: str, period: Period = TAX_YEAR
) -> DataFrame:
    """Total all accounts' outstanding loans per currency at the end of each day of the period."""
    return loan_reports.compute_daily_outstanding_loans(
        read_positions(spark, data_dir).blocks, period
    )


def loans_cut_by_period(
    spark: SparkSession, data_dir: str, period: Period = TAX_YEAR
) -> DataFrame:
    """Find loans that cross a period boundary, so that an extract omits one or both legs."""
    return loan_reports.find_loans_crossing_period(
        read_positions(spark, data_dir).blocks, period
    )


def largest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest implied loans per currency and year, to prioritize error checks."""
    return loan_reports.get_largest_loans(read_positions(spark, data_dir).blocks)
