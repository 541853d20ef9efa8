"""Data quality checks for exports and ledgers, and reports that help prioritize manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.operators import checks, estimates, links, valuation
from marginbook.queries.common import read_exports, read_positions
from marginbook.sources.tables import read_table


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the three exports before ledgers are built from them."""
    return checks.check_input_quality(*read_exports(spark, data_dir))


def fill_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills whose timestamps conflict with the export order that blocks and loans rely on."""
    return checks.find_out_of_order_fills(read_table(spark, data_dir, "fills"))


def missing_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that appear to be missing fills, and estimate the missing size."""
    return checks.detect_missing_history(read_positions(spark, data_dir))


def zero_crossing_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fills that flip a position between long and short without leaving it flat."""
    return checks.find_zero_crossings(read_positions(spark, data_dir))


def transfer_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outflows labeled as deposits, unconfirmed transfers, duplicates and spurious swaps."""
    return checks.find_transfer_warnings(read_table(spark, data_dir, "transfers"))


def corrected_transfers_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated ledger of confirmed transfers, with all outflows correctly signed."""
    return checks.build_corrected_transfers(read_table(spark, data_dir, "transfers"))


def fee_rebate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the trades ledger overstates fees by booking rebates as charges."""
    return checks.summarize_fee_rebates(read_table(spark, data_dir, "fills"))


def withdrawal_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implicit withdrawal fees that the transfers ledger omits."""
    return checks.compute_withdrawal_fees(read_table(spark, data_dir, "transfers"))


def swap_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deposit swap's rate with the asset's last traded price."""
    transfers = read_table(spark, data_dir, "transfers")
    return valuation.compare_swap_rates(transfers, read_table(spark, data_dir, "fills"))


def own_transfer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match withdrawals to the corresponding deposits in other accounts."""
    return links.match_own_transfers(read_table(spark, data_dir, "transfers"))


def wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared payout wallets to identify candidates for a joint report."""
    return links.group_accounts_by_wallet(read_table(spark, data_dir, "transfers"))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts trading each pair by month, year and overall."""
    return estimates.estimate_active_accounts(read_table(spark, data_dir, "fills"))


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate loan size quantiles per currency."""
    return estimates.estimate_loan_quantiles(read_positions(spark, data_dir).blocks)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and pairs with enough fills that their ledgers need compacting."""
    return estimates.find_heavy_hitter_positions(read_table(spark, data_dir, "fills"))


def audit_block_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of blocks, stratified by pair and side."""
    return estimates.sample_blocks_stratified(read_positions(spark, data_dir).blocks)
