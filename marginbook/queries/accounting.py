"""Balances, gains, tax lots and valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.times import Period
from marginbook.operators import average_cost, gains, hifo, journal, lots, valuation
from marginbook.operators.hot_keys import HotKeys, detect_hot_accounts
from marginbook.operators.positions import Positions
from marginbook.queries.common import TAX_YEAR, read_exports, read_positions
from marginbook.sources.tables import read_table


def ledger_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all six ledgers into one journal of signed movements per currency."""
    movements, _ = _read_journal(spark, data_dir)
    return movements


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day balances per account and currency for each day with activity."""
    return journal.compute_daily_balances(ledger_movements(spark, data_dir))


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an account's ledger balance is negative."""
    return journal.find_overdraft_periods(*_read_journal(spark, data_dir))


def period_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening balance, inflow, outflow and closing balance for each requested period."""
    requests = read_table(spark, data_dir, "slice_requests")
    movements, _ = _read_journal(spark, data_dir, accounts=requests)
    return journal.build_period_statements(requests, movements)


def block_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realized gain or loss of each closed position, before and after fees."""
    return gains.compute_block_gains(read_positions(spark, data_dir))


def funding_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute funding to the position open at payment time, and report unmatched funding."""
    funding = read_table(spark, data_dir, "funding_payments")
    fills = read_table(spark, data_dir, "fills")
    return gains.sum_funding_by_block(
        Positions(fills, detect_hot_accounts(fills, funding)), funding
    )


def annual_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum realized gains, trading fees, margin fees and lending interest per account and year."""
    funding = read_table(spark, data_dir, "funding_payments")
    return gains.build_annual_summary(read_positions(spark, data_dir), funding)


def loss_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry each account's annual losses forward to offset later gains."""
    return gains.carry_losses_forward(annual_tax_summary(spark, data_dir))


def loss_reentries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find losses followed within 30 days by a new position in the same direction."""
    return gains.find_loss_reentries(read_positions(spark, data_dir))


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized gains using first-in, first-out (FIFO) tax lot matching."""
    return lots.compute_fifo_gains(read_positions(spark, data_dir))


def fifo_open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots still open after FIFO matching, with their remaining cost basis."""
    return lots.find_open_lots(read_positions(spark, data_dir))


def holding_period_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize short-term and long-term FIFO gains per account and year."""
    return lots.summarize_gains_by_term(fifo_realized_gains(spark, data_dir))


def hifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tax lots highest-in, first-out (HIFO), which minimizes realized gains."""
    return hifo.compute_hifo_gains(read_positions(spark, data_dir))


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's running average entry price and the cost basis closed per fill."""
    return average_cost.compute_average_cost_basis(read_positions(spark, data_dir))


def trades_ledger_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trades ledger to one row per account, day, pair and side."""
    return valuation.compact_trades(read_table(spark, data_dir, "fills"))


def pair_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices per pair from all accounts' fills."""
    return valuation.compute_daily_prices(read_table(spark, data_dir, "fills"))


def year_end_positions(
    spark: SparkSession, data_dir: str, period: Period = TAX_YEAR
) -> DataFrame:
    """Mark positions open at the end of the period to market, using each pair's last price."""
    return valuation.mark_positions_to_market(
        read_table(spark, data_dir, "fills"), period.next_day
    )


def daily_positions(
    spark: SparkSession, data_dir: str, period: Period = TAX_YEAR
) -> DataFrame:
    """Return an end-of-day snapshot of open positions for each day of the period."""
    return valuation.compute_daily_positions(
        read_table(spark, data_dir, "fills"), period
    )


def _read_journal(
    spark: SparkSession, data_dir: str, accounts: DataFrame | None = None
) -> tuple[DataFrame, HotKeys]:
    """Return the journal, optionally filtered to ``accounts``, and the hot account keys."""
    exports = read_exports(spark, data_dir)
    hot_keys = detect_hot_accounts(*exports)
    if accounts is not None:
        account_ids = accounts.select("account_id").distinct()
        exports = [
            export.join(account_ids, "account_id", "left_semi") for export in exports
        ]
    transfers, funding, fills = exports
    return (
        journal.build_journal(transfers, funding, Positions(fills, hot_keys)),
        hot_keys,
    )
