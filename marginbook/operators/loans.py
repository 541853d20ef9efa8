"""Derive implied margin loans from positions.

A tax tool treats a leveraged trade as spending funds that the account does not hold. Recording a
loan for each block's peak exposure, followed by a repayment, keeps the balances plausible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import MONEY_TYPE, WideDecimal, notional_value
from marginbook.functions.times import MINUTE, shift
from marginbook.operators.fills import BUY, SELL
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.ordered import Count, OrderedGroups
from marginbook.operators.positions import (
    BLOCK_KEYS,
    POSITION_KEYS,
    Positions,
    borrowed_currency,
    peak_cash,
    previous_position,
)

# Labels required by the tax tool.
LOAN_LABEL = "Margin Loan"
REPAYMENT_LABEL = "Margin Repayment"

LOAN_COLUMNS = (*BLOCK_KEYS, "start_ts", "end_ts", "currency", "principal", "is_open")
LEG_COLUMNS = (
    *BLOCK_KEYS,
    "ledger_date",
    "received_amount",
    "received_currency",
    "sent_amount",
    "sent_currency",
    "label",
)


def lent_at() -> Column:
    """Return the loan timestamp: one minute before the block's first fill."""
    return shift("start_ts", -MINUTE)


def repaid_at() -> Column:
    """Return the repayment timestamp: one minute after the last fill, even for an open block."""
    return shift("end_ts", MINUTE)


def is_opened_on_side(side: str) -> Column:
    if side not in (BUY, SELL):
        raise ValueError(f"side must be {BUY!r} or {SELL!r}, not {side!r}")
    return F.col("open_side") == side


def summarize_loans(blocks: DataFrame, side: str) -> DataFrame:
    """Return one loan per block opened on ``side``: USDC for ``Buy``, the asset for ``Sell``.

    A block that reverses direction without closing at zero gets no loan for the opposite side; see
    ``compute_reversal_aware_loans``.
    """
    return blocks.where(is_opened_on_side(side)).select(*LOAN_COLUMNS)


def build_loan_legs(blocks: DataFrame) -> DataFrame:
    """Build two ledger rows per block, the loan and its repayment, including ``open_side``."""
    is_loan = F.col("is_loan")
    return blocks.withColumn(
        "is_loan", F.explode(F.array(F.lit(True), F.lit(False)))
    ).select(
        *BLOCK_KEYS,
        F.when(is_loan, lent_at()).otherwise(repaid_at()).alias("ledger_date"),
        F.when(is_loan, F.col("principal")).alias("received_amount"),
        F.when(is_loan, F.col("currency")).alias("received_currency"),
        F.when(~is_loan, F.col("principal")).alias("sent_amount"),
        F.when(~is_loan, F.col("currency")).alias("sent_currency"),
        F.when(is_loan, LOAN_LABEL).otherwise(REPAYMENT_LABEL).alias("label"),
        "open_side",
    )


def build_loan_ledger(blocks: DataFrame, side: str) -> DataFrame:
    """Build one side's loan legs for all pairs: USDC for ``Buy``, the asset for ``Sell``."""
    return build_loan_legs(blocks.where(is_opened_on_side(side))).select(*LEG_COLUMNS)


def number_legs_by_pair(blocks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return ``build_loan_legs`` with a zero-based ``row_no`` by date per position and side."""
    keys = [*POSITION_KEYS, "open_side"]
    order_by = ["ledger_date", "block_no", "label"]
    return (
        OrderedGroups.of(build_loan_legs(blocks), keys, order_by, hot_keys)
        .preceding(row_no=Count())
        .rows
    )


def compute_reversal_aware_loans(positions: Positions) -> DataFrame:
    """Return one loan per run of fills in which a position stays long or stays short.

    A fill that crosses zero ends one loan and starts the next. Only the quantity beyond zero
    counts towards the new loan.
    """
    position = F.col("running_sum")
    sign_changed = F.signum(position) != F.signum(previous_position())
    runs = positions.sums.with_columns(turns=sign_changed).running(
        stretch_no=Count(F.col("turns"))
    )
    opening_notional = notional_value("running_sum", "price")
    spent = F.when(F.col("turns"), opening_notional).otherwise(F.col("total"))
    runs_with_cash = runs.within("stretch_no").running_money(cash=WideDecimal.of(spent))
    return runs_with_cash.map(_summarize_direction_runs).rows


def _summarize_direction_runs(walked: DataFrame) -> DataFrame:
    # A fill that changes the position's sign is also included in the run that it closes.
    run_offsets = F.when(F.col("turns"), F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    is_in_run = F.col("stretches_back") == 0
    is_first = is_in_run & F.col("turns")

    def first(value: Column) -> Column:
        return F.max(F.when(is_first, value))

    runs = (
        walked.withColumn("stretches_back", F.explode(run_offsets))
        .groupBy(
            *POSITION_KEYS,
            (F.col("stretch_no") - F.col("stretches_back")).alias("stretch"),
        )
        .agg(
            first(F.col("fill_id")).alias("first_fill_id"),
            first(F.col("ledger_date")).alias("start_ts"),
            first(F.col("running_sum")).alias("opening_position"),
            peak_cash(is_in_run).alias("peak_cash"),
            F.min(F.when(is_in_run, F.col("running_sum"))).alias("lowest_position"),
            F.max_by("ledger_date", "fill_id").alias("end_ts"),
            F.bool_and(is_in_run).alias("is_open"),
        )
    )
    is_long = F.col("opening_position") > 0
    units_borrowed = F.abs("lowest_position").cast(MONEY_TYPE)
    return runs.where(F.col("opening_position") != 0).select(
        *POSITION_KEYS,
        "first_fill_id",
        F.when(is_long, "long").otherwise("short").alias("direction"),
        "start_ts",
        "end_ts",
        borrowed_currency(is_long).alias("currency"),
        F.when(is_long, F.col("peak_cash"))
        .otherwise(units_borrowed)
        .alias("principal"),
        "is_open",
    )
