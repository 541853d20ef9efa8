"""Compute realized gains per block and per year, loss carryforwards and potential wash sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import (
    WideDecimal,
    add,
    negate,
    subtract,
    sum_or_zero,
    zero,
)
from marginbook.functions.times import shift, utc_year
from marginbook.operators import ledgers
from marginbook.operators.fills import pair_of
from marginbook.operators.ordered import Last, as_of_join
from marginbook.operators.positions import (
    BLOCK_KEYS,
    POSITION_KEYS,
    Positions,
    is_flat,
    summarize_blocks,
)

NO_BLOCK = -1
WASH_SALE_WINDOW = timedelta(days=30)


def compute_block_gains(positions: Positions) -> DataFrame:
    """Compute the gain or loss of each closed block in USDC, before and after fees."""
    return (
        positions.blocks.where(~F.col("is_open"))
        .withColumn("gross_gain", subtract("proceeds", "cost"))
        .select(
            *BLOCK_KEYS,
            "open_side",
            "start_ts",
            "end_ts",
            "cost",
            "proceeds",
            "gross_gain",
            "fees",
            subtract("gross_gain", "fees").alias("net_gain"),
        )
    )


def sum_funding_by_block(positions: Positions, funding: DataFrame) -> DataFrame:
    """Sum funding by the block that was open at payment time, or under ``NO_BLOCK`` if none was."""
    payments = (
        ledgers.parse_funding_payments(funding.where(F.col("market").isNotNull()))
        .groupBy(
            "account_id", pair_of("market").alias("pair"), F.col("paid_at").alias("at")
        )
        .agg(
            F.count("*").alias("payments"),
            *WideDecimal.of("paid").summed().columns("paid"),
        )
    )
    block_timeline = positions.walk.rows.select(
        *POSITION_KEYS,
        F.col("filled_at").alias("at"),
        F.col("fill_id").alias("tie"),
        F.when(is_flat(), NO_BLOCK).otherwise(F.col("block_no")).alias("mark"),
    )
    total_paid = WideDecimal.named("paid").summed().narrowed()
    return (
        as_of_join(payments, block_timeline, POSITION_KEYS, "at", positions.hot)
        .groupBy(*POSITION_KEYS, F.coalesce("mark", F.lit(NO_BLOCK)).alias("block_no"))
        .agg(F.sum("payments").alias("payment_count"), total_paid.alias("funding_sum"))
    )


def build_annual_summary(positions: Positions, funding: DataFrame) -> DataFrame:
    """Sum realized gains, trading fees, margin fees and lending interest per account and year.

    A gain is attributed to the year its block closes, and a trading fee to the year of its fill.
    """
    loss_columns = WideDecimal.named("cash").where(is_flat()).columns("lost")
    trade_rows = positions.by_block.rows.select(
        "account_id", "ledger_date", "fee", *loss_columns
    )
    funding_rows = ledgers.build_funding_ledger(funding).select(
        "account_id", "ledger_date", "amount"
    )
    amount = F.col("amount")
    income = add("realized_gain", "lending_interest")
    expenses = add("trading_fees", "margin_fees")
    return (
        trade_rows.unionByName(funding_rows, allowMissingColumns=True)
        .groupBy("account_id", utc_year("ledger_date").alias("tax_year"))
        .agg(
            F.count(WideDecimal.named("lost").rest).alias("closed_blocks"),
            negate(WideDecimal.named("lost").summed().narrowed()).alias(
                "realized_gain"
            ),
            sum_or_zero("fee").alias("trading_fees"),
            negate(sum_or_zero(F.when(amount < 0, amount))).alias("margin_fees"),
            sum_or_zero(F.when(amount >= 0, amount)).alias("lending_interest"),
        )
        .withColumn("net_result", subtract(income, expenses))
    )


def carry_losses_forward(annual_summary: DataFrame) -> DataFrame:
    """Offset each account's annual losses against its later gains, without expiry.

    The total taxed to date is the running maximum of the cumulative result, and the unused loss
    is the drawdown from that maximum. A null result propagates to all later years.
    """
    year_window = Window.partitionBy("account_id").orderBy("tax_year")
    cumulative_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_result = (
        WideDecimal.of("net_result").summed(cumulative_window).narrowed()
    )
    has_no_nulls = F.every(F.col("net_result").isNotNull()).over(cumulative_window)
    taxable = subtract("net_result", "loss_in")
    return (
        annual_summary.withColumn("cumulative", F.when(has_no_nulls, cumulative_result))
        .withColumn(
            "taxed", F.greatest(F.max("cumulative").over(cumulative_window), zero())
        )
        .withColumn("loss_out", subtract("taxed", "cumulative"))
        .withColumn("loss_in", F.lag("loss_out", default=0).over(year_window))
        .select(
            "account_id",
            "tax_year",
            "net_result",
            "loss_in",
            F.when(taxable < 0, zero()).otherwise(taxable).alias("taxable_gain"),
            "loss_out",
        )
    )


def find_loss_reentries(
    positions: Positions, window: timedelta = WASH_SALE_WINDOW
) -> DataFrame:
    """Find potential wash sales: losses followed by a same-direction block within ``window``."""
    return (
        positions.by_block.map(summarize_blocks)
        .regroup([*POSITION_KEYS, "open_side"], ["block_no"])
        .backwards()
        .preceding(next_block_no=Last("block_no"), next_start_ts=Last("start_ts"))
        .rows.where(~F.col("is_open") & (F.col("proceeds") < F.col("cost")))
        .where(F.col("next_start_ts") <= shift("end_ts", window))
        .select(
            *BLOCK_KEYS,
            "open_side",
            "end_ts",
            subtract("cost", "proceeds").alias("loss"),
            "next_block_no",
            "next_start_ts",
        )
    )
