"""Build the four ledgers derived directly from an export: transfers, swaps, funding and trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginbook.functions.columns import evaluate_once
from marginbook.functions.money import (
    MONEY_TYPE,
    WideDecimal,
    narrowed,
    negate,
    read_number,
)
from marginbook.functions.times import DAY, MINUTE, floor_time, read_time
from marginbook.operators.fills import (
    QUOTE_CURRENCY,
    deduplicate_fills,
    normalize_trades,
)

# Transfer types as they appear in the exchange's export.
DEPOSIT = "DEPOSIT"
FAST_WITHDRAWAL = "FAST_WITHDRAWAL"
WITHDRAWAL_TYPES = (FAST_WITHDRAWAL, "WITHDRAWAL")
OUTFLOW_TYPES = (*WITHDRAWAL_TYPES, "TRANSFER_OUT")

# Labels and descriptions expected by the tax tool.
SWAP_LABEL = "Swap"
SWAP_DESCRIPTION = "Auto Deposit"
FUNDING_PAID_LABEL = "Margin Fee"
FUNDING_EARNED_LABEL = "Lending Interest"
FUNDING_DESCRIPTION = "Funding"

FUNDING_AMOUNT_TYPE = DecimalType(38, 10)

TRANSFER_COLUMNS = (
    "account_id",
    "transfer_id",
    "created_at",
    "transfer_type",
    "debit_asset",
    "credit_asset",
    "debit_amount",
    "credit_amount",
    "transaction_hash",
    "status",
    "confirmed_at",
    "from_address",
    "to_address",
)
PAYMENT_COLUMNS = ("account_id", "effective_at", "payment")
TRADES_LEDGER_COLUMNS = (
    "account_id",
    "fill_id",
    "ledger_date",
    "pair",
    "side",
    "amount",
    "price",
    "total",
    "fee_amount",
    "fee_currency",
)


def has_transfer_type(*types: str) -> Column:
    """Check whether a transfer has one of the types, ignoring its case; null if its type is null."""
    return F.upper("transfer_type").isin(*types)


def transfer_date() -> Column:
    return floor_time(read_time("created_at"), MINUTE)


def transfer_amount(outflow_types: Sequence[str] = (FAST_WITHDRAWAL,)) -> Column:
    is_outflow = F.col("transfer_type").isin(*outflow_types)
    return F.when(is_outflow, negate("debit_amount")).otherwise(F.col("debit_amount"))


def is_swap() -> Column:
    return ~F.col("debit_asset").eqNullSafe(QUOTE_CURRENCY)


def transfers_ledger(
    transfers: DataFrame,
    outflow_types: Sequence[str] = (FAST_WITHDRAWAL,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one ledger row per transfer, regardless of status, with the ``keep`` columns appended.

    Amounts are negated only for exact matches of ``outflow_types``. With the default, a regular
    withdrawal looks like a deposit; pass ``OUTFLOW_TYPES`` to negate all outflows.
    """
    return transfers.select(
        "account_id",
        "transfer_id",
        transfer_date().alias("ledger_date"),
        F.col("debit_asset").alias("currency"),
        "credit_asset",
        "credit_amount",
        F.col("transaction_hash").alias("tx_hash"),
        "status",
        "confirmed_at",
        "from_address",
        "to_address",
        transfer_amount(outflow_types).alias("amount"),
        *keep,
    )


def deposit_swaps(transfers: DataFrame) -> DataFrame:
    """Return a swap for each non-USDC transfer, since the exchange converts such deposits.

    Swaps are selected by asset only, and keep the export's timestamp string unparsed.
    """
    return transfers.where(is_swap()).select(
        "account_id",
        "transfer_id",
        F.col("created_at").alias("swap_date"),
        F.col("debit_amount").alias("sent_amount"),
        F.col("debit_asset").alias("sent_currency"),
        F.col("credit_amount").alias("received_amount"),
        F.col("credit_asset").alias("received_currency"),
        F.col("transaction_hash").alias("tx_hash"),
        F.lit(None).cast(MONEY_TYPE).alias("fee_amount"),
        F.lit(QUOTE_CURRENCY).alias("fee_currency"),
        F.lit(SWAP_LABEL).alias("label"),
        F.lit(SWAP_DESCRIPTION).alias("description"),
    )


def parse_funding_payments(funding: DataFrame) -> DataFrame:
    """Parse ``paid_at`` and ``paid``, dropping invalid timestamps and nulling invalid amounts."""
    return (
        funding.withColumn("paid_at", evaluate_once(read_time("effective_at")))
        .where(F.col("paid_at").isNotNull())
        .withColumn("paid", read_number("payment"))
    )


def aggregate_daily_funding(funding: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``paid`` and ``payment_count`` per account and day, across all markets.

    ``paid`` is a ``WideDecimal``, so these totals can be summed across loads, unlike the ledger's
    rounded amounts.
    """
    day = floor_time("paid_at", DAY).alias("ledger_date")
    return (
        parse_funding_payments(funding)
        .groupBy("account_id", day, *keep)
        .agg(
            *WideDecimal.of("paid").summed().columns("paid"),
            F.count("*").alias("payment_count"),
        )
    )


def label_funding(daily_totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Round daily totals and label them as a fee if negative, otherwise as interest.

    A total of 10^28 or more overflows to a null amount, but keeps its row and label.
    """
    is_fee = F.coalesce(F.col("amount") < 0, WideDecimal.named("paid").whole < 0)
    return daily_totals.withColumn(
        "amount", narrowed("paid", FUNDING_AMOUNT_TYPE)
    ).select(
        "account_id",
        "ledger_date",
        "amount",
        F.when(is_fee, FUNDING_PAID_LABEL)
        .otherwise(FUNDING_EARNED_LABEL)
        .alias("label"),
        F.lit(QUOTE_CURRENCY).alias("currency"),
        F.lit(FUNDING_DESCRIPTION).alias("description"),
        *keep,
    )


def build_funding_ledger(funding: DataFrame) -> DataFrame:
    """Net funding payments into one ledger row per account and day."""
    return label_funding(aggregate_daily_funding(funding))


def build_trades_ledger(fills: DataFrame) -> DataFrame:
    """Return one ledger row per fill, valid or not, with negative size and notional for sells."""
    return deduplicate_fills(normalize_trades(fills)).select(*TRADES_LEDGER_COLUMNS)
