"""Data quality checks for invalid export data and misleading ledger entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import names_matching_conditions
from marginbook.functions.money import negate, read_number, subtract, sum_or_zero
from marginbook.functions.times import micros_between, read_time, utc_year
from marginbook.operators import ledgers
from marginbook.operators.fills import (
    QUOTE_CURRENCY,
    deduplicate_fills,
    fill_problems,
    normalize_trades,
)
from marginbook.operators.hot_keys import HotKeys, detect_hot_accounts
from marginbook.operators.ordered import Count, Max, Last, OrderedGroups
from marginbook.operators.positions import (
    BLOCK_KEYS,
    POSITION_KEYS,
    Positions,
    is_flat,
    assign_block_numbers,
    previous_position,
)

_VALID_MARKET_PATTERN = r"\A[A-Z0-9]+-USD\z"


def check_input_quality(
    transfers: DataFrame, funding: DataFrame, fills: DataFrame
) -> DataFrame:
    """Count the rows that fail each check in each export. A row can fail several checks."""
    fill_checks = {
        **fill_problems(),
        "odd_market": ~F.col("market").rlike(_VALID_MARKET_PATTERN),
    }
    fill_checks["no_fee"] = F.col("fee").isNull()
    funding_checks = {
        "bad_time": read_time("effective_at").isNull(),
        "bad_payment": read_number("payment").isNull(),
    }
    transfer_checks = {
        "bad_time": read_time("created_at").isNull(),
        "no_asset": F.col("debit_asset").isNull(),
        "bad_amount": F.col("debit_amount").isNull() | (F.col("debit_amount") <= 0),
    }
    return (
        _count_failed_checks("fills", fills, fill_checks)
        .union(_count_duplicates("fills", fills.select("account_id", "fill_id")))
        .union(_count_failed_checks("funding_payments", funding, funding_checks))
        .union(_count_duplicates("funding_payments", funding))
        .union(_count_failed_checks("transfers", transfers, transfer_checks))
    )


def _count_failed_checks(
    table_name: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(condition).alias(problem)
            for problem, condition in checks.items()
        ),
    )
    return _unpivot_problem_counts(table_name, counts)


def _count_duplicates(table_name: str, df: DataFrame) -> DataFrame:
    total_rows = F.coalesce(F.sum("count"), F.lit(0))
    counts = (
        df.groupBy(*df.columns)
        .count()
        .agg(
            total_rows.alias("total_rows"),
            (total_rows - F.count("*")).alias("repeated_row"),
        )
    )
    return _unpivot_problem_counts(table_name, counts)


def _unpivot_problem_counts(table_name: str, counts: DataFrame) -> DataFrame:
    return counts.unpivot("total_rows", None, "problem", "problem_rows").select(
        F.lit(table_name).alias("source_table"), "problem", "problem_rows", "total_rows"
    )


def find_out_of_order_fills(fills: DataFrame) -> DataFrame:
    """Return fills timestamped before a fill of the same account with a lower ``fill_id``."""
    fill_times = (
        normalize_trades(fills).select("account_id", "fill_id", "filled_at").dropna()
    )
    return (
        OrderedGroups.of_distinct(
            fill_times, ["account_id"], "fill_id", detect_hot_accounts(fills)
        )
        .preceding(latest_before=Max("filled_at"))
        .rows.where(F.col("filled_at") < F.col("latest_before"))
        .select(
            "account_id",
            "fill_id",
            F.col("filled_at").alias("created_at"),
            "latest_before",
            micros_between("filled_at", "latest_before").alias("behind_micros"),
        )
    )


def detect_missing_history(positions: Positions, min_occurrences: int = 3) -> DataFrame:
    """Find positions whose most frequent level is nonzero and occurs ``min_occurrences`` or more times.

    The account is probably flat at that level, which suggests that offsetting fills are missing.
    """
    level_counts = positions.sums.map(
        lambda df: df.groupBy(*POSITION_KEYS, "running_sum").agg(
            F.count("*").alias("visits"), F.min("fill_id").alias("first_fill_id")
        )
    )
    sort_key = F.struct("visits", -F.abs("running_sum"), "running_sum", "first_fill_id")
    most_frequent_levels = level_counts.map(
        lambda df: df.groupBy(*POSITION_KEYS).agg(
            F.max(sort_key).alias("rest"),
            F.sum(F.when(is_flat(), F.col("visits")).otherwise(0)).alias("flat_count"),
            F.sum("visits").alias("fill_count"),
        )
    )
    return most_frequent_levels.rows.select(
        *POSITION_KEYS,
        F.col("rest.running_sum").alias("resting_position"),
        F.col("rest.visits").alias("rest_count"),
        "flat_count",
        "fill_count",
        F.col("rest.first_fill_id").alias("first_rest_fill_id"),
    ).where((F.col("resting_position") != 0) & (F.col("rest_count") >= min_occurrences))


def find_zero_crossings(positions: Positions) -> DataFrame:
    """Return fills that flip a position between long and short without going flat.

    A block has a loan only for its opening side, so ``is_uncovered`` flags flips to the other side.
    """
    position_before = F.col("position_before")
    position_after = F.col("position_after")
    position_changes = positions.sums.with_columns(
        position_before=previous_position(), position_after=F.col("running_sum")
    )
    return (
        assign_block_numbers(
            position_changes,
            opened_long=Last(F.when(position_before == 0, F.col("amount") > 0)),
        )
        .rows.where(F.signum(position_before) * F.signum(position_after) < 0)
        .select(
            *BLOCK_KEYS,
            "fill_id",
            "ledger_date",
            position_before,
            position_after,
            (F.col("opened_long") != (position_after > 0)).alias("is_uncovered"),
        )
    )


def find_transfer_warnings(transfers: DataFrame) -> DataFrame:
    """Return one row per transfer and warning, where the ledgers would misstate the transfer."""
    is_signed = F.col("transfer_type") == ledgers.FAST_WITHDRAWAL
    is_real_swap = (
        F.upper("debit_asset") != QUOTE_CURRENCY
    ) & ledgers.has_transfer_type(ledgers.DEPOSIT)
    warnings = {
        "unsigned_outflow": ledgers.has_transfer_type(*ledgers.OUTFLOW_TYPES)
        & ~is_signed,
        "not_confirmed": ~_is_confirmed(),
        "repeated_hash": F.col("is_repeat"),
        "false_swap": ledgers.is_swap() & ~is_real_swap.eqNullSafe(True),
    }
    return _flag_duplicates(transfers).select(
        "account_id",
        "transfer_id",
        F.explode(names_matching_conditions(warnings)).alias("warning"),
        ledgers.transfer_date().alias("ledger_date"),
        F.col("debit_asset").alias("currency"),
        ledgers.transfer_amount().alias("amount"),
    )


def build_corrected_transfers(transfers: DataFrame) -> DataFrame:
    """Build the transfers ledger from confirmed, deduplicated transfers, with all outflows negative."""
    confirmed = transfers.where(_is_confirmed())
    deduplicated = _flag_duplicates(confirmed).where(~F.col("is_repeat"))
    normalized = deduplicated.withColumn("transfer_type", F.upper("transfer_type"))
    return ledgers.transfers_ledger(normalized, ledgers.OUTFLOW_TYPES)


def _is_confirmed() -> Column:
    return F.upper("status").eqNullSafe("CONFIRMED")


def _flag_duplicates(transfers: DataFrame) -> DataFrame:
    """Add ``is_repeat``, true if an earlier transfer of the account has the same transaction hash."""
    keys = ["account_id", "hash_key"]
    keyed_transfers = transfers.withColumn(
        "hash_key", F.nullif(F.lower("transaction_hash"), F.lit(""))
    )
    return (
        OrderedGroups.of(
            keyed_transfers, keys, ["transfer_id"], HotKeys.find(keyed_transfers, *keys)
        )
        .preceding(earlier=Count(F.col("hash_key").isNotNull()))
        .rows.withColumn("is_repeat", F.col("earlier") > 0)
    )


def summarize_fee_rebates(fills: DataFrame) -> DataFrame:
    """Compare trades ledger fees with actual net fees for each account and year with a rebate."""
    fee = F.col("fee")
    trades_with_fee = normalize_trades(fills).where(
        F.col("filled_at").isNotNull() & (fee != 0)
    )
    return (
        deduplicate_fills(trades_with_fee, hot=detect_hot_accounts(fills))
        .groupBy("account_id", utc_year("filled_at").alias("tax_year"))
        .agg(
            sum_or_zero(F.when(fee > 0, fee)).alias("charges"),
            sum_or_zero(F.when(fee < 0, negate(fee))).alias("rebates"),
            F.count_if(fee < 0).alias("rebate_fills"),
            sum_or_zero("fee_amount").alias("ledger_fees"),
        )
        .where(F.col("rebate_fills") > 0)
        .withColumn("true_fees", subtract("rebates", "charges"))
    )


def compute_withdrawal_fees(transfers: DataFrame) -> DataFrame:
    """Return implicit withdrawal fees (debit in excess of credit) that the transfers ledger omits."""
    return transfers.where(
        ledgers.has_transfer_type(*ledgers.WITHDRAWAL_TYPES)
        & (F.col("debit_asset") == F.col("credit_asset"))
        & (F.col("debit_amount") > F.col("credit_amount"))
    ).select(
        "account_id",
        "transfer_id",
        ledgers.transfer_date().alias("ledger_date"),
        F.col("debit_asset").alias("currency"),
        subtract("credit_amount", "debit_amount").alias("fee_amount"),
        F.col("transaction_hash").alias("tx_hash"),
    )
