"""Detect accounts that may belong to the same taxpayer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import evaluate_once
from marginbook.functions.times import HOUR, read_time, shift
from marginbook.operators import ledgers
from marginbook.operators.components import find_connected_components
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.ordered import Last, OrderedGroups
from marginbook.operators.totals import with_group_aggregates

_MATCH_KEYS = ("currency", "amount")


def match_own_transfers(transfers: DataFrame, max_delay: timedelta = HOUR) -> DataFrame:
    """Match withdrawals to deposits of the same currency and amount in another account.

    The deposit must follow within ``max_delay``, and the two transfers must be each other's nearest
    candidate. Candidates come from a forward and a backward window pass per currency and amount,
    which avoids joining withdrawals to deposits, even for very common amounts.
    """
    is_deposit = F.col("is_deposit")
    transfer_id = F.col("transfer_id")

    def select_by_direction(deposit_col: str, withdrawal_col: str) -> Column:
        return F.when(is_deposit, F.col(deposit_col)).otherwise(F.col(withdrawal_col))

    events = (
        transfers.where(
            ledgers.has_transfer_type(ledgers.DEPOSIT, *ledgers.WITHDRAWAL_TYPES)
        )
        .withColumn("is_deposit", ledgers.has_transfer_type(ledgers.DEPOSIT))
        .withColumn("at", evaluate_once(read_time("created_at")))
        .select(
            select_by_direction("debit_asset", "credit_asset").alias("currency"),
            select_by_direction("debit_amount", "credit_amount").alias("amount"),
            "at",
            "is_deposit",
            # Break timestamp ties so that the lowest id comes last in its pass and is selected.
            F.when(is_deposit, transfer_id)
            .otherwise(F.bitwise_not(transfer_id))
            .alias("tie"),
            F.struct("transfer_id", "account_id", "at").alias("own"),
        )
        .dropna()
    )
    timeline = OrderedGroups.of(
        events,
        _MATCH_KEYS,
        ["at", "is_deposit", "tie"],
        HotKeys.find(events, *_MATCH_KEYS),
    )
    timeline = _with_nearest_cross_account_candidate(
        timeline, ~is_deposit, "withdrawal"
    )
    timeline = _with_nearest_cross_account_candidate(
        timeline.backwards(), is_deposit, "deposit"
    )
    return (
        timeline.rows.where(F.col("deposit.at") <= shift("withdrawal.at", max_delay))
        .groupBy(*_MATCH_KEYS, "withdrawal", "deposit")
        .count()
        .where(F.col("count") == 2)
        .select(
            F.col("withdrawal.transfer_id").alias("withdrawal_id"),
            F.col("deposit.transfer_id").alias("deposit_id"),
            F.col("withdrawal.account_id").alias("from_account_id"),
            F.col("deposit.account_id").alias("to_account_id"),
            F.col("withdrawal.at").alias("withdrawn_at"),
            F.col("deposit.at").alias("deposited_at"),
            *_MATCH_KEYS,
        )
    )


def _with_nearest_cross_account_candidate(
    timeline: OrderedGroups, is_candidate: Column, output_col: str
) -> OrderedGroups:
    """Add ``output_col`` with the nearest preceding candidate from a different account.

    Candidate rows reference themselves. If the nearest candidate is from the row's own account,
    fall back to the candidate just before that account's run of consecutive candidates.
    """
    current, nearest = F.col("own"), F.col("nearest")
    is_other_account = nearest["account_id"] != current["account_id"]
    selected = (
        F.when(is_candidate, current)
        .when(is_other_account, nearest)
        .otherwise(F.col("runner_up"))
    )
    return (
        timeline.preceding(nearest=Last(F.when(is_candidate, current)))
        .preceding(runner_up=Last(F.when(is_candidate & is_other_account, nearest)))
        .with_columns(**{output_col: selected})
    )


def group_accounts_by_wallet(transfers: DataFrame) -> DataFrame:
    """Group accounts that share a destination wallet, directly or transitively."""
    payouts = transfers.select(
        F.lower(F.trim("to_address")).alias("wallet"), "account_id"
    )
    payouts = payouts.where(F.col("wallet") != "").distinct()
    # Linking each account to its wallet's lowest account id gives the same components as all pairs.
    edges = with_group_aggregates(
        payouts, ["wallet"], ["account_id"], lowest=(F.min, "account_id")
    )
    members = (
        transfers.select(
            F.col("account_id").alias("node"), F.col("account_id").alias("root")
        )
        .union(find_connected_components(edges.select("account_id", "lowest")))
        .groupBy(F.col("node").alias("account_id"))
        .agg(F.min("root").alias("group_id"))
    )
    members_with_size = with_group_aggregates(
        members, ["group_id"], ["account_id"], group_size=(F.sum, F.lit(1))
    )
    return members_with_size.select("account_id", "group_id", "group_size")
