"""Combine all six ledgers into one journal of signed movements, and derive balances from it."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marginbook.functions.columns import as_column
from marginbook.functions.money import (
    MONEY_TYPE,
    WideDecimal,
    absolute,
    is_too_high,
    narrowed,
    negate,
)
from marginbook.functions.times import utc_day
from marginbook.operators import ledgers
from marginbook.operators.fills import QUOTE_CURRENCY, base_asset
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.loans import lent_at, repaid_at
from marginbook.operators.ordered import Count, OrderedGroups
from marginbook.operators.positions import Positions, enrich_trades_with_blocks
from marginbook.storage.scratch import materialize

BALANCE_KEYS = ("account_id", "currency")
OVERDRAFT_THRESHOLD = Decimal("-0.00000001")


def build_journal(
    transfers: DataFrame, funding: DataFrame, positions: Positions
) -> DataFrame:
    """Return every balance change that the tax tool will see once all ledgers are imported."""
    usdc = F.lit(QUOTE_CURRENCY)
    date_column = "ledger_date"
    swapped_at = F.when(ledgers.is_swap(), F.col(date_column))
    transfer_entries = _to_journal_entries(
        transfers.withColumn(date_column, ledgers.transfer_date()),
        {
            "transfer": (
                "transfer_id",
                date_column,
                "debit_asset",
                ledgers.transfer_amount(),
            ),
            "swap_out": (
                "transfer_id",
                swapped_at,
                "debit_asset",
                negate("debit_amount"),
            ),
            "swap_in": ("transfer_id", swapped_at, "credit_asset", "credit_amount"),
        },
    )
    funding_entries = _to_journal_entries(
        ledgers.build_funding_ledger(funding),
        {"funding": (F.lit(0).cast("long"), date_column, usdc, "amount")},
    )
    # Emit each block's loan from the fill that sets its principal, so fills are read and shuffled once.
    principal = F.when(F.col("sets_principal"), absolute("exposure"))
    trade_entries = _to_journal_entries(
        enrich_trades_with_blocks(positions).withColumn("principal", principal),
        {
            "trade_base": ("fill_id", date_column, base_asset("pair"), "amount"),
            "trade_quote": ("fill_id", date_column, usdc, negate("total")),
            "trade_fee": ("fill_id", date_column, usdc, "fee_amount"),
            "loan": ("first_fill_id", lent_at(), "currency", "principal"),
            "repayment": (
                "first_fill_id",
                repaid_at(),
                "currency",
                negate("principal"),
            ),
        },
    )
    return transfer_entries.union(funding_entries).union(trade_entries).dropna()


def _to_journal_entries(
    df: DataFrame, columns_by_kind: Mapping[str, tuple[Column | str, ...]]
) -> DataFrame:
    """Explode each row into one entry per kind, given as (source ID, timestamp, currency, amount)."""
    entries = (
        F.struct(
            F.lit(kind).alias("kind"),
            as_column(source_id).alias("source_id"),
            as_column(moved_at).alias("moved_at"),
            as_column(currency).alias("currency"),
            as_column(amount).try_cast(MONEY_TYPE).alias("amount"),
        )
        for kind, (source_id, moved_at, currency, amount) in columns_by_kind.items()
    )
    return df.select("account_id", F.inline(F.array(*entries)))


def _cumulative_daily_window(*order_by: str) -> WindowSpec:
    """Return a cumulative window over daily totals.

    Partition size is bounded by the number of days, regardless of how active an account is.
    """
    window = Window.partitionBy(*BALANCE_KEYS).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_daily_balances(journal: DataFrame) -> DataFrame:
    """Compute the closing balance per account and currency for each day with a movement."""
    balance = WideDecimal.named("change").summed(
        _cumulative_daily_window("balance_day")
    )
    amount_columns = narrowed("change").alias("net_change"), narrowed("balance").alias(
        "closing_balance"
    )
    return (
        journal.groupBy(*BALANCE_KEYS, utc_day("moved_at").alias("balance_day"))
        .agg(
            F.count("*").alias("movement_count"),
            *WideDecimal.of("amount").summed().columns("change"),
        )
        .select("*", *balance.columns("balance"))
        .select(*BALANCE_KEYS, "balance_day", "movement_count", *amount_columns)
    )


def find_overdraft_periods(journal: DataFrame, hot: HotKeys) -> DataFrame:
    """Find the periods in which a balance is negative, which the implied loans should prevent."""
    change_columns = WideDecimal.of("amount").summed().columns("change")
    group_keys = (*BALANCE_KEYS, "moved_at")

    def sum_changes(condition: Column, *partition_keys: str) -> DataFrame:
        return (
            hot.sized(journal.where(condition), *partition_keys)
            .groupBy(*group_keys)
            .agg(*change_columns)
        )

    subsets = sum_changes(~hot.matches, *BALANCE_KEYS), (
        sum_changes(hot.matches, *group_keys) if hot else None
    )
    is_overdrawn = F.coalesce(
        F.col("balance") < F.lit(OVERDRAFT_THRESHOLD), ~is_too_high("balance")
    )
    # Each period's group includes the row that ends it: the first one that is not overdrawn.
    periods = (
        OrderedGroups.of_parts(*subsets, BALANCE_KEYS, ["moved_at"], hot)
        .running_money(balance=WideDecimal.named("change"))
        .preceding(spell_no=Count(~is_overdrawn))
        .map(
            lambda df: df.groupBy(*BALANCE_KEYS, "spell_no").agg(
                F.min(F.when(is_overdrawn, F.col("moved_at"))).alias("started_at"),
                F.min(F.when(~is_overdrawn, F.col("moved_at"))).alias("recovered_at"),
                F.min(F.when(is_overdrawn, F.struct("balance", "moved_at"))).alias(
                    "lowest"
                ),
            )
        )
    )
    return periods.rows.where(F.col("started_at").isNotNull()).select(
        *BALANCE_KEYS,
        "started_at",
        "recovered_at",
        F.col("lowest.balance").alias("lowest_balance"),
        F.col("lowest.moved_at").alias("lowest_at"),
    )


def build_period_statements(requests: DataFrame, journal: DataFrame) -> DataFrame:
    """Compute opening balance, inflow, outflow and closing balance per request and currency.

    Running totals are snapshotted at each distinct period boundary of an account, and a statement
    is the difference between two snapshots. This avoids joining requests to individual movements.
    """
    amount = WideDecimal.of("amount")
    is_inflow = F.col("amount") > 0
    flows = {
        "net": amount,
        "in": amount.where(is_inflow),
        "out": amount.where(~is_inflow),
    }
    daily_totals = journal.groupBy(*BALANCE_KEYS, utc_day("moved_at").alias("day")).agg(
        *(
            column
            for name, flow in flows.items()
            for column in flow.summed().columns(name)
        ),
        F.count("*").alias("moves"),
    )
    daily_totals = materialize(daily_totals, "daily")
    is_end = F.col("is_end")
    boundaries = (
        requests.where(F.col("start_date") <= F.col("end_date"))
        .withColumn("is_end", F.explode(F.array(F.lit(False), F.lit(True))))
        .select(
            "request_id",
            "account_id",
            "is_end",
            F.when(is_end, F.col("end_date"))
            .otherwise(F.date_sub("start_date", 1))
            .alias("day"),
        )
    )
    snapshot_keys = (
        boundaries.select("account_id", "day", F.lit(True).alias("is_reading"))
        .distinct()
        .join(daily_totals.select(*BALANCE_KEYS).distinct(), "account_id")
    )
    window = _cumulative_daily_window("day", "is_reading")
    running_totals = [
        column
        for name in flows
        for column in WideDecimal.named(name).summed(window).columns(name)
    ]
    running_totals.append(F.sum("moves").over(window).alias("moves"))
    snapshots = (
        daily_totals.withColumn("is_reading", F.lit(False))
        .unionByName(snapshot_keys, allowMissingColumns=True)
        .select(*BALANCE_KEYS, "day", "is_reading", *running_totals)
        .where(F.col("is_reading") & F.col("moves").isNotNull())
    )
    metrics = {
        "opening_balance": WideDecimal.named("net").where(~is_end),
        "inflow": WideDecimal.named("in").negated_unless(is_end),
        "outflow": WideDecimal.named("out").negated_unless(~is_end),
        "closing_balance": WideDecimal.named("net").where(is_end),
    }
    signed_count = F.when(is_end, F.col("moves")).otherwise(-F.col("moves"))
    return (
        boundaries.join(snapshots, ["account_id", "day"])
        .groupBy("request_id", *BALANCE_KEYS)
        .agg(
            *(
                metric.summed().narrowed().alias(name)
                for name, metric in metrics.items()
            ),
            F.sum(signed_count).alias("movement_count"),
        )
    )
