"""Daily trading views: compacted ledgers, positions, prices and mark-to-market valuations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import (
    POSITION_TYPE,
    QUANTITY_TYPE,
    round_half_even,
    sum_or_zero,
    notional_value,
)
from marginbook.functions.times import Period, is_before, read_time, utc_day
from marginbook.operators import ledgers
from marginbook.operators.fills import (
    QUOTE_CURRENCY,
    deduplicate_fills,
    get_valid_trades,
)
from marginbook.operators.hot_keys import HotKeys, detect_hot_accounts
from marginbook.operators.ordered import as_of_join
from marginbook.operators.positions import POSITION_KEYS
from marginbook.session import task_slots
from marginbook.storage.scratch import materialize


def _ratio(numerator: str, denominator: str) -> Column:
    return F.col(numerator).cast("double") / F.col(denominator).cast("double")


def _trade_time_sort_key() -> Column:
    """Return a struct that orders trades by exact time, then by fill ID, and includes the price."""
    return F.struct("filled_at", "fill_id", "price")


def compact_trades(fills: DataFrame) -> DataFrame:
    """Aggregate the trades ledger to one row per day, pair and side, for tools with row limits."""
    hot_accounts = detect_hot_accounts(fills)
    group_keys = (*POSITION_KEYS, "side", "trade_day")
    trades = deduplicate_fills(get_valid_trades(fills), hot=hot_accounts).withColumn(
        "trade_day", utc_day("filled_at")
    )
    return (
        (hot_accounts.sized(trades, *group_keys) if hot_accounts else trades)
        .groupBy(*group_keys)
        .agg(
            F.min("ledger_date").alias("ledger_date"),
            F.count("*").alias("fill_count"),
            sum_or_zero("amount", QUANTITY_TYPE).alias("amount"),
            sum_or_zero("total").alias("total"),
            sum_or_zero("fee_amount").alias("fee_amount"),
        )
        .withColumn("average_price", _ratio("total", "amount"))
    )


def compute_daily_prices(fills: DataFrame) -> DataFrame:
    """Compute each pair's daily open, high, low, close and average price across all accounts."""
    return (
        deduplicate_fills(get_valid_trades(fills))
        .groupBy("pair", utc_day("filled_at").alias("trade_day"))
        .agg(
            F.min(_trade_time_sort_key())["price"].alias("first_price"),
            F.max(_trade_time_sort_key())["price"].alias("last_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            sum_or_zero(F.abs("amount"), QUANTITY_TYPE).alias("volume"),
            sum_or_zero(F.abs("amount") * F.col("price")).alias("notional"),
            _ratio("notional", "volume").alias("average_price"),
            F.count("*").alias("fill_count"),
        )
    )


def mark_positions_to_market(fills: DataFrame, cutoff_date: date) -> DataFrame:
    """Value positions open at the start of the cutoff date at their pair's last price across accounts."""
    salt = F.pmod(
        F.xxhash64("account_id"), F.lit(task_slots(fills.sparkSession))
    ).alias("salt")
    trades = get_valid_trades(fills).where(is_before("filled_at", cutoff_date))
    positions = (
        deduplicate_fills(trades, hot=detect_hot_accounts(fills))
        .groupBy(*POSITION_KEYS, salt)
        .agg(
            round_half_even(F.sum("amount"), POSITION_TYPE).alias("net_position"),
            F.max("ledger_date").alias("last_fill_at"),
            F.max(_trade_time_sort_key()).alias("latest"),
        )
    )
    positions = materialize(positions, "positions")
    # A few pairs account for most positions, so replicate each price per salt to avoid join skew.
    mark_prices = (
        positions.groupBy("pair", "salt")
        .agg(F.max("latest").alias("latest"))
        .withColumn(
            "mark_price", F.max("latest").over(Window.partitionBy("pair"))["price"]
        )
    )
    open_positions = positions.where(F.col("net_position") != 0)
    return open_positions.join(mark_prices, ["pair", "salt"]).select(
        *POSITION_KEYS,
        "net_position",
        "last_fill_at",
        "mark_price",
        notional_value("net_position", "mark_price").alias("market_value"),
    )


def compute_daily_positions(fills: DataFrame, period: Period) -> DataFrame:
    """Return end-of-day open positions for each day of the period, including days without fills."""
    first_day = F.lit(period.start)
    last_day = F.lit(period.end)
    trade_day = utc_day("filled_at")
    # Earlier fills are aggregated into the first day, so the window has at most one row per day.
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("changed_on")
    position_intervals = (
        deduplicate_fills(
            get_valid_trades(fills).where(trade_day <= last_day),
            hot=detect_hot_accounts(fills),
        )
        .groupBy(*POSITION_KEYS, F.greatest(trade_day, first_day).alias("changed_on"))
        .agg(
            F.sum("amount").alias("change"),
            F.count_if(trade_day >= first_day).alias("fills"),
        )
        .withColumns(
            {
                "net_position": round_half_even(
                    F.sum("change").over(position_window), POSITION_TYPE
                ),
                "until": F.coalesce(
                    F.date_sub(F.lead("changed_on").over(position_window), 1), last_day
                ),
            }
        )
        .where(F.col("net_position") != 0)
    )
    fill_count = F.when(
        F.col("report_day") == F.col("changed_on"), F.col("fills")
    ).otherwise(0)
    return position_intervals.withColumn(
        "report_day", F.explode(F.sequence("changed_on", "until"))
    ).select(
        *POSITION_KEYS, "report_day", "net_position", fill_count.alias("fill_count")
    )


def compare_swap_rates(transfers: DataFrame, fills: DataFrame) -> DataFrame:
    """Compare each deposit swap's implied rate with its asset's last trade price before the swap."""
    swaps = (
        ledgers.deposit_swaps(transfers)
        .where(F.col("received_currency") == QUOTE_CURRENCY)
        .where((F.col("sent_amount") > 0) & (F.col("received_amount") > 0))
        .select(
            "account_id",
            F.col("transfer_id").alias("tie"),
            read_time("swap_date").alias("at"),
            "sent_currency",
            _ratio("received_amount", "sent_amount").alias("implied_price"),
            F.concat("sent_currency", F.lit("-USD")).alias("market"),
        )
        .dropna(subset=["at", "market"])
    )
    prices = get_valid_trades(fills).select(
        "market",
        F.col("filled_at").alias("at"),
        F.col("fill_id").alias("tie"),
        F.struct("price", "filled_at").alias("mark"),
    )
    return as_of_join(
        swaps, prices.distinct(), ["market"], "at", HotKeys.find(fills, "market")
    ).select(
        "account_id",
        F.col("tie").alias("transfer_id"),
        F.col("at").alias("swapped_at"),
        "sent_currency",
        "implied_price",
        F.col("mark.price").alias("market_price"),
        F.col("mark.filled_at").alias("priced_at"),
        _ratio("implied_price", "mark.price").alias("price_ratio"),
    )
