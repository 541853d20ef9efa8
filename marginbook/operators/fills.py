"""Validate, normalize and deduplicate raw fills, and derive their ledger values."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marginbook.functions.columns import evaluate_once, reusable
from marginbook.functions.money import PRICE_TYPE, SIZE_TYPE, negate
from marginbook.functions.times import MINUTE, floor_time, read_time
from marginbook.operators.hot_keys import HotKeys

QUOTE_CURRENCY = "USDC"
BUY, SELL = "Buy", "Sell"

FILL_KEYS = ("account_id", "fill_id")
FILL_COLUMNS = (*FILL_KEYS, "created_at", "market", "side", "fill_size", "price", "fee")


@reusable
def pair_of(market: Column | str) -> Column:
    """Convert ``ABC-USD`` to ``ABC-USDC``, since markets are quoted in USD but settle in USDC."""
    return F.concat(market, F.lit("C"))


@reusable
def base_asset(pair: Column | str) -> Column:
    """Extract ``ABC`` from ``ABC-USDC``. The suffix is removed by length and is not validated."""
    return F.left(pair, F.length(pair) - len(f"-{QUOTE_CURRENCY}"))


def side_name(is_buy: Column) -> Column:
    return F.when(is_buy, BUY).otherwise(SELL)


@reusable
def fill_problems() -> Mapping[str, Column]:
    """Return the conditions that exclude a raw fill from positions and loans, in reporting order."""
    return {
        "bad_time": read_time("created_at").isNull(),
        "no_market": F.col("market").isNull(),
        "bad_side": F.col("side").isNull() | ~_has_side(BUY, SELL),
        "bad_size": F.col("fill_size").isNull() | (F.col("fill_size") <= 0),
        "bad_price": F.col("price").isNull() | (F.col("price") <= 0),
    }


@reusable
def unusable_reason() -> Column:
    """Return the first validation failure of a raw fill, or null if the fill is valid."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in fill_problems().items())
    )


def unusable_fills(fills: DataFrame) -> DataFrame:
    """Return the distinct raw fills excluded from positions, with a ``reason`` column added."""
    return (
        fills.withColumn("reason", unusable_reason())
        .where("reason IS NOT NULL")
        .distinct()
    )


def normalize_trades(fills: DataFrame) -> DataFrame:
    """Add the exact timestamp ``filled_at``, ``pair``, normalized ``side`` and signed ``amount``."""
    return _with_fill_timestamp(fills).withColumns(_normalized_trade_columns())


def get_valid_trades(fills: DataFrame) -> DataFrame:
    """Return the valid fills, normalized as in ``normalize_trades``. Duplicates are not removed."""
    return (
        _with_fill_timestamp(fills)
        .where(_is_valid_fill())
        .withColumns(_normalized_trade_columns())
    )


def with_ledger_values(trades: DataFrame) -> DataFrame:
    """Add the derived columns of the trades ledger to normalized trades.

    Every fee is booked as a charge, so a rebate appears as a cost.
    """
    return trades.withColumns(_ledger_columns())


def deduplicate_fills(
    trades: DataFrame, *extra_columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return one row per fill, with its ledger values and any ``extra_columns``.

    If ``hot`` is given, each non-hot account ends up in a single partition, so per-account
    aggregations do not need to shuffle the fills again.
    """
    value_columns = (
        "pair",
        "side",
        "filled_at",
        "amount",
        "price",
        "fee",
        *extra_columns,
    )
    projected = trades.select(*FILL_KEYS, *value_columns)
    # Duplicates are identical in every column. Including the string columns in the grouping key
    # keeps this a hash aggregate and still allows the other columns to be pruned.
    string_columns = [
        field.name
        for field in projected.schema
        if isinstance(field.dataType, StringType)
    ]
    subsets = [projected]
    if hot is not None:
        subsets = [
            hot.sized(
                projected.where(~hot.matches).repartition(*hot.columns), *hot.columns
            )
        ]
    if hot:
        subsets.append(hot.sized(projected.where(hot.matches), *FILL_KEYS))
    deduplicated = (
        subset.dropDuplicates([*FILL_KEYS, *string_columns]) for subset in subsets
    )
    return with_ledger_values(reduce(DataFrame.union, deduplicated))


def _with_fill_timestamp(fills: DataFrame) -> DataFrame:
    return fills.withColumn("filled_at", evaluate_once(read_time("created_at")))


@reusable
def _is_valid_fill() -> Column:
    failure_conditions = {**fill_problems(), "bad_time": F.col("filled_at").isNull()}
    return ~reduce(operator.or_, failure_conditions.values())


@reusable
def _has_side(*sides: str) -> Column:
    """Check whether ``side`` matches one of the given values, ignoring case.

    Listing every case variant is cheaper than case-folding each row, and lets the predicate be
    pushed down to the Parquet scan.
    """
    variants_by_side = (
        product(*zip(side.lower(), side.upper(), strict=True)) for side in sides
    )
    return F.col("side").isin(
        ["".join(chars) for variants in variants_by_side for chars in variants]
    )


@reusable
def _normalized_trade_columns() -> Mapping[str, Column]:
    capitalized = F.concat(
        F.upper(F.left("side", F.lit(1))), F.lower(F.substr("side", F.lit(2)))
    )
    side = (
        F.when(_has_side(BUY), BUY).when(_has_side(SELL), SELL).otherwise(capitalized)
    )
    size = F.col("fill_size").cast(SIZE_TYPE)
    return {
        "pair": pair_of("market"),
        "side": side,
        "amount": F.when(side == SELL, -size).otherwise(size),
        "price": F.col("price").cast(PRICE_TYPE),
    }


@reusable
def _ledger_columns() -> Mapping[str, Column]:
    return {
        "ledger_date": floor_time("filled_at", MINUTE),
        "total": F.col("amount") * F.col("price"),
        "fee_amount": F.when(F.col("fee") > 0, negate("fee")).otherwise(F.col("fee")),
        "fee_currency": F.lit(QUOTE_CURRENCY),
    }
