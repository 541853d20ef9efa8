"""Tax lot matching between bought and sold units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import QUANTITY_TYPE, SIZE_TYPE, subtract, sum_or_zero
from marginbook.functions.times import utc_day, utc_year
from marginbook.operators.ordered import Last, OrderedGroups, Total
from marginbook.operators.positions import POSITION_KEYS, Positions


def lot_fill_struct(*extra_cols: Column | str) -> Column:
    """Return a struct of the fill columns needed for either side of a lot match."""
    return F.struct("fill_id", "ledger_date", "price", *extra_cols)


def compute_lot_gains(matches: DataFrame) -> DataFrame:
    """Compute cost, proceeds, gain and dates from each match's ``buy``, ``sell`` and ``quantity``."""
    is_short = F.col("sell.fill_id") < F.col("buy.fill_id")
    bought_at = F.col("buy.ledger_date")
    sold_at = F.col("sell.ledger_date")
    quantity = F.col("quantity").cast(SIZE_TYPE)
    return matches.select(
        *POSITION_KEYS,
        F.col("buy.fill_id").alias("buy_fill_id"),
        F.col("sell.fill_id").alias("sell_fill_id"),
        is_short.alias("is_short"),
        F.when(is_short, sold_at).otherwise(bought_at).alias("opened_at"),
        F.when(is_short, bought_at).otherwise(sold_at).alias("closed_at"),
        quantity.cast(QUANTITY_TYPE).alias("quantity"),
        (quantity * F.col("buy.price")).alias("cost"),
        (quantity * F.col("sell.price")).alias("proceeds"),
    ).withColumn("gain", subtract("proceeds", "cost"))


def compute_fifo_gains(positions: Positions) -> DataFrame:
    """Compute realized gains using FIFO, matching the n-th unit bought with the n-th unit sold.

    Each fill covers an interval of the cumulative quantity bought or sold. Every match begins at
    the start of one of these intervals, so a single sorted pass over the starts finds all matches
    without joining buys to sells.
    """
    is_buy = _is_buy()
    fill = lot_fill_struct("units_end")
    matches = (
        _with_cumulative_units(positions)
        .with_columns(units_start=F.col("units_end") - F.abs("amount"))
        .regroup(POSITION_KEYS, ["units_start", "fill_id"])
        .running(buy=Last(F.when(is_buy, fill)), sell=Last(F.when(~is_buy, fill)))
        .rows.dropna(subset=["buy", "sell"])
        .withColumn(
            "quantity",
            F.least("buy.units_end", "sell.units_end") - F.col("units_start"),
        )
    )
    return compute_lot_gains(matches.where(F.col("quantity") > 0))


def find_open_lots(positions: Positions) -> DataFrame:
    """Return the long and short lots unmatched by ``compute_fifo_gains``, with their cost basis."""
    opposite_side_total = F.when(_is_buy(), F.col("sold")).otherwise(F.col("bought"))
    unmatched_units = F.least(
        F.abs("amount"), F.col("units_end") - F.zeroifnull(opposite_side_total)
    )
    quantity = F.col("quantity").cast(SIZE_TYPE)
    return (
        _with_cumulative_units(positions)
        .overall(**_unit_totals_by_side())
        .rows.withColumn("quantity", F.greatest(unmatched_units, F.lit(0)))
        .where(F.col("quantity") > 0)
        .select(
            *POSITION_KEYS,
            "fill_id",
            (~_is_buy()).alias("is_short"),
            F.col("ledger_date").alias("opened_at"),
            quantity.cast(QUANTITY_TYPE).alias("quantity"),
            "price",
            (quantity * F.col("price")).alias("basis"),
        )
    )


def summarize_gains_by_term(lots: DataFrame, threshold_months: int = 12) -> DataFrame:
    """Aggregate matched lots by account, closing year and holding term (short or long).

    A lot is long-term if it was bought and held for more than ``threshold_months`` calendar months.
    Short sales are always short-term because the asset was never held.
    """
    exceeds_threshold = utc_day("closed_at") > F.add_months(
        utc_day("opened_at"), threshold_months
    )
    term = F.when(exceeds_threshold & ~F.col("is_short"), "long").otherwise("short")
    year = utc_year("closed_at")
    return lots.groupBy("account_id", year.alias("tax_year"), term.alias("term")).agg(
        F.count("*").alias("lot_count"),
        *(sum_or_zero(name).alias(name) for name in ("cost", "proceeds", "gain")),
    )


def _is_buy() -> Column:
    return F.col("amount") > 0


def _unit_totals_by_side() -> dict[str, Total]:
    size = F.abs("amount")
    return {
        "bought": Total(F.when(_is_buy(), size)),
        "sold": Total(F.when(~_is_buy(), size)),
    }


def _with_cumulative_units(positions: Positions) -> OrderedGroups:
    """Add ``units_end``, the cumulative quantity on each trade's side, including that trade."""
    units_end = F.when(_is_buy(), F.col("bought")).otherwise(F.col("sold"))
    return positions.trades.running(**_unit_totals_by_side()).with_columns(
        units_end=units_end
    )
