"""Estimate the exchange's fee rates to impute fees missing from the exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.times import is_before
from marginbook.operators.fills import deduplicate_fills, get_valid_trades
from marginbook.operators.hot_keys import detect_hot_accounts
from marginbook.storage.scratch import materialize

_FEE_RATE_KEYS = ("account_id", "is_maker")


def predict_fees(fills: DataFrame, cutoff_date: date) -> DataFrame:
    """Return a ``predicted_fee`` for each valid fill with no fee or dated on or after the cutoff.

    A fee is a rate times the notional, and the rate depends on the account's tier and on whether
    the fill was maker or taker. Each rate is estimated as the notional-weighted median over the
    pre-cutoff fills with a fee, which minimizes absolute error. An account without such fills
    falls back to the global rate. Actual fees are kept in ``fee`` alongside the prediction.
    """
    # If liquidity is missing, treat limit orders as maker, since they usually rest in the book.
    is_maker = F.coalesce(
        F.upper("liquidity") == "MAKER", F.upper("order_type") == "LIMIT", F.lit(False)
    )
    trades = get_valid_trades(fills).withColumn("is_maker", is_maker)
    hot_keys = detect_hot_accounts(fills)
    is_training = F.col("fee").isNotNull() & is_before("filled_at", cutoff_date)
    notional = F.abs("total")
    rate = _round_to_three_sig_figs(
        F.col("fee").cast("double") / notional.cast("double")
    )
    observed_rates = (
        deduplicate_fills(trades.where(is_training), "is_maker", hot=hot_keys)
        .groupBy(*_FEE_RATE_KEYS, rate.alias("rate"))
        .agg(F.sum(notional).alias("weight"))
    )
    observed_rates = materialize(observed_rates, "rates")
    # Collects at most two rows: the maker rate and the taker rate.
    global_rates = dict(
        _compute_weighted_median_rates(observed_rates, ["is_maker"]).collect()
    )
    fallback_rate = next(iter(global_rates.values()), 0.0)
    global_rate = F.when(
        F.col("is_maker"), global_rates.get(True, fallback_rate)
    ).otherwise(global_rates.get(False, fallback_rate))
    fills_to_predict = deduplicate_fills(
        trades.where(~is_training), "is_maker", hot=hot_keys
    )
    account_rates = _compute_weighted_median_rates(observed_rates, _FEE_RATE_KEYS)
    predicted_fee = F.coalesce("rate", global_rate) * notional.cast("double")
    return hot_keys.attach(
        fills_to_predict, account_rates, _FEE_RATE_KEYS, "left"
    ).select("account_id", "fill_id", "fee", predicted_fee.alias("predicted_fee"))


def _round_to_three_sig_figs(rate: Column) -> Column:
    """Round to three significant figures to bound the number of distinct rates."""
    unit = F.pow(10.0, F.floor(F.log10(F.abs(rate))) - 2)
    return F.when(rate == 0, 0.0).otherwise(F.rint(rate / unit) * unit)


def _compute_weighted_median_rates(
    observed_rates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    cumulative_weight = F.sum("weight").over(window.orderBy("rate"))
    return (
        observed_rates.groupBy(*keys, "rate")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "is_past_half", cumulative_weight * 2 >= F.sum("weight").over(window)
        )
        .groupBy(*keys)
        .agg(F.min_by("rate", F.struct(~F.col("is_past_half"), "rate")).alias("rate"))
    )
