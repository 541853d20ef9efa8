"""Sketches and samples for profiling exports and selecting records for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.times import utc_month
from marginbook.operators.fills import pair_of, get_valid_trades
from marginbook.operators.positions import BLOCK_KEYS
from marginbook.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000


def estimate_active_accounts(fills: DataFrame) -> DataFrame:
    """Estimate the number of distinct accounts trading each pair per month, per year and overall.

    Only monthly HyperLogLog sketches are built from the fills. The yearly and overall estimates
    are unions of those sketches.
    """
    month = F.col("month").cast("string")
    periods = F.array(F.left(month, F.lit(7)), F.left(month, F.lit(4)), F.lit("ALL"))
    return (
        get_valid_trades(fills)
        .groupBy("pair", utc_month("filled_at").alias("month"))
        .agg(F.hll_sketch_agg("account_id", _HLL_PRECISION).alias("accounts"))
        .withColumn("period_name", F.explode(periods))
        .groupBy("pair", "period_name")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("account_estimate")
        )
    )


def estimate_loan_quantiles(
    blocks: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate loan principal percentiles per currency, as a baseline for spotting incorrect loans."""
    quantiles = [percentile / 100 for percentile in percentiles]
    principal = F.col("principal").cast("double")
    return (
        blocks.groupBy("currency")
        .agg(
            F.count("*").alias("loan_count"),
            F.percentile_approx(principal, quantiles, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("place", "principal_estimate"))
        .withColumn("percentile_no", F.lit(list(percentiles))[F.col("place")])
        .select("currency", "percentile_no", "loan_count", "principal_estimate")
    )


def find_heavy_hitter_positions(
    fills: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the positions (account and pair) with at least ``min_share`` of all fills.

    Counts come from a fixed-size frequent-items sketch. Its error stays below a quarter of
    ``min_share``, so there are no false negatives and no position below half of it is reported.
    """
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    position_key = F.concat_ws(" ", "account_id", pair_of("market"))
    account_id = F.substring_index("item", " ", 1)
    return (
        fills.select("account_id", "fill_id", "market")
        .dropna()
        .distinct()
        .agg(
            F.count("*").alias("total_fills"),
            F.call_function(
                "approx_top_k", position_key, F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
        )
        .select("total_fills", F.inline("top"))
        .where(F.col("count") >= 0.75 * min_share * F.col("total_fills"))
        .select(
            account_id.cast("long").alias("account_id"),
            F.substr("item", F.length(account_id) + 2).alias("pair"),
            F.col("count").alias("fill_estimate"),
            "total_fills",
        )
    )


def sample_blocks_stratified(
    blocks: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample blocks stratified by pair and side, deterministically for a given input and seed.

    The blocks with the lowest hashes are selected, and each task shuffles only its local lowest.
    """
    stratum_keys = ["pair", "open_side"]
    columns = (*BLOCK_KEYS, "open_side", "first_fill_id", "fill_count")
    blocks = materialize(blocks.select(*columns), "blocks")
    sample_hash = F.xxhash64(F.lit(seed), "account_id", "first_fill_id")
    window = Window.partitionBy(*stratum_keys).orderBy(
        sample_hash, "account_id", "block_no"
    )
    stratum_sizes = blocks.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        blocks.withColumn("draw", F.row_number().over(window))
        .where(F.col("draw") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(*columns, "stratum_size")
    )
