"""Rank accounts by how anomalous their trading, funding and transfer activity is."""

from __future__ import annotations

import json
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import add, read_number, subtract
from marginbook.models.training import standardize_columns, steady
from marginbook.operators import ledgers
from marginbook.operators.fills import unusable_fills
from marginbook.operators.ordered import numbered
from marginbook.operators.positions import Positions
from marginbook.storage.scratch import materialize

PROFILE_METRICS = (
    "fills",
    "turnover",
    "trading_fees",
    "gains_and_losses",
    "open_positions",
    "unusable_fills",
    "funding_payments",
    "funding_volume",
    "transfers",
    "deposited",
    "withdrawn",
)

# Ridge term that keeps the correlation matrix invertible when metrics are constant or collinear.
_RIDGE = 0.05


def build_account_profiles(
    positions: Positions, funding: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return one row per account in any export, with ``log1p`` of each of ``PROFILE_METRICS``."""
    one, is_open = F.lit(1), F.col("is_open")
    activity_dfs = [
        positions.blocks.select(
            "account_id",
            F.col("fill_count").alias("fills"),
            add("cost", "proceeds").alias("turnover"),
            F.col("fees").alias("trading_fees"),
            F.when(~is_open, subtract("proceeds", "cost")).alias("gains_and_losses"),
            F.when(is_open, one).alias("open_positions"),
        ),
        unusable_fills(positions.fills).select(
            "account_id", one.alias("unusable_fills")
        ),
        funding.select(
            "account_id",
            one.alias("funding_payments"),
            read_number("payment").alias("funding_volume"),
        ),
        transfers.select(
            "account_id",
            one.alias("transfers"),
            F.when(
                ledgers.has_transfer_type(ledgers.DEPOSIT), F.col("credit_amount")
            ).alias("deposited"),
            F.when(
                ledgers.has_transfer_type(*ledgers.OUTFLOW_TYPES), F.col("debit_amount")
            ).alias("withdrawn"),
        ),
    ]
    activity = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), activity_dfs
    )
    return activity.groupBy("account_id").agg(
        *(
            F.log1p(F.zeroifnull(F.sum(F.abs(name)))).alias(name)
            for name in PROFILE_METRICS
        )
    )


def score_account_anomalies(
    positions: Positions, funding: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return each account's anomaly ``score``, 1-based ``review_rank`` and ``main_reason``.

    The score is the Mahalanobis distance from the mean profile. It accounts for correlations
    between metrics, so heavy trading without deposits scores higher than a large, consistent
    account. The reason is the metric with the largest absolute standardized residual, given the
    account's other metrics.
    """
    profiles = materialize(
        build_account_profiles(positions, funding, transfers), "profiles"
    )
    _, scaled_metrics = standardize_columns(profiles, PROFILE_METRICS)
    profiles = profiles.select("account_id", F.array(*scaled_metrics).alias("profile"))
    precision = np.linalg.inv(
        _compute_correlation_matrix(profiles) + _RIDGE * np.eye(len(PROFILE_METRICS))
    )
    weighted_profile = F.transform(
        _array_literal(precision), lambda weights: _dot_product(weights, "profile")
    )
    scales = _array_literal(np.sqrt(precision.diagonal()))
    residuals = F.zip_with("pulls", scales, lambda value, scale: value / scale)
    is_high = F.array_max("surprises") > -F.array_min("surprises")
    top_residual = F.when(is_high, F.array_max("surprises")).otherwise(
        F.array_min("surprises")
    )
    top_metric = F.lit(list(PROFILE_METRICS))[
        F.array_position("surprises", top_residual) - 1
    ]
    scored = (
        profiles.withColumn("pulls", weighted_profile)
        .withColumn("surprises", residuals)
        .select(
            "account_id",
            F.round(F.sqrt(F.abs(_dot_product("pulls", "profile"))), 6).alias("score"),
            F.concat(F.when(is_high, "high ").otherwise("low "), top_metric).alias(
                "main_reason"
            ),
        )
    )
    ranked = numbered(scored, [F.desc("score"), F.asc("account_id")], "review_rank")
    return ranked.select("account_id", "score", "review_rank", "main_reason")


def _compute_correlation_matrix(profiles: DataFrame) -> np.ndarray:
    """Compute correlations as the mean pairwise products of the standardized metrics."""
    num_metrics = len(PROFILE_METRICS)
    index_pairs = product(range(num_metrics), repeat=2)
    means = profiles.selectExpr(
        *(f"avg(profile[{i}] * profile[{j}])" for i, j in index_pairs)
    ).first()
    return np.reshape([steady(mean or 0) for mean in means], (num_metrics, num_metrics))


def _array_literal(values: np.ndarray) -> Column:
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), schema)


def _dot_product(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
