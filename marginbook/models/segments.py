"""Segment accounts by trading behavior using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import add
from marginbook.models.training import (
    holding_minutes,
    standardize_columns,
    steady,
    build_training_set,
)
from marginbook.session import run_concurrently
from marginbook.storage.scratch import materialize

TRADING_FEATURES = ("log_fills", "log_notional", "log_minutes")

_SEEDS = (1, 2, 3)


def build_trading_features(blocks: DataFrame) -> DataFrame:
    """Return log fill count, mean notional and mean holding time per account with a closed block."""
    fill_count = F.sum("fill_count")
    return (
        blocks.groupBy("account_id")
        .agg(
            F.log1p(fill_count).alias("log_fills"),
            F.log1p(F.sum(add("cost", "proceeds")).cast("double") / fill_count).alias(
                "log_notional"
            ),
            F.log1p(F.avg(F.when(~F.col("is_open"), holding_minutes()))).alias(
                "log_minutes"
            ),
        )
        .dropna(subset="log_minutes")
    )


def cluster_traders(blocks: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a ``segment`` to ``build_trading_features``, numbered from least to most active.

    K-means runs with several seeds and the lowest-cost model is kept, since a single run can
    converge to a poor local optimum.
    """
    features_df = materialize(build_trading_features(blocks), "habits")
    row_count, features = standardize_columns(features_df, TRADING_FEATURES)
    if row_count < 2:
        return features_df.withColumn("segment", F.lit(0))
    training_set = build_training_set(features_df, row_count, ["account_id"], features)
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=60, tol=5e-3) for seed in _SEEDS
    )
    models = run_concurrently(
        blocks.sparkSession,
        (partial(kmeans.fit, training_set) for kmeans in estimators),
    )
    best_model = min(
        models, key=lambda model: steady(model.summary.trainingCost / row_count)
    )
    distances = F.array(
        *(
            sum(
                (feature - steady(coord)) ** 2
                for feature, coord in zip(features, centroid, strict=True)
            )
            for centroid in sorted(map(tuple, best_model.clusterCenters()))
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return features_df.withColumn("segment", nearest_cluster.cast("int"))
