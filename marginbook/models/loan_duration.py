"""Predict, when a block opens, whether its loan will last at least a day."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.times import DAY, is_before, shift
from marginbook.models.training import holding_minutes, steady, build_training_set
from marginbook.operators.ordered import Count, OrderedGroups, Total
from marginbook.operators.positions import BLOCK_KEYS, Positions, summarize_blocks
from marginbook.storage.scratch import materialize


def predict_long_duration_loans(positions: Positions, cutoff_date: date) -> DataFrame:
    """Return the ``probability`` of lasting a day for each closed block from the cutoff onward.

    A logistic regression is trained on the blocks that start and end before the cutoff, and scores
    those that start on or after it. Features use only a block's first fill and the holding times
    of the blocks that the account had closed by then.
    """
    block_openings = materialize(
        _join_account_history(positions, cutoff_date), "openings"
    )
    train_df = block_openings.where("is_learned_from")
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("lasted_a_day")
    ).first()
    if 0 < positive_count < row_count:
        label = F.col("lasted_a_day").cast("double").alias("label")
        features = _build_features()
        training_set = build_training_set(
            train_df, row_count, BLOCK_KEYS, features, label
        )
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(
            training_set
        )
        terms = zip(features, map(steady, model.coefficients), strict=True)
        log_odds = steady(model.intercept) + sum(
            feature * weight for feature, weight in terms
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((positive_count + 1) / (row_count + 2))
    return block_openings.where(~is_before("start_ts", cutoff_date)).select(
        *BLOCK_KEYS, "start_ts", "lasted_a_day", probability.alias("probability")
    )


def _build_features() -> list[Column]:
    closed_count = F.col("closed")
    long_duration_count = F.col("long_ones")
    # Equals 1 for an account with no history, where the fill's notional is the only signal.
    cold_start_weight = 1 / (1 + closed_count)
    log_notional = F.log1p("notional")
    return [
        F.log((long_duration_count + 0.5) / (closed_count - long_duration_count + 0.5)),
        F.zeroifnull("log_minutes").cast("double") / (closed_count + 0.5),
        F.log1p(closed_count),
        cold_start_weight,
        log_notional,
        log_notional * cold_start_weight,
    ]


def _join_account_history(positions: Positions, cutoff_date: date) -> DataFrame:
    """Return each closed block with its account's history as of the block's first fill."""
    first_notional = (
        F.abs(F.min_by("total", "fill_id")).cast("double").alias("notional")
    )
    is_close = F.col("is_close")
    is_training = F.col("is_learned_from")
    events = (
        positions.by_block.map(lambda df: summarize_blocks(df, first_notional))
        .rows.where(~F.col("is_open"))
        .withColumn("is_close", F.explode(F.array(F.lit(False), F.lit(True))))
        .select(
            *BLOCK_KEYS,
            "start_ts",
            "notional",
            "is_close",
            F.when(is_close, F.col("last_fill_id"))
            .otherwise(F.col("first_fill_id"))
            .alias("at"),
            (F.col("end_ts") >= shift("start_ts", DAY)).alias("lasted_a_day"),
            F.log1p(holding_minutes()).cast("decimal(12,6)").alias("held"),
            is_before(F.greatest("start_ts", "end_ts"), cutoff_date).alias(
                "is_learned_from"
            ),
        )
    )

    def build_history_aggs(condition: Column) -> dict[str, Total]:
        return {
            "closed": Count(condition),
            "long_ones": Count(condition & F.col("lasted_a_day")),
            "log_minutes": Total(F.when(condition, F.col("held"))),
        }

    # Timestamps can be out of order, so limit training history to training blocks to avoid leakage.
    full_aggs = build_history_aggs(is_close)
    train_aggs = build_history_aggs(is_close & is_training)
    return (
        OrderedGroups.of(events, ["account_id"], ["at", "is_close"], positions.hot)
        .preceding(
            **full_aggs, **{f"early_{name}": agg for name, agg in train_aggs.items()}
        )
        .rows.where(~is_close)
        .withColumns(
            {
                name: F.when(is_training, F.col(f"early_{name}")).otherwise(F.col(name))
                for name in full_aggs
            }
        )
        .select(
            *BLOCK_KEYS,
            "start_ts",
            "lasted_a_day",
            "is_learned_from",
            "notional",
            *full_aggs,
        )
    )
