"""Jobs that train and apply machine learning models on the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.times import Period
from marginbook.models import anomalies, fees, loan_duration, segments
from marginbook.operators.positions import Positions
from marginbook.queries.common import TAX_YEAR, read_exports, read_positions
from marginbook.sources.tables import read_table


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments that separate frequent traders from long-term holders."""
    return segments.cluster_traders(read_positions(spark, data_dir).blocks)


def long_loan_model(
    spark: SparkSession, data_dir: str, period: Period = TAX_YEAR
) -> DataFrame:
    """Predict the probability that each loan opened after the period lasts at least a day."""
    return loan_duration.predict_long_duration_loans(
        read_positions(spark, data_dir), period.next_day
    )


def missing_fee_model(
    spark: SparkSession, data_dir: str, period: Period = TAX_YEAR
) -> DataFrame:
    """Predict fees for fills that are missing a fee or occur after the period."""
    return fees.predict_fees(read_table(spark, data_dir, "fills"), period.next_day)


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by anomaly score to prioritize ledger review."""
    transfers, funding, fills = read_exports(spark, data_dir)
    return anomalies.score_account_anomalies(Positions(fills), funding, transfers)
