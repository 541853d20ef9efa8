"""Test held-out model accuracy on the sample tables, plus small and edge-case inputs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marginbook.models import anomalies, fees, loan_duration, segments
from marginbook.operators.positions import Positions
from marginbook.queries import predictions
from marginbook.queries.common import read_exports
from marginbook.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    fill,
    records,
    run_sql_query,
    table,
    format_rows,
    write_tables,
)

NEW_YEAR = date(2024, 1, 1)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(records(df))


def test_clusters_are_compact_and_deterministic(spark, data_root):
    data_dir = data_root / "sf0.01"
    result = (
        to_pandas(predictions.trader_segments(spark, data_dir))
        .set_index("account_id")
        .sort_index()
    )

    blocks = pd.DataFrame(run_sql_query("blocks", data_dir))
    blocks["minutes"] = ((blocks.end_ts - blocks.start_ts) / timedelta(minutes=1)).clip(
        lower=0
    )
    blocks["notional"] = (blocks.cost + blocks.proceeds).astype(float)
    totals = blocks.groupby("account_id")[["fill_count", "notional"]].sum()
    mean_minutes = blocks[~blocks.is_open].groupby("account_id").minutes.mean()
    raw_features = pd.concat(
        [totals.fill_count, totals.notional / totals.fill_count, mean_minutes], axis=1
    )
    features = result[list(segments.TRADING_FEATURES)].to_numpy()
    assert features == pytest.approx(np.log1p(raw_features.dropna().to_numpy()))

    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()

    repartitioned = Positions(
        read_table(spark, data_dir, "fills").repartition(3, "price")
    )
    rerun = (
        to_pandas(segments.cluster_traders(repartitioned.blocks))
        .set_index("account_id")
        .sort_index()
    )
    assert rerun.segment.equals(result.segment)


@pytest.mark.parametrize("accounts", [1, 3])
def test_identical_accounts_share_a_segment(spark, accounts):
    rows = [fill(i, (-1) ** i, account_id=i // 2) for i in range(2 * accounts)]
    segments_df = segments.cluster_traders(
        Positions(table(spark, "fills", rows)).blocks
    )
    assert format_rows(segments_df, "segment") == ["0"] * accounts


def test_loan_duration_model_meets_auc_threshold(spark, data_root):
    result = to_pandas(predictions.long_loan_model(spark, data_root / "sf0.01"))
    num_long = result.lasted_a_day.sum()
    num_short = (~result.lasted_a_day).sum()
    rank_sum = result.probability.rank()[result.lasted_a_day].sum()
    assert (rank_sum - num_long * (num_long + 1) / 2) / (num_long * num_short) >= 0.85


def test_loan_predictions_cover_closed_blocks_after_cutoff(either_way, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables())
    positions = Positions(read_table(either_way, data_dir, "fills"))
    actual = records(
        loan_duration.predict_long_duration_loans(positions, date(2023, 6, 1))
    )
    assert all(0 < row.pop("probability") < 1 for row in actual)
    expected = [
        {name: block[name] for name in ("account_id", "pair", "block_no", "start_ts")}
        | {"lasted_a_day": block["end_ts"] - block["start_ts"] >= timedelta(days=1)}
        for block in run_sql_query("blocks", data_dir)
        if not block["is_open"] and block["start_ts"] >= datetime(2023, 6, 1)
    ]
    assert_same_rows(actual, expected)


def test_loan_prediction_does_not_leak_future_fills(spark):
    def fill_on(fill_id, amount, day, market="AAA-USD"):
        return fill(fill_id, amount, created_at=f"{day}T00:00:00Z", market=market)

    def predict_probability(*future_fills):
        rows = [fill_on(1, 1, "2023-01-01"), fill_on(2, -1, "2023-01-01")]
        rows += [fill_on(3, 9, "2023-02-01"), fill_on(4, -9, "2023-03-01")]
        rows += [
            fill_on(5, 1, "2024-01-01", "BBB-USD"),
            fill_on(6, 2, "2024-01-01"),
            *future_fills,
        ]
        positions = Positions(table(spark, "fills", rows))
        predictions_df = loan_duration.predict_long_duration_loans(positions, NEW_YEAR)
        return predictions_df.where("pair = 'AAA-USDC'").first().probability

    short_loan_prob = predict_probability(
        fill_on(7, -1, "2024-01-01", "BBB-USD"), fill_on(8, -2, "2024-01-01")
    )
    long_loan_prob = predict_probability(
        fill_on(7, -1, "2024-05-01", "BBB-USD"),
        fill_on(8, 5, "2024-05-01"),
        fill_on(9, -7, "2024-06-01"),
    )
    assert short_loan_prob == long_loan_prob


def test_fee_model_beats_flat_rate_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    trades = pd.DataFrame(run_sql_query("usable_fills", data_dir)).set_index("fill_id")
    notional = trades.total.astype(float).abs()
    fee = trades.fee.astype(float)
    is_train = fee.notna() & (trades.filled_at < datetime(2024, 1, 1))
    result = to_pandas(predictions.missing_fee_model(spark, data_dir)).set_index(
        "fill_id"
    )
    assert sorted(result.index) == sorted(trades.index[~is_train])
    baseline_fee = notional * fee[is_train].sum() / notional[is_train].sum()
    total_abs_error = (result.predicted_fee - fee[result.index]).abs().sum()
    assert total_abs_error <= 0.75 * (baseline_fee - fee)[result.index].abs().sum()


def test_fee_model_trains_per_account_on_fills_before_cutoff(either_way):
    def holdout_fill(fill_id, **overrides):
        return fill(fill_id, 2, 100, created_at="2024-02-01T00:00:00Z", **overrides)

    rows = [
        fill(i, 1, 100, fee=Decimal("0.05"), liquidity="TAKER") for i in range(1, 40)
    ]
    rows += [fill(40, 1, 100, fee=Decimal("-0.01"), liquidity="MAKER")]
    rows += [fill(41, 1, 100, fee=Decimal("0.02"), liquidity="TAKER", account_id=2)]
    rows += [
        holdout_fill(50, fee=Decimal(77), liquidity="TAKER"),
        holdout_fill(51, order_type="LIMIT"),
    ]
    rows += [
        holdout_fill(52, account_id=2),
        holdout_fill(53, account_id=3),
        holdout_fill(54, side=None),
    ]
    predictions_df = fees.predict_fees(table(either_way, "fills", rows), NEW_YEAR)
    rounded_df = predictions_df.withColumn(
        "predicted_fee", F.round("predicted_fee", 9)
    ).drop("account_id")
    assert format_rows(rounded_df) == ["50,77,0.1", "51,,-0.02", "52,,0.04", "53,,0.1"]


def test_injected_anomaly_ranks_high_for_review(spark, data_root):
    transfers, funding, fills = read_exports(spark, data_root / "sf0.01")
    fill_counts = (
        fills.groupBy("account_id").count().orderBy("count", "account_id").collect()
    )
    median_account = fill_counts[len(fill_counts) // 2].account_id
    fee = F.when(F.col("account_id") == median_account, F.lit(5000)).otherwise(
        F.col("fee")
    )
    scores_df = anomalies.score_account_anomalies(
        Positions(fills.withColumn("fee", fee)), funding, transfers
    )
    result = to_pandas(scores_df).sort_values("review_rank").set_index("account_id")
    assert list(result.review_rank) == list(range(1, len(result) + 1))
    assert result.score.is_monotonic_decreasing
    assert (
        result.review_rank[median_account] <= 3
        and result.main_reason[median_account] == "high trading_fees"
    )
