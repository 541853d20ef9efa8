"""Test sketch-based estimates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest

from marginbook.operators import estimates
from marginbook.operators.positions import Positions
from marginbook.queries import checks
from marginbook.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, records, run_sql_query, write_tables


@pytest.fixture(scope="module", params=["awkward", "large"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "large":
        return data_root / "sf0.1"
    return write_tables(
        tmp_path_factory.mktemp("estimates"), generate_edge_case_tables()
    )


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    accounts = defaultdict(set)
    for trade in run_sql_query("running_position", data_dir):
        for period in (
            f"{trade['ledger_date']:%Y-%m}",
            f"{trade['ledger_date']:%Y}",
            "ALL",
        ):
            accounts[trade["pair"], period].add(trade["account_id"])
    rows = checks.approx_active_accounts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(accounts)
    for pair, period, estimate in rows:
        assert estimate == pytest.approx(len(accounts[pair, period]), rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    principals = defaultdict(list)
    for loan in run_sql_query("blocks", data_dir):
        principals[loan["currency"]].append(float(loan["principal"]))
    rows = checks.approx_loan_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(principals)
    for currency, percentile, count, estimate in rows:
        values = sorted(principals[currency])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_all_heavy_hitter_positions(spark, data_dir):
    pairs = run_sql_query("distinct_pairs", data_dir)
    counts = Counter(
        {(row["account_id"], row["pair"]): row["fill_count"] for row in pairs}
    )
    total = counts.total()
    rows = checks.approx_heavy_accounts(spark, data_dir).collect()
    heavy_hitters = {key for key, count in counts.items() if count >= 0.002 * total}
    assert {row[:2] for row in rows} >= heavy_hitters
    for account_id, pair, estimate, total_fills in rows:
        assert total_fills == total and counts[account_id, pair] >= 0.001 * total
        assert estimate == pytest.approx(counts[account_id, pair], abs=0.001 * total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    fills_df = spark.range(300_000).selectExpr(
        "id AS fill_id",
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS account_id",
        "'A B' AS market",
    )
    (row,) = estimates.find_heavy_hitter_positions(fills_df).collect()
    assert tuple(row) == (-1, "A BC", pytest.approx(600, abs=300), 300_000)


def test_stratified_block_sample_is_uniform_and_deterministic(spark, data_dir):
    strata = defaultdict(list)
    for block in run_sql_query("blocks", data_dir):
        strata[block["pair"], block["open_side"]].append(block["first_fill_id"])
    sample = records(checks.audit_block_sample(spark, data_dir))
    assert len({block["first_fill_id"] for block in sample}) == len(sample)
    sample_sizes = Counter((block["pair"], block["open_side"]) for block in sample)
    assert sample_sizes == {
        stratum: min(len(ids), 20) for stratum, ids in strata.items()
    }

    def relative_rank(block):
        ids = sorted(strata[block["pair"], block["open_side"]])
        assert block["stratum_size"] == len(ids)
        return (ids.index(block["first_fill_id"]) + 0.5) / len(ids)

    assert 0.4 <= mean(map(relative_rank, sample)) <= 0.6
    repartitioned = Positions(
        read_table(spark, data_dir, "fills").repartition(3, "price")
    )
    assert_same_rows(
        records(estimates.sample_blocks_stratified(repartitioned.blocks)), sample
    )
