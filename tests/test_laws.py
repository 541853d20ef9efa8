"""Invariants that must hold for any input, checked on edge-case tables no other test uses."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marginbook.functions.money import narrowed
from marginbook.functions.times import Period
from marginbook.operators import ledgers, loans, lots, positions
from marginbook.operators.positions import Positions
from marginbook.operators.slicing import slice_ledger_by_date
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, records, table

TOLERANCE = Decimal("0.00000001")


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: table(spark, name, rows)
        for name, rows in generate_edge_case_tables(seed=9).items()
    }


@pytest.fixture(scope="module")
def held(tables):
    return Positions(tables["fills"])


def sum_by_keys(df, keys, value_col):
    sums = Counter()
    for row in records(df):
        sums[tuple(row[key] for key in keys)] += row[value_col] or 0
    return sums


def test_closed_blocks_net_to_zero_and_only_last_block_can_be_open(held):
    net_amounts = sum_by_keys(
        positions.running_position(held), positions.BLOCK_KEYS, "amount"
    )
    blocks_by_position = defaultdict(list)
    for block in records(held.blocks.orderBy("first_fill_id")):
        blocks_by_position[block["account_id"], block["pair"]].append(block)
    for position, blocks in blocks_by_position.items():
        assert [block["block_no"] for block in blocks] == list(range(len(blocks)))
        assert not any(block["is_open"] for block in blocks[:-1])
        for block in blocks:
            assert (
                block["is_open"]
                or abs(net_amounts[*position, block["block_no"]]) <= TOLERANCE
            )


def test_every_loan_is_repaid_in_full(held):
    legs_df = loans.build_loan_legs(held.blocks)
    received = sum_by_keys(
        legs_df, ["account_id", "received_currency"], "received_amount"
    )
    assert received == sum_by_keys(
        legs_df, ["account_id", "sent_currency"], "sent_amount"
    )
    assert legs_df.count() == 2 * held.blocks.count()
    assert held.blocks.where("principal <= 0").isEmpty()


def test_blocks_are_invariant_to_row_order_duplicates_case_and_other_accounts(
    tables, held
):
    account_df = tables["fills"].where("account_id = 1")
    perturbed_df = (
        account_df.union(account_df)
        .withColumn("side", F.lower("side"))
        .repartition(5, "price")
    )
    expected = records(held.blocks.where("account_id = 1"))
    assert_same_rows(records(Positions(perturbed_df).blocks), expected)


def test_open_lots_sum_to_net_position(held):
    signed_quantity = F.when(F.col("is_short"), -F.col("quantity")).otherwise(
        F.col("quantity")
    )
    open_lots_df = lots.find_open_lots(held).withColumn("amount", signed_quantity)
    keys = positions.POSITION_KEYS
    assert sum_by_keys(open_lots_df, keys, "amount") == sum_by_keys(
        held.trades.rows, keys, "amount"
    )


def test_daily_funding_preserves_total_of_dated_payments(tables):
    funding_df = tables["funding_payments"]
    expected = sum_by_keys(
        ledgers.parse_funding_payments(funding_df), ["account_id"], "paid"
    )
    daily_df = ledgers.aggregate_daily_funding(funding_df).withColumn(
        "exact_amount", narrowed("paid")
    )
    assert sum_by_keys(daily_df, ["account_id"], "exact_amount") == expected


def test_slicing_is_idempotent(tables):
    year = Period.year(2023)
    for build_ledger in (ledgers.deposit_swaps, ledgers.transfers_ledger):
        ledger_df = build_ledger(tables["transfers"])
        sliced_df = slice_ledger_by_date(ledger_df, year)
        assert 0 < sliced_df.count() < ledger_df.count()
        assert_same_rows(
            records(slice_ledger_by_date(sliced_df, year)), records(sliced_df)
        )
