"""Test lot matching and average cost against fill-by-fill Python reference implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import chain

import pytest

from marginbook.operators.average_cost import compute_average_cost_basis
from marginbook.operators.hifo import compute_hifo_gains
from marginbook.operators.lots import compute_fifo_gains
from marginbook.operators.positions import Positions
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


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write edge-case fills, a long and a short that stay open, and a lot sold in small fills."""
    rng = random.Random(2)
    rows = generate_edge_case_tables(seed=2)["fills"]
    for account_id, sign in ((50, 1), (51, -1)):
        amounts = [
            20,
            *(rng.choice([3, 2, 1, "0.5", -1, -2, "-1.5"]) for _ in range(150)),
        ]
        for fill_id, amount in enumerate(amounts, start=account_id * 1000):
            price = rng.randint(1, 30)
            rows.append(
                fill(fill_id, sign * Decimal(amount), price, account_id=account_id)
            )
    rows += [
        fill(60_000 + i, -1 if i else 100, i + 1, account_id=60) for i in range(60)
    ]
    return write_tables(tmp_path_factory.mktemp("lots"), {"fills": rows})


def ordered_trades_by_position(data_dir):
    positions = defaultdict(list)
    for trade in sorted(
        run_sql_query("walked_fills", data_dir), key=lambda trade: trade["fill_id"]
    ):
        positions[trade["account_id"], trade["pair"]].append(trade)
    return positions.values()


def reference_hifo(trades):
    remaining = {}
    for trade in trades:
        remaining[trade["fill_id"]] = trade["fill_size"]
        sign = 1 if trade["side"] == "Buy" else -1
        lots = [
            lot
            for lot in trades
            if lot["side"] != trade["side"] and remaining.get(lot["fill_id"])
        ]
        for lot in sorted(lots, key=lambda lot: (sign * lot["price"], lot["fill_id"])):
            quantity = min(remaining[lot["fill_id"]], remaining[trade["fill_id"]])
            remaining[lot["fill_id"]] -= quantity
            remaining[trade["fill_id"]] -= quantity
            buy, sell = (trade, lot) if trade["side"] == "Buy" else (lot, trade)
            if quantity:
                yield {
                    "account_id": trade["account_id"],
                    "pair": trade["pair"],
                    "buy_fill_id": buy["fill_id"],
                    "sell_fill_id": sell["fill_id"],
                    "is_short": sell is lot,
                    "opened_at": lot["ledger_date"],
                    "closed_at": trade["ledger_date"],
                    "quantity": quantity,
                    "cost": quantity * buy["price"],
                    "proceeds": quantity * sell["price"],
                    "gain": quantity * (sell["price"] - buy["price"]),
                }


def average_cost_by_hand(trades):
    avg_price, prev_position = None, 0
    for trade in trades:
        amount = trade["amount"]
        position = trade["running_sum"]
        price = trade["price"]
        closed_quantity = (
            min(abs(amount), abs(prev_position)) if amount * prev_position < 0 else 0
        )
        closed_basis = closed_quantity * avg_price if closed_quantity else 0
        if position == 0:
            avg_price = None
        elif prev_position * position <= 0:
            avg_price = price
        elif not closed_quantity:
            avg_price = (avg_price * abs(prev_position) + price * abs(amount)) / (
                abs(prev_position) + abs(amount)
            )
        prev_position = position
        yield trade["fill_id"], (
            avg_price and float(avg_price),
            closed_quantity,
            float(closed_basis),
        )


def test_hifo_matches_a_plain_loop(either_way, data_dir):
    gains_df = compute_hifo_gains(Positions(read_table(either_way, data_dir, "fills")))
    expected = [
        match
        for trades in ordered_trades_by_position(data_dir)
        for match in reference_hifo(trades)
    ]
    assert_same_rows(records(gains_df), expected)


def test_hifo_matches_a_plain_loop_on_the_sample_tables(spark, data_root):
    test_hifo_matches_a_plain_loop(spark, data_root / "sf0.01")


def test_average_cost_matches_a_plain_loop(either_way, data_dir):
    rows = records(
        compute_average_cost_basis(Positions(read_table(either_way, data_dir, "fills")))
    )
    expected = dict(
        chain.from_iterable(
            map(average_cost_by_hand, ordered_trades_by_position(data_dir))
        )
    )
    assert sorted(row["fill_id"] for row in rows) == sorted(expected)
    for row in rows:
        avg_price, closed_quantity, closed_basis = expected[row["fill_id"]]
        assert row["closed_quantity"] == closed_quantity
        assert row["average_price"] == (
            avg_price and pytest.approx(avg_price, rel=1e-12)
        )
        assert row["closed_basis"] == pytest.approx(closed_basis, rel=1e-12)


def test_average_cost_matches_a_plain_loop_on_the_sample_tables(spark, data_root):
    test_average_cost_matches_a_plain_loop(spark, data_root / "sf0.01")


def test_fifo_closes_oldest_lot_and_hifo_closes_highest_cost_lot(spark):
    rows = [
        fill(1, 1, 10),
        fill(2, 1, 30),
        fill(3, "-1.5", 20),
        fill(4, -1, 25),
        fill(5, 2, 5),
    ]
    positions = Positions(table(spark, "fills", rows))
    columns = ("buy_fill_id", "sell_fill_id", "quantity", "gain")
    assert format_rows(compute_fifo_gains(positions), *columns) == [
        "1,3,1,10",
        "2,3,0.5,-5",
        "2,4,0.5,-2.5",
        "5,4,0.5,10",
    ]
    assert format_rows(compute_hifo_gains(positions), *columns) == [
        "1,3,0.5,5",
        "1,4,0.5,7.5",
        "2,3,1,-10",
        "5,4,0.5,10",
    ]
