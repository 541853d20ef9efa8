"""Tests that sums are exact at any magnitude and one account's overflow does not affect others.

The amounts are synthetic and far larger than anything an exchange would report.
"""

import random
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest

from marginbook.functions.money import MONEY_TYPE, QUANTITY_TYPE, sum_or_zero
from marginbook.operators.carry_over import (
    compute_incremental_loans,
    snapshot_position_state,
)
from marginbook.operators.positions import Positions
from tests.support import fill, records, table, format_rows

LARGE_SUM_ACCOUNT = 777_777
MAX_DECIMAL = "99999999999999999999.999999999999999999"
PAYMENTS = {
    1: ["6e19", "6e19"],
    2: ["-6e19", "-6e19", "0.5"],
    3: ["9e19"] * 2 + ["-9e19"] * 2,
}


def test_sum_is_exact_or_null_on_overflow(spark):
    rng = random.Random(0)
    magnitudes = [
        MAX_DECIMAL,
        "6e19",
        "5e19",
        "1e8",
        "100000000.5",
        "1e-18",
        "5e-11",
        "1.5e-10",
        ".25",
        "1",
    ]
    groups = [
        [
            Decimal(rng.choice("+-") + magnitude)
            for magnitude in rng.choices(magnitudes, k=rng.randint(1, 7))
        ]
        for _ in range(1500)
    ]
    rows = [
        (group_id, amount)
        for group_id, group in enumerate([*groups, [None]])
        for amount in group
    ]
    amounts_df = spark.createDataFrame(rows, "number int, amount decimal(38,18)")
    sums_df = amounts_df.groupBy("number").agg(
        *(sum_or_zero("amount", dtype) for dtype in (MONEY_TYPE, QUANTITY_TYPE))
    )
    with localcontext(prec=80, rounding=ROUND_HALF_EVEN):
        totals = map(sum, groups)
        expected = [
            (total if abs(total) < 10**20 else None, round(total, 10))
            for total in totals
        ]
    assert [tuple(row[1:]) for row in sorted(sums_df.collect())] == [*expected, (0, 0)]


def test_principal_is_null_only_if_peak_overflows(either_way):
    size, high_price = 9_000_000_000, 900_000_000

    def make_round_trips(count, buy_price, sell_price):
        return [(size, buy_price), (-size, sell_price)] * count

    trades_by_account = {
        1: [
            (1, 5),
            *make_round_trips(20, 1, high_price),
            *make_round_trips(21, high_price, 1),
        ],
        2: [
            (1, 5),
            *make_round_trips(14, high_price, 1),
            *make_round_trips(14, 1, high_price),
        ],
        3: [(1, 5), *make_round_trips(30, 1, high_price)],
    }
    rows = [
        fill(
            fill_id,
            *trade,
            account_id=account_id,
            created_at=f"{2023 + fill_id // 40}-05-01T00:00:00Z",
        )
        for account_id, trades in trades_by_account.items()
        for fill_id, trade in enumerate(trades)
    ]
    positions = Positions(table(either_way, "fills", rows))
    state = snapshot_position_state(positions, date(2024, 1, 1))
    for loans_df in (
        positions.blocks,
        compute_incremental_loans(state, positions.fills, positions.hot),
    ):
        principals = format_rows(loans_df, "account_id", "principal")
        assert principals == [f"1,{size * high_price + 5}", "2,", f"3,{size + 5}"]
