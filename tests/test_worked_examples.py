"""Tests for reports on two small accounts, with all expected rows calculated by hand.

Account 1 loses 5 on a long position that spans New Year. Exactly 30 days later it opens another,
which flips to short and closes at the very start of 2024. Account 2 stays short, and its net
position repeatedly returns to -1.
"""

from datetime import date
from decimal import Decimal

import pytest

from marginbook.operators.loans import summarize_loans
from marginbook.operators.positions import Positions
from tests.support import fill, table, format_rows


def make_trade(fill_id, created_at, amount, price, fee=None, **overrides):
    account_id = 1 + fill_id // 10
    fee = fee and Decimal(fee)
    return fill(
        fill_id,
        amount,
        price,
        created_at=created_at,
        account_id=account_id,
        fee=fee,
        **overrides,
    )


def payment(effective_at, amount):
    return {
        "account_id": 1,
        "effective_at": effective_at,
        "market": "AAA-USD",
        "payment": amount,
    }


def transfer(
    transfer_id,
    created_at,
    transfer_type,
    debit_asset,
    debit,
    credit,
    status,
    transaction_hash,
):
    return {
        "transfer_id": transfer_id,
        "account_id": 1,
        "created_at": created_at,
        "transfer_type": transfer_type,
        "debit_asset": debit_asset,
        "credit_asset": "USDC",
        "debit_amount": Decimal(debit),
        "credit_amount": Decimal(credit),
        "status": status,
        "transaction_hash": transaction_hash,
    }


def request(request_id, start, end):
    date_range = {
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
    }
    return {"request_id": request_id, "account_id": 1, "folder": "Output", **date_range}


def make_ledger_file(file_id, path, *lines):
    folder, file_name = path.split("/")
    location = {"account_id": 1, "folder": folder, "file_name": file_name}
    return {"file_id": file_id, **location, "content": "\n".join(lines)}


FILLS = [
    make_trade(1, "2022-12-31 23:00:10", 2, 10, "1"),
    *[make_trade(2, "2023-01-01 10:00:20", 1, 12, "-0.25")] * 2,
    make_trade(3, "2023-01-01 10:00:05", -3, 9),
    make_trade(4, "2023-01-31 10:00:00", 1, 10, "0"),
    make_trade(5, "2023-01-31 10:01:00", -3, 20),
    make_trade(6, "2024-01-01 00:00:00", 2, 15),
    make_trade(9, "2024-01-01 00:00:00", 1, 15, side="HOLD"),
    make_trade(11, "2023-12-29 12:00:00", -1, 30),
    make_trade(12, "2023-12-29 12:01:00", -1, 30),
    make_trade(13, "2023-12-29 12:02:00", 1, 30),
    make_trade(14, "2023-12-30 12:00:00", -1, 30),
    make_trade(15, "2023-12-30 12:00:00", 1, 40),
]
TABLES = {
    "fills": FILLS,
    "funding_payments": [
        payment("2022-12-31 23:00:00", "-0.5"),
        payment("2023-01-01 00:00:00", "-1"),
        payment("2023-02-01 00:00:00", "2"),
        payment("2023-02-01 00:00:00", "n/a"),
    ],
    "transfers": [
        transfer(1, "2022-12-31 22:00:00", "DEPOSIT", "USDC", 4, 4, "CONFIRMED", "0xa"),
        transfer(
            2, "2023-01-31 10:00:30.5", "DEPOSIT", "AAA", 1, 11, "CONFIRMED", "0xb"
        ),
        transfer(
            3,
            "2023-02-01 09:00:00",
            "FAST_WITHDRAWAL",
            "USDC",
            10,
            "9.5",
            "PENDING",
            "0xA",
        ),
    ],
    "slice_requests": [
        request(1, "2023-01-01", "2023-01-31"),
        request(2, "2023-02-01", "2023-02-01"),
        request(3, "2023-02-01", "2023-01-01"),
        request(4, "2023-02-01", "2023-02-01"),
    ],
    "ledger_files": [
        make_ledger_file(
            1,
            "Output/Trades.csv",
            "Ledger Date,Pair,Side,Amount,Total",
            "2023-05-02 08:00:00,AAA-USDC,Sell,-2,-30",
            *["2023-05-01 08:00:00,AAA-USDC,Buy,1,10"] * 2,
        ),
        make_ledger_file(
            2,
            "Trade_Data/AAA-USDC.csv",
            ",Total,Ledger Date,Pair,Side,Amount,Block",
            '0,1e1,2023-05-01T10:00:00+02:00,AAA-USDC,"Buy",1.0,0',
            "1,-31,2023-05-02 08:00:00,AAA-USDC,Sell,-2,0",
            "2,,,,,,1",
        ),
        make_ledger_file(
            3,
            "Output/USDC_Loans.csv",
            "Date,Received Amount,Received Currency,Sent Amount,Sent Currency,Label",
            "2023-05-01 07:59:00,20.000000005,USDC,,,Margin Loan",
            "2023-05-02 08:01:00,,,19,USDC,Margin Repayment",
        ),
    ],
}


def test_overflow_in_one_account_does_not_affect_others(either_way):
    def make_large_fills(account_id, *multipliers):
        sizes = enumerate(
            (multiplier * 9 * 10**9 for multiplier in multipliers),
            start=100 * account_id,
        )
        return [
            fill(fill_id, size, 9 * 10**8, account_id=account_id)
            for fill_id, size in sizes
        ]

    # A full-size fill is worth 8.1e18, and money values overflow at 1e20.
    rows = [
        *make_large_fills(3, *[-1] * 39),
        *make_large_fills(4, 0.5, *[-1] * 39),
        *make_large_fills(5, *[1] * 39),
        *FILLS,
    ]
    blocks_df = Positions(table(either_way, "fills", rows)).blocks
    short_loans_df, long_loans_df = (
        summarize_loans(blocks_df, side) for side in ("Sell", "Buy")
    )
    assert format_rows(short_loans_df, "account_id", "principal") == [
        "2,2",
        "3,351000000000",
    ]
    overflow_row = "5,"
    assert format_rows(long_loans_df, "account_id", "principal") == [
        "1,10",
        "1,32",
        "4,4050000000000000000",
        overflow_row,
    ]
