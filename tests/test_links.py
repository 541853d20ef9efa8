"""Test account grouping and transfer matching. All wallet addresses are synthetic."""

import random
from itertools import pairwise

from marginbook.operators.links import match_own_transfers, group_accounts_by_wallet
from tests.support import table, format_rows


def test_long_chains_and_hot_wallet_form_connected_components(either_way):
    accounts = random.Random(5).sample(range(1000), 190)
    long_chain = accounts[:100]
    hub_accounts = accounts[99:170]
    short_chain = accounts[170:187]
    isolated_accounts = accounts[187:]
    payouts = [
        (account, " 0XCOMMON" if account % 2 else "0xcommon")
        for account in hub_accounts
    ]
    for left, right in (*pairwise(long_chain), *pairwise(short_chain)):
        payouts += [(left, f"0x{left}"), (right, f"0x{left}")]
    payouts += [
        (account, wallet)
        for account in isolated_accounts
        for wallet in (None, "", "  ")
    ]
    rows = [
        {"transfer_id": i, "account_id": account, "to_address": wallet}
        for i, (account, wallet) in enumerate(payouts)
    ]
    groups = [
        accounts[:170],
        short_chain,
        *([account] for account in isolated_accounts),
    ]
    expected = [
        f"{account},{min(group)},{len(group)}" for group in groups for account in group
    ]
    assert format_rows(
        group_accounts_by_wallet(table(either_way, "transfers", rows))
    ) == sorted(expected)


def test_transfers_are_paired_only_on_mutual_best_match(spark):
    def make_transfer(transfer_id, account_id, transfer_type, time):
        return {
            "transfer_id": transfer_id,
            "account_id": account_id,
            "transfer_type": transfer_type,
            "created_at": f"2023-01-01T{time}Z",
            **dict.fromkeys(("debit_asset", "credit_asset"), "USDC"),
            **dict.fromkeys(("debit_amount", "credit_amount"), 100),
        }

    rows = [
        make_transfer(1, 1, "WITHDRAWAL", "01:00:00"),
        make_transfer(2, 2, "WITHDRAWAL", "01:05:00"),
        make_transfer(3, 3, "DEPOSIT", "01:10:00"),
        make_transfer(4, 4, "DEPOSIT", "01:10:00"),
        make_transfer(5, 1, "fast_withdrawal", "05:00:00"),
        make_transfer(6, 1, "DEPOSIT", "05:00:00"),
        make_transfer(7, 2, "DEPOSIT", "06:00:00"),
        make_transfer(8, 1, "WITHDRAWAL", "09:00:00"),
        make_transfer(9, 2, "DEPOSIT", "10:00:00.000001"),
    ]
    matches_df = match_own_transfers(table(spark, "transfers", rows))
    assert format_rows(matches_df, "withdrawal_id", "deposit_id") == ["2,3", "5,7"]
