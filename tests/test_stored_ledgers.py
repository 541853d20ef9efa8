import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from marginbook.operators.carry_over import (
    INCREMENTAL_LOAN_COLUMNS,
    compute_incremental_loans,
    snapshot_position_state,
)
from marginbook.operators.positions import Positions
from marginbook.plans.stored_ledgers import StoredFunding, StoredLoans, StoredTransfers
from marginbook.storage.keyed_table import Load
from marginbook.storage.scratch import materialize
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, fill, records, table, format_rows


def test_stale_transfer_update_never_overwrites_newer_version(spark, tmp_path):
    def make_transfer(transfer_id, update_id=None):
        ids = {"transfer_id": transfer_id, "update_id": update_id, "account_id": 1}
        return {**ids, "status": f"v{update_id or 0}"}

    ledger = StoredTransfers(spark, tmp_path)
    ledger.add_updates(
        Load("newer"), table(spark, "transfer_updates", [make_transfer(1, 9)])
    )
    ledger.add_transfers(
        Load("first"), table(spark, "transfers", map(make_transfer, (1, 2, 3)))
    )
    older_updates_df = table(
        spark, "transfer_updates", [make_transfer(1, 4), make_transfer(2, 5)]
    )
    for load_name in ("older", "older, sent again"):
        ledger.add_updates(Load(load_name), older_updates_df)
        assert format_rows(ledger.table.read(), "transfer_id", "status") == [
            "1,v9",
            "2,v5",
            "3,v0",
        ]


def test_funding_is_rounded_once_and_not_double_counted(spark, tmp_path):
    payment = {
        "account_id": 1,
        "effective_at": "2023-01-01T05:00:00Z",
        "payment": "-0.00000000004",
    }
    ledger = StoredFunding(spark, tmp_path)
    for load_name in ("first", "second", "second", "second", "first"):
        ledger.add_payments(
            Load(load_name), table(spark, "funding_payments", [payment])
        )
    assert format_rows(ledger.changes_since(Load("first"))) == [
        "1,2023-01-01 00:00:00,-0.0000000001,Margin Fee,0,updated"
    ]


def test_late_fill_leaves_earlier_loans_unchanged(spark, tmp_path):
    initial_fills = [
        fill(1, 1),
        fill(2, -1),
        fill(3, 2),
        fill(5, -2),
        fill(6, -1),
        fill(7, 1),
    ]
    initial_fills += [fill(8, 1, account_id=2)]
    late_fills = [fill(4, 1)]
    loans = StoredLoans(spark, tmp_path)
    loans.refresh(Load("early"), table(spark, "fills", initial_fills))
    initial_files = set(loans.table.read().inputFiles())
    for load_name in ("late", "late, sent again"):
        loans.refresh(Load(load_name), table(spark, "fills", late_fills))

    changes_df = loans.changes_since(Load("early"))
    columns = ("first_fill_id", "change_kind", "old_principal", "new_principal")
    assert format_rows(changes_df, *columns) == [
        "3,updated,20,30",
        "6,deleted,1,",
        "7,inserted,,10",
    ]
    rewritten_df = spark.read.parquet(
        *set(loans.table.read().inputFiles()) - initial_files
    )
    assert format_rows(rewritten_df, "first_fill_id") == ["3", "6", "7"]


def test_load_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    initial_fills = [
        fill(10 * account + i, 1, account_id=account)
        for account in range(20)
        for i in (1, 3)
    ]
    late_df = table(spark, "fills", [fill(12, 5)])
    loans = StoredLoans(spark, tmp_path)
    loans.refresh(Load("early"), table(spark, "fills", initial_fills))
    unaffected_files = {
        Path(urlparse(file).path)
        for keyed_table in (loans.table, loans.history)
        for file in set(keyed_table.read().inputFiles())
        - set(keyed_table.read_near(late_df).inputFiles())
    }
    original_contents = {path: path.read_bytes() for path in unaffected_files}
    assert len(unaffected_files) > 6
    for path in unaffected_files:
        path.write_bytes(b"deliberately unreadable during the load")
    loans.refresh(Load("late"), late_df)
    for path, content in original_contents.items():
        path.write_bytes(content)

    active_files = [
        *loans.table.read().inputFiles(),
        *loans.history.read().inputFiles(),
    ]
    assert unaffected_files <= {Path(urlparse(file).path) for file in active_files}
    assert format_rows(
        loans.changes_since(Load("early")), "account_id", "new_principal"
    ) == ["1,70"]


def test_out_of_order_refresh_matches_full_recompute(spark, tmp_path):
    rows = generate_edge_case_tables(seed=3)["fills"]
    rng = random.Random(3)
    # Keep most fills in order so that many stored blocks stay valid and the refresh resumes from them.
    rows.sort(key=lambda row: row["fill_id"] + rng.choice([0] * 30 + [900]))
    loans = StoredLoans(spark, tmp_path)
    for batch_id, start in enumerate(range(0, len(rows), 210)):
        batch_df = table(spark, "fills", rows[start : start + 210])
        loans.refresh(Load("feed", batch_id), batch_df)
    expected_df = Positions(table(spark, "fills", rows)).blocks.select(
        *INCREMENTAL_LOAN_COLUMNS
    )
    assert_same_rows(records(loans.table.read()), records(expected_df))


def test_incremental_loans_from_snapshot_match_full_recompute(either_way):
    rows = generate_edge_case_tables(seed=4)["fills"]
    positions = Positions(table(either_way, "fills", rows))
    state_df = materialize(
        snapshot_position_state(positions, date(2023, 6, 1)), "state"
    )
    watermarks = {
        (row.account_id, row.pair): row.last_fill_id for row in state_df.collect()
    }
    assert state_df.select("open_side").distinct().count() == 3
    assert not state_df.where(
        (F.col("open_side") == "Buy") == (F.col("net_position") < 0)
    ).isEmpty()

    def is_after_snapshot(account_id, pair, fill_id):
        return (account_id, pair) not in watermarks or fill_id > watermarks[
            account_id, pair
        ]

    new_fills = [
        row
        for row in rows
        if is_after_snapshot(row["account_id"], f"{row['market']}C", row["fill_id"])
    ]
    incremental_df = compute_incremental_loans(
        state_df, table(either_way, "fills", new_fills), positions.hot
    )
    expected = [
        loan
        for loan in records(positions.blocks.select(*INCREMENTAL_LOAN_COLUMNS))
        if loan["is_open"]
        or is_after_snapshot(loan["account_id"], loan["pair"], loan["last_fill_id"])
    ]
    assert_same_rows(records(incremental_df), expected)


def test_late_fill_reloads_only_fills_of_invalidated_loans(spark, tmp_path):
    account_markets = [(1, "AAA-USD"), (1, "BBB-USD"), (2, "AAA-USD")]
    fills = [
        fill(10 * step + i, (-1) ** step, account_id=account_id, market=market)
        for step in range(6)
        for i, (account_id, market) in enumerate(account_markets)
    ]
    loans = StoredLoans(spark, tmp_path)
    loans.refresh(Load("first"), table(spark, "fills", fills))
    invalidated_df = loans.table.read().where(F.col("first_fill_id").isin(20, 40, 42))
    reloaded_fill_ids = format_rows(loans._fills_from(invalidated_df), "fill_id")
    assert reloaded_fill_ids == ["20", "30", "40", "42", "50", "52"]
