"""Tests for late data, duplicates and failures. The SQL comparison tests replay full tables."""

import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginbook.queries.streams import stream_funding_daily, stream_trades_ledger
from marginbook.storage.scratch import create_scratch_folder
from marginbook.streaming import fills as fill_streams
from marginbook.streaming.base import read_feed
from marginbook.streaming.fills import (
    ClosedLoansStream,
    DepositFillsStream,
    PositionsStream,
    TradesLedgerStream,
)
from marginbook.streaming.funding import FundingStream, UploadedFundingStream
from marginbook.streaming.watchlists import PendingTransfersStream, RestatedMonthsStream
from tests.support import arrow_table, fill, table, format_rows, write_tables


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with few state partitions, since each writes several files per batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def deliver(job, **rows):
    """Write one file to each named feed, process all available input, and return the result."""
    folders = {feed: Path(job.path) / "inbox" / feed for feed in job.feeds}
    for feed, folder in folders.items():
        folder.mkdir(parents=True, exist_ok=True)
        if feed in rows:
            pq.write_table(
                arrow_table(feed, rows[feed]), folder / f"{uuid.uuid4()}.parquet"
            )
    job.catch_up(
        *(read_feed(job.spark, str(folder), feed) for feed, folder in folders.items())
    )
    return job.read()


def deliver_without_checkpoint(job, **rows):
    """Simulate a crash between writing a batch and committing its checkpoint."""
    deliver(job, **rows)
    latest_commit = max(Path(job.path).glob("checkpoints/*/commits/[0-9]"))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def deliver_and_fail(job, target_table, write_method="merge", **rows):
    """Fail the job after the batch is written to the target table, but before it is checkpointed."""
    original_write = getattr(target_table, write_method)

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target_table, write_method, write_and_fail)
        with pytest.raises(StreamingQueryException, match="lost"):
            deliver(job, **rows)


def test_trades_are_appended_exactly_once(session, tmp_path):
    job = TradesLedgerStream(session, str(tmp_path))
    deliver(job, fills=[fill(2, 1), fill(2, 1)])
    deliver_without_checkpoint(job, fills=[fill(3, 1, created_at=None)])
    ledger_df = deliver(
        job, fills=[fill(1, 1), fill(2, 1), fill(3, 1, created_at=None)]
    )
    assert format_rows(ledger_df, "fill_id") == ["1", "2", "3"]


def test_late_payment_updates_daily_total(session, tmp_path):
    def make_payment_batch(amount):
        return [
            {"account_id": 1, "effective_at": "2020-01-01T05:00:00Z", "payment": amount}
        ]

    job = FundingStream(session, str(tmp_path))
    columns = ("amount", "label", "payment_count")
    ledger_df = deliver(job, funding_payments=make_payment_batch("2"))
    assert format_rows(ledger_df, *columns) == ["2,Lending Interest,1"]
    deliver_and_fail(job, job.ledger, funding_payments=make_payment_batch("-3"))
    assert format_rows(
        deliver(job, funding_payments=make_payment_batch("-3")), *columns
    ) == ["-4,Margin Fee,3"]


def test_positions_use_fill_order_not_arrival_order(session, tmp_path):
    job = PositionsStream(session, str(tmp_path))
    deliver(job, fills=[fill(5, -2, price=12), fill(6, 0)])
    positions_df = deliver(job, fills=[fill(1, 2), fill(5, -2, price=12), fill(6, 0)])
    assert format_rows(positions_df) == [
        "1,AAA-USDC,2,0,False,-4,5,12,2023-03-01 00:05:00"
    ]
    assert format_rows(job.unusable.read(), "fill_id", "reason") == ["6,bad_size"]


def test_late_fill_retracts_and_replaces_published_loans(session, tmp_path):
    job = ClosedLoansStream(session, str(tmp_path))
    scratch_root = create_scratch_folder(session, "unused").parent
    initial_scratch_entries = scratch_root.names()
    columns = ("block_no", "first_fill_id", "principal")
    loans_df = deliver(
        job, fills=[fill(1, 1), fill(3, -1), fill(4, -2), fill(5, 2), fill(9, 0)]
    )
    assert format_rows(loans_df, *columns) == ["0,1,10", "1,4,2"]
    deliver_and_fail(job, job.loans.table, fills=[fill(2, 1)])
    assert format_rows(job.read()) == []
    assert format_rows(deliver(job, fills=[fill(6, -1), fill(2, 1)]), *columns) == [
        "0,1,20"
    ]
    assert format_rows(job.unusable.read(), "fill_id", "reason") == ["9,bad_size"]
    assert scratch_root.names() == initial_scratch_entries


def test_deposits_join_fills_regardless_of_arrival_order(session, tmp_path):
    deposit = {"transfer_id": 1, "account_id": 1, "transfer_type": "deposit"}
    deposit["created_at"] = fill(30, 1)["created_at"]
    job = DepositFillsStream(session, str(tmp_path))
    assert format_rows(deliver(job, fills=[fill(29, 1), fill(30, 1)])) == []
    deliver_without_checkpoint(job, transfers=[deposit])
    links = deliver(
        job, fills=[fill(30, 1), fill(89, 1), fill(90, 1), fill(31, 1, account_id=2)]
    )
    assert format_rows(links, "fill_id") == ["30", "89"]
    deliver_and_fail(
        job, job.links, "append", transfers=[{**deposit, "transfer_id": 2}]
    )
    links = format_rows(deliver(job, fills=[fill(40, 1)]), "transfer_id", "fill_id")
    assert links == ["1,30", "1,40", "1,89", "2,30", "2,40", "2,89"]
    assert not list(tmp_path.glob("checkpoints/*/state"))


def test_backfill_resumes_from_previous_run(session, tmp_path):
    def make_payment(day):
        row = {"account_id": 1, "effective_at": "2020-01-01T05:00:00Z", "payment": "1"}
        return {**row, "received_at": datetime(2020, 1, day, tzinfo=UTC)}

    for days in ([2], [2], [2, 3, 3], [1, 2, 3, 3, 3]):
        data_dir = write_tables(tmp_path, {"funding_payments": map(make_payment, days)})
        ledger_df = stream_funding_daily(session, data_dir, str(tmp_path / "live"))
        assert format_rows(ledger_df, "payment_count") == [str(len(days))]


def test_new_files_are_ingested_once_despite_late_rows_and_failure(session, tmp_path):
    def add_file(*arrivals):
        rows = [
            fill(n, 1, received_at=datetime(2023, 6, day, tzinfo=UTC))
            for n, day in arrivals
        ]
        path = tmp_path / f"fills.parquet/{uuid.uuid4()}.parquet"
        pq.write_table(arrow_table("fills", rows), path)

    def failing_catch_up(*_, **__):
        raise RuntimeError("lost")

    def run_backfill():
        return format_rows(
            stream_trades_ledger(session, tmp_path, str(tmp_path / "live")), "fill_id"
        )

    (tmp_path / "fills.parquet").mkdir()
    add_file((1, 20))
    assert run_backfill() == ["1"]
    add_file((2, 19), (3, 20), (4, 21))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="lost"
    ):
        patch.setattr(TradesLedgerStream, "catch_up", failing_catch_up)
        run_backfill()
    assert run_backfill() == ["1", "2", "3", "4"]
    assert pq.read_table(tmp_path / "live/feeds/fills").num_rows == 4


def test_pending_transfers_reflect_latest_status(session, tmp_path):
    def make_update(update_id, status):
        return {
            "transfer_id": 1,
            "account_id": 1,
            "update_id": update_id,
            "status": status,
        }

    def apply_updates(*updates):
        transfers_df = table(session, "transfers", [make_update(None, "PENDING")])
        job = PendingTransfersStream(session, str(tmp_path), transfers_df)
        return format_rows(
            deliver(job, transfer_updates=updates), "status", "listing_count"
        )

    assert apply_updates(make_update(5, "CONFIRMED")) == []
    assert apply_updates(make_update(4, "PENDING"), make_update(5, "CONFIRMED")) == []
    assert apply_updates(make_update(6, "queued")) == ["QUEUED,3"]


def test_only_newer_accepted_file_replaces_funding_ledger(session, tmp_path):
    def make_upload(file_id, *days, header="effectiveAt,payment"):
        content = header + "".join(f"\n2023-01-0{day}T00:00:00Z,{day}" for day in days)
        return {
            "file_id": file_id,
            "account_id": 1,
            "file_name": "Funding.csv",
            "content": content,
        }

    job = UploadedFundingStream(session, str(tmp_path))
    deliver(job, upload_files=[make_upload(2, 1, 2)])
    deliver_and_fail(job, job.ledger, upload_files=[make_upload(4, 2, 3)])
    ledger_df = deliver(
        job, upload_files=[make_upload(3, 9), make_upload(5, 9, header="payment")]
    )
    assert format_rows(ledger_df, "amount", "file_id") == ["2,4", "3,4"]
    assert format_rows(job.rejected.read(), "file_id", "verdict") == [
        "5,missing_columns"
    ]
    assert format_rows(deliver(job, upload_files=[make_upload(6)])) == []


def test_month_closes_on_sixth_day_of_next_month(session, tmp_path):
    on_time_fill = fill(1, 1, received_at=datetime(2023, 4, 5, 23, 59, 59, tzinfo=UTC))
    late_fill = fill(2, 1, received_at=datetime(2023, 4, 6, tzinfo=UTC))
    job = RestatedMonthsStream(session, str(tmp_path))
    deliver(job, fills=[on_time_fill, late_fill])
    assert format_rows(deliver(job, fills=[late_fill])) == [
        "1,2023-03-01,1,0,0,2023-04-06 00:00:00"
    ]


def test_batch_joins_each_fill_to_deposits_once(session, tmp_path, monkeypatch):
    joined_fill_ids = []
    original_link = fill_streams._link

    def link_spy(deposits_df, trades_df, hot_keys):
        joined_fill_ids.extend(format_rows(trades_df, "fill_id"))
        return original_link(deposits_df, trades_df, hot_keys)

    monkeypatch.setattr(fill_streams, "_link", link_spy)
    deliver(
        DepositFillsStream(session, str(tmp_path)),
        fills=[fill(1, 1), fill(2, 1), fill(2, 1)],
    )
    assert joined_fill_ids == ["1", "2"]


def test_positions_recover_from_failure_without_per_fill_state(session, tmp_path):
    job = PositionsStream(session, str(tmp_path))
    tiny_size = "0.000000004"
    deliver(job, fills=[fill(2, tiny_size), fill(9, 1, account_id=None)])
    deliver_and_fail(job, job.positions, fills=[fill(3, tiny_size), fill(2, tiny_size)])
    positions_df = deliver(
        job, fills=[fill(1, tiny_size), fill(3, tiny_size), fill(9, 1, account_id=None)]
    )
    columns = ("account_id", "fill_count", "net_position", "net_total", "last_fill_id")
    assert format_rows(positions_df, *columns) == [
        ",1,1,10,9",
        "1,3,0.00000001,0.00000012,3",
    ]
    assert not list(tmp_path.glob("checkpoints/*/state"))
