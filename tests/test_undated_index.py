"""Tests that the index yields the same slices from fewer bytes. Invalid timestamps are synthetic."""

from datetime import date, timedelta

import pytest

from marginbook.cli import main
from marginbook.functions.times import Period
from marginbook.plans import layouts
from marginbook.plans.export import LedgerExport
from tests.support import fill, make_skew_session, table

FIRST_DAY = date(2022, 1, 1)
FILL_IDS = range(4380)


def get_fill_date(fill_id):
    """Return the fill's date (six fills a day), or None for every 40th fill and IDs 700-999."""
    is_undated = fill_id % 40 == 0 or 700 <= fill_id < 1000
    return None if is_undated else FIRST_DAY + timedelta(fill_id // 6)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    """Export the same files without and with the index. The trades ledger is written in parts."""
    session = make_skew_session(spark, 3000)
    fills = [
        fill(fill_id, fill_id + 1, created_at=f"{get_fill_date(fill_id)}T12:00:00Z")
        for fill_id in FILL_IDS
    ]
    transfers = [
        {
            "transfer_id": transfer_id,
            "account_id": 1,
            "created_at": created_at,
            "status": 'two\n"lines"',
        }
        for transfer_id, created_at in enumerate(
            ["2022-05-05 00:00:00", "soon", "2022-06-06 00:00:00"]
        )
    ]
    export = LedgerExport(
        table(session, "transfers", transfers), fills=table(session, "fills", fills)
    )
    folders = [str(tmp_path_factory.mktemp(name)) for name in ("plain", "indexed")]
    editions = [
        export.run(folder, [layouts.TRANSFERS, layouts.TRADES]) for folder in folders
    ]
    main(["index", folders[1]], session)
    return editions


def test_quarters_cover_year_without_gaps():
    quarters = [Period.quarter(2024, number) for number in range(1, 5)]
    assert [quarter.start for quarter in quarters] == [
        date(2024, month, 1) for month in (1, 4, 7, 10)
    ]
    assert [quarter.next_day for quarter in quarters[:3]] == [
        quarter.start for quarter in quarters[1:]
    ]
    assert quarters[3].end == date(2024, 12, 31)
