from datetime import date

import pytest

from marginbook.functions.times import Period
from marginbook.operators.slicing import slice_ledger_by_date
from tests.support import records, table, format_rows

YEAR = Period.year(2023)


def ledger_file(file_id, content, folder="Trade_Data", file_name="BTC-USDC.csv"):
    return {
        "file_id": file_id,
        "account_id": 1,
        "folder": folder,
        "file_name": file_name,
        "content": content,
    }


def request(request_id, start, end, folder="Trade_Data"):
    return {
        "request_id": request_id,
        "account_id": 1,
        "folder": folder,
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
    }


def test_slices_ledger_by_detected_or_explicit_date_column(spark):
    in_range = "2023-12-31T23:59:59Z"
    out_of_range = "2023-12-31T23:59:59-01:00"
    rows = [(1, in_range, out_of_range), (2, out_of_range, in_range), (3, "n/a", None)]
    ledger_df = spark.createDataFrame(rows, ["id", "Date", "Ledger Date"])
    assert format_rows(slice_ledger_by_date(ledger_df, YEAR), "id") == ["1", "3"]
    assert format_rows(slice_ledger_by_date(ledger_df.drop("Date"), YEAR), "id") == [
        "2",
        "3",
    ]
    dates_df = spark.createDataFrame(
        [(YEAR.end,), (YEAR.next_day,), (None,)], "`Tax Date` date"
    )
    assert format_rows(slice_ledger_by_date(dates_df, YEAR, "Tax Date")) == [
        "",
        "2023-12-31",
    ]
    with pytest.raises(ValueError, match="without a date column"):
        slice_ledger_by_date(ledger_df.select("id"), YEAR)
