"""Tests for CSV uploads. All files, including the malformed ones, are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from marginbook.plans import layouts
from marginbook.plans.export import UNUSABLE_FILLS
from marginbook.plans.trade_history import MergedTrades, UploadedTrades
from marginbook.plans.uploads import (
    BROKEN_RECORDS,
    MISSING_FILES,
    REJECTED_FILES,
    Uploads,
)
from marginbook.sources.csv_files import CsvFolder, CsvTable, read_files
from marginbook.sources.uploads import FUNDING_FILE, TRANSFERS_FILE, get_export_kind
from marginbook.storage.editions import Edition
from tests import examples
from tests.awkward_tables import generate_edge_case_tables
from tests.support import parse_csv, table, format_rows, read_written_files

TRADES_HEADER = "createdAt,market,side,size,price,fee\n"
BUY_LINE = "2023-01-02T10:00:00Z,A-USD,BUY,1,10,\n"
SELL_LINE = "2023-01-03T10:00:00Z,A-USD,SELL,1,10,0.1\n"


def make_upload_row(file_id, content, file_name="Trades.csv", account_id=1, month=1):
    return {
        "file_id": file_id,
        "account_id": account_id,
        "file_name": file_name,
        "uploaded_at": datetime(2024, month, 1, tzinfo=UTC),
        "content": content,
    }


def make_uploads_table(spark, *files):
    return CsvTable.of(table(spark, "upload_files", files))


def test_folder_and_table_sources_return_same_records(spark, tmp_path):
    files = generate_edge_case_tables()["upload_files"]
    for file in files:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(
            (file["content"] or "").encode()
        )
    columns = ("file_id", "source_row", "header", "fields", "is_broken")
    folder_df = CsvFolder.at(spark, tmp_path, subfolders=False).records()
    folder_df = folder_df.withColumn("file_id", F.substring_index("path", ".", 1))
    assert format_rows(folder_df, *columns) == format_rows(
        make_uploads_table(spark, *files).records(), *columns
    )


@pytest.mark.parametrize("range_bytes", [97, 3000])
def test_row_numbers_are_consistent_across_byte_ranges_and_chunks(
    spark, tmp_path, range_bytes
):
    lines = (f"{number}\r\n" + "\n" * (number % 3) for number in range(6001))
    text = "\ufeff\r\n" + "long name " * 30 + "\r\n" + "".join(lines)
    (tmp_path / "long.csv").write_bytes(text.encode())
    folder_source = CsvFolder.at(
        spark, tmp_path, subfolders=False, range_bytes=range_bytes
    )
    for source in (folder_source, make_uploads_table(spark, make_upload_row(1, text))):
        numbered_values = sorted(
            (row.source_row, int(row.fields[0])) for row in source.records().collect()
        )
        assert numbered_values == [(number, number) for number in range(6001)]


def test_upload_folder_is_partitioned_by_account(spark, tmp_path):
    for path in (
        "account_id=4/Trades.csv",
        "account_id=5/a + b%/old/Funding.csv",
        "Trades.csv",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("x\n")
    files_df = read_files(spark, tmp_path.parent, tmp_path.name).files()
    assert format_rows(files_df, "account_id", "folder", "file_name") == [
        "0,,Trades.csv",
        "4,,Trades.csv",
        "5,a + b%/old,Funding.csv",
    ]


def test_corrupt_archive_is_rejected_without_failing_job(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    (folder / "Trades.csv.gz").write_bytes(b"not an archive")
    (folder / "Funding.csv").write_bytes(
        examples.FUNDING_CSV.encode() + b"\xff\xfe,,1\n"
    )
    validation_df = Uploads(read_files(spark, tmp_path, "uploads")).validate(
        tmp_path / "out"
    )
    assert format_rows(validation_df, "file_name", "verdict", "record_count") == [
        "Funding.csv,accepted,7",
        "Trades.csv.gz,unknown_name,",
    ]


def test_folder_and_table_sources_return_same_validation_results(spark, tmp_path):
    files = {
        "Trades.csv": "",
        "_Funding.csv": examples.FUNDING_CSV,
        "Transfers.csv": "type\n",
    }
    (tmp_path / "uploads/account_id=1").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "uploads/account_id=1" / name).write_text(text)
    rows = (
        make_upload_row(file_id, files[name], name)
        for file_id, name in enumerate(files)
    )
    folder_df, table_df = (
        Uploads(source).validate(tmp_path / "out")
        for source in (
            read_files(spark, tmp_path, "uploads"),
            make_uploads_table(spark, *rows),
        )
    )
    assert folder_df.dtypes == table_df.dtypes
    assert format_rows(folder_df.drop("file_id")) == format_rows(
        table_df.drop("file_id")
    )
    assert format_rows(folder_df, "verdict") == [
        "empty",
        "missing_columns",
        "unknown_name",
    ]


def test_loads_overwritten_file_and_skips_already_loaded_files(spark, tmp_path):
    path = tmp_path / "uploads/account_id=1/Trades.csv"
    path.parent.mkdir(parents=True)
    history = MergedTrades(spark, tmp_path / "out")
    for lines in (BUY_LINE, SELL_LINE + BUY_LINE):
        path.write_text(TRADES_HEADER + lines)
        files = read_files(spark, tmp_path, "uploads")
        history.load(files)
    path.unlink()
    history.load(files)
    assert format_rows(history.table.read(), "side", "file_count") == [
        "BUY,2",
        "SELL,1",
    ]


def test_export_reports_excluded_files_and_records(spark, tmp_path):
    current_csv = (
        TRADES_HEADER + SELL_LINE + 'oops"\n' + BUY_LINE.replace("BUY", "B") + BUY_LINE
    )
    files = make_uploads_table(
        spark,
        make_upload_row(1, TRADES_HEADER + BUY_LINE * 9),
        make_upload_row(2, current_csv, month=2),
        make_upload_row(3, "size,market,createdAt,side\n", month=3),
        make_upload_row(4, None, "Funding.csv"),
        make_upload_row(5, examples.FUNDING_CSV, "funding.csv"),
    )
    edition = Uploads(files).export(tmp_path, [layouts.TRADES, layouts.USDC_LOANS])

    def read_report(name, *columns):
        return format_rows(edition.read_table(name), *columns)

    assert read_report(REJECTED_FILES, "file_id", "verdict", "missing_columns") == [
        "3,missing_columns,price,fee",
        "4,empty,",
        "5,unknown_name,",
    ]
    assert read_report(MISSING_FILES) == ["1,Funding.csv", "1,Transfers.csv"]
    assert read_report(BROKEN_RECORDS) == ['2,1,oops"']
    assert read_report(UNUSABLE_FILLS, "file_id", "source_row", "reason") == [
        "2,2,bad_side"
    ]
    assert (
        len(parse_csv(read_written_files(edition)["account_id=1/Output/Trades.csv"]))
        == 1 + 3
    )


def test_unknown_transfer_columns_are_written_before_amount(spark, tmp_path):
    header = (
        '"memo, long",createdAt,type,debitAsset,creditAsset,debitAmount,creditAmount,'
    )
    content = f'{header}transactionHash,net\n"a ""b""",,DEPOSIT,USDC,USDC,5,5\n'
    files = make_uploads_table(spark, make_upload_row(1, content, "Transfers.csv"))
    edition = Uploads(files, [TRANSFERS_FILE]).export(tmp_path, [layouts.TRANSFERS])
    (text,) = read_written_files(edition).values()
    assert [row[-4:] for row in parse_csv(text)] == [
        ["toAddress", "memo, long", "net", "Amount"],
        ["", 'a "b"', "", "5"],
    ]


def test_custom_transform_is_exported_as_named_ledger(spark, tmp_path):
    def count_payments_by_market(funding_df):
        return funding_df.groupBy("account_id", "market").agg(
            F.count("*").alias("No. of payments")
        )

    files = make_uploads_table(
        spark, make_upload_row(1, examples.FUNDING_CSV, "Funding.csv")
    )
    uploads = Uploads(files, [FUNDING_FILE])
    uploads.export_custom(FUNDING_FILE, count_payments_by_market, "Markets", tmp_path)
    assert read_written_files(Edition.current(spark, tmp_path)) == {
        "account_id=1/Output/Markets.csv": "market,No. of payments\nBTC-USD,5\nETH-USD,1\n"
    }
    with pytest.raises(ValueError, match="account_id"):
        uploads.export_custom(
            FUNDING_FILE, lambda df: df.select("market"), "Markets", tmp_path
        )
    with pytest.raises(ValueError, match="Transfers.csv, Funding.csv, Trades.csv"):
        get_export_kind("Orders.csv")


def test_load_is_idempotent_even_after_failure(spark, tmp_path, monkeypatch):
    first_upload = make_upload_row(1, TRADES_HEADER + BUY_LINE + '"\n')
    second_upload = make_upload_row(2, TRADES_HEADER + SELL_LINE)
    failing_loader = UploadedTrades(spark, tmp_path)
    monkeypatch.setattr(failing_loader.table, "append", None)
    with pytest.raises(TypeError):
        failing_loader.load(make_uploads_table(spark, first_upload))

    loader = UploadedTrades(spark, tmp_path)
    for _ in range(2):
        loader.load(make_uploads_table(spark, first_upload, second_upload))
        assert format_rows(loader.table.read(), "file_id", "source_row") == [
            "1,0",
            "2,0",
        ]
        assert format_rows(loader.broken.read()) == ['1,1,"']


def test_overlapping_uploads_merge_without_duplicating_or_losing_fills(spark, tmp_path):
    equivalent_buy_line = "2023-01-02 12:00:00+02:00,A-USD,buy,1.0,1e1,\n"
    newer_upload = make_upload_row(
        1, TRADES_HEADER + SELL_LINE + equivalent_buy_line, month=2
    )
    older_upload = make_upload_row(2, TRADES_HEADER + BUY_LINE * 2, month=1)
    history = MergedTrades(spark, tmp_path)
    for files in ([newer_upload], [older_upload], [older_upload, newer_upload]):
        history.load(make_uploads_table(spark, *files))
    columns = ("side", "copy_no", "file_count", "file_id", "source_row")
    merged_rows = format_rows(history.table.read(), *columns)
    assert merged_rows == ["BUY,1,2,1,1", "BUY,2,1,2,0", "SELL,1,1,1,0"]
