"""End-to-end CLI tests, from three raw files to tax ledgers and a date-range extract."""

import pytest

from marginbook.cli import main
from marginbook.storage.editions import Edition
from tests import examples
from tests.support import (
    fill,
    local_path,
    format_rows,
    write_tables,
    read_written_files,
)

PERIOD_ARGS = ["--start", "2023-01-06", "--end", "2023-01-08"]
AUDIT_SLICE = """\
Tax Date,Pair,Side,Amount,Price,Total,Fee Amount,Fee Currency,Running Sum,Block
2023-01-06 08:00:00,BTC-USDC,Buy,0.2,22500,4500,-2,USDC,-0.3,1
2023-01-06 09:00:00,BTC-USDC,Sell,-0.4,22800,-9120,-4,USDC,-0.7,1
2023-01-07 23:59:00,BTC-USDC,Buy,0.7,22000,15400,-7,USDC,0,1
,,,,,,,,,2
2023-01-08 00:00:00,BTC-USDC,Buy,1,21000,21000,-10,USDC,1,2
"""


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("account") / "my files [2023]"
    input_dir.mkdir()
    for name, text in examples.UPLOADS.items():
        (input_dir / name).write_text(text)
    output_dir = str(input_dir.parent / "tax ledgers")
    main(
        [
            "export-uploads",
            str(input_dir),
            output_dir,
            "--account=7",
            "--date-header=Tax Date",
        ],
        spark,
    )
    return output_dir


def test_export_matches_hand_computed_ledgers(spark, exported):
    files = read_written_files(Edition.current(spark, exported))
    names = [*examples.EXPECTED_FILES, *examples.OTHER_FILES]
    assert set(files) == {f"account_id=7/{name}" for name in names}
    for name, text in examples.EXPECTED_FILES.items():
        assert files[f"account_id=7/{name}"] == text.replace("Ledger Date", "Tax Date")


def test_slice_folder_extracts_date_range(spark, exported, tmp_path, capsys):
    folder = local_path(Edition.current(spark, exported)) / "account_id=7/Trade_Data"
    main(
        [
            "slice-folder",
            str(folder),
            str(tmp_path),
            *PERIOD_ARGS,
            "--date-header=Tax Date",
        ],
        spark,
    )
    files = read_written_files(Edition.current(spark, str(tmp_path)))
    assert files == {"Trade_Data_2023-01-06_2023-01-08/BTC-USDC.csv": AUDIT_SLICE}
    assert "ETH-USDC.csv: nothing_left, 0 of 4 rows" in capsys.readouterr().out


def test_slice_export_extracts_date_range_without_modifying_source(
    spark, exported, tmp_path
):
    original_files = read_written_files(Edition.current(spark, exported))
    main(["slice-export", exported, str(tmp_path), *PERIOD_ARGS], spark)
    files = read_written_files(Edition.current(spark, str(tmp_path)))
    assert (
        files["account_id=7/Trade_Data_2023-01-06_2023-01-08/BTC-USDC.csv"]
        == AUDIT_SLICE
    )
    assert "account_id=7/Output_2023-01-06_2023-01-08/Funding.csv" not in files
    assert read_written_files(Edition.current(spark, exported)) == original_files


def test_report_is_stored_as_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"fills": [fill(1, 2), fill(2, -2)]})
    main(
        ["report", str(data_dir), str(tmp_path / "out"), "--job=distinct_pairs"], spark
    )
    report_df = Edition.current(spark, str(tmp_path / "out")).read_table(
        "distinct_pairs"
    )
    assert format_rows(report_df) == ["1,AAA-USDC,AAA,2"]


def test_report_retains_job_output_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"fills": [fill(1, 2)]})
    main(["report", str(data_dir), str(tmp_path / "out"), "--job=trades_ledger"], spark)
    job_dir = tmp_path / "out/trades_ledger"
    edition_dir = job_dir / (job_dir / "CURRENT").read_text().strip()
    assert (
        "AAA-USDC,Buy,2,10,20"
        in (edition_dir / "account_id=1/Output/Trades.csv").read_text()
    )
