"""Tests for saved results. The input files, including their malformed records, are synthetic."""

import re

import pytest

from marginbook.cli import LOOKUP, main
from marginbook.plans.export import LedgerExport
from marginbook.plans.layouts import PAIR_DATASETS, FileFormat
from marginbook.storage.editions import Edition
from tests.support import fill, table, format_rows

FILES = {
    "Trade_Data/A-USDC.csv": ",Block,Ledger Date,Amount,Side\n0,1e0,2023-01-01 00:00:30,2.5, b\n"
    '1,2\n2,"\n3,1.000000000000000001,soon,x\n4,9223372036854775808\n',
    "Trade_Data/a-usdc.csv": "Ledger Date,Date\n2023-01-01 00:00:00,2024-01-01 00:00:00\n",
    "Trade_Data/B-USDC.CSV": "Date\n2023-01-01 00:00:00\n",
    "Trade_Data/old/A-USDC.csv": "Date\n2023-01-01 00:00:00\n",
    "Buy_Side_Data/A-USDC.csv": "Label,Sent Amount\nx,1\nx,1\n",
}


def test_saves_export_with_custom_date_header_and_special_characters_in_pair(
    spark, tmp_path, capsys
):
    fills = table(
        spark,
        "fills",
        [fill(1, -2, market="a/b"), fill(2, 2, market="a/b"), fill(3, 1)],
    )
    export_dir, store_dir, lookup_dir = (
        str(tmp_path / name) for name in ("export", "store", "found")
    )
    Edition.begin(spark, export_dir)
    Edition.begin(spark, export_dir).complete()
    edition = LedgerExport(fills=fills, file_format=FileFormat("Day")).run(
        export_dir, PAIR_DATASETS
    )
    Edition.begin(spark, export_dir)
    main(["editions", export_dir], spark)
    statuses, _, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert statuses == ("abandoned", "replaced", "current", "resumable")
    assert paths[2] == edition.folder.path

    main(["save-results", export_dir, store_dir], spark)
    main(["lookup", store_dir, lookup_dir, "--table=trade", "--pair=a/bC"], spark)
    lookup_df = Edition.current(spark, lookup_dir).read_table(LOOKUP)
    assert format_rows(
        lookup_df, "source_row", "ledger_date", "running_sum", "block_no"
    ) == [
        "0,2023-03-01 00:01:00,-2,0",
        "1,2023-03-01 00:02:00,0,0",
        "2,,,1",
    ]
