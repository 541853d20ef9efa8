"""Tests for verifying exported files against their manifests. All corruption is simulated."""

import shutil
import zlib
from itertools import pairwise

import pytest

from marginbook.cli import main
from marginbook.functions.times import Period
from marginbook.plans import layouts
from marginbook.plans.export import LedgerExport
from marginbook.plans.layouts import FileFormat
from marginbook.storage.editions import Edition
from tests.support import fill, local_path, records, make_skew_session, table


def trades(account_id):
    return f"account_id={account_id}/Output/Trades.csv"


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Export trades for seven accounts. The first has a large ledger that is written in parts."""
    rows = [fill(i, 1, market="É🙂-USD") for i in range(1500)]
    rows += [fill(2000 + i, 1, account_id=2 + i // 2) for i in range(12)]
    fills_df = table(make_skew_session(spark, 1000), "fills", rows)
    export = LedgerExport(fills=fills_df, file_format=FileFormat("Día"))
    return export.run(tmp_path_factory.mktemp("export"), [layouts.TRADES])


@pytest.fixture
def copy(spark, export, tmp_path):
    shutil.copytree(local_path(export).parent, tmp_path / "copy")
    return Edition.current(spark, tmp_path / "copy")


def test_byte_ranges_cover_each_file_with_matching_checksums(export):
    for entry in records(export.read_table("Trades")):
        content, spans = (local_path(export) / entry["path"]).read_bytes(), entry[
            "ranges"
        ]
        assert content[: spans[0]["start"]].decode() == entry["header"] + "\n"
        assert all(left["end"] == right["start"] for left, right in pairwise(spans))
        assert spans[-1]["end"] == len(content)
        assert all(
            zlib.crc32(content[span["start"] : span["end"]]) == span["crc"]
            for span in spans
        )


def test_verify_command_fails_only_on_corrupt_export(spark, copy, capsys):
    command = ["verify", copy.folder.parent.path]
    main(command, spark)
    (local_path(copy) / trades(7)).unlink()
    with pytest.raises(SystemExit, match="not as written: 1"):
        main(command, spark)
    assert capsys.readouterr().out.splitlines() == [
        copy.folder.path,
        f"missing\t2\t{trades(7)}",
    ]
