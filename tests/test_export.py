from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marginbook.functions.times import Period
from marginbook.operators.ledgers import OUTFLOW_TYPES
from marginbook.plans import layouts
from marginbook.plans.export import (
    UNUSABLE_FILLS,
    LedgerExport,
    find_changed_ledgers,
    read_exported_files,
    summarize_files,
)
from marginbook.plans.layouts import FileFormat
from marginbook.storage.editions import Edition
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    fill,
    local_path,
    parse_csv,
    make_skew_session,
    table,
    format_rows,
    read_written_files,
)


def get_file_mtimes(edition):
    files = local_path(edition).rglob("*")
    return {path: path.stat().st_mtime_ns for path in files if path.is_file()}


def test_missing_columns_are_reported_before_writing(spark):
    with pytest.raises(ValueError, match="fills lacks required columns: price, fee"):
        LedgerExport(fills=table(spark, "fills", []).drop("price", "fee"))


def test_invalid_fills_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        fill(1, 1),
        fill(2, 1, created_at="n/a"),
        fill(3, 1, market=None),
        fill(4, 1, side="B"),
    ]
    rows += [fill(5, 0), fill(6, 1, price=0), fill(6, 1, price=0)]
    edition = LedgerExport(fills=table(spark, "fills", rows)).run(
        tmp_path, [layouts.CRYPTO_LOANS]
    )
    reasons = format_rows(edition.read_table(UNUSABLE_FILLS), "fill_id", "reason")
    assert reasons == [
        "2,bad_time",
        "3,no_market",
        "4,bad_side",
        "5,bad_size",
        "6,bad_price",
    ]
    header = "Date,Received Amount,Received Currency,Sent Amount,Sent Currency,Label\n"
    assert read_written_files(edition) == {
        "account_id=1/Output/Crypto_Loans.csv": header
    }
    assert read_exported_files(edition, [layouts.CRYPTO_LOANS]).records().isEmpty()


def test_rerun_replaces_previous_output(spark, tmp_path):
    for account_id in (1, 2):
        fills_df = table(spark, "fills", [fill(1, 1, account_id=account_id)])
        LedgerExport(fills=fills_df).run(tmp_path, [layouts.TRADES])
    current = Edition.current(spark, tmp_path)
    assert (
        (tmp_path / "CURRENT").read_text()
        == f"{current.folder.name}\n"
        == "edition-000002\n"
    )
    assert list(read_written_files(current)) == ["account_id=2/Output/Trades.csv"]


def test_export_supports_viewfs_output_path(spark, tmp_path):
    mount_conf_key = "fs.viewfs.mounttable.books.link./tax"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_conf_key, tmp_path.as_uri())
    export = LedgerExport(fills=table(spark, "fills", [fill(1, 1)]))
    edition = export.run("viewfs://books/tax/2023", [layouts.TRADES])
    assert read_exported_files(edition, [layouts.TRADES]).records().count() == 1
    assert (tmp_path / "2023/edition-000001/account_id=1/Output/Trades.csv").exists()


def test_unsafe_pair_names_get_unique_file_names_without_path_traversal(
    spark, tmp_path
):
    markets = ["A-USD", "a-usd", "A-USD ", "A/USD", "A‑USD"]
    markets += ["../../../x", "", "_", "A\nB", "L" * 999]
    fills_df = table(
        spark, "fills", [fill(i, 1, market=name) for i, name in enumerate(markets)]
    )
    edition = LedgerExport(fills=fills_df).run(tmp_path / "out", [layouts.TRADE_DATA])
    paths = list(tmp_path.rglob("*.csv"))
    assert {path.parent for path in paths} == {
        local_path(edition) / "account_id=1/Trade_Data"
    }
    assert len({path.name.lower() for path in paths}) == len(markets)
    pairs = {parse_csv(text)[1][2] for text in read_written_files(edition).values()}
    assert pairs == {f"{market}C" for market in markets}


def test_skewed_ledger_is_formatted_in_chunks_and_concatenated_in_order(
    spark, tmp_path
):
    rows = [fill(i, i) for i in range(1, 251)]
    baseline, chunked = (
        LedgerExport(fills=table(session, "fills", rows)).run(
            tmp_path, [layouts.TRADES]
        )
        for session in (spark, make_skew_session(spark))
    )
    ((path, text),) = read_written_files(chunked).items()
    assert path == "account_id=1/Output/Trades.csv"
    amounts = [int(row[3]) for row in parse_csv(text)[1:]]
    assert amounts == list(range(250, 0, -1))
    assert read_written_files(baseline) == read_written_files(chunked)
    assert find_changed_ledgers(baseline, chunked, [layouts.TRADES]).isEmpty()
    exported_files = read_exported_files(chunked, [layouts.TRADES])
    amounts_by_row = {
        row.source_row: int(row.fields[3]) for row in exported_files.records().collect()
    }
    assert amounts_by_row == dict(enumerate(amounts))
    assert format_rows(summarize_files(exported_files), "row_count", "amount_sum") == [
        "250,31375"
    ]


def test_extra_transfer_columns_are_written_before_amount(spark, tmp_path):
    rows = [{"transfer_id": 1, "account_id": 1, "debit_amount": 5}]
    transfers_df = table(spark, "transfers", rows).withColumn(
        "desk, no.", F.lit('a "b"')
    )
    (text,) = read_written_files(
        LedgerExport(transfers_df).run(tmp_path, [layouts.TRANSFERS])
    ).values()
    assert [row[-4:] for row in parse_csv(text)] == [
        ["toAddress", "received_at", "desk, no.", "Amount"],
        ["", "2023-06-01 00:00:00", 'a "b"', "5"],
    ]


def test_configured_outflow_types_are_negated(spark, tmp_path):
    rows = [
        {
            "transfer_id": 1,
            "account_id": 1,
            "transfer_type": "WITHDRAWAL",
            "debit_amount": 5,
        }
    ]
    export = LedgerExport(table(spark, "transfers", rows), outflow_types=OUTFLOW_TYPES)
    (text,) = read_written_files(export.run(tmp_path, [layouts.TRANSFERS])).values()
    assert text.endswith(",-5\n")


def test_retried_task_leaves_no_partial_output(spark, tmp_path):
    def fail_first_attempt(line, fill_id):
        if fill_id == 900 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return line

    rows = [fill(i, 1, account_id=i // 30) for i in range(1000)]
    export = LedgerExport(fills=table(spark, "fills", rows))
    tables = export.csv_tables(layouts.TRADES)
    edition = Edition.begin(spark, tmp_path / "retried")
    edition.write_csv(
        "Trades",
        replace(tables, line=F.udf(fail_first_attempt)(tables.line, "fill_id")),
    )
    baseline = export.run(tmp_path / "clean", [layouts.TRADES])
    assert read_written_files(edition) == read_written_files(baseline)
    assert format_rows(edition.read_table("Trades")) == format_rows(
        baseline.read_table("Trades")
    )


def test_failed_export_resumes_without_rewriting_completed_datasets(spark, tmp_path):
    tables = generate_edge_case_tables()
    transfers_df, funding_df, fills_df = (
        table(spark, name, tables[name])
        for name in ("transfers", "funding_payments", "fills")
    )
    datasets = [layouts.TRANSFERS, layouts.FUNDING, layouts.USDC_LOANS]
    output_dir = tmp_path / "stopped"
    export = LedgerExport(transfers_df, funding_df, fills_df)
    original_write_csv = Edition.write_csv

    def failing_write_csv(edition, name, tables):
        should_fail = F.lit(name == "Funding") & (F.col("account_id") == 2)
        line = F.when(should_fail, F.raise_error("lost")).otherwise(tables.line)
        original_write_csv(edition, name, replace(tables, line=line))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="lost"
    ):
        patch.setattr(Edition, "write_csv", failing_write_csv)
        export.run(output_dir, datasets)

    partial_edition = Edition.resume(spark, output_dir, export.origin)
    with pytest.raises(FileNotFoundError, match="no complete edition"):
        Edition.current(spark, output_dir)
    with pytest.raises(FileNotFoundError, match="Funding"):
        read_exported_files(partial_edition, datasets)
    mtimes_before_resume = get_file_mtimes(partial_edition)
    (local_path(partial_edition) / "account_id=1/Output/Funding.csv").write_text(
        "left by the stopped run"
    )

    export = LedgerExport(transfers_df, funding_df, fills_df)
    edition = export.run(output_dir, datasets, resume=True)
    assert [edition.written_in_run(layout.name) for layout in datasets] == [1, 2, 1]
    assert mtimes_before_resume.items() <= get_file_mtimes(edition).items()
    assert read_written_files(edition) == read_written_files(
        export.run(tmp_path / "clean", datasets)
    )

    mtimes_after_resume = get_file_mtimes(edition)
    assert (
        get_file_mtimes(export.run(output_dir, datasets, resume=True))
        == mtimes_after_resume
    )


def test_resume_rejects_changed_input_or_options(spark, tmp_path):
    fills_df = table(spark, "fills", [fill(1, 1), fill(2, 1)])
    edition = LedgerExport(fills=fills_df).run(tmp_path, [layouts.TRADES])
    repriced_df = table(spark, "fills", [fill(1, 1), fill(2, 1, price=11)])
    for export, changed_key in (
        (LedgerExport(fills=repriced_df), "fills"),
        (LedgerExport(fills=fills_df, file_format=FileFormat("Day")), "format"),
    ):
        with pytest.raises(ValueError, match=f"with other {changed_key}$"):
            export.run(tmp_path, [layouts.USDC_LOANS], resume=True)
    reordered_export = LedgerExport(fills=fills_df.orderBy(F.desc("fill_id")))
    assert (
        reordered_export.run(tmp_path, [layouts.TRADES], resume=True).folder
        == edition.folder
    )
