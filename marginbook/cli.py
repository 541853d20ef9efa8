"""Command-line interface to export ledgers, filter them by period, look up rows and run reports."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from marginbook.functions.csv_text import MULTILINE, SINGLE_LINE
from marginbook.functions.times import Period
from marginbook.operators.lookup import DATA_TYPES
from marginbook.plans import extract
from marginbook.plans.amendments import AMENDMENTS, amended_records
from marginbook.plans.export import LedgerExport
from marginbook.plans.layouts import FileFormat
from marginbook.plans.refresh import refresh_export, refresh_extract
from marginbook.plans.saved_results import SavedResults
from marginbook.plans.undated_index import index_undated
from marginbook.plans.uploads import Uploads
from marginbook.queries.catalog import discover_jobs
from marginbook.queries.common import read_exports
from marginbook.session import build_session
from marginbook.sources.csv_files import read_account_folders
from marginbook.storage.editions import Edition
from marginbook.storage.verification import damaged_files

LOOKUP = "lookup"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print its output directory."""
    options = _build_parser().parse_args(argv)
    if edition := options.run(spark or build_session(), options):
        print(edition.folder.path)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Export all ledgers from the transfers, funding_payments and fills Parquet tables."""
    tables = read_exports(spark, options.source)
    return LedgerExport(*tables, _get_file_format(options)).run(
        options.output, resume=options.resume
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Export incrementally, reusing the files of accounts whose input has not changed."""
    export = LedgerExport(
        *read_exports(spark, options.source), _get_file_format(options)
    )
    return refresh_export(export, options.output, repair=options.repair)


def _run_export_uploads(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Write all ledgers from a folder of Transfers.csv, Funding.csv and Trades.csv files."""
    files = read_account_folders(spark, options.source, options.account, options.rule)
    return Uploads(files, file_format=_get_file_format(options)).export(options.output)


def _run_slice_folder(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Filter the CSV files in a directory to a period."""
    period = Period(options.start, options.end)
    read_args = _get_file_format(options), options.rule, options.per_account
    result = extract.slice_folder(
        spark, options.source, period, options.output, *read_args
    )
    for file in result.status.toLocalIterator():
        print(
            f"{file.file_name}: {file.outcome}, {file.rows_written} of {file.rows_read} rows"
        )
    return result.edition


def _run_slice_export(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Filter every account's exported files to a period."""
    export = Edition.current(spark, options.source)
    period = Period(options.start, options.end)
    slice_fn = refresh_extract if options.refresh else extract.slice_export
    return slice_fn(export, period, options.output)


def _run_index(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Index an export's undated records so that slices read only the ranges for their period."""
    return index_undated(Edition.current(spark, options.output))


def _run_amendments(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Write the records added and removed since an earlier edition of an export or extract."""
    baseline = Edition.numbered(spark, options.source, options.since)
    amendments_df = amended_records(baseline, Edition.current(spark, options.source))
    edition = Edition.begin(spark, options.output)
    edition.write_table(AMENDMENTS, amendments_df)
    edition.read_table(AMENDMENTS).show()
    return edition.complete()


def _run_save_results(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Save the per-pair files from an export, or any tree of account directories, for lookups."""
    if Edition.standings(spark, options.source):
        export = Edition.current(spark, options.source)
        return SavedResults.from_export(export, options.output).edition
    files = read_account_folders(spark, options.source, rule=options.rule)
    return SavedResults.from_files(
        files, options.output, _get_file_format(options)
    ).edition


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Look up an audit table or loans in saved results and write the rows to a table."""
    saved = SavedResults.open(spark, options.source)
    edition = Edition.begin(spark, options.output)
    edition.write_table(
        LOOKUP, saved.lookup(options.table, options.pair, options.account)
    )
    edition.read_table(LOOKUP).show()
    return edition.complete()


def _run_editions(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the editions in an output directory; replaced and abandoned ones can be deleted."""
    for edition, status in Edition.standings(spark, options.output):
        print(status, edition.folder.size(), edition.folder.path, sep="\t")


def _run_verify(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Verify the current edition's files against its manifests and fail on any mismatch."""
    edition = Edition.current(spark, options.output)
    damaged_count = 0
    for file in damaged_files(edition).toLocalIterator():
        print(file.finding, file.suspect_rows, file.path, sep="\t")
        damaged_count += 1
    if damaged_count:
        raise SystemExit(
            f"files in {edition.folder.path} that are not as written: {damaged_count}"
        )
    return edition


def _run_report(spark: SparkSession, options: argparse.Namespace) -> Edition:
    """Run a built-in job and save its result. Files the job writes go to <output>/<job>."""
    job = discover_jobs()[options.job]
    edition = Edition.begin(spark, options.output)
    accepts_output = "output" in inspect.signature(job).parameters
    job_kwargs = {"output": f"{options.output}/{options.job}"} if accepts_output else {}
    edition.write_table(options.job, job(spark, options.source, **job_kwargs))
    edition.read_table(options.job).show()
    return edition.complete()


def _get_file_format(options: argparse.Namespace) -> FileFormat:
    return FileFormat(options.date_header)


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument("source", help="folder to read")
    path_parser.add_argument("output", help="folder that gets a new edition")

    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--date-header",
        default=FileFormat.date_header,
        help="the tax tool's own date header",
    )

    csv_parser = argparse.ArgumentParser(add_help=False, parents=[format_parser])
    csv_parser.add_argument(
        "--one-line",
        dest="rule",
        action="store_const",
        const=SINGLE_LINE,
        default=MULTILINE,
        help="end a record at every line break, even inside quotes",
    )

    period_parser = argparse.ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--start", type=date.fromisoformat, required=True, help="first day"
    )
    period_parser.add_argument(
        "--end", type=date.fromisoformat, required=True, help="last day"
    )

    parser = argparse.ArgumentParser(prog="marginbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., Edition], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[path_parser, *parents], help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("export", _run_export, format_parser).add_argument(
        "--resume",
        action="store_true",
        help="finish the newest edition instead of starting one",
    )
    add_command("refresh", _run_refresh, format_parser).add_argument(
        "--repair",
        action="store_true",
        help="also rewrite the accounts with damaged files",
    )
    add_command("export-uploads", _run_export_uploads, csv_parser).add_argument(
        "--account",
        type=int,
        default=0,
        help="owner of files outside account_id=<id> folders",
    )
    add_command(
        "slice-folder", _run_slice_folder, period_parser, csv_parser
    ).add_argument(
        "--per-account",
        metavar="FOLDER",
        help="cut this subfolder of every account_id=<id> folder",
    )
    add_command("slice-export", _run_slice_export, period_parser).add_argument(
        "--refresh",
        action="store_true",
        help="cut only the files changed since the last refresh",
    )
    add_command("amendments", _run_amendments).add_argument(
        "--since",
        type=int,
        required=True,
        metavar="N",
        help="the edition that was handed out",
    )
    add_command("save-results", _run_save_results, csv_parser)
    lookup_parser = add_command("lookup", _run_lookup)
    lookup_parser.add_argument("--table", required=True, choices=DATA_TYPES)
    lookup_parser.add_argument("--pair", help="all pairs if left out")
    lookup_parser.add_argument("--account", type=int, help="all accounts if left out")
    for name, handler in {
        "editions": _run_editions,
        "verify": _run_verify,
        "index": _run_index,
    }.items():
        edition_parser = subparsers.add_parser(name, help=handler.__doc__)
        edition_parser.add_argument("output", help="folder that holds editions")
        edition_parser.set_defaults(run=handler)
    add_command("report", _run_report).add_argument(
        "--job",
        required=True,
        choices=discover_jobs(),
        metavar="NAME",
        help="%(choices)s",
    )
    return parser
