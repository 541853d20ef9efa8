"""Jobs that validate and export customer-uploaded CSV files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.hot_keys import detect_hot_accounts
from marginbook.operators.ordered import OrderedGroups
from marginbook.plans.export import LedgerExport
from marginbook.plans.layouts import DATASETS, FileFormat, Layout
from marginbook.session import run_concurrently
from marginbook.sources import uploads as source
from marginbook.sources.csv_files import CsvFiles, broken_records
from marginbook.sources.tables import require_columns
from marginbook.sources.uploads import EXPORT_KINDS, ExportKind
from marginbook.storage.editions import Edition
from marginbook.storage.scratch import materialize

REJECTED_FILES = "rejected_files"
MISSING_FILES = "missing_files"
BROKEN_RECORDS = "broken_records"


class Uploads:
    """Validates uploaded files and parses the latest ones of the given ``kinds``, each only once.

    Invalid files and malformed records are reported in the output and never fail the job.
    """

    def __init__(
        self,
        files: CsvFiles,
        kinds: Sequence[ExportKind] = tuple(EXPORT_KINDS.values()),
        file_format: FileFormat = FileFormat(),
    ):
        self.files = files
        self.kinds = kinds
        self.file_format = file_format
        self.spark = files.catalog.sparkSession
        self.verdicts = materialize(source.verdicts(files), "verdicts")

    @cached_property
    def _records(self) -> dict[str, DataFrame]:
        latest_files = self.files.only(source.get_latest_files(self.verdicts))
        jobs = [
            partial(
                materialize, source.parse_typed_records(latest_files, kind), kind.table
            )
            for kind in self.kinds
        ]
        table_names = (kind.table for kind in self.kinds)
        return dict(zip(table_names, run_concurrently(self.spark, jobs), strict=True))

    def rows(self, kind: ExportKind) -> DataFrame | None:
        """Return well-formed records from each account's latest file of ``kind``, if selected."""
        return (
            source.drop_malformed_records(self._records[kind.table])
            if kind in self.kinds
            else None
        )

    @cached_property
    def ledgers(self) -> LedgerExport:
        """The ledger export for these uploads. Assumes trades files are sorted newest first."""
        return LedgerExport(
            transfers=self.rows(source.TRANSFERS_FILE),
            funding=self.rows(source.FUNDING_FILE),
            fills=self.rows(source.TRADES_FILE),
            file_format=self.file_format,
        )

    def validate(self, output: str) -> DataFrame:
        """Report rejected files and return each file's status, record counts and current flag."""
        edition = Edition.begin(self.spark, output)
        edition.write_table(REJECTED_FILES, source.get_rejected_files(self.verdicts))
        edition.complete()
        counts = (
            source.filter_accepted(self.files)
            .records()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("record_count"),
                F.count_if("is_broken").alias("broken_count"),
            )
        )
        latest_files = source.get_latest_files(self.verdicts).select(
            "file_id", F.lit(True).alias("newest")
        )
        is_accepted = F.col("verdict") == source.ACCEPTED
        return (
            self.verdicts.join(counts, "file_id", "left")
            .join(latest_files, "file_id", "left")
            .select(
                "file_id",
                "account_id",
                "file_name",
                "verdict",
                "missing_columns",
                F.when(is_accepted, F.zeroifnull("record_count")).alias("record_count"),
                F.when(is_accepted, F.zeroifnull("broken_count")).alias("broken_count"),
                F.col("newest").isNotNull().alias("is_current"),
            )
        )

    def export(self, output: str, datasets: Sequence[Layout] = DATASETS) -> Edition:
        """Write the datasets as a new edition, with reports of rejected and missing input."""
        return self._publish(output, partial(self.ledgers.write, datasets=datasets))

    def export_custom(
        self,
        kind: ExportKind,
        transform: Callable[[DataFrame], DataFrame],
        name: str,
        output: str,
    ) -> DataFrame:
        """Transform all accounts' records of one export kind and write them as a named ledger.

        ``transform`` receives a DataFrame with the export table's columns and must preserve
        ``account_id``. Its other output columns become the ledger's columns and, from left to
        right, its sort keys.
        """
        ledger = self.rows(kind).transform(transform)
        require_columns(ledger, f"the result for {name}", ["account_id"])
        ledger = materialize(ledger, "ledger")
        columns = [column for column in ledger.columns if column != "account_id"]
        sort_keys = [f"`{column}`" for column in columns]
        groups = OrderedGroups.of(
            ledger, ["account_id"], sort_keys, detect_hot_accounts(ledger)
        )
        layout = Layout(name, dict(zip(columns, columns)), dated_by=None)
        tables = layout.csv_tables(groups, self.file_format)
        self._publish(output, lambda edition: edition.write_csv(name, tables))
        return ledger

    def _publish(self, output: str, write: Callable[[Edition], None]) -> Edition:
        is_selected_kind = F.col("file_name").isin(
            *(kind.file_name for kind in self.kinds)
        )
        reports = {
            REJECTED_FILES: source.get_rejected_files(self.verdicts),
            MISSING_FILES: source.find_missing_files(self.verdicts).where(
                is_selected_kind
            ),
            BROKEN_RECORDS: reduce(
                DataFrame.union, map(broken_records, self._records.values())
            ),
        }
        edition = Edition.begin(self.spark, output)
        jobs = [partial(edition.write_table, *report) for report in reports.items()]
        run_concurrently(self.spark, [partial(write, edition), *jobs])
        return edition.complete()
