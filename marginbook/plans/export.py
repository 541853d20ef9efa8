"""Main export job: build six tax ledgers and three per-pair datasets from transfers, funding and fills."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.csv_text import field_at, typed_text
from marginbook.functions.money import QUANTITY_TYPE, WideDecimal, narrowed, read_number
from marginbook.functions.times import read_time
from marginbook.operators import ledgers
from marginbook.operators.fills import (
    BUY,
    FILL_COLUMNS,
    SELL,
    normalize_trades,
    unusable_fills,
    with_ledger_values,
)
from marginbook.operators.hot_keys import HotKeys, detect_hot_accounts
from marginbook.operators.loans import LOAN_COLUMNS, build_loan_ledger
from marginbook.operators.ordered import OrderedGroups
from marginbook.operators.positions import (
    POSITION_KEYS,
    TRADE_COLUMNS,
    Positions,
    build_audit_rows,
)
from marginbook.plans import layouts
from marginbook.plans.fingerprints import (
    Checksums,
    Fingerprint,
    compute_checksums_by_key,
    run_with_checksums,
)
from marginbook.plans.layouts import DATASETS, FileFormat, Layout
from marginbook.session import locked_cached_property, run_concurrently, task_slots
from marginbook.sources.csv_files import CsvFiles
from marginbook.sources.tables import require_columns
from marginbook.storage.csv_output import CsvTables, WrittenFiles
from marginbook.storage.editions import Edition
from marginbook.storage.scratch import (
    materialize,
    materialize_in,
    create_scratch_folder,
    scratch_scope,
)

UNUSABLE_FILLS = "unusable_fills"

_ACCOUNT_KEYS = ("account_id",)
_EXTRA_COLUMNS = ("extra_names", "extra_values")
_PASSTHROUGH_COLUMNS = ("fill_id", "transfer_id", layouts.HEADER_ONLY, *_EXTRA_COLUMNS)
_REQUIRED_COLUMNS = {
    "transfers": ledgers.TRANSFER_COLUMNS,
    "funding": ledgers.PAYMENT_COLUMNS,
    "fills": FILL_COLUMNS,
}
_USED_COLUMNS = _REQUIRED_COLUMNS | {
    "transfers": (*ledgers.TRANSFER_COLUMNS, *_EXTRA_COLUMNS)
}
_LOAN_SIDES = {
    layouts.USDC_LOANS.name: BUY,
    layouts.CRYPTO_LOANS.name: SELL,
    layouts.BUY_SIDE_DATA.name: BUY,
    layouts.SELL_SIDE_DATA.name: SELL,
}


@dataclass
class LedgerExport:
    """Build and write the export datasets from input tables, which are checked for required columns.

    An input may be omitted if none of the datasets being written depends on it.
    """

    transfers: DataFrame | None = None
    funding: DataFrame | None = None
    fills: DataFrame | None = None
    file_format: FileFormat = field(default_factory=FileFormat)
    outflow_types: Sequence[str] = (ledgers.FAST_WITHDRAWAL,)

    def __post_init__(self) -> None:
        if not self.inputs:
            raise ValueError("an export needs transfers, funding or fills")
        for name, df in self.inputs.items():
            require_columns(df, name, _REQUIRED_COLUMNS[name])
        self._watched: dict[str, Fingerprint] = {}
        self._walks_once = False

    @property
    def inputs(self) -> dict[str, DataFrame]:
        tables = {name: getattr(self, name) for name in _REQUIRED_COLUMNS}
        return {name: df for name, df in tables.items() if df is not None}

    @property
    def options(self) -> dict[str, object]:
        return {
            "outflow types": list(self.outflow_types),
            "format": asdict(self.file_format),
        }

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.inputs.values())).sparkSession

    @locked_cached_property
    def origin(self) -> dict[str, object]:
        """The options and each input's checksums. Requires a full scan, needed only to resume."""
        checksums = run_concurrently(
            self.spark,
            [fingerprint.scanned for fingerprint in self._fingerprints().values()],
        )
        return dict(zip(self.inputs, checksums, strict=True)) | self.options

    @locked_cached_property
    def positions(self) -> Positions:
        fills = self._input("fills")
        observed_fills = self._read("fills")
        return Positions(
            fills,
            self._hot_in_fills,
            walk_once=self._walks_once,
            observed=observed_fills,
        )

    @locked_cached_property
    def loans(self) -> DataFrame:
        """One row per loan, materialized because up to four datasets are derived from it."""
        return materialize(
            self.positions.blocks.select(*LOAN_COLUMNS, "open_side"), "loans"
        )

    @locked_cached_property
    def hot_borrowers(self) -> HotKeys:
        """Hot accounts by loan count. An account can only qualify if it is also hot by fill count."""
        return (
            detect_hot_accounts(self.loans)
            if self.positions.hot
            else self.positions.hot
        )

    @locked_cached_property
    def _hot_in_fills(self) -> HotKeys:
        return detect_hot_accounts(self._input("fills"))

    @locked_cached_property
    def _hot_in_transfers(self) -> HotKeys:
        return detect_hot_accounts(self._input("transfers"))

    def run(
        self,
        output: str,
        datasets: Sequence[Layout] = DATASETS,
        *,
        resume: bool = False,
    ) -> Edition:
        """Write the datasets as a new edition of ``output``, replacing the previous one.

        With ``resume``, complete the latest edition instead. Resuming fails unless the inputs and
        options match those of the run that started it.
        """
        if resume:
            edition = Edition.resume(self.spark, output, self.origin)
        else:
            edition = Edition.begin(self.spark, output)
        self.write(edition, datasets)
        return edition.complete()

    def deliver(self, output: str, layout: Layout) -> DataFrame:
        """Export a single dataset as ``run`` does and return its rows.

        The rows are materialized once for both the files and the caller. Nothing remains cached on
        the executors afterwards.
        """
        edition = Edition.begin(self.spark, output)
        result_dir = create_scratch_folder(self.spark, "ledger")
        # Use a copy so that this instance does not cache references to data the scope below releases.
        export = replace(self)

        def materialize_and_write() -> DataFrame:
            groups = export._groups(layout)
            used_columns = {
                *groups.keys,
                *groups.order,
                *layout.columns.values(),
                *_PASSTHROUGH_COLUMNS,
            }
            columns = [name for name in groups.whole.columns if name in used_columns]
            ledger_df = materialize_in(groups.rows.select(*columns), result_dir)
            materialized = OrderedGroups.of(
                ledger_df, groups.keys, groups.order, groups.hot
            )
            edition.write_csv(
                layout.name,
                layout.csv_tables(
                    _repartition_by_account(materialized), self.file_format
                ),
            )
            return ledger_df

        with scratch_scope():
            ledger_df, *_ = export._run_jobs(edition, [layout], [materialize_and_write])
        edition.complete()
        return ledger_df

    def write(self, edition: Edition, datasets: Sequence[Layout] = DATASETS) -> None:
        """Write the datasets missing from the edition and quarantine the fills they exclude."""
        finished = edition.finished()
        pending = [layout for layout in datasets if layout.name not in finished]
        needs_loans = any(layout.name in _LOAN_SIDES for layout in pending)
        self._walks_once = needs_loans and layouts.TRADE_DATA in pending

        def write_dataset(layout: Layout) -> None:
            edition.write_csv(layout.name, self.csv_tables(layout))

        self._run_jobs(
            edition, datasets, [partial(write_dataset, layout) for layout in pending]
        )

    def set_aside(self, edition: Edition) -> None:
        """Quarantine the invalid fills excluded from positions, along with the rejection reason."""
        edition.write_table(UNUSABLE_FILLS, unusable_fills(self._input("fills")))

    def csv_tables(self, layout: Layout) -> CsvTables:
        """Build a dataset's CSV tables without writing them."""
        return layout.csv_tables(self._groups(layout), self.file_format)

    def account_checksums(self) -> DataFrame:
        """Compute per-account ``checksums`` of all input data that the account's files depend on."""
        return compute_checksums_by_key("account_id", self._fingerprints())

    def only(self, accounts: DataFrame, hot_keys: HotKeys) -> LedgerExport:
        """Restrict the export to the given accounts, materializing inputs so they are filtered once."""

        def filter_input(name: str) -> DataFrame:
            input_df = self._input(name).select(*_USED_COLUMNS[name])
            filtered_df = hot_keys.attach(
                input_df, accounts.select(*_ACCOUNT_KEYS), _ACCOUNT_KEYS, "left_semi"
            )
            return materialize(filtered_df, name)

        tables = run_concurrently(
            self.spark, [partial(filter_input, name) for name in self.inputs]
        )
        return replace(self, **dict(zip(self.inputs, tables, strict=True)))

    def _run_jobs(
        self, edition: Edition, datasets: Sequence[Layout], jobs: list[Callable]
    ) -> list:
        """Run the dataset jobs concurrently, quarantine invalid fills and record the origin.

        The origin's checksums are observed during the jobs' first pass over each input, and
        recorded as soon as the jobs making those passes finish.
        """
        uses_positions = any(layout in layouts.POSITION_DATASETS for layout in datasets)
        if uses_positions and UNUSABLE_FILLS not in edition.finished():
            jobs = [*jobs, partial(self.set_aside, edition)]
        if edition.origin() is not None:
            return run_concurrently(self.spark, jobs)

        def record_origin(checksums: dict[str, Checksums]) -> None:
            edition.record_origin(checksums | self.options)

        self._watched = self._fingerprints()
        try:
            return run_with_checksums(self.spark, jobs, self._watched, record_origin)
        finally:
            self._watched = {}

    def _fingerprints(self) -> dict[str, Fingerprint]:
        return {
            name: Fingerprint(self._input(name), _USED_COLUMNS[name])
            for name in self.inputs
        }

    def _groups(self, layout: Layout) -> OrderedGroups:
        if layout.name in _LOAN_SIDES:
            return self._loan_legs(layout)
        return {
            layouts.TRANSFERS.name: self._transfers,
            layouts.DEPOSIT_SWAPS.name: self._swaps,
            layouts.FUNDING.name: self._funding,
            layouts.TRADES.name: self._trades,
            layouts.TRADE_DATA.name: self._audit,
        }[layout.name]()

    def _input(self, name: str) -> DataFrame:
        df = getattr(self, name)
        if df is None:
            raise ValueError(f"this export was given no {name}")
        return _pack_extra_columns(df) if name == "transfers" else df

    def _read(self, name: str) -> DataFrame:
        """Return an input for a job that scans it in full, observing its checksums if needed."""
        fingerprint = self._watched.get(name)
        return fingerprint.for_a_pass() if fingerprint else self._input(name)

    def _transfers(self) -> OrderedGroups:
        ledger_df = ledgers.transfers_ledger(
            self._read("transfers"), self.outflow_types, keep=_EXTRA_COLUMNS
        )
        ledger_df = ledger_df.withColumn("is_undated", F.col("ledger_date").isNull())
        sort_columns = ["is_undated", "ledger_date", "transfer_id"]
        return OrderedGroups.of(
            ledger_df, _ACCOUNT_KEYS, sort_columns, self._hot_in_transfers
        )

    def _swaps(self) -> OrderedGroups:
        swaps_df = ledgers.deposit_swaps(self._read("transfers"))
        swaps_df = swaps_df.withColumn("newest_first", F.bitwise_not("transfer_id"))
        return OrderedGroups.of(
            swaps_df, _ACCOUNT_KEYS, ["newest_first"], self._hot_in_transfers
        )

    def _funding(self) -> OrderedGroups:
        ledger_df = ledgers.build_funding_ledger(self._read("funding"))
        # Funding is aggregated to one row per account and calendar day, so no hot keys remain.
        return OrderedGroups.of(
            ledger_df, _ACCOUNT_KEYS, ["ledger_date"], HotKeys(_ACCOUNT_KEYS)
        )

    def _trades(self) -> OrderedGroups:
        columns = (
            *TRADE_COLUMNS,
            "side",
            F.bitwise_not("fill_id").alias("newest_first"),
        )
        fill_dfs = (self._input("fills"), self._read("fills"))
        hot_accounts = self._hot_in_fills
        trades_df, observed_df = (
            normalize_trades(fills).select(*columns) for fills in fill_dfs
        )
        groups = OrderedGroups.of_distinct(
            trades_df, _ACCOUNT_KEYS, "newest_first", hot_accounts, observed_df
        )
        return groups.map(with_ledger_values)

    def _audit(self) -> OrderedGroups:
        pair_unless_separator = F.when(F.col("fill_id").isNotNull(), F.col("pair"))
        return build_audit_rows(self.positions).with_columns(
            traded_pair=pair_unless_separator
        )

    def _loan_legs(self, layout: Layout) -> OrderedGroups:
        legs = build_loan_ledger(self.loans, _LOAN_SIDES[layout.name])
        if not layout.is_per_pair:
            # An account with loans only on the other side gets a header-only ledger.
            header_only_df = self.loans.select(
                *_ACCOUNT_KEYS, F.lit(True).alias(layouts.HEADER_ONLY)
            ).distinct()
            legs = legs.unionByName(header_only_df, allowMissingColumns=True)
        keys = POSITION_KEYS if layout.is_per_pair else _ACCOUNT_KEYS
        sort_columns = [
            name
            for name in ("ledger_date", "pair", "block_no", "label")
            if name not in keys
        ]
        return _repartition_by_account(
            OrderedGroups.of(legs, keys, sort_columns, self.hot_borrowers)
        )


def _repartition_by_account(groups: OrderedGroups) -> OrderedGroups:
    """Repartition so one task writes each non-hot account's folder. Larger inputs get more tasks."""
    num_partitions = groups.hot.tasks or task_slots(groups.whole.sparkSession)
    return replace(
        groups, whole=groups.whole.repartition(num_partitions, *_ACCOUNT_KEYS)
    )


def _pack_extra_columns(transfers: DataFrame) -> DataFrame:
    """Pack extra columns into arrays of names and string values, matching the upload schema."""
    if set(_EXTRA_COLUMNS) <= set(transfers.columns):
        return transfers
    extra_fields = [
        column
        for column in transfers.schema
        if column.name not in ledgers.TRANSFER_COLUMNS
    ]
    names = F.array(*(F.lit(column.name) for column in extra_fields))
    values = F.array(
        *(typed_text(column.name, column.dataType) for column in extra_fields)
    )
    string_arrays = (array.cast("array<string>") for array in (names, values))
    return transfers.withColumns(dict(zip(_EXTRA_COLUMNS, string_arrays, strict=True)))


def read_exported_files(
    edition: Edition, datasets: Sequence[Layout] = DATASETS
) -> WrittenFiles:
    return edition.read_csv(*(layout.name for layout in datasets))


def extract_dates_and_amounts(files: CsvFiles) -> DataFrame:
    """Return exported records with ``date_text`` and ``amount`` (the received amount if two-sided)."""
    return (
        files.with_columns(
            date_place=layouts.date_place(), amount_place=layouts.amount_place()
        )
        .records()
        .withColumns(
            {
                "date_text": field_at("fields", F.col("date_place")),
                "amount_text": field_at("fields", F.col("amount_place")),
            }
        )
        .withColumn("amount", read_number("amount_text"))
    )


def summarize_files(files: CsvFiles) -> DataFrame:
    """Summarize exported files: row count, date range and total amount per account, dataset and pair.

    The sum is exact, or null if it overflows the money type.
    """
    columns = ("account_id", "dataset", "pair", "row_count", "first_date", "last_date")
    return _aggregate_file_totals(files).select(
        *columns, narrowed("total").alias("amount_sum")
    )


def _aggregate_file_totals(files: CsvFiles) -> DataFrame:
    # Daily funding amounts have a smaller decimal scale than the money type, so they may overflow it.
    overflow_amount = F.when(
        F.col("amount").isNull(), read_number("amount_text", QUANTITY_TYPE)
    )
    records = extract_dates_and_amounts(files).withColumns(
        {"date": read_time("date_text"), "larger": overflow_amount}
    )
    return records.groupBy("account_id", "dataset", "pair").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *WideDecimal.of("larger")
        .otherwise(WideDecimal.of("amount"))
        .summed()
        .columns("total"),
    )


def summarize_datasets(edition: Edition) -> DataFrame:
    """Summarize each exported dataset: the run that wrote it and its totals across all accounts."""
    dataset_names = [layout.name for layout in DATASETS]
    run_numbers = pa.array(map(edition.written_in_run, dataset_names), pa.int32())
    runs = edition.spark.createDataFrame(
        pa.table({"dataset": dataset_names, "written_in_run": run_numbers})
    )
    file_totals = _aggregate_file_totals(read_exported_files(edition))
    return (
        runs.unionByName(file_totals, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.max("written_in_run").alias("written_in_run"),
            F.count_distinct("account_id").alias("account_count"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            WideDecimal.named("total").summed().narrowed().alias("amount_sum"),
        )
    )


def find_changed_ledgers(
    old_edition: Edition, new_edition: Edition, datasets: Sequence[Layout] = DATASETS
) -> DataFrame:
    """Return the ledgers that differ between two exports and must be re-imported by their owners.

    Only the manifest digests are compared; no CSV files are read. An empty ledger is treated as
    missing.
    """
    dataset_names = [layout.name for layout in datasets]
    join_keys = ["account_id", "dataset", "pair"]
    old_df, new_df = (
        edition.read_table(*dataset_names)
        .where(F.col("row_count") > 0)
        .select(*join_keys, F.struct("row_count", "digest").alias(version))
        for edition, version in ((old_edition, "old"), (new_edition, "new"))
    )
    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    row_counts = (
        F.zeroifnull(f"{version}.row_count").alias(f"{version}_row_count")
        for version in ("old", "new")
    )
    changed_df = old_df.join(new_df, join_keys, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return changed_df.select(*join_keys, change_kind.alias("change_kind"), *row_counts)
